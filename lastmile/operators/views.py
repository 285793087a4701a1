"""The seven standing views of the back office, as DataFrame functions.

Each takes a :class:`~lastmile.sources.tables.Tables` bundle and returns a lazy DataFrame; the
listing views end with the view's own sort, which Spark performs as a distributed range sort.
Child tables are aggregated to one row per parent key before any join, so no join multiplies
rows and every shuffle carries partially aggregated data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from lastmile.functions.exprs import (
    as_of_ts,
    enum_rank,
    grouped_whole,
    is_in,
    norm,
    rate_pct,
    whole_hours,
)
from lastmile.schema import VEHICLE_TYPES
from lastmile.sources.tables import Tables


def current_schedule(t: Tables) -> DataFrame:
    """Deliveries still scheduled or on the road, with order, vehicle and category details.

    Status is compared trimmed and lower-cased and reported in that canonical form. Deliveries
    whose order, vehicle or category is missing drop out (inner joins). Sorted by day, then id.
    """
    d = t.deliveries.filter(is_in("status", "scheduled", "in_progress")).select(
        "delivery_id", "scheduled_date", "driver_name", "driver_phone",
        norm("status").alias("delivery_status"), "order_id", "vehicle_id",
    )
    o = t.parcel_orders.select(
        "order_id", "recipient_name", "recipient_phone", "delivery_address",
        "is_fragile", "is_high_value", "category_id",
    )
    v = t.vehicles.select("vehicle_id", "license_plate", "vehicle_type")
    # Five handling classes: a fixed-size dimension, always broadcast.
    c = F.broadcast(t.order_categories.select("category_id", "category_name"))
    out = d.join(o, "order_id").join(v, "vehicle_id").join(c, "category_id")
    return out.select(
        "delivery_id", "scheduled_date", "driver_name", "driver_phone", "delivery_status",
        "order_id", "recipient_name", "recipient_phone", "delivery_address", "is_fragile",
        "is_high_value", "license_plate", "vehicle_type", "category_name",
    ).orderBy("scheduled_date", "delivery_id")


def order_expense_totals(t: Tables) -> DataFrame:
    """Per order id: sum of expense amounts (NULL as 0) and number of expense rows over all deliveries.

    Expenses are first summed per delivery, so the join to deliveries carries one row per delivery.
    """
    per_delivery = t.expenses.groupBy("delivery_id").agg(
        F.sum(F.coalesce("amount", F.lit(0).cast(DecimalType(12, 2)))).alias("_amt"),
        F.count(F.lit(1)).alias("_cnt"),
    )
    return (
        t.deliveries.select("delivery_id", "order_id")
        .join(per_delivery, "delivery_id")
        .groupBy("order_id")
        .agg(F.sum("_amt").alias("total_expense_vnd"), F.sum("_cnt").alias("expense_count"))
    )


def cost_per_order(t: Tables) -> DataFrame:
    """Expense total and count for every order; 0 and 0 for an order without expenses."""
    totals = order_expense_totals(t)
    o = t.parcel_orders.select(
        "order_id", "recipient_name", F.col("status").alias("order_status"),
        "declared_value_vnd", "is_fragile", "is_high_value",
    )
    return o.join(totals, "order_id", "left").select(
        "order_id", "recipient_name", "order_status", "declared_value_vnd", "is_fragile", "is_high_value",
        F.coalesce("total_expense_vnd", F.lit(0)).cast(DecimalType(22, 2)).alias("total_expense_vnd"),
        F.coalesce("expense_count", F.lit(0)).cast(LongType()).alias("expense_count"),
    )


def outstanding_orders(t: Tables, as_of: str | None = None) -> DataFrame:
    """Pending or assigned orders of known customers with signed whole hours to the deadline.

    Hours truncate toward zero, so 45 minutes overdue is 0 and 61 minutes overdue is -1. Sorted
    by deadline with undated orders first, then order id.
    """
    o = t.parcel_orders.filter(is_in("status", "pending", "assigned"))
    cu = t.customers.select("customer_id", "customer_name", F.col("phone_number").alias("customer_phone"))
    out = o.join(cu, "customer_id").select(
        "order_id", "order_date", "deadline_date", norm("status").alias("status"),
        "recipient_name", "recipient_phone", "delivery_address", "is_fragile", "is_high_value",
        "customer_name", "customer_phone",
        whole_hours(as_of_ts(as_of), F.col("deadline_date")).cast(LongType()).alias("hours_remaining"),
    )
    return out.orderBy(F.col("deadline_date").asc_nulls_first(), "order_id")


def available_vehicles(t: Tables) -> DataFrame:
    """Vehicles free for assignment, in declared type order (unknown types last), then id."""
    v = t.vehicles.filter(is_in("availability", "available"))
    return v.select(
        "vehicle_id", "vehicle_type", "license_plate", "max_weight_kg", "max_value_vnd", "can_carry_fragile"
    ).orderBy(enum_rank("vehicle_type", VEHICLE_TYPES), "vehicle_id")


def failed_attempts_summary(t: Tables) -> DataFrame:
    """For failed deliveries: attempt count and latest facts per delivery *and* failure reason.

    The reason is a grouping key, so a delivery that failed for two reasons gives two rows, each
    counting only its own attempts (the summary is defined that way on purpose).
    """
    d = t.deliveries.filter(is_in("status", "failed")).select("delivery_id", "order_id")
    o = t.parcel_orders.select("order_id", "recipient_name", "recipient_phone", "delivery_address")
    a = t.delivery_attempts.groupBy("delivery_id", "failure_reason").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.max("attempt_number").alias("last_attempt_number"),
        F.max("attempt_time").alias("last_attempt_time"),
        F.max("next_attempt_scheduled").alias("next_scheduled"),
    )
    return d.join(o, "order_id").join(a, "delivery_id").select(
        "delivery_id", "order_id", "recipient_name", "recipient_phone", "delivery_address",
        "total_attempts", "last_attempt_number", "last_attempt_time", "next_scheduled",
        F.col("failure_reason").alias("last_failure_reason"),
    )


def attempts_per_order(t: Tables) -> DataFrame:
    """Distinct failed attempts per order id, over all of the order's deliveries."""
    per_delivery = t.delivery_attempts.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        t.deliveries.select("delivery_id", "order_id")
        .join(per_delivery, "delivery_id")
        .groupBy("order_id")
        .agg(F.sum("_n").alias("failed_attempts"))
    )


def at_risk_deliveries(t: Tables, as_of: str | None = None, sort: bool = True) -> DataFrame:
    """Open orders at risk: 2+ failed attempts, fragile and high value, or 0-6 whole hours left.

    Open means status (trimmed, lower-cased) other than delivered, returned or failed. The label
    is 'critical' for 2+ attempts and 'high' otherwise: every listed row matches an earlier arm
    of the labelling rule, so 'medium' never occurs. Because labels sort as text, descending order
    puts 'high' before 'critical'; that is the listing order.
    """
    o = t.parcel_orders.filter(~is_in("status", "delivered", "returned", "failed"))
    att = attempts_per_order(t)
    h = whole_hours(as_of_ts(as_of), F.col("deadline_date"))
    fa = F.coalesce(F.col("failed_attempts"), F.lit(0)).cast(LongType())
    out = (
        o.join(att, "order_id", "left")
        .withColumn("failed_attempts", fa)
        .withColumn("hours_until_deadline", h.cast(LongType()))
        .filter(
            (F.col("failed_attempts") >= 2)
            | (F.coalesce(F.col("is_fragile") & F.col("is_high_value"), F.lit(False)))
            | (F.col("hours_until_deadline").between(0, 6) & F.col("deadline_date").isNotNull())
        )
        .select(
            "order_id", "recipient_name", "recipient_phone", "delivery_address", "deadline_date",
            "is_fragile", "is_high_value", F.col("status").alias("order_status"), "failed_attempts",
            "hours_until_deadline",
            F.when(F.col("failed_attempts") >= 2, "critical").otherwise("high").alias("risk_level"),
        )
    )
    return out.orderBy(*at_risk_order()) if sort else out


def at_risk_order() -> list:
    """Listing order of the at-risk view: label text descending, deadline (undated first), id."""
    return [F.col("risk_level").desc(), F.col("deadline_date").asc_nulls_first(), F.col("order_id")]


def customer_order_summary(t: Tables) -> DataFrame:
    """Per customer: order counts by outcome, success % to one decimal and formatted total value.

    A customer without orders has total 0 and NULL counts and rate (the summary's defined
    behaviour, unlike the success-rate metric, which gives 0.0). Lowest success first.
    """
    s = norm("status")
    per_cust = t.parcel_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(s == "delivered").alias("delivered_count"),
        F.count_if(s == "failed").alias("failed_count"),
        F.count_if(s == "returned").alias("returned_count"),
        F.count_if(s.isin("pending", "assigned", "in_transit")).alias("active_count"),
        F.sum("declared_value_vnd").alias("_value"),
    )
    c = t.customers.select("customer_id", "customer_name", "phone_number", "city")
    out = c.join(per_cust, "customer_id", "left").select(
        "customer_id", "customer_name", "phone_number", "city",
        F.coalesce("total_orders", F.lit(0)).cast(LongType()).alias("total_orders"),
        "delivered_count", "failed_count", "returned_count", "active_count",
        rate_pct(F.col("delivered_count"), F.col("total_orders")).alias("success_rate_pct"),
        grouped_whole(F.coalesce("_value", F.lit(0))).alias("total_value_vnd"),
    )
    return out.orderBy(F.col("success_rate_pct").asc_nulls_first(), "customer_id")
