"""Reports and listings of the operations screens.

Listings with a row limit rank by a total order (always ending in the primary key), so the
first n rows are the same on every run; Spark plans them as a per-partition top-n merge.
Reports that need per-customer or per-order figures join pre-aggregated child tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from lastmile.functions.combine import mean_half_up, one_row
from lastmile.functions.exprs import (
    as_of_date,
    date_lit,
    enum_rank,
    grouped_half_even,
    grouped_whole,
    is_in,
    norm,
    rank_top,
)
from lastmile.operators import metrics, views
from lastmile.schema import AS_OF, SEVERITY, VEHICLE_TYPES
from lastmile.sources.tables import Tables


def dashboard_kpis(t: Tables, as_of: str | None = None) -> DataFrame:
    """Five headline counts at ``as_of``: orders, pending orders, deliveries scheduled that day
    (any status), failed attempts, and at-risk orders."""
    o = t.parcel_orders.agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(is_in("status", "pending")).alias("pending_orders")
    )
    d = t.deliveries.agg(F.count_if(F.col("scheduled_date") == as_of_date(as_of)).alias("deliveries_today"))
    a = t.delivery_attempts.agg(F.count(F.lit(1)).alias("failed_attempts"))
    r = views.at_risk_deliveries(t, as_of, sort=False).agg(F.count(F.lit(1)).alias("at_risk_orders"))
    out = one_row(o, d, a, r)
    return out.select(*[F.coalesce(c, F.lit(0)).cast(LongType()).alias(c) for c in out.columns])


def recent_orders(t: Tables, n: int | None = 30) -> DataFrame:
    """Newest orders with customer name, comma-grouped declared value and order day."""
    c = t.customers.select("customer_id", "customer_name")
    keys = t.parcel_orders.select("order_id", "customer_id", "order_date").join(c, "customer_id", "left_semi")
    ranked = rank_top(keys, [F.col("order_date").desc(), F.col("order_id").desc()], n).select("order_id", "rank")
    return t.parcel_orders.join(ranked, "order_id").join(c, "customer_id").select(
        "rank", "order_id", "customer_name", "recipient_name", "status",
        grouped_whole(F.coalesce("declared_value_vnd", F.lit(0))).alias("value_text"),
        F.to_date("order_date").alias("order_day"),
    ).orderBy("rank")


def pending_queue(t: Tables, as_of: str | None = None, n: int | None = 30) -> DataFrame:
    """Dispatch queue: pending orders, earliest deadline first, undated orders at the head."""
    pending = views.outstanding_orders(t, as_of).filter(F.col("status") == "pending")
    ranked = rank_top(pending, [F.col("deadline_date").asc_nulls_first(), F.col("order_id")], n)
    return ranked.select(
        "rank", "order_id", "customer_name", "recipient_name", "deadline_date", "hours_remaining",
        "is_fragile", "is_high_value",
    ).orderBy("rank")


def deliveries_on_date(t: Tables, day: str | None = None, active_only: bool = False) -> DataFrame:
    """One day's deliveries with customer and recipient, newest id first; optionally only the
    ones still scheduled or in progress. The day filter reaches the Parquet scan."""
    day_col = date_lit(day) if day is not None else as_of_date(AS_OF)
    d = t.deliveries.filter(F.col("scheduled_date") == day_col)
    if active_only:
        d = d.filter(is_in("status", "scheduled", "in_progress"))
    o = t.parcel_orders.select("order_id", "customer_id", "recipient_name", "delivery_address")
    c = t.customers.select("customer_id", "customer_name")
    return d.join(o, "order_id").join(c, "customer_id").select(
        "delivery_id", "order_id", "customer_name", "recipient_name", "delivery_address", "driver_name", "status"
    ).orderBy(F.col("delivery_id").desc())


def latest_failed_deliveries(t: Tables, n: int | None = 20) -> DataFrame:
    """Failed-attempt summary rows with the most recent last attempt first."""
    s = views.failed_attempts_summary(t)
    ranked = rank_top(
        s, [F.col("last_attempt_time").desc(), F.col("delivery_id"), F.col("last_failure_reason")], n
    )
    return ranked.select(
        "rank", "delivery_id", "order_id", "recipient_name", "recipient_phone", "total_attempts",
        "last_attempt_time", "last_failure_reason",
    ).orderBy("rank")


def attempt_log(t: Tables, delivery_id: int | None = None, n: int | None = 30) -> DataFrame:
    """Newest failed attempts overall (first n), or every attempt of one delivery by number."""
    cols = [
        "attempt_id", "delivery_id", "attempt_number", "attempt_time", "failure_reason",
        "contact_attempted", "next_attempt_scheduled",
    ]
    a = t.delivery_attempts
    if delivery_id is None:
        ranked = rank_top(a, [F.col("attempt_time").desc(), F.col("attempt_id").desc()], n)
    else:
        # One delivery's attempts: a small group, numbered by a window over that delivery only.
        w = Window.partitionBy("delivery_id").orderBy("attempt_number", "attempt_id")
        ranked = a.filter(F.col("delivery_id") == F.lit(delivery_id)).withColumn(
            "rank", F.row_number().over(w).cast(IntegerType())
        )
    return ranked.select("rank", *cols).orderBy("rank")


def top_at_risk(t: Tables, as_of: str | None = None, n: int | None = 20) -> DataFrame:
    """First n rows of the at-risk list in its own order ('high' before 'critical')."""
    r = views.at_risk_deliveries(t, as_of, sort=False)
    ranked = rank_top(r, views.at_risk_order(), n)
    return ranked.select(
        "rank", "order_id", "recipient_name", "deadline_date", "failed_attempts", "hours_until_deadline",
        "risk_level",
    ).orderBy("rank")


def issue_queue(t: Tables, pending: bool | None = None) -> DataFrame:
    """Issues with customer and report/resolve days, split into pending and resolved groups;
    within each, critical first, then newest report, then highest id."""
    i = t.order_issues.withColumn("is_pending", is_in("resolution", "pending"))
    if pending is not None:
        i = i.filter(F.col("is_pending") == F.lit(bool(pending)))
    sev = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), norm("severity")), F.lit(0))
    o = t.parcel_orders.select("order_id", "customer_id")
    c = t.customers.select("customer_id", "customer_name")
    out = i.join(o, "order_id").join(c, "customer_id").select(
        "issue_id", "order_id", "customer_name", "issue_type", "severity",
        sev.cast(IntegerType()).alias("severity_rank"), "resolution", "is_pending",
        F.to_date("reported_at").alias("reported_day"), F.to_date("resolved_at").alias("resolved_day"),
        "reported_at",
    )
    return out.orderBy(
        F.col("is_pending").desc(), F.col("severity_rank").desc(), F.col("reported_at").desc_nulls_last(),
        F.col("issue_id").desc(),
    ).drop("reported_at")


def _customer_scores(t: Tables) -> DataFrame:
    return metrics.customer_risk_level(t).select("customer_id", "success_rate", "risk_level")


def customer_search(t: Tables, keyword: str | None = None) -> DataFrame:
    """Customers whose name or phone contains ``keyword`` without regard to case or accents
    ('nguyen' finds 'Nguyễn'; '%' and '_' are plain characters), with success rate and risk."""
    c = t.customers
    if keyword is not None:
        kw = F.lit(keyword)
        hit = F.collate("customer_name", "UNICODE_CI_AI").contains(kw) | F.collate(
            "phone_number", "UNICODE_CI_AI"
        ).contains(kw)
        c = c.filter(F.coalesce(hit, F.lit(False)))
    out = c.select("customer_id", "customer_name", "phone_number", "city").join(
        _customer_scores(t), "customer_id", "left"
    )
    return out.orderBy(F.collate("customer_name", "UNICODE_CI_AI"), "customer_id")


def customer_risk_counts(t: Tables, keyword: str | None = None) -> DataFrame:
    """Counts of matching customers by risk band, for the search page header."""
    r = customer_search(t, keyword)
    return r.agg(
        F.count(F.lit(1)).cast(LongType()).alias("total"),
        F.count_if(F.col("risk_level") == "low").cast(LongType()).alias("low_count"),
        F.count_if(F.col("risk_level") == "medium").cast(LongType()).alias("medium_count"),
        F.count_if(F.col("risk_level").isin("high", "critical")).cast(LongType()).alias("high_or_critical_count"),
    )


def customer_profile(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Every customer column plus success rate and risk level."""
    c = t.customers
    if customer_id is not None:
        c = c.filter(F.col("customer_id") == F.lit(customer_id))
    return c.join(_customer_scores(t), "customer_id", "left").select(*t.customers.columns, "success_rate", "risk_level")


def _attempts_per_delivery(t: Tables) -> DataFrame:
    return t.delivery_attempts.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_a"))


def _issues_per_order(t: Tables) -> DataFrame:
    return t.order_issues.groupBy("order_id").agg(F.count(F.lit(1)).alias("_i"))


def customer_order_history(t: Tables, customer_id: int | None = None) -> DataFrame:
    """One row per order and each of its deliveries (NULL delivery when none), with counts as the
    order-history screen shows them.

    That screen joined attempts and issues side by side, multiplying them: with a attempts on
    the delivery and i issues on the order it showed a x max(i,1) attempts and i x max(a,1)
    issues. Both are computed from per-key counts instead of materialising the fan-out.
    """
    o = t.parcel_orders
    if customer_id is not None:
        o = o.filter(F.col("customer_id") == F.lit(customer_id))
    cat = F.broadcast(t.order_categories.select("category_id", "category_name"))
    d = t.deliveries.select(
        "order_id", "delivery_id", F.col("status").alias("delivery_status"), "scheduled_date"
    ).join(_attempts_per_delivery(t), "delivery_id", "left")
    rows = (
        o.join(cat, "category_id")
        .join(d, "order_id", "left")
        .join(_issues_per_order(t), "order_id", "left")
    )
    a = F.when(F.col("delivery_id").isNull(), F.lit(0)).otherwise(F.coalesce("_a", F.lit(0)))
    i = F.coalesce("_i", F.lit(0))
    out = rows.select(
        "customer_id", "order_id", "order_date", F.col("status").alias("order_status"), "declared_value_vnd",
        "category_name", "delivery_id", "delivery_status", "scheduled_date",
        (a * F.greatest(i, F.lit(1))).cast(LongType()).alias("attempt_count"),
        (i * F.greatest(a, F.lit(1))).cast(LongType()).alias("issue_count"),
    )
    return out.orderBy(F.col("order_date").desc(), "order_id", F.col("delivery_id").asc_nulls_first())


def customer_status_mix(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Order-history rows per customer and order status; an order with two deliveries counts twice."""
    h = customer_order_history(t, customer_id)
    return h.groupBy("customer_id", "order_status").agg(F.count(F.lit(1)).cast(LongType()).alias("row_count"))


def customer_risk_matrix(t: Tables) -> DataFrame:
    """Per customer with orders: order, outcome and attempt counts, value in millions, rate, risk.

    The matrix is defined over orders joined to deliveries to attempts before summing, so each order's
    delivered/failed flags and value are weighted by w = sum over its deliveries of
    max(attempts, 1), or 1 with no delivery. The weights are computed per order, not by fan-out.
    Sorted by risk label as text (descending), then failed, then id.
    """
    per_delivery = t.deliveries.select("delivery_id", "order_id").join(
        _attempts_per_delivery(t), "delivery_id", "left"
    )
    per_order_d = per_delivery.groupBy("order_id").agg(
        F.sum(F.greatest(F.coalesce("_a", F.lit(0)), F.lit(1))).alias("_w"),
        F.sum(F.coalesce("_a", F.lit(0))).alias("_att"),
    )
    s = norm("status")
    pending = t.order_issues.filter(is_in("resolution", "pending")).groupBy("order_id").agg(F.count(F.lit(1)).alias("_p"))
    o = (
        t.parcel_orders.select("order_id", "customer_id", "status", "declared_value_vnd")
        .join(per_order_d, "order_id", "left")
        .join(pending, "order_id", "left")
    )
    w = F.coalesce("_w", F.lit(1))
    per_cust = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(s == "delivered").alias("_delivered_orders"),
        F.sum(F.coalesce("_p", F.lit(0))).alias("_pending"),
        F.sum(F.when(s == "delivered", w).otherwise(0)).alias("delivered"),
        F.sum(F.when(s == "failed", w).otherwise(0)).alias("failed"),
        F.sum(F.coalesce("_att", F.lit(0))).alias("total_attempts"),
        F.sum(w.cast(DecimalType(20, 0)) * F.coalesce("declared_value_vnd", F.lit(0)).cast(DecimalType(20, 0)))
        .alias("_value"),
    )
    c = t.customers.select("customer_id", "customer_name")
    rate = metrics.success_rate(F.col("_delivered_orders"), F.col("total_orders"))
    out = c.join(per_cust, "customer_id").withColumn("success_rate", rate).withColumn(
        "risk_level", metrics.risk_label(F.col("success_rate"), F.col("_pending"))
    )
    out = out.select(
        "customer_id", "customer_name",
        F.col("total_orders").cast(LongType()).alias("total_orders"),
        F.col("delivered").cast(LongType()).alias("delivered"),
        F.col("failed").cast(LongType()).alias("failed"),
        F.col("total_attempts").cast(LongType()).alias("total_attempts"),
        F.round(F.col("_value").cast(DecimalType(38, 0)) / F.lit(1_000_000), 2).cast(DecimalType(20, 2))
        .alias("value_millions"),
        "success_rate", "risk_level",
    )
    return out.orderBy(F.col("risk_level").desc(), F.col("failed").desc(), "customer_id")


def customer_risk_overview(t: Tables) -> DataFrame:
    """One portfolio row over the risk matrix: customers per level and the unweighted mean rate."""
    m = customer_risk_matrix(t)
    lvl = F.col("risk_level")
    return m.agg(
        F.count(F.lit(1)).cast(LongType()).alias("customers"),
        F.count_if(lvl == "low").cast(LongType()).alias("low"),
        F.count_if(lvl == "medium").cast(LongType()).alias("medium"),
        F.count_if(lvl == "high").cast(LongType()).alias("high"),
        F.count_if(lvl == "critical").cast(LongType()).alias("critical"),
        F.count_if(lvl.isin("high", "critical")).cast(LongType()).alias("high_or_critical"),
        F.avg(F.col("success_rate").cast("double")).alias("mean_success_rate"),
    )


def customers_needing_attention(t: Tables) -> DataFrame:
    """High and critical customers of the risk matrix, most failed orders first."""
    m = customer_risk_matrix(t)
    return m.filter(F.col("risk_level").isin("high", "critical")).orderBy(F.col("failed").desc(), "customer_id")


def invoices(t: Tables, as_of: str | None = None, order_id: int | None = None) -> DataFrame:
    """Invoice per order with known customer and category.

    surcharge = declared value x category rate / 100 (exact decimals); total = surcharge + all
    the order's delivery expenses. The goods value itself is not billed. The total is shown
    rounded half to even, as the billing screen formats it.
    """
    o = t.parcel_orders
    if order_id is not None:
        o = o.filter(F.col("order_id") == F.lit(order_id))
    c = t.customers.select("customer_id", "customer_name", F.col("phone_number").alias("customer_phone"))
    cat = F.broadcast(t.order_categories.select("category_id", "category_name", "surcharge_rate"))
    exp = views.order_expense_totals(t).select("order_id", "total_expense_vnd")
    j = o.join(c, "customer_id").join(cat, "category_id").join(exp, "order_id", "left")
    value = F.coalesce("declared_value_vnd", F.lit(0)).cast(LongType())
    surcharge = (
        value.cast(DecimalType(20, 0)) * F.col("surcharge_rate") * F.lit(0.01).cast(DecimalType(3, 2))
    ).cast(DecimalType(24, 4))
    expense_total = F.coalesce("total_expense_vnd", F.lit(0)).cast(DecimalType(22, 2))
    out = j.select(
        "order_id",
        F.format_string("INV-%05d", F.col("order_id")).alias("invoice_number"),
        as_of_date(as_of).alias("issue_date"),
        "customer_name", "customer_phone", "recipient_name", "recipient_phone",
        F.coalesce(F.substring("delivery_address", 1, 55), F.lit("")).alias("address_short"),
        "category_name", value.alias("declared_value"), "surcharge_rate",
        surcharge.alias("surcharge"), expense_total.alias("expense_total"),
    )
    out = out.withColumn("total", (F.col("surcharge") + F.col("expense_total")).cast(DecimalType(25, 4)))
    return out.withColumn("total_text", F.concat(grouped_half_even("total"), F.lit(" VND")))


def order_list(t: Tables, status: str | None = None, customer_id: int | None = None,
               n: int | None = 200) -> DataFrame:
    """Order listing with customer, category, value and deadline day, newest first."""
    o = t.parcel_orders
    if status is not None:
        o = o.filter(norm("status") == F.lit(status))
    if customer_id is not None:
        o = o.filter(F.col("customer_id") == F.lit(customer_id))
    c = t.customers.select("customer_id", "customer_name")
    cat = F.broadcast(t.order_categories.select("category_id", "category_name"))
    keys = o.select("order_id", "customer_id", "category_id", "order_date")
    keys = keys.join(cat, "category_id", "left_semi").join(c, "customer_id", "left_semi")
    ranked = rank_top(keys, [F.col("order_date").desc(), F.col("order_id").desc()], n).select("order_id", "rank")
    return t.parcel_orders.join(ranked, "order_id").join(c, "customer_id").join(cat, "category_id").select(
        "rank", "order_id", "customer_name", "category_name", "status", "recipient_name",
        grouped_whole(F.coalesce("declared_value_vnd", F.lit(0))).alias("value_text"),
        F.to_date("deadline_date").alias("deadline_day"),
    ).orderBy("rank")


def delivery_list(t: Tables, active_only: bool = False, n: int | None = 200) -> DataFrame:
    """Deliveries with order and vehicle, latest scheduled first; or the head of the current schedule."""
    cols = ["rank", "delivery_id", "order_id", "recipient_name", "license_plate", "driver_name", "scheduled_date", "status"]
    if active_only:
        sched = views.current_schedule(t).select(
            "delivery_id", "order_id", "recipient_name", "license_plate", "driver_name", "scheduled_date"
        )
        sched = sched.join(t.deliveries.select("delivery_id", "status"), "delivery_id")
        ranked = rank_top(sched, [F.col("scheduled_date"), F.col("delivery_id")], n)
        return ranked.select(*cols).orderBy("rank")
    o, v = t.parcel_orders.select("order_id", "recipient_name"), t.vehicles.select("vehicle_id", "license_plate")
    keys = t.deliveries.select("delivery_id", "order_id", "vehicle_id", "scheduled_date")
    keys = keys.join(o, "order_id", "left_semi").join(v, "vehicle_id", "left_semi")
    ranked = rank_top(keys, [F.col("scheduled_date").desc(), F.col("delivery_id").desc()], n).select("delivery_id", "rank")
    d = t.deliveries.select("delivery_id", "order_id", "vehicle_id", "driver_name", "scheduled_date", "status")
    return d.join(ranked, "delivery_id").join(o, "order_id").join(v, "vehicle_id").select(*cols).orderBy("rank")


def delivery_timeline(t: Tables, delivery_id: int | None = None,
                      reschedules: DataFrame | None = None) -> DataFrame:
    """Event list per delivery in four blocks that are not interleaved by time:
    1 assignment, 2 failed attempts by time, 3 reschedules by time, 4 current status.

    ``reschedules`` replaces the stored reschedule rows, e.g. by those a workflow has just written.
    Events of one delivery are numbered by a window over that delivery only.
    """
    d = t.deliveries.join(t.vehicles.select("vehicle_id"), "vehicle_id")
    if delivery_id is not None:
        d = d.filter(F.col("delivery_id") == F.lit(delivery_id))
    ev_cols = ["delivery_id", "block", "event", "event_time", "event_day", "detail", "_src"]
    ts_null = F.lit(None).cast("timestamp_ntz")
    assigned = d.select(
        "delivery_id", F.lit(1).alias("block"), F.lit("assigned").alias("event"), ts_null.alias("event_time"),
        F.col("scheduled_date").alias("event_day"), F.lit(None).cast(StringType()).alias("detail"),
        F.col("delivery_id").alias("_src"),
    )
    keys = d.select("delivery_id")
    attempts = t.delivery_attempts.join(keys, "delivery_id", "left_semi").select(
        "delivery_id", F.lit(2).alias("block"), F.lit("failed_attempt").alias("event"),
        F.col("attempt_time").alias("event_time"), F.to_date("attempt_time").alias("event_day"),
        F.col("failure_reason").alias("detail"), F.col("attempt_id").alias("_src"),
    )
    moved = (t.delivery_rescheduled if reschedules is None else reschedules).withColumnRenamed(
        "original_delivery_id", "delivery_id").join(keys, "delivery_id", "left_semi").select(
        "delivery_id", F.lit(3).alias("block"), F.lit("rescheduled").alias("event"),
        F.col("created_at").alias("event_time"), F.col("new_scheduled_date").alias("event_day"),
        F.col("reason").alias("detail"), F.col("reschedule_id").alias("_src"),
    )
    status = d.select(
        "delivery_id", F.lit(4).alias("block"), F.lit("status").alias("event"), ts_null.alias("event_time"),
        F.lit(None).cast(DateType()).alias("event_day"), F.upper("status").alias("detail"),
        F.col("delivery_id").alias("_src"),
    )
    blocks = [assigned, attempts, moved, status]
    ev = blocks[0].select(*ev_cols)
    for b in blocks[1:]:
        ev = ev.unionByName(b.select(*ev_cols))
    w = Window.partitionBy("delivery_id").orderBy("block", F.col("event_time").asc_nulls_first(), "_src")
    out = ev.withColumn("seq", F.row_number().over(w).cast(IntegerType()))
    return out.select("delivery_id", "seq", "block", "event", "event_time", "event_day", "detail").orderBy(
        "delivery_id", "seq"
    )


def tracking_status(t: Tables, delivery_id: int | None = None) -> DataFrame:
    """Per delivery: driver, plate, recipient, 60-character address and a tracking state."""
    d = t.deliveries
    if delivery_id is not None:
        d = d.filter(F.col("delivery_id") == F.lit(delivery_id))
    j = d.join(t.parcel_orders.select("order_id", "recipient_name", "delivery_address"), "order_id").join(
        t.vehicles.select("vehicle_id", "license_plate"), "vehicle_id"
    )
    s = norm("status")
    state = (
        F.when(s == "scheduled", "not_departed")
        .when(s == "completed", "finished")
        .when(s.isin("failed", "returned"), "no_signal")
        .when(s == "in_progress", "trackable")
    )
    return j.select(
        "delivery_id", "driver_name", "driver_phone", "license_plate", "recipient_name",
        F.substring("delivery_address", 1, 60).alias("address_short"), "status", state.alias("tracking_state"),
    )


def report_kpis(t: Tables) -> DataFrame:
    """Mean completed-delivery cost, completed deliveries and pending issues, as one row."""
    a = metrics.avg_delivery_cost(t)
    d = t.deliveries.agg(F.count_if(is_in("status", "completed")).cast(LongType()).alias("completed_deliveries"))
    i = t.order_issues.agg(F.count_if(is_in("resolution", "pending")).cast(LongType()).alias("pending_issues"))
    return one_row(a, d, i)


def orders_by_status(t: Tables) -> DataFrame:
    """Order count and comma-grouped total declared value per normalised status."""
    return t.parcel_orders.groupBy(norm("status").alias("status")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("order_count"),
        grouped_whole(F.coalesce(F.sum("declared_value_vnd"), F.lit(0))).alias("total_value_text"),
    )


def expenses_by_type(t: Tables) -> DataFrame:
    """Expense count, sum and exact mean (half up, 2 decimals) per normalised type; largest sum first."""
    e = t.expenses.groupBy(norm("expense_type").alias("expense_type")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("expense_count"),
        F.sum("amount").cast(DecimalType(22, 2)).alias("total_amount"),
        F.count("amount").alias("_n"),
    )
    return e.select(
        "expense_type", "expense_count", "total_amount",
        mean_half_up(F.col("total_amount"), F.col("_n"), 2, 16).alias("avg_amount"),
    ).orderBy(F.col("total_amount").desc_nulls_last(), "expense_type")


def vehicle_utilisation(t: Tables) -> DataFrame:
    """Fleet with each vehicle's delivery count, busiest first."""
    v = t.vehicles.select("vehicle_id", "license_plate", "vehicle_type", "availability")
    return v.join(metrics.deliveries_per_vehicle(t), "vehicle_id").orderBy(
        F.col("delivery_count").desc(), "vehicle_id"
    )


def top_cost_orders(t: Tables, n: int | None = 10) -> DataFrame:
    """Orders with the highest total delivery expenses."""
    c = views.cost_per_order(t)
    ranked = rank_top(c, [F.col("total_expense_vnd").desc(), F.col("order_id")], n)
    return ranked.select(
        "rank", "order_id", "recipient_name", "order_status", "total_expense_vnd", "expense_count"
    ).orderBy("rank")


def rating_summary(t: Tables) -> DataFrame:
    """Exact means (half up, 2 decimals) of the three scores and of each rating's average score,
    over ratings whose three scores are present and within 1-5; NULL means when none qualify."""
    scores = ["order_condition", "driver_service", "delivery_time"]
    ok = F.lit(True)
    for s in scores:
        ok = ok & F.coalesce(F.col(s).between(1, 5), F.lit(False))
    r = t.delivery_ratings.filter(ok)
    avg3 = F.round(
        (F.col("order_condition") + F.col("driver_service") + F.col("delivery_time")).cast(DecimalType(10, 0))
        / F.lit(3), 2
    ).cast(DecimalType(3, 2))
    r = r.withColumn("_avg", avg3)
    agg = r.agg(
        *[F.sum(s).alias(f"_s_{s}") for s in scores],
        F.sum("_avg").alias("_s_avg"),
        F.count(F.lit(1)).alias("rating_count"),
    )
    n = F.col("rating_count")
    return agg.select(
        *[mean_half_up(F.col(f"_s_{s}"), n, 2, 5).alias(f"avg_{s}") for s in scores],
        mean_half_up(F.col("_s_avg"), n, 2, 5).alias("avg_average_score"),
        n.cast(LongType()).alias("rating_count"),
    )


def expense_ledger(t: Tables, n: int | None = 200) -> DataFrame:
    """Recent expense lines with their order's recipient and a comma-grouped amount."""
    d, o = t.deliveries.select("delivery_id", "order_id"), t.parcel_orders.select("order_id", "recipient_name")
    keys = t.expenses.select("expense_id", "delivery_id", "expense_date")
    keys = keys.join(d.join(o, "order_id", "left_semi"), "delivery_id", "left_semi")
    ranked = rank_top(keys, [F.col("expense_date").desc_nulls_last(), F.col("expense_id").desc()], n).select("expense_id", "rank")
    return t.expenses.join(ranked, "expense_id").join(d, "delivery_id").join(o, "order_id").select(
        "rank", "expense_id", "delivery_id", "recipient_name", "expense_type",
        grouped_whole("amount").alias("amount_text"), "description", "expense_date",
    ).orderBy("rank")


def vehicle_list(t: Tables, availability: str | None = None) -> DataFrame:
    """The fleet, optionally one availability, in declared vehicle type order, then id."""
    v = t.vehicles
    if availability is not None:
        v = v.filter(norm("availability") == F.lit(availability))
    return v.orderBy(enum_rank("vehicle_type", VEHICLE_TYPES), "vehicle_id")


def preference_list(t: Tables, n: int | None = 100) -> DataFrame:
    """Most recently updated delivery preferences with the customer's name."""
    p = t.customer_preferences.join(t.customers.select("customer_id", "customer_name"), "customer_id")
    ranked = rank_top(p, [F.col("updated_at").desc(), F.col("preference_id").desc()], n)
    return ranked.select(
        "rank", "preference_id", "customer_id", "customer_name", "preferred_time_slot", "contact_method",
        "max_daily_attempts", "updated_at",
    ).orderBy("rank")


def post_load_row_counts(t: Tables, as_of: str | None = None) -> DataFrame:
    """Rows of each stored table (copies included) and of four derived views, in one job."""
    from lastmile.schema import DOMAIN_TABLES

    parts = [t.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
             for name in DOMAIN_TABLES]
    derived = {
        "cost_per_order": views.cost_per_order(t),
        "failed_attempts_summary": views.failed_attempts_summary(t),
        "at_risk_deliveries": views.at_risk_deliveries(t, as_of, sort=False),
        "customer_order_summary": t.customers,  # one row per customer by definition
    }
    parts += [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(k).alias("object_name"), "row_count")
              for k, df in derived.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("object_name", F.col("row_count").cast(LongType()))
