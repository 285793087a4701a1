"""How deliveries keep what senders and recipients were promised: dates, hours and wishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lastmile.functions.exprs import as_of_ts, is_in, norm
from lastmile.sources.tables import Tables

SLOT_HOURS = {"morning": (7, 12), "afternoon": (12, 17), "evening": (17, 21)}


def delivery_rescheduled_history(t: Tables) -> DataFrame:
    """Every date change in the order made, with days moved and whether it misses the deadline.

    Changes of one delivery are few, so a window over each delivery numbers them.
    """
    orders = t.parcel_orders.select("order_id", "deadline_date")
    d = t.deliveries.select("delivery_id", "order_id").join(orders, "order_id", "left")
    moves = t.delivery_rescheduled.withColumnRenamed("original_delivery_id", "delivery_id").join(d, "delivery_id", "left")
    one = Window.partitionBy("delivery_id")
    seq = F.row_number().over(one.orderBy("created_at", "reschedule_id"))
    return moves.select(
        "reschedule_id", "delivery_id", "order_id", seq.alias("seq"), "reason", "old_scheduled_date", "new_scheduled_date",
        F.coalesce("new_time_slot", F.lit("anytime")).alias("new_time_slot"),
        F.coalesce("auto_scheduled", F.lit(False)).alias("auto_scheduled"),
        F.date_diff("new_scheduled_date", "old_scheduled_date").alias("days_moved"),
        (seq == F.count("*").over(one)).alias("is_latest"),
        (F.col("new_scheduled_date") > F.to_date("deadline_date")).alias("past_deadline"),
    )


def sla_report(t: Tables, as_of: str | None = None) -> DataFrame:
    """Orders per handling class and month that met, missed or still run against the promised hours."""
    completed = t.deliveries.filter(is_in("status", "completed"))
    arrived = completed.groupBy("order_id").agg(F.min("actual_delivery_time").alias("arrival"))
    categories = t.order_categories.select("category_id", "category_name", "max_delivery_hours")
    o = t.parcel_orders.select("order_id", "category_id", "order_date", "status").join(F.broadcast(categories), "category_id")
    due = F.col("order_date") + F.make_dt_interval(F.lit(0), F.col("max_delivery_hours"))
    is_open = is_in("status", "pending", "assigned", "in_transit")
    state = (
        F.when(F.col("arrival") <= due, "met").when(F.col("arrival").isNotNull(), "missed")
        .when(is_open & (as_of_ts(as_of) > due), "overdue").when(is_open, "running")
    )
    judged = o.join(arrived, "order_id", "left").withColumn("state", state).filter(F.col("state").isNotNull())
    out = judged.groupBy("category_id", F.to_date(F.trunc("order_date", "month")).alias("order_month"), "category_name").agg(
        *(F.count_if(F.col("state") == s).alias(s) for s in ("met", "missed", "overdue", "running")))
    done = F.col("met") + F.col("missed")
    met_pct = F.when(done > 0, F.round((F.col("met") * 100).cast(DecimalType(20, 0)) / done.cast(DecimalType(20, 0)), 1))
    return out.withColumn("met_pct", met_pct.cast(DecimalType(5, 1)))


def _seconds(text: str) -> Column:
    """Second of the day of 'HH:mm:ss' text, NULL for anything else."""
    valid = F.col(text).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    hour, minute, second = (F.substring(text, i, 2).try_cast("int") for i in (1, 4, 7))
    return F.when(valid, hour * 3600 + minute * 60 + second)


def preference_breaches(t: Tables) -> DataFrame:
    """Failed attempts outside the customer's hours, in their do-not-disturb time, or too many in a day."""
    wishes = t.customer_preferences.groupBy("customer_id").agg(F.max_by(
        F.struct("preferred_time_slot", "blackout_start", "blackout_end", "max_daily_attempts"),
        F.struct("updated_at", "preference_id")).alias("w")).select("customer_id", "w.*")
    owner = t.deliveries.select("delivery_id", "order_id").join(t.parcel_orders.select("order_id", "customer_id"), "order_id")
    same_day = Window.partitionBy("delivery_id", F.to_date("attempt_time")).orderBy("attempt_time", "attempt_id")
    attempts = t.delivery_attempts.select("attempt_id", "delivery_id", "attempt_time")
    attempts = attempts.withColumn("earlier", F.row_number().over(same_day) - 1)
    a = attempts.join(owner, "delivery_id").join(wishes, "customer_id")
    at = F.hour("attempt_time") * 3600 + F.minute("attempt_time") * 60 + F.second("attempt_time")
    outside = F.lit(False)
    for slot, (start, end) in SLOT_HOURS.items():
        outside = outside | ((norm("preferred_time_slot") == slot) & ~((at >= start * 3600) & (at < end * 3600)))
    start, end = _seconds("blackout_start"), _seconds("blackout_end")
    quiet = F.when(start < end, (at >= start) & (at < end)).when(start > end, (at >= start) | (at < end))
    out = a.select(
        "attempt_id", "delivery_id", "customer_id", F.coalesce(outside, F.lit(False)).alias("outside_slot"),
        F.coalesce(quiet, F.lit(False)).alias("in_blackout"),
        (F.col("earlier") >= F.coalesce("max_daily_attempts", F.lit(3))).alias("over_limit"),
    )
    return out.filter("outside_slot OR in_blackout OR over_limit")
