"""Customer notification outbox: title and body for delivery events, as a table.

Events come from the tables themselves: every delivery gives an 'assigned' event, every failed
attempt with a next attempt a 'rescheduled' event, every completed delivery a 'delivered' event
and every issue raised by a driver at high or critical severity an 'escalated' event. A
messaging service can read the outbox and send; nothing is sent from here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.exprs import blank, is_in, norm
from lastmile.sources.tables import Tables

# Message texts, unaccented as the SMS gateway expects.
NO_NAME = "ban"
HOURS = {"morning": "buoi sang", "afternoon": "buoi chieu", "evening": "buoi toi"}


def _s(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def message(event: str, oid: Column, name: Column, **f: Column) -> tuple[Column, Column]:
    """Title and body of one event: what happened to the parcel and what comes next.

    A missing or blank name is replaced by a plain form of address, and an event without a text of
    its own gets a general one.
    """
    say = lambda text, *values: F.format_string(text, *values)
    hello = say("Chao %s! ", F.when(blank(name), NO_NAME).otherwise(F.trim(name)))
    if event == "assigned":
        driver = F.when(blank(f["driver"]), "Tai xe").otherwise(say("Tai xe %s", f["driver"]))
        return say("Buu kien %s: da co tai xe", _s(oid)), F.concat(hello, driver, say(" se mang buu kien %s den vao ngay %s.", _s(oid), _s(f["date"])))
    if event == "rescheduled":
        hours = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in HOURS.items() for x in kv]), F.coalesce(norm(f["slot"]), F.lit(""))), F.lit("trong ngay"))
        return say("Buu kien %s: doi ngay giao", _s(oid)), F.concat(hello, say("Lan giao vua roi khong thanh (%s). Chung toi se quay lai luc %s, %s.", _s(f["reason"]), _s(f["new_time"]), hours))
    if event == "delivered":
        return say("Buu kien %s: da den noi", _s(oid)), F.concat(hello, say("Nguoi nhan da cam buu kien %s luc %s. Cam on ban.", _s(oid), _s(f["time"])))
    if event == "escalated":
        return say("Buu kien %s: dang kiem tra", _s(oid)), F.concat(hello, say("Tai xe bao van de voi buu kien %s (%s). Nhan vien se goi cho ban.", _s(oid), _s(f["reason"])))
    return say("Buu kien %s: tin moi", _s(oid)), F.concat(hello, say("Buu kien %s vua duoc cap nhat.", _s(oid)))


def notifications_outbox(t: Tables) -> DataFrame:
    """One outbox row per customer-facing event: event, ids, event time, title and body."""
    o = t.parcel_orders.select("order_id", "customer_id")
    c = t.customers.select("customer_id", "customer_name")
    d = t.deliveries.join(o, "order_id", "left").join(c, "customer_id", "left")
    when_fmt = "dd/MM/yyyy HH:mm"

    def row(df: DataFrame, event: str, ts: Column, key: Column, **f: Column) -> DataFrame:
        title, body = message(event, F.col("order_id"), F.col("customer_name"), **f)
        return df.select(
            F.lit(event).alias("event"), key.cast("long").alias("source_id"), "order_id",
            F.col("customer_id"), ts.cast("timestamp_ntz").alias("event_time"),
            title.alias("title"), body.alias("body"),
        )

    assigned = row(d, "assigned", F.col("created_at"), F.col("delivery_id"),
                   driver=F.col("driver_name"), date=F.col("scheduled_date"))
    delivered = row(d.filter(is_in("status", "completed")), "delivered", F.col("actual_delivery_time"),
                    F.col("delivery_id"), time=F.date_format("actual_delivery_time", when_fmt))
    prefs = t.customer_preferences.groupBy("customer_id").agg(
        F.max_by("preferred_time_slot", F.struct("updated_at", "preference_id")).alias("slot")
    )
    a = t.delivery_attempts.filter(F.col("next_attempt_scheduled").isNotNull()).join(
        d.select("delivery_id", "order_id", "customer_id", "customer_name"), "delivery_id"
    ).join(prefs, "customer_id", "left")
    rescheduled = row(a, "rescheduled", F.col("attempt_time"), F.col("attempt_id"),
                      reason=F.col("failure_reason"), new_time=F.date_format("next_attempt_scheduled", when_fmt),
                      slot=F.col("slot"))
    i = t.order_issues.filter(is_in("reported_by", "driver") & is_in("severity", "high", "critical"))
    i = i.join(o, "order_id", "left").join(c, "customer_id", "left")
    escalated = row(i, "escalated", F.col("reported_at"), F.col("issue_id"), reason=F.col("issue_type"))
    return assigned.unionByName(rescheduled).unionByName(delivered).unionByName(escalated)
