"""What is on the road: driver sheets by day, and records that contradict their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.exprs import as_of_date, enum_rank, is_in, norm
from lastmile.operators.workflows import latest_preference
from lastmile.sources.tables import Tables

SLOTS = ["morning", "afternoon", "evening", "anytime"]


def run_sheets(t: Tables, as_of: str | None = None) -> DataFrame:
    """One row per open delivery, by the day and slot in which it is really due.

    The last date change decides on both; without one, the planned day and the slot that the order's customer
    prefers. ``stop`` numbers a vehicle's rows of a day by slot. ``clash``: the vehicle has several that day, where one
    is allowed. ``overdue``: the day has passed. ``next_attempt`` is the number that a failed trip would get. Deliveries
    of unknown orders stay, without recipient.
    """
    moved = t.delivery_rescheduled.groupBy(F.col("original_delivery_id").alias("delivery_id")).agg(
        F.max_by(F.struct("new_scheduled_date", "new_time_slot"), F.struct("created_at", "reschedule_id")).alias("moved"))
    failed = t.delivery_attempts.groupBy("delivery_id").agg(F.max("attempt_number").alias("failed"))
    orders = t.parcel_orders.select("order_id", "customer_id", "recipient_name", "recipient_phone", "delivery_address")
    due = t.deliveries.filter(is_in("status", "scheduled", "in_progress")).select("delivery_id", "vehicle_id", "order_id", "driver_name", "scheduled_date")
    due = due.join(moved, "delivery_id", "left").join(failed, "delivery_id", "left").join(orders, "order_id", "left")
    due = due.join(latest_preference(t), "customer_id", "left")
    slot = norm(F.when(F.col("moved").isNull(), F.col("preferred_time_slot")).otherwise(F.col("moved.new_time_slot")))
    due = due.withColumn("run_date", F.coalesce("moved.new_scheduled_date", "scheduled_date")).withColumn(
        "time_slot", F.when(slot.isin(SLOTS), slot).otherwise("anytime"))
    # A vehicle has few deliveries a day.
    sheet = Window.partitionBy("vehicle_id", "run_date")
    return due.select(
        "delivery_id", "vehicle_id", "run_date",
        F.row_number().over(sheet.orderBy(enum_rank("time_slot", SLOTS), "delivery_id")).alias("stop"),
        "time_slot", "driver_name", "order_id", "recipient_name", "recipient_phone", "delivery_address",
        (F.coalesce("failed", F.lit(0)) + 1).cast("int").alias("next_attempt"),
        (F.count("*").over(sheet) > 1).alias("clash"), (F.col("run_date") < as_of_date(as_of)).alias("overdue"))


def state_conflicts(t: Tables) -> DataFrame:
    """Orders and vehicles in a state that their deliveries contradict; the first conflict that applies.

    Orders: not_marked_delivered, never_delivered, no_open_delivery (assigned parcels that no trip will bring) and
    still_on_the_road. Vehicles: idle_in_use. ``delivery_id`` is the lowest delivery that shows the conflict, if one does.
    """
    is_open = is_in("status", "scheduled", "in_progress")
    trips = t.deliveries.groupBy("order_id").agg(
        F.min(F.when(is_in("status", "completed"), F.col("delivery_id"))).alias("completed"),
        F.min(F.when(is_open, F.col("delivery_id"))).alias("open"))
    orders = t.parcel_orders.select("order_id", norm("status").alias("state")).join(trips, "order_id", "left")
    delivered = F.coalesce(F.col("state") == "delivered", F.lit(False))
    conflict = (
        F.when(F.col("completed").isNotNull() & ~delivered, "not_marked_delivered")
        .when(F.col("completed").isNull() & delivered, "never_delivered")
        .when(F.col("state").isin("assigned", "in_transit") & F.col("open").isNull(), "no_open_delivery")
        .when(F.col("state").isin("pending", "failed", "returned") & F.col("open").isNotNull(), "still_on_the_road"))
    shown = F.when(F.col("conflict") == "not_marked_delivered", F.col("completed")).when(F.col("conflict") == "still_on_the_road", F.col("open"))
    orders = orders.withColumn("conflict", conflict).filter("conflict IS NOT NULL").select(
        F.lit("order").alias("entity"), F.col("order_id").alias("entity_id"), "state", "conflict", shown.alias("delivery_id"))
    busy = t.deliveries.filter(is_open).select("vehicle_id")
    idle = t.vehicles.filter(is_in("availability", "in_use")).join(busy, "vehicle_id", "left_anti")
    return orders.unionByName(idle.select(
        F.lit("vehicle").alias("entity"), F.col("vehicle_id").alias("entity_id"), norm("availability").alias("state"),
        F.lit("idle_in_use").alias("conflict"), F.lit(None).cast("long").alias("delivery_id")))
