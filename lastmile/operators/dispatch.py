"""A dispatch plan for the whole backlog: which vehicle brings each pending order, and on which day.

Orders choose one after another, so the choice itself runs in order. All that surrounds it is spread over
the cluster: which kinds of vehicle suit an order, the orders' turns, and the free vehicle days. Vehicles of
one type, fragile rule and value limit are one kind, and an order that suits one of a kind suits all. The free
days of each kind are numbered from the earliest, so the next free one is the next number. A slice of orders needs
only the next few free days of each kind, and hands on one number per kind to the slice after it.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.exprs import as_of_date, enum_rank, is_in, norm
from lastmile.functions.ranking import global_rank
from lastmile.schema import VEHICLE_TYPES
from lastmile.sources.store import stable
from lastmile.sources.tables import Tables

SLICE_ROWS = 500_000
"""Orders that one task places; it also holds up to as many free days of each kind of vehicle."""


def plan_dispatch(t: Tables, as_of: str | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per pending order: its vehicle, its day, and whether that day is after the deadline's.

    The earliest deadline chooses first, orders without one before all others. Each order takes the earliest day, not
    before ``as_of`` or its own order day, on which a suitable vehicle is free, and of those vehicles the first by type
    and id. A vehicle is free unless it has an open delivery or an earlier choice that day. Orders that no vehicle
    suits keep NULLs. The number of kinds of vehicle must be small (dozens), as it is where limits follow a tariff.
    """
    fleet = t.vehicles.filter(is_in("availability", "available") & F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", enum_rank("vehicle_type", VEHICLE_TYPES).alias("type_rank"),
        F.struct(norm("vehicle_type").alias("type"), F.coalesce("can_carry_fragile", F.lit(False)).alias("fragile"),
                 F.col("max_value_vnd").alias("limit")).alias("traits"))
    fleet = stable(fleet.withColumn("kind", F.to_json("traits")))
    kinds = fleet.groupBy("kind").agg(F.first("traits").alias("traits")).orderBy("kind").collect()
    fleet = fleet.drop("traits")

    orders = stable(global_rank(_wishes(t, as_of, kinds), [F.col("deadline_date").asc_nulls_first(), F.col("order_id")], "turn", dtype="long"))
    busy = t.deliveries.filter(is_in("status", "scheduled", "in_progress")).select(
        "vehicle_id", F.unix_date("scheduled_date").alias("day")).distinct()

    # Between two days on which orders become due to start, all waiting orders may use all days. Filling these
    # stretches one after another gives the same plan as letting each order look ahead. Usually there is one.
    waiting = orders.filter(F.size("kinds") > 0).select("turn", "start", "kinds")
    starts = sorted(row.start for row in waiting.select("start").distinct().collect())
    placed: list[DataFrame] = []
    for start, end in zip(starts, [*starts[1:], None]):
        queue = waiting.filter(F.col("start") <= start)
        if placed:
            queue = stable(queue.join(_union(placed), "turn", "left_anti"))
        placed += _fill_days(queue, fleet, busy, start, end, slice_rows)
    plan = orders.select("order_id", "turn", "deadline_date")
    if placed:
        plan = plan.join(_union(placed), "turn", "left")
    else:
        plan = plan.withColumns({"vehicle_id": F.lit(None).cast("long"), "day": F.lit(None).cast("int")})
    day = F.date_from_unix_date("day")
    return plan.select("order_id", "vehicle_id", day.alias("planned_date"), (day > F.to_date("deadline_date")).alias("late"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).select("turn", "vehicle_id", "day")


def _wishes(t: Tables, as_of: str | None, kinds: list) -> DataFrame:
    """Pending orders with their first possible day and the positions of the kinds of vehicle that suit them."""
    # Five fixed handling classes: broadcast by design.
    classes = F.broadcast(t.order_categories.select(
        "category_id", F.lit(True).alias("known"), F.transform("allowed_vehicle_types", norm).alias("allowed")))
    orders = t.parcel_orders.filter(is_in("status", "pending")).join(classes, "category_id", "left")
    value = F.coalesce("declared_value_vnd", F.lit(0))

    def suits(traits) -> Column:
        allowed = F.col("allowed").isNull() | F.array_contains("allowed", F.lit(traits.type or ""))
        checks = [F.col("known"), allowed]
        if not traits.fragile:
            checks.append(~F.coalesce("is_fragile", F.lit(False)))
        if traits.limit is not None:
            checks.append(value <= traits.limit)
        return reduce(lambda a, b: a & b, checks)

    suitable = [F.when(suits(row.traits), F.lit(row.kind)) for row in kinds]
    return orders.select(
        "order_id", "deadline_date", F.unix_date(F.greatest(as_of_date(as_of), F.to_date("order_date"))).alias("start"),
        (F.array_compact(F.array(*suitable)) if suitable else F.array().cast("array<string>")).alias("kinds"))


def _free_days(queue: DataFrame, fleet: DataFrame, busy: DataFrame, start: int, end: int | None) -> DataFrame:
    """Free vehicle days from ``start`` until before ``end``, numbered by kind, day, type and vehicle.

    Each kind gets at least as many as there are orders that it suits, if the days allow.
    """
    wanted = queue.select(F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count("*").alias("wanted"))
    taken = busy.filter(F.col("day") >= start)
    # One row per kind.
    sizes = fleet.join(taken.groupBy("vehicle_id").agg(F.count("*").alias("taken")), "vehicle_id", "left").groupBy("kind").agg(
        F.count("*").alias("vehicles"), F.coalesce(F.sum("taken"), F.lit(0)).alias("taken"))
    days = F.ceil((F.col("wanted") + F.col("taken")) / F.col("vehicles")).cast("int")
    if end is not None:
        days = F.least(days, F.lit(end - start))
    days = sizes.join(wanted, "kind").select("kind", days.alias("days"))
    free = fleet.join(days, "kind").withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(start - 1) + F.col("days"))))
    free = free.drop("days").join(taken, ["vehicle_id", "day"], "left_anti")
    return stable(global_rank(free, [F.col(c) for c in ("kind", "day", "type_rank", "vehicle_id")], "number", dtype="long"))


def _fill_days(queue: DataFrame, fleet: DataFrame, busy: DataFrame, start: int, end: int | None, slice_rows: int) -> list[DataFrame]:
    """Let the orders of ``queue`` choose among the free days, slice after slice; the placed ones, one frame per slice."""
    free = _free_days(queue, fleet, busy, start, end)
    bounds = free.groupBy("kind").agg(F.min("number").alias("next"), F.max("number").alias("last")).collect()
    following, last = {b.kind: b.next for b in bounds}, {b.kind: b.last for b in bounds}
    turns = queue.agg(F.min("turn").alias("first"), F.max("turn").alias("last")).first()
    placed = []
    for first in range(turns.first, turns.last + 1, slice_rows) if turns.first is not None else ():
        left = [kind for kind in following if following[kind] <= last[kind]]
        if not left:
            break
        near = [F.col("number").between(following[kind], min(last[kind], following[kind] + slice_rows - 1)) for kind in left]
        choosing = queue.filter(F.col("turn").between(first, first + slice_rows - 1)).select("turn", F.array_join("kinds", "\n").alias("kinds"))
        done = stable(
            choosing.groupBy().cogroup(free.filter(reduce(lambda a, b: a | b, near)).groupBy())
            .applyInPandas(_chooser(), "turn long, vehicle_id long, day int, kind string"))
        for row in done.groupBy("kind").count().collect():
            following[row.kind] += row["count"]
        placed.append(done)
    return placed


def _chooser():
    """The choice of one slice, as a closure that Python workers receive by value."""

    def choose(orders: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
        free = free.sort_values(["day", "type_rank", "vehicle_id"], ignore_index=True)
        # Rows of each kind, earliest last, so that the next one is taken from the end.
        rows = {kind: index[::-1].tolist() for kind, index in free.groupby("kind").indices.items()}
        none_left = len(free)
        upcoming = {kind: queue[-1] for kind, queue in rows.items()}
        kinds_of = {text: [k for k in text.split("\n") if k in rows] for text in orders["kinds"].unique()}
        orders = orders.sort_values("turn")
        turns, taken = [], []
        for turn, text in zip(orders["turn"].tolist(), orders["kinds"].tolist()):
            kind = min(kinds_of[text], key=upcoming.__getitem__, default=None)
            if kind is None or upcoming[kind] == none_left:
                continue
            turns.append(turn)
            taken.append(rows[kind].pop())
            upcoming[kind] = rows[kind][-1] if rows[kind] else none_left
        chosen = free.loc[taken, ["vehicle_id", "day", "kind"]].reset_index(drop=True)
        chosen.insert(0, "turn", pd.Series(turns, dtype="int64"))
        return chosen

    return choose
