"""Merge a day's new vehicles, expenses, preferences and ratings into the stored tables.

The four tables get their new versions together: whoever reads them sees the whole day or nothing of it.
Every stored row stays, also one that breaks a rule which new rows must keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.exprs import blank, fold
from lastmile.operators.mutations import Applied, conform
from lastmile.operators.quality import SCORES, rating_average
from lastmile.schema import PRIMARY_KEYS
from lastmile.sources.store import scratch, stable
from lastmile.sources.tables import Tables
from lastmile.sources.versions import TableVersions

BATCH_TABLES = ["vehicles", "expenses", "customer_preferences", "delivery_ratings"]


def _result(table: str, rows: DataFrame, result: Column | str, target: Column) -> DataFrame:
    result = F.lit(result) if isinstance(result, str) else result
    return rows.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"), result.alias("result"),
                       F.when(result != "rejected", target).alias("target_id"))


def _known(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``known``: whether the row's ``key`` names a row of ``parents``."""
    ids = parents.select(key).distinct().withColumn("known", F.lit(True))
    return rows.join(ids, key, "left").withColumn("known", F.coalesce("known", F.lit(False)))


def merge_vehicles(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, new version): a plate must be given and free, as compared without case, accents or trailing spaces."""
    keyed = new.withColumn("plate", fold("license_plate"))
    taken = stored.select(fold("license_plate").alias("plate"), F.lit(True).alias("taken")).distinct()
    first = keyed.groupBy("plate").agg(F.min("vehicle_id").alias("first"))
    judged = keyed.join(first, "plate", "left").join(taken, "plate", "left")
    free = ~blank("license_plate") & F.col("taken").isNull() & (F.col("vehicle_id") == F.col("first"))
    judged = stable(judged.withColumn("result", F.when(free, "inserted").otherwise("rejected")).drop("plate"))
    return (_result("vehicles", judged, F.col("result"), F.col("vehicle_id")),
            conform(stored, "vehicles").unionByName(conform(judged.filter("result = 'inserted'"), "vehicles")))


def merge_expenses(stored: DataFrame, new: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, new version): an expense needs a delivery and must not be negative (NULL is none)."""
    kept = F.col("known") & (F.coalesce("amount", F.lit(0)) >= 0)
    judged = stable(_known(new, deliveries, "delivery_id").withColumn("result", F.when(kept, "inserted").otherwise("rejected")))
    return (_result("expenses", judged, F.col("result"), F.col("expense_id")),
            conform(stored, "expenses").unionByName(conform(judged.filter("result = 'inserted'"), "expenses")))


def merge_one_per_parent(table: str, stored: DataFrame, new: DataFrame, parents: DataFrame, key: str, valid: Column,
                         keeps: list[str]) -> tuple[DataFrame, DataFrame]:
    """(results, new version) of a table that should have one row for each ``key``.

    In order of their ids, valid rows of ``new`` are inserted or, where the parent has a row, overwrite it but
    for its id and the columns ``keeps``. Of several stored rows of a parent, the one with the lowest id is overwritten.
    """
    pk = PRIMARY_KEYS[table]
    judged = stable(_known(new, parents, key).withColumn("valid", F.col("known") & valid))
    held = stored.groupBy(key).agg(F.min(pk).alias("held"))
    values = [c for c in stored.columns if c not in (pk, key)]
    changes = judged.filter("valid").groupBy(key).agg(
        F.min(pk).alias("first"), F.min_by(F.struct(*values), pk).alias("earliest"), F.max_by(F.struct(*values), pk).alias("latest"))
    changes = stable(changes.join(held, key, "left").withColumn("target", F.coalesce("held", "first")))
    placed = judged.join(changes.select(key, "first", "held", "target"), key, "left")
    result = F.when(~F.col("valid"), "rejected").when(F.col("held").isNull() & (F.col(pk) == F.col("first")), "inserted").otherwise("updated")
    overwritten = stored.join(changes.filter("held IS NOT NULL").select(F.col("target").alias(pk), "latest"), pk, "left")
    updated = [F.when(F.col("latest").isNotNull(), F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c)
               if c in values and c not in keeps else F.col(c) for c in stored.columns]
    inserted = changes.filter("held IS NULL").select(F.col("target").alias(pk), key, *(
        F.col(f"{'earliest' if c in keeps else 'latest'}.{c}").alias(c) for c in values))
    return _result(table, placed, result, F.col("target")), overwritten.select(*updated).unionByName(inserted)


def merge_batch(t: Tables, batch: Tables) -> Applied:
    """Merge the four BATCH_TABLES of ``batch`` into those of ``t``, as if row by row in order of their ids.

    Results are one row per stored and new row: table_name, row_id, result (stored, inserted, updated or
    rejected) and target_id, the row that now holds its values (NULL if rejected). Rejected are vehicles without a free
    plate, negative expenses, ratings with a score outside 1 to 5 (NULL is 5), and rows whose customer or
    delivery does not exist. A customer's preference and a delivery's rating overwrite the one stored before;
    a rating keeps its time. Ratings get their average score anew (NULL for stored scores out of range).
    """
    scores = [F.coalesce(s, F.lit(5)) for s in SCORES]
    in_range = reduce(Column.__and__, [s.between(1, 5) for s in scores])
    merged = {
        "vehicles": merge_vehicles(t.vehicles, batch.vehicles),
        "expenses": merge_expenses(t.expenses, batch.expenses, t.deliveries),
        "customer_preferences": merge_one_per_parent(
            "customer_preferences", t.customer_preferences, batch.customer_preferences, t.customers, "customer_id", F.lit(True), []),
        "delivery_ratings": merge_one_per_parent(
            "delivery_ratings", conform(t.delivery_ratings, "delivery_ratings"), batch.delivery_ratings, t.deliveries, "delivery_id",
            in_range, ["rated_at"]),
    }
    results = [rows for rows, _ in merged.values()]
    results += [_result(name, t.rows(name), "stored", F.col(PRIMARY_KEYS[name])) for name in BATCH_TABLES]
    tables = {name: version for name, (_, version) in merged.items()}
    tables["delivery_ratings"] = tables["delivery_ratings"].withColumn("average_score", F.when(in_range, rating_average(scores)))
    return Applied(reduce(DataFrame.unionByName, results), tables)


def merge_daily_batch(t: Tables, batch: Tables, versions: TableVersions) -> DataFrame:
    """Merge ``batch``, publish the four new versions with the results together, and return the results."""
    with scratch(t.spark, "merge_daily_batch"):
        applied = merge_batch(t, batch)
        versions.publish({**applied.tables, "merge_results": applied.outcomes})
    return t.spark.read.parquet(versions.paths()["merge_results"])
