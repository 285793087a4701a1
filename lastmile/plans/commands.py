"""Jobs that change data: apply a batch of requests and write the new table versions.

Each run writes under a fresh folder of the session's shared folder: one sub-folder per new
table version plus ``outcomes``. The outcome rows are returned read back from what was written,
so the caller sees exactly the persisted result and nothing is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import mutations, workflows
from lastmile.operators.mutations import Applied
from lastmile.sources.store import new_run_dir, scratch
from lastmile.sources.tables import read_tables


def persist(spark: SparkSession, job: str, applied: Applied, run_dir: str | None = None) -> DataFrame:
    """Write every new table version and the outcomes; return the outcomes as written."""
    run = run_dir or new_run_dir(spark, job)
    for name, df in applied.tables.items():
        df.write.parquet(f"{run}/tables/{name}")
    applied.outcomes.write.parquet(f"{run}/outcomes")
    return spark.read.parquet(f"{run}/outcomes")


def _run(spark: SparkSession, path: str, job: str, op, **kw) -> DataFrame:
    with scratch(spark, job):
        return persist(spark, job, op(read_tables(spark, path), **kw))


def validate_assignments(spark: SparkSession, path: str) -> DataFrame:
    return workflows.validate_assignments(read_tables(spark, path))


def assign_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "assign_deliveries", workflows.assign_deliveries)


def auto_assign(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "auto_assign", workflows.auto_assign)


def smart_reschedule(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "smart_reschedule", workflows.smart_reschedule)


def resolve_issues(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "resolve_issues", workflows.resolve_issues)


def resolve_pending_issues(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "resolve_pending_issues", workflows.resolve_pending_issues)


def complete_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "complete_deliveries", mutations.complete_deliveries)


def create_orders(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "create_orders", mutations.create_orders)


def save_customers(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "save_customers", mutations.save_customers)


def upsert_preferences(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "upsert_preferences", mutations.upsert_preferences)


def upsert_ratings(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "upsert_ratings", mutations.upsert_ratings)


def add_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "add_vehicles", mutations.add_vehicles)


def add_expenses(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "add_expenses", mutations.add_expenses)


def delete_customers(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "delete_customers", mutations.delete_customers)


def delete_orders(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "delete_orders", mutations.delete_orders)


def delete_preferences(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "delete_preferences", mutations.delete_preferences)


def delete_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "delete_deliveries", mutations.delete_deliveries)


def register_customers(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, "register_customers", mutations.register_customers)
