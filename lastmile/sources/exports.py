"""CSV extracts for download: the eight report extracts and the invoice field/value sheets.

Each extract is written with a header line as one CSV dataset whose part files follow the
extract's sort order (Spark range-partitions on the sort key and writes part files in order).
No extract is funnelled into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lastmile.functions.exprs import enum_rank
from lastmile.operators import quality, reports, views
from lastmile.schema import SEVERITY
from lastmile.sources.tables import Tables

EXTRACT_NAMES = ["orders", "deliveries", "expenses", "attempts", "cost_per_order", "vehicles", "issues", "ratings"]


def report_extracts(t: Tables) -> dict[str, tuple[DataFrame, list]]:
    """The eight extracts with their sort orders (descending keys put NULLs last; ties by key)."""
    d = F.col
    orders = (
        t.parcel_orders.join(t.customers.select("customer_id", "customer_name"), "customer_id")
        .join(F.broadcast(t.order_categories.select("category_id", "category_name")), "category_id")
        .select("order_id", "customer_name", "recipient_name", "recipient_phone", "category_name", "status",
                "declared_value_vnd", "weight_kg", "is_fragile", "is_high_value", "order_date", "deadline_date")
    )
    deliveries = (
        t.deliveries.join(t.parcel_orders.select("order_id", "recipient_name", "delivery_address"), "order_id")
        .join(t.vehicles.select("vehicle_id", "license_plate"), "vehicle_id")
        .select("delivery_id", "driver_name", "driver_phone", "scheduled_date", "status", "license_plate",
                "recipient_name", "delivery_address")
    )
    issues = t.order_issues.withColumn("_sev", enum_rank("severity", SEVERITY))
    # Unknown severities rank below 'low' when sorting critical first.
    issues = issues.withColumn("_sev", F.when(d("_sev") > len(SEVERITY), 0).otherwise(d("_sev")))
    ratings = quality.score_ratings(t.delivery_ratings, *t.delivery_ratings.columns[2:]).drop("violation")
    return {
        "orders": (orders, [d("order_date").desc_nulls_last(), d("order_id")]),
        "deliveries": (deliveries, [d("scheduled_date").desc_nulls_last(), d("delivery_id")]),
        "expenses": (t.table("expenses"), [d("expense_date").desc_nulls_last(), d("expense_id")]),
        "attempts": (t.table("delivery_attempts"), [d("attempt_time").desc_nulls_last(), d("attempt_id")]),
        "cost_per_order": (views.cost_per_order(t), [d("total_expense_vnd").desc_nulls_last(), d("order_id")]),
        "vehicles": (reports.vehicle_utilisation(t), [d("delivery_count").desc_nulls_last(), d("vehicle_id")]),
        "issues": (issues, [d("_sev").desc(), d("reported_at").desc_nulls_last(), d("issue_id")]),
        "ratings": (ratings, [d("rated_at").desc_nulls_last(), d("rating_id")]),
    }


CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
"""Text is written as stored, spaces at its edges included."""

EXPORT_RESULT = StructType([StructField("extract", StringType()), StructField("rows_written", LongType())])


def distinct_in_order(df: DataFrame, order: list) -> DataFrame:
    """Distinct rows in ``order``. Copies share their place in it, so they meet in one range: rows are shuffled once."""
    return df.repartitionByRange(*order).distinct().sortWithinPartitions(*order)


def export_reports(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write each non-empty extract to ``out_dir/<extract>`` as CSV with a header, in its sort order.

    Returns (extract, rows_written); an empty extract writes nothing and reports 0.
    """
    counts = []
    for name, (df, order) in report_extracts(t).items():
        # Only ids are read to see whether there is a row.
        if df.select(df.columns[0]).isEmpty():
            counts.append((name, 0))
            continue
        written = Observation()
        rows = distinct_in_order(df, order).drop("_sev").observe(written, F.count(F.lit(1)).alias("n"))
        rows.write.options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")
        counts.append((name, written.get["n"]))
    return spark.createDataFrame(counts, EXPORT_RESULT)


INVOICE_FIELDS = ["invoice_number", "customer", "recipient", "total"]


def invoice_sheets(t: Tables, as_of: str | None = None) -> DataFrame:
    """Every invoice as four (field, value) rows keyed by order id; a NULL name shows as ''."""
    inv = reports.invoices(t, as_of)
    values = [F.col("invoice_number"), F.col("customer_name"), F.col("recipient_name"), F.col("total_text")]
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("field_order"), F.lit(f).alias("field"), F.coalesce(v, F.lit("")).alias("value"))
        for i, (f, v) in enumerate(zip(INVOICE_FIELDS, values))
    ])
    out = inv.select("order_id", F.inline(pairs))
    return out.select("order_id", F.col("field_order").cast(IntegerType()), "field", "value")


def export_invoices(t: Tables, out_dir: str, as_of: str | None = None) -> DataFrame:
    """Write the invoice sheets as one CSV dataset with a header, ordered by order and field."""
    sheets = invoice_sheets(t, as_of).orderBy("order_id", "field_order")
    sheets.write.options(**CSV_OPTIONS).csv(out_dir)
    schema = StructType([
        StructField("order_id", LongType()), StructField("field_order", IntegerType()),
        StructField("field", StringType()), StructField("value", StringType()),
    ])
    # Values are never NULL (missing names are written as ''), so no text stands for NULL on read.
    return t.spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000").csv(out_dir)
