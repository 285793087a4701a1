"""Exact global ranks without pulling the data into one task.

Spark's ``row_number()`` over an unpartitioned window moves every row to a single task. Here the
frame is range-partitioned on the order, sorted inside each partition, and numbered by
``monotonically_increasing_id`` (partition index in the high bits, position in the low bits). The
only data brought together is one count per partition, a table whose size is bounded by the
partition count, which is then broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.sources.store import stable


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", offset: Column | int = 0, dtype: str = "int"
) -> DataFrame:
    """Add ``name`` = offset + 1-based position of each row in ``order`` (which must be total)."""
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_pid", F.spark_partition_id())
        .withColumn("_rk_mid", F.monotonically_increasing_id())
    )
    # Freeze the layout: the counts below and the numbering must see the same partitions.
    laid_out = stable(laid_out)
    sizes = laid_out.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_mid").alias("_rk_first"))
    before = Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ranked = laid_out.join(F.broadcast(sizes.select("_rk_pid", "_rk_off", "_rk_first")), "_rk_pid")
    ranked = ranked.withColumn(name, (off + F.col("_rk_off") + (F.col("_rk_mid") - F.col("_rk_first")) + 1))
    return ranked.withColumn(name, F.col(name).cast(dtype)).drop("_rk_pid", "_rk_mid", "_rk_off", "_rk_first")
