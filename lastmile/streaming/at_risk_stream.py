"""The at-risk list, kept current as failed attempts arrive and as time passes.

An order joins the list for one of three reasons, and two of them need no new row: its deadline comes near, or its
order date is reached. So each update takes a moment as well as new attempts. All that must be remembered is the first
two attempts of each open order. Merging attempts into them gives the same result in any order and any number
of times, so a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.functions.exprs import as_of_ts, is_in
from lastmile.schema import SCHEMAS
from lastmile.sources.store import scratch, stable
from lastmile.sources.tables import Tables, read_tables
from lastmile.sources.versions import TableVersions

FIRST_ATTEMPTS, STRETCHES, CURRENT_LIST = "first_attempts", "at_risk_stretches", "at_risk_list"


def open_orders(t: Tables) -> DataFrame:
    return t.parcel_orders.filter(~is_in("status", "delivered", "returned", "failed"))


def attempts_on(t: Tables, orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Failed attempts to deliver any of ``orders``, with the order of each."""
    trips = t.deliveries.select("delivery_id", "order_id").join(orders.select("order_id"), "order_id", "left_semi")
    return attempts.join(trips, "delivery_id").select("order_id", "attempt_id", "attempt_time")


def first_two(attempts: DataFrame) -> DataFrame:
    """The first two distinct attempts of each order. Spark keeps two per task before it shuffles them."""
    by_time = Window.partitionBy("order_id").orderBy("attempt_time", "attempt_id")
    distinct = attempts.dropDuplicates(["order_id", "attempt_id"])
    return distinct.withColumn("nth", F.row_number().over(by_time)).filter("nth <= 2").select("order_id", "attempt_id", "attempt_time")


def at_risk_stretches(orders: DataFrame, attempts: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """When each of the open ``orders`` joined the at-risk list and left it, up to ``as_of``.

    From its order date on, an order is listed while it is fragile and high-value, from its second failed attempt, and
    from 7 hours before until 1 hour after its deadline, both ends excluded. Reasons that overlap or meet give one
    row. ``left_at`` is NULL while the order is on the list. ``attempts`` hold order_id, attempt_id and attempt_time.
    """
    now = as_of_ts(as_of)
    second = first_two(attempts).groupBy("order_id").agg(
        F.count("*").alias("n"), F.max("attempt_time").alias("second")).filter((F.col("n") == 2) & (F.col("second") <= now))
    o = orders.select("order_id", "order_date", "deadline_date", (F.col("is_fragile") & F.col("is_high_value")).alias("always"))
    o = o.filter(F.col("order_date").isNull() | (F.col("order_date") <= now)).join(second.drop("n"), "order_id", "left")

    near, past = F.col("deadline_date") - F.expr("INTERVAL 7 HOURS"), F.col("deadline_date") + F.expr("INTERVAL 1 HOUR")
    # Until the end of time: handled with care from the order date on, or failed twice.
    lasting = F.when(F.col("always"), F.col("order_date")).when(F.col("second").isNotNull(), F.greatest("order_date", "second"))
    lasts = F.coalesce("always", F.lit(False)) | F.col("second").isNotNull()
    nearing = F.coalesce((near < now) & (F.col("order_date").isNull() | (F.col("order_date") < past)), F.lit(False))
    o = o.select("order_id", "second", "always", lasting.alias("lasting"), lasts.alias("lasts"), nearing.alias("nearing"),
                 F.greatest("order_date", near).alias("near"), past.alias("past"))
    meets = F.col("lasts") & F.col("nearing") & (F.coalesce("always", F.lit(False)) | (F.col("lasting") <= F.col("past")))
    none = F.lit(None).cast("timestamp_ntz")

    def stretch(joined, left):
        return F.struct(joined.alias("joined_at"), left.alias("left_at"))

    before = F.when(F.col("nearing") & ~meets, stretch(F.col("near"), F.when(F.col("past") <= now, F.col("past"))))
    open_end = F.when(F.col("lasts"), stretch(
        F.when(meets & ~F.coalesce("always", F.lit(False)), F.least("near", "lasting")).otherwise(F.col("lasting")), none))
    found = o.select("order_id", "second", F.explode(F.array_compact(F.array(before, open_end))).alias("s"))
    critical = F.col("second").isNotNull() & F.col("s.left_at").isNull()
    return found.select("order_id", "s.joined_at", "s.left_at", F.when(critical, "critical").otherwise("high").alias("risk_level"))


class AtRiskList:
    """The stored list: ``at_risk_list`` (who is on it now) and ``at_risk_stretches`` (who joined and left when).

    Each update writes new versions of both and of the remembered attempts, which become visible together. Its cost
    follows the number of open orders, not the length of the history.
    """

    def __init__(self, t: Tables, root: str):
        self.tables, self.versions = t, TableVersions(t.spark, root)

    def stored(self, name: str) -> DataFrame | None:
        path = self.versions.paths().get(name)
        return None if path is None else self.tables.spark.read.parquet(path)

    def update(self, new_attempts: DataFrame | None = None, as_of: str | dt.datetime | None = None) -> None:
        """Take in ``new_attempts``, if any, and bring the list to the moment ``as_of``."""
        orders = open_orders(self.tables)
        if new_attempts is None:
            new_attempts = self.tables.spark.createDataFrame([], SCHEMAS["delivery_attempts"])
        attempts = attempts_on(self.tables, orders, new_attempts)
        known = self.stored(FIRST_ATTEMPTS)
        if known is not None:
            attempts = attempts.unionByName(known)
        # A micro-batch has a session of its own.
        with scratch(attempts.sparkSession, "at_risk"):
            first = stable(first_two(attempts))
            stretches = stable(at_risk_stretches(orders, first, as_of))
            self.versions.publish({
                FIRST_ATTEMPTS: first, STRETCHES: stretches,
                CURRENT_LIST: stretches.filter("left_at IS NULL").select("order_id", "joined_at", "risk_level")})


def stream_at_risk(spark: SparkSession, base: str, source: str, out_dir: str, checkpoint: str,
                   as_of: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the attempts that have arrived in ``source`` and bring the list to ``as_of``; returns all stretches.

    Run it again with the same folders, every few minutes say, and a later ``as_of``: the list moves on even if no
    attempt has arrived. A run that was stopped resumes at the batch that it had not finished.
    """
    current = AtRiskList(read_tables(spark, base), out_dir)
    reader = spark.readStream.schema(SCHEMAS["delivery_attempts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda attempts, _: current.update(attempts, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The last batch may be from an earlier run.
    current.update(as_of=as_of)
    return current.stored(STRETCHES)
