"""Apply dispatcher requests arriving on a stream, with their side effects.

Each micro-batch is handled in ``foreachBatch``: new distinct requests (by request_id) are
applied to the latest committed version and a new folder of changed rows is written, with a
``_DONE`` marker last. A micro-batch replayed after a failure finds its marker and does nothing,
so effects are never applied twice. If a batch brings a request older than one already applied
(arrival out of request order), the whole log is re-applied from the base snapshot, so the
result always equals applying every distinct request in request_id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.plans import command_log
from lastmile.schema import PRIMARY_KEYS, SCHEMAS
from lastmile.sources.store import scratch, stable
from lastmile.sources.tables import Tables, read_tables

class CommandStore:
    """Versions written by the stream under ``root``: ``v<epoch>/changes/<name>`` (all rows that differ from the base
    tables so far, in full), ``v<epoch>/outcomes``, ``v<epoch>/requests`` and the ``v<epoch>/_DONE`` marker."""

    def __init__(self, spark: SparkSession, root: str, base: str):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        epochs = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/_DONE")):
                epochs.append(int(name[1:]))
        return sorted(epochs)

    def mark_done(self, epoch: int) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v{epoch}/_DONE"), True).close()

    def changes(self, epoch: int) -> dict[str, DataFrame]:
        return {name: self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/v{epoch}/changes/{name}")
                for name in command_log.CHANGED_TABLES}

    def tables(self, epoch: int | None) -> Tables:
        """The base tables with the changes of a version put in place."""
        t = read_tables(self.spark, self.base)
        return t if epoch is None else command_log.with_changes(t, self.changes(epoch))

    def outcomes(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(command_log.OUTCOME_SCHEMA).parquet(f"{self.root}/v{epoch}/outcomes")

    def requests(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["action_requests"]).parquet(f"{self.root}/v{epoch}/requests")

    def write(self, epoch: int, changes: dict[str, DataFrame], outcomes: DataFrame, requests: DataFrame) -> None:
        for name, rows in changes.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/v{epoch}/changes/{name}")
        outcomes.write.mode("overwrite").parquet(f"{self.root}/v{epoch}/outcomes")
        requests.write.mode("overwrite").parquet(f"{self.root}/v{epoch}/requests")
        self.mark_done(epoch)


def apply_batch(store: CommandStore, batch: DataFrame, epoch: int, as_of: str | None = None) -> None:
    """Apply one micro-batch of requests; a no-op when this epoch is already committed.
    Intermediate tables of the batch live in a scratch folder removed after the batch commits."""
    with scratch(store.spark, f"stream_commands-{epoch}"):
        _apply_batch(store, batch, epoch, as_of)


def _apply_batch(store: CommandStore, batch: DataFrame, epoch: int, as_of: str | None) -> None:
    done = store.committed()
    if epoch in done:
        return
    last = done[-1] if done else None
    fresh = batch.dropDuplicates(["request_id"])
    if last is not None:
        seen = store.requests(last)
        fresh = fresh.join(seen.select("request_id"), "request_id", "left_anti")
        log = seen.unionByName(fresh)
    else:
        log = fresh
    fresh = stable(fresh)
    bounds = fresh.agg(F.min("request_id")).first()[0]
    applied_max = None if last is None else store.requests(last).agg(F.max("request_id")).first()[0]
    if bounds is None:
        # Nothing new: the latest committed version stays current.
        return
    if last is None or bounds <= applied_max:
        done_now = command_log.replay(store.tables(None), log, as_of)
        changes, outcomes = done_now.changes(), done_now.outcomes
    else:
        done_now = command_log.replay(store.tables(last), fresh, as_of)
        outcomes = store.outcomes(last).unionByName(done_now.outcomes)
        changes = {name: command_log.put_in_place(rows, stable(done_now.changed(name)), PRIMARY_KEYS[name])
                   for name, rows in store.changes(last).items()}
    store.write(epoch, changes, outcomes, log)


def stream_commands(spark: SparkSession, base: str, source: str, out_dir: str, checkpoint: str,
                    as_of: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the request stream from ``source`` to the end of the available files and return one
    (request_id, kind, outcome) row per distinct request applied so far."""
    store = CommandStore(spark, out_dir, base)
    reader = spark.readStream.schema(SCHEMAS["action_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda df, epoch: apply_batch(store, df, epoch, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = store.committed()
    if not done:
        return spark.createDataFrame([], command_log.OUTCOME_SCHEMA)
    return store.outcomes(done[-1])
