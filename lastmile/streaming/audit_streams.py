"""Structured Streaming jobs over the audit log.

Both read new audit-log Parquet files as they arrive and append to a Parquet table with a
checkpoint, so a restart resumes after the last committed micro-batch: no line is lost and none
is written twice (the file sink commits each batch once in its metadata log).
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lastmile.operators import audit
from lastmile.operators.audit import LOCKOUT_SCHEMA, lockout_step, sort_oldest_first
from lastmile.schema import SCHEMAS


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit-log rows from a folder (or glob) of Parquet files, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["audit_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_to_end(df: DataFrame, out_dir: str, checkpoint: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_audit_log_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse every newly arrived audit line into the ``out_dir`` table; returns the table.

    Parsing is stateless, so each micro-batch is a projection of its new files. Run it again with
    the same checkpoint to pick up files that arrived since.
    """
    parsed = audit.parse_audit_log(read_log_stream(spark, source, max_files_per_trigger))
    _run_to_end(parsed, out_dir, checkpoint)
    return spark.read.schema(parsed.schema).parquet(out_dir)


# Lockout state per username. Times are kept as epoch microseconds.
LOCKOUT_STATE = StructType([
    StructField("fails", LongType()),
    StructField("locked_at_us", LongType()),
    StructField("last_time_us", LongType()),
    StructField("last_file", StringType()),
    StructField("last_line_no", LongType()),
    StructField("last_line", StringType()),
])


def _to_us(ts) -> int | None:
    return None if ts is None or pd.isna(ts) else int(pd.Timestamp(ts).value // 1000)


def _from_us(us) -> pd.Timestamp | None:
    return None if us is None or pd.isna(us) else pd.Timestamp(int(us), unit="us").to_pydatetime()


def _lockout_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        f, lk, lt, lf, ln, ll = state.get
        s = {"fails": int(f or 0), "locked_at": _from_us(lk), "last_time": _from_us(lt),
             "last_file": lf, "last_line_no": ln, "last_line": ll}
    else:
        s = {"fails": 0}
    out, s = lockout_step(sort_oldest_first(rows), s)
    # The count never expires by time alone, so the state is kept (no timeout).
    state.update((
        int(s.get("fails") or 0), _to_us(s.get("locked_at")), _to_us(s.get("last_time")),
        s.get("last_file"), s.get("last_line_no"), s.get("last_line"),
    ))
    yield pd.DataFrame(out, columns=[f.name for f in LOCKOUT_SCHEMA.fields])


def stream_login_lockouts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Label login attempts as they arrive, keeping each username's failure count and lock time
    in the stream's state store across micro-batches and restarts. Lines are expected to arrive
    in line order; within a micro-batch they are applied in line order."""
    raw = read_log_stream(spark, source, max_files_per_trigger)
    attempts = audit.login_attempts(audit.parse_audit_log(raw, keep_line=True))
    audit.ship_with_tasks(audit)
    audit.ship_with_tasks(sys.modules[__name__])
    labelled = attempts.groupBy("username").applyInPandasWithState(
        _lockout_update, audit.LOCKOUT_SCHEMA, LOCKOUT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    _run_to_end(labelled, out_dir, checkpoint)
    return spark.read.schema(audit.LOCKOUT_SCHEMA).parquet(out_dir)
