"""Where jobs put what they write: checkpoints and new table versions.

Everything goes under the cluster's shared folder. It is ``spark.lastmile.outputDir`` when set,
otherwise the session's ``spark.checkpoint.dir``. Each job run writes to a fresh folder, so a
rerun never overwrites a version another reader may hold.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session; refuses to guess one."""
    for key in ("spark.lastmile.outputDir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        ckpt = None
    if ckpt:
        return ckpt.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or spark.lastmile.outputDir) on the session"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/lastmile/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


SCRATCH_KEY = "spark.lastmile.scratchDir"


@contextlib.contextmanager
def scratch(spark: SparkSession, job: str):
    """Give ``stable`` a fresh folder for the duration of one job run, and remove that folder
    (and nothing else) when the run ends. Results meant to outlive the run must be written
    elsewhere before the block exits."""
    folder = f"{shared_root(spark)}/lastmile/scratch/{job}-{uuid.uuid4().hex[:12]}"
    previous = spark.conf.get(SCRATCH_KEY, None)
    spark.conf.set(SCRATCH_KEY, folder)
    try:
        yield folder
    finally:
        if previous is None:
            spark.conf.unset(SCRATCH_KEY)
        else:
            spark.conf.set(SCRATCH_KEY, previous)
        _remove_own_folder(spark, folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception:
        # Without JVM access (e.g. a remote session) the scratch folder is left for retention.
        pass


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet under the shared folder and continue from the written copy.

    Used where several later steps must see exactly the same rows, or where an iterative plan
    would otherwise grow with each step. The copy is a plain file scan, so nothing of the earlier
    plan (lineage, inferred constraints) is carried on, and it survives a lost executor.
    """
    spark = df.sparkSession
    base = spark.conf.get(SCRATCH_KEY, None) or f"{shared_root(spark)}/lastmile/stable"
    path = f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
