"""Typed scans of the domain tables.

A :class:`Tables` bundle reads each table lazily with its declared schema, so Catalyst sees a
plain Parquet (or CSV) scan it can prune and push filters into. ``t.table(name)`` is the table
as stored. ``t.rows(name)`` collapses exact copies in the three tables whose rows may arrive twice
(the copy is identified by the key, so only the key is hashed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lastmile.schema import REPEATABLE, SCHEMAS


class Tables:
    """The domain tables of one snapshot, read on first use and replaceable by newer versions."""

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._frames[name]

    def has(self, name: str) -> bool:
        """True when the bundle already holds a frame for ``name`` (read or replaced)."""
        return name in self._frames

    def rows(self, name: str) -> DataFrame:
        """The table with exact copies collapsed where the data may repeat rows."""
        df = self.table(name)
        key = REPEATABLE.get(name)
        return df.dropDuplicates([key]) if key else df

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle sharing this one's scans, with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, self.fmt, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.rows(name)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema. ``fmt`` is ``parquet`` or ``csv`` (with header)."""
    reader = spark.read.schema(SCHEMAS[name])
    location = f"{path.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{path.rstrip('/')}/{name}"
    if fmt == "parquet":
        return reader.parquet(location)
    if fmt == "csv":
        # CSV has no lists: they are read as text, items parted by commas.
        lists = [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, ArrayType)]
        flat = StructType([StructField(f.name, StringType()) if f.name in lists else f for f in SCHEMAS[name].fields])
        rows = spark.read.schema(flat).option("header", True).csv(location)
        return rows.withColumns({c: F.split(F.regexp_replace(c, r"[\[\]\s\"]", ""), ",") for c in lists})
    raise ValueError(f"unsupported format {fmt}")


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Open the domain tables under ``path`` (one ``<name>.parquet`` each)."""
    return Tables(spark, path, fmt)
