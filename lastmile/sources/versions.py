"""Several new table versions that become visible together.

Parquet tables cannot be changed in place, and a step may change several of them. Each step writes its
new versions to a folder of its own, ``v<number>/<table>``, and an empty file ``_COMPLETE`` there last. Readers
take each table from the newest complete folder that has it. A step that was stopped halfway has no
such file: the versions before it stay in use, and its folder is passed over.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from lastmile.sources.tables import Tables


class TableVersions:
    """The versions under the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        files, path = self._files(), self._path(*parts)
        return [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []

    def _numbers(self) -> list[int]:
        return sorted(int(name[1:]) for name in self._names() if re.fullmatch(r"v\d+", name))

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write all ``tables``, then make them visible; returns the number of the version."""
        number = max(self._numbers(), default=0) + 1
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/v{number}/{name}")
        self._files().create(self._path(f"v{number}", "_COMPLETE"), False).close()
        return number

    def paths(self) -> dict[str, str]:
        """Folder of each table's current version."""
        found: dict[str, str] = {}
        for number in self._numbers():
            names = self._names(f"v{number}")
            if "_COMPLETE" in names:
                found |= {name: f"{self.root}/v{number}/{name}" for name in names if name != "_COMPLETE"}
        return found

    def current(self, base: Tables) -> Tables:
        """``base`` with every table that has a version replaced by its current one."""
        return base.replace(**{name: self.spark.read.parquet(path) for name, path in self.paths().items()})
