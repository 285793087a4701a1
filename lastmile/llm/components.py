"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.sources.store import stable


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns a and b, long): node, root.

    Alternates two steps that keep components whole: each node's larger neighbours, then its smaller
    ones, are linked to the smallest node around it. Every component ends as a star; the number of
    rounds grows with the logarithm of its size. Each round is written to the shared folder.
    """
    edges = stable(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stable(smaller.unionByName(least.withColumnRenamed("m", "b")).distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select("node", F.col("node").alias("root")))
        before = now


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable row for each row of a symmetric boolean matrix."""
    n = len(linked)
    roots = np.arange(n)
    reach = linked | np.eye(n, dtype=bool)
    while True:
        least = np.where(reach, roots, n).min(axis=1)
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least
