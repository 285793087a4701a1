"""Near-duplicate vectors by cosine similarity.

Every vector is filed under all directions of a large structured code that it points along closely
enough. A direction is a pair of codewords, one for each half of the (rotated) space, so the fitting
ones are decoded from two short score lists instead of trying all. Vectors that share a direction
are compared exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.components import components, local_roots
from lastmile.sources.store import stable

DIRECTIONS = 40
"""Directions per vector, on average, at which two vectors with a cosine of 0.95 share one all but
certainly; LEAST_DIRECTIONS is what a vector far from all of them gets."""

LEAST_DIRECTIONS = 24
MOST_CODEWORDS = 2048
BLOCK_VECTORS = 1024


class DirectionCode:
    """``codewords`` ** 2 directions of a space, found by list decoding."""

    def __init__(self, dimensions: int, codewords: int):
        random = np.random.default_rng(dimensions)
        self.codewords, self.half = codewords, (dimensions + 1) // 2
        self.rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
        books = [random.standard_normal((codewords, n)) for n in (self.half, dimensions - self.half)]
        self.books = [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9) / math.sqrt(2) for b in books]
        share = min(0.5, DIRECTIONS / codewords**2)
        self.threshold = -NormalDist().inv_cdf(share) / math.sqrt(dimensions)

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the directions each unit vector exceeds the threshold for."""
        turned = unit @ self.rotation
        left, right = turned[:, : self.half] @ self.books[0].T, turned[:, self.half :] @ self.books[1].T
        keep = min(self.codewords, LEAST_DIRECTIONS)
        out = []
        for a, b in zip(left, right):
            # The best LEAST_DIRECTIONS pairs lie among the best so many codewords of each half.
            best_a, best_b = np.argpartition(-a, keep - 1)[:keep], np.argpartition(-b, keep - 1)[:keep]
            best = np.partition((a[best_a][:, None] + b[best_b]).ravel(), -keep)[-keep]
            least = min(self.threshold, best)
            i, j = np.flatnonzero(a + b.max() >= least), np.flatnonzero(b + a.max() >= least)
            at = np.nonzero(a[i][:, None] + b[j] >= least)
            out.append(np.sort(i[at[0]] * self.codewords + j[at[1]]))
        return out


def comparable(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors with a node number, how many rows hold each, and the smallest vec_id.

    Left out are vectors that are null or empty, hold null or non-finite components, or are zero.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vec"), F.count("*").alias("rows"), F.first("embedding").alias("embedding"))
    return stable(distinct.withColumn("node", F.monotonically_increasing_id()))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links(distinct: DataFrame, dimensions: int, least_cosine: float) -> DataFrame:
    """Links among vectors of one length: node, n (linked rows under one direction), root.

    A pair that shares several directions is counted under the first; root joins what is linked.
    """
    codewords = min(MOST_CODEWORDS, max(32, 1 << distinct.count().bit_length() // 2))
    rows = distinct.select("node", "rows", "embedding")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, count = DirectionCode(dimensions, codewords), np.zeros(codewords**2, np.int64)
        for batch in batches:
            for found in code.decode(unit_rows(batch["embedding"])) if batch.num_rows else ():
                count[found] += 1
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(count[used])], names=["direction", "n"])

    # At most one row per direction, and few of those are this full.
    full = rows.mapInArrow(sizes, "direction long, n long").groupBy("direction").agg(F.sum("n").alias("n"))
    blocks = {r.direction: -(-r.n // BLOCK_VECTORS) for r in full.filter(F.col("n") > BLOCK_VECTORS).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = DirectionCode(dimensions, codewords)
        for batch in batches:
            if not batch.num_rows:
                continue
            source, direction, low, high, lists = [], [], [], [], code.decode(unit_rows(batch["embedding"]))
            for row, (node, found) in enumerate(zip(batch["node"].to_pylist(), lists)):
                for d in found.tolist():
                    n = blocks.get(d, 1)
                    own = node % n
                    for other in range(n):
                        source.append(row)
                        direction.append(d)
                        low.append(min(own, other))
                        high.append(max(own, other))
            for at in range(0, len(source), 1 << 16):
                part = slice(at, at + (1 << 16))
                taken = pa.array(source[part])
                yield pa.RecordBatch.from_arrays([
                    pa.array(direction[part], pa.int64()), pa.array(low[part], pa.int32()), pa.array(high[part], pa.int32()),
                    *(batch[c].take(taken) for c in ("node", "rows", "embedding")),
                    pa.array([lists[r] for r in source[part]], pa.list_(pa.int64())),
                ], names=["direction", "low", "high", "node", "rows", "embedding", "directions"])

    def compare(group: pa.Table) -> pa.Table:
        unit = unit_rows(group["embedding"].combine_chunks())
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        nodes, n_rows = group["node"].to_numpy(), group["rows"].to_numpy()
        roots = nodes[local_roots(linked)] if linked.any() else nodes
        low, high, n = group["low"][0].as_py(), group["high"][0].as_py(), blocks.get(group["direction"][0].as_py(), 1)
        counted = linked
        if linked.any():
            held = group["directions"].combine_chunks()
            owner = np.repeat(np.arange(len(nodes)), np.diff(held.offsets.to_numpy()))
            values = held.flatten().to_numpy()
            before = values < group["direction"][0].as_py()
            _, column = np.unique(values[before], return_inverse=True)
            earlier = np.zeros((len(nodes), int(column.max(initial=-1)) + 1), np.float32)
            earlier[owner[before], column] = 1
            counted = linked & ~(earlier @ earlier.T > 0)
            if low != high:  # pairs inside one block are counted where the block meets itself
                counted &= (nodes % n)[:, None] != nodes % n
        total = counted @ n_rows
        told = (total > 0) | (roots != nodes)
        return pa.table({"node": nodes[told], "n": total[told].astype(np.int64), "root": roots[told]})

    dealt = rows.mapInArrow(deal, """direction long, low int, high int, node long, rows long,
                                     embedding array<double>, directions array<long>""")
    return dealt.groupBy("direction", "low", "high").applyInArrow(compare, "node long, n long, root long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Group vectors whose cosine, in double precision, is at least ``least_cosine``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept (vec_id = component_id). Equal
    vectors are compared once and counted as often as they occur. Vectors that are null, zero or
    hold null or non-finite components link with nothing, nor do vectors of different length; an
    empty table gives no rows.
    """
    embedding = F.col("embedding").cast("array<double>")
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))
    keyed = keyed.withColumn("k1", F.xxhash64("embedding")).withColumn("k2", F.hash("embedding"))
    distinct = comparable(keyed)
    found = [links(distinct.filter(F.size("embedding") == r.d), r.d, least_cosine)
             for r in distinct.select(F.size("embedding").alias("d")).distinct().collect()]
    if not found:
        alone = F.col("vec_id")
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    linked = found[0]
    for more in found[1:]:
        linked = linked.unionByName(more)
    linked = stable(linked)
    rooted = distinct.drop("embedding").join(linked.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    rooted = rooted.join(components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("vec").alias("component_id"))
    known = rooted.join(least, "root").select(
        "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("rows") - 1).alias("n_links"), "component_id")
    usable = F.forall("embedding", lambda x: x.isNotNull()) & F.exists("embedding", lambda x: x != 0)
    result = keyed.select("vec_id", "k1", "k2", usable.alias("usable")).join(known, ["k1", "k2"], "left")
    component = F.coalesce(F.when(F.col("usable"), F.col("component_id")), F.col("vec_id"))
    return result.select("vec_id", F.coalesce(F.when(F.col("usable"), F.col("n_links")), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings in ``tables`` at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
