"""What each document filter removes in every order in which the filters may run.

Documents are counted by part and failure mask (the set of filters that they fail), a table whose size does not
depend on the number of documents. Each part's counts become a decision diagram with one level for each
filter. Swapping neighbouring levels leads through all orders; in each, the path on which all
filters pass gives the documents kept and removed step by step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.sources.store import stable

FILTERS = "ABCDE"
"""A: under 100 words. B: under 80 % of them distinct. C: over 10 % capitals. D: signs that prose lacks.
E: repeats the text of a document with a smaller doc_id."""

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = re.compile("[#$%&*|]")

STEPS = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
           good_lost long, toxic_lost long, shapley long"""


def failed_alone(text: str) -> int:
    """Which of the filters A to D a text fails, as bits 0 to 3."""
    data = text.encode()
    words = data.split()
    n = len(words)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (n < 100, 100 * len(set(words)) < 80 * n, 100 * capitals > 10 * len(text), bool(SIGNS.search(text)))
    return sum(failed << bit for bit, failed in enumerate(fails))


def failure_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, empty if null) and mask (bit i set: fails filter i) of every document.

    Null texts count as empty. A null doc_id is neither smaller nor larger than any other, so filter E passes it.
    Rows that share doc_id and text are no copies of each other.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["part"], pa.array([failed_alone(t) for t in texts], pa.int32()),
                pa.array([blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary()),
            ], names=["doc_id", "part", "mask", "text_key"])

    read = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    alone = stable(read.mapInArrow(rows, "doc_id long, part string, mask int, text_key binary"))
    # Joining on the id as well keeps a text with very many copies from meeting in one task.
    first = alone.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return alone.join(first, ["doc_id", "text_key"], "left").select(
        "doc_id", "part", F.when(repeated, F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))


def adjacent_swaps(n: int) -> list[int]:
    """Places whose item is swapped with the next one, in turn, so that each order of n items comes up once."""
    if n < 2:
        return []
    swaps = []
    for i, inner in enumerate([*adjacent_swaps(n - 1), None]):
        # The last item moves through all others, leftwards and rightwards in turn.
        swaps += range(n - 1) if i % 2 else range(n - 2, -1, -1)
        if inner is not None:
            swaps.append(inner + (i % 2 == 0))
    return swaps


class MaskDiagram:
    """Counts by failure mask as a decision diagram whose equal parts are stored once.

    A node is (weight, the node if the level's filter passes, the node if it fails); a weight is a
    tuple of counts, and a leaf has a weight alone.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int):
        self.nodes: dict[tuple, tuple] = {}
        self.order = list(range(n_filters))
        nothing = (0,) * len(next(iter(counts.values())))
        level = [(counts.get(mask, nothing),) for mask in range(1 << n_filters)]
        while len(level) > 1:
            half = len(level) // 2
            level = [self.node(passed, failed) for passed, failed in zip(level[:half], level[half:])]
        # The last pairing, the top level, parted masks by their lowest bit.
        self.root = level[0]

    def node(self, passed: tuple, failed: tuple) -> tuple:
        new = tuple(map(sum, zip(passed[0], failed[0]))), passed, failed
        return self.nodes.setdefault(new, new)

    def swap(self, level: int) -> None:
        """Exchange the filter of ``level`` with the next one's."""
        self.root = self._swapped(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def _swapped(self, node: tuple, level: int) -> tuple:
        _, passed, failed = node
        if level:
            return self.node(self._swapped(passed, level - 1), self._swapped(failed, level - 1))
        return self.node(self.node(passed[1], failed[1]), self.node(passed[2], failed[2]))

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all filters pass: each filter with the weights kept and removed."""
        node = self.root
        for number in self.order:
            _, passed, failed = node
            yield number, passed[0], failed[0]
            node = passed


def audit_part(counts: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """All orders and steps of one part: STEPS without ``part``."""
    diagram = MaskDiagram(counts, len(filters))
    fails = [sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i in range(len(filters))]
    unique = [counts.get(1 << i, (0,))[0] for i in range(len(filters))]
    total, rows = [0] * len(filters), []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(filters[i] for i in diagram.order)
        for step, (i, kept, removed) in enumerate(diagram.steps(), 1):
            total[i] += removed[0]
            rows.append((i, order, step, kept[0], removed[0], fails[i] - removed[0], unique[i], *removed[1:]))
    return [(*row, total[i]) for i, *row in rows]


def audit_filters(masks: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, with document counts (see STEPS).

    ``masks`` is the result of :func:`failure_masks` or alike. kept and removed follow the order;
    redundant fail the step's filter but were removed before; unique_fails fail no other filter; good_lost
    and toxic_lost are the removed ones that ``labels`` marks with quality or toxic 1; shapley sums the
    filter's removed over all orders. Of repeated label rows, any 1 counts. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    counted = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")))

    def audit(table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("mask", "documents", "quality", "toxic")]
        rows = audit_part({mask: tuple(c) for mask, *c in zip(*columns)}, filters)
        part = table["part"][0].as_py()
        names = [c.split()[0] for c in STEPS.split(",")]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*((part, *r) for r in rows)), types)], names=names)

    return counted.groupBy("part").applyInArrow(audit, STEPS)


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit over all documents and labels in ``tables``."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failure_masks(docs), labels)
