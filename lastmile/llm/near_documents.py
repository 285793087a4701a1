"""Near-duplicate documents by the overlap of their word shingles.

SuperMinHash signatures, cut into bands, bring together documents that are likely to overlap; every
link is then confirmed on the full shingle sets. Documents with the same set count as one. In each
bucket all members are compared with its best-connected one, so large groups of copies cost no more
than their size; members that this does not link are compared with the rest of the group in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.components import components, local_roots
from lastmile.llm.words import WordHashes, ascii_words, each
from lastmile.sources.store import stable

POSITIONS = 97
BANDS, BAND_ROWS = 19, 5
"""Two sets with a Jaccard similarity of 0.85 share no band once in 70,000 pairs; at 0.8 once in
1,700. POSITIONS is a prime, at least BANDS x BAND_ROWS."""

BLOCK_DOCS = 1024
ROW = "_place_of_row"
COLUMNS = 4096
BATCH_WORDS = 1 << 17
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[3]
    x = (x ^ (x >> np.uint64(29))) * MIX[0]
    return x ^ (x >> np.uint64(32))


def shingle_set(hashes: WordHashes, text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words; a shorter text is one run, none if empty."""
    found = hashes.of(ascii_words(text))
    width = min(words, len(found))
    if not width:
        return found
    n = len(found) - width + 1
    runs = np.full(n, width, np.uint64)
    for i in range(width):
        runs = mixed(runs * MIX[1] + found[i : i + n])
    return np.unique(runs)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures, one row of POSITIONS values per non-empty set.

    In round j every element offers j plus a random fraction at one position; over the rounds
    its positions form a permutation. A set is finished when all its positions hold less than the
    next round could offer, so large sets stop after one or two rounds.
    """
    docs = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    best = np.full((len(sets), POSITIONS), np.iinfo(np.uint64).max, np.uint64)
    drawn = mixed(elements * MIX[2] + MIX[1])
    first, step = drawn % np.uint64(POSITIONS), (drawn >> np.uint64(32)) % np.uint64(POSITIONS - 1) + np.uint64(1)
    for j in range(POSITIONS):
        at = (first + step * np.uint64(j)) % np.uint64(POSITIONS)
        salt = np.uint64((int(MIX[0]) * (j + 1)) % (1 << 64))
        offer = (mixed(elements + salt) >> np.uint64(7)) | np.uint64(j << 57)
        np.minimum.at(best.reshape(-1), docs * POSITIONS + at.astype(np.int64), offer)
        open_docs = best.max(axis=1) >= np.uint64((j + 1) << 57)
        left = open_docs[docs]
        if not left.any():
            break
        if not left.all():
            docs, elements, first, step = docs[left], elements[left], first[left], step[left]
    return best


def band_keys(best: np.ndarray) -> np.ndarray:
    """One key per band; the band's number is part of it."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(best), 1))
    for row in range(BAND_ROWS):
        keys = mixed(keys * MIX[1] + best[:, row : BANDS * BAND_ROWS : BAND_ROWS])
    return keys.view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, content (hash of the shingle set, null without one) and band keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, places, sets, held = [], [], [], 0
            for i, (doc_id, place, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist(), each(batch["text"]))):
                ids.append(doc_id)
                places.append(place)
                sets.append(shingle_set(hashes, text, words))
                held += len(sets[-1])
                if held >= BATCH_WORDS or i == len(batch) - 1:
                    bands = band_keys(signatures(sets))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([b if len(s) else None for s, b in zip(sets, bands)], pa.list_(pa.int64())),
                    ], names=["doc_id", "place", "n_shingles", "content", "bands"])
                    ids, places, sets, held = [], [], [], 0

    return docs.select(F.col("doc_id").cast("long"), text_place().alias("place"), "text").mapInArrow(
        rows, "doc_id long, place long, n_shingles long, content binary, bands array<long>")


def text_place() -> Column:
    """What a text is found by again: its doc_id or, without one, its hash."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """node and full shingle set of each row of ``wanted`` (node, place, content)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, sets = [], []
            for node, content, text in zip(batch["node"].to_pylist(), batch["content"].to_pylist(), each(batch["text"])):
                found = shingle_set(hashes, text, words).tobytes()
                if xxhash.xxh3_128_digest(found) == content:
                    nodes.append(node)
                    sets.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    texts = docs.select(text_place().alias("place"), "text").join(wanted, "place")
    found = texts.select("node", "content", "text").mapInArrow(rows, "node long, shingles binary")
    return found.dropDuplicates(["node"])


def confirm(pairs: DataFrame, percent: int) -> DataFrame:
    """Add ``linked`` to pairs of shingle sets (a_set, b_set), by exact Jaccard similarity."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x, y in zip(batch["a_set"].to_pylist(), batch["b_set"].to_pylist()):
                shared = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                out.append(100 * shared >= percent * ((len(x) + len(y)) // 8 - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(out)], names=["a", "b", "linked"])

    return pairs.select("a", "b", "a_set", "b_set").mapInArrow(linked, "a long, b long, linked boolean")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def links_in_blocks(groups: DataFrame, percent: int) -> DataFrame:
    """Links inside each group (columns hub, i, j, node, shingles) as a forest: a, b."""

    def link(rows: pa.Table) -> pa.Table:
        nodes = np.array(rows["node"].to_pylist())
        nodes, first = np.unique(nodes, return_index=True)
        all_sets = rows["shingles"].to_pylist()
        sets = [np.frombuffer(all_sets[i], np.uint64) for i in first]
        size = np.array([len(s) for s in sets])
        shared = overlaps(sets).astype(np.int64)
        roots = local_roots(100 * shared >= percent * (size[:, None] + size - shared))
        moved = roots != np.arange(len(nodes))
        return pa.table({"a": pa.array(nodes[moved], pa.int64()), "b": pa.array(nodes[roots[moved]], pa.int64())})

    return groups.groupBy("hub", "i", "j").applyInArrow(link, "a long, b long")


def compare_rest(tested: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare documents that their hub did not link with all others under the same hub.

    Groups are cut into blocks of about BLOCK_DOCS. Unlinked documents meet every block of their
    group, linked ones only blocks of unlinked ones.
    """
    counts = tested.groupBy("b").agg(F.count("*").alias("n"), F.sum((~F.col("linked")).cast("long")).alias("rest"))
    counts = counts.filter("n > 1 AND rest > 0").select(
        F.col("b").alias("hub"), F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("blocks"),
        F.ceil(F.col("rest") / BLOCK_DOCS).cast("int").alias("rest_blocks"))
    members = tested.select(F.col("b").alias("hub"), F.col("a").alias("node"), "linked").join(counts, "hub")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    as_member = members.withColumn("j", F.pmod(F.hash("node"), F.col("blocks"))).withColumn("i", every("rest_blocks"))
    as_rest = members.filter("NOT linked").withColumn("i", F.pmod(F.hash("node"), F.col("rest_blocks"))).withColumn("j", every("blocks"))
    columns = ["hub", "i", "j", "node"]
    groups = as_member.select(columns).unionByName(as_rest.select(columns)).distinct()
    return links_in_blocks(groups.join(sets, "node"), percent)


def near_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` % of their distinct runs of ``words`` words.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (doc_id = component_id). Null and empty texts have no
    shingles and link with nothing; shorter texts are one run. A null doc_id links its neighbours like any
    other, but names no group unless all its members lack one. Equal shingle sets are linked, rows
    that repeat a doc_id are judged by their own text, and an empty table gives no rows.
    """
    sketched = stable(sketch(docs, words))
    classes = sketched.filter("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("doc"), F.min("place").alias("place"), F.first("bands").alias("bands"))
    classes = stable(classes.withColumn("node", F.monotonically_increasing_id()))
    keyed = classes.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = stable(keyed.join(shared, "key"))
    # The member whose buckets are fullest is most like the others.
    standing = keyed.groupBy("node").agg(F.sum("n").alias("standing"))
    hubs = keyed.join(standing, "node").groupBy("key").agg(F.max(F.struct("standing", "node"))["node"].alias("b"))
    pairs = keyed.join(hubs, "key").filter("node != b").select(F.col("node").alias("a"), "b").distinct()
    pairs = stable(pairs)
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    sets = stable(shingles_of(docs, classes.select("node", "place", "content").join(nodes, "node"), words))
    with_sets = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
    tested = stable(confirm(with_sets, percent))
    links = tested.filter("linked").select("a", "b").unionByName(compare_rest(tested, sets, percent))
    rooted = classes.select("node", "content", "doc").join(components(links), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("doc").alias("component_id"))
    known = rooted.join(least, "root").select("content", "component_id")
    grouped = sketched.drop("bands", "place").join(known, "content", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per group of near copies, with all its columns.

    Rows are numbered once and written with their numbers, so repeated rows count as copies of each
    other and null doc_ids do no harm. Rows without any word all stay.
    """
    placed = stable(docs.withColumn(ROW, F.monotonically_increasing_id()))
    groups = near_documents(placed.select(F.col(ROW).alias("doc_id"), "text"), words, percent)
    copies = stable(groups.filter("NOT kept").select(F.col("doc_id").alias(ROW)))
    return placed.join(copies, ROW, "left_anti").drop(ROW)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``tables``: 85% of their runs of three words."""
    return near_documents(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
