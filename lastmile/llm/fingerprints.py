"""Document fingerprints from words of middling rarity (I-Match with random lexicons).

Very common words say little about a document and very rare ones are often typing errors, so a
fingerprint rests on the words whose inverse document frequency lies in a band. Several random
subsets of that lexicon are each matched with the document's distinct words and hashed; documents
that share words agree on part of the hashes, equal texts on all.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.words import WordHashes, each

BUCKET_BITS = 20
"""Document frequencies are counted per hash bucket of words, so the lexicon has a fixed size (128
kB as bits) at any corpus size. Words of the band outweigh what else falls into their bucket: that
is about words per document / 2^20 of the documents, well under the band's lower edge."""

BLOCK = 4096
IDF_BAND = (3.0, 7.6)
"""Natural logarithms: words found in 5% down to 0.05% of all documents."""

SUBSETS = 32
FEWEST_TERMS = 8
MULTIPLIERS = (np.random.default_rng(1).integers(1, 1 << 63, SUBSETS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def distinct_terms(hashes: WordHashes, text: str) -> np.ndarray:
    """Sorted distinct hashes of the words of ``text``, lower-cased."""
    return np.unique(hashes.of(set(text.lower().split())))


def band_lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> bytes:
    """Bits of the hash buckets whose document frequency over all of ``docs`` lies in the band."""
    n_docs = docs.count()
    most, least = n_docs * math.exp(-band[0]), n_docs * math.exp(-band[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for text in each(batch["text"]):
                buckets = distinct_terms(hashes, text or "") >> np.uint64(64 - BUCKET_BITS)
                counts[np.unique(buckets)] += 1
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([blocks[b].tobytes() for b in used], pa.binary())],
            names=["block", "counts"])

    def in_band(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in rows["counts"])
        bits = np.packbits((total >= max(least, 1)) & (total <= most))
        return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [bits.tobytes()]})

    counted = docs.select("text").mapInArrow(count, "block int, counts binary")
    lexicon = bytearray((1 << BUCKET_BITS) // 8)
    for row in counted.groupBy("block").applyInPandas(in_band, "block int, bits binary").collect():
        lexicon[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = row.bits
    return bytes(lexicon)


class Fingerprinter:
    """Fingerprints as {level: hashes of SUBSETS lexicon subsets, 0 where no word falls in one}.

    A subset of level ``l`` holds each word with probability 2^-l. The levels used depend on the
    number of words kept, so that a subset meets about one of them; documents of similar length
    share levels.
    """

    def __init__(self, lexicon: bytes):
        self.lexicon = np.unpackbits(np.frombuffer(lexicon, np.uint8)).astype(bool)
        self.hashes = WordHashes()

    def levels(self, text: str) -> dict[int, np.ndarray]:
        terms = distinct_terms(self.hashes, text)
        kept = terms[self.lexicon[terms >> np.uint64(64 - BUCKET_BITS)]]
        if len(kept) < FEWEST_TERMS:
            kept = terms
        if not len(kept):
            return {}
        drawn = kept[:, None] * MULTIPLIERS
        value = (kept ^ (kept >> np.uint64(29))) * MULTIPLIERS[0]
        middle = (len(kept) - 1).bit_length()
        out = {}
        for level in range(max(0, middle - 1), middle + 2):
            inside = drawn <= np.uint64((1 << (64 - level)) - 1)
            hashed = np.where(inside, value[:, None], np.uint64(0)).sum(axis=0, dtype=np.uint64)
            out[level] = np.where(inside.any(axis=0), (hashed >> np.uint64(48)) | np.uint64(1), np.uint64(0))
        return out


def as_string(levels: dict[int, np.ndarray]) -> str:
    return ".".join(f"{level:02x}{hashes.astype('>u2').tobytes().hex()}" for level, hashes in levels.items())


def likeness(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> float:
    """Share of equal hashes among the subsets that hold a word of either document."""
    if not a or not b:
        return float(len(a) == len(b))
    same = used = 0
    for level in a.keys() & b.keys():
        used += int(np.count_nonzero(a[level] | b[level]))
        same += int(np.count_nonzero((a[level] == b[level]) & (a[level] > 0)))
    return same / used if used else 0.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` into ranges of descending doc_id so that each document meets the next one.

    Every range also gets a copy of the first document of the range after it (the last range: of
    the very first), marked ``borrowed`` and sorted last. Only range edges reach the driver.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    cuts = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    edges = np.unique(np.array(cuts or [0], dtype=np.int64))

    def place(doc_ids: pa.Array) -> np.ndarray:
        known = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return len(edges) - np.searchsorted(edges, known, side="left")

    def range_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(place(doc_ids), pa.int32())

    range_of.__annotations__ = {"doc_ids": pa.Array, "return": pa.Array}
    firsts = ids.groupBy(F.arrow_udf(range_of, "int")("doc_id").alias("at")).agg(F.max("doc_id").alias("first"))
    firsts = sorted((r["at"], r["first"]) for r in firsts.collect() if r["first"] is not None)
    lender = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def targets_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array([[at] if i not in lender else [at, lender[i]]
                         for i, at in zip(doc_ids.to_pylist(), place(doc_ids).tolist())], pa.list_(pa.int32()))

    targets_of.__annotations__ = {"doc_ids": pa.Array, "return": pa.Array}
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        "doc_id", "text", F.posexplode(F.arrow_udf(targets_of, "array<int>")("doc_id")).alias("borrowed", "range"))
    dealt = dealt.repartitionById(len(edges) + 1, F.col("range"))
    return dealt.sortWithinPartitions("borrowed", F.col("doc_id").desc_nulls_last(), "text")


def fingerprint_documents(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Fingerprint every document, and the text it would be if its second half were replaced.

    The edited text keeps the first half and continues with as many characters from the start of
    the next document in descending doc_id order (all of it if it is shorter; the last document is
    followed by the first). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: likeness to the edited text's fingerprint and
    to the next document's. A null text counts as empty; empty texts have an empty fingerprint and
    equal each other; null doc_ids come last; rows that repeat a doc_id follow each other; an empty
    table gives no rows.
    """
    lexicon = band_lexicon(docs, band)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def compared(prints: Fingerprinter, own: tuple, following: tuple) -> tuple:
        doc_id, text, levels = own
        edited = text[: len(text) - len(text) // 2] + following[1][: len(text) // 2]
        changed = prints.levels(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_string(levels),
                as_string(changed), likeness(levels, changed), likeness(levels, following[2]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(lexicon)
        own = first = None
        for batch in batches:
            out = []
            for doc_id, text, borrowed in zip(batch["doc_id"].to_pylist(), each(batch["text"]), batch["borrowed"].to_pylist()):
                text = text or ""
                following = (doc_id, text, prints.levels(text))
                first = first or following
                if own:
                    out.append(compared(prints, own, following))
                own = None if borrowed else following
            if out:
                yield table(out)
        if own:
            # Only a range without any doc_id borrows no document: its last one is followed by its first.
            yield table([compared(prints, own, first)])

    schema = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
                near_edited double, near_next double"""
    return with_next(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document in ``tables``, with their likeness to an edit and a neighbour."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
