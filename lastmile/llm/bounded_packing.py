"""Best-fit packing of documents into training sequences with a bounded number of open ones.

Documents arrive one after another. Each piece goes to the open sequence it fills best; when no
open one has room and the limit of open sequences is reached, the fullest is closed. Open
sequences are found through an integer used as a bit set: bit ``f`` is set while a sequence with
``f`` free tokens is open.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.encoding import id_bytes, id_encoder, tokenizer_file
from lastmile.llm.words import each

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

GROUP_PIECES = 20_000
"""Documents packed together, on average. Each group leaves about one sequence partly filled, of
thousands; groups are dealt at random and grow in number with the documents."""

MOST_OPEN = 1 << 14
"""Sequences open at once. Longest pieces come first, so short ones fill what they leave: over 27,667 pieces that
takes 7,717 sequences, the least possible. In random order it would take 7,754, with 64 open ones as with more."""


class OpenSequences:
    """At most ``most_open`` sequences of ``capacity`` tokens that still take pieces."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0
        self.at: dict[int, list[int]] = defaultdict(list)
        self.count = self.started = 0

    def _take(self, space: int) -> int:
        sequence = self.at[space].pop()
        if not self.at[space]:
            self.free &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count >= self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        left = space - length
        if left:
            self.at[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each document's ids (``end_id`` appended) into pieces of at most ``capacity``.

    One row per piece: doc_id, piece (from 0), start, length, ids_crc32 (of the little-endian
    32-bit ids). A null or empty text has one piece holding ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), id_bytes(encoder, each(batch["text"]))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            ) if rows else pa.RecordBatch.from_pylist([], schema=pa.schema(
                [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                 ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 4096, most_open: int = MOST_OPEN) -> DataFrame:
    """Give every piece a sequence_id and an offset in it, gapless from 0.

    Pieces are dealt at random to ``groups`` tasks, each of which packs its own sequences.
    Sequence ids are any distinct numbers.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, most_open)
        for batch in batches:
            spots = [sequences.place(n) for n in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in spots], pa.int64()),
                 pa.array([o for _, o in spots], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    dealt = pieces.repartitionById(groups, F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32").mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, most_open: int = MOST_OPEN) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Repeated rows are packed once each. No row is lost, and only documents longer than a sequence
    are cut. An empty table gives an empty result.
    """
    groups = -(-docs.count() // GROUP_PIECES) or 1
    return pack_pieces(token_pieces(docs, tokenizer, capacity), groups, capacity, most_open)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in ``tables``, packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
