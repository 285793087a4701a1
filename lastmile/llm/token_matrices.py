"""Packed matrices of token ids, ready for training.

Documents are encoded and packed in blocks of a few thousand sequences, each within one task, so
no token crosses the network. Inside a block, pieces are placed longest first, each in the
sequence with the least room that still holds it; a segment tree over the free room finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.encoding import id_bytes, id_encoder, tokenizer_file
from lastmile.llm.words import each

ROWS = """input_ids binary, position_ids binary, cu_seqlens array<int>, n_tokens int, doc_ids array<long>,
          doc_starts array<long>"""

BLOCK_TOKENS = 4 << 20
"""Tokens packed together. Each block leaves about one sequence in a thousand partly filled."""


class FreeRoom:
    """Segment tree over room sizes: finds the smallest free room of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, size: int, change: int) -> None:
        node = size + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def put(self, size: int, row: int) -> None:
        self.rows[size].append(row)
        self._add(size, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) for the tightest fit, or None."""
        node = size + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` by row, placed longest first into the tightest row that has room."""
    rows: list[list[int]] = []
    free = FreeRoom(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = free.take(lengths[i]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            free.put(room - lengths[i], row)
    return rows


def pack_token_ids(
    docs: DataFrame, tokenizer: str, seq_len: int = 4096, end_id: int = 50256, pad_id: int = 50256
) -> DataFrame:
    """Matrices of ``seq_len`` ids, one row each, that hold every token of every document once.

    input_ids are little-endian unsigned 16-bit ids, padded with ``pad_id``; position_ids (same
    form) restart at 0 with each segment, padding included; cu_seqlens are the cumulative segment
    lengths from 0 to n_tokens, the tokens before padding. doc_ids and doc_starts say which
    document each segment comes from and how many of its ids come before. ``end_id`` ends every
    document. Documents longer than a row are cut without loss; null and empty texts give
    ``end_id`` alone; repeated rows are packed once each; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")
    names = ["input_ids", "position_ids", "cu_seqlens", "n_tokens", "doc_ids", "doc_starts"]
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    counting = np.arange(seq_len, dtype="<u2")

    def matrices(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        lengths = [len(ids) for _, _, ids in pieces]
        packed = best_fit_decreasing(lengths, seq_len)
        for at in range(0, len(packed), 512):
            out = []
            for row in packed[at : at + 512]:
                ends = np.cumsum([0, *(lengths[i] for i in row)])
                filled = int(ends[-1])
                padding = np.full(seq_len - filled, pad_id, "<u2")
                ids = np.concatenate([*(pieces[i][2] for i in row), padding])
                positions = np.concatenate([*(counting[: lengths[i]] for i in row), counting[: seq_len - filled]])
                out.append((ids.tobytes(), positions.tobytes(), ends.tolist(), filled,
                            [pieces[i][0] for i in row], [pieces[i][1] for i in row]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), id_bytes(encoder, each(batch["text"]))):
                tokens = np.frombuffer(ids + end, "<u4").astype("<u2")
                for start in range(0, len(tokens), seq_len):
                    pieces.append((doc_id, start, tokens[start : start + seq_len]))
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    yield from matrices(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from matrices(pieces)

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, ROWS)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_token_matrices(docs: DataFrame, tokenizer: str, path: str, **options) -> None:
    """Write the matrices of :func:`pack_token_ids` as Parquet under ``path``, which must be new."""
    pack_token_ids(docs, tokenizer, **options).write.parquet(path)


def document_token_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Packed matrices of every document in ``tables``: byte-level ids, 4096 to a row."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_token_ids(docs, tokenizer_file("byte_bpe_50k.json"))
