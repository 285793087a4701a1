"""Training texts whose middle part comes last, so that a model learns to fill gaps.

A document is a piece table: a list of descriptors (buffer, start, end) over its text and the
sentinels, neither of which is ever changed. Cutting splits descriptors, an arrangement permutes them,
and the inverse permutation restores the text. Characters are only read to write or hash the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.words import each

SENTINELS = ("<P>", "<S>", "<M>")
"""What stands before the prefix, the suffix and the middle."""

ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
"""Order of the pieces prefix, middle, suffix and the three sentinels (numbers 0 to 5) in each form."""

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
"""A word with the white space before it, or the white space at the end: cuts fall between units."""

INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


class PieceTable:
    """A text as descriptors over buffers that stay as they are."""

    def __init__(self, text: str):
        self.pieces = [(text, 0, len(text))]

    def cut(self, place: int) -> None:
        """Split the last piece that starts at or before ``place``; either part may be empty."""
        start = sum(b - a for _, a, b in self.pieces)
        for i in reversed(range(len(self.pieces))):
            buffer, a, b = self.pieces[i]
            start -= b - a
            if start <= place:
                self.pieces[i : i + 1] = [(buffer, a, a + place - start), (buffer, a + place - start, b)]
                return

    def add(self, *buffers: str) -> None:
        self.pieces += [(b, 0, len(b)) for b in buffers]

    def arrange(self, order: tuple[int, ...]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def restore(self, order: tuple[int, ...]) -> None:
        """Undo :meth:`arrange` with the same ``order``."""
        self.pieces = [self.pieces[order.index(i)] for i in range(len(order))]

    def texts(self) -> Iterator[str]:
        return (buffer[a:b] for buffer, a, b in self.pieces)

    def __str__(self) -> str:
        return "".join(self.texts())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.texts():
            digest.update(part.encode())
        return digest.hexdigest()


def infill(doc_id: int | None, text: str, seed: int, percent: int, spm_percent: int) -> tuple:
    """n, form, prefix_chars, middle_chars and the piece table of one document."""
    units = UNIT.findall(text)
    n = len(units)
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[i : i + 8], 16) for i in (0, 8, 16, 24))
    table = PieceTable(text)
    if not text or h3 % 100 >= percent or any(s in text for s in SENTINELS):
        return n, "plain", None, None, table
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle = sum(map(len, units[:first])), sum(map(len, units[first:last]))
    table.cut(prefix)
    table.cut(prefix + middle)
    table.add(*SENTINELS)
    form = "spm" if h4 % 100 < spm_percent else "psm"
    table.arrange(ARRANGEMENTS[form])
    return n, form, prefix, middle, table


def restored(form: str | None, output: str) -> str:
    """The text that :func:`infill` turned into ``output``."""
    table = PieceTable(output)
    if form in ARRANGEMENTS:
        order = ARRANGEMENTS[form]
        for sentinel in (SENTINELS[i - 3] for i in order if i >= 3):
            start = output.index(sentinel)
            if start:
                table.cut(start)
            table.cut(start + len(sentinel))
        table.restore(order)
        del table.pieces[3:]
    return str(table)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the documents, ``spm_percent`` of them with the suffix first.

    One row per input row: doc_id, n (units of the text), form (plain, psm or spm), the lengths of
    prefix and middle in characters (null if plain), output and its SHA-256. The draw depends on
    ``seed`` and doc_id alone, so reruns and repeated rows agree; null ids share one draw. Null texts
    count as empty. Empty texts and those that hold a sentinel stay plain. Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), each(batch["text"])):
                *facts, table = infill(doc_id, text or "", seed, percent, spm_percent)
                found.append((*facts, str(table), table.sha256()))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, INFILLED)


def original_text(form: Column, output: Column) -> Column:
    """The document's text, rebuilt from the form and output of :func:`fill_in_middle`."""

    def texts(forms: pa.Array, outputs: pa.Array) -> pa.Array:
        return pa.array([restored(f, o) for f, o in zip(forms.to_pylist(), outputs.to_pylist())], pa.string())

    texts.__annotations__ = {"forms": pa.Array, "outputs": pa.Array, "return": pa.Array}
    return F.arrow_udf(texts, "string")(form, output)


def document_infilling(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in ``tables`` rearranged, with checksums of the output and of the text read back from it."""
    rearranged = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    back = F.sha2(original_text(F.col("form"), F.col("output")), 256)
    return rearranged.withColumn("restored_sha256", back).drop("output")
