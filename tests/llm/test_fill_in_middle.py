"""Rearranged documents on made-up texts: exact round trips, and a plain reading of the rules."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from lastmile.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """(n, form, output) built by slicing strings."""
    units = re.findall(r"[ \t\n\x0b\x0c\r]*[^ \t\n\x0b\x0c\r]+|[ \t\n\x0b\x0c\r]+", text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    rng = random.Random(6)
    signs = ["a", "é", "漢", "😀", " ", "\n", "\t", "\x1c", " ", "word", "  "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(300)]
    texts += ["", " ", "one", "has <S> inside", "tail  \n", "long " * 50_000]
    rows = [*enumerate(texts), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    found = fim.fill_in_middle(docs).withColumn("back", fim.original_text(F.col("form"), F.col("output"))).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id]
        assert (r.n, r.form, r.output) == plainly(r.doc_id, text) and r.back == text
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")
        if r.form != "plain":
            prefix, middle = r.output.split("<P>")[1][: r.prefix_chars], r.output.split("<M>")[1]
            assert text.startswith(prefix + middle) and len(middle) == r.middle_chars
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_null_ids_and_texts(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, "some words here"), (5, None)], "doc_id long, text string")
    found = fim.fill_in_middle(docs, percent=100).collect()
    first, second, empty = sorted(found, key=lambda r: (r.doc_id is not None))
    assert first == second and first.form != "plain" and (empty.n, empty.form, empty.output) == (0, "plain", "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_split_descriptors_and_permutations_undo_themselves():
    table = fim.PieceTable("abcdef")
    for place in (2, 2, 6):
        table.cut(place)
    assert list(table.texts()) == ["ab", "", "cdef", ""]
    table.arrange((2, 0, 3, 1))
    assert str(table) == "cdefab"
    table.restore((2, 0, 3, 1))
    assert str(table) == "abcdef"
