"""The training-data operators on small made-up tables, against plain computations of their results."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lastmile.llm import (
    bounded_packing, fingerprints, lm_scoring, mixing, near_documents, near_vectors, token_counts, token_matrices, toxicity,
    url_filter,
)
from lastmile.llm.encoding import id_bytes, id_encoder, tokenizer_file
from lastmile.sources.store import stable

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score double, row long"
WORDS = ["alder", "birch", "cedar", "douglas", "elm", "fir", "gum", "hazel", "ivy", "juniper", "kapok", "larch", "maple", "naïve", "oak"]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, odd white space, empty and null values, a long text."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    base = text(200)
    near = base.split()
    near[50] = "changed"
    odd = ["", None, "one", "two words", "a\t b c  d\n\n e <|endoftext|> f ", "x\x1cy !\x1cz", text(6000), base, base, " ".join(near), base.upper()]
    texts = odd + [text(rng.randint(1, 300)) for _ in range(40)]
    return [(i, t, "en", "abc"[i % 3] if i % 7 else None, 0, 0.5, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows + [(None, "no id", None, "a", 0, 0.0, 2), rows[20]], DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_token_counts_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    counted = {(r.doc_id, r.n_bytes): r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    for r in docs.collect():
        text = r.text or ""
        assert counted[r.doc_id, len(text.encode())] == len(whole.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_units_give_the_ids_of_the_whole_text(name):
    """Made-up strings of letters, marks, accents and white space that stand in odd places."""
    rng = random.Random(9)
    signs = [*"aAsStTlLéÉñßİıKΣσςЖж12²½   \t\n..,'\"!?)(]-_<\u0331\u0301\u0338\u00a0漢", "'s", "'ll ", "H\u0331", "<|endoftext|>", "<|ENDOFTEXT|>", " Word", "\u01c5"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = id_encoder(tokenizer_file(name))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, id_bytes(encoder, texts), whole):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected.ids, text


def test_packed_pieces_hold_every_token_without_gaps(docs):
    path = tokenizer_file("word_bpe_49k.json")
    whole, sequences, crcs = Tokenizer.from_file(path), defaultdict(list), Counter()
    for r in bounded_packing.pack_documents(docs, path, capacity=256).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        crcs[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
    for spots in sequences.values():
        assert [o for o, _ in sorted(spots)] == np.cumsum([0, *(n for _, n in sorted(spots))])[:-1].tolist()
        assert sum(n for _, n in spots) <= 256
    expected = Counter()
    for r in docs.collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at : at + 256]
            expected[r.doc_id, piece, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    assert crcs == expected
    assert len(sequences) <= math.ceil(sum(n for s in sequences.values() for _, n in s) / 256) + 1


@pytest.mark.parametrize("most_open", [1, 3, 20])
def test_the_fullest_sequence_closes_at_the_limit(most_open):
    rng = random.Random(7)
    sequences, free, closed = bounded_packing.OpenSequences(50, most_open), {}, 0
    for _ in range(2000):
        length = rng.randint(1, 50)
        best = min((f for f in free.values() if f >= length), default=None)
        if best is None and len(free) == most_open:
            full = min(free.values())
            expected_closed = [s for s, f in free.items() if f == full]
            closed += 1
        else:
            expected_closed = []
        sequence, offset = sequences.place(length)
        assert offset == (0 if best is None else 50 - best)
        assert (sequence in free) == (best is not None) and free.get(sequence, 50) == 50 - offset
        free[sequence] = 50 - offset - length
        open_now = {s for spots in sequences.at.values() for s in spots}
        gone = free.keys() - open_now - {s for s, f in free.items() if f == 0}
        assert len(gone) == bool(expected_closed) and gone <= set(expected_closed)
        free = {s: f for s, f in free.items() if s in open_now}
        assert len(free) <= most_open
    assert closed > 20


def test_token_matrices_decode_to_the_texts(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = []
    for r in token_matrices.pack_token_ids(docs, path, seq_len=128).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 128 and r.cu_seqlens[-1] == r.n_tokens
        for a, b, doc, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.append((doc, start, ids[a:b].tolist()))
    whole, texts = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}
    for doc in texts.keys() - {20}:  # 20 is there twice
        ids = [i for _, _, part in sorted((p for p in pieces if p[0] == doc), key=lambda p: p[1]) for i in part]
        assert whole.decode(ids[:-1], skip_special_tokens=False) == texts[doc]
    assert sum(p[0] == 20 and p[1] == 0 for p in pieces) == 2


def test_tightest_fit_matches_a_plain_search():
    rng = random.Random(2)
    room, held = token_matrices.FreeRoom(64), []
    for row in range(500):
        size = rng.randint(1, 64)
        if rng.random() < 0.5:
            room.put(size, row)
            held.append(size)
        else:
            best = min((s for s in held if s >= size), default=None)
            found = room.take(size)
            assert (found and found[0]) == best
            if best:
                held.remove(best)


def test_mix_meets_its_targets(docs):
    taken = mixing.mix_sources(docs).collect()
    assert len(taken) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in taken)
    by_source = defaultdict(list)
    for r in taken:
        by_source[r.source].append(r)
    for some in by_source.values():
        assert some[0].source_size == sum(r["size"] for r in some)
        assert abs(sum(r.taken for r in some) - some[0].target) <= max(r["size"] for r in some) / 2 + 1
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in taken)


def test_targets_are_reshared_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 290)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0)).collect()}
    assert target == pytest.approx({"a": 30, "b": 370 * 2 / 3, "c": 370 / 3})


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_documents_equal_all_pairs(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text, 3) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    for r in near_documents.near_documents(docs, words=3, percent=85).collect():
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    left = near_documents.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 3


def test_unlinked_members_of_a_group_still_meet(spark):
    # Two variants lie too far from the hub but close to each other.
    base = [f"w{i}" for i in range(100)]
    far = base[:80] + [f"v{i}" for i in range(20)]
    texts = [base, base[:-1] + ["z"], base[:-1] + ["y"], far, far[:-1] + ["x"]]
    sets = near_documents.WordHashes()
    packed = [near_documents.shingle_set(sets, " ".join(t), 3).tobytes() for t in texts]
    stored = spark.createDataFrame(list(enumerate(packed)), "node long, shingles binary")
    tested = spark.createDataFrame([(1, 0, True), (2, 0, True), (3, 0, False), (4, 0, False)], "a long, b long, linked boolean")
    found = {frozenset(r) for r in near_documents.compare_rest(tested, stored, 85).collect()}
    assert found == {frozenset((1, 2)), frozenset((3, 4))}


def test_near_copies_meet_around_one_without_an_id(spark):
    base = [f"w{i}" for i in range(40)]
    texts = [(3, [*base, "x"]), (None, base), (5, ["y", *base]), (None, ["other", "words"]), (8, ["z"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_documents.near_documents(docs, words=3, percent=94).collect()}
    assert found == {(3, 39): 3, (None, 38): 3, (5, 39): 3, (None, 1): None, (8, 1): 8}


@pytest.mark.parametrize("ids", [[None] * 3, [None], [None, 1, None, 2]])
def test_every_document_without_an_id_gets_a_fingerprint(spark, ids):
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
    assert fingerprints.fingerprint_documents(docs).count() == len(ids)


@pytest.mark.parametrize("step", [near_documents.drop_near_copies, mixing.mixed_rows])
def test_rows_keep_their_numbers_when_files_are_split_anew(spark, rows, tmp_path, step):
    """Rows are found again even if a later job deals the files to other tasks than the first."""
    texts = [(r[0], r[1], "a" if r[0] % 3 else "b") for r in rows if r[1]]
    spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(8).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    usual = {k: spark.conf.get(k, None) for k in ("spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        expected = sorted(r.doc_id for r in stable(step(docs)).collect())
        left = step(docs)
        spark.conf.set("spark.sql.files.minPartitionNum", "100")
        assert sorted(r.doc_id for r in left.collect()) == expected
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((120, 16))
    x[40:80] = x[0] + 0.1 * rng.standard_normal((40, 16))
    x[80] = 2 * x[1]
    x[81] = x[1]
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(200, None, 0), (201, [0.0] * 16, 0), (202, [None] + [1.0] * 15, 0), (203, [math.nan] * 16, 0), (204, [1.0], 0), (205, [], 0)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(120, dtype=bool)
    roots = near_vectors.local_roots(linked)
    for i in range(120):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), roots[i])
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 206))


def test_language_model_counts_and_probabilities(docs):
    from pyspark.sql import functions as F

    scored = lm_scoring.score_documents(docs, F.col("doc_id") % 5 == 1, tokenizer_file("piece_bpe_32k.model")).collect()
    uses = Counter()
    for r in docs.collect():
        if r.doc_id is None or r.doc_id % 5 != 1:
            uses.update([*(r.text or "").encode().lower().split(), b""])
    total, texts = sum(uses.values()), {r.doc_id: r.text for r in docs.collect()}
    assert len(scored) == docs.count()
    for r in scored:
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), b""]
        base = sum(math.log10((uses[w] + 0.5) / (total + 0.5 * (len(uses) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in uses for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_spelling_sums_over_all_segmentations():
    model = lm_scoring.SpellingModel(["▁", "▁a", "a", "b", "ab"], [1.0, 1.0, 1.0, 1.0, 2.0], 0.5)
    # ▁|a|b, ▁a|b and ▁|ab, each piece after the first at half its weight, and a stop.
    ways = 0.5 * 0.125 * 0.125 + 0.5 * 0.125 + 0.5 * 0.25
    assert model.log_probability("ab") == pytest.approx(math.log(ways * 0.5))


def test_fingerprints_follow_the_text(docs):
    rows = fingerprints.fingerprint_documents(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None), reverse=True)
    assert len(rows) == docs.count()
    assert by_id[7].fingerprint == by_id[8].fingerprint and by_id[8].near_next == 1.0
    import hashlib
    for (i, text), (_, after) in zip(texts, texts[1:]):
        if i != 20:
            edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
            assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_nearest_examples_are_exact_and_blocks_are_skipped():
    # Twenty subjects with words of their own, and some words that all share.
    rng = np.random.default_rng(5)
    dense = np.zeros((3000, 460))
    for i, row in enumerate(dense):
        row[20 * (i % 20) + rng.choice(20, rng.integers(1, 9), replace=False)] = 1
        row[400 + rng.choice(60, 5, replace=False)] = 0.3
    dense *= rng.random(dense.shape) + 0.1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense[100] = dense[0]
    example, terms = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(terms, dense[example, terms], np.bincount(example), 460)
    visited, plain = [], index.cosines
    index.cosines = lambda block: visited.append(block) or plain(block)
    for row in dense[:100]:
        held = np.flatnonzero(row)
        found = index.nearest(held, row[held], 10, 0.2)
        best = np.sort(dense @ row)[::-1][:10]
        assert [s for s, _ in found] == pytest.approx(best[best >= 0.2], abs=1e-5)
        assert [e for _, e in found][0] in (0, np.argmax(dense @ row))
    assert 100 <= len(visited) < 0.3 * 100 * index.n_blocks
    assert index.nearest(np.array([400]), np.array([0.01]), 10, 0.2) == []


def test_toxic_words_are_learnt(spark):
    # Made up: "grumbl" marks the toxic documents.
    rng = random.Random(1)
    text = lambda bad: " ".join([rng.choice(WORDS) + rng.choice(WORDS) for _ in range(40)] + ["Grumbl" + rng.choice(["ed", "ing!", "er"])] * bad)
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(400)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(400, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert found == {i: int(i % 5 == 0 and i < 400) for i in range(402)}
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter("score > 0").count() == 0


@pytest.mark.parametrize("clean_of_ten", [5, 2])
def test_toxic_words_are_learnt_from_any_share_of_labels(spark, clean_of_ten):
    # Made up: "grumbl" marks the toxic documents.
    rng = random.Random(2)
    bad = lambda i: i % 10 >= clean_of_ten
    text = lambda i: " ".join([rng.choice(WORDS) + rng.choice(WORDS) for _ in range(40)] + ["Grumbl" + rng.choice(["ed", "ing!", "er"])] * bad(i))
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad(i))) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert found == {i: int(bad(i)) for i in range(400)}


def test_copies_of_toxic_examples_are_found_without_telling_words(spark):
    # Made up: no word is common to the toxic documents; 300 to 303 repeat labelled ones.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + [texts[i] for i in (0, 10, 1, 11)])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).filter("doc_id >= 200").collect()}
    assert {i for i, r in found.items() if r.predicted} == {300, 301}
    assert found[301].evidence[0].example == 10 and found[301].evidence[0].cosine == pytest.approx(1)


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.org/es/1", "https://x.org/a?b", "http://example.org/en/12", "http://b.com/fr/2#c", "http://b.com/de/", "http://b.com/en/9", "nothing", None, "http://example.org"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("x.org", "/a", "org/"), ("example.org", "/en/12", "example.org/en/1"),
        ("b.com", "/fr/2", "com/fr/"), ("b.com", "/de/", "com/de/"), ("b.com", "/en/9", None), ("", "", None), ("", "", None), ("example.org", "", None)]
    assert [r.verdict for r in found[:5]] == ["block", "allow", "block", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in found)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    path = tokenizer_file("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    from pyspark.sql import functions as F
    for result in (
        token_counts.count_tokens(none, path), bounded_packing.pack_documents(none, path), token_matrices.pack_token_ids(none, path),
        mixing.mix_sources(none), near_documents.near_documents(none), fingerprints.fingerprint_documents(none),
        toxicity.score_toxicity(none, labels), lm_scoring.score_documents(none, F.lit(False), tokenizer_file("piece_bpe_32k.model")),
        near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
    ):
        assert result.count() == 0
