"""Toxicity scores from the most similar labelled documents.

A document is described by the TF-IDF weights of all its words. Words and word beginnings that
labelled examples link with toxicity count once more, with extra weight. Its nearest examples by
cosine come from an inverted index that keeps, for each term, its largest weight in every block of
examples. Blocks are visited by falling bound until none can hold a nearer example, so the result is exact
and most blocks are skipped. Labels vote, near ones far more than distant ones, and the votes are balanced
so that the share of toxic labels does not matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.llm.words import each
from lastmile.sources.store import stable

MOST_EXAMPLES = 1_500
"""Labelled documents of each label to learn from, at most; a random choice by doc_id beyond that. With
17,700 examples 543 of 543 toxic documents kept for testing were found, with these 542."""

MOST_CHARACTERS = 40_000_000
"""Characters of these documents, at most; further ones of the random choice are left out. Their word counts are
held by the driver and by every worker."""

MOST_TERMS = 4096
LEAST_EVIDENCE = 20.0
"""Log-likelihood ratio from which a term linked with toxicity gets extra weight. With 10, chance links made 17 of 4,556
clean documents toxic."""

LEAST_RATIO = 4
"""How many times as often toxic examples hold such a term as clean ones, at least."""

EXTRA_WEIGHT = 8.0
NEIGHBOURS = 15
EXAMPLES_PER_BLOCK = 8
LEAST_COSINE = 0.3
"""Examples less similar than this do not vote."""

NEARNESS = 4
"""Power of the cosine with which an example votes."""

USUAL_SHARE = 0.1
"""Score of a text that is like no example; votes are balanced to this share of toxic documents."""

USUAL_VOTES = 0.3
REJECT_FROM = 0.3
KNOWN_WORDS = 150_000

LETTERS = re.compile(r"[^\W\d_]+")


def terms_of(token: str) -> list[str]:
    """Whole words of a lower-cased token (ending in '$') and their beginnings of 4 to 8 letters."""
    words = LETTERS.findall(token)
    return [w + "$" for w in words] + [w[:n] for w in words for n in range(4, min(len(w), 8) + 1)]


class TermIds(dict):
    """For each token, the numbers of its terms; remembered for KNOWN_WORDS tokens.

    Telling terms come first, then the words whose codes are in ``words``. A word that is not among
    them keeps its code, a negative number.
    """

    def __init__(self, telling: list[str], words: np.ndarray):
        super().__init__()
        self.telling = {term: i for i, term in enumerate(telling)}
        self.beginnings = {term[:4] for term in telling}
        self.words = dict(zip(words.tolist(), range(len(telling), len(telling) + len(words))))

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        words = [token] if token.isalpha() else LETTERS.findall(token)
        found = [self.words.get(c, c) for c in [~(xxhash.xxh3_64_intdigest(w) >> 1) for w in words]]
        # Few words begin like a telling term; only those are looked at closely.
        if any((w + "$")[:4] in self.beginnings for w in words):
            found += [self.telling[t] for t in terms_of(token) if t in self.telling]
        self[token] = tuple(found)
        return self[token]

    def counts(self, text: str | None) -> dict[int, int]:
        found: dict[int, int] = {}
        for token, n in Counter((text or "").lower().split()).items():
            for term in self[token]:
                found[term] = found.get(term, 0) + n
        return found


def term_weights(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights; ``idf[-1]`` is that of terms that no example holds, whose numbers are negative."""
    return (1 + np.log(counts)) * idf[np.maximum(terms, -1)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class BlockMaxIndex:
    """Exact nearest examples by cosine over sparse unit vectors.

    ``terms`` and ``weights`` hold the examples one after another; ``lengths`` are their numbers of terms,
    none of them 0. The numbers of terms are below ``n_terms``.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_terms: int):
        starts = np.cumsum(lengths) - lengths
        # Examples with the same leading term stand together, which makes block maxima telling.
        most = np.repeat(np.maximum.reduceat(weights, starts), lengths) if len(lengths) else weights
        lead = np.full(len(lengths), n_terms)
        np.minimum.at(lead, np.repeat(np.arange(len(lengths)), lengths)[weights == most], terms[weights == most])
        self.order = np.argsort(lead, kind="stable")
        moved = ranges(starts[self.order], lengths[self.order])
        self.terms, self.weights = terms[moved].astype(np.int32), weights[moved].astype(np.float32)
        self.starts = np.append(0, np.cumsum(lengths[self.order]))
        self.n_blocks = -(-len(lengths) // EXAMPLES_PER_BLOCK)
        # The largest weight of each term in each block that holds it, by term.
        block = np.repeat(np.arange(len(lengths)) // EXAMPLES_PER_BLOCK, lengths[self.order])
        groups = self.terms * np.int64(max(1, self.n_blocks)) + block
        by_group = np.argsort(groups, kind="stable")
        first = np.flatnonzero(np.diff(groups[by_group], prepend=-1))
        self.most = np.maximum.reduceat(self.weights[by_group], first) if len(first) else self.weights
        self.block = block[by_group][first].astype(np.int32)
        self.of_term = np.searchsorted(self.terms[by_group][first], np.arange(n_terms + 1)).astype(np.int32)
        self.query = np.zeros(n_terms, np.float32)

    def likely_blocks(self, terms: np.ndarray, weights: np.ndarray, least: float) -> Iterator[tuple[float, int]]:
        """(bound, block) by falling bound: no example of the block is nearer. Blocks below ``least`` are left out."""
        low, n = self.of_term[terms], self.of_term[terms + 1] - self.of_term[terms]
        # Examples are unit vectors, so terms add at most the length of their part of the text's vector. That
        # spares looking up the most widespread ones while they cannot matter much.
        spread = np.argsort(-n, kind="stable")
        length = np.sqrt(np.cumsum(weights[spread] ** 2))
        n_spared = int(np.searchsorted(length, least / 2))
        rest = spread[n_spared:]
        at = ranges(low[rest], n[rest])
        bounds = np.bincount(self.block[at], np.repeat(weights[rest], n[rest]) * self.most[at], self.n_blocks)
        bounds = bounds + (1e-6 + (length[n_spared - 1] if n_spared else 0.0))
        likely = np.flatnonzero(bounds >= least)
        return ((float(bounds[b]), int(b)) for b in likely[np.argsort(-bounds[likely], kind="stable")])

    def cosines(self, block: int) -> np.ndarray:
        """Cosine of each example of a block with the text whose weights are in ``query``."""
        starts = self.starts[block * EXAMPLES_PER_BLOCK : (block + 1) * EXAMPLES_PER_BLOCK + 1]
        held = slice(starts[0], starts[-1])
        return np.add.reduceat(self.query[self.terms[held]] * self.weights[held], starts[:-1] - starts[0])

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """Up to ``k`` examples with a cosine of ``least`` or more, nearest first; ties go to the lower number."""
        self.query[terms] = weights
        found: list[tuple[float, int]] = []
        for bound, block in self.likely_blocks(terms, weights, least):
            if len(found) == k and bound < -found[-1][0]:
                break
            cosines = self.cosines(block)
            near = np.flatnonzero(cosines >= least)
            if not len(near):
                continue
            examples = self.order[near + block * EXAMPLES_PER_BLOCK]
            found = sorted(found + [(-round(c, 6), e) for c, e in zip(cosines[near].tolist(), examples.tolist())])[:k]
        self.query[terms] = 0
        return [(-c, e) for c, e in found]


def copy_key(text: str | None) -> int:
    """The smallest hash of any five words in a row: near copies mostly share it."""
    words = (text or "").split()
    return min(xxhash.xxh3_64_intdigest(" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))) >> 1


def labelled_examples(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Up to MOST_EXAMPLES documents of each label: doc_id, text, toxic. Near copies count once."""
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn_from)
    chosen = known.groupBy(F.col("doc_id").alias("example")).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    some = [chosen.filter(F.col("toxic") == y).orderBy(F.xxhash64("example"), "example").limit(MOST_EXAMPLES) for y in (0, 1)]
    chosen = some[0].unionByName(some[1])

    def key(texts: pa.Array) -> pa.Array:
        return pa.array([copy_key(t) for t in texts.to_pylist()], pa.int64())

    key.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("example"))
    one_each = stable(texts.select("doc_id", "text", "toxic", F.arrow_udf(key, "long")("text").alias("copies"))
                      .groupBy("copies", "toxic").agg(F.min(F.struct("doc_id", "text")).alias("one")).select("one.*", "toxic"))
    # This window sees the lengths of at most 2 * MOST_EXAMPLES texts.
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").rowsBetween(Window.unboundedPreceding, 0))
    sizes = one_each.select("doc_id", "toxic", F.coalesce(F.length("text"), F.lit(0)).alias("size")).withColumn("so_far", so_far)
    held = sizes.filter(F.col("so_far") <= MOST_CHARACTERS).select("doc_id", "toxic")
    return one_each.join(F.broadcast(held), ["doc_id", "toxic"])


def telling_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Terms that toxic examples hold far more often than clean ones, strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(each(batch["text"]), batch["toxic"].to_pylist()):
                seen[toxic > 0].update({t for token in set((text or "").lower().split()) for t in terms_of(token)})
        terms = list(seen[1])
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array(
            [seen[1][t] for t in terms], pa.int64()), "clean": pa.array([seen[0][t] for t in terms], pa.int64())})
        rest = [t for t in seen[0] if t not in seen[1]]
        yield pa.RecordBatch.from_pydict({"term": pa.array(rest, pa.string()), "toxic": pa.array(
            [0] * len(rest), pa.int64()), "clean": pa.array([seen[0][t] for t in rest], pa.int64())})

    share = n_toxic / max(1, n_toxic + n_clean)
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    counted = examples.mapInArrow(count, "term string, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    linked = counted.filter(F.col("toxic") * n_clean > LEAST_RATIO * F.col("clean") * n_toxic).withColumn("evidence", evidence)
    linked = linked.filter(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS)
    return [row.term for row in linked.collect()]


def describe(examples: DataFrame, telling: list[str]) -> pa.Table:
    """doc_id, toxic, and the terms of each example with their counts; words are given by code."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TermIds(telling, np.zeros(0, np.int64))
        for batch in batches:
            counts = [ids.counts(text) for text in each(batch["text"])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"], pa.array([list(c) for c in counts], pa.list_(pa.int64())),
                pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], names=["doc_id", "toxic", "terms", "counts"])

    found = examples.select(F.col("doc_id").cast("long"), "text", "toxic")
    return found.mapInArrow(rows, "doc_id long, toxic int, terms array<long>, counts array<int>").toArrow().sort_by(
        [("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()


class Examples:
    """What the labelled examples teach, in flat arrays: their ids and labels, term weights and the index."""

    def __init__(self, described: pa.Table, telling: list[str]):
        self.telling = telling
        self.ids, self.toxic = described["doc_id"].to_numpy(), described["toxic"].to_numpy()
        terms, counts = (described[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        lengths = pc.list_value_length(described["terms"]).to_numpy()
        is_word = terms < 0
        self.words, number = np.unique(terms[is_word], return_inverse=True)
        numbers = terms.astype(np.int32)
        numbers[is_word] = number + len(telling)
        n_terms = len(telling) + len(self.words)
        # Documents that hold each term; the last place is for words that no example holds.
        self.idf = np.log((len(lengths) + 1) / (np.bincount(numbers, minlength=n_terms + 1) + 1)) + 0.01
        self.idf[: len(telling)] *= EXTRA_WEIGHT
        weights = term_weights(numbers, counts, self.idf)
        example = np.repeat(np.arange(len(lengths)), lengths)
        weights /= np.sqrt(np.bincount(example, weights**2, len(lengths)))[example]
        self.held = np.flatnonzero(lengths)  # Texts without a word are like no other.
        self.index = BlockMaxIndex(numbers, weights, lengths[self.held], n_terms)

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the examples most like a text with these terms."""
        terms = np.fromiter(counts, np.int64, len(counts))
        weights = term_weights(terms, np.fromiter(counts.values(), np.int64, len(counts)), self.idf)
        known = terms >= 0
        if not known.any() or not len(self.held):
            return np.zeros(0), np.zeros(0, np.int64)
        near = self.index.nearest(terms[known], weights[known] / np.linalg.norm(weights), NEIGHBOURS, LEAST_COSINE)
        return np.array([c for c, _ in near]), self.held[[e for _, e in near]] if near else np.zeros(0, np.int64)


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> Callable[[Column], Column]:
    """Learn from labelled documents; returns a function that scores a text column.

    ``labels`` has doc_id and toxic (0 or 1); ``learn_from`` is a condition on its rows that may
    be learnt from. The score is a struct of ``score`` (0 to 1) and ``evidence``: the nearest examples
    with their cosine and label. A text that is like no example, null and empty ones
    included, gets USUAL_SHARE; without toxic examples every score is 0.
    """
    examples = labelled_examples(docs, labels, F.lit(True) if learn_from is None else learn_from)
    n_clean, n_toxic = (examples.filter(F.col("toxic") == y).count() for y in (0, 1))
    telling = telling_terms(examples, n_toxic, n_clean) if n_toxic else []
    known = Examples(describe(examples if n_toxic else examples.limit(0), telling), telling)
    usual = USUAL_SHARE if n_toxic else 0.0
    toxic_vote = (n_clean + 1) / (n_toxic + 1) * USUAL_SHARE / (1 - USUAL_SHARE)
    evidence_type = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = TermIds(known.telling, known.words)
        for texts in batches:
            scores, evidence = [], []
            for text in each(texts):
                cosines, near = known.nearest(ids.counts(text))
                toxic = known.toxic[near] > 0
                votes = cosines**NEARNESS
                balanced = np.where(toxic, toxic_vote, 1.0) * votes
                share = balanced[toxic].sum() / balanced.sum() if len(near) else 0.0
                scores.append(float((votes.sum() * share + USUAL_VOTES * usual) / (votes.sum() + USUAL_VOTES)))
                shown = zip(known.ids[near[:3]].tolist(), cosines.tolist(), toxic.tolist())
                evidence.append([{"example": e, "cosine": min(c, 1.0), "toxic": int(t)} for e, c, t in shown])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, evidence_type)], names=["score", "evidence"])

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "score double, evidence array<struct<example: long, cosine: double, toxic: int>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score every document from its text alone: doc_id, score, predicted (1 from REJECT_FROM), evidence.

    See :func:`learn_toxicity`. Repeated rows are scored alike; an empty table gives no rows.
    """
    found = learn_toxicity(docs, labels, learn_from)(F.col("text"))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("found"))
    return scored.select("doc_id", "found.score", (F.col("found.score") >= REJECT_FROM).cast("int").alias("predicted"), "found.evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not scored toxic, with all their columns."""
    return docs.filter(learn_toxicity(docs, labels)(F.col("text"))["score"] < REJECT_FROM)


def held_out() -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document in ``tables``, learnt from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
