"""Log-probability of documents under a word model that falls back on subwords.

A word's probability is its discounted share of the training tokens of the document's language, then of
all training tokens, plus a share kept for spelling: the sum, over all ways to write the word with
pieces of an existing subword vocabulary, of the probability of those pieces. The forward recursion
adds up the ways in log space. It is a distribution over all texts, never-seen words included.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lastmile.llm.encoding import tokenizer_file
from lastmile.llm.words import ascii_words
from lastmile.sources.store import stable

END = ""
"""The token that ends a document; no word is empty."""

FREQUENT = 5e-6
"""Words with at least this share of the training tokens, at most 200,000 by arithmetic, are looked up
in every task; only the others are shuffled."""

WORDS_HELD = 300_000
START = "▁"


class SpellingModel:
    """Probability of a word over all its segmentations into vocabulary pieces.

    The first piece carries the mark of a word's start. After each piece the word ends with
    probability ``stop``. Characters outside the vocabulary are written as bytes.
    """

    def __init__(self, pieces: list[str], weights: list[float], stop: float):
        first = sum(w for p, w in zip(pieces, weights) if p.startswith(START)) or 1.0
        other = (sum(weights) - first) or 1.0
        self.stop, go_on = math.log(stop), math.log(1 - stop)
        self.log = {p: math.log(w / first) if p.startswith(START) else math.log(w / other) + go_on
                    for p, w in zip(pieces, weights) if w > 0}
        self.bytes = [self.log.get(f"<0x{b:02X}>", -30.0) for b in range(256)]
        self.longest: dict[str, int] = {}
        for piece in self.log:
            self.longest[piece[:2]] = max(self.longest.get(piece[:2], 1), len(piece))

    def log_probability(self, word: str) -> float:
        text, log, longest = START + word, self.log, self.longest
        reach = [-math.inf] * (len(text) + 1)
        reach[0] = 0.0
        for i in range(len(text)):
            so_far = reach[i]
            if so_far == -math.inf:
                continue
            spelt = False
            for j in range(i + 1, min(len(text), i + longest.get(text[i : i + 2], 1)) + 1):
                piece = log.get(text[i:j])
                if piece is not None:
                    new, old = so_far + piece, reach[j]
                    reach[j] = new + math.log1p(math.exp(old - new)) if new > old else old + math.log1p(math.exp(new - old))
                    spelt = spelt or j == i + 1
            if not spelt:
                new, old = so_far + sum(self.bytes[b] for b in text[i].encode()), reach[i + 1]
                reach[i + 1] = max(new, old) + math.log1p(math.exp(-abs(new - old))) if old > -math.inf else new
        return reach[-1] + self.stop


def language() -> Column:
    """A document's language label; unlabelled documents form a group of their own."""
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every word of all documents, by language, with its uses in training ones: lang, word, uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            columns = [[lang for lang, words in uses.items() for _ in words],
                       [word for words in uses.values() for word in words],
                       [n for words in uses.values() for n in words.values()]]
            uses.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                 pa.array(columns[2], pa.int64())], names=["lang", "word", "uses"])

        for batch in batches:
            for lang, text, held in zip(*(batch[c].to_pylist() for c in ("lang", "text", "held"))):
                words = ascii_words(text) + [b""]
                uses[lang].update(dict.fromkeys(words, 0) if held else words)
                if sum(map(len, uses.values())) > WORDS_HELD:
                    yield rows()
        yield rows()

    counted = docs.select(language(), "text", held_out.alias("held")).mapInArrow(count, "lang string, word string, uses long")
    return counted.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def spelling_weights(words: DataFrame, vocabulary: str) -> tuple[list[str], list[float], float]:
    """Pieces of the vocabulary, their weights, and the share of pieces that end a word.

    A piece weighs what its rank in the vocabulary (its score) gives it, plus the number of
    training words written with it. Words count once, however frequent: spelling matters for new ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, uses = SentencePieceProcessor(model_file=vocabulary), Counter()
        for batch in batches:
            for ids in model.encode(batch["word"].to_pylist(), num_threads=1):
                uses.update(ids)
        yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.int32()), pa.array(list(uses.values()), pa.int64())], names=["piece", "uses"])

    seen = words.filter((F.col("uses") > 0) & (F.col("word") != END))
    uses = {r.piece: r.uses for r in seen.select("word").mapInArrow(count, "piece int, uses long")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    model = SentencePieceProcessor(model_file=vocabulary)
    numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    weights = [uses.get(i, 0) + 1 / (10 - min(0.0, model.get_score(i))) for i in numbers]
    return [model.id_to_piece(i) for i in numbers], weights, max(0.05, min(0.95, (seen.count() + 1) / (sum(uses.values()) + 2)))


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Score every document with a model of those for which ``held_out`` is false.

    ``vocabulary`` is a sentencepiece model file. Returns doc_id, held_out, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score (word counts with 0.5 added)
    and score, both log10. A null text counts as empty and has the end token only; repeated rows
    are scored one by one; a null doc_id is kept; without training documents only spelling counts.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    by_language = stable(count_words(docs, held_out))
    words = by_language.groupBy("word").agg(F.sum("uses").alias("uses"))
    seen = words.agg(F.sum("uses"), F.sum((F.col("uses") > 0).cast("long")), F.sum((F.col("uses") == 1).cast("long")),
                     F.sum((F.col("uses") == 2).cast("long"))).first()
    total, distinct, once, twice = (x or 0 for x in seen)
    discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5
    unseen = discount * distinct / total if total else 1.0
    pieces, weights, stop = spelling_weights(words, vocabulary)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = SpellingModel(pieces, weights, stop)
        for batch in batches:
            base, score = [], []
            for word, uses in zip(batch["word"].to_pylist(), batch["uses"].to_pylist()):
                base.append(math.log10((uses + 0.5) / (total + 0.5 * (distinct + 1))))
                spelt = math.log(unseen) + spelling.log_probability(word) if word != END else -math.inf
                counted = math.log((uses - discount) / total) if uses else -math.inf
                most = max(spelt, counted, -1e4 if word == END else -math.inf)
                score.append((most + math.log(math.exp(spelt - most) + math.exp(counted - most) or 1.0)) / math.log(10))
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array([n > 0 for n in batch["uses"].to_pylist()]),
                                              pa.array(base), pa.array(score)], names=["word", "known", "base", "general"])

    priced = words.mapInArrow(price, "word string, known boolean, base double, general double")
    # Within a language, discounted counts leave a share for what all languages say.
    sizes = by_language.filter("uses > 0").groupBy("lang").agg(F.sum("uses").alias("size"), F.count("*").alias("kinds"))
    own = F.when(F.col("uses") > 0, (F.col("uses") - discount) / F.col("size")).otherwise(0.0)
    share = F.coalesce(discount * F.col("kinds") / F.col("size"), F.lit(1.0))
    # Where only the general share counts, it is added in logs: long new words are too rare for a double.
    score = F.when(F.col("uses") > 0, F.log10(own + share * F.pow(F.lit(10.0), "general"))).otherwise(F.log10(share) + F.col("general"))
    priced = by_language.join(priced, "word").join(sizes, "lang", "left")
    priced = stable(priced.select("lang", "word", "uses", "known", "base", score.alias("score")))
    frequent: dict[str, dict[bytes, tuple]] = defaultdict(dict)
    for r in priced.filter((F.col("uses") >= max(1, FREQUENT * total)) | (F.col("word") == END)).collect():
        frequent[r.lang][r.word.encode()] = (r.base, r.score, r.known)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "doc_id", "lang", "word", "n", "known_n", "base", "score"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            columns = [[] for _ in names]
            for row, doc_id, lang, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "lang", "text"))):
                here, total_n, known_n, base, score, rest, uses = frequent[lang], 0, 0, 0.0, 0.0, [], []
                for word, n in Counter(ascii_words(text) + [b""]).items():
                    if word in here:
                        b, s, known = here[word]
                        total_n, known_n, base, score = total_n + n, known_n + n * known, base + n * b, score + n * s
                    else:
                        rest.append(word.decode())
                        uses.append(n)
                k = len(rest)
                # The row of the document itself has a key of its own that is no word.
                for column, one, others in zip(
                        columns, (row, doc_id, lang, f" {row}", total_n, known_n, base, score),
                        ([row] * k, [doc_id] * k, [lang] * k, rest, uses, *[[None] * k] * 3)):
                    column.append(one)
                    column += others
                if len(columns[0]) > WORDS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
                    columns = [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), language(), "text").mapInArrow(
        look_up, "row long, doc_id long, lang string, word string, n long, known_n long, base double, score double")
    prices = priced.select("lang", "word", "known", F.col("base").alias("each_base"), F.col("score").alias("each_score"))
    summed = rows.join(prices, ["lang", "word"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"),
        F.sum(F.coalesce("known_n", F.col("n") * F.col("known").cast("int"))).alias("n_known"),
        F.sum(F.coalesce("base", F.col("n") * F.col("each_base"))).alias("base_score"),
        F.sum(F.coalesce("score", F.col("n") * F.col("each_score"))).alias("score"))
    return summed.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document in ``tables``; a fifth of them, by checksum, is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(docs, held_out, tokenizer_file("piece_bpe_32k.model"))
