"""Mixing document sources to target weights.

Each source gets a share of the words. Documents are drawn without replacement by weighted random
keys (Efraimidis and Spirakis: an exponential draw divided by the document's quality weight); a
source that must give more than it has repeats all of its documents as often as fits, and only
the rest is drawn. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.sources.store import stable

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "*%$#&|!<>{}[]=+_~^@\\/"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
ROW, TIMES = "_place_of_row", "_times_in_mix"
RANGE_DOCS = 10_000
"""Documents per key range, on average: what one task orders exactly at the point where a source's
draw ends."""


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Quality weight between 0.05 and 1: the share of characters that are not symbols."""
    kept = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(kept, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Words each source should give: source, source_size, target.

    ``sizes`` has one row per source. Sources in code-point order, null last, weigh ``weights`` in
    turn and share the sum of all sizes. No target passes ``MOST_REPEATS`` times its source's
    size; what is over goes to the others by weight. Filling the sources in order of how soon they
    reach that limit finds the shares in one pass: a source is full if, with all that fill up
    before it taken out, its share of the rest still passes its limit.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(MOST_REPEATS)))
    by_limit = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    ranked = ranked.withColumn("rate", left / weight_left)
    ranked = ranked.withColumn("full", F.col("rate") * F.col("weight") >= F.col("limit"))
    rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(every)
    share = F.when(F.col("full"), F.col("limit")).otherwise(rate * F.col("weight"))
    return ranked.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words of each document the mix takes.

    One row per document: doc_id, size, source_size, target, taken, source and repeats (how often
    the whole document is in the mix), and the columns of ``docs`` named in ``keep``. Documents are taken whole, so a source misses its target by
    at most half of the document at which its draw ends. The draw depends only on the rows and
    ``seed``. A null text has size 0 and takes nothing; a null source is a source of its own;
    repeated rows are drawn one by one; an empty table gives no rows.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stable(docs.select(
        *keep, "doc_id", "source", word_count(F.col("text")).alias("size"),
        (-F.log(uniform) / text_quality(F.col("text"))).alias("key"),
    ))
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(per_source.drop("n"), weights)
    plan = targets.join(per_source.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = stable(plan.select(
        F.col("source").alias("s"), "source_size", "target", epochs.alias("epochs"),
        F.greatest(F.col("target") - epochs * F.col("source_size"), F.lit(0.0)).alias("rest"),
        F.ceil(F.col("n") / RANGE_DOCS).alias("ranges"),
    ))
    # Key ranges of a source in key order: exp(-key) spreads them evenly.
    ranged = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn(
        "range", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    in_order = Window.partitionBy("source").orderBy("range")
    before = F.sum("range_size").over(in_order) - F.col("range_size")
    sums = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), "range_size", before.alias("before"))
    ranged = ranged.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") > F.col("rest"))
    one_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    upto = F.sum("size").over(one_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = F.col("before") + upto - F.col("size") / 2 <= F.col("rest")
    cut = ranged.filter(ends_here).withColumn("drawn", drawn)
    whole = ranged.filter(~ends_here).withColumn("drawn", F.col("before") + F.col("range_size") <= F.col("rest"))
    repeats = (F.col("epochs") + F.col("drawn").cast("int")).cast("int")
    return whole.unionByName(cut).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repeats).alias("taken"), "source",
        repeats.alias("repeats"), *keep,
    )


def mixed_rows(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, as often as the mix takes them.

    Rows are numbered once and written with their numbers, which tell repeated rows apart.
    """
    placed = stable(docs.withColumn(ROW, F.monotonically_increasing_id()))
    taken = mix_sources(placed, weights, seed, keep=(ROW,)).filter("repeats > 0")
    times = taken.select(ROW, F.sequence(F.lit(1), F.col("repeats")).alias(TIMES))
    return placed.join(times, ROW).withColumn(TIMES, F.explode(TIMES)).drop(ROW, TIMES)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in ``tables``, with the words that a 5:2:1 mix of the sources takes of it."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
