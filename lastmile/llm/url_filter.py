"""URL filter: curated rules first, and path templates learnt from them for all other pages.

Per host, paths are read as a tree. Variable segments become wildcards, branches whose share of
allowed pages does not differ from their parent's are merged, and what remains are templates such as
``/en/*``. A template is rejected when most of its labelled pages are, smoothed with the same
template on other hosts, so that hosts without labels are judged too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.sources.store import stable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEPTH = 4
"""Segments of a path that a template tells apart; deeper ones are one wildcard."""

MOST_CHILDREN = 50
"""A branch with more different segments than this is variable; its rare segments are merged."""

PRIOR_PAGES = 5.0
ORIGINAL = [f"segment_{i}" for i in range(1, DEPTH + 1)]
GENERAL = [f"general_{i}" for i in range(1, DEPTH + 1)]


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path (``example.org/en/``); it covers subdomains."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


CURATED = (
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"), Rule("block", "com/de/"),
)


def with_address(pages: DataFrame) -> DataFrame:
    """page_id, host (lower case) and path; both empty for a url that is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits (length, rule, verdict), or null."""
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(len(r.place)).alias("length"), F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules]
    return F.array_max(F.array(*fitting))


def merge_branches(tree: DataFrame, level: int) -> DataFrame:
    """Replace segments of one level by ``*`` where they vary freely or tell nothing.

    That is: rare segments among many, and branches whose share of allowed pages is within two standard
    errors of the share under the parent.
    """
    parent, child = ["host", *GENERAL[: level - 1]], GENERAL[level - 1]
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "allowed")]
    children = tree.groupBy(*parent, child).agg(*sums)
    parents = children.groupBy(*parent).agg(
        F.count("*").alias("branches"), *(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "allowed")))
    share = (F.col("all_allowed") + 0.5) / (F.col("all_labelled") + 1)
    error = F.sqrt(share * (1 - share) / F.greatest(F.col("labelled"), F.lit(1)))
    alike = (F.col("labelled") == 0) | (F.abs(F.col("allowed") / F.greatest(F.col("labelled"), F.lit(1)) - share) <= 2 * error)
    rare = (F.col("branches") > MOST_CHILDREN) & (F.col("pages") * MOST_CHILDREN < F.col("all_pages"))
    # With no label below the parent there is nothing to merge by; its branches keep their names.
    merged = rare | (alike & (F.col("all_labelled") > 0))
    renamed = children.join(parents, parent).select(*parent, child, merged.alias("merged"))
    tree = tree.join(renamed, [*parent, child])
    return tree.withColumn(child, F.when(F.col("merged") & (F.col(child) != ""), "*").otherwise(F.col(child))).drop("merged")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CURATED) -> DataFrame:
    """Allow or block every page by its url.

    Returns page_id, host, path, rule (the longest that fits, else null), verdict (the rule's,
    else the template's), template and purity (its smoothed share of allowed pages). Pages under a
    rule are the labelled ones. Urls without a host form a host of their own; a template without any
    evidence is allowed; repeated rows are judged alike; an empty table gives no rows.
    """
    cut = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = with_address(pages).withColumn("found", longest_rule(rules)).withColumn("cut", cut)
    segment = lambda i: F.regexp_replace(F.coalesce(F.get("cut", F.lit(i)), F.lit("")), "[0-9]+", "*")
    judged = judged.withColumns({name: segment(i) for i, name in enumerate(ORIGINAL)}).drop("cut")
    labelled = F.col("found").isNotNull().cast("long")
    tree = judged.groupBy("host", *ORIGINAL).agg(
        F.count("*").alias("pages"), F.sum(labelled).alias("labelled"),
        F.sum(F.coalesce((F.col("found.verdict") == "allow").cast("long"), F.lit(0))).alias("allowed"))
    tree = stable(tree.withColumns(dict(zip(GENERAL, map(F.col, ORIGINAL)))))
    for level in range(1, DEPTH + 1):
        tree = merge_branches(tree, level)
    tree = stable(tree)

    totals = [F.sum("labelled").alias("n"), F.sum("allowed").alias("a")]
    overall = tree.agg(*totals).first()
    start = ((overall.a or 0) + 1) / ((overall.n or 0) + 1)
    smooth = lambda allowed, n, prior: (allowed + PRIOR_PAGES * prior) / (n + PRIOR_PAGES)
    path_shape = tree.groupBy(*ORIGINAL).agg(*totals).select(*ORIGINAL, smooth(F.col("a"), F.col("n"), F.lit(start)).alias("shape_purity"))
    tree = tree.join(path_shape, ORIGINAL)
    templates = tree.groupBy("host", *GENERAL).agg(
        *totals, (F.sum(F.col("shape_purity") * F.col("pages")) / F.sum("pages")).alias("elsewhere"))
    templates = templates.select("host", *GENERAL, smooth(F.col("a"), F.col("n"), F.col("elsewhere")).alias("purity"))
    shown = F.concat(F.lit("/"), F.array_join(F.filter(F.array(*GENERAL), lambda s: s != ""), "/"))
    known = tree.join(templates, ["host", *GENERAL]).select("host", *ORIGINAL, shown.alias("template"), "purity")
    by_template = F.when(F.col("purity") >= 0.5, "allow").otherwise("block")
    return judged.join(known, ["host", *ORIGINAL], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_template).alias("verdict"), "template", "purity")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict for the url of every page in ``tables``."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
