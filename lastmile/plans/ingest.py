"""Load the raw domain tables: validate every row, write accepted tables and a quarantine.

Tables are processed parents first. Each table's accepted rows are written before its children
are checked, and a child's foreign key must name an *accepted* parent row, so a rejected order
also rejects its deliveries and, in turn, their attempts, ratings and expenses. Writing each
level also cuts the plan, so the job's lineage does not grow with the depth of the key chain.

The first applicable violation is kept, in this order: column rules (defaults filled first), the
order/delivery date rules, the rating score rule, losing a unique key, then orphan foreign keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lastmile.functions.exprs import high_value
from lastmile.operators.quality import (
    SCORES,
    canonical_enums,
    column_violation,
    fill_defaults,
    rating_average,
    row_hash,
    unique_losers,
)
from lastmile.schema import DOMAIN_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS
from lastmile.sources.store import new_run_dir, stable
from lastmile.sources.tables import read_tables


def _first_lost_key(table: str, rows: DataFrame) -> DataFrame:
    """(row_id, _pos, dup_violation): the first key, in declaration order, that the row loses."""
    losers = unique_losers(table, rows)
    return losers.groupBy("row_id", "_pos").agg(
        F.min(F.struct(F.when(F.col("key_name") == PRIMARY_KEYS[table], 0).otherwise(1).alias("i"),
                       "key_name")).alias("_k")
    ).select("row_id", "_pos", F.concat(F.lit("duplicate:"), F.col("_k.key_name")).alias("dup_violation"))


LOOKUP = ["_id", "_row", "_copies"]
"""How a rejected or repeated row is found again among the whole rows."""


def _filled(table: str, raw: DataFrame, as_of: str | None) -> DataFrame:
    """Rows after defaults, with ``_id`` and ``_row``, which exact copies share."""
    marked = raw.withColumns({"_id": F.coalesce(PRIMARY_KEYS[table], F.lit(0)), "_row": row_hash(raw)})
    return fill_defaults(table, marked, as_of)


def _verdicts(table: str, filled: DataFrame, accepted_parents: dict[str, DataFrame], all_orders: DataFrame | None) -> DataFrame:
    """The first ``violation`` (NULL when accepted) of each distinct row and its number of ``_copies``.

    Only ids, keys and what the rules found in the row itself are moved between tasks, never whole rows.
    """
    pk = PRIMARY_KEYS[table]
    checks = [column_violation(table)]
    if table == "parcel_orders":
        checks.append(F.when(F.col("deadline_date") <= F.col("order_date"), F.lit("deadline_not_after_order")))
    if table == "delivery_ratings":
        bad = reduce(lambda a, b: a | b, [~F.col(s).between(1, 5) for s in SCORES])
        checks.append(F.when(bad, F.lit("score_out_of_range")))
    keys = [pk, *(c for key in UNIQUE_KEYS.get(table, []) for c in key), *(c for child, c, _ in FOREIGN_KEYS if child == table)]
    if table == "deliveries":
        keys.append("scheduled_date")
    keys = list(dict.fromkeys(keys))
    rows = filled.select("_id", "_row", *keys, F.coalesce(*checks, F.lit(None)).cast(StringType()).alias("_own"),
                         F.monotonically_increasing_id().alias("_pos"))
    rows = rows.groupBy("_id", "_row").agg(
        *[F.first(c).alias(c) for c in [*keys, "_own"]], F.min("_pos").alias("_pos"), F.count(F.lit(1)).alias("_copies"))
    rows, late = stable(rows), []
    if table == "deliveries":
        days = all_orders.select("order_id", F.to_date("order_date").alias("_order_day")).dropDuplicates(["order_id"])
        rows = rows.join(days, "order_id", "left")
        late.append(F.when(F.col("scheduled_date") < F.col("_order_day"), F.lit("scheduled_before_order_day")))
    orphans = []
    for child, column, parent in FOREIGN_KEYS:
        if child != table:
            continue
        flag = f"_has_{column}"
        ids = accepted_parents[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)).distinct()
        rows = rows.join(ids.withColumn(flag, F.lit(True)), column, "left")
        orphans.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan:{column}")))
    dups = _first_lost_key(table, rows).withColumnRenamed("row_id", pk)
    rows = rows.join(dups, [pk, "_pos"], "left")
    violation = F.coalesce("_own", *late, "dup_violation", *orphans).cast(StringType())
    rows = rows.withColumn("violation", violation)
    # Ordinary rows are never looked up, so their hash is not stored.
    special = F.col("violation").isNotNull() | (F.col("_copies") > 1)
    return rows.select(F.col(pk).alias("row_id"), "violation", *[F.when(special, F.col(c)).alias(c) for c in LOOKUP])


def _judged(filled: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct rows with their ``violation``. Only rejected and repeated rows are looked up."""
    special = verdicts.filter(F.col("_row").isNotNull()).select("violation", *LOOKUP)
    rows = filled.join(special, ["_id", "_row"], "left")
    repeated = F.coalesce(F.col("_copies") > 1, F.lit(False))
    once = rows.filter(~repeated).unionByName(rows.filter(repeated).dropDuplicates(["_id", "_row"]))
    return once.drop("_id", "_row", "_copies")


def validate_table(table: str, raw: DataFrame, accepted_parents: dict[str, DataFrame],
                   all_orders: DataFrame | None, as_of: str | None = None) -> DataFrame:
    """Distinct rows of ``table`` after defaults, with the first ``violation`` (NULL when accepted)."""
    filled = _filled(table, raw, as_of)
    return _judged(filled, stable(_verdicts(table, filled, accepted_parents, all_orders)))


def _accepted_form(table: str, ok: DataFrame) -> DataFrame:
    ok = canonical_enums(table, ok)
    if table == "parcel_orders":
        ok = ok.withColumn("is_high_value", F.col("is_high_value") | high_value("declared_value_vnd"))
    if table == "delivery_ratings":
        ok = ok.withColumn("average_score", rating_average([F.col(s) for s in SCORES]))
    return ok


def ingest_domain_tables(spark: SparkSession, source: str, out_dir: str | None = None,
                         as_of: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate and load the ten domain tables from ``source`` into ``out_dir``.

    Writes ``tables/<name>`` (accepted rows), ``quarantine/<name>`` (rejected rows with their
    violation) and ``validation`` (table_name, row_id, violation for every distinct input row),
    and returns the validation rows read back.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest")
    t = read_tables(spark, source, fmt)
    accepted: dict[str, DataFrame] = {}
    for table in DOMAIN_TABLES:
        filled = _filled(table, t.table(table), as_of)
        verdicts = _verdicts(table, filled, accepted, t.table("parcel_orders"))
        verdicts.write.parquet(f"{out_dir}/checked/{table}")
        checked = _judged(filled, spark.read.parquet(f"{out_dir}/checked/{table}"))
        ok = _accepted_form(table, checked.filter(F.col("violation").isNull()).drop("violation"))
        ok.write.parquet(f"{out_dir}/tables/{table}")
        accepted[table] = spark.read.parquet(f"{out_dir}/tables/{table}")
        checked.filter(F.col("violation").isNotNull()).write.parquet(f"{out_dir}/quarantine/{table}")
    summary = reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(f"{out_dir}/checked/{name}").select(
                F.lit(name).alias("table_name"), "row_id", "violation"
            )
            for name in DOMAIN_TABLES
        ],
    )
    summary.write.parquet(f"{out_dir}/validation")
    return spark.read.parquet(f"{out_dir}/validation")


def bulk_load(t, table: str, rows: DataFrame, mode: str = "append", as_of: str | None = None):
    """Load ``rows`` into ``table``: append to the current version or replace it (``truncate``).

    Rows with a NULL id get new ids after the largest id in use, numbered in the order of their
    columns. Every row is checked as in the ingest job: column rules, date and score rules, keys
    (on append, against the stored rows too, whose lower ids win) and foreign keys against the
    current parent tables. Rows that break a rule are skipped and reported. Returns an
    ``Applied`` with (row_id, violation) per loaded row and the new table version.
    """
    from lastmile.functions.ranking import global_rank
    from lastmile.operators.mutations import Applied, conform, max_id

    if mode not in ("append", "truncate"):
        raise ValueError("mode is 'append' or 'truncate'")
    pk = PRIMARY_KEYS[table]
    current = t.table(table) if mode == "append" else conform(rows.limit(0), table)
    rows = conform(rows, table)
    base = max_id(current, pk) if mode == "append" else 0
    with_id = rows.filter(F.col(pk).isNotNull())
    without = rows.filter(F.col(pk).isNull()).drop(pk)
    if not without.isEmpty():
        order = [F.col(c) for c in without.columns]
        numbered = global_rank(without, order, pk, offset=max(base, max_id(with_id, pk)), dtype="long")
        rows = with_id.unionByName(numbered.select(*rows.columns))
    # Stored rows are scanned first, so an exact id clash keeps the stored row.
    combined = current.unionByName(rows)
    parents = {p: t.table(p) for c, _, p in FOREIGN_KEYS if c == table}
    orders = t.table("parcel_orders") if table == "deliveries" else None
    checked = validate_table(table, combined, parents, orders, as_of)
    new_keys = rows.select(pk).distinct()
    loaded = checked.join(new_keys, pk, "left_semi")
    if mode == "append":
        # A stored row keeps its id: of rows that name it again only the report is left.
        stored = current.select(F.col(pk), F.lit(True).alias("_stored")).distinct()
        loaded = loaded.join(stored, pk, "left").filter(F.col("_stored").isNull() | F.col("violation").isNotNull())
        loaded = loaded.drop("_stored")
    ok = _accepted_form(table, loaded.filter(F.col("violation").isNull()).drop("violation"))
    version = current.unionByName(ok.select(*current.columns)) if mode == "append" else ok
    outcomes = loaded.select(F.col(pk).alias("row_id"), "violation")
    return Applied(outcomes, {table: version})
