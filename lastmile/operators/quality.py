"""Derivations and data-quality rules.

A check returns one row per input row with a ``violation`` column that is NULL for a clean row.
Nothing aborts: the ingest job quarantines rejected rows and loads the rest. Where a rule needs
the "first" row of a key, the winner is found with a grouped ``min`` and joined back, never with a
window over the key, so one very frequent key never lands in a single sorting task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from lastmile.functions.exprs import as_of_date, as_of_ts, fold, high_value, is_in
from lastmile.schema import (
    COLUMN_RULES,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SCHEMAS,
    UNIQUE_KEYS,
    VEHICLE_TYPES,
)
from lastmile.sources.tables import Tables

SCORES = ["order_condition", "driver_service", "delivery_time"]


# ---------------------------------------------------------------- derived columns

def flag_high_value(orders: DataFrame, mode: str = "insert") -> DataFrame:
    """High-value flag as the order triggers derive it.

    On insert the flag is only ever raised (stored flag OR value above 5,000,000), so a stored
    true survives; on any update it is recomputed both ways. ``changed`` compares with the stored
    flag, NULL counting as false.
    """
    if mode not in ("insert", "update"):
        raise ValueError("mode is 'insert' or 'update'")
    stored = F.coalesce(F.col("is_high_value"), F.lit(False))
    hv = high_value("declared_value_vnd")
    flag = (stored | hv) if mode == "insert" else hv
    return orders.select("order_id", flag.alias("is_high_value"), (flag != stored).alias("changed"))


def rating_average(scores: list[Column]) -> Column:
    """Mean of the three scores as DECIMAL(3,2), rounded half up (4, 5, 5 give 4.67)."""
    total = reduce(lambda a, b: a + b, scores)
    return F.round(total.cast(DecimalType(10, 0)) / F.lit(3), 2).cast(DecimalType(3, 2))


def score_ratings(ratings: DataFrame, *kept: str) -> DataFrame:
    """Validate scores (1-5, NULL taking default 5) and derive each rating's average score; ``kept`` columns stay."""
    filled = [F.coalesce(F.col(s), F.lit(5)) for s in SCORES]
    bad = reduce(lambda a, b: a | b, [~c.between(1, 5) for c in filled])
    return ratings.select(
        "rating_id", "delivery_id", *kept,
        F.when(bad, F.lit(None)).otherwise(rating_average(filled)).cast(DecimalType(3, 2)).alias("average_score"),
        F.when(bad, F.lit("score_out_of_range")).alias("violation"),
    )


def classify_orders(t: Tables) -> DataFrame:
    """Category each order should have from its flags, with that category's SLA and surcharge.

    Fragile and high value give fragile_high_value; one flag gives fragile or high_value; neither
    gives refrigerated when the stored category is the refrigerated one, else standard.
    ``matches_stored`` tells whether the stored category agrees.
    """
    # Five fixed handling classes: broadcast by design.
    cats = F.broadcast(
        t.order_categories.select(
            "category_id", "category_name", "max_delivery_hours", "surcharge_rate", "allowed_vehicle_types"
        )
    )
    refrigerated = F.broadcast(
        t.order_categories.filter(F.col("category_name") == "refrigerated").select(
            F.col("category_id").alias("_stored_cat"), F.lit(True).alias("_is_refr")
        )
    )
    o = t.parcel_orders.select(
        "order_id", F.col("category_id").alias("_stored_cat"),
        F.coalesce("is_fragile", F.lit(False)).alias("_frag"), high_value("declared_value_vnd").alias("_hv"),
    ).join(refrigerated, "_stored_cat", "left")
    name = (
        F.when(F.col("_frag") & F.col("_hv"), "fragile_high_value")
        .when(F.col("_frag"), "fragile")
        .when(F.col("_hv"), "high_value")
        .when(F.coalesce("_is_refr", F.lit(False)), "refrigerated")
        .otherwise("standard")
    )
    out = o.withColumn("category_name", name).join(cats, "category_name", "left")
    return out.select(
        "order_id", "category_name", "category_id", "max_delivery_hours", "surcharge_rate", "allowed_vehicle_types",
        F.coalesce(F.col("category_id") == F.col("_stored_cat"), F.lit(False)).alias("matches_stored"),
    )


# ---------------------------------------------------------------- date and booking rules

def check_order_dates(orders: DataFrame) -> DataFrame:
    """Reject a deadline at or before the order date; NULL on either side passes."""
    bad = F.coalesce(F.col("deadline_date") <= F.col("order_date"), F.lit(False))
    return orders.select("order_id", F.when(bad, F.lit("deadline_not_after_order")).alias("violation"))


def check_delivery_dates(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Reject a delivery scheduled before its order's calendar day; same day passes.

    A missing order or a NULL date passes here; the foreign-key check reports orphans.
    """
    o = orders.select("order_id", F.to_date("order_date").alias("_order_day")).dropDuplicates(["order_id"])
    j = deliveries.select("delivery_id", "order_id", "scheduled_date").join(o, "order_id", "left")
    bad = F.coalesce(F.col("scheduled_date") < F.col("_order_day"), F.lit(False))
    return j.select("delivery_id", F.when(bad, F.lit("scheduled_before_order_day")).alias("violation"))


def check_double_booking(deliveries: DataFrame) -> DataFrame:
    """Reject a delivery whose vehicle already holds an open delivery that day.

    Deliveries count as inserted in id order. In each (vehicle, day) the lowest open id f blocks
    every later delivery of that pair, whatever its own status. f is found with a grouped min and
    joined back (one row per pair), so no pair is ever sorted as a whole.
    """
    d = deliveries.select("delivery_id", "vehicle_id", "scheduled_date", "status")
    first_open = (
        d.filter(is_in("status", "scheduled", "in_progress"))
        .groupBy("vehicle_id", "scheduled_date")
        .agg(F.min("delivery_id").alias("_f"))
    )
    j = d.join(first_open, ["vehicle_id", "scheduled_date"], "left")
    blocked = F.coalesce(F.col("delivery_id") > F.col("_f"), F.lit(False))
    return j.select(
        "delivery_id", "vehicle_id", "scheduled_date",
        F.when(blocked, F.lit("double_booking")).alias("violation"),
        F.when(blocked, F.col("_f")).alias("blocking_delivery_id"),
    )


# ---------------------------------------------------------------- column rules

def _default_value(kind: str, dtype, as_of: str | None) -> Column:
    if kind == "as_of":
        return as_of_ts(as_of)
    if kind == "as_of_date":
        return as_of_date(as_of)
    if kind == "all_vehicle_types":
        return F.array(*[F.lit(v) for v in VEHICLE_TYPES])
    return F.lit(kind).cast(dtype)


def fill_defaults(table: str, df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Replace NULLs by the column defaults of ``table``."""
    rules = COLUMN_RULES[table]
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    cols = []
    for name in df.columns:
        d = rules.get(name, {}).get("default")
        if d is None:
            cols.append(F.col(name))
        else:
            cols.append(F.coalesce(F.col(name), _default_value(d, types[name], as_of)).alias(name))
    return df.select(*cols)


def column_violation(table: str) -> Column:
    """First failing column rule, in column order: not_null, enum, then length, per column."""
    rules = COLUMN_RULES[table]
    checks: list[tuple[Column, str]] = []
    for f in SCHEMAS[table].fields:
        r = rules.get(f.name, {})
        c = F.col(f.name)
        if r.get("required"):
            checks.append((c.isNull(), f"not_null:{f.name}"))
        if "enum" in r:
            checks.append((c.isNotNull() & ~F.lower(F.rtrim(c)).isin(*r["enum"]), f"enum:{f.name}"))
        if "set_of" in r:
            allowed = F.array(*[F.lit(v) for v in r["set_of"]])
            extra = F.size(F.array_except(F.transform(c, lambda x: F.lower(F.rtrim(x))), allowed)) > 0
            checks.append((c.isNotNull() & extra, f"enum:{f.name}"))
        if "max_len" in r:
            checks.append((F.coalesce(F.char_length(c) > r["max_len"], F.lit(False)), f"length:{f.name}"))
    out = F.lit(None).cast(StringType())
    for cond, code in reversed(checks):
        out = F.when(cond, F.lit(code)).otherwise(out)
    return out


def canonical_enums(table: str, df: DataFrame) -> DataFrame:
    """Enum text in its canonical lower-case form (trailing spaces removed)."""
    rules = COLUMN_RULES[table]
    cols = []
    for name in df.columns:
        r = rules.get(name, {})
        if "enum" in r:
            cols.append(F.lower(F.rtrim(F.col(name))).alias(name))
        elif "set_of" in r:
            cols.append(F.transform(F.col(name), lambda x: F.lower(F.rtrim(x))).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def check_columns_of(table: str, raw: DataFrame, as_of: str | None = None) -> DataFrame:
    """One table's distinct rows after defaults, with ``violation`` from the column rules."""
    filled = fill_defaults(table, raw.distinct(), as_of)
    return filled.withColumn("violation", column_violation(table))


def check_columns(t: Tables, as_of: str | None = None, tables: list[str] | None = None) -> DataFrame:
    """Column rules over every domain table: (table_name, row_id, violation) per distinct row."""
    names = tables or list(COLUMN_RULES)
    parts = [
        check_columns_of(n, t.table(n), as_of).select(
            F.lit(n).alias("table_name"), F.col(PRIMARY_KEYS[n]).alias("row_id"), "violation"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- keys

def _key_col(table: str, column: str) -> Column:
    dtype = SCHEMAS[table][column].dataType
    return fold(column) if isinstance(dtype, StringType) else F.col(column)


def unique_losers(table: str, rows: DataFrame) -> DataFrame:
    """Rows of ``table`` that lose a primary or unique key: (row_id, key_name, kept_row_id).

    ``rows`` must be distinct and carry ``_pos``, the row's position in file order. Within a key
    value the lowest id wins, then the earliest row. Text keys compare without case, accents or
    trailing spaces; a NULL key never collides.
    """
    pk = PRIMARY_KEYS[table]
    keys = [[pk]] + UNIQUE_KEYS.get(table, [])
    out = []
    for key in keys:
        kcols = [_key_col(table, c).alias(f"_k{i}") for i, c in enumerate(key)]
        knames = [f"_k{i}" for i in range(len(key))]
        r = rows.select(F.col(pk).alias("row_id"), "_pos", *kcols)
        for k in knames:
            r = r.filter(F.col(k).isNotNull())
        winners = r.groupBy(*knames).agg(F.min(F.struct("row_id", "_pos")).alias("_w"))
        losers = r.join(winners, knames).filter(
            (F.col("row_id") != F.col("_w.row_id")) | (F.col("_pos") != F.col("_w._pos"))
        )
        out.append(losers.select("row_id", "_pos", F.lit("+".join(key)).alias("key_name"),
                                 F.col("_w.row_id").alias("kept_row_id")))
    return reduce(DataFrame.unionByName, out)


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row; it tells a NULL from the same text one column further."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def key_positions(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows with only the id and key columns, and ``_pos``, the position of the first copy in
    scan (file) order; a hash tells rows apart."""
    columns = list(dict.fromkeys([PRIMARY_KEYS[table], *(c for key in UNIQUE_KEYS.get(table, []) for c in key)]))
    narrow = df.select(*columns, row_hash(df).alias("_row"), F.monotonically_increasing_id().alias("_pos"))
    return narrow.groupBy(*columns, "_row").agg(F.min("_pos").alias("_pos"))


def check_unique(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Rows that break a primary or unique key, one row per losing row and key."""
    names = tables or list(COLUMN_RULES)
    parts = [
        unique_losers(n, key_positions(t.table(n), n)).select(
            F.lit(n).alias("table_name"), "row_id", "key_name", "kept_row_id"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphans on every foreign key: (child_table, row_id, fk_column, missing_id)."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        pk = PRIMARY_KEYS[parent]
        c = t.table(child).select(F.col(PRIMARY_KEYS[child]).alias("row_id"), F.col(column).alias("missing_id"))
        c = c.filter(F.col("missing_id").isNotNull()).distinct()
        p = t.table(parent).select(F.col(pk).alias("missing_id"))
        parts.append(
            c.join(p, "missing_id", "left_anti").select(
                F.lit(child).alias("child_table"), "row_id", F.lit(column).alias("fk_column"), "missing_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)
