"""Set-based mutations: join updates, appends with new ids, upserts and deletes.

Tables are immutable DataFrames. A mutation returns its outcome rows plus new versions of the
tables it touches; writers put each version in a fresh folder. Every operator equals applying
its requests one at a time in request order, but each is computed in closed form (a grouped
min/max per key, or a join against the winners) instead of a loop.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from lastmile.functions.exprs import as_of_date, as_of_ts, blank, empty_to_null, fold, high_value, is_in, norm
from lastmile.functions.ranking import global_rank
from lastmile.operators.quality import SCORES, rating_average, score_ratings
from lastmile.schema import SCHEMAS
from lastmile.sources.store import stable
from lastmile.sources.tables import Tables


@dataclass
class Applied:
    """Outcome rows of a batch of requests and the new versions of the tables they changed."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


# ---------------------------------------------------------------- building blocks

def join_update(base: DataFrame, key: str, updates: DataFrame) -> DataFrame:
    """Set columns of ``base`` rows whose key appears in ``updates`` (one row per key)."""
    set_cols = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in set_cols]).withColumn("_u_hit", F.lit(True))
    j = base.join(u, key, "left")
    return j.select(*[
        F.when(F.col("_u_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
        for c in base.columns
    ])


def set_order_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Update order status as the order triggers do: any update recomputes the high-value flag
    both ways from the declared value. ``updates`` is (order_id, status)."""
    u = updates.select("order_id", F.col("status").alias("_new_status"), F.lit(True).alias("_hit"))
    j = orders.join(u, "order_id", "left")
    return j.select(*[
        F.when(F.col("_hit"), F.col("_new_status")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(F.col("_hit"), high_value("declared_value_vnd")).otherwise(F.col(c)).alias(c)
        if c == "is_high_value" else F.col(c)
        for c in orders.columns
    ])


def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id (0 for an empty table): one scalar brought to the driver."""
    row = df.agg(F.max(column)).first()
    return int(row[0]) if row and row[0] is not None else 0


def with_new_ids(df: DataFrame, order: list[Column], name: str, base: int) -> DataFrame:
    """New ids base + 1, base + 2, ... in ``order``, without a single-task window."""
    return global_rank(df, order, name, offset=base, dtype="long")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project onto the table's declared columns and types; missing columns become NULL."""
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def requests_of(t: Tables, kind: str) -> DataFrame:
    """Distinct requests of one kind (exact repeats once)."""
    return t.action_requests.filter(norm("kind") == F.lit(kind))


# ---------------------------------------------------------------- complete

def complete_deliveries(t: Tables, reqs: DataFrame | None = None, as_of: str | None = None) -> Applied:
    """Mark deliveries completed at ``as_of``.

    Any prior status is overwritten and delivery_date is left alone. Only the first completion of
    a delivery that was not already completed marks its order delivered and frees its vehicle;
    repeats report 'already_completed'. Unknown deliveries report 'not_found'. Where ``reqs`` names in
    ``failed_by`` the last request before that failed the delivery, the next completion is a first one again.
    """
    reqs = requests_of(t, "complete") if reqs is None else reqs
    failed_by = F.col("failed_by") if "failed_by" in reqs.columns else F.lit(None).cast(LongType())
    r = reqs.select("request_id", "delivery_id", failed_by.isNotNull().alias("_failed"), F.coalesce(failed_by, F.lit(0)).alias("_since"))
    d = t.deliveries.select(
        "delivery_id", "order_id", "vehicle_id", is_in("status", "completed").alias("_was_done"), F.lit(True).alias("_known")
    )
    j = r.join(d, "delivery_id", "left")
    spell = ["delivery_id", "_failed", "_since"]
    first = j.filter(F.col("_known")).groupBy(*spell).agg(F.min("request_id").alias("_first"))
    j = j.join(first, spell, "left")
    code = (
        F.when(F.col("_known").isNull(), "not_found")
        .when((F.col("_failed") | ~F.col("_was_done")) & (F.col("request_id") == F.col("_first")), "completed")
        .otherwise("already_completed")
    )
    outcomes = j.select("request_id", "delivery_id", code.alias("code"), "order_id", "vehicle_id")
    firsts = outcomes.filter(F.col("code") == "completed")
    touched = outcomes.filter(F.col("code") != "not_found").select("delivery_id").distinct()
    deliveries = join_update(
        t.deliveries, "delivery_id",
        touched.select("delivery_id", F.lit("completed").alias("status"), as_of_ts(as_of).alias("actual_delivery_time")),
    )
    orders = set_order_status(
        t.parcel_orders, firsts.select("order_id").distinct().select("order_id", F.lit("delivered").alias("status"))
    )
    vehicles = join_update(
        t.vehicles, "vehicle_id", firsts.select("vehicle_id").distinct().select("vehicle_id", F.lit("available").alias("availability"))
    )
    return Applied(outcomes.select("request_id", "delivery_id", "code"),
                   {"deliveries": deliveries, "parcel_orders": orders, "vehicles": vehicles})


# ---------------------------------------------------------------- create and save

def create_orders(t: Tables, forms: DataFrame | None = None, as_of: str | None = None) -> Applied:
    """Create orders from submitted forms, in form id order.

    Recipient name, phone and address are required. The deadline is the chosen day at 23:59:59
    (two days after ``as_of`` when no day is chosen) and must be after ``as_of``. Created orders
    are pending, dated ``as_of``, with the high-value flag raised as on insert, and get ids after
    the largest stored order id. Forms are every distinct stored order row when none are given.
    """
    forms = t.parcel_orders if forms is None else forms
    now = as_of_ts(as_of)
    day = F.coalesce(F.to_date("deadline_date"), F.date_add(as_of_date(as_of), 2))
    deadline = F.timestamp_add("SECOND", F.lit(86399), day.cast("timestamp_ntz"))
    missing = blank("recipient_name") | blank("recipient_phone") | blank("delivery_address")
    f = forms.select(
        "*", deadline.alias("_deadline"),
        (F.coalesce("is_high_value", F.lit(False)) | high_value("declared_value_vnd")).alias("_hv"),
    ).withColumn(
        "code",
        F.when(missing, "missing_field").when(F.col("_deadline") <= now, "deadline_not_after_order").otherwise("created"),
    )
    created = with_new_ids(
        f.filter(F.col("code") == "created"), [F.col("order_id")], "new_order_id", max_id(t.parcel_orders, "order_id")
    )
    outcomes = f.join(created.select("order_id", "new_order_id"), "order_id", "left").select(
        F.col("order_id").alias("source_order_id"), "code", "new_order_id",
        F.col("_deadline").alias("deadline_date"), F.col("_hv").alias("is_high_value"),
    )
    new_rows = created.select(
        F.col("new_order_id").alias("order_id"), "customer_id", "category_id", now.alias("order_date"),
        F.lit("pending").alias("status"), "declared_value_vnd", "weight_kg", "is_fragile",
        F.col("_hv").alias("is_high_value"), "recipient_name", "recipient_phone", "delivery_address",
        "special_instructions", F.col("_deadline").alias("deadline_date"), now.alias("created_at"),
    )
    return Applied(outcomes, {"parcel_orders": t.parcel_orders.unionByName(conform(new_rows, "parcel_orders"))})


def register_customers(t: Tables, forms: DataFrame | None = None, as_of: str | None = None) -> Applied:
    """Register new customers from forms (form_id, customer_name, phone_number, address).

    Name, phone and address are required. New ids follow the largest stored one in form_id order,
    and stored customers stay as they are, also if a name or phone repeats. Without ``forms``,
    every distinct recipient of the orders fills one in.
    """
    names = {"recipient_name": "customer_name", "recipient_phone": "phone_number", "delivery_address": "address"}
    if forms is None:
        forms = t.parcel_orders.groupBy(*names).agg(F.min("order_id").alias("form_id")).withColumnsRenamed(names)
    filled = F.lit(True)
    for c in names.values():
        filled = filled & F.coalesce(F.col(c).rlike(r"(?U)[^\s]"), F.lit(False))
    forms = stable(forms.withColumn("code", F.when(filled, "created").otherwise("missing_field")))
    created = with_new_ids(forms.filter("code = 'created'"), [F.col("form_id")], "customer_id", max_id(t.customers, "customer_id"))
    created = stable(created)
    new = created.select("customer_id", *names.values(), as_of_ts(as_of).alias("created_at"))
    outcomes = forms.select("form_id", "code").join(created.select("form_id", "customer_id"), "form_id", "left")
    return Applied(outcomes, {"customers": t.customers.unionByName(conform(new, "customers"))})


OPTIONAL_CUSTOMER_TEXT = ["email", "ward", "district", "city", "notes"]


def save_customers(t: Tables, forms: DataFrame | None = None) -> Applied:
    """Save customer forms by id: name, phone and address are required; empty optional text is
    stored as NULL. Rejected forms leave the stored row as it was."""
    forms = (t.customers if forms is None else forms).distinct()
    missing = blank("customer_name") | blank("phone_number") | blank("address")
    f = forms.withColumn("code", F.when(missing, "missing_field").otherwise("saved"))
    cleaned = f.select(*[
        F.when(F.col("code") == "saved", empty_to_null(c)).otherwise(F.col(c)).alias(c) if c in OPTIONAL_CUSTOMER_TEXT
        else F.col(c) for c in f.columns
    ])
    saved = cleaned.filter(F.col("code") == "saved").drop("code")
    customers = t.customers.join(saved.select("customer_id"), "customer_id", "left_anti").unionByName(
        conform(saved, "customers")
    )
    return Applied(cleaned.select("customer_id", "code", *OPTIONAL_CUSTOMER_TEXT), {"customers": customers})


# ---------------------------------------------------------------- upserts

def on_top_of(
    stored: DataFrame, saves: DataFrame | None, owner: str, pk: str, owners: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Saves to apply in order, and the stored rows they leave alone.

    Saves of unknown owners are ignored. An owner's first stored row comes before its saves
    (``_given`` 0, then 1). Without ``saves`` the stored rows are the saves and none are left alone.
    """
    known = owners.select(owner).distinct()
    if saves is None:
        return stored.join(known, owner, "left_semi").withColumn("_given", F.lit(0)), stored.limit(0)
    saves = saves.join(known, owner, "left_semi").withColumn("_given", F.lit(1))
    target = stored.join(saves.select(owner), owner, "left_semi").groupBy(owner).agg(F.min(pk).alias(pk)).select(pk)
    before = stored.join(target, pk, "left_semi").withColumn("_given", F.lit(0))
    return before.unionByName(saves, allowMissingColumns=True), stored.join(target, pk, "left_anti")


PREFERENCE_FIELDS = [
    "preferred_time_slot", "blackout_start", "blackout_end", "contact_method", "max_daily_attempts", "special_notes",
]


def upsert_preferences(t: Tables, saves: DataFrame | None = None) -> Applied:
    """Upsert preference saves per customer, in updated_at then preference_id order.

    The first save inserts; later saves overwrite all six fields (NULLs included) and keep the
    first preference_id. updated_at moves to a save's own time only when some field changed
    (NULL equals NULL), so the final updated_at is that of the last changing save. Each save is
    compared with the one before it for the same customer, since every save overwrites all six.
    Given ``saves`` go on top of the stored rows: the customer's first one takes them, all others
    stay. Without ``saves`` the stored rows are the saves.
    """
    saves, kept = on_top_of(t.customer_preferences, saves, "customer_id", "preference_id", t.customers)
    order = [F.col("_given"), F.col("updated_at"), F.col("preference_id")]
    # Saves of one customer are few; the window sees one customer's saves only.
    w = Window.partitionBy("customer_id").orderBy(*order)
    prev_same = F.lit(True)
    for c in PREFERENCE_FIELDS:
        prev_same = prev_same & F.lag(c).over(w).eqNullSafe(F.col(c))
    s = saves.withColumn("_first", F.row_number().over(w) == 1).withColumn("_changed", ~prev_same)
    s = s.withColumn("_key", F.struct(*order))
    agg = s.groupBy("customer_id").agg(
        F.min_by("preference_id", "_key").alias("preference_id"),
        F.max_by(F.struct(*PREFERENCE_FIELDS), "_key").alias("_last"),
        F.min_by("updated_at", "_key").alias("_first_time"),
        F.max_by(F.when(F.col("_changed") & ~F.col("_first"), F.col("updated_at")),
                 F.when(F.col("_changed") & ~F.col("_first"), F.col("_key"))).alias("_changed_time"),
    )
    out = agg.select(
        "customer_id", "preference_id", *[F.col(f"_last.{c}").alias(c) for c in PREFERENCE_FIELDS],
        F.coalesce("_changed_time", "_first_time").alias("updated_at"),
    )
    version = conform(kept, "customer_preferences").unionByName(conform(out, "customer_preferences"))
    return Applied(out, {"customer_preferences": version})


def upsert_ratings(t: Tables, saves: DataFrame | None = None) -> Applied:
    """Upsert rating saves per delivery in rating_id order.

    Saves for a missing delivery or with a score outside 1-5 (NULL scores take 5) are ignored.
    The first accepted save keeps its rating_id and rated_at; the last one supplies the scores
    and comment; the average is recomputed from the final scores. Given ``saves`` go on top of the
    stored rows as in :func:`upsert_preferences`.
    """
    saves, kept = on_top_of(t.delivery_ratings, saves, "delivery_id", "rating_id", t.deliveries)
    filled = saves.select(
        "_given", "rating_id", "delivery_id", *[F.coalesce(F.col(s), F.lit(5)).alias(s) for s in SCORES], "comment", "rated_at"
    )
    checked = score_ratings(filled).select("rating_id", "violation")
    ok = filled.join(checked.dropDuplicates(["rating_id"]), "rating_id").filter(F.col("violation").isNull())
    order = F.struct("_given", "rating_id")
    agg = ok.groupBy("delivery_id").agg(
        F.min(order)["rating_id"].alias("rating_id"),
        F.min_by("rated_at", order).alias("rated_at"),
        F.max_by(F.struct(*SCORES, "comment"), order).alias("_last"),
    )
    out = agg.select(
        "delivery_id", "rating_id", *[F.col(f"_last.{s}").alias(s) for s in SCORES],
        rating_average([F.col(f"_last.{s}") for s in SCORES]).alias("average_score"),
        F.col("_last.comment").alias("comment"), "rated_at",
    )
    columns = [*[f.name for f in SCHEMAS["delivery_ratings"].fields], "average_score"]
    kept = kept.withColumn("average_score", rating_average([F.coalesce(s, F.lit(5)) for s in SCORES])).select(*columns)
    return Applied(out, {"delivery_ratings": kept.unionByName(out.select(*columns))})


# ---------------------------------------------------------------- appends

def add_vehicles(t: Tables, adds: DataFrame | None = None) -> Applied:
    """Register vehicles in id order: a plate is required and must not repeat an earlier added
    vehicle's plate (compared without case, accents or trailing spaces), nor one in the stored fleet,
    which stays as it is. Without ``adds`` the fleet itself is registered anew."""
    stored = t.vehicles if adds is not None else t.vehicles.limit(0)
    adds = t.vehicles if adds is None else adds
    has_plate = ~blank("license_plate")
    keyed = adds.withColumn("_plate", fold("license_plate"))
    fleet = stored.select(fold("license_plate").alias("_plate"), F.lit(True).alias("_taken")).distinct()
    first = keyed.filter(has_plate).groupBy("_plate").agg(F.min("vehicle_id").alias("_first"))
    j = keyed.join(first, "_plate", "left").join(fleet, "_plate", "left")
    code = (
        F.when(~has_plate, "missing_plate")
        .when(F.coalesce("_taken", F.col("vehicle_id") != F.col("_first")), "duplicate_plate")
        .otherwise("added")
    )
    out = j.withColumn("code", code)
    added = conform(out.filter(F.col("code") == "added"), "vehicles")
    return Applied(out.select("vehicle_id", "code"), {"vehicles": conform(stored, "vehicles").unionByName(added)})


def add_expenses(t: Tables, adds: DataFrame | None = None) -> Applied:
    """Append expense lines to existing deliveries: amounts must be non-negative (NULL is 0) and
    an empty or blank description is stored as NULL. Stored lines stay as they are."""
    stored = t.expenses if adds is not None else t.expenses.limit(0)
    adds = t.expenses if adds is None else adds
    a = adds.withColumn("amount", F.coalesce("amount", F.lit(0).cast(DecimalType(12, 2))).cast(DecimalType(12, 2)))
    a = a.withColumn("description", empty_to_null("description"))
    a = a.join(t.deliveries.select("delivery_id", F.lit(True).alias("_known")), "delivery_id", "left")
    code = F.when(F.col("_known").isNull(), "unknown_delivery").when(F.col("amount") < 0, "negative_amount").otherwise("added")
    out = a.withColumn("code", code)
    added = conform(out.filter(F.col("code") == "added"), "expenses")
    return Applied(out.select("expense_id", "code", "amount", "description"), {"expenses": conform(stored, "expenses").unionByName(added)})


# ---------------------------------------------------------------- deletes

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def delete_customers(t: Tables, ids: DataFrame | None = None) -> Applied:
    """Delete customers: unknown ids are reported, customers with orders are refused (with their
    order count), and a deleted customer's preference rows go too."""
    ids = ids if ids is not None else t.customers.select("customer_id").unionByName(
        t.parcel_orders.select("customer_id")).filter(F.col("customer_id").isNotNull()).distinct()
    j = (
        ids.join(t.customers.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
        .join(_count_by(t.parcel_orders, "customer_id", "_orders"), "customer_id", "left")
        .join(_count_by(t.customer_preferences, "customer_id", "_prefs"), "customer_id", "left")
    )
    orders = F.coalesce("_orders", F.lit(0)).cast(LongType())
    code = F.when(F.col("_known").isNull(), "unknown").when(orders > 0, "refused").otherwise("deleted")
    out = j.select(
        "customer_id", code.alias("code"), orders.alias("order_count"),
        F.when(code == "deleted", F.coalesce("_prefs", F.lit(0))).otherwise(0).cast(LongType()).alias("preferences_removed"),
    )
    gone = out.filter(F.col("code") == "deleted").select("customer_id")
    return Applied(out, {
        "customers": t.customers.join(gone, "customer_id", "left_anti"),
        "customer_preferences": t.customer_preferences.join(gone, "customer_id", "left_anti"),
    })


def delete_orders(t: Tables, ids: DataFrame | None = None) -> Applied:
    """Delete orders: unknown ids are reported; orders named by a delivery or an issue are refused."""
    ids = ids if ids is not None else (
        t.parcel_orders.select("order_id").unionByName(t.deliveries.select("order_id"))
        .unionByName(t.order_issues.select("order_id")).filter(F.col("order_id").isNotNull()).distinct()
    )
    j = (
        ids.join(t.parcel_orders.select("order_id", F.lit(True).alias("_known")), "order_id", "left")
        .join(_count_by(t.deliveries, "order_id", "_d"), "order_id", "left")
        .join(_count_by(t.order_issues, "order_id", "_i"), "order_id", "left")
    )
    d = F.coalesce("_d", F.lit(0)).cast(LongType())
    i = F.coalesce("_i", F.lit(0)).cast(LongType())
    code = F.when(F.col("_known").isNull(), "unknown").when((d > 0) | (i > 0), "refused").otherwise("deleted")
    out = j.select("order_id", code.alias("code"), d.alias("delivery_count"), i.alias("issue_count"))
    gone = out.filter(F.col("code") == "deleted").select("order_id")
    return Applied(out, {"parcel_orders": t.parcel_orders.join(gone, "order_id", "left_anti")})


def delete_preferences(t: Tables, ids: DataFrame | None = None) -> Applied:
    """Delete every preference row of the requested customers."""
    ids = ids if ids is not None else t.customers.select("customer_id").distinct()
    j = ids.join(_count_by(t.customer_preferences, "customer_id", "_n"), "customer_id", "left")
    out = j.select("customer_id", F.coalesce("_n", F.lit(0)).cast(LongType()).alias("rows_removed"))
    return Applied(out, {"customer_preferences": t.customer_preferences.join(ids, "customer_id", "left_anti")})


def delete_deliveries(t: Tables, ids: DataFrame | None = None) -> Applied:
    """Delete deliveries that have no expenses; attempts, ratings and date changes cascade and issues are
    unlinked (their delivery_id becomes NULL)."""
    ids = ids if ids is not None else t.deliveries.select("delivery_id").distinct()
    j = (
        ids.join(_count_by(t.expenses, "delivery_id", "_e"), "delivery_id", "left")
        .join(_count_by(t.delivery_attempts, "delivery_id", "_a"), "delivery_id", "left")
        .join(_count_by(t.delivery_ratings, "delivery_id", "_r"), "delivery_id", "left")
        .join(_count_by(t.order_issues.filter(F.col("delivery_id").isNotNull()), "delivery_id", "_i"), "delivery_id", "left")
    )
    deleted = F.coalesce("_e", F.lit(0)) == 0

    def removed(c: str) -> Column:
        return F.when(deleted, F.coalesce(c, F.lit(0))).otherwise(0).cast(LongType())

    out = j.select(
        "delivery_id", F.when(deleted, "deleted").otherwise("refused").alias("code"),
        removed("_a").alias("attempts_removed"), removed("_r").alias("ratings_removed"), removed("_i").alias("issues_unlinked"),
    )
    gone = out.filter(F.col("code") == "deleted").select("delivery_id")
    issues = t.order_issues.join(gone.withColumn("_gone", F.lit(True)), "delivery_id", "left").select(*[
        F.when(F.col("_gone"), F.lit(None).cast(LongType())).otherwise(F.col("delivery_id")).alias("delivery_id")
        if c == "delivery_id" else F.col(c) for c in t.order_issues.columns
    ])
    moves = t.delivery_rescheduled.withColumnRenamed("original_delivery_id", "delivery_id").join(
        gone, "delivery_id", "left_anti").withColumnRenamed("delivery_id", "original_delivery_id")
    return Applied(out, {
        "delivery_rescheduled": conform(moves, "delivery_rescheduled"),
        "deliveries": t.deliveries.join(gone, "delivery_id", "left_anti"),
        "delivery_attempts": t.delivery_attempts.join(gone, "delivery_id", "left_anti"),
        "delivery_ratings": t.delivery_ratings.join(gone, "delivery_id", "left_anti"),
        "order_issues": issues,
    })
