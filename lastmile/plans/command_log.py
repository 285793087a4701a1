"""Apply a mixed log of dispatcher requests (assign, fail, complete, resolve) in request order.

Requests of different kinds interact through the rows they share: completing a delivery frees
its vehicle for a later assignment, a refund returns an order unless a completion delivered it
first, and so on. Each kind is applied once for the whole log with its set-based workflow, and the
workflows are told what the requests of other kinds did before each request:

* a failed attempt depends only on the delivery's earlier attempts;
* a completion depends also on whether the delivery was given up since the completion before it;
* a resolution always succeeds on a known issue;
* no request makes an order pending again, so an assignment needs its order's first change only,
  and the request that last freed its vehicle. Vehicles free several times are taken once each time.

What an order, vehicle or delivery is at the end follows from the last request that changed it.

Requests may name deliveries that earlier assignments of the log create. Their ids depend on which
assignments are accepted, so the log is applied again with the deliveries found, until no named one
changes. What a request does depends on earlier requests only, so each pass settles at least the next
such delivery and all that follows from it, and the last pass equals one-at-a-time processing.

Only the rows that the log can read or change are worked on; the stored tables are read to find them, and the result
is the changed rows. So the cost follows the number of requests, however they depend on each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lastmile.functions.exprs import as_of_ts, is_in, norm
from lastmile.operators import mutations, workflows
from lastmile.operators.mutations import max_id
from lastmile.schema import PRIMARY_KEYS, SCHEMAS
from lastmile.sources.store import stable
from lastmile.sources.tables import Tables

CHANGED_TABLES = [
    "parcel_orders", "deliveries", "vehicles", "delivery_attempts", "expenses", "order_issues", "delivery_rescheduled",
]

KINDS = ["assign", "fail", "complete", "resolve"]
"""The kinds of requests, in the order in which a segment of the log applies them."""

OUTCOME_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("kind", StringType()), StructField("outcome", StringType()),
])


def _outcomes(kind: str, applied: mutations.Applied) -> DataFrame:
    col = "outcome" if kind in ("fail", "resolve") else "code"
    return applied.outcomes.select("request_id", F.lit(kind).alias("kind"), F.col(col).alias("outcome"))


def _apply_segment(t: Tables, seg: DataFrame, kinds: set[str], as_of: str | None) -> tuple[Tables, list[DataFrame]]:
    """Apply requests kind by kind, which equals request order where no two kinds share a row;
    changed tables are materialised once, at the end."""
    outs = []
    changed: set[str] = set()
    ops = {
        "assign": workflows.assign_deliveries, "fail": workflows.smart_reschedule,
        "complete": mutations.complete_deliveries, "resolve": workflows.resolve_issues,
    }
    for kind in KINDS:
        if kind not in kinds:
            continue
        reqs = seg.filter(F.col("kind") == kind)
        applied = ops[kind](t, reqs, as_of=as_of)
        outs.append(stable(_outcomes(kind, applied)))
        changed |= set(applied.tables)
        t = t.replace(**applied.tables)
    return t.replace(**{name: stable(t.table(name)) for name in changed}), outs


def concerned_rows(t: Tables, reqs: DataFrame) -> Tables:
    """The rows that ``reqs`` can read or change, and the last row of each table, after which new ids are numbered."""

    def pick(name: str, *ids: DataFrame) -> DataFrame:
        key, rows = PRIMARY_KEYS[name], getattr(t, name)
        wanted = reduce(DataFrame.union, [*ids, rows.agg(F.max(key))]).toDF(key).distinct()
        return stable(rows.join(wanted, key, "left_semi"))

    on_day = t.deliveries.join(reqs.select("vehicle_id", "scheduled_date"), ["vehicle_id", "scheduled_date"], "left_semi")
    deliveries = pick("deliveries", reqs.select("delivery_id"), on_day.select("delivery_id"))
    issues = pick("order_issues", reqs.select("issue_id"))
    orders = pick("parcel_orders", *[df.select("order_id") for df in (reqs, deliveries, issues)])
    tried = t.delivery_attempts.join(reqs.select("delivery_id"), "delivery_id", "left_semi")
    return t.replace(
        deliveries=deliveries, order_issues=issues, parcel_orders=orders,
        vehicles=pick("vehicles", *[df.select("vehicle_id") for df in (reqs, deliveries)]),
        delivery_attempts=pick("delivery_attempts", tried.select("attempt_id")),
        expenses=pick("expenses"), delivery_rescheduled=pick("delivery_rescheduled"),
        customer_preferences=stable(t.customer_preferences.join(orders.select("customer_id"), "customer_id", "left_semi")),
    )


def put_in_place(stored: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``changed`` added, or put in place of those with the same key."""
    return stored.join(changed.select(key), key, "left_anti").select(*stored.columns).unionByName(changed)


@dataclass
class Replay:
    """What a log did: the concerned rows before and after it, and one outcome row per request."""

    requests: DataFrame
    before: Tables
    after: Tables
    outcomes: DataFrame

    def changed(self, name: str) -> DataFrame:
        """Rows of a table that were added or altered, in full."""
        key, after = PRIMARY_KEYS[name], self.after.table(name)
        return after.join(after.exceptAll(self.before.table(name)).select(key), key, "left_semi").select(*SCHEMAS[name].names)

    def changes(self) -> dict[str, DataFrame]:
        return {name: self.changed(name) for name in CHANGED_TABLES}


def with_changes(t: Tables, changes: dict[str, DataFrame]) -> Tables:
    """The tables as a log left them; all rows that it did not change stay as stored."""
    return t.replace(**{name: put_in_place(t.table(name), rows, PRIMARY_KEYS[name]) for name, rows in changes.items()})


def apply_requests(t: Tables, reqs: DataFrame, as_of: str | None = None) -> tuple[Tables, DataFrame]:
    """Apply requests as if one at a time in request_id order; return the new tables and the outcomes of ``replay``."""
    done = replay(t, reqs, as_of)
    return with_changes(t, {name: stable(rows) for name, rows in done.changes().items()}), done.outcomes


def replay(t: Tables, reqs: DataFrame, as_of: str | None = None) -> Replay:
    """Apply requests as if one at a time in request_id order; the outcomes are one
    (request_id, kind, outcome) row per distinct request. Unknown kinds get outcome NULL."""
    r = reqs.dropDuplicates(["request_id"]).withColumn("kind", norm("kind"))
    unknown = r.filter(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))).select(
        "request_id", "kind", F.lit(None).cast(StringType()).alias("outcome")
    )
    requests = stable(r.filter(F.col("kind").isin(*KINDS)))
    before = concerned_rows(t, requests)
    kinds = {row[0] for row in requests.select("kind").distinct().collect()}
    if len(kinds) > 1:
        after, outs = _apply_mixed(before, requests, as_of)
    else:
        after, outs = _apply_segment(before, requests, kinds, as_of)
    return Replay(requests, before, after, reduce(DataFrame.unionByName, outs, unknown))


def _apply_mixed(t: Tables, reqs: DataFrame, as_of: str | None) -> tuple[Tables, list[DataFrame]]:
    """Apply the log until the deliveries that it both creates and names stay the same."""
    named = stable(t.deliveries.limit(0).withColumn("made_by", F.lit(None).cast(LongType())))
    visited = reqs.filter(F.col("kind").isin("fail", "complete")).select("delivery_id")
    while True:
        one = _Pass(t, reqs, named, as_of)
        made = one.assigned.outcomes.filter(F.col("code") == "ok").select("delivery_id", F.col("request_id").alias("made_by"))
        found = stable(
            one.assigned.tables["deliveries"].join(made, "delivery_id").join(visited, "delivery_id", "left_semi")
            .select(*named.columns)
        )
        if found.exceptAll(named).isEmpty() and named.exceptAll(found).isEmpty():
            return one.result()
        named = found


def _ids_once_made(reqs: DataFrame, column: str, made: DataFrame) -> DataFrame:
    """Requests with ``column`` NULL where it names a row that only a later request makes."""
    j = reqs.join(made.select(column, "made_by"), column, "left")
    known = F.col("made_by").isNull() | (F.col("made_by") < F.col("request_id"))
    return j.withColumn(column, F.when(known, F.col(column))).select(*reqs.columns)


def _last_before(rows: DataFrame, changes: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the last request of ``changes`` before each row's own that has the same ``key``."""
    both = rows.unionByName(changes.select("request_id", key, F.col("request_id").alias("_change")), allowMissingColumns=True)
    # Requests naming one delivery or vehicle are few; the window sees those only.
    earlier = Window.partitionBy(key).orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn(name, F.max("_change").over(earlier)).filter(F.col("_change").isNull()).drop("_change")


class _Pass:
    """The log applied once, with the deliveries ``named`` by its requests taken as made by the requests ``made_by``."""

    def __init__(self, t: Tables, reqs: DataFrame, named: DataFrame, as_of: str | None):
        self.t, self.as_of = t, as_of
        of = {kind: reqs.filter(F.col("kind") == kind) for kind in KINDS}
        known = t.replace(deliveries=t.deliveries.unionByName(named.drop("made_by")))
        places = known.deliveries.select("delivery_id", "order_id", "vehicle_id")

        self.failed = workflows.smart_reschedule(known, _ids_once_made(of["fail"], "delivery_id", named), as_of)
        self.fails = stable(self.failed.outcomes.select("request_id", "delivery_id", "outcome"))
        given_up = self.fails.filter(F.col("outcome") == "RETURNED").select("request_id", "delivery_id")
        completions = _last_before(_ids_once_made(of["complete"], "delivery_id", named), given_up, "delivery_id", "failed_by")
        self.completes = stable(mutations.complete_deliveries(known, completions, as_of).outcomes)

        escalated = self.fails.filter(F.col("outcome") == "ESCALATED").select(F.col("request_id").alias("made_by"))
        issues = mutations.with_new_ids(escalated, [F.col("made_by")], "issue_id", max_id(t.order_issues, "issue_id"))
        known = known.replace(**{name: self.failed.tables[name] for name in ("order_issues", "expenses")})
        self.resolved = workflows.resolve_issues(known, _ids_once_made(of["resolve"], "issue_id", issues), as_of)
        self.resolves = stable(self.resolved.outcomes)

        # Deliveries that end, orders that are sent back, and the order in which it happens.
        ends = given_up.withColumn("status", F.lit("failed")).unionByName(
            self.completes.filter(F.col("code") != "not_found")
            .select("request_id", "delivery_id", F.when(F.col("code") == "completed", "delivered").alias("status"))
        )
        self.ends = stable(ends.join(places, "delivery_id"))
        back = _ids_once_made(of["resolve"], "issue_id", issues).filter(norm("resolution").isin("refund", "resend"))
        self.sent_back = stable(back.select("request_id", "issue_id").join(
            known.order_issues.select("issue_id", "order_id"), "issue_id").select("request_id", "order_id"))
        self.assigned = workflows.assign_deliveries(t, self._assignments(of["assign"], named), as_of)
        self.assigns = stable(self.assigned.outcomes)
        self.assigned.outcomes = self.assigns

    def _assignments(self, reqs: DataFrame, named: DataFrame) -> DataFrame:
        """Assignment requests with what other kinds did before them (``workflows.CHANGED_MEANWHILE``)."""
        moves = self.ends.filter(F.col("status").isNotNull())
        gone = moves.select("request_id", "order_id").unionByName(self.sent_back)
        gone = gone.groupBy("order_id").agg(F.min("request_id").alias("_gone"))
        end = self.ends.groupBy("delivery_id").agg(F.min("request_id").alias("_end"))
        trips = self.t.deliveries.filter(is_in("status", "scheduled", "in_progress")).join(end, "delivery_id", "left")
        days = trips.groupBy("vehicle_id", "scheduled_date").agg(F.max(F.coalesce("_end", F.lit(workflows.NEVER))).alias("_free"))
        made = named.join(end, "delivery_id").select(F.col("made_by").alias("request_id"), F.col("_end").alias("ends_by"))
        r = _last_before(reqs, moves, "vehicle_id", "freed_by")
        r = r.join(gone, "order_id", "left").join(days, ["vehicle_id", "scheduled_date"], "left").join(made, "request_id", "left")
        return r.withColumns({
            "order_gone": F.coalesce(F.col("_gone") < F.col("request_id"), F.lit(False)),
            "freed_by": F.coalesce("freed_by", F.lit(workflows.STORED)),
            "day_free": F.coalesce(F.col("_free") < F.col("request_id"), F.lit(False)),
            "ends_by": F.coalesce("ends_by", F.lit(workflows.NEVER)),
        })

    def result(self) -> tuple[Tables, list[DataFrame]]:
        """The concerned rows as the log leaves them, and the outcomes."""
        moves = self.ends.filter(F.col("status").isNotNull())
        taken = self.assigned.tables["deliveries"].join(
            self.assigns.filter(F.col("code") == "ok").select("request_id", "delivery_id"), "delivery_id")
        trips = self.ends.groupBy("delivery_id").agg(
            F.max_by(F.when(F.col("status") == "failed", "failed").otherwise("completed"), "request_id").alias("status"),
            F.bool_or(F.coalesce(F.col("status") != "failed", F.lit(True))).alias("_done"),
        )
        deliveries = mutations.join_update(self.assigned.tables["deliveries"], "delivery_id", trips.select("delivery_id", "status"))
        deliveries = mutations.join_update(deliveries, "delivery_id", trips.filter("_done").select(
            "delivery_id", as_of_ts(self.as_of).alias("actual_delivery_time")))
        vehicles = moves.select("request_id", "vehicle_id", F.lit("available").alias("availability")).unionByName(
            taken.select("request_id", "vehicle_id", F.lit("in_use").alias("availability")))
        vehicles = vehicles.groupBy("vehicle_id").agg(F.max_by("availability", "request_id").alias("availability"))
        tables = {
            "deliveries": deliveries, "parcel_orders": mutations.set_order_status(self.t.parcel_orders, self._order_status(
                moves.select("request_id", "order_id", "status").unionByName(
                    taken.select("request_id", "order_id", F.lit("assigned").alias("status"))))),
            "vehicles": mutations.join_update(self.t.vehicles, "vehicle_id", vehicles),
            "delivery_attempts": self.failed.tables["delivery_attempts"], "order_issues": self.resolved.tables["order_issues"],
            "delivery_rescheduled": self.failed.tables["delivery_rescheduled"], "expenses": self._expenses(),
        }
        outs = {"assign": (self.assigns, "code"), "fail": (self.fails, "outcome"), "complete": (self.completes, "code"),
                "resolve": (self.resolves, "outcome")}
        return self.t.replace(**{name: stable(rows) for name, rows in tables.items()}), [
            df.select("request_id", F.lit(kind).alias("kind"), F.col(column).alias("outcome")) for kind, (df, column) in outs.items()]

    def _order_status(self, moves: DataFrame) -> DataFrame:
        """(order_id, status) of the orders that change: an order sent back is returned unless it is delivered by then."""
        last = moves.groupBy("order_id").agg(F.max("request_id").alias("_at"), F.max_by("status", "request_id").alias("_moved"))
        back = self.sent_back.groupBy("order_id").agg(F.max("request_id").alias("_back"))
        j = self.t.parcel_orders.select("order_id", is_in("status", "delivered", "returned").alias("_closed")).join(
            last.join(back, "order_id", "full"), "order_id")
        returned = F.when(F.col("_at").isNull(), F.col("_back").isNotNull() & ~F.col("_closed")).otherwise(
            (F.col("_back") > F.col("_at")) & (F.col("_moved") != "delivered"))
        return j.select("order_id", F.when(returned, "returned").otherwise(F.col("_moved")).alias("status")).filter("status IS NOT NULL")

    def _expenses(self) -> DataFrame:
        """Expenses with the ids that they get in request order; the workflows number failed trips first, then refunds."""
        booked = self.fails.filter(F.col("outcome") != "ERROR").select("request_id", F.lit(0).alias("_turn")).unionByName(
            self.resolves.filter("expense_booked").select("request_id", F.lit(1).alias("_turn")))
        base = max_id(self.t.expenses, "expense_id")
        booked = mutations.with_new_ids(booked, [F.col("_turn"), F.col("request_id")], "expense_id", base)
        booked = mutations.with_new_ids(booked, [F.col("request_id")], "_id", base)
        rows = self.resolved.tables["expenses"].join(booked.select("expense_id", "_id"), "expense_id", "left")
        return rows.withColumn("expense_id", F.coalesce("_id", "expense_id")).select(*SCHEMAS["expenses"].names)
