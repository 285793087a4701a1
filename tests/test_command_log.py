"""The mixed request log equals applying its requests one at a time (rows made up for the tests)."""

from __future__ import annotations

import random
from decimal import Decimal

from conftest import CATEGORIES, bundle, day, table, ts
from pyspark.sql import functions as F

from lastmile.functions.exprs import norm
from lastmile.plans import command_log
from lastmile.schema import RESCHEDULE_SCHEMA

AS_OF = "2025-06-27 18:00:00"


def _tables(spark):
    orders = [{"order_id": o, "customer_id": 1, "category_id": 1, "order_date": ts("2025-06-26 10:00:00"),
               "status": "pending" if o <= 4 else "assigned", "declared_value_vnd": 1000, "is_fragile": False,
               "is_high_value": False, "weight_kg": Decimal("1.00"), "recipient_name": "R", "recipient_phone": "09",
               "delivery_address": "a", "created_at": ts("2025-06-26 10:00:00")} for o in range(1, 9)]
    vehicles = [{"vehicle_id": v, "vehicle_type": "van", "license_plate": f"P{v}",
                 "availability": "available" if v <= 2 else "in_use", "max_weight_kg": Decimal("9.00"),
                 "can_carry_fragile": True} for v in range(1, 5)]
    deliveries = [{"delivery_id": 10 + o, "order_id": o, "vehicle_id": 3 if o % 2 else 4,
                   "scheduled_date": day("2025-06-27"), "status": "in_progress" if o != 8 else "completed",
                   "driver_name": "D", "created_at": ts("2025-06-26 12:00:00")} for o in range(5, 9)]
    attempts = [{"attempt_id": 1, "delivery_id": 15, "attempt_number": 2, "attempt_time": ts("2025-06-27 08:00:00"),
                 "failure_reason": "no_answer"}]
    issues = [{"issue_id": n, "order_id": 4 + n, "delivery_id": 14 + n, "issue_type": "damaged",
               "reported_by": "driver", "severity": "high", "resolution": "pending",
               "reported_at": ts("2025-06-27 08:00:00")} for n in (1, 2)]
    t = bundle(spark, order_categories=CATEGORIES, customers=[{"customer_id": 1, "customer_name": "C"}],
               parcel_orders=orders, vehicles=vehicles, deliveries=deliveries, delivery_attempts=attempts,
               order_issues=issues)
    return t.replace(delivery_rescheduled=spark.createDataFrame([], RESCHEDULE_SCHEMA))


def _requests(spark, seed, n=14):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        kind = rnd.choice(["assign", "fail", "complete", "resolve"])
        row = {"request_id": rid, "kind": kind, "requested_at": ts(AS_OF), "requested_by": "d"}
        if kind == "assign":
            row.update(order_id=rnd.randint(1, 5), vehicle_id=rnd.randint(1, 4), driver_name="D",
                       scheduled_date=day("2025-06-28"))
        elif kind == "fail":
            row.update(delivery_id=rnd.choice([15, 16, 17, 18, 19]),
                       failure_reason=rnd.choice(["no_answer", "refused", "not_home"]))
        elif kind == "complete":
            row.update(delivery_id=rnd.choice([15, 16, 17, 18, 19]))
        else:
            row.update(issue_id=rnd.choice([1, 2, 3]), resolution=rnd.choice(["refund", "resend", "dismissed"]))
        rows.append(row)
    return table(spark, "action_requests", rows)


def _one_at_a_time(t, reqs):
    r = reqs.withColumn("kind", norm("kind"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(command_log.KINDS) for x in (k, i)])
    r = r.withColumn("ord", F.element_at(order, F.col("kind")))
    outs = []
    for row in r.orderBy("request_id").collect():
        one = r.filter(F.col("request_id") == row.request_id)
        t, o = command_log._apply_segment(t, one, {row.kind}, AS_OF)
        outs.extend(o)
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return t, result


def test_segmented_log_equals_one_at_a_time(spark):
    t = _tables(spark)
    reqs = _requests(spark, seed=11)
    t_seg, seg = command_log.apply_requests(t, reqs, AS_OF)
    t_one, one = _one_at_a_time(t, reqs)
    assert sorted(seg.collect()) == sorted(one.collect())
    for name in ["parcel_orders", "vehicles", "deliveries", "expenses", "order_issues"]:
        a, b = t_seg.table(name).drop("created_at"), t_one.table(name).drop("created_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_requests_that_wait_for_each_other_take_one_pass(spark, monkeypatch):
    n, passes = 12, []
    order = {"customer_id": 1, "category_id": 1, "order_date": ts("2025-06-26 10:00:00"), "declared_value_vnd": 1000}
    t = bundle(
        spark, order_categories=CATEGORIES, customers=[{"customer_id": 1}],
        parcel_orders=[{"order_id": o, "status": "pending" if o <= n else "assigned", **order} for o in range(1, 2 * n + 1)],
        vehicles=[{"vehicle_id": 1, "vehicle_type": "van", "availability": "in_use", "can_carry_fragile": True}],
        deliveries=[{"delivery_id": o, "order_id": o + n, "vehicle_id": 1, "scheduled_date": day("2025-06-27"),
                     "status": "in_progress"} for o in range(1, n + 1)])
    # Each completion frees the only vehicle for the assignment after it.
    reqs = table(spark, "action_requests", [
        row for o in range(1, n + 1) for row in (
            {"request_id": 2 * o, "kind": "complete", "delivery_id": o},
            {"request_id": 2 * o + 1, "kind": "assign", "order_id": o, "vehicle_id": 1, "driver_name": "D",
             "scheduled_date": day(f"2025-07-{o:02}")})])
    assign = command_log.workflows.assign_deliveries
    monkeypatch.setattr(command_log.workflows, "assign_deliveries", lambda *a, **k: passes.append(1) or assign(*a, **k))
    after, outcomes = command_log.apply_requests(t, reqs, AS_OF)
    assert {r.outcome for r in outcomes.collect()} == {"completed", "ok"}
    assert after.vehicles.first().availability == "in_use" and after.deliveries.count() == 2 * n
    assert len(passes) == 1


def test_request_stream_restarts_without_repeating_effects(spark):
    import tempfile

    from lastmile.streaming import command_stream

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = _tables(spark)
    for name in ["order_categories", "customers", "customer_preferences", "vehicles", "parcel_orders",
                 "deliveries", "delivery_attempts", "order_issues", "delivery_ratings", "expenses"]:
        t.table(name).write.parquet(f"{base}/{name}.parquet")
    moved = [{"reschedule_id": i, "original_delivery_id": 1, "reason": "weather", "old_scheduled_date": day("2025-06-02"),
              "new_scheduled_date": day("2025-06-03"), "created_at": ts("2025-06-02")} for i in (4, 9)]
    table(spark, "delivery_rescheduled", moved).write.parquet(f"{base}/delivery_rescheduled.parquet")
    reqs = _requests(spark, seed=5, n=10)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Second file repeats a request of the first (an exact copy) and arrives after a restart.
    reqs.filter("request_id <= 6").coalesce(1).write.parquet(f"{src}/a")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    glob = f"{src}/*/*.parquet"
    command_stream.stream_commands(spark, base, glob, f"{out}/v", f"{out}/ck", AS_OF)
    reqs.filter("request_id >= 6").coalesce(1).write.parquet(f"{src}/b")
    streamed = command_stream.stream_commands(spark, base, glob, f"{out}/v", f"{out}/ck", AS_OF)
    _, batch = command_log.apply_requests(_tables(spark), reqs, AS_OF)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    store = command_stream.CommandStore(spark, f"{out}/v", base)
    last = store.committed()[-1]
    expenses = store.tables(last).table("expenses")
    assert expenses.count() == expenses.select("expense_id").distinct().count()
    # Stored date changes stay, and new ones are numbered after them.
    changes = [r.reschedule_id for r in store.tables(last).table("delivery_rescheduled").collect()]
    assert len(changes) > 2 and sorted(changes) == [4, 9, *range(10, 8 + len(changes))]
