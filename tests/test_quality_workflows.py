"""Edge cases for the data-quality rules and the request workflows (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from conftest import CATEGORIES, bundle, day, table, ts
from pyspark.sql import functions as F

from lastmile.functions.ranking import global_rank
from lastmile.operators import mutations, quality

AS_OF = "2025-06-27 18:00:00"  # a Friday


def _order(oid, **kw):
    row = {"order_id": oid, "customer_id": 1, "category_id": 1, "order_date": ts("2025-06-26 10:00:00"),
           "status": "pending", "declared_value_vnd": 100_000, "is_fragile": False, "is_high_value": False,
           "weight_kg": Decimal("1.00"), "recipient_name": "R", "recipient_phone": "09", "delivery_address": "a",
           "created_at": ts("2025-06-26 10:00:00")}
    row.update(kw)
    return row


def _vehicle(vid, vtype="van", **kw):
    row = {"vehicle_id": vid, "vehicle_type": vtype, "license_plate": f"P{vid}", "availability": "available",
           "max_weight_kg": Decimal("10.00"), "max_value_vnd": None, "can_carry_fragile": True}
    row.update(kw)
    return row


def test_high_value_flag_insert_and_update(spark):
    orders = table(spark, "parcel_orders", [_order(1, declared_value_vnd=5_000_000), _order(2, declared_value_vnd=5_000_001),
                                            _order(3, declared_value_vnd=100, is_high_value=True)])
    ins = {r.order_id: r.is_high_value for r in quality.flag_high_value(orders).collect()}
    upd = {r.order_id: (r.is_high_value, r.changed) for r in quality.flag_high_value(orders, "update").collect()}
    assert ins == {1: False, 2: True, 3: True}
    assert upd[3] == (False, True)


def test_order_date_and_score_rules(spark):
    orders = table(spark, "parcel_orders", [_order(1, deadline_date=ts("2025-06-26 10:00:00")), _order(2)])
    v = {r.order_id: r.violation for r in quality.check_order_dates(orders).collect()}
    assert v == {1: "deadline_not_after_order", 2: None}
    ratings = table(spark, "delivery_ratings", [
        {"rating_id": 1, "delivery_id": 1, "order_condition": 4, "driver_service": 5, "delivery_time": 5},
        {"rating_id": 2, "delivery_id": 2, "order_condition": 6, "driver_service": 5, "delivery_time": 5},
        {"rating_id": 3, "delivery_id": 3, "order_condition": None, "driver_service": 0, "delivery_time": 5},
    ])
    s = {r.rating_id: (r.average_score, r.violation) for r in quality.score_ratings(ratings).collect()}
    assert s == {1: (Decimal("4.67"), None), 2: (None, "score_out_of_range"), 3: (None, "score_out_of_range")}


def test_double_booking_blocks_later_ids_of_the_pair(spark):
    d = table(spark, "deliveries", [
        {"delivery_id": 1, "vehicle_id": 7, "scheduled_date": day("2025-06-30"), "status": "completed"},
        {"delivery_id": 2, "vehicle_id": 7, "scheduled_date": day("2025-06-30"), "status": "Scheduled "},
        {"delivery_id": 3, "vehicle_id": 7, "scheduled_date": day("2025-06-30"), "status": "completed"},
        {"delivery_id": 4, "vehicle_id": 7, "scheduled_date": day("2025-07-01"), "status": "completed"},
    ])
    rows = {r.delivery_id: (r.violation, r.blocking_delivery_id) for r in quality.check_double_booking(d).collect()}
    assert rows == {1: (None, None), 2: (None, None), 3: ("double_booking", 2), 4: (None, None)}


def test_column_rules_fill_defaults_then_check(spark):
    t = bundle(spark, vehicles=[
        _vehicle(1), _vehicle(2, vtype="Van "), _vehicle(3, vtype="lorry"), _vehicle(4, license_plate="X" * 21),
        _vehicle(5, availability=None), _vehicle(6, license_plate=None),
    ])
    v = {r.row_id: r.violation for r in quality.check_columns(t, tables=["vehicles"]).collect()}
    assert v == {1: None, 2: None, 3: "enum:vehicle_type", 4: "length:license_plate", 5: None,
                 6: "not_null:license_plate"}


def test_unique_keys_fold_case_accents_and_trailing_spaces(spark):
    t = bundle(spark, vehicles=[_vehicle(1, license_plate="51A-123"), _vehicle(2, license_plate="51a-123 "),
                                _vehicle(3, license_plate=None), _vehicle(4, license_plate=None)])
    rows = [(r.table_name, r.row_id, r.key_name, r.kept_row_id) for r in quality.check_unique(t, ["vehicles"]).collect()]
    assert rows == [("vehicles", 2, "license_plate", 1)]


def test_foreign_keys_allow_null_issue_delivery(spark):
    t = bundle(spark, parcel_orders=[_order(1)], order_issues=[
        {"issue_id": 1, "order_id": 1, "delivery_id": None},
        {"issue_id": 2, "order_id": 9, "delivery_id": 5},
    ])
    rows = {(r.child_table, r.row_id, r.fk_column, r.missing_id) for r in quality.check_foreign_keys(t).collect()}
    assert ("order_issues", 2, "order_id", 9) in rows and ("order_issues", 2, "delivery_id", 5) in rows
    assert not any(r[1] == 1 and r[0] == "order_issues" for r in rows)


def _assign_reqs(spark, pairs, date="2025-06-28"):
    return table(spark, "action_requests", [
        {"request_id": i + 1, "kind": "assign", "requested_at": ts(AS_OF), "requested_by": "d", "order_id": o,
         "vehicle_id": v, "driver_name": "D", "scheduled_date": day(date)} for i, (o, v) in enumerate(pairs)
    ])


def _sequential_assign(orders, vehicles, reqs):
    """Brute-force one-at-a-time model of competition: a request needs a pending order and an
    available vehicle, and takes both."""
    pending, free, out = set(orders), set(vehicles), {}
    for rid, o, v in reqs:
        if o not in pending:
            out[rid] = "order_not_pending"
        elif v not in free:
            out[rid] = "vehicle_not_available"
        else:
            out[rid] = "ok"
            pending.discard(o)
            free.discard(v)
    return out


def _fail_reqs(spark, items):
    return table(spark, "action_requests", [
        {"request_id": i + 1, "kind": "fail", "requested_at": ts(AS_OF), "requested_by": "d", "delivery_id": d,
         "failure_reason": r} for i, (d, r) in enumerate(items)
    ])


def _resolve_reqs(spark, items):
    return table(spark, "action_requests", [
        {"request_id": i + 1, "kind": "resolve", "requested_at": ts(AS_OF), "requested_by": "d", "issue_id": iid,
         "resolution": res} for i, (iid, res) in enumerate(items)
    ])


def test_complete_twice(spark):
    t = bundle(spark, parcel_orders=[_order(1, status="assigned"), _order(2, status="assigned")],
               vehicles=[_vehicle(5, availability="in_use"), _vehicle(6, availability="in_use")],
               deliveries=[{"delivery_id": 10, "order_id": 1, "vehicle_id": 5, "scheduled_date": day("2025-06-27"),
                            "status": "in_progress"},
                           {"delivery_id": 11, "order_id": 2, "vehicle_id": 6, "scheduled_date": day("2025-06-27"),
                            "status": "completed"}])
    reqs = table(spark, "action_requests", [
        {"request_id": i + 1, "kind": "complete", "requested_at": ts(AS_OF), "requested_by": "d", "delivery_id": d}
        for i, d in enumerate([10, 10, 11, 12])
    ])
    out = mutations.complete_deliveries(t, reqs, AS_OF)
    assert {r.request_id: r.code for r in out.outcomes.collect()} == {
        1: "completed", 2: "already_completed", 3: "already_completed", 4: "not_found"}
    orders = {r.order_id: r.status for r in out.tables["parcel_orders"].collect()}
    assert orders == {1: "delivered", 2: "assigned"}
    times = {r.delivery_id: r.actual_delivery_time for r in out.tables["deliveries"].collect()}
    assert times[11] == dt.datetime(2025, 6, 27, 18, 0)


def test_upsert_preferences_moves_time_only_on_change(spark):
    saves = [
        {"preference_id": 1, "customer_id": 1, "preferred_time_slot": "morning", "contact_method": "sms",
         "updated_at": ts("2025-06-01 00:00:00")},
        {"preference_id": 2, "customer_id": 1, "preferred_time_slot": "evening", "contact_method": "sms",
         "updated_at": ts("2025-06-02 00:00:00")},
        {"preference_id": 3, "customer_id": 1, "preferred_time_slot": "evening", "contact_method": "sms",
         "updated_at": ts("2025-06-03 00:00:00")},
        {"preference_id": 4, "customer_id": 9, "preferred_time_slot": "evening", "contact_method": "sms",
         "updated_at": ts("2025-06-03 00:00:00")},
    ]
    t = bundle(spark, customers=[{"customer_id": 1, "customer_name": "C"}], customer_preferences=saves)
    rows = mutations.upsert_preferences(t).outcomes.collect()
    assert [(r.customer_id, r.preference_id, r.preferred_time_slot, r.updated_at) for r in rows] == [
        (1, 1, "evening", dt.datetime(2025, 6, 2))]


def test_global_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(7)
    ranked = global_rank(df, [F.col("k").desc(), F.col("id")], "rank", offset=100, dtype="long")
    got = [(r.k, r.id, r.rank) for r in ranked.orderBy("rank").collect()]
    want = sorted(rows, key=lambda x: (-x[0], x[1]))
    assert got == [(k, i, 101 + n) for n, (k, i) in enumerate(want)]


def test_bulk_load_numbers_new_rows_and_skips_bad_ones(spark):
    from lastmile.plans.ingest import bulk_load

    t = bundle(spark, vehicles=[_vehicle(1, license_plate="51A-1"), _vehicle(2, license_plate="51A-2")])
    new = table(spark, "vehicles", [
        {"vehicle_id": 0, "vehicle_type": "van", "license_plate": "51a-1 ", "availability": "available",
         "max_weight_kg": Decimal("1.00"), "can_carry_fragile": True},
        {"vehicle_id": 0, "vehicle_type": "truck", "license_plate": "51A-9", "availability": None,
         "max_weight_kg": Decimal("1.00"), "can_carry_fragile": True},
    ]).withColumn("vehicle_id", F.lit(None).cast("long"))
    out = bulk_load(t, "vehicles", new)
    rows = {r.row_id: r.violation for r in out.outcomes.collect()}
    assert rows == {3: None, 4: "duplicate:license_plate"}
    version = {r.vehicle_id: r.availability for r in out.tables["vehicles"].collect()}
    assert version == {1: "available", 2: "available", 3: "available"}


def test_ingest_rejects_children_of_rejected_parents(spark, tmp_path_factory):
    from lastmile.plans.ingest import ingest_domain_tables

    src = str(tmp_path_factory.mktemp("raw"))
    t = bundle(
        spark, order_categories=[dict(c, requires_signature=False, requires_insurance=False, surcharge_rate=Decimal("0"))
                                 for c in CATEGORIES],
        customers=[{"customer_id": 1, "customer_name": "C", "phone_number": "09",
                                                        "address": "a", "created_at": ts("2025-01-01 00:00:00")}],
        parcel_orders=[_order(1), _order(2, status="lost")],
        deliveries=[{"delivery_id": d, "order_id": o, "vehicle_id": 1, "driver_name": "D",
                     "scheduled_date": day("2025-06-27"), "status": "scheduled", "created_at": ts(AS_OF)}
                    for d, o in [(10, 1), (20, 2)]],
        vehicles=[_vehicle(1)],
        expenses=[{"expense_id": e, "delivery_id": d, "expense_type": "fuel", "amount": None,
                   "expense_date": day("2025-06-27"), "created_at": ts(AS_OF)} for e, d in [(1, 10), (2, 20)]],
    )
    for name in ["order_categories", "customers", "customer_preferences", "vehicles", "parcel_orders",
                 "deliveries", "delivery_attempts", "order_issues", "delivery_ratings", "expenses"]:
        t.table(name).write.parquet(f"{src}/{name}.parquet")
    out = str(tmp_path_factory.mktemp("loaded"))
    v = {(r.table_name, r.row_id): r.violation for r in ingest_domain_tables(spark, src, out + "/run").collect()}
    assert v[("parcel_orders", 2)] == "enum:status" and v[("parcel_orders", 1)] is None
    assert v[("deliveries", 20)] == "orphan:order_id" and v[("expenses", 2)] == "orphan:delivery_id"
    assert v[("expenses", 1)] is None
    amounts = spark.read.parquet(out + "/run/tables/expenses").collect()
    assert [(r.expense_id, r.amount) for r in amounts] == [(1, Decimal("0.00"))]


def test_report_extracts_round_trip(spark, small_dir, tmp_path_factory):
    from lastmile.sources import exports
    from lastmile.sources.tables import read_tables

    out = str(tmp_path_factory.mktemp("extracts")) + "/x"
    counts = {r.extract: r.rows_written for r in exports.export_reports(spark, read_tables(spark, small_dir), out).collect()}
    assert set(counts) == set(exports.EXTRACT_NAMES)
    orders = spark.read.option("header", True).csv(f"{out}/orders")
    assert orders.count() == counts["orders"]
    dates = [r.order_date for r in orders.collect()]
    assert dates == sorted(dates, reverse=True)
