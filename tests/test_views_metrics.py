"""Hand-computed edge cases for the views, metrics and reports (rows are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from conftest import CATEGORIES, bundle, day, ts

from lastmile.operators import reports, views

AS_OF = "2025-06-30 18:00:00"


def _order(oid, **kw):
    row = {"order_id": oid, "customer_id": 1, "category_id": 1, "order_date": ts("2025-06-29 10:00:00"),
           "status": "pending", "declared_value_vnd": 100_000, "is_fragile": False, "is_high_value": False,
           "recipient_name": f"R{oid}", "recipient_phone": "0900000000", "delivery_address": "addr"}
    row.update(kw)
    return row


def test_at_risk_hours_window_truncates_toward_zero(spark):
    orders = [
        _order(1, deadline_date=ts("2025-06-30 17:00:00")),   # 60 min overdue: -1 h
        _order(2, deadline_date=ts("2025-06-30 17:15:00")),   # 45 min overdue: 0 h
        _order(3, deadline_date=ts("2025-07-01 00:59:00")),   # 6 h 59 min: 6 h
        _order(4, deadline_date=ts("2025-07-01 01:00:00")),   # 7 h
        _order(5, status=" DELIVERED ", deadline_date=ts("2025-06-30 19:00:00")),  # closed
    ]
    t = bundle(spark, customers=[{"customer_id": 1, "customer_name": "C"}], parcel_orders=orders)
    rows = {r.order_id: r for r in views.at_risk_deliveries(t, AS_OF).collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2].risk_level == "high" and rows[2].hours_until_deadline == 0
    assert rows[3].hours_until_deadline == 6


def test_at_risk_counts_attempts_over_all_deliveries(spark):
    orders = [_order(1, deadline_date=None), _order(2, is_fragile=True, is_high_value=True, deadline_date=None)]
    deliveries = [
        {"delivery_id": 10, "order_id": 1, "vehicle_id": 1, "scheduled_date": day("2025-06-30"), "status": "failed"},
        {"delivery_id": 11, "order_id": 1, "vehicle_id": 1, "scheduled_date": day("2025-06-30"), "status": "scheduled"},
    ]
    attempts = [
        {"attempt_id": 1, "delivery_id": 10, "attempt_number": 1, "attempt_time": ts("2025-06-30 09:00:00"),
         "failure_reason": "no_answer"},
        {"attempt_id": 1, "delivery_id": 10, "attempt_number": 1, "attempt_time": ts("2025-06-30 09:00:00"),
         "failure_reason": "no_answer"},  # exact copy, counted once
        {"attempt_id": 2, "delivery_id": 11, "attempt_number": 1, "attempt_time": ts("2025-06-30 12:00:00"),
         "failure_reason": "not_home"},
    ]
    t = bundle(spark, parcel_orders=orders, deliveries=deliveries, delivery_attempts=attempts)
    rows = views.at_risk_deliveries(t, AS_OF).collect()
    assert [(r.order_id, r.risk_level, r.failed_attempts, r.hours_until_deadline) for r in rows] == [
        (2, "high", 0, None), (1, "critical", 2, None)
    ]


def test_pending_queue_puts_undated_first(spark):
    orders = [_order(1, deadline_date=ts("2025-07-01 10:00:00")), _order(2, deadline_date=None),
              _order(3, status="assigned", deadline_date=None)]
    t = bundle(spark, customers=[{"customer_id": 1, "customer_name": "C"}], parcel_orders=orders)
    assert [r.order_id for r in reports.pending_queue(t, AS_OF).collect()] == [2, 1]
    assert [r.order_id for r in views.outstanding_orders(t, AS_OF).collect()] == [2, 3, 1]


def test_available_vehicles_in_declared_type_order(spark):
    vehicles = [{"vehicle_id": i, "vehicle_type": vt, "license_plate": f"P{i}", "availability": "available"}
                for i, vt in enumerate(["refrigerated_truck", "truck", "van", "motorbike", "hovercraft"], 1)]
    t = bundle(spark, vehicles=vehicles)
    assert [r.vehicle_type for r in views.available_vehicles(t).collect()] == [
        "motorbike", "van", "truck", "refrigerated_truck", "hovercraft"
    ]


def test_failed_summary_groups_by_reason(spark):
    t = bundle(
        spark, parcel_orders=[_order(1)],
        deliveries=[{"delivery_id": 10, "order_id": 1, "vehicle_id": 1, "scheduled_date": day("2025-06-30"),
                     "status": "failed"}],
        delivery_attempts=[
            {"attempt_id": n, "delivery_id": 10, "attempt_number": n, "attempt_time": ts(f"2025-06-30 0{n}:00:00"),
             "failure_reason": r} for n, r in [(1, "no_answer"), (2, "no_answer"), (3, "not_home")]
        ],
    )
    rows = {r.last_failure_reason: r.total_attempts for r in views.failed_attempts_summary(t).collect()}
    assert rows == {"no_answer": 2, "not_home": 1}


def test_customer_search_ignores_case_and_accents(spark):
    customers = [{"customer_id": 1, "customer_name": "Nguyễn Văn An", "phone_number": "0901"},
                 {"customer_id": 2, "customer_name": "Đặng Thu", "phone_number": "0902"},
                 {"customer_id": 3, "customer_name": None, "phone_number": None},
                 {"customer_id": 4, "customer_name": "50%_off", "phone_number": "0903"}]
    t = bundle(spark, customers=customers)
    assert [r.customer_id for r in reports.customer_search(t, "nguyen").collect()] == [1]
    assert [r.customer_id for r in reports.customer_search(t, "dang").collect()] == [2]
    assert [r.customer_id for r in reports.customer_search(t, "%_").collect()] == [4]
    counts = reports.customer_risk_counts(t, "0").first()
    assert counts.total == 3


def test_order_history_reproduces_join_fan_out(spark):
    t = bundle(
        spark, order_categories=CATEGORIES, parcel_orders=[_order(1), _order(2)],
        deliveries=[{"delivery_id": 10, "order_id": 1, "vehicle_id": 1, "scheduled_date": day("2025-06-30")}],
        delivery_attempts=[{"attempt_id": n, "delivery_id": 10, "attempt_number": n,
                            "attempt_time": ts("2025-06-30 09:00:00"), "failure_reason": "no_answer"} for n in (1, 2, 3)],
        order_issues=[{"issue_id": n, "order_id": 1, "issue_type": "other", "reported_by": "customer",
                       "severity": "low", "resolution": "pending", "reported_at": ts("2025-06-30 09:00:00")}
                      for n in (1, 2)],
    )
    rows = {(r.order_id, r.delivery_id): (r.attempt_count, r.issue_count)
            for r in reports.customer_order_history(t).collect()}
    assert rows == {(1, 10): (6, 6), (2, None): (0, 0)}


def test_invoice_bills_surcharge_and_expenses_not_goods(spark):
    cats = [dict(CATEGORIES[2], surcharge_rate=Decimal("15.00"))]
    t = bundle(
        spark, order_categories=cats, customers=[{"customer_id": 1, "customer_name": "C"}],
        parcel_orders=[_order(7, category_id=3, declared_value_vnd=2_000_000, delivery_address="x" * 80)],
        deliveries=[{"delivery_id": 70, "order_id": 7, "vehicle_id": 1, "scheduled_date": day("2025-06-30")}],
        expenses=[{"expense_id": 1, "delivery_id": 70, "expense_type": "fuel", "amount": Decimal("45000.00")}],
    )
    inv = reports.invoices(t, AS_OF).first()
    assert inv.invoice_number == "INV-00007" and inv.total == Decimal("345000.0000")
    assert inv.total_text == "345,000 VND" and len(inv.address_short) == 55


def test_rating_summary_uses_exact_means(spark):
    ratings = [{"rating_id": 1, "delivery_id": 1, "order_condition": 4, "driver_service": 5, "delivery_time": 5,
                "rated_at": ts("2025-06-30 09:00:00")},
               {"rating_id": 2, "delivery_id": 2, "order_condition": 6, "driver_service": 5, "delivery_time": 5,
                "rated_at": ts("2025-06-30 09:00:00")},
               {"rating_id": 3, "delivery_id": 3, "order_condition": None, "driver_service": 5, "delivery_time": 5,
                "rated_at": ts("2025-06-30 09:00:00")}]
    row = reports.rating_summary(bundle(spark, delivery_ratings=ratings)).first()
    assert row.rating_count == 1 and row.avg_average_score == Decimal("4.67")
