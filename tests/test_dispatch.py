"""The dispatch plan against a plain loop over orders, days and vehicles."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import CATEGORIES, bundle, day, ts

from lastmile.operators.dispatch import plan_dispatch
from lastmile.sources.tables import read_tables

TODAY = day("2025-06-30")
TYPES = ["motorbike", "van", "truck", "refrigerated_truck"]


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def clean(text: str | None) -> str:
    return (text or "").strip().lower()


def planned_one_by_one(orders, vehicles, deliveries, categories) -> dict:
    allowed = {c["category_id"]: c["allowed_vehicle_types"] for c in categories}
    taken = {(d["vehicle_id"], d["scheduled_date"]) for d in deliveries if clean(d["status"]) in ("scheduled", "in_progress")}
    fleet = sorted((v for v in vehicles if clean(v["availability"]) == "available"),
                   key=lambda v: (TYPES.index(clean(v["vehicle_type"])) if clean(v["vehicle_type"]) in TYPES else 9, v["vehicle_id"]))
    plan = {}
    waiting = [o for o in orders if clean(o["status"]) == "pending"]
    for o in sorted(waiting, key=lambda o: (o.get("deadline_date") or dt.datetime.min, o["order_id"])):
        suitable = [
            v["vehicle_id"] for v in fleet
            if (v["can_carry_fragile"] or not o.get("is_fragile"))
            and (v.get("max_value_vnd") is None or (o.get("declared_value_vnd") or 0) <= v["max_value_vnd"])
            and clean(v["vehicle_type"]) in allowed.get(o["category_id"], [])]
        date = max(TODAY, o["order_date"].date())
        while suitable and all((v, date) in taken for v in suitable):
            date += dt.timedelta(days=1)
        vehicle = next((v for v in suitable if (v, date) not in taken), None)
        taken.add((vehicle, date))
        deadline = o.get("deadline_date")
        late = date > deadline.date() if vehicle and deadline else None
        plan[o["order_id"]] = (vehicle, date if vehicle else None, late)
    return plan


def as_dict(df) -> dict:
    found = df.collect()
    plan = {r.order_id: (r.vehicle_id, r.planned_date, r.late) for r in found}
    assert len(plan) == len(found)
    return plan


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_backlogs_in_small_slices(spark, seed):
    """Orders, limits and bookings are made up: mixed kinds within a type, orders dated ahead, repeated deadlines."""
    draw = random.Random(seed)
    vehicles = [{"vehicle_id": i, "vehicle_type": draw.choice([*TYPES, " Van", "cargo_bike"]), "can_carry_fragile": draw.random() < 0.6,
                 "availability": draw.choice(["available", "Available ", "in_use"]), "max_value_vnd": draw.choice([None, 100, 500])}
                for i in range(1, 10)]
    orders = [{"order_id": i, "category_id": draw.choice([1, 1, 1, 2, 3, 5, 99]), "status": draw.choice(["pending", " Pending", "delivered"]),
               "order_date": ts("2025-06-28 23:00:00") + dt.timedelta(days=draw.choice([0, 0, 1, 4, 5])),
               "declared_value_vnd": draw.choice([None, 50, 100, 300, 900]), "is_fragile": draw.choice([None, False, True]),
               "deadline_date": draw.choice([None, ts("2025-07-01 10:00:00"), ts("2025-07-03 10:00:00")])}
              for i in range(1, 60)]
    deliveries = [{"delivery_id": i, "order_id": 900 + i, "vehicle_id": draw.randint(1, 9), "status": draw.choice(["scheduled", "In_Progress", "failed"]),
                   "scheduled_date": TODAY + dt.timedelta(days=draw.randint(-1, 4))} for i in range(12)]
    t = bundle(spark, vehicles=vehicles, parcel_orders=orders, deliveries=deliveries, order_categories=CATEGORIES)
    assert as_dict(plan_dispatch(t, slice_rows=15)) == planned_one_by_one(orders, vehicles, deliveries, CATEGORIES)


def test_stored_backlog(spark, small_dir):
    t = read_tables(spark, small_dir)
    expected = planned_one_by_one(rows(t.parcel_orders), rows(t.vehicles), rows(t.deliveries), rows(t.order_categories))
    assert as_dict(plan_dispatch(t)) == expected


def test_no_vehicles_and_no_orders(spark):
    order = {"order_id": 1, "category_id": 1, "status": "pending", "order_date": ts("2025-06-28 23:00:00")}
    assert as_dict(plan_dispatch(bundle(spark, parcel_orders=[order], order_categories=CATEGORIES))) == {1: (None, None, None)}
    assert as_dict(plan_dispatch(bundle(spark, order_categories=CATEGORIES))) == {}
