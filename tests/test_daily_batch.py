"""A day's batch merged into four tables, against a plain loop over its rows (all rows made up)."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from conftest import bundle, table, ts

from lastmile.plans.daily_batch import BATCH_TABLES, merge_batch, merge_daily_batch
from lastmile.schema import PRIMARY_KEYS
from lastmile.sources.versions import TableVersions

PLATES = ["51A-1", "51a-1 ", "51Á-1", "60B-2", "60b-2", "70C", "", "  "]


def rows_of(rng):
    """Stored and new rows by table, with ids mixed between both."""
    made = {
        "vehicles": lambda i: {"license_plate": rng.choice(PLATES), "vehicle_type": "van", "availability": "available"},
        "expenses": lambda i: {"delivery_id": rng.choice([1, 2, 3, 99]), "amount": rng.choice([None, Decimal("-1.00"), Decimal("5.00")])},
        "customer_preferences": lambda i: {"customer_id": rng.choice([1, 2, 3, 4, 99]), "special_notes": f"n{i}", "updated_at": ts("2025-06-01")},
        "delivery_ratings": lambda i: {"delivery_id": rng.choice([1, 2, 3, 4, 99]), "comment": f"c{i}", "order_condition": rng.choice([None, 0, 1, 4, 5]),
                                       "driver_service": rng.choice([3, 5]), "delivery_time": rng.choice([2, 5]), "rated_at": ts(f"2025-06-{i:02d}")},
    }
    ids = {name: rng.sample(range(1, 29), 24) for name in BATCH_TABLES}
    rows = {name: [{PRIMARY_KEYS[name]: i, **made[name](i)} for i in some] for name, some in ids.items()}
    return {n: r[:10] for n, r in rows.items()}, {n: r[10:] for n, r in rows.items()}


def one_by_one(stored, new):
    """Results and final tables after taking the new rows singly, lowest id first."""
    plain = lambda p: "".join(c for c in p.rstrip().lower().replace("á", "a"))
    results = {(n, r[PRIMARY_KEYS[n]]): ("stored", r[PRIMARY_KEYS[n]]) for n in stored for r in stored[n]}
    tables = {n: {r[PRIMARY_KEYS[n]]: dict(r) for r in stored[n]} for n in stored}
    for name, rows in new.items():
        pk, now = PRIMARY_KEYS[name], tables[name]
        for r in sorted(rows, key=lambda r: r[pk]):
            result, target = "inserted", r[pk]
            if name == "vehicles":
                if not r["license_plate"].strip() or plain(r["license_plate"]) in {plain(v["license_plate"]) for v in now.values()}:
                    result = "rejected"
            elif r.get("delivery_id", r.get("customer_id")) == 99 or (r.get("amount") or 0) < 0 or r.get("order_condition") == 0:
                result = "rejected"
            elif name != "expenses":
                key = "customer_id" if name == "customer_preferences" else "delivery_id"
                same = [i for i, v in now.items() if v[key] == r[key]]
                if same:
                    result, target = "updated", min(same)
            if result == "rejected":
                target = None
            elif result == "updated":
                now[target] = {**r, pk: target, **({"rated_at": now[target]["rated_at"]} if name == "delivery_ratings" else {})}
            else:
                now[target] = dict(r)
            results[name, r[pk]] = (result, target)
    return results, tables


@pytest.mark.parametrize("seed", range(4))
def test_a_batch_equals_its_rows_one_by_one(spark, seed):
    stored, new = rows_of(random.Random(seed))
    parents = {"customers": [{"customer_id": i} for i in range(1, 5)], "deliveries": [{"delivery_id": i} for i in range(1, 5)]}
    done = merge_batch(bundle(spark, **stored, **parents), bundle(spark, **new))
    results, tables = one_by_one(stored, new)
    found = done.outcomes.collect()
    assert len(found) == len(results) and {(r.table_name, r.row_id): (r.result, r.target_id) for r in found} == results
    for name, rows in tables.items():
        found = {r[PRIMARY_KEYS[name]]: r for r in done.tables[name].collect()}
        assert found.keys() == rows.keys() and len(found) == done.tables[name].count()
        assert all(found[i][c] == v for i, row in rows.items() for c, v in row.items())
    for r in done.tables["delivery_ratings"].collect():
        total = sum(5 if s is None else s for s in (r.order_condition, r.driver_service, r.delivery_time))
        assert r.average_score == (None if r.order_condition == 0 else Decimal(round(total / 3 + 1e-9, 2)).quantize(Decimal("0.01")))


def test_versions_show_together_or_not_at_all(spark, tmp_path):
    stored, new = rows_of(random.Random(9))
    t = bundle(spark, **stored, deliveries=[{"delivery_id": 1}], customers=[{"customer_id": 1}])
    versions = TableVersions(spark, str(tmp_path / "versions"))
    assert versions.current(t).vehicles.count() == 10
    results = merge_daily_batch(t, bundle(spark, **new), versions)
    merged = versions.current(t)
    assert merged.expenses.count() == results.filter("table_name = 'expenses' AND result != 'rejected'").count() > 10
    # The second table of this step cannot be written, so the first must not show either.
    broken = table(spark, "expenses", []).selectExpr("*", "raise_error('stopped') AS x").unionByName(
        table(spark, "expenses", stored["expenses"]).selectExpr("*", "raise_error('stopped') AS x"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish({"vehicles": t.vehicles.limit(1), "expenses": broken})
    assert versions.current(t).vehicles.count() == merged.vehicles.count()
    assert versions.publish({"vehicles": t.vehicles.limit(1)}) == 3 and versions.current(t).vehicles.count() == 1
    assert versions.current(t).expenses.count() == merged.expenses.count()
