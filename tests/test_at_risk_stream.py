"""The at-risk list as a stream: arrival order, restarts, and moves of the clock alone."""

from __future__ import annotations

import tempfile

from conftest import bundle, table, ts

from lastmile.operators import views
from lastmile.sources.tables import read_tables
from lastmile.streaming.at_risk_stream import AtRiskList, at_risk_stretches, attempts_on, open_orders, stream_at_risk


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_the_list_moves_with_attempts_and_with_time_alone(spark):
    """Made-up orders: one near its deadline, one fragile and high-value, one never at risk, one delivered."""
    order = {"status": "assigned", "order_date": ts("2025-06-01 08:00:00"), "is_fragile": False, "is_high_value": False}
    t = bundle(spark, parcel_orders=[
        order | {"order_id": 1, "deadline_date": ts("2025-06-10 12:00:00")},
        order | {"order_id": 2, "is_fragile": True, "is_high_value": True, "deadline_date": ts("2025-06-10 12:00:00")},
        order | {"order_id": 3},
        order | {"order_id": 4, "status": " Delivered", "deadline_date": ts("2025-06-10 12:00:00")},
    ], deliveries=[{"delivery_id": 10, "order_id": 1}, {"delivery_id": 11, "order_id": 1}, {"delivery_id": 12, "order_id": 4}])

    def attempts(*rows):
        return table(spark, "delivery_attempts", [{"attempt_id": i, "delivery_id": d, "attempt_time": ts(at)} for i, d, at in rows])

    cared_for = (2, ts("2025-06-01 08:00:00"), None, "high")
    kept = AtRiskList(t, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    later = attempts((2, 11, "2025-06-12 09:00:00"), (2, 11, "2025-06-12 09:00:00"), (5, 12, "2025-06-02 09:00:00"))
    kept.update(later, "2025-06-10 05:00:00")
    assert as_set(kept.stored("at_risk_stretches")) == {cared_for}
    kept.update(as_of="2025-06-10 05:00:01")
    assert as_set(kept.stored("at_risk_stretches")) == {cared_for, (1, ts("2025-06-10 05:00:00"), None, "high")}
    kept.update(as_of="2025-06-10 13:00:00")
    near = (1, ts("2025-06-10 05:00:00"), ts("2025-06-10 13:00:00"), "high")
    assert as_set(kept.stored("at_risk_stretches")) == {cared_for, near}
    # The earlier attempt arrives last, and twice; the second one by time decides.
    for _ in range(2):
        kept.update(attempts((1, 10, "2025-06-09 09:00:00")), "2025-06-13 00:00:00")
    assert as_set(kept.stored("at_risk_stretches")) == {cared_for, near, (1, ts("2025-06-12 09:00:00"), None, "critical")}
    assert as_set(kept.stored("at_risk_list")) == {(2, ts("2025-06-01 08:00:00"), "high"), (1, ts("2025-06-12 09:00:00"), "critical")}


def test_files_in_any_order_with_a_restart(spark, small_dir):
    t = read_tables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = t.table("delivery_attempts")

    def run(as_of):
        return stream_at_risk(spark, small_dir, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint", as_of, max_files_per_trigger=2)

    stored.filter("attempt_id % 3 = 0").repartition(3).write.mode("append").parquet(f"{folder}/in")
    run("2025-06-29 12:00:00")
    stored.filter("attempt_id % 3 <> 0").coalesce(1).write.mode("append").parquet(f"{folder}/in")
    streamed = as_set(run("2025-06-30 18:00:00"))
    orders = open_orders(t)
    assert streamed == as_set(at_risk_stretches(orders, attempts_on(t, orders, t.delivery_attempts)))
    happened = t.replace(delivery_attempts=stored.filter("attempt_time <= TIMESTAMP_NTZ '2025-06-30 18:00:00'"),
                         parcel_orders=t.parcel_orders.filter("order_date <= TIMESTAMP_NTZ '2025-06-30 18:00:00'"))
    listed = as_set(views.at_risk_deliveries(happened).select("order_id", "risk_level"))
    assert {(order, level) for order, _, left, level in streamed if left is None} == listed
