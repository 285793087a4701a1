"""Adding to stored tables keeps every stored row; reports over promises; outbox texts; SQL functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import CATEGORIES, bundle, day, table, ts
from lastmile.operators import mutations, notifications, promises
from lastmile.plans.ingest import bulk_load, ingest_domain_tables
from lastmile.schema import DOMAIN_TABLES
from lastmile.sources import exports, sql
from lastmile.sources.tables import read_tables


def ids(df, column):
    return sorted(r[0] for r in df.select(column).collect())


def test_added_vehicles_join_the_fleet(spark):
    t = bundle(spark, vehicles=[{"vehicle_id": 1, "license_plate": "29A-1"}, {"vehicle_id": 2, "license_plate": "29A-2"}])
    adds = table(spark, "vehicles", [{"vehicle_id": 3, "license_plate": "29a-1 "}, {"vehicle_id": 4, "license_plate": "29A-4"}])
    done = mutations.add_vehicles(t, adds)
    assert dict(done.outcomes.collect()) == {3: "duplicate_plate", 4: "added"}
    assert ids(done.tables["vehicles"], "vehicle_id") == [1, 2, 4]


def test_saves_go_on_top_of_stored_rows(spark):
    t = bundle(
        spark, customers=[{"customer_id": 1}, {"customer_id": 2}], deliveries=[{"delivery_id": 5}, {"delivery_id": 6}],
        customer_preferences=[{"preference_id": 1, "customer_id": 1, "contact_method": "sms", "updated_at": ts("2025-05-01")},
                              {"preference_id": 2, "customer_id": 2, "contact_method": "any", "updated_at": ts("2025-05-01")}],
        delivery_ratings=[{"rating_id": 1, "delivery_id": 5, "order_condition": 1, "driver_service": 1, "delivery_time": 1},
                          {"rating_id": 2, "delivery_id": 6, "order_condition": 9}],
        expenses=[{"expense_id": 1, "delivery_id": 5, "amount": Decimal(3)}])
    prefs = table(spark, "customer_preferences", [{"preference_id": 9, "customer_id": 1, "contact_method": "call", "updated_at": ts("2025-04-01")}])
    rows = {r.preference_id: r.contact_method for r in mutations.upsert_preferences(t, prefs).tables["customer_preferences"].collect()}
    assert rows == {1: "call", 2: "any"}
    ratings = table(spark, "delivery_ratings", [{"rating_id": 7, "delivery_id": 5, "order_condition": 4}])
    rows = {r.rating_id: r.order_condition for r in mutations.upsert_ratings(t, ratings).tables["delivery_ratings"].collect()}
    assert rows == {1: 4, 2: 9}
    lines = table(spark, "expenses", [{"expense_id": 2, "delivery_id": 5, "amount": Decimal(4)}])
    assert ids(mutations.add_expenses(t, lines).tables["expenses"], "expense_id") == [1, 2]


def test_bulk_load_keeps_a_stored_row_once(spark):
    stored = {"vehicle_type": "van", "availability": "available", "max_weight_kg": Decimal(9), "can_carry_fragile": True}
    t = bundle(spark, vehicles=[{"vehicle_id": 1, "license_plate": "A", **stored}])
    rows = table(spark, "vehicles", [{"vehicle_id": 1, "license_plate": "B", **stored}, {"vehicle_id": 2, "license_plate": "C", **stored}])
    assert ids(bulk_load(t, "vehicles", rows).tables["vehicles"], "vehicle_id") == [1, 2]


def test_new_customers_get_ids_after_the_stored_ones(spark):
    t = bundle(spark, customers=[{"customer_id": 7, "customer_name": "An"}], parcel_orders=[
        {"order_id": 1, "recipient_name": "Chi", "recipient_phone": "09", "delivery_address": "Hue"},
        {"order_id": 2, "recipient_name": "　", "recipient_phone": "09", "delivery_address": "Hue"},
        {"order_id": 3, "recipient_name": "Ba", "recipient_phone": "09", "delivery_address": "Hue"},
        {"order_id": 4, "recipient_name": "Chi", "recipient_phone": "09", "delivery_address": "Hue"}])
    done = mutations.register_customers(t)
    assert {tuple(r) for r in done.outcomes.collect()} == {(1, "created", 8), (2, "missing_field", None), (3, "created", 9)}
    assert ids(done.tables["customers"], "customer_id") == [7, 8, 9]


def test_promises(spark):
    t = bundle(
        spark, order_categories=CATEGORIES,
        parcel_orders=[{"order_id": 1, "customer_id": 1, "category_id": 1, "order_date": ts("2025-06-01"), "status": "delivered", "deadline_date": ts("2025-06-03")},
                       {"order_id": 2, "customer_id": 1, "category_id": 1, "order_date": ts("2025-06-02"), "status": "Pending "}],
        deliveries=[{"delivery_id": 1, "order_id": 1, "status": "completed", "actual_delivery_time": ts("2025-06-02 10:00:00")}],
        customer_preferences=[{"preference_id": 1, "customer_id": 1, "preferred_time_slot": "morning", "blackout_start": "22:00:00", "blackout_end": "06:00:00", "updated_at": ts("2025-01-01")}],
        delivery_attempts=[{"attempt_id": 1, "delivery_id": 1, "attempt_time": ts("2025-06-01 08:00:00")},
                           {"attempt_id": 2, "delivery_id": 1, "attempt_time": ts("2025-06-01 23:00:00")}],
        delivery_rescheduled=[{"reschedule_id": 1, "original_delivery_id": 1, "old_scheduled_date": day("2025-06-02"), "new_scheduled_date": day("2025-06-04"), "created_at": ts("2025-06-02")},
                              {"reschedule_id": 2, "original_delivery_id": 8, "created_at": ts("2025-06-02")}])
    assert [tuple(r) for r in promises.sla_report(t).collect()] == [(1, day("2025-06-01"), "standard", 1, 0, 1, 0, Decimal("100.0"))]
    assert [tuple(r) for r in promises.preference_breaches(t).collect()] == [(2, 1, 1, True, True, False)]
    moved = {r.reschedule_id: r for r in promises.delivery_rescheduled_history(t).collect()}
    assert (moved[1].days_moved, moved[1].past_deadline, moved[1].is_latest) == (2, True, True)
    assert (moved[2].order_id, moved[2].seq, moved[2].past_deadline) == (None, 1, None)


@pytest.mark.parametrize("event", ["assigned", "rescheduled", "delivered", "escalated", "held"])
def test_every_event_has_a_message(spark, event):
    fields = {k: F.lit("x") for k in ("driver", "date", "slot", "reason", "new_time", "time")}
    rows = spark.sql("SELECT 5L AS o, s AS n FROM VALUES ('Lan'), (NULL) AS v(s)")
    title, body = notifications.message(event, F.col("o"), F.col("n"), **fields)
    for named, r in zip(("Lan", "ban"), rows.select(title.alias("t"), body.alias("b")).collect()):
        assert "5" in r.t and r.b.startswith(f"Chao {named}!")


def test_metric_functions_take_constants_parameters_and_columns(spark, small_dir):
    t = read_tables(spark, small_dir)
    for call in ("deliveries_per_vehicle", "customer_success_rate", "customer_risk_level"):
        one = sql.run_sql(t, f"SELECT {call}(1) AS a, {call}(:id) AS b, {call}(-1) AS c", {"id": 1}).first()
        column = "vehicle_id FROM vehicles WHERE vehicle_id" if "vehicle" in call else "customer_id FROM customers WHERE customer_id"
        by_row = sql.run_sql(t, f"SELECT {call}({column.split()[0]}) AS a FROM {column.split('FROM ')[1]} = 1").first()
        assert one.a == one.b == by_row.a and one.c in (0, "critical")


def test_invoice_files_keep_text_as_stored(spark, data_root, tmp_path):
    t = read_tables(spark, f"{data_root}/odd")
    written = exports.export_invoices(t, str(tmp_path / "invoices"))
    assert written.exceptAll(exports.invoice_sheets(t).select(*written.columns)).count() == 0


def test_categories_come_from_csv_with_their_lists(spark, tmp_path):
    (tmp_path / "order_categories").mkdir()
    (tmp_path / "order_categories" / "a.csv").write_text('category_id,category_name,description,max_delivery_hours,requires_signature,requires_insurance,surcharge_rate,allowed_vehicle_types\n1,standard,,48,true,false,0.00,"van,truck"\n')
    assert read_tables(spark, str(tmp_path), "csv").order_categories.first().allowed_vehicle_types == ["van", "truck"]


def test_extracts_shuffle_whole_rows_once(spark, tmp_path):
    line = {"delivery_id": 1, "expense_type": "other", "amount": Decimal(3)}
    table(spark, "expenses", [{"expense_id": n, "expense_date": day(f"2025-06-0{n}"), **line} for n in (1, 3, 2, 3)]).write.parquet(
        str(tmp_path / "expenses"))
    stored = spark.read.parquet(str(tmp_path / "expenses"))
    rows = exports.distinct_in_order(stored, [F.col("expense_date").desc_nulls_last(), F.col("expense_id")])
    assert [r.expense_id for r in rows.collect()] == [3, 2, 1]
    assert rows._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_ingest_stores_whole_rows_once(spark, tmp_path):
    base = {"phone_number": "09", "address": "Hue", "created_at": ts("2025-06-01")}
    rows = {"customers": [{"customer_id": 1, "customer_name": "An", **base}, {"customer_id": 1, "customer_name": "An", **base},
                          {"customer_id": 2, "customer_name": "Ba", "email": "x", **base}, {"customer_id": 2, "customer_name": "Ba", "ward": "x", **base},
                          {"customer_id": 3, **base}]}
    for name in DOMAIN_TABLES:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = tmp_path / "out"
    found = ingest_domain_tables(spark, str(tmp_path), str(out))
    assert sorted((r.row_id, r.violation or "") for r in found.collect()) == [
        (1, ""), (2, ""), (2, "duplicate:customer_id"), (3, "not_null:customer_name")]
    assert ids(spark.read.parquet(str(out / "tables" / "customers")), "customer_id") == [1, 2]
    assert ids(spark.read.parquet(str(out / "quarantine" / "customers")), "customer_id") == [2, 3]
    assert "address" not in spark.read.parquet(str(out / "checked" / "customers")).columns
