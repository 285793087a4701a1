"""Each query with an SQL statement of its result is compared with DuckDB over the same tables.

The SQL files sit beside the operators; DuckDB sees every table as a view under its own name.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

import lastmile.operators
from lastmile.operators import  mutations, quality, reports, road, views
from lastmile.plans import ingest
from lastmile.schema import SCHEMAS
from lastmile.sources import exports, sql
from lastmile.sources.tables import read_tables
from lastmile.streaming import at_risk_stream

SQL_DIR = Path(lastmile.operators.__file__).parent


def at_risk_stretches(t):
    orders = at_risk_stream.open_orders(t)
    return at_risk_stream.at_risk_stretches(orders, at_risk_stream.attempts_on(t, orders, t.delivery_attempts))


QUERIES = {
    "at_risk_deliveries": lambda t: views.at_risk_deliveries(t),
    "cost_per_order": lambda t: views.cost_per_order(t),
    "outstanding_orders": lambda t: views.outstanding_orders(t),
    "available_vehicles": lambda t: views.available_vehicles(t),
    "failed_attempts_summary": lambda t: views.failed_attempts_summary(t),
    "customer_order_summary": lambda t: views.customer_order_summary(t),
    "check_order_dates": lambda t: quality.check_order_dates(t.parcel_orders),
    "check_delivery_dates": lambda t: quality.check_delivery_dates(t.deliveries, t.parcel_orders),
    "check_double_booking": lambda t: quality.check_double_booking(t.deliveries),
    "orders_by_status": lambda t: reports.orders_by_status(t),
    "vehicle_utilisation": lambda t: reports.vehicle_utilisation(t),
    "expenses_by_type": lambda t: reports.expenses_by_type(t),
    "customer_order_history": lambda t: reports.customer_order_history(t),
    "customer_risk_matrix": lambda t: reports.customer_risk_matrix(t),
    "dashboard_kpis": lambda t: reports.dashboard_kpis(t),
    "current_schedule": lambda t: views.current_schedule(t),
    "recent_orders": lambda t: reports.recent_orders(t),
    "pending_queue": lambda t: reports.pending_queue(t),
    "top_cost_orders": lambda t: reports.top_cost_orders(t),
    "latest_failed_deliveries": lambda t: reports.latest_failed_deliveries(t),
    "tracking_status": lambda t: reports.tracking_status(t),
    "flag_high_value": lambda t: quality.flag_high_value(t.parcel_orders),
    "score_ratings": lambda t: quality.score_ratings(t.delivery_ratings),
    "classify_orders": lambda t: quality.classify_orders(t),
    "report_kpis": lambda t: reports.report_kpis(t),
    "vehicle_list": lambda t: reports.vehicle_list(t),
    "order_list": lambda t: reports.order_list(t),
    "deliveries_on_date": lambda t: reports.deliveries_on_date(t),
    "preference_list": lambda t: reports.preference_list(t),
    "customer_status_mix": lambda t: reports.customer_status_mix(t),
    "check_foreign_keys": lambda t: quality.check_foreign_keys(t),
    "invoices": lambda t: reports.invoices(t),
    "expense_ledger": lambda t: reports.expense_ledger(t),
    "delivery_list": lambda t: reports.delivery_list(t),
    "attempt_log": lambda t: reports.attempt_log(t),
    "issue_queue": lambda t: reports.issue_queue(t),
    "rating_summary": lambda t: reports.rating_summary(t),
    "customer_profile": lambda t: reports.customer_profile(t),
    "customers_needing_attention": lambda t: reports.customers_needing_attention(t),
    "customer_risk_overview": lambda t: reports.customer_risk_overview(t),
    "customer_risk_counts": lambda t: reports.customer_risk_counts(t),
    "post_load_row_counts": lambda t: reports.post_load_row_counts(t),
    "delivery_timeline": lambda t: reports.delivery_timeline(t),
    "complete_deliveries": lambda t: mutations.complete_deliveries(t).outcomes,
    "add_expenses": lambda t: mutations.add_expenses(t).outcomes,
    "delete_orders": lambda t: mutations.delete_orders(t).outcomes,
    "delete_preferences": lambda t: mutations.delete_preferences(t).outcomes,
    "delete_deliveries": lambda t: mutations.delete_deliveries(t).outcomes,
    "save_customers": lambda t: mutations.save_customers(t).outcomes,
    "upsert_ratings": lambda t: mutations.upsert_ratings(t).outcomes,
    "create_orders": lambda t: mutations.create_orders(t).outcomes,
    "customer_search": lambda t: reports.customer_search(t),
    "add_vehicles": lambda t: mutations.add_vehicles(t).outcomes,
    "run_sheets": lambda t: road.run_sheets(t),
    "stream_at_risk": at_risk_stretches,
    "state_conflicts": lambda t: road.state_conflicts(t),
    "export_invoices": lambda t: exports.invoice_sheets(t),
    "run_sql": lambda t: sql.run_sql(t, sql.FLEET_LOAD_SQL, {"availability": "available"}),
    "delete_customers": lambda t: mutations.delete_customers(t).outcomes,
    "top_at_risk": lambda t: reports.top_at_risk(t),
    "upsert_preferences": lambda t: mutations.upsert_preferences(t).outcomes,
    "check_unique": lambda t: quality.check_unique(t),
    "check_columns": lambda t: quality.check_columns(t),
    "ingest_domain_tables": lambda t: ingest.ingest_domain_tables(t.spark, t.path),
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else f"{v:.6f}".rstrip("0")
    if isinstance(v, float):
        return f"{v:.6f}".rstrip("0")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("keyword", ["nguyen", "van", "09", "tran thi"])
def test_customer_search_keyword_matches_sql(spark, folder, duck, keyword):
    ours = {r.customer_id for r in reports.customer_search(read_tables(spark, folder), keyword).collect()}
    want = {r[0] for r in duck.execute(
        "SELECT customer_id FROM customers WHERE strip_accents(lower(customer_name)) LIKE '%' || ? || '%' "
        "OR strip_accents(lower(phone_number)) LIKE '%' || ? || '%'", [keyword, keyword]).fetchall()}
    assert ours == want
