"""Runnable jobs: one function per query, taking a session and the folder of the domain tables.

Each job opens the tables with their declared schemas, runs one operator with its default
parameters and returns the lazy result. Jobs that change data also write new table versions
under the session's shared folder (see :mod:`lastmile.sources.store`) and return their outcome
rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import audit, dispatch, metrics, notifications, promises, quality, reports, road, views
from lastmile.plans import ingest
from lastmile.sources import exports, sql
from lastmile.sources.store import new_run_dir
from lastmile.sources.tables import read_tables
from lastmile.streaming import at_risk_stream, audit_streams, command_stream


def _t(spark: SparkSession, path: str):
    return read_tables(spark, path)


# Views
def current_schedule(spark: SparkSession, path: str) -> DataFrame:
    return views.current_schedule(_t(spark, path))


def cost_per_order(spark: SparkSession, path: str) -> DataFrame:
    return views.cost_per_order(_t(spark, path))


def outstanding_orders(spark: SparkSession, path: str) -> DataFrame:
    return views.outstanding_orders(_t(spark, path))


def available_vehicles(spark: SparkSession, path: str) -> DataFrame:
    return views.available_vehicles(_t(spark, path))


def failed_attempts_summary(spark: SparkSession, path: str) -> DataFrame:
    return views.failed_attempts_summary(_t(spark, path))


def at_risk_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return views.at_risk_deliveries(_t(spark, path))


def customer_order_summary(spark: SparkSession, path: str) -> DataFrame:
    return views.customer_order_summary(_t(spark, path))


# Metrics
def avg_delivery_cost(spark: SparkSession, path: str) -> DataFrame:
    return metrics.avg_delivery_cost(_t(spark, path))


def deliveries_per_vehicle(spark: SparkSession, path: str) -> DataFrame:
    return metrics.deliveries_per_vehicle(_t(spark, path))


def customer_success_rate(spark: SparkSession, path: str) -> DataFrame:
    return metrics.customer_success_rate(_t(spark, path))


def customer_risk_level(spark: SparkSession, path: str) -> DataFrame:
    return metrics.customer_risk_level(_t(spark, path))


def delivery_cost_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return metrics.delivery_cost_breakdown(_t(spark, path))


# Reports and listings
def dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_kpis(_t(spark, path))


def recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return reports.recent_orders(_t(spark, path))


def pending_queue(spark: SparkSession, path: str) -> DataFrame:
    return reports.pending_queue(_t(spark, path))


def deliveries_on_date(spark: SparkSession, path: str) -> DataFrame:
    return reports.deliveries_on_date(_t(spark, path))


def latest_failed_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return reports.latest_failed_deliveries(_t(spark, path))


def attempt_log(spark: SparkSession, path: str) -> DataFrame:
    return reports.attempt_log(_t(spark, path))


def top_at_risk(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_at_risk(_t(spark, path))


def issue_queue(spark: SparkSession, path: str) -> DataFrame:
    return reports.issue_queue(_t(spark, path))


def customer_search(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_search(_t(spark, path))


def customer_risk_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_risk_counts(_t(spark, path))


def customer_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_profile(_t(spark, path))


def customer_order_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_order_history(_t(spark, path))


def customer_status_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_status_mix(_t(spark, path))


def customer_risk_matrix(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_risk_matrix(_t(spark, path))


def customer_risk_overview(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_risk_overview(_t(spark, path))


def customers_needing_attention(spark: SparkSession, path: str) -> DataFrame:
    return reports.customers_needing_attention(_t(spark, path))


def invoices(spark: SparkSession, path: str) -> DataFrame:
    return reports.invoices(_t(spark, path))


def order_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.order_list(_t(spark, path))


def delivery_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.delivery_list(_t(spark, path))


def delivery_timeline(spark: SparkSession, path: str) -> DataFrame:
    return reports.delivery_timeline(_t(spark, path))


def tracking_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.tracking_status(_t(spark, path))


def report_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_kpis(_t(spark, path))


def orders_by_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.orders_by_status(_t(spark, path))


def expenses_by_type(spark: SparkSession, path: str) -> DataFrame:
    return reports.expenses_by_type(_t(spark, path))


def vehicle_utilisation(spark: SparkSession, path: str) -> DataFrame:
    return reports.vehicle_utilisation(_t(spark, path))


def top_cost_orders(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_cost_orders(_t(spark, path))


def rating_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.rating_summary(_t(spark, path))


def expense_ledger(spark: SparkSession, path: str) -> DataFrame:
    return reports.expense_ledger(_t(spark, path))


def vehicle_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.vehicle_list(_t(spark, path))


def preference_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.preference_list(_t(spark, path))


def post_load_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return reports.post_load_row_counts(_t(spark, path))


# Data quality
def flag_high_value(spark: SparkSession, path: str) -> DataFrame:
    return quality.flag_high_value(_t(spark, path).parcel_orders)


def check_order_dates(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_order_dates(_t(spark, path).parcel_orders)


def check_delivery_dates(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return quality.check_delivery_dates(t.deliveries, t.parcel_orders)


def check_double_booking(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_double_booking(_t(spark, path).deliveries)


def score_ratings(spark: SparkSession, path: str) -> DataFrame:
    return quality.score_ratings(_t(spark, path).delivery_ratings)


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_columns(_t(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_unique(_t(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, path))


def classify_orders(spark: SparkSession, path: str) -> DataFrame:
    return quality.classify_orders(_t(spark, path))


def ingest_domain_tables(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_domain_tables(spark, path)


# Audit log
def _parsed_log(spark: SparkSession, path: str) -> DataFrame:
    return audit.parse_audit_log(_t(spark, path).table("audit_log"))


def parse_audit_log(spark: SparkSession, path: str) -> DataFrame:
    return _parsed_log(spark, path)


def search_audit_log(spark: SparkSession, path: str) -> DataFrame:
    return audit.search_audit_log(_parsed_log(spark, path))


def audit_level_counts(spark: SparkSession, path: str) -> DataFrame:
    return audit.audit_level_counts(_parsed_log(spark, path))


def login_lockouts(spark: SparkSession, path: str) -> DataFrame:
    raw = _t(spark, path).table("audit_log")
    return audit.login_lockouts(audit.login_attempts(audit.parse_audit_log(raw, keep_line=True)))


def users_login_audit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audit.users_login_audit(audit.parse_audit_log(t.table("audit_log"), keep_line=True), t.users)


# Streams over the audit log: the folder's audit_log Parquet file(s) are the arriving data.
def stream_audit_log_ingest(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "stream_audit_log_ingest")
    return audit_streams.stream_audit_log_ingest(spark, f"{path}/audit_log*.parquet", f"{run}/table", f"{run}/checkpoint")


def stream_login_lockouts(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "stream_login_lockouts")
    return audit_streams.stream_login_lockouts(spark, f"{path}/audit_log*.parquet", f"{run}/table", f"{run}/checkpoint")


# Extracts, outbox and ad-hoc SQL
def export_reports(spark: SparkSession, path: str) -> DataFrame:
    return exports.export_reports(spark, _t(spark, path), new_run_dir(spark, "export_reports"))


def export_invoices(spark: SparkSession, path: str) -> DataFrame:
    return exports.export_invoices(_t(spark, path), new_run_dir(spark, "export_invoices"))


def notifications_outbox(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "notifications_outbox")
    notifications.notifications_outbox(_t(spark, path)).write.parquet(run)
    return spark.read.parquet(run)


def run_sql(spark: SparkSession, path: str) -> DataFrame:
    return sql.run_sql(_t(spark, path), sql.FLEET_LOAD_SQL, {"availability": "available"})


def stream_commands(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "stream_commands")
    return command_stream.stream_commands(
        spark, path, f"{path}/action_requests*.parquet", f"{run}/versions", f"{run}/checkpoint"
    )


def stream_at_risk(spark: SparkSession, path: str) -> DataFrame:
    run = new_run_dir(spark, "stream_at_risk")
    return at_risk_stream.stream_at_risk(
        spark, path, f"{path}/delivery_attempts*.parquet", f"{run}/versions", f"{run}/checkpoint"
    )


# Promises to senders and recipients
def delivery_rescheduled_history(spark: SparkSession, path: str) -> DataFrame:
    return promises.delivery_rescheduled_history(_t(spark, path))


def sla_report(spark: SparkSession, path: str) -> DataFrame:
    return promises.sla_report(_t(spark, path))


def preference_breaches(spark: SparkSession, path: str) -> DataFrame:
    return promises.preference_breaches(_t(spark, path))


# On the road
def plan_dispatch(spark: SparkSession, path: str) -> DataFrame:
    return dispatch.plan_dispatch(_t(spark, path))


def run_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Sheets written by day, so that one day can be read alone."""
    run = new_run_dir(spark, "run_sheets")
    sheets = road.run_sheets(_t(spark, path))
    # Days become whole files, and a day too large for one task is split.
    sheets.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(run)
    return spark.read.schema(sheets.schema).parquet(run).select(*sheets.columns)


def state_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return road.state_conflicts(_t(spark, path))
