"""Parameterised SQL over the domain tables, the seven views and the four metric functions.

:func:`register` makes the tables and views visible to ``spark.sql`` as temporary views and
defines the metrics as SQL functions; Catalyst inlines the functions and decorrelates their
lookups into joins, so a per-row call does not run a query per row.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from lastmile.operators import metrics, views
from lastmile.schema import DOMAIN_TABLES
from lastmile.sources.tables import Tables

VIEW_BUILDERS = {
    "current_schedule": lambda t, as_of: views.current_schedule(t),
    "cost_per_order": lambda t, as_of: views.cost_per_order(t),
    "outstanding_orders": lambda t, as_of: views.outstanding_orders(t, as_of),
    "available_vehicles": lambda t, as_of: views.available_vehicles(t),
    "failed_attempts_summary": lambda t, as_of: views.failed_attempts_summary(t),
    "at_risk_deliveries": lambda t, as_of: views.at_risk_deliveries(t, as_of),
    "customer_order_summary": lambda t, as_of: views.customer_order_summary(t),
}

METRIC_VIEWS = {
    "metric_avg_delivery_cost": metrics.avg_delivery_cost,
    "metric_deliveries_per_vehicle": metrics.deliveries_per_vehicle,
    "metric_customer_success_rate": metrics.customer_success_rate,
    "metric_customer_risk_level": metrics.customer_risk_level,
}

# SQL functions over the metric views (scalar lookups, decorrelated by the optimizer). They aggregate,
# so that an id may be a constant, a parameter or a column; an unknown id counts as having no orders.
METRIC_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION avg_delivery_cost() RETURNS DECIMAL(14,2) "
    "RETURN (SELECT avg_delivery_cost FROM metric_avg_delivery_cost)",
    "CREATE OR REPLACE TEMPORARY FUNCTION deliveries_per_vehicle(id BIGINT) RETURNS BIGINT "
    "RETURN (SELECT coalesce(max(delivery_count), 0) FROM metric_deliveries_per_vehicle m WHERE m.vehicle_id = id)",
    "CREATE OR REPLACE TEMPORARY FUNCTION customer_success_rate(id BIGINT) RETURNS DECIMAL(5,1) "
    "RETURN (SELECT coalesce(max(success_rate), 0) FROM metric_customer_success_rate m WHERE m.customer_id = id)",
    "CREATE OR REPLACE TEMPORARY FUNCTION customer_risk_level(id BIGINT) RETURNS STRING "
    "RETURN (SELECT coalesce(max(risk_level), 'critical') FROM metric_customer_risk_level m WHERE m.customer_id = id)",
]


def register(t: Tables, as_of: str | None = None) -> None:
    """Register tables, views and metric functions in the session."""
    for name in DOMAIN_TABLES + ["action_requests"]:
        t.rows(name).createOrReplaceTempView(name)
    for name, build in VIEW_BUILDERS.items():
        build(t, as_of).createOrReplaceTempView(name)
    for name, build in METRIC_VIEWS.items():
        build(t).createOrReplaceTempView(name)
    for stmt in METRIC_FUNCTIONS:
        t.spark.sql(stmt)


def run_sql(t: Tables, sql: str, args: dict[str, Any] | None = None, as_of: str | None = None) -> DataFrame:
    """Run ``sql`` with named parameter markers (``:name``) bound from ``args``."""
    register(t, as_of)
    return t.spark.sql(sql, args=args or {})


FLEET_LOAD_SQL = """
SELECT v.vehicle_id, v.license_plate, v.vehicle_type,
       deliveries_per_vehicle(v.vehicle_id) AS deliveries
FROM vehicles v
WHERE lower(trim(v.availability)) = :availability
ORDER BY deliveries DESC, v.vehicle_id
"""
"""Example report: number of deliveries of every vehicle with a given availability."""
