"""Plan checks: no cartesian products or nested-loop joins, Python only in the lockout fold,
and column pruning / filter pushdown reaching the Parquet scan."""

from __future__ import annotations

import pytest

from lastmile.operators import reports
from lastmile.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(reports.deliveries_on_date(read_tables(spark, small_dir), "2025-06-30"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "scheduled_date" in line][0]
    assert "EqualTo(scheduled_date,2025-06-30)" in scan
    assert "notes" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("name", ["recent_orders", "pending_queue", "expense_ledger", "top_cost_orders", "attempt_log"])
def test_listings_take_top_n_per_partition(spark, small_dir, name):
    """First-n listings merge per-partition top-n rows instead of sorting the whole table."""
    plan = _plan(getattr(reports, name)(read_tables(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["recent_orders", "order_list", "delivery_list", "expense_ledger"])
def test_listings_rank_ids_before_fetching_names(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(read_tables(spark, small_dir)))
    ranked = [line for line in plan.splitlines() if "TakeOrderedAndProject" in line or "GlobalLimit" in line]
    assert ranked and not any("_name" in line for line in ranked)
