"""Plan checks: no Python evaluation, no cartesian or nested-loop joins, date bounds in the scan."""

from __future__ import annotations

import re

import pytest

from kabuledger.jobs import catalog, market, portfolio
from kabuledger.plans import joins

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


#: Rates of return have no closed form and are found in Python, once per portfolio.
IN_PYTHON = {"money_weighted_return"}


@pytest.mark.parametrize("name", sorted(catalog.JOBS.keys() - IN_PYTHON))
def test_plan_stays_in_the_jvm_without_cross_joins(spark, name):
    from table_sets import data_dir

    plan = _plan(catalog.JOBS[name](spark, str(data_dir() / "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_price_lookup_pushes_date_bounds_into_the_scan(spark, small_root):
    plan = _plan(market.nearest_close(spark, small_root))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_valuation_reads_only_needed_columns(spark, small_root):
    from kabuledger.operators.prices import nearest_bars
    from kabuledger.sources.tables import Tables

    # The marks are stored once; what they read shows in the plan of their lookup.
    plan = _plan(nearest_bars(Tables(spark, small_root).prices)) + _plan(portfolio.portfolio_totals(spark, small_root))
    assert "ReadSchema: struct<code:string,ts:timestamp,close:decimal(18,4),received_at:timestamp>" in plan
    assert "volume" not in plan


@pytest.mark.parametrize("name", ["weekly_trend", "weekly_report", "dividend_income_by_month"])
def test_positions_are_dealt_out_by_portfolio_once(spark, small_root, monkeypatch, name):
    """Sums over portfolios are large rows, or many, so they are made where the positions are."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    shuffles = [line for line in _plan(catalog.JOBS[name](spark, small_root)).splitlines() if re.search(r"\bExchange ", line)]
    assert any("REPARTITION_BY_NUM" in line for line in shuffles)
    assert not [line for line in shuffles if "portfolio_id" in line and "REPARTITION_BY_NUM" not in line]


@pytest.mark.parametrize("most, tasks", [(2_000_000, 200), (10, 501)])
def test_rows_are_dealt_out_without_sorting_while_tasks_can_hold_them(spark, monkeypatch, most, tasks):
    """Spark holds a whole input split in memory if it deals the rows to more than 200 tasks."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "MOST_PER_TASK", most)
    dealt = joins.dealt_by(spark.range(5000), "id")
    assert dealt.rdd.getNumPartitions() == tasks and dealt.count() == 5000


def test_weekly_report_reads_the_same_holdings_on_all_sides(spark, small_root):
    """Scans that differ by a filter are shuffled one by one; only that of rows without a portfolio stands alone."""
    scans = [line for line in _plan(catalog.JOBS["weekly_report"](spark, small_root)).splitlines() if "FileScan" in line and "holdings.parquet" in line]
    filters = [re.search(r"DataFilters: \[(.*?)\]", line)[1] for line in scans]
    assert len({re.sub(r"#\d+L?", "", f) for f in filters if "isnull" not in f}) == 1
