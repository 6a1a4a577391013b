"""Weekly values that are stored and extended, on made-up portfolios."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from builders import bar, holding, split, table

from kabuledger.jobs import weekly_values as W
from kabuledger.plans.session import scratch_folder

FIRST, LAST = "2026-01-02", "2026-03-06"


class Market:
    """Four codes, one without a price at first and one with a doubtful split."""

    def __init__(self, spark) -> None:
        rng = np.random.default_rng(7)
        days = [date(2025, 12, 29) + timedelta(days=int(d)) for d in range(75)]
        self.bars = {(c, d): int(rng.integers(50, 150)) for c in "ABDX" for d in days if rng.random() < 0.3 and (c != "D" or d > date(2026, 1, 10))}
        self.bars["A", days[0]] = self.bars["B", days[1]] = 100
        self.splits = table(spark, "splits", [split("A", "2026-02-03 09:00:00", 2.0), split("X", "2026-02-03 00:00:00", 1e-9)])
        self.prices = table(spark, "prices", [bar(c, d.isoformat(), v) for (c, d), v in self.bars.items()] + [bar("A", "2026-02-20", 0), bar("B", "2026-02-20", None)])
        self.holdings = table(spark, "holdings", [holding(1, "A", 3, 1), holding(1, "B", 2, 1), holding(1, "D", 9, 1), holding(2, "X", 1, 1), holding(3, "B", None, 1), holding(3, "A", 1, 1), holding(4, "B", 0, 1)])

    def value(self, code: str, week: date) -> float:
        when, close = max((d, v) for (c, d), v in self.bars.items() if c == code and d <= week)
        return close * (2 if code == "A" and when >= date(2026, 2, 3) else 1)


@pytest.mark.parametrize("stops", [[LAST], ["2026-01-02", "2026-01-30", "2026-01-30", LAST]])
def test_continued_runs_end_like_a_full_run(spark, stops):
    market, store = Market(spark), scratch_folder(spark, "test-weeks")
    market.bars = {k: v for k, v in market.bars.items() if k[1] not in (date(2026, 2, 20),) or k[0] not in "AB"}
    market.prices = table(spark, "prices", [bar(c, d.isoformat(), v) for (c, d), v in market.bars.items()] + [bar("A", "2026-02-20", 0), bar("B", "2026-02-20", None)])
    positions = W.countable_positions(market)
    added = [W.extend_weekly_values(spark, store, market, positions, stop, FIRST) for stop in stops]
    weeks = [date(2026, 1, 2) + timedelta(days=7 * k) for k in range(10)]
    assert sum(added, []) == [w.isoformat() for w in weeks]
    got = {r.portfolio_id: tuple(r)[1:] for r in W.drawdown_report(spark, store, positions).collect()}
    for pid, held, left_out in ((1, {"A": 3, "B": 2}, 1), (3, {"A": 1}, 1)):
        values = [sum(q * market.value(c, w) for c, q in held.items()) for w in weeks]
        falls = [100 * (v / max(values[:i + 1]) - 1) for i, v in enumerate(values)]
        low = falls.index(min(falls))
        peak = weeks[values.index(max(values[:low + 1]))]
        assert got[pid] == (pytest.approx(falls[low]), peak, weeks[low], pytest.approx(falls[-1]), left_out)
    assert got[2] == (None, None, None, None, 1) and got[4] == (None, None, None, None, 0)


def test_a_new_week_reads_its_own_bars_only(spark):
    from kabuledger.operators.drawdown import share_values

    market = Market(spark)
    before = spark.createDataFrame([("A", 7.0), ("Q", 5.0)], "code string, share_value double")
    old = market.prices.where("ts < '2026-02-21'")
    assert {r.code: r["values"] for r in share_values(old, market.splits, ["2026-02-27"], before).collect()} == {"A": [7.0], "Q": [5.0]}


def test_weeks_written_twice_count_once_and_are_not_shuffled(spark):
    """A shuffle of all weeks of all portfolios would be many times as large as the positions."""
    from kabuledger.operators.drawdown import drawdowns, weekly_values

    held = spark.createDataFrame([(1, "A", 2), (1, "B", 1), (2, "A", 1)], "portfolio_id long, code string, quantity int")
    values = spark.createDataFrame([("A", [4.0, 2.0]), ("B", [1.0, 7.0])], "code string, values array<double>")
    totals = weekly_values(held, values, ["2026-01-02", "2026-01-09"])
    after_sums = totals._jdf.queryExecution().executedPlan().toString().rpartition("HashAggregate")[0]
    assert "HashAggregate" in after_sums and "Exchange" not in after_sums
    assert {r.portfolio_id: r.totals for r in totals.collect()} == {1: [9.0, 11.0], 2: [4.0, 2.0]}
    weeks = [date(2026, 1, 2) + timedelta(days=7 * k) for k in range(4)]
    stored = spark.createDataFrame([(1, weeks[0], [8.0, 10.0]), (1, weeks[2], [6.0]), (1, weeks[2], [6.0, 5.0]), (1, weeks[2], [6.0, 5.0])], totals.schema)
    assert [tuple(r) for r in drawdowns(stored).collect()] == [(1, -50.0, weeks[1], weeks[3], -50.0)]
