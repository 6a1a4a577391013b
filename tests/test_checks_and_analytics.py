"""Input checks, price checks and portfolio analytics on a few rows, with hand-written expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from builders import bar, holding, security, split, table

from kabuledger.operators import analytics as A
from kabuledger.operators import prices as PR
from kabuledger.operators import quality as Q
from kabuledger.operators import reports as R
from kabuledger.operators import splits as S

JUNE = lambda day: date(2026, 6, day)


def rows(df) -> set[tuple]:
    """All rows; a repeated one fails the test."""
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_missing_and_stale_bars(spark):
    bars = table(spark, "prices", [bar("1", d, 10) for d in ("2026-06-01", "2026-06-02", "2026-06-04")]
                 + [bar("2", "2026-06-01", 10), bar("2", "2026-06-04", None), bar("3", "2026-06-12", 10), bar("4", "2026-06-20", 10)])
    assert rows(PR.missing_bars(bars)) == {("2", JUNE(2))}  # the 3rd is no trading day, and "3" began later
    listed = [security(c) for c in "1235"] + [security("4") | {"delisted_on": None}, security("6") | {"delisted_on": JUNE(10)}]
    more = bars.unionByName(table(spark, "prices", [bar("6", "2026-06-09", 1)]))
    got = {r[0]: r[1:] for r in rows(PR.stale_prices(table(spark, "securities", listed), more, "2026-06-14"))}
    assert got == {"1": (JUNE(4), 10, "stale"), "2": (JUNE(4), 10, "stale"), "3": (JUNE(12), 2, "fresh"), "4": (None, None, "no_bars"),
                   "5": (None, None, "no_bars"), "6": (JUNE(9), 5, "delisted")}


def test_suspect_bars_and_unrecorded_splits(spark):
    odd = [bar("1", "2026-06-01", 10) | {"low": Decimal(11)}, bar("1", "2026-06-02", None, volume=None), bar("1", "2026-06-03", 0),
           bar("1", "2026-06-04", 5), bar("1", "2026-06-05", 15), bar("1", "2026-06-08", 7)]
    bars = table(spark, "prices", odd)
    assert rows(PR.price_quality_flags(bars)) == {
        ("1", JUNE(1), "bad_range"), ("1", JUNE(1), "close_outside"), ("1", JUNE(2), "null_close"), ("1", JUNE(2), "null_volume"), ("1", JUNE(3), "zero_close")}
    events = table(spark, "splits", [split("1", "2026-06-06 00:00:00", 2.0)])
    found = {(r.prev_date, r.bar_date): r.implied_ratio for r in PR.unrecorded_split_check(bars, events).collect()}
    assert found == {(JUNE(1), JUNE(4)): 2.0, (JUNE(4), JUNE(5)): pytest.approx(1 / 3)}


def test_closes_on_one_share_basis(spark):
    bars = table(spark, "prices", [bar("1", "2026-06-01", 120), bar("1", "2026-06-02", 60), bar("1", "2026-06-03", 20), bar("1", "2026-06-04", None)])
    events = table(spark, "splits", [split("1", "2026-06-02 00:00:00", 2.0), split("1", "2026-06-03 00:00:00", 3.0), split("1", "2026-06-03 00:00:00", 1e-7),
                                     split("1", "2026-06-09 00:00:00", 5.0)])
    got = {r.bar_ts.day: r.adj_close for r in PR.adjusted_close(bars, events, "2026-06-05 00:00:00").collect()}
    assert got == {1: 20.0, 2: 20.0, 3: 20.0, 4: None}


def test_weekly_trend(spark):
    held = table(spark, "holdings", [holding(1, "1", 10, 900), holding(1, "2", None, 50), holding(2, "2", 1, None)])
    bars = table(spark, "prices", [bar("1", "2026-05-29", 100), bar("1", "2026-06-04", 120), bar("1", "2026-06-10", 60), bar("2", "2026-06-24", 7)])
    events = table(spark, "splits", [split("1", "2026-06-08 00:00:00", 2.0)])
    got = {(r[0], r[1].day): r[2:] for r in rows(A.weekly_trend(held, events, bars, "2026-05-29", "2026-06-19"))}
    assert got == {
        (1, 29): (1000.0, 900.0, 100.0, None, 1000.0, 1), (1, 5): (1200.0, 900.0, 300.0, 200.0, 1100.0, 1),
        (1, 12): (1200.0, 900.0, 300.0, 0.0, pytest.approx(3400 / 3), 1), (1, 19): (None, None, None, None, pytest.approx(3400 / 3), 2),
        **{(2, d): (None, None, None, None, None, 1) for d in (29, 5, 12)}, (2, 19): (7.0, None, None, None, 7.0, 0)}


def test_sectors_income_and_grades(spark):
    valuation = spark.createDataFrame(
        [(1, "1", "valued", 10.0, 60.0, Decimal(50)), (1, "2", "valued", 5.0, 20.0, Decimal(10)), (1, "3", "valued", 1.0, 20.0, None), (1, "4", "no_price", None, None, Decimal(9))],
        "portfolio_id long, code string, status string, adj_quantity double, value double, base_value decimal(28,4)")
    listed = table(spark, "securities", [security("1"), security("2"), security("3", sector=None), security("4")])
    sectors = A.sector_allocation(valuation, listed)
    assert rows(sectors) == {(1, "銀行業", 80.0, 2, 0.8), (1, None, 20.0, 1, 0.2)}
    moves = table(spark, "sector_moves", [{"sector": "銀行業", "week": JUNE(19), "change_pct": c} for c in (2.0, 2.0, 4.0)])
    assert {r.sector: (r.change_pct, r.contribution) for r in A.sector_returns(sectors, moves, "2026-06-19").collect()} == {
        "銀行業": (3.0, pytest.approx(2.4)), None: (None, None)}
    most = A.sector_concentration(sectors).first()
    assert (most.n_sectors, most.hhi, most.top_sector, most.top_weight) == (2, pytest.approx(0.68), "銀行業", 0.8)
    now = datetime(2026, 6, 1)
    paid = table(spark, "fundamentals", [{"code": c, "fetched_at": now, "received_at": now, "dps": d} for c, d in (("1", Decimal(3)), ("2", None), ("3", Decimal(0)))])
    income = A.portfolio_dividend_income(valuation, paid).first()
    assert (income.income, income.n_with_dps, income.n_without_dps, income.yield_pct, income.yield_on_base_pct) == (30.0, 2, 1, 37.5, 60.0)
    grades = spark.createDataFrame([("1", 4.0), ("2", 2.0), ("3", None)], "code string, score double")
    graded = A.portfolio_grade_score(valuation, grades).first()
    assert (graded.score, graded.coverage) == (3.5, 0.8)


def test_transcribed_inputs_are_checked(spark):
    listed = table(spark, "securities", [security("1A", "One Inc", "一"), security("2A")])
    held = table(spark, "holdings", [holding(1, "1A", 1, 1, " 一　"), holding(1, "1A", 1, 1, " 一　"), holding(1, "2A", -1, 0), holding(1, "9", None, None), holding(2, "1A", 1, 1, "旧一")])
    assert {(r.portfolio_id, r.code): (r.copies, r.issues) for r in Q.holdings_validation(held, listed).collect()} == {
        (1, "1A"): (2, ["repeated"]), (1, "2A"): (1, ["nonpositive_quantity", "zero_base_value"]), (1, "9"): (1, ["null_base_value", "null_quantity", "unknown_code"])}
    assert Q.accepted_holdings(held, listed).count() == 1
    assert {(r.code, r.holding_name, r.n_rows) for r in Q.name_mismatch(held, listed).collect()} == {("1A", "旧一", 1), ("2A", "n", 1)}
    watched = table(spark, "watchlist", [{"list_id": 1, "ord": i, "code": c} for i, c in enumerate(["1A", " 1a", "2a ", "9", ""], 1)])
    assert {(r.ord, r.clean_code, r.issue) for r in Q.watchlist_cleanup(watched, listed).collect()} >= {(2, "1A", "repeated"), (3, "2A", "reformatted"), (4, "9", "unknown")}


def test_split_histories_conflicts_and_calendar(spark):
    events = table(spark, "splits", [split("1", "2020-02-03 00:00:00", 2.0), split("1", "2020-02-03 00:00:00", 2.0), split("1", "2020-02-03 09:00:00", 3.0), split("1", "2018-09-01 00:00:00", 0.2),
                                     split("2", "2020-02-10 00:00:00", None), split("2", "2020-02-10 00:00:00", 1e-7), split("3", "2014-12-30 00:00:00", 2.0)])
    listed = table(spark, "securities", [security(c) for c in "1345"])
    errors = table(spark, "fetch_errors", [{"code": "4", "stage": "splits", "message": "m", "logged_at": datetime(2026, 6, 1)}])
    got = {r.code: (r.history, r.split_status, r.n_events) for r in S.split_history(listed, events, errors).collect()}
    assert got["1"] == ("2018/09 1:0.2 2020/02 1:2 2020/02 1:3", "found", 3)
    assert {c: got[c][1:] for c in "345"} == {"3": ("none", 0), "4": ("failed", 0), "5": ("none", 0)}
    assert rows(S.split_conflicts(events)) == {("1", date(2020, 2, 3), (2.0, 3.0))}
    assert rows(S.split_calendar(events)) == {(date(2020, 2, 1), 2, 2, 0, 1), (date(2018, 9, 1), 1, 0, 1, 1), (date(2014, 12, 1), 1, 1, 0, 1)}


def test_report_of_each_watch_list(spark):
    listed = table(spark, "securities", [security(c, f"Company {c}") for c in "12"])
    watched = table(spark, "watchlist", [{"list_id": n, "ord": i, "code": c} for n, i, c in ((1, 10, "2"), (1, 20, "1"), (1, 30, "2"), (2, 1, "2"), (2, 2, "8"))])
    errors = table(spark, "fetch_errors", [{"code": "1", "stage": "prices", "message": m, "logged_at": datetime(2026, 6, 1)} for m in ("late", "late", "lost")])
    report = R.split_report(watched, listed, table(spark, "splits", [split("2", "2020-02-03 00:00:00", 2.0)]), table(spark, "prices", [bar("2", "2026-06-18", 12.25)]), errors)
    got = {(r.list_id, r.ord): (r.code, r.history, r.close, r.failed) for r in report.collect()}
    assert got.keys() == {(1, 10), (1, 20), (2, 1), (2, 2)} and got[1, 10] == got[2, 1] == ("2", "2020/02 1:2", "12.2", False)
    assert got[1, 20][2:] == ("N/A", True) and got[2, 2][2:] == ("N/A", False)
    assert rows(R.run_summary(report)) == {(1, 2, 1, 1, 1), (2, 2, 2, 0, 1)}
    assert rows(R.error_report(watched, errors)) == {(1, "1", "late", 2), (1, "1", "lost", 1)}
