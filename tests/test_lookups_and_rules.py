"""Closes for many target times, grade bands and extraction rules from tables, and values that need care. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from builders import bar, holding, split, table, tokyo

from kabuledger.functions.timecols import local_time
from kabuledger.jobs import exports
from kabuledger.operators import fundamentals as FU
from kabuledger.operators import prices as P
from kabuledger.operators import screening as SC
from kabuledger.operators import valuation as V
from kabuledger.plans.joins import measured
from kabuledger.sources.tsv import SPLIT_REPORT_SCHEMA, tsv_export, tsv_scan


@pytest.mark.parametrize("window", [1, 5])
def test_closes_near_equal_a_plain_search(spark, window):
    rng = np.random.default_rng(window)
    start = datetime(2025, 12, 20)
    bars = {(c, start + timedelta(days=int(d))): int(rng.integers(1, 99)) for c in "AB" for d in rng.choice(60, 25, replace=False)}
    targets = [(c, start + timedelta(hours=int(h))) for c in "ABC" for h in rng.integers(-200, 1700, 60)]
    prices = table(spark, "prices", [bar(c, d.date().isoformat(), v) for (c, d), v in bars.items()])
    got = P.closes_near(spark.createDataFrame(targets + targets[:5], "code string, target_ts timestamp_ntz"), prices, window).collect()
    assert len(got) == len(set(targets))
    for r in got:
        near = [(abs(d - r.target_ts), d, v) for (c, d), v in bars.items() if c == r.code and abs(d - r.target_ts) <= timedelta(days=window)]
        assert (r.price_ts, r.close and int(r.close)) == (min(near)[1:] if near else (None, None))


def test_closes_are_restated_to_their_own_target(spark):
    prices = table(spark, "prices", [bar("A", "2026-01-05", 100), bar("A", "2026-01-09", 60)])
    targets = spark.createDataFrame([("A", datetime(2026, 1, 6)), ("A", datetime(2026, 1, 8)), ("A", datetime(2026, 1, 7))], "code string, target_ts timestamp_ntz")
    events = spark.createDataFrame([("A", datetime(2026, 1, 7), 2.0)], "code string, ex_local timestamp_ntz, ratio double")
    got = {r.target_ts.day: r.adj_close for r in P.restate_closes(P.closes_near(targets, prices), events).collect()}
    assert got == {6: 100.0, 7: 50.0, 8: 60.0}


def test_prices_stored_by_month_are_read_by_month(spark, tmp_path):
    rows = table(spark, "prices", [bar("A", "2026-04-30", 1), bar("A", "2026-05-01", 2), bar("A", "2026-05-31", 3), bar("A", "2026-06-01", 4)])
    exports.write_prices_by_month(rows, str(tmp_path / "prices"))
    stored = spark.read.parquet(str(tmp_path / "prices"))
    found = P.price_history(stored, "2026-05-01", "2026-06-01", columns=["close"])
    assert sorted(int(r.close) for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2026-05" in plan


def test_default_bands_give_the_fixed_grades(spark, small_root):
    from kabuledger.sources.tables import Tables

    fundamentals = Tables(spark, small_root).fundamentals
    bands = FU.default_bands(spark)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(FU.metric_grades(fundamentals, bands)) == rows(FU.metric_grades(fundamentals))
    assert FU.band_faults(bands).count() == 0


def test_gaps_and_overlaps_between_bands(spark):
    bands = spark.createDataFrame([
        ("s", "per", None, 10.0, "S"), ("s", "per", 12.0, 20.0, "A"), ("s", "per", 15.0, 18.0, "B"), ("s", "per", 30.0, 25.0, "C"),
        (None, "roe", 1.0, None, "S")], FU.BANDS_SCHEMA)
    assert {tuple(r) for r in FU.band_faults(bands).collect()} == {
        ("s", "per", "gap", 10.0, 12.0), ("s", "per", "overlap", 15.0, 18.0), ("s", "per", "gap", 20.0, None), ("s", "per", "empty", 30.0, 25.0),
        (None, "roe", "gap", None, 1.0)}
    values = spark.createDataFrame([("s", "per", v) for v in (-1.0, 9.0, 11.0, 16.0, 19.0)] + [(None, "roe", 5.0), ("t", "roe", 5.0)], "sector string, metric string, value double")
    assert {(r.sector, r.value): r.grade for r in FU.grade_by_bands(values, bands).collect()} == {
        ("s", -1.0): None, ("s", 9.0): "S", ("s", 11.0): None, ("s", 16.0): "B", ("s", 19.0): "A", (None, 5.0): "S", ("t", 5.0): None}


def test_peers_share_a_sector(spark):
    rng = np.random.default_rng(1)
    rows = [(f"{i}", [None, "x", "y"][i % 3], m, float(rng.integers(-2, 12))) for i in range(90) for m in ("per", "roe")]
    values = spark.createDataFrame(rows, "code string, sector string, metric string, value double")
    bands = FU.peer_bands(values)
    assert FU.band_faults(bands).count() == 0
    got = {r.code: r for r in FU.sector_grades(values, bands).collect()}
    for code, sector, metric, value in rows:
        peers = [v for _, s, m, v in rows if (s, m) == (sector, metric) and (m == "roe" or v > 0)]
        better = sum(v > value if metric == "roe" else v < value for v in peers)
        assert got[code][f"{metric}_grade"] == (None if metric == "per" and value <= 0 else "SABCD"[min(4, 5 * better // len(peers))])


def page(n, when, rows, status=200, section=' id="yutai"', code="A"):
    cells = "".join(f"<tr><th>{h}</th><td>{c}</td></tr>" for h, c in rows)
    return {"page_id": n, "code": code, "fetched_at": tokyo(f"2026-{when} 00:00:00"), "status": status, "html": f"<html><section{section}><table>{cells}</table></section></html>"}


def test_a_new_field_needs_only_a_rule(spark):
    pages = table(spark, "benefit_pages", [page(1, "05-01", [("優待内容", "お米<br>2kg"), (" 権利確定月 ", " 3月&amp;9月 "), ("必要株数", "１００株以上"), ("優待内容", "x")])])
    rules = spark.createDataFrame([*SC.BENEFIT_RULES, ("months", "権利確定月", "text"), ("has_note", "備考", "present")], "field string, heading string, reader string")
    found = SC.extract_benefits(pages, rules).first()
    assert found.asDict() == {"code": "A", "page_id": 1, "has_benefit": True, "benefit_text": "お米 2kg", "min_shares": 100, "months": "3月&9月", "has_note": False}
    with pytest.raises(ValueError, match="unknown readers"):
        SC.extract_benefits(pages, [("a", "b", "c")])


def test_benefit_changes(spark):
    rice = lambda shares: [("優待内容", "米"), ("必要株数", shares)]
    pages = [page(1, "05-01", []), page(2, "05-02", rice("100株")), page(3, "05-03", rice("１００株以上")), page(4, "05-04", rice("200株")), page(5, "05-04", rice("100株")),
             page(6, "05-05", [], 503), page(7, "05-06", [], section=""), page(8, "05-07", [("優待内容", "茶"), ("必要株数", "100株")]), page(9, "05-08", []), page(10, "05-01", [], code="B")]
    held = table(spark, "holdings", [holding(1, "A", 1, 1), holding(1, "A", 2, 1), holding(2, "A", 1, 1)])
    got = {r.page_id: (r.change, r.prev_min_shares, r.n_portfolios) for r in SC.benefit_changes(table(spark, "benefit_pages", pages), held).collect()}
    assert got == {1: ("first", None, 2), 2: ("introduced", None, 2), 3: ("same", 100, 2), 4: ("raised", 100, 2), 5: ("lowered", 200, 2), 8: ("changed", 100, 2),
                   9: ("abolished", 100, 2), 10: ("first", None, 0)}


def test_a_code_without_a_securities_row_is_valued(spark):
    got = V.hold_valuation(table(spark, "holdings", [holding(1, "N", 3, 1)]), table(spark, "splits", [split("N", "2020-01-01 00:00:00", 2.0)]),
                           table(spark, "prices", [bar("N", "2026-06-19", 10)])).first()
    assert (got.status, got.value) == ("valued", 60.0)


def test_valuation_text_keeps_all_digits_of_the_factor(spark):
    rows = [(1, "A", Decimal(3_000_000), Decimal(1), 1 / 3, Decimal(10_000), "valued"), (2, "A", Decimal(4 * 10**15), None, 0.5, Decimal(1), "valued"),
            (3, "A", Decimal(7), None, 1e-9, Decimal(1), "valued")]
    df = spark.createDataFrame(rows, "portfolio_id long, code string, quantity decimal(28,6), base_value decimal(28,4), factor double, close decimal(18,4), status string")
    got = {r.portfolio_id: (r.quantity_text, r.value_text) for r in V.valuation_text(df).collect()}
    assert got == {1: ("1000000", "10000000000.0"), 2: ("2000000000000000", "2000000000000000.0"), 3: ("0", "0.0")}


def test_a_name_like_the_missing_marker_survives(spark, tmp_path):
    rows = [("1", "N/A", "なし", "N/A"), ("2", "x", "なし", "1.0")]
    tsv_export(spark.createDataFrame(rows, SPLIT_REPORT_SCHEMA), str(tmp_path / "r"), order_by=["code"])
    assert [tuple(r) for r in tsv_scan(spark, str(tmp_path / "r"), SPLIT_REPORT_SCHEMA, missing="").orderBy("code").collect()] == rows


def test_report_files_with_long_quoted_fields(spark, tmp_path):
    long = '"' + 'a""\n' * 5_000 + '"'
    (tmp_path / "run=1" / "list_id=7").mkdir(parents=True)
    (tmp_path / "run=1" / "list_id=7" / "part.txt").write_text(f"code\tname\n1\t{long}\n2\tx\n")
    assert exports.read_report_files(spark, str(tmp_path)).first().n_rows == 2


def test_a_time_without_zone_stays_as_it_is(spark):
    df = spark.createDataFrame([(datetime(2026, 6, 19),)], "t timestamp_ntz")
    assert df.select(local_time("t")).first()[0] == datetime(2026, 6, 19)


def test_texts_count_with_their_bytes(spark):
    assert measured(spark.createDataFrame([("a", "é" * 1000), ("b", None)], "code string, note string"))[1] > 2000


def test_dates_are_those_of_the_market(spark):
    assert table(spark, "prices", [bar("A", "2026-05-01", 2)]).select(local_time("ts").cast("date")).first()[0] == date(2026, 5, 1)
