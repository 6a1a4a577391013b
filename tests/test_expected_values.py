"""Hand-written expected values for cases the landed tables do not hold."""

from __future__ import annotations

import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from builders import bar, holding, security, split, table
from pyspark.sql import functions as F

from kabuledger.functions.text import clean_code, g_format
from kabuledger.operators import analytics as A
from kabuledger.operators import prices as PR
from kabuledger.operators import reports as R
from kabuledger.operators import screening as SC
from kabuledger.operators import valuation as V
from kabuledger.sources.tsv import SPLIT_REPORT_SCHEMA, tsv_export, tsv_scan
from kabuledger.streaming import streams
from kabuledger.streaming.upsert import CurrentRows, append_new

SNAPSHOT = "code string, fetched_at timestamp, received_at timestamp, price decimal(18,4), dps decimal(18,4)"
DAY = datetime(2026, 6, 1, 9)


def test_replay_of_a_partly_written_batch_changes_nothing_else(spark, tmp_path):
    """Made-up failure: of the second batch some files were written before it is run again."""
    current, path = CurrentRows(["code"], ["price"]), str(tmp_path / "current")
    rows = lambda price: spark.createDataFrame([(str(i), price) for i in range(200)], "code string, price int")
    current.append(rows(1), path)
    current.append(rows(2).where("code < '5'"), path)
    found = {r.code: r.price for r in current.read(spark, path).collect()}
    assert found == {str(i): 2 if str(i) < "5" else 1 for i in range(200)}
    for _ in range(2):
        current.append(rows(2), path)
        current.append(rows(1), path)
        assert sorted(current.read(spark, path).collect()) == sorted(rows(2).collect())


def test_a_damaged_table_is_not_taken_for_a_new_one(spark, tmp_path):
    (tmp_path / "current/year=2026").mkdir(parents=True)
    (tmp_path / "current/year=2026/part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception):
        append_new(spark.createDataFrame([("1", 2026)], "code string, year int"), str(tmp_path / "current"), ["code"], "year")


@pytest.mark.parametrize("prices", [(100, 200), (200, 100)])
def test_refresh_keeps_the_larger_price_of_either_file(spark, tmp_path, prices):
    pages = spark.createDataFrame([], "page_id long, code string, fetched_at timestamp, status int, html string")
    for price in prices:
        table(spark, "fundamentals", [{"code": "1", "fetched_at": DAY, "received_at": DAY, "price": Decimal(price), "dps": Decimal(10)}]).write.mode("append").parquet(str(tmp_path / "in"))
        streams.incremental_refresh(spark, str(tmp_path / "in"), pages, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [r.yield_pct for r in streams.read_refreshed(spark, str(tmp_path / "out")).collect()] == [5.0]


def test_tsv_gives_names_back_as_written(spark, tmp_path):
    names = [" Padded ", "   ", "two\nlines", 'a "quoted"\tname', "　全角　", None, "plain"]
    rows = spark.createDataFrame([(str(i), n, "h", "1.0") for i, n in enumerate(names)], SPLIT_REPORT_SCHEMA)
    tsv_export(rows, str(tmp_path / "out"), order_by=["code"])
    assert [r.name for r in tsv_scan(spark, str(tmp_path / "out"), SPLIT_REPORT_SCHEMA).orderBy("code").collect()] == names
    tsv_export(spark.range(3000).selectExpr("id % 3 AS list_id", "id AS ord"), str(tmp_path / "lists"), order_by=["ord"], partition_by=["list_id"])
    assert all(len(list((tmp_path / f"lists/list_id={i}").glob("part-*"))) == 1 for i in range(3))


def test_text_rules(spark):
    ratios = {1.015625: "1.01562", 1.046875: "1.04688", 2.0: "2", 1.000005: "%g" % 1.000005, 0.2: "0.2", 123456.5: "123456"}
    got = spark.createDataFrame([(r,) for r in ratios], "r double").select("r", g_format("r").alias("t")).collect()
    assert {r.r: r.t for r in got if r.r < 9999} == {r: t for r, t in ratios.items() if r < 9999}
    codes = spark.createDataFrame([("1000a\t",), ("　1000A",), (" 1000A ",)], "c string")
    assert {r[0] for r in codes.select(clean_code("c")).collect()} == {"1000A"}
    cell = spark.createDataFrame([("&yen;500 &#9733;&#x2605; &amp;lt; A&amp;B &#99999999; &#0;",)], "c string")
    assert cell.select(SC.html_text(F.col("c"))).first()[0] == "¥500 ★★ &lt; A&B &#99999999; &#0;"
    assert spark.createDataFrame([('<a href="p2">１,００0株以上</a>',)], "c string").select(SC.share_count(F.col("c"))).first()[0] == 1000


def test_valuation_text_rounds_once_and_survives_large_factors(spark):
    rows = [("1", "1", "1000000", "12.3499999"), ("2", "1", "1", "0.15"), ("3", "1000000000000", "1", "3")]
    valued = spark.createDataFrame(
        [(1, c, Decimal(1), Decimal(b), float(f), Decimal(p), "valued") for c, f, b, p in [
            ("a", "1", "10000000.0000", "11234999.99"), ("b", "1", "2000.0000", "2003.0000"), ("c", "1000000000000", "1.0000", "3.0000")]],
        "portfolio_id long, code string, quantity decimal(28,6), base_value decimal(28,4), factor double, close decimal(18,4), status string")
    text = {r.code: r for r in V.valuation_text(valued).collect()}
    assert len(rows) == len(text) == 3
    assert text["a"].pct_text == "12.3" and text["b"].pct_text == "0.2" and text["b"].pnl_text == "3.0"
    assert text["c"].quantity_text == "1000000000000" and text["c"].value_text == "3000000000000.0"


def test_value_uses_the_close_it_shows(spark):
    marks = spark.createDataFrame([("1", 1.0, False, 100 / 3)], "code string, factor double, has_anomaly boolean, adj_close double")
    got = V.value_positions(V.positions(table(spark, "holdings", [holding(1, "1", 30000, 1)])), marks).first()
    assert got.close == Decimal("33.3333") and got.value == pytest.approx(999999.0)


def test_adjusted_close_and_split_check(spark):
    prices = table(spark, "prices", [bar("1", "2026-06-01", 100), bar("1", "2026-06-02", 50), bar("1", "2026-06-03", 52), bar("1", "2026-06-04", None)])
    events = table(spark, "splits", [split("1", "2026-06-02 00:00:00", 2.0), split("1", "2026-06-09 00:00:00", 2.0)])
    checked = PR.split_price_check(prices, events).collect()
    assert [(r.ex_date, r.before_close, r.after_close, r.consistent) for r in checked] == [(date(2026, 6, 2), Decimal(100), Decimal(50), True)]


def test_split_check_is_linear_in_the_bars_of_a_code(spark):
    def seconds(days: int) -> float:
        bars = spark.range(days).selectExpr("'1' AS code", "timestamp_seconds(id * 86400) AS ts", "CAST(1 AS decimal(18,4)) AS close", "1L AS volume", "timestamp_seconds(0) AS received_at")
        events = spark.createDataFrame([("1", datetime(1971, 1, 1), 2.0)], "code string, ex_ts timestamp, ratio double")
        began = time.time()
        PR.split_price_check(bars, events).collect()
        return time.time() - began

    seconds(1000)
    assert seconds(40_000) < 8 * max(1.0, seconds(10_000))


def test_failed_fetches_replace_only_what_they_hit(spark):
    securities = table(spark, "securities", [security(c, long_name=f"Company {c}") for c in "1234"])
    errors = table(spark, "fetch_errors", [{"code": c, "stage": s, "message": "m", "logged_at": DAY} for c, s in (("1", "prices"), ("2", "name"), ("3", "splits"))])
    codes = securities.select("code")
    prices = table(spark, "prices", [bar(c, "2026-06-19", 100) for c in "1234"])
    got = {r.code: (r.name, r.history, r.close) for r in R.code_report(codes, securities, table(spark, "splits", []), prices, errors).collect()}
    assert got["4"][0] == "Company 4" and got["4"][2] == "100.0"
    assert got["1"][0].endswith("(1)") and got["1"][0] != got["4"][0] and got["2"][0] == "不明(2)" and got["3"][0] == "Company 3"
    assert got["1"][1] == got["3"][1] != got["4"][1]


def test_weights_and_movers(spark):
    valued = spark.createDataFrame([(1, c, v, p, "valued") for c, v, p in (("a", 50.0, 5.0), ("b", 30.0, -1.0), ("c", 20.0, 5.0))],
                                   "portfolio_id long, code string, value double, pnl_pct double, status string")
    assert {r.code: r.weight for r in A.position_weights(valued).collect()} == {"a": 0.5, "b": 0.3, "c": 0.2}
    movers = {(r.side, r.rank): r.code for r in A.portfolio_top_movers(valued, 2).collect()}
    assert movers == {("best", 1): "a", ("best", 2): "c", ("worst", 1): "b", ("worst", 2): "a"}
