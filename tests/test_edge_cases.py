"""Edge cases of the lookup, labelling, rounding and valuation rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from builders import bar, holding, security, split, table, tokyo
from kabuledger.config import CloseLookup, Period
from kabuledger.functions.text import close_text, g_format, quantity_text
from kabuledger.operators import prices as PR
from kabuledger.operators import splits as S
from kabuledger.operators import valuation as V

TARGET = "2026-06-19 00:00:00"
WIDE = CloseLookup(target=TARGET, scan_start="2026-06-10", scan_end="2026-06-30", window_days=5)


def _day(offset: float) -> datetime:
    return datetime(2026, 6, 19) + timedelta(days=offset)


@pytest.mark.parametrize("offsets,chosen", [
    ([-1, 0, 1], 0),        # exact date wins
    ([-3, 1], 1),           # a later bar may be nearer
    ([-2, 2], -2),          # a tie goes to the earlier bar
    ([5], 5),               # the tolerance is inclusive
    ([5.5], None),          # half a day past the limit
    ([-6, 6], None),        # too far both ways
    ([], None),             # no bars
])
def test_nearest_close(spark, offsets, chosen):
    rows = []
    for o in offsets:
        r = bar("1000A", "2026-06-19", 100 + o)
        r["ts"] = tokyo(_day(o).isoformat(sep=" "))
        rows.append(r)
    prices = table(spark, "prices", rows)
    securities = table(spark, "securities", [security("1000A")])
    got = PR.nearest_close(securities, prices, WIDE).collect()[0]
    if chosen is None:
        assert got.price_ts is None and got.close is None
    else:
        assert got.price_ts == _day(chosen)


def test_nearest_close_ignores_the_close_value_and_takes_latest_delivery(spark):
    prices = table(spark, "prices", [
        bar("1000A", "2026-06-19", 0, received="2026-06-19 18:00:00"),
        bar("1000A", "2026-06-19", 120, received="2026-06-19 17:00:00"),
        bar("1000A", "2026-06-18", 99),
    ])
    securities = table(spark, "securities", [security("1000A")])
    got = PR.nearest_close(securities, prices, WIDE).collect()[0]
    assert float(got.close) == 0.0


@pytest.mark.parametrize("ratio,text", [
    (2.0, "2"), (10.0, "10"), (0.2, "0.2"), (1.2, "1.2"), (1.60382e-07, "1.60382e-07"),
    (float("nan"), "nan"), (1e6, "1e+06"), (123456.7, "123457"), (0.0001, "0.0001"), (3.0, "3"),
])
def test_ratio_text_is_c_g_format(spark, ratio, text):
    got = spark.range(1).select(g_format(F.lit(ratio)).alias("t")).first().t
    assert got == text


@pytest.mark.parametrize("close,text", [
    (None, "N/A"), ("0", "N/A"), ("2501", "2501.0"), ("1448.45", "1448.4"), ("0.15", "0.2"), ("1448.55", "1448.6"),
])
def test_close_text_rounds_half_even(spark, close, text):
    df = spark.createDataFrame([(close,)], "c string").select(F.col("c").cast("decimal(18,4)").alias("c"))
    assert df.select(close_text("c").alias("t")).first().t == text


@pytest.mark.parametrize("q,text", [("7.000000", "7"), ("3.500000", "3.50"), ("285.120000", "285.12"), (None, "N/A")])
def test_quantity_text(spark, q, text):
    df = spark.createDataFrame([(q,)], "q string").select(F.col("q").cast("decimal(21,6)").alias("q"))
    assert df.select(quantity_text("q").alias("t")).first().t == text


def test_period_bounds_are_midnight_inclusive(spark):
    splits = table(spark, "splits", [
        split("1000A", "2014-12-31 00:00:00", 2.0),
        split("1000A", "2026-06-19 00:00:00", 3.0),
        split("1000A", "2026-06-19 09:00:00", 5.0),
        split("1000A", "2014-12-30 23:59:59", 7.0),
    ])
    got = sorted(r.ratio for r in S.splits_in_range(S.split_events(splits), Period()).collect())
    assert got == [2.0, 3.0]


def test_local_time_keeps_the_tokyo_clock_whatever_the_session_zone(spark):
    splits = table(spark, "splits", [split("1000A", "2026-06-19 00:00:00", 2.0)])
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = S.local_times(splits).first()
        assert r.ex_local == datetime(2026, 6, 19, 0, 0) and str(r.ex_date) == "2026-06-19"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def _value_one(spark, quantity, base, ratios, close, close_day="2026-06-19"):
    securities = table(spark, "securities", [security("1000A")])
    splits = table(spark, "splits", [split("1000A", f"{2016 + i}-03-01 00:00:00", r) for i, r in enumerate(ratios)])
    prices = table(spark, "prices", [bar("1000A", close_day, close)] if close is not None else [])
    holdings = table(spark, "holdings", [holding(1, "1000A", quantity, base)])
    val = V.hold_valuation(holdings, splits, prices)
    return val, V.valuation_text(val).first()


@pytest.mark.parametrize("quantity,base,ratios,close,texts", [
    (40, 31160, [], 362.0, ("40", "14480.0", "-16680.0", "-53.5")),
    (125, 471875, [1.2, 1.2, 1.2, 1.2, 1.1], 2501.0, ("285.12", "713085.1", "241210.1", "51.1")),
    (7, 6304.9, [0.2, 5.0], 4764.0, ("7", "33348.0", "27043.1", "428.9")),
    (10, 6170, [0.1, 7.0], 2817.0, ("7", "19719.0", "13549.0", "219.6")),
    (7, 6265, [0.5], 1448.5, ("3.50", "5069.8", "-1195.2", "-19.1")),
    (1, 6211, [2.0, 2.0, 25.0], 144.4, ("100", "14440.0", "8229.0", "132.5")),
    (5, 6500, [], None, ("N/A", "N/A", "N/A", "N/A")),
    (3, 5721, [1.60382e-07], 100.0, ("N/A", "N/A", "N/A", "N/A")),
])
def test_valuation_cases(spark, quantity, base, ratios, close, texts):
    val, text = _value_one(spark, quantity, base, ratios, close)
    assert (text.quantity_text, text.value_text, text.pnl_text, text.pct_text) == texts


def test_anomalous_ratio_blocks_valuation_and_unknown_price_is_no_price(spark):
    val, _ = _value_one(spark, 3, 5721, [1.60382e-07], 100.0)
    assert val.first().status == "split_anomaly"
    val, _ = _value_one(spark, 5, 6500, [], None)
    assert val.first().status == "no_price"


def test_split_on_target_date_restates_an_earlier_close(spark):
    securities = table(spark, "securities", [security("1000A")])
    splits = table(spark, "splits", [split("1000A", "2026-06-19 00:00:00", 2.0)])
    prices = table(spark, "prices", [bar("1000A", "2026-06-18", 100)])
    holdings = table(spark, "holdings", [holding(1, "1000A", 10, 500)])
    r = V.hold_valuation(holdings, splits, prices).first()
    assert r.adj_quantity == 20.0 and r.value == 1000.0


def test_zero_base_value_gives_null_percentage(spark):
    val, text = _value_one(spark, 10, 0, [], 100.0)
    r = val.first()
    assert r.value == 1000.0 and r.pnl_pct is None and text.pct_text == "N/A"


def test_repeated_holdings_rows_count_once(spark):
    holdings = table(spark, "holdings", [holding(1, "1000A", 10, 500)] * 3 + [holding(1, "1000A", 5, 100, account="NISA")])
    pos = V.positions(holdings).first()
    assert float(pos.quantity) == 15.0 and float(pos.base_value) == 600.0


def test_resume_keeps_finished_rows_and_retries_the_rest(spark):
    from kabuledger.operators.reports import pending_keys, resume_pending

    universe = spark.createDataFrame([("A",), ("B",), ("C",)], "code string")
    previous = spark.createDataFrame([("A", "ok-1"), ("B", "failed")], "code string, name string")
    finished = F.col("name") != "failed"
    todo = sorted(r.code for r in pending_keys(universe, previous, ["code"], finished).collect())
    assert todo == ["B", "C"]
    fresh = spark.createDataFrame([("B", "ok-2"), ("C", "ok-2")], "code string, name string")
    got = sorted(tuple(r) for r in resume_pending(previous, fresh, ["code"], finished).collect())
    assert got == [("A", "ok-1"), ("B", "ok-2"), ("C", "ok-2")]


def test_input_order_rows_leave_in_list_then_position_order(spark):
    from kabuledger.operators.reports import input_order

    # Hand-typed codes with padding, lower case and a repeat, made up for the test.
    watchlist = table(spark, "watchlist", [
        {"list_id": 2, "ord": 10, "code": "1000B"}, {"list_id": 1, "ord": 30, "code": " 1000a "},
        {"list_id": 1, "ord": 10, "code": "1000C"}, {"list_id": 1, "ord": 20, "code": "1000A"},
        {"list_id": 2, "ord": 5, "code": "1000C"}, {"list_id": 1, "ord": 40, "code": "1000D"},
    ])
    got = [(r.list_id, r.code, r.ord, r.position) for r in input_order(watchlist).collect()]
    assert got == [(1, "1000C", 10, 1), (1, "1000A", 20, 2), (1, "1000D", 40, 3), (2, "1000C", 5, 1), (2, "1000B", 10, 2)]


def test_sector_drift_follows_price_moves_and_splits(spark):
    from kabuledger.operators.analytics import sector_drift

    securities = table(spark, "securities", [security("1000", "Bank", sector="銀行業"),
                                             security("2000", "Retail", sector="小売業"),
                                             security("3000", "Shipping", sector="海運業")])
    # Bank doubles in price; Retail halves its price through a 1:2 split (value unchanged);
    # Shipping is priced only in the later week; portfolio 2 holds a code without a quantity.
    prices = table(spark, "prices", [
        bar("1000", "2026-06-12", 100), bar("1000", "2026-06-19", 200),
        bar("2000", "2026-06-12", 100), bar("2000", "2026-06-19", 50),
        bar("3000", "2026-06-19", 100),
    ])
    splits = table(spark, "splits", [split("2000", "2026-06-15 00:00:00", 2.0)])
    holdings = table(spark, "holdings", [
        holding(1, "1000", 1, 1), holding(1, "2000", 1, 1), holding(1, "3000", 1, 1),
        holding(2, "1000", None, 1),
    ])
    got = {(r.portfolio_id, r.sector): r for r in
           sector_drift(holdings, securities, splits, prices, "2026-06-12", "2026-06-19").collect()}
    assert set(got) == {(1, "銀行業"), (1, "小売業"), (1, "海運業")}
    bank, retail, ship = got[(1, "銀行業")], got[(1, "小売業")], got[(1, "海運業")]
    assert (bank.value_from, bank.value_to) == (100.0, 200.0)
    assert (retail.value_from, retail.value_to) == (100.0, 100.0)
    assert ship.value_from is None and ship.weight_from == 0.0 and ship.value_to == 100.0
    assert bank.weight_from == pytest.approx(0.5) and bank.weight_to == pytest.approx(0.5)
    assert retail.drift == pytest.approx(0.25 - 0.5)
    assert ship.drift == pytest.approx(0.25)
