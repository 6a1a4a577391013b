"""Yield flags, grade bands, eligibility and benefit-page parsing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import table, tokyo
from kabuledger.operators import fundamentals as FU
from kabuledger.operators import screening as SC


@pytest.mark.parametrize("y,flag", [(7.99, "ok"), (8.0, "check"), (15.0, "suspect"), (30.0, "exclude"), (None, "unknown")])
def test_yield_flag_bands(spark, y, flag):
    df = spark.createDataFrame([(y,)], "y double")
    assert df.select(FU.yield_flag("y").alias("f")).first().f == flag


def test_zero_price_gives_null_yield_and_zero_dividend_gives_zero(spark):
    df = spark.createDataFrame([(Decimal("0"), Decimal("10")), (Decimal("100"), Decimal("0"))],
                               "price decimal(18,4), dps decimal(18,4)")
    got = [r.y for r in df.select(FU.dividend_yield("dps", "price").alias("y")).collect()]
    assert got == [None, 0.0]


def _snapshot(code, **m):
    row = {"code": code, "fetched_at": tokyo("2026-06-01 09:00:00"), "received_at": tokyo("2026-06-01 10:00:00"),
           "price": Decimal("1000"), "dps": Decimal("10")}
    row.update(m)
    return row


@pytest.mark.parametrize("metric,value,grade", [
    ("per", 9.99, "S"), ("per", 10.0, "A"), ("per", 30.0, "D"), ("per", 0.0, None), ("per", float("nan"), None),
    ("pbr", 0.79, "S"), ("pbr", 0.8, "A"), ("pbr", -1.0, None),
    ("roe", 15.0, "S"), ("roe", 14.99, "A"), ("roe", 4.99, "D"),
    ("yield_pct", 4.0, "S"), ("yield_pct", 0.99, "D"),
    ("equity_ratio", 70.0, "S"), ("equity_ratio", 19.99, "D"),
    ("operating_margin", 2.0, "C"), ("operating_margin", None, None),
])
def test_grade_band_edges(spark, metric, value, grade):
    fundamentals = table(spark, "fundamentals", [_snapshot("1000A", **{metric: value})])
    name = "yield" if metric == "yield_pct" else metric
    got = FU.metric_grades(fundamentals).where(F.col("metric") == name).first()
    assert got.grade == grade


def test_overall_grade_averages_graded_metrics_only(spark):
    fundamentals = table(spark, "fundamentals", [
        _snapshot("1000A", per=5.0, pbr=0.5, roe=20.0),         # S S S, others ungraded
        _snapshot("1000B"),                                      # nothing graded
    ])
    got = {r.code: r for r in FU.overall_grade(fundamentals).collect()}
    assert got["1000A"].score == 5.0 and got["1000A"].grade == "S" and got["1000A"].n_metrics == 3
    assert got["1000B"].score is None and got["1000B"].grade is None and got["1000B"].n_metrics == 0


def test_late_older_snapshot_never_wins(spark):
    fundamentals = table(spark, "fundamentals", [
        _snapshot("1000A", fetched_at=tokyo("2026-06-01 09:00:00"), received_at=tokyo("2026-06-01 10:00:00"), price=Decimal("1")),
        _snapshot("1000A", fetched_at=tokyo("2026-05-01 09:00:00"), received_at=tokyo("2026-07-20 10:00:00"), price=Decimal("2")),
    ])
    r = FU.latest_fundamentals(fundamentals).first()
    assert float(r.price) == 1.0 and r.n_snapshots == 2


# Pages below are made up for the test; they imitate a stored benefit page.
_PAGE = '<html><body><h1>{code}</h1>{section}</body></html>'
_TABLE = ('<section id="yutai"><h2>株主優待</h2><table>\n<tr><th>優待内容</th><td>{text}</td></tr>\n'
          '<tr><th>必要株数</th><td>{shares}</td></tr>\n</table></section>')


def _page(pid, code, status, section, day="2026-06-01 00:00:00"):
    return {"page_id": pid, "code": code, "fetched_at": tokyo(day), "status": status,
            "html": _PAGE.format(code=code, section=section)}


def test_benefit_pages_are_parsed(spark):
    pages = table(spark, "benefit_pages", [
        _page(1, "1000A", 200, _TABLE.format(text="  宿泊割引券<br>\n  &amp;<br>\n  施設優待券 ", shares="１，０００株以上")),
        _page(2, "1000B", 200, '<section id="yutai">株主優待制度はありません。</section>'),
        _page(3, "1000C", 200, "<p>ただいまメンテナンス中です。</p>"),
        _page(4, "1000D", 200, _TABLE.format(text="QUOカード　500円分", shares="-")),
        _page(5, "1000E", 200, _TABLE.format(text="お米 2kg", shares="100株以上"), day="2026-06-01 00:00:00"),
        _page(6, "1000E", 403, "<p>blocked</p>", day="2026-07-01 00:00:00"),
        _page(7, "1000F", 404, "<p>missing</p>"),
    ])
    got = {r.code: r for r in SC.extract_benefits(pages).collect()}
    assert (got["1000A"].has_benefit, got["1000A"].benefit_text, got["1000A"].min_shares) == (True, "宿泊割引券 & 施設優待券", 1000)
    assert (got["1000B"].has_benefit, got["1000B"].benefit_text, got["1000B"].min_shares) == (False, None, None)
    assert (got["1000C"].has_benefit, got["1000C"].page_id) == (None, 3)
    assert (got["1000D"].benefit_text, got["1000D"].min_shares) == ("QUOカード 500円分", None)
    assert (got["1000E"].page_id, got["1000E"].min_shares) == (5, 100)
    assert "1000F" not in got


def test_eligibility_and_publication(spark):
    df = spark.createDataFrame(
        [(5.0, True, 100, "ok"), (20.0, True, None, "suspect"), (None, None, None, "unknown"), (0.0, False, None, "ok"),
         (40.0, True, 100, "exclude")],
        "yield_pct double, has_benefit boolean, min_shares int, yield_flag string")
    got = [(r.dividend_ok, r.benefit_ok, r.overall_ok, r.publication) for r in SC.with_eligibility(df).collect()]
    assert got == [
        (True, True, True, "publish"), (False, False, False, "review"), (False, False, False, "omit"),
        (False, False, False, "omit"), (False, True, False, "exclude"),
    ]


def test_rankings_break_ties_by_code_and_stop_at_k(spark):
    rows = [(f"10{i:02d}A", 10.0 if i < 3 else float(i), True, False, False, Decimal("1000"), None) for i in range(8)]
    df = spark.createDataFrame(rows, "code string, yield_pct double, dividend_ok boolean, overall_ok boolean, "
                                     "benefit_ok boolean, price decimal(18,4), min_shares int")
    got = [(r.rank, r.code) for r in SC.rankings(df, 4).where("ranking = 'dividend'").orderBy("rank").collect()]
    assert got == [(1, "1000A"), (2, "1001A"), (3, "1002A"), (4, "1007A")]
