"""Properties of the valuation and report plans over whole tables and generated input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import bar, holding, security, split, table
from compare import assert_same
from kabuledger.config import CloseLookup
from kabuledger.functions.text import g_format
from kabuledger.jobs import analytics as AJ
from kabuledger.operators import analytics as A
from kabuledger.operators import valuation as V
from kabuledger.operators.prices import nearest_bars, restate_to_target
from kabuledger.sources.tables import Tables


def _rows(df):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.collect())


def test_salted_join_equals_broadcast_join(spark, small_root):
    t = Tables(spark, small_root)
    marks = V.code_marks(t.splits, t.prices)
    pos = V.positions(t.holdings)
    broadcast = V.value_positions(pos, marks)
    spark.conf.set("spark.kabuledger.broadcastMaxRows", "0")
    spark.conf.set("spark.kabuledger.saltBuckets", "7")
    try:
        salted = V.value_positions(pos, marks)
        assert "xxhash64" in salted._jdf.queryExecution().optimizedPlan().toString()
        assert _rows(salted) == _rows(broadcast)
    finally:
        spark.conf.unset("spark.kabuledger.broadcastMaxRows")
        spark.conf.unset("spark.kabuledger.saltBuckets")


def test_result_does_not_depend_on_input_partitioning(spark, odd_root):
    t = Tables(spark, odd_root)
    one = V.portfolio_totals(V.hold_valuation(t.holdings.coalesce(1), t.splits, t.prices))
    many = V.portfolio_totals(V.hold_valuation(t.holdings.repartition(13), t.splits, t.prices))
    a, b = _rows(one), _rows(many)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert all(math.isclose(p or 0.0, q or 0.0, rel_tol=1e-9, abs_tol=1e-6) for p, q in zip(x[3:], y[3:]))


def test_split_with_matching_price_move_keeps_value(spark):
    securities = table(spark, "securities", [security("1000A")])
    holdings = table(spark, "holdings", [holding(1, "1000A", 10, 1000)])
    before = V.hold_valuation(holdings, table(spark, "splits", [split("1000A", "2027-01-01 00:00:00", 2.0)]),
                              table(spark, "prices", [bar("1000A", "2026-06-19", 100)])).first()
    after = V.hold_valuation(holdings, table(spark, "splits", [split("1000A", "2026-01-05 00:00:00", 2.0)]),
                             table(spark, "prices", [bar("1000A", "2026-06-19", 50)])).first()
    assert before.value == after.value == 1000.0


def test_sector_weights_sum_to_one(spark, small_root):
    alloc = AJ.sector_allocation(spark, small_root)
    sums = alloc.groupBy("portfolio_id").agg(F.sum("weight").alias("w")).where(F.col("w").isNotNull())
    assert sums.where(F.abs(F.col("w") - 1.0) > 1e-9).count() == 0


def test_weekly_marks_equal_a_plain_lookup_per_week(spark, small_root):
    t = Tables(spark, small_root)
    marks = A.weekly_marks(t.splits, t.prices, "2026-05-01", "2026-06-19")

    for k, friday in enumerate(A.fridays("2026-05-01", "2026-06-19")):
        target = friday + " 00:00:00"
        lookup = CloseLookup(target=target, scan_start="2026-04-01", scan_end="2026-07-31", window_days=5)
        plain = restate_to_target(nearest_bars(t.prices, lookup), t.splits, 5, target).select("code", "adj_close")
        plain = plain.where(F.col("adj_close").isNotNull())
        bucketed = marks.where(F.col("k") == k).where(F.col("adj_close").isNotNull()).select("code", "adj_close")
        assert _rows(plain.join(t.securities.select("code"), "code", "left_semi")) == _rows(bucketed)


def test_holder_estimate_is_close_to_exact(spark, small_root):
    t = Tables(spark, small_root)
    exact = {r.code: r.n_portfolios for r in A.holder_counts(t.holdings).collect()}
    for r in A.approx_holder_counts(t.holdings).collect():
        n = exact[r.code]
        assert abs(r.holders_est - n) <= (1 if n < 100 else 0.05 * n)


def test_return_percentiles_are_within_rank_error(spark, small_root):
    t = Tables(spark, small_root)
    totals = V.portfolio_totals(V.hold_valuation(t.holdings, t.splits, t.prices))
    values = sorted(r.pnl_pct for r in totals.where("pnl_pct is not null").collect())
    got = A.return_percentiles(totals).first()
    n = len(values)
    assert got.n_portfolios == n
    for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], [got.p10, got.p25, got.p50, got.p75, got.p90]):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=0.001, max_value=1000, allow_nan=False), min_size=100, max_size=100),
       st.lists(st.tuples(st.integers(100_000, 999_999), st.integers(-9, -4)), min_size=100, max_size=100))
def test_ratio_text_matches_c_printf(spark, values, digits):
    # Beside any ratios, those whose seventh and last digit is a 5.
    values += [v for n, e in digits if 0.001 <= (v := float(f"{n}5e{e}")) <= 1000]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(g_format("x").alias("t")).collect()]
    assert got == ["%g" % v for v in values]


def test_oracle_harness_sees_differences(spark, small_root):
    from compare import duck

    df = spark.createDataFrame([(1, "a")], "k int, v string")
    try:
        assert_same(df, duck(small_root), "SELECT 1 AS k, 'b' AS v")
    except AssertionError:
        return
    raise AssertionError("a differing row was not detected")


def test_dense_positions_match_a_window_when_a_group_is_hot(spark):
    from pyspark.sql import Window

    from kabuledger.plans.ordering import dense_positions

    hot = [(1, i * 10, f"c{i}") for i in range(1000)]
    small = [(g, o, f"c{o}") for g in range(2, 6) for o in (30, 10, 20)]
    df = spark.createDataFrame(hot + small, "list_id long, ord long, code string")
    got = dense_positions(df, "list_id", ["ord", "code"], chunks=7)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("list_id").orderBy("ord", "code")))
    assert _rows(got.select("list_id", "ord", "code", "position")) == _rows(want)


def test_dense_positions_of_a_large_group_with_more_columns(spark):
    from kabuledger.plans.ordering import dense_positions

    df = spark.range(60_000).selectExpr("1L AS list_id", "(id * 7919) % 60000 AS ord", "concat('n', id) AS note")
    got = dense_positions(df, "list_id", ["ord"], chunks=7)
    assert got.where("position = ord + 1 AND note IS NOT NULL").count() == got.count() == 60_000


def test_reports_do_not_depend_on_the_session_time_zone(spark, small_root):
    from kabuledger.jobs import catalog

    names = ["nearest_close", "split_history", "price_bar_merge", "missing_bars", "stale_prices", "split_calendar",
             "grade_changes", "hold_valuation"]
    results = {}
    for zone in ["UTC", "Pacific/Kiritimati"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results[zone] = {n: _rows(catalog.JOBS[n](spark, small_root)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    for n in names:
        assert results["UTC"][n] == results["Pacific/Kiritimati"][n], n
