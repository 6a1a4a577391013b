"""Portfolio analytics over valued positions: sectors, movers, income, grades and trends.

All operators start from valuation rows (one per position). Per-security
inputs (sectors, dividends, grades, weekly marks) are small lookups joined
with ``lookup_join``; per-portfolio results are grouped aggregates with
map-side combining, so a portfolio or a security with very many rows never
lands whole in one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.config import MARKET_ZONE, PERIOD_START, RATIO_HI, RATIO_LO
from kabuledger.functions.timecols import DAY_MICROS, micros_between, plus_days, wall
from kabuledger.operators.fundamentals import latest_fundamentals, overall_from_score
from kabuledger.operators.prices import price_history, restate_closes
from kabuledger.operators.splits import split_events, valid_ratio
from kabuledger.operators.valuation import VALUED, positions
from kabuledger.plans.joins import lookup_join
from kabuledger.plans.session import durable


def valued(valuation: DataFrame) -> DataFrame:
    return valuation.where(F.col("status") == VALUED)


def sector_allocation(valuation: DataFrame, securities: DataFrame) -> DataFrame:
    """Per portfolio and sector: value of the valued positions, their count and weight."""
    sectors = securities.select("code", "sector")
    v = lookup_join(valued(valuation).select("portfolio_id", "code", "value"), sectors, ["code"], "left",
                    salt_by=["portfolio_id"])
    agg = v.groupBy("portfolio_id", "sector").agg(F.sum("value").alias("value"), F.count("*").alias("n_positions"))
    total = F.sum("value").over(Window.partitionBy("portfolio_id"))
    return agg.select("portfolio_id", "sector", "value", "n_positions",
                      F.when(total != 0, F.col("value") / total).alias("weight"))


def sector_changes(sector_moves: DataFrame, week: str) -> DataFrame:
    """Each sector's change for one week: repeats once, the mean of differing values."""
    wk = sector_moves.where(F.col("week") == F.lit(week).cast("date")).select("sector", "change_pct").dropDuplicates()
    return wk.groupBy("sector").agg(F.avg("change_pct").alias("change_pct"))


def sector_returns(allocation: DataFrame, sector_moves: DataFrame, week: str) -> DataFrame:
    """Sector weight beside the sector's weekly move and the resulting contribution."""
    ch = sector_changes(sector_moves, week)
    j = lookup_join(allocation.select("portfolio_id", "sector", "weight"), ch, ["sector"], "left", salt_by=["portfolio_id"])
    return j.select("portfolio_id", "sector", "weight", "change_pct",
                    (F.col("weight") * F.col("change_pct")).alias("contribution"))


def sector_concentration(allocation: DataFrame) -> DataFrame:
    """Per portfolio: sector count, Herfindahl index and the largest sector.

    Weights are shares of the sectors with a positive value, so they sum to 1.
    """
    pos = allocation.where(F.col("value") > 0)
    top = F.min(F.struct((-F.col("value")).alias("_v"), F.col("sector").isNull().alias("_n"), F.col("sector")))
    agg = pos.groupBy("portfolio_id").agg(
        F.count("*").alias("n_sectors"),
        F.sum("value").alias("_total"),
        F.sum(F.col("value") * F.col("value")).alias("_squares"),
        top.alias("_t"),
    )
    return agg.select("portfolio_id", "n_sectors", (F.col("_squares") / (F.col("_total") * F.col("_total"))).alias("hhi"),
                      F.col("_t.sector").alias("top_sector"), (-F.col("_t._v") / F.col("_total")).alias("top_weight"))


def portfolio_top_movers(valuation: DataFrame, k: int = 3) -> DataFrame:
    """Each portfolio's ``k`` best and ``k`` worst positions by return.

    Each position stands once on either side, so one ranking serves both.
    ``row_number() <= k`` lets Spark keep only ``k`` rows per portfolio and side in
    each partition before the shuffle, so a huge portfolio stays cheap.
    """
    v = valuation.where(F.col("pnl_pct").isNotNull()).select("portfolio_id", "code", "pnl_pct")
    sides = v.select("*", F.explode(F.array(F.lit("best"), F.lit("worst"))).alias("side"))
    key = F.when(F.col("side") == "best", -F.col("pnl_pct")).otherwise(F.col("pnl_pct"))
    ranked = sides.withColumn("key", key).withColumn(
        "rank", F.row_number().over(Window.partitionBy("portfolio_id", "side").orderBy("key", "code")))
    return ranked.where(F.col("rank") <= k).select("portfolio_id", "side", F.col("rank").cast("int").alias("rank"), "code", "pnl_pct")


def portfolio_dividend_income(valuation: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Expected annual dividend income from restated share counts, with yields on value and base."""
    dps = latest_fundamentals(fundamentals).select("code", "dps")
    v = lookup_join(valued(valuation).select("portfolio_id", "code", "adj_quantity", "value", "base_value"),
                    dps, ["code"], "left", salt_by=["portfolio_id"])
    has = F.col("dps").isNotNull()
    agg = v.groupBy("portfolio_id").agg(
        F.sum(F.when(has, F.col("adj_quantity") * F.col("dps").cast("double"))).alias("income"),
        F.count_if(has).alias("n_with_dps"),
        F.count_if(~has).alias("n_without_dps"),
        F.sum(F.when(has, F.col("value"))).alias("_value"),
        F.sum(F.when(has, F.col("base_value").cast("double"))).alias("_base"),
    )
    return agg.select(
        "portfolio_id", F.coalesce("income", F.lit(0.0)).alias("income"), "n_with_dps", "n_without_dps",
        F.when(F.col("_value") != 0, 100.0 * F.coalesce("income", F.lit(0.0)) / F.col("_value")).alias("yield_pct"),
        F.when(F.col("_base") != 0, 100.0 * F.coalesce("income", F.lit(0.0)) / F.col("_base")).alias("yield_on_base_pct"),
    )


def portfolio_grade_score(valuation: DataFrame, grades: DataFrame) -> DataFrame:
    """Value-weighted fundamentals score and grade per portfolio, with its coverage."""
    v = valued(valuation).where(F.col("value") > 0).select("portfolio_id", "code", "value")
    j = lookup_join(v, grades.select("code", "score"), ["code"], "left", salt_by=["portfolio_id"])
    has = F.col("score").isNotNull()
    agg = j.groupBy("portfolio_id").agg(
        F.sum(F.when(has, F.col("value") * F.col("score"))).alias("_ws"),
        F.sum(F.when(has, F.col("value"))).alias("_wv"),
        F.sum("value").alias("_v"),
    )
    score = F.col("_ws") / F.col("_wv")
    # A weighted mean of equal scores is that score mathematically; rounding away
    # the last bits of summation noise keeps such a portfolio in its band.
    return agg.select("portfolio_id", score.alias("score"), overall_from_score(F.round(score, 9)).alias("grade"),
                      (F.coalesce("_wv", F.lit(0.0)) / F.col("_v")).alias("coverage"))


def holder_counts(holdings: DataFrame) -> DataFrame:
    """Per code: distinct portfolios, distinct rows and total shares of the distinct rows.

    The distinct-portfolio count is planned as a two-level aggregation
    (first by code and portfolio), so a code held by most portfolios is
    spread across tasks.
    """
    rows = holdings.dropDuplicates()
    return rows.groupBy("code").agg(
        F.countDistinct("portfolio_id").alias("n_portfolios"),
        F.count("*").alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
    )


def approx_holder_counts(holdings: DataFrame, log_registers: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct portfolios per code; repeats never inflate it.

    The sketch of a code with few holders takes a few bytes and that of any other 64 KB
    (a standard error of 0.4% with 2^16 registers), so map tasks stay small.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("portfolio_id", log_registers))
    return holdings.groupBy("code").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("holders_est"))


def return_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of portfolio returns."""
    v = totals.where(F.col("pnl_pct").isNotNull())
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    p = F.percentile_approx("pnl_pct", qs, accuracy)
    agg = v.agg(F.count("*").alias("n_portfolios"), p.alias("_p"))
    return agg.select("n_portfolios", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])


def fridays(first: str, last: str) -> list[str]:
    """Every seventh day from ``first`` through ``last``."""
    d0, d1 = date.fromisoformat(first), date.fromisoformat(last)
    out = []
    while d0 <= d1:
        out.append(d0.isoformat())
        d0 += timedelta(days=7)
    return out


def week_date(first_week: str, k):
    """Date of week number ``k`` counted from ``first_week``."""
    return F.date_add(F.lit(first_week).cast("date"), (k * 7).cast("int"))


def weekly_marks(splits: DataFrame, prices: DataFrame, first_week: str, last_week: str,
                 window_days: int = 5, period_start: str = PERIOD_START, lo: float = RATIO_LO,
                 hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """Per code and week: split factor to date, anomaly flag and the restated nearest close.

    Each bar is matched to the at most two weeks within the window by
    arithmetic on its date (no range or cross join), and each event to the
    weeks it precedes, so the work grows with bars and events only.
    """
    weeks = fridays(first_week, last_week)
    n = len(weeks)
    step = 7 * DAY_MICROS
    first_ts = wall(first_week + " 00:00:00")

    bars = price_history(prices, plus_days(first_week, -window_days), plus_days(last_week, window_days + 1), zone,
                         ["close"])
    off = micros_between(F.col("bar_ts"), first_ts)
    k_lo = F.greatest(F.lit(0), F.ceil((off - window_days * DAY_MICROS) / step).cast("int"))
    k_hi = F.least(F.lit(n - 1), F.floor((off + window_days * DAY_MICROS) / step).cast("int"))
    cand = (
        bars.select("code", "bar_ts", "close", k_lo.alias("k_lo"), k_hi.alias("k_hi"))
        .where(F.col("k_lo") <= F.col("k_hi"))
        .select("code", "bar_ts", "close", F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
        .withColumn("target", F.timestamp_add("DAY", F.col("k") * 7, first_ts))
        .withColumn("dist", F.abs(micros_between(F.col("bar_ts"), F.col("target"))))
        .where(F.col("dist") <= window_days * DAY_MICROS)
    )
    best = cand.groupBy("code", "k", "target").agg(F.min(F.struct("dist", "bar_ts", "close")).alias("b")).select(
        "code", "k", F.col("target").alias("target_ts"), F.col("b.bar_ts").alias("price_ts"), F.col("b.close").alias("close"))

    ev = split_events(splits, zone)
    near = ev.where(valid_ratio("ratio", lo, hi)).where(
        F.col("ex_local").between(wall(plus_days(first_week, -window_days - 1) + " 00:00:00"),
                                  wall(plus_days(last_week, window_days + 1) + " 00:00:00"))
    ).select("code", "ex_local", "ratio")
    closes = restate_closes(best, near).select("code", "k", "adj_close")

    in_period = ev.where(F.col("ratio").isNotNull() & (F.col("ex_local") >= wall(period_start))
                         & (F.col("ex_local") <= wall(last_week + " 00:00:00")))
    k_from = F.greatest(F.lit(0), F.ceil(micros_between(F.col("ex_local"), first_ts) / step).cast("int"))
    per_week = in_period.select("code", "ratio", F.explode(F.sequence(k_from, F.lit(n - 1))).alias("k"))
    ok = valid_ratio("ratio", lo, hi)
    factors = per_week.groupBy("code", "k").agg(
        F.coalesce(F.product(F.when(ok, F.col("ratio"))), F.lit(1.0)).alias("factor"),
        F.bool_or(~ok).alias("has_anomaly"),
    )
    return factors.join(closes, ["code", "k"], "full").select("code", "k", week_date(first_week, F.col("k")).alias("week"), "factor", "has_anomaly",
                        F.col("adj_close").cast("decimal(18,4)").cast("double").alias("adj_close"))  # as reports show it


def weekly_trend(holdings: DataFrame, splits: DataFrame, prices: DataFrame,
                 first_week: str, last_week: str, window_days: int = 5, zone: str = MARKET_ZONE) -> DataFrame:
    """Weekly portfolio value, P&L, week-on-week change and four-week moving average.

    The week dimension is small and fixed, so it is pivoted: each code gets
    one row holding its value multiplier (split factor times restated close)
    for every week, each position meets that row once, and one grouped
    aggregate per portfolio sums all weeks side by side. Positions are never
    multiplied by the number of weeks, and change and moving average are
    plain column arithmetic on the aggregated row, so no window or sort is
    needed. The weekly rows are unpivoted at the end.
    """
    n = len(fridays(first_week, last_week))
    marks = weekly_marks(splits, prices, first_week, last_week, window_days, zone=zone)
    priceable = ~F.coalesce(F.col("has_anomaly"), F.lit(False)) & F.col("adj_close").isNotNull() & (F.col("adj_close") != 0)
    mult = F.when(priceable, F.coalesce("factor", F.lit(1.0)) * F.col("adj_close"))
    wide = marks.select("code", "k", mult.alias("mult")).groupBy("code").pivot("k", list(range(n))).agg(F.first("mult"))
    wide = durable(wide.selectExpr("code", *[f"`{k}` AS m{k}" for k in range(n)]))  # counted, then joined
    pos = positions(holdings).select("portfolio_id", "code", "quantity", "base_value")
    j = lookup_join(pos, wide, ["code"], "left", salt_by=["portfolio_id"])
    # One sum per week for value and base, one count of unvalued positions; written as
    # SQL expressions so the wide aggregate is built in a few calls.
    aggs = []
    for k in range(n):
        valued = f"quantity IS NOT NULL AND m{k} IS NOT NULL"
        aggs += [
            F.expr(f"sum(CASE WHEN {valued} THEN CAST(quantity AS DOUBLE) * m{k} END) AS v{k}"),
            F.expr(f"sum(CASE WHEN {valued} THEN CAST(base_value AS DOUBLE) END) AS b{k}"),
            F.expr(f"count_if(NOT ({valued})) AS u{k}"),
        ]
    agg = j.groupBy("portfolio_id").agg(*aggs)

    def ma4(k: int) -> str:
        ks = range(max(0, k - 3), k + 1)
        present = " + ".join(f"CAST(v{i} IS NOT NULL AS INT)" for i in ks)
        total = " + ".join(f"coalesce(v{i}, 0D)" for i in ks)
        return f"({total}) / nullif({present}, 0)"

    weeks = ", ".join(
        f"named_struct('k', {k}, 'value', v{k}, 'base_value', b{k}, 'pnl', v{k} - b{k}, "
        f"'change', {f'v{k} - v{k - 1}' if k > 0 else 'CAST(NULL AS DOUBLE)'}, 'ma4', {ma4(k)}, 'n_unvalued', u{k})"
        for k in range(n)
    )
    rows = agg.selectExpr("portfolio_id", f"inline(array({weeks}))")
    return rows.select("portfolio_id", week_date(first_week, F.col("k")).alias("week"), "value", "base_value",
                       "pnl", "change", "ma4", "n_unvalued")


def sector_drift(holdings: DataFrame, securities: DataFrame, splits: DataFrame, prices: DataFrame,
                 from_week: str, to_week: str, window_days: int = 5, zone: str = MARKET_ZONE) -> DataFrame:
    """Per portfolio and sector: valued weight in two report weeks and the change between them.

    Holdings are held as of the base date, so a drift comes from price moves
    and splits alone: it is the rebalancing a portfolio needs to get back to
    its earlier sector mix. Each code's sector and its value multiplier in
    both weeks form one per-code lookup, joined once to the positions; the
    portfolio totals come from the grouped sector rows, a handful per
    portfolio. Weights are null when the portfolio has no valued value that
    week, and 0 for a sector valued only in the other week.
    """
    n = len(fridays(from_week, to_week))
    marks = weekly_marks(splits, prices, from_week, to_week, window_days, zone=zone)
    marks = marks.where(F.col("k").isin(0, n - 1))
    priceable = ~F.coalesce(F.col("has_anomaly"), F.lit(False)) & F.col("adj_close").isNotNull() & (F.col("adj_close") != 0)
    mult = F.when(priceable, F.coalesce("factor", F.lit(1.0)) * F.col("adj_close"))
    per_code = durable(marks.groupBy("code").agg(
        F.max(F.when(F.col("k") == 0, mult)).alias("m_from"),
        F.max(F.when(F.col("k") == n - 1, mult)).alias("m_to"),
    ).join(securities.select("code", "sector"), "code", "left"))
    pos = positions(holdings).select("portfolio_id", "code", "quantity")
    j = lookup_join(pos, per_code, ["code"], "inner", salt_by=["portfolio_id"])
    q = F.col("quantity").cast("double")
    agg = j.groupBy("portfolio_id", "sector").agg(
        F.sum(q * F.col("m_from")).alias("value_from"),
        F.sum(q * F.col("m_to")).alias("value_to"),
    ).where(F.col("value_from").isNotNull() | F.col("value_to").isNotNull())
    by_portfolio = Window.partitionBy("portfolio_id")
    t_from, t_to = F.sum("value_from").over(by_portfolio), F.sum("value_to").over(by_portfolio)
    w_from = F.when(t_from != 0, F.coalesce("value_from", F.lit(0.0)) / t_from)
    w_to = F.when(t_to != 0, F.coalesce("value_to", F.lit(0.0)) / t_to)
    out = agg.select("portfolio_id", "sector", "value_from", "value_to", w_from.alias("weight_from"),
                     w_to.alias("weight_to"))
    return out.withColumn("drift", F.col("weight_to") - F.col("weight_from"))


def weekly_report(trend: DataFrame, concentration: DataFrame, returns: DataFrame, report_week: str) -> DataFrame:
    """One row per portfolio for the report week: value, P&L, trend, sector exposure and market contribution.

    Rows without a portfolio match nothing and are added after the joins: so all sides read the same holdings, which Spark then shuffles once.
    """
    wk = trend.where(F.col("week") == F.lit(report_week).cast("date"))
    contrib = returns.groupBy("portfolio_id").agg(F.sum("contribution").alias("market_contribution"))
    j = wk.where(F.col("portfolio_id").isNotNull()).join(concentration.select("portfolio_id", "top_sector", "hhi"), "portfolio_id", "left").join(
        contrib, "portfolio_id", "left").unionByName(wk.where(F.col("portfolio_id").isNull()), allowMissingColumns=True)
    return j.select(
        "portfolio_id", "value", "pnl",
        F.when(F.col("base_value") != 0, 100.0 * F.col("pnl") / F.col("base_value")).alias("pnl_pct"),
        "change", "ma4", "top_sector", "hhi", "market_contribution",
    )


def position_weights(valuation: DataFrame) -> DataFrame:
    """Each valued position's share of its portfolio's valued total, for the diversification review.

    A portfolio has one row per code at most, so its total is a window over a bounded number of rows and the
    valuation is computed once.
    """
    v = valued(valuation).select("portfolio_id", "code", "value")
    totals = v.withColumn("_total", F.sum("value").over(Window.partitionBy("portfolio_id")))
    return totals.select("portfolio_id", "code", "value",
                    F.when(F.col("_total") != 0, F.col("value") / F.col("_total")).alias("weight"))


def security_weekly_returns(securities: DataFrame, splits: DataFrame, prices: DataFrame, first_week: str,
                            last_week: str, window_days: int = 5, zone: str = MARKET_ZONE) -> DataFrame:
    """Per security and Friday: restated close, value of one originally held share, and weekly return.

    ``share_value`` is the split factor to date times the close restated to
    the week, i.e. what one share held since the period start is worth, so
    consecutive weeks compare across splits. Each security has one row per
    week, so the ordering window per security stays small.
    """
    marks = weekly_marks(splits, prices, first_week, last_week, window_days, zone=zone).join(securities.select("code"), "code", "left_semi")
    priceable = ~F.coalesce(F.col("has_anomaly"), F.lit(False)) & F.col("adj_close").isNotNull() & (F.col("adj_close") != 0)
    rows = marks.where(F.col("adj_close").isNotNull()).select(
        "code", "k", "week", "adj_close",
        F.when(priceable, F.coalesce("factor", F.lit(1.0)) * F.col("adj_close")).alias("share_value"),
    )
    w = Window.partitionBy("code").orderBy("k")
    prev_k, prev_v = F.lag("k").over(w), F.lag("share_value").over(w)
    ret = F.when((prev_k == F.col("k") - 1) & (prev_v != 0), F.col("share_value") / prev_v - 1)
    return rows.select("code", "week", F.col("adj_close").alias("close"), "share_value", ret.alias("weekly_return"))
