"""Buy-and-hold revaluation of portfolios through splits and reverse splits.

The question is "what is each portfolio worth today had nothing been
sold?". Each position's share count is carried through every split in the
period (fractions kept) and valued at the close nearest the target date.

The plan reduces before it joins: split factors and closes are computed
once per security (a table with one row per code), and only that small
result meets the positions. The per-code table is broadcast when its
proven row bound allows, else joined with a salted key so a security held
by a large share of all portfolios is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuledger.config import MARKET_ZONE, RATIO_HI, RATIO_LO, CloseLookup, Period
from kabuledger.functions.text import fixed, or_missing, quantity_text, strip_all_space
from kabuledger.operators.common import coalesce_false
from kabuledger.operators.prices import nearest_bars, restate_to_target
from kabuledger.operators.splits import factors_by_code, split_events, splits_in_range
from kabuledger.plans.joins import dealt_by, lookup_join
from kabuledger.plans.session import durable

VALUED = "valued"


def positions(holdings: DataFrame) -> DataFrame:
    """One row per ``(portfolio_id, code)``.

    Transcribed holdings repeat rows where screenshots overlap, so exact
    repeats count once. Quantity and base value are sums of the non-null
    values (null when all are null); the name is one of the rows' names.
    Rows are dealt out by portfolio once, which also serves later groupings by it.
    """
    rows = dealt_by(holdings.select("portfolio_id", "account", "code", "name", "quantity", "base_value"), "portfolio_id")
    distinct = rows.dropDuplicates()
    return distinct.groupBy("portfolio_id", "code").agg(
        F.min("name").alias("name"),
        F.sum("quantity").alias("quantity"),
        F.sum("base_value").alias("base_value"),
    )


def code_marks(splits: DataFrame, prices: DataFrame,
               period: Period = Period(), lookup: CloseLookup = CloseLookup(),
               lo: float = RATIO_LO, hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """Per code with splits or a bar: split factor, anomaly flag, chosen bar and its restated close.

    The few rows are kept in the checkpoint folder, as they are counted and then joined, often more than once.
    """
    factors = factors_by_code(splits_in_range(split_events(splits, zone), period), lo, hi)
    best = restate_to_target(nearest_bars(prices, lookup, zone), splits, lookup.window_days, lookup.target, lo, hi, zone)
    return durable(factors.join(best.select("code", "price_ts", "adj_close"), "code", "full").select(
        "code",
        F.coalesce("factor", F.lit(1.0)).alias("factor"),
        coalesce_false(F.col("has_anomaly")).alias("has_anomaly"),
        "price_ts", "adj_close",
    ))


def status_of(has_anomaly: Column, quantity: Column, close: Column) -> Column:
    """Why a position can or cannot be valued, first match wins."""
    return (
        F.when(coalesce_false(has_anomaly), F.lit("split_anomaly"))
        .when(quantity.isNull(), F.lit("no_quantity"))
        .when(close.isNull() | (close == 0), F.lit("no_price"))
        .otherwise(F.lit(VALUED))
    )


def value_positions(pos: DataFrame, marks: DataFrame) -> DataFrame:
    """Join positions to per-code marks and compute status and measures."""
    j = lookup_join(pos, marks, ["code"], "left", salt_by=["portfolio_id"])
    close = F.col("adj_close").cast("decimal(18,4)")
    status = status_of(F.col("has_anomaly"), F.col("quantity"), close)
    valued = status == VALUED
    factor = F.coalesce("factor", F.lit(1.0))
    adj_q = F.when(valued, F.col("quantity").cast("double") * factor)
    value = adj_q * close.cast("double")
    pnl = value - F.col("base_value").cast("double")
    pct = F.when(F.col("base_value") != 0, F.lit(100.0) * pnl / F.col("base_value").cast("double"))
    return j.select(
        "portfolio_id", "code", "name", "quantity", "base_value",
        factor.alias("factor"),
        close.alias("close"),
        status.alias("status"),
        adj_q.alias("adj_quantity"), value.alias("value"), pnl.alias("pnl"), pct.alias("pnl_pct"),
    )


def hold_valuation(holdings: DataFrame, splits: DataFrame, prices: DataFrame,
                   period: Period = Period(), lookup: CloseLookup = CloseLookup(),
                   lo: float = RATIO_LO, hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """Every position revalued as if held throughout; every position kept."""
    return value_positions(positions(holdings), code_marks(splits, prices, period, lookup, lo, hi, zone))


def adjusted_quantity(holdings: DataFrame, splits: DataFrame, period: Period = Period(),
                      lo: float = RATIO_LO, hi: float = RATIO_HI, zone: str = MARKET_ZONE,
                      factor_rows: int | None = None) -> DataFrame:
    """Each position's share count restated for the valid splits of the period."""
    factors = factors_by_code(splits_in_range(split_events(splits, zone), period), lo, hi).select("code", "factor")
    j = lookup_join(positions(holdings), factors, ["code"], "left", salt_by=["portfolio_id"], lookup_rows=factor_rows)
    factor = F.coalesce("factor", F.lit(1.0))
    return j.select("portfolio_id", "code", "quantity", factor.alias("factor"),
                    (F.col("quantity").cast("double") * factor).alias("adj_quantity"))


def portfolio_totals(valuation: DataFrame, *more: Column) -> DataFrame:
    """Per portfolio: value of the valued positions against their base, and the unvalued rest.

    Return is measured over valued positions only; unvalued positions are
    counted and their base value reported beside it, never written down.
    ``more`` aggregates are computed in the same pass and returned after the others.
    """
    valued = F.col("status") == VALUED
    agg = valuation.groupBy("portfolio_id").agg(
        F.count("*").alias("n_positions"),
        F.count_if(valued).alias("n_valued"),
        F.coalesce(F.sum(F.when(valued, F.col("base_value"))).cast("double"), F.lit(0.0)).alias("base_value"),
        F.coalesce(F.sum(F.when(valued, F.col("value"))), F.lit(0.0)).alias("value"),
        F.coalesce(F.sum(F.when(valued, F.col("pnl"))), F.lit(0.0)).alias("pnl"),
        F.count_if(~valued).alias("n_unvalued"),
        F.coalesce(F.sum(F.when(~valued, F.col("base_value"))).cast("double"), F.lit(0.0)).alias("base_unvalued"),
        *more,
    )
    return agg.select(
        "portfolio_id", "n_positions", "n_valued", "base_value", "value", "pnl",
        F.when(F.col("base_value") != 0, F.lit(100.0) * F.col("pnl") / F.col("base_value")).alias("pnl_pct"),
        "n_unvalued", "base_unvalued", *agg.columns[8:],
    )


def unvalued_positions(valuation: DataFrame) -> DataFrame:
    """Positions that cannot be valued, with the reason and their base value."""
    return valuation.where(F.col("status") != VALUED).select("portfolio_id", "code", "status", "base_value")


def latest_remarks(remarks: DataFrame) -> DataFrame:
    """Per code: the latest remark by ``noted_at`` (smallest text on a tie), trimmed."""
    rank_key = F.struct((-F.unix_micros("noted_at")).alias("_t"), F.col("note"))
    return remarks.groupBy("code").agg(F.min_by("note", rank_key).alias("note")).select(
        "code", strip_all_space("note").alias("note"))


def position_notes(valuation: DataFrame, remarks: DataFrame) -> DataFrame:
    """Valuation rows with the code's latest curated remark (empty text when none)."""
    notes = latest_remarks(remarks)
    j = lookup_join(valuation.select("portfolio_id", "code", "status"), notes, ["code"], "left", salt_by=["portfolio_id"])
    return j.select("portfolio_id", "code", "status", F.coalesce("note", F.lit("")).alias("note"))


def rounded_quotient(n: Column, d: Column, places: int) -> Column:
    """``n / d`` rounded once, half-even, to ``places``: from the whole quotient and its remainder."""
    n = n * F.lit(10**places)
    rest = n % d
    whole = ((n - rest) / d).cast("decimal(30,0)")
    twice, size = F.abs(rest) * 2, F.abs(d)
    away = (twice > size) | ((twice == size) & (whole % 2 != 0))
    step = F.when((rest < 0) != (d < 0), -1).otherwise(1)
    return ((whole + F.when(away, step).otherwise(0)) / F.lit(10**places)).cast(f"decimal(38,{places})")


def exact_measures(valuation: DataFrame) -> DataFrame:
    """Valuation measures recomputed in exact decimal arithmetic for the report text.

    The factor keeps all digits of the double: it gets the most decimal places that its size allows. Share counts of up to
    10^22 have a text. ``x_pct`` is rounded to one place.
    """
    valued = F.col("status") == VALUED
    scaled = [F.col("factor").try_cast(f"decimal(20,{places})") for places in (19, 16, 13, 10, 6)]
    quantity = [F.col("quantity").try_cast(f"decimal({digits},6)") for digits in (18, 28)]
    adj_q = F.coalesce(*[F.bround(F.try_multiply(q, f), 6).try_cast("decimal(28,6)") for q in quantity for f in scaled])
    close = F.col("close").try_cast("decimal(14,4)")
    value = F.coalesce(*[F.try_multiply(adj_q.try_cast(kind), close).try_cast("decimal(38,10)") for kind in ("decimal(23,6)", "decimal(28,6)")])
    pnl = (value - F.col("base_value").try_cast("decimal(26,4)")).try_cast("decimal(33,10)")
    base = F.nullif(F.col("base_value").try_cast("decimal(26,4)"), F.lit(0))
    pct = rounded_quotient(pnl * F.lit(100), base, 1)
    return valuation.select(
        "*",
        F.when(valued, adj_q).alias("x_quantity"),
        F.when(valued, value).alias("x_value"),
        F.when(valued, pnl).alias("x_pnl"),
        F.when(valued, pct).alias("x_pct"),
    )


def valuation_text(valuation: DataFrame, *keep: str) -> DataFrame:
    """The valuation measures as report text: ``7``, ``3.50``, ``5069.8``; ``N/A`` when missing.

    The columns ``keep`` are returned too, as they are.
    """
    x = exact_measures(valuation)
    return x.select(
        "portfolio_id", "code",
        quantity_text("x_quantity").alias("quantity_text"),
        or_missing(fixed("x_value", 1)).alias("value_text"),
        or_missing(fixed("x_pnl", 1)).alias("pnl_text"),
        or_missing(fixed("x_pct", 1)).alias("pct_text"),
        *keep,
    )
