"""Portfolio jobs: each reads the landed tables under ``root`` and returns one report.

The functions take ``(spark, root)`` so a scheduler can run any report
against any snapshot folder; parameters are the library defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabuledger import config as C
from kabuledger.operators import gains as G
from kabuledger.operators import income as I
from kabuledger.operators import valuation as V
from kabuledger.sources.tables import Tables


def _valuation(t: Tables) -> DataFrame:
    return V.hold_valuation(t.holdings, t.splits, t.prices)


def hold_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Buy-and-hold revaluation of every position at the close nearest the target date."""
    return _valuation(Tables(spark, root))


def portfolio_totals(spark: SparkSession, root: str) -> DataFrame:
    """What each portfolio is worth now had nothing been sold."""
    return V.portfolio_totals(_valuation(Tables(spark, root)))


def adjusted_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Each position's share count restated for the period's splits."""
    t = Tables(spark, root)
    return V.adjusted_quantity(t.holdings, t.splits)


def market_value(spark: SparkSession, root: str) -> DataFrame:
    """Current market value of each position."""
    return _valuation(Tables(spark, root)).select("portfolio_id", "code", "value")


def position_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Gain and gain percentage of each position against its base value."""
    return _valuation(Tables(spark, root)).select("portfolio_id", "code", "base_value", "value", "pnl", "pnl_pct")


def unvalued_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions that cannot be valued, with the reason."""
    return V.unvalued_positions(_valuation(Tables(spark, root)))


def position_notes(spark: SparkSession, root: str) -> DataFrame:
    """Valuation rows with each security's latest curated remark."""
    t = Tables(spark, root)
    return V.position_notes(_valuation(t), t.remarks)


def valuation_text(spark: SparkSession, root: str) -> DataFrame:
    """The valuation measures as spreadsheet text."""
    return V.valuation_text(_valuation(Tables(spark, root)))


def dividend_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Expected dividend cash of each portfolio per payment month."""
    t = Tables(spark, root)
    return I.dividend_income_by_month(t.holdings, t.splits, t.dividends, C.PERIOD_START[:10], C.TARGET[:10])


def hold_total_return(spark: SparkSession, root: str) -> DataFrame:
    """What each portfolio has earned with dividends counted, beside the price gain."""
    t = Tables(spark, root)
    return I.hold_total_return(_valuation(t), t.splits, t.dividends, C.PERIOD_START[:10], C.TARGET[:10])


def dca_simulation(spark: SparkSession, root: str) -> DataFrame:
    """Buying each security for a fixed sum every month against investing everything at the start."""
    t = Tables(spark, root)
    return I.dca_simulation(t.prices, t.splits)


def hold_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """What each portfolio would be worth untraded, beside what its owner has after all trades."""
    t = Tables(spark, root)
    marks = V.code_marks(t.splits, t.prices)
    return I.hold_vs_actual(V.value_positions(V.positions(t.holdings), marks), t.trades, t.splits, marks)


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss of every sale against the average cost of the shares sold."""
    t = Tables(spark, root)
    return G.realized_gains(t.trades, t.holdings, t.splits, C.PERIOD_START[:10])


def money_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    """The yearly return each investor earned on the money put in."""
    t = Tables(spark, root)
    marks = V.code_marks(t.splits, t.prices)
    return G.money_weighted_return(V.value_positions(V.positions(t.holdings), marks), t.trades, t.splits, marks)


def dividend_reinvestment(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's worth had every dividend bought more of the same share, beside keeping the cash."""
    t = Tables(spark, root)
    return I.dividend_reinvestment(_valuation(t), t.splits, t.prices, t.dividends, C.PERIOD_START[:10], C.TARGET[:10])
