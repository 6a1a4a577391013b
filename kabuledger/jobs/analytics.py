"""Portfolio analytics and input-quality jobs over the landed tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabuledger import config as C
from kabuledger.functions.timecols import plus_days
from kabuledger.jobs.portfolio import _valuation
from kabuledger.operators import analytics as A
from kabuledger.operators import fundamentals as FU
from kabuledger.operators import quality as Q
from kabuledger.operators import valuation as V
from kabuledger.sources.tables import Tables


def _allocation(t: Tables) -> DataFrame:
    return A.sector_allocation(_valuation(t), t.securities)


def sector_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's value by sector and its weight."""
    return _allocation(Tables(spark, root))


def sector_returns(spark: SparkSession, root: str) -> DataFrame:
    """Sector exposure beside the sector's move in the report week."""
    t = Tables(spark, root)
    return A.sector_returns(_allocation(t), t.sector_moves, C.REPORT_WEEK)


def sector_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How diversified each portfolio is across sectors."""
    return A.sector_concentration(_allocation(Tables(spark, root)))


def portfolio_top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's three best and worst positions by return."""
    return A.portfolio_top_movers(_valuation(Tables(spark, root)), 3)


def portfolio_dividend_income(spark: SparkSession, root: str) -> DataFrame:
    """Expected annual dividend income of each portfolio."""
    t = Tables(spark, root)
    return A.portfolio_dividend_income(_valuation(t), t.fundamentals)


def portfolio_grade_score(spark: SparkSession, root: str) -> DataFrame:
    """Value-weighted fundamentals grade of each portfolio."""
    t = Tables(spark, root)
    return A.portfolio_grade_score(_valuation(t), FU.overall_grade(t.fundamentals))


def holder_counts(spark: SparkSession, root: str) -> DataFrame:
    """How widely each security is held."""
    return A.holder_counts(Tables(spark, root).holdings)


def approx_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fast estimate of distinct holders per security."""
    return A.approx_holder_counts(Tables(spark, root).holdings)


def return_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of buy-and-hold returns across portfolios."""
    return A.return_percentiles(V.portfolio_totals(_valuation(Tables(spark, root))))


def _trend(t: Tables, first_week: str = C.TREND_FIRST_WEEK, last_week: str = C.TREND_LAST_WEEK) -> DataFrame:
    return A.weekly_trend(t.holdings, t.splits, t.prices, first_week, last_week)


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly portfolio value, P&L, change and moving average."""
    return _trend(Tables(spark, root))


def sector_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each portfolio's sector weights from the week before the report week to the report week."""
    t = Tables(spark, root)
    return A.sector_drift(t.holdings, t.securities, t.splits, t.prices, C.DRIFT_FROM_WEEK, C.REPORT_WEEK)


def weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """The weekly portfolio report for the report week."""
    t = Tables(spark, root)
    alloc = _allocation(t)
    trend = _trend(t, plus_days(C.REPORT_WEEK, -21), C.REPORT_WEEK)  # the weeks of its moving average
    return A.weekly_report(trend, A.sector_concentration(alloc),
                           A.sector_returns(alloc, t.sector_moves, C.REPORT_WEEK), C.REPORT_WEEK)


def holdings_validation(spark: SparkSession, root: str) -> DataFrame:
    """Holdings rows that cannot be trusted, with the reasons."""
    t = Tables(spark, root)
    return Q.holdings_validation(t.holdings, t.securities)


def name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Broker names matching neither vendor name."""
    t = Tables(spark, root)
    return Q.name_mismatch(t.holdings, t.securities)


def watchlist_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list rows that needed cleaning or are unusable."""
    t = Tables(spark, root)
    return Q.watchlist_cleanup(t.watchlist, t.securities)


def position_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each valued position's weight in its portfolio."""
    return A.position_weights(_valuation(Tables(spark, root)))


def security_weekly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Weekly split-consistent returns of every security over the trend weeks."""
    t = Tables(spark, root)
    return A.security_weekly_returns(t.securities, t.splits, t.prices, C.TREND_FIRST_WEEK, C.TREND_LAST_WEEK)


def data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs each security has before a report run."""
    t = Tables(spark, root)
    return Q.data_coverage(t.securities, t.splits, t.prices, t.fundamentals, t.benefit_pages, t.fetch_errors)
