"""Market-data jobs: split reports, split and price checks over the landed tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kabuledger import config as C
from kabuledger.operators import prices as PR
from kabuledger.operators import reports as R
from kabuledger.operators import splits as S
from kabuledger.sources.tables import Tables

REPORT_COLUMNS = ["code", "name", "history", "close"]


def security_universe(spark: SparkSession, root: str) -> DataFrame:
    """The ordered, de-duplicated codes of each watch list."""
    return R.watchlist_universe(Tables(spark, root).watchlist).select("list_id", "code", "ord")


def security_master(spark: SparkSession, root: str) -> DataFrame:
    """Name metadata of the securities on any watch list."""
    t = Tables(spark, root)
    return R.security_master(t.securities, t.watchlist)


def resolve_name(spark: SparkSession, root: str) -> DataFrame:
    """Display name of each security."""
    return R.display_names(Tables(spark, root).securities)


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct split events of the watch-listed securities."""
    t = Tables(spark, root)
    return R.watchlisted_split_events(t.splits, t.watchlist)


def splits_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Split events inside the report period."""
    ev = S.split_events(Tables(spark, root).splits)
    return S.splits_in_range(ev).select("code", "ex_local", "ratio")


def split_label(spark: SparkSession, root: str) -> DataFrame:
    """Report label of every split event."""
    return S.split_labels(Tables(spark, root).splits)


def split_history(spark: SparkSession, root: str) -> DataFrame:
    """Per security: split labels of the period as one text, with a status."""
    t = Tables(spark, root)
    return S.split_history(t.securities, t.splits, t.fetch_errors)


def split_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per security: product of the period's split ratios and an anomaly flag."""
    t = Tables(spark, root)
    return S.split_factor(t.securities, t.splits)


def split_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Split events with implausible ratios flagged."""
    return S.split_anomalies(Tables(spark, root).splits)


def split_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Security-days whose split events disagree on the ratio."""
    return S.split_conflicts(Tables(spark, root).splits)


def split_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly split activity of the market."""
    return S.split_calendar(Tables(spark, root).splits)


def local_time(spark: SparkSession, root: str) -> DataFrame:
    """Split timestamps as exchange wall-clock time and date."""
    return S.local_times(Tables(spark, root).splits)


def nearest_close(spark: SparkSession, root: str) -> DataFrame:
    """Close on the target date, else the nearest bar within the window."""
    t = Tables(spark, root)
    return PR.nearest_close(t.securities, t.prices)


def close_text(spark: SparkSession, root: str) -> DataFrame:
    """Nearest close rendered as report text."""
    t = Tables(spark, root)
    return R.close_texts(t.securities, t.prices)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated bars of the lookup's date range."""
    return PR.price_history(Tables(spark, root).prices, C.PRICE_SCAN_START, C.PRICE_SCAN_END)


def price_bar_merge(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per security and trading day."""
    return PR.price_bar_merge(Tables(spark, root).prices)


def price_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Suspect daily bars, one row per issue."""
    return PR.price_quality_flags(Tables(spark, root).prices)


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Trading days without a bar inside each security's active range."""
    return PR.missing_bars(Tables(spark, root).prices)


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Securities without a current price at the report date, and why."""
    t = Tables(spark, root)
    return PR.stale_prices(t.securities, t.prices, C.TARGET[:10])


def unrecorded_split_check(spark: SparkSession, root: str) -> DataFrame:
    """Price jumps that look like an unrecorded split."""
    t = Tables(spark, root)
    return PR.unrecorded_split_check(t.prices, t.splits)


def split_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded splits checked against the price move across the ex-date."""
    t = Tables(spark, root)
    return PR.split_price_check(t.prices, t.splits)


def adjusted_close(spark: SparkSession, root: str) -> DataFrame:
    """Every close restated to the share basis of the as-of date."""
    t = Tables(spark, root)
    return PR.adjusted_close(t.prices, t.splits, C.TARGET)


def _split_report(t: Tables) -> DataFrame:
    return R.split_report(t.watchlist, t.securities, t.splits, t.prices, t.fetch_errors)


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Per watch-list entry: name, split history and close text."""
    return _split_report(Tables(spark, root)).select("list_id", "ord", *REPORT_COLUMNS)


def market_split_report(spark: SparkSession, root: str) -> DataFrame:
    """The split report for every security of the market."""
    t = Tables(spark, root)
    return R.market_split_report(t.securities, t.splits, t.prices, t.fetch_errors).select(*REPORT_COLUMNS)


def failure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder rows of securities whose price fetch failed."""
    return R.failure_rows(Tables(spark, root).fetch_errors)


def securities_with_splits(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list report rows that have splits."""
    return R.securities_with_splits(_split_report(Tables(spark, root))).select("list_id", "ord", *REPORT_COLUMNS)


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Watch-list entries whose whole row failed, with the message."""
    t = Tables(spark, root)
    return R.error_report(t.watchlist, t.fetch_errors)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one split-report run per watch list."""
    return R.run_summary(_split_report(Tables(spark, root)))


def input_order(spark: SparkSession, root: str) -> DataFrame:
    """Each list's codes in list order with a dense position."""
    return R.input_order(Tables(spark, root).watchlist)


def exchange_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Vendor symbol of each security."""
    return R.exchange_symbol(Tables(spark, root).securities)
