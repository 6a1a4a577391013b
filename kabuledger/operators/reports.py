"""The split report: name, split history and close for each security on a watch list.

Per security the report shows its display name, the labels of its splits
in the period and its close on the target date, rendered as text. A fetch
failure recorded for a security never stops the report: a failed price
fetch turns that security's whole row into a placeholder, a failed name or
split lookup only its own field.

Everything is computed once per code (names, histories, closes and error
flags are each one row per code) and joined to the watch-list rows at the
end, so a code that sits on many lists is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuledger.config import FETCH_FAILED, MARKET_ZONE, MISSING, NO_SPLITS, SYMBOL_SUFFIX, UNKNOWN_NAME, CloseLookup, Period
from kabuledger.functions.text import clean_code, close_text, resolve_name
from kabuledger.operators.common import coalesce_false
from kabuledger.operators.prices import nearest_bars
from kabuledger.operators.splits import error_flags, histories_by_code, split_events, splits_in_range
from kabuledger.plans.ordering import dense_positions


def watchlist_universe(watchlist: DataFrame) -> DataFrame:
    """One row per ``(list_id, code)`` with the cleaned code and its smallest ``ord``."""
    cleaned = watchlist.select("list_id", "ord", clean_code("code").alias("code")).where(F.col("code") != "")
    return cleaned.groupBy("list_id", "code").agg(F.min("ord").alias("ord"))


def listed_codes(watchlist: DataFrame) -> DataFrame:
    """Distinct cleaned codes that appear on any watch list."""
    return watchlist_universe(watchlist).select("code").distinct()


def security_master(securities: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Name metadata of the securities that appear on any watch list."""
    return securities.join(listed_codes(watchlist), "code", "left_semi").select(
        "code", "long_name", "short_name", "sector")


def display_names(securities: DataFrame) -> DataFrame:
    """One row per security with its display name."""
    return securities.select("code", resolve_name("code", "long_name", "short_name").alias("name"))


def watchlisted_split_events(splits: DataFrame, watchlist: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Distinct split events of securities on any watch list, on the wall-clock axis."""
    return (
        split_events(splits.join(listed_codes(watchlist), "code", "left_semi"), zone)
        .select("code", "ex_local", "ratio")
    )


def code_report(codes: DataFrame, securities: DataFrame, splits: DataFrame, prices: DataFrame,
                fetch_errors: DataFrame, period: Period = Period(), lookup: CloseLookup = CloseLookup(),
                zone: str = MARKET_ZONE) -> DataFrame:
    """The report row of each distinct code in ``codes``.

    Columns: code, name, history, close (text), plus ``failed`` (the price
    fetch failed) and ``with_splits`` (history is neither none nor failed).
    """
    hist = histories_by_code(splits_in_range(split_events(splits, zone), period)).select("code", "history")
    best = nearest_bars(prices, lookup, zone).select("code", F.col("close").alias("close_num"))
    errs = error_flags(fetch_errors)
    sec = securities.select("code", "long_name", "short_name", F.lit(True).alias("_known"))
    j = (
        codes.select("code").join(sec, "code", "left").join(hist, "code", "left")
        .join(best, "code", "left").join(errs, "code", "left")
    )
    failed = coalesce_false(F.col("prices_failed"))
    unknown = F.concat(F.lit(UNKNOWN_NAME + "("), F.col("code"), F.lit(")"))
    name = (
        F.when(failed, F.concat(F.lit(FETCH_FAILED + "("), F.col("code"), F.lit(")")))
        .when(coalesce_false(F.col("name_failed")) | F.col("_known").isNull(), unknown)
        .otherwise(resolve_name("code", "long_name", "short_name"))
    )
    history = (
        F.when(failed | coalesce_false(F.col("splits_failed")), F.lit(FETCH_FAILED))
        .otherwise(F.coalesce("history", F.lit(NO_SPLITS)))
    )
    close = F.when(failed, F.lit(MISSING)).otherwise(close_text("close_num"))
    out = j.select("code", name.alias("name"), history.alias("history"), close.alias("close"), failed.alias("failed"))
    return out.withColumn("with_splits", ~F.col("history").isin(NO_SPLITS, FETCH_FAILED))


def market_split_report(securities: DataFrame, splits: DataFrame, prices: DataFrame, fetch_errors: DataFrame,
                        period: Period = Period(), lookup: CloseLookup = CloseLookup(),
                        zone: str = MARKET_ZONE) -> DataFrame:
    """The split report for every security of the market."""
    return code_report(securities.select("code"), securities, splits, prices, fetch_errors, period, lookup, zone)


def split_report(watchlist: DataFrame, securities: DataFrame, splits: DataFrame, prices: DataFrame,
                 fetch_errors: DataFrame, period: Period = Period(), lookup: CloseLookup = CloseLookup(),
                 zone: str = MARKET_ZONE) -> DataFrame:
    """One report row per watch-list entry ``(list_id, code)`` with its ``ord``."""
    uni = watchlist_universe(watchlist)
    rows = code_report(uni.select("code").distinct(), securities, splits, prices, fetch_errors, period, lookup, zone)
    return uni.join(rows, "code", "left").select("list_id", "ord", "code", "name", "history", "close", "failed", "with_splits")


def failure_rows(fetch_errors: DataFrame) -> DataFrame:
    """Placeholder report rows for codes whose price fetch failed, with the error count."""
    return (
        fetch_errors.where(F.col("stage") == "prices").groupBy("code").agg(F.count("*").alias("n_errors"))
        .select(
            "code",
            F.concat(F.lit(FETCH_FAILED + "("), F.col("code"), F.lit(")")).alias("name"),
            F.lit(FETCH_FAILED).alias("history"), F.lit(MISSING).alias("close"), "n_errors",
        )
    )


def securities_with_splits(report: DataFrame) -> DataFrame:
    """Report rows whose history is neither none nor failed."""
    return report.where("with_splits")


def error_report(watchlist: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Watch-list entries whose whole row failed, one row per distinct error message."""
    errs = fetch_errors.where(F.col("stage") == "prices").groupBy("code", "message").agg(F.count("*").alias("n"))
    return watchlist_universe(watchlist).join(errs, "code").select("list_id", "code", "message", "n")


def run_summary(report: DataFrame) -> DataFrame:
    """Per watch list: rows, succeeded, failed and rows with splits."""
    return report.groupBy("list_id").agg(
        F.count("*").alias("total"),
        F.count_if(~F.col("failed")).alias("succeeded"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_if(F.col("with_splits")).alias("with_splits"),
    )


def input_order(watchlist: DataFrame) -> DataFrame:
    """Each list's codes in list order with a dense 1-based position, sorted for output.

    Positions are computed over range-partitioned chunks of each list, so a
    very long list is numbered by many tasks.
    """
    uni = watchlist_universe(watchlist)
    return dense_positions(uni, "list_id", ["ord", "code"]).select("list_id", "code", "ord", "position").orderBy(
        "list_id", "position")


def exchange_symbol(securities: DataFrame, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Vendor symbol of each security: the code followed by the exchange suffix."""
    return securities.select("code", F.concat(F.col("code"), F.lit(suffix)).alias("symbol"))


def close_texts(securities: DataFrame, prices: DataFrame, lookup: CloseLookup = CloseLookup(),
                zone: str = MARKET_ZONE) -> DataFrame:
    """Per security: the nearest close and its report text."""
    best = nearest_bars(prices, lookup, zone).select("code", "close")
    return securities.select("code").join(best, "code", "left").select("code", "close", close_text("close").alias("close_text"))


def pending_keys(universe: DataFrame, previous: DataFrame | None, keys: list[str],
                 finished: Column | None = None) -> DataFrame:
    """Keys of ``universe`` without a finished row in ``previous`` (all keys when there is none)."""
    if previous is None:
        return universe
    done = previous if finished is None else previous.where(finished)
    return universe.join(done.select(*keys).distinct(), keys, "left_anti")


def resume_pending(previous: DataFrame, fresh: DataFrame, keys: list[str], finished: Column | None = None) -> DataFrame:
    """Finished rows of an earlier run, and fresh rows for every other key.

    A restart computes ``fresh`` only for :func:`pending_keys`; combining the
    two gives the same rows as an uninterrupted run, one per key.
    """
    done = previous if finished is None else previous.where(finished)
    new = fresh.join(done.select(*keys).distinct(), keys, "left_anti")
    return done.unionByName(new)
