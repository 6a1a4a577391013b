"""Checks of hand-made inputs: transcribed holdings, broker names and watch lists.

Each check returns the rows that need attention with the reason, so the
caller can quarantine them and keep the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuledger.functions.text import clean_code, strip_all_space
from kabuledger.plans.joins import lookup_join

HOLDING_COLUMNS = ["portfolio_id", "account", "code", "name", "quantity", "base_value"]


def holdings_validation(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Distinct holdings rows with at least one issue, their copy count and sorted issues."""
    rows = holdings.groupBy(*HOLDING_COLUMNS).agg(F.count("*").alias("copies"))
    known = securities.select("code", F.lit(True).alias("_known"))
    j = lookup_join(rows, known, ["code"], "left", salt_by=["portfolio_id"])
    checks = [
        ("unknown_code", F.col("_known").isNull()),
        ("null_quantity", F.col("quantity").isNull()),
        ("nonpositive_quantity", F.col("quantity") <= 0),
        ("null_base_value", F.col("base_value").isNull()),
        ("zero_base_value", F.col("base_value") == 0),
        ("repeated", F.col("copies") > 1),
    ]
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    issues = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return (
        j.select(*HOLDING_COLUMNS, "copies", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def accepted_holdings(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Distinct holdings rows that passed every check, kept for valuation."""
    bad = holdings_validation(holdings, securities).select(*HOLDING_COLUMNS)
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"b.{c}")) for c in HOLDING_COLUMNS]
    rows = holdings.select(*HOLDING_COLUMNS).dropDuplicates()
    return rows.alias("h").join(bad.alias("b"), same, "left_anti")


def name_mismatch(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Broker names that match neither vendor name of the security, with their row counts."""
    named = holdings.select("code", strip_all_space("name").alias("holding_name")).where(F.col("holding_name").isNotNull())
    counts = named.groupBy("code", "holding_name").agg(F.count("*").alias("n_rows"))
    sec = securities.select("code", "short_name", "long_name")
    j = counts.join(sec, "code")
    differs = ~F.coalesce(F.col("holding_name") == F.col("short_name"), F.lit(False)) & ~F.coalesce(
        F.col("holding_name") == F.col("long_name"), F.lit(False))
    return j.where(differs).select("code", "holding_name", "short_name", "long_name", "n_rows")


def watchlist_cleanup(watchlist: DataFrame, securities: DataFrame) -> DataFrame:
    """Watch-list rows that are unknown, repeated in their list, or were reformatted.

    Repeats are found with the smallest ``ord`` per list and cleaned code
    (a grouped aggregate joined back), not with a window over a whole list.
    """
    rows = watchlist.select("list_id", "ord", "code", clean_code("code").alias("clean_code"))
    first = rows.groupBy("list_id", "clean_code").agg(F.min("ord").alias("_first"))
    known = securities.select(F.col("code").alias("clean_code"), F.lit(True).alias("_known"))
    j = rows.join(first, ["list_id", "clean_code"], "left").join(known, "clean_code", "left")
    issue = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col("ord") > F.col("_first"), "repeated")
        .when(F.col("clean_code") != F.col("code"), "reformatted")
    )
    return j.select("list_id", "ord", "code", "clean_code", issue.alias("issue")).where(F.col("issue").isNotNull())


def data_coverage(securities: DataFrame, splits: DataFrame, prices: DataFrame, fundamentals: DataFrame,
                  benefit_pages: DataFrame, fetch_errors: DataFrame) -> DataFrame:
    """Per security: which inputs the reports can use, before a run.

    Every count is a grouped aggregate per code joined to the securities, so
    the check scans each table once.
    """
    from kabuledger.operators.prices import nearest_bars

    near = nearest_bars(prices).select("code", F.lit(True).alias("has_target_bar"))
    n_splits = splits.select("code", "ex_ts", "ratio").dropDuplicates().groupBy("code").agg(F.count("*").alias("n_split_events"))
    fund = fundamentals.groupBy("code").agg(F.max("fetched_at").alias("latest_snapshot"))
    pages = benefit_pages.where(F.col("status") == 200).groupBy("code").agg(F.count("*").alias("n_good_pages"))
    errs = fetch_errors.groupBy("code").agg(F.count("*").alias("n_fetch_errors"))
    j = (
        securities.select("code").join(near, "code", "left").join(n_splits, "code", "left")
        .join(fund, "code", "left").join(pages, "code", "left").join(errs, "code", "left")
    )
    return j.select(
        "code",
        F.coalesce("has_target_bar", F.lit(False)).alias("has_target_bar"),
        F.coalesce("n_split_events", F.lit(0)).alias("n_split_events"),
        "latest_snapshot",
        F.coalesce("n_good_pages", F.lit(0)).alias("n_good_pages"),
        F.coalesce("n_fetch_errors", F.lit(0)).alias("n_fetch_errors"),
    )
