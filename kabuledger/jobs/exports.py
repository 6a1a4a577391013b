"""File outputs: spreadsheet TSV reports, saved-report round trips and chart tables.

Functions named ``write_*`` take an output folder that must not exist yet;
the others return a DataFrame and keep their files in a fresh folder under
the session's checkpoint directory.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger import config as C
from kabuledger.functions.text import fixed, or_missing
from kabuledger.functions.timecols import local_time
from kabuledger.jobs.market import REPORT_COLUMNS, _split_report
from kabuledger.jobs.portfolio import _valuation
from kabuledger.operators import analytics as A
from kabuledger.operators import prices as PR
from kabuledger.operators import quality as Q
from kabuledger.operators import reports as R
from kabuledger.operators import saved_report as SR
from kabuledger.operators import screening as SC
from kabuledger.operators import splits as S
from kabuledger.operators import valuation as V
from kabuledger.plans.joins import lookup_join
from kabuledger.plans.session import durable, scratch_folder
from kabuledger.sources.tables import Tables
from kabuledger.sources.tsv import BOM, SPLIT_REPORT_SCHEMA, tsv_export, tsv_scan


def _market_report(t: Tables) -> DataFrame:
    return R.market_split_report(t.securities, t.splits, t.prices, t.fetch_errors).select(*REPORT_COLUMNS)


def split_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the market-wide split report as TSV and return what a reader of the file sees."""
    folder = scratch_folder(spark, "split-report")
    tsv_export(_market_report(Tables(spark, root)), folder, C.SPLIT_REPORT_HEADERS, order_by=["code"])
    return tsv_scan(spark, folder, SPLIT_REPORT_SCHEMA, missing="")  # in this report N/A is a text, and may be a name


def parse_split_history(spark: SparkSession, root: str) -> DataFrame:
    """Split-history text of every security turned back into events."""
    t = Tables(spark, root)
    return SR.parse_split_history(S.split_history(t.securities, t.splits, t.fetch_errors))


def valuation_from_saved_report(spark: SparkSession, root: str) -> DataFrame:
    """Holdings valued from a saved split report, read back with its schema."""
    t = Tables(spark, root)
    folder = scratch_folder(spark, "saved-report")
    tsv_export(_market_report(t), folder, C.SPLIT_REPORT_HEADERS, order_by=["code"])
    saved = tsv_scan(spark, folder, SPLIT_REPORT_SCHEMA)
    return SR.valuation_from_report(t.holdings, saved)


def write_split_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """One TSV per watch list (rows in list order) and the run counts per list."""
    rep = durable(_split_report(Tables(spark, root)))
    tsv_export(rep, out, C.SPLIT_REPORT_HEADERS, order_by=["ord"], partition_by=["list_id"], columns=REPORT_COLUMNS)
    return R.run_summary(rep)


def write_split_report_files(spark: SparkSession, root: str, out: str) -> None:
    """One spreadsheet file per watch list under ``out``, rows in list order.

    A run writes ``run=<time>/list_id=<list>/`` and leaves earlier runs alone; ``read_report_files`` returns the
    files of the last one.
    """
    quoted = lambda c: F.when(F.col(c).rlike(r'[\t"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.coalesce(c, F.lit("")))
    rows = durable(_split_report(Tables(spark, root))).select("list_id", "ord", F.concat_ws("\t", *map(quoted, REPORT_COLUMNS)).alias("line"))
    heads = rows.select("list_id").distinct().select("list_id", F.lit(None).cast("long").alias("ord"), F.lit(BOM + "\t".join(C.SPLIT_REPORT_HEADERS)).alias("line"))
    lists = heads.unionByName(rows).repartition("list_id").sortWithinPartitions("list_id", F.col("ord").asc_nulls_first())
    lists.select("list_id", "line").write.mode("errorifexists").partitionBy("list_id").text(f"{out}/run={int(time.time() * 1000):015d}")


def read_report_files(spark: SparkSession, out: str) -> DataFrame:
    """The files of the last run: list, whole text and number of records after the header."""
    files = spark.read.option("basePath", out).text(f"{out}/run=*/list_id=*", wholetext=True)
    last = files.agg(F.max("run")).first()[0]
    # Cut at every quote, the parts are in turn outside and inside of quotes.
    outside = F.array_join(F.filter(F.split("value", '"'), lambda part, i: i % 2 == 0), "")
    breaks = F.length(outside) - F.length(F.replace(outside, F.lit("\n"), F.lit("")))
    return files.where(F.col("run") == last).select(F.col("list_id").cast("long").alias("list_id"), F.col("value").alias("content"), (breaks - 1).cast("long").alias("n_rows"))


def split_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Write one split-report file per watch list and return the files as a reader finds them."""
    folder = scratch_folder(spark, "split-report-files")
    write_split_report_files(spark, root, folder)
    return read_report_files(spark, folder)


def write_valuation_sheets(spark: SparkSession, root: str, out: str) -> None:
    """One valuation TSV per portfolio with the ten report headers."""
    t = Tables(spark, root)
    text = V.valuation_text(_valuation(t), "name", "quantity", "base_value")
    hist = S.split_history(t.securities, t.splits, t.fetch_errors).select("code", "history")
    # A security can be in a large share of all portfolios, so neither join hashes positions by code alone.
    known = lookup_join(text, hist, ["code"], salt_by=["portfolio_id"], lookup_rows=t.securities.count())
    sheet = (
        lookup_join(known, V.latest_remarks(t.remarks), ["code"], salt_by=["portfolio_id"])
        .select(
            "portfolio_id", "code", "name",
            or_missing(fixed("quantity", 6)).alias("quantity"),
            or_missing(fixed("base_value", 1)).alias("base_value"),
            F.coalesce("history", F.lit(C.NO_SPLITS)).alias("history"),
            "quantity_text", "value_text", "pnl_text", "pct_text",
            F.coalesce("note", F.lit("")).alias("note"),
        )
    )
    tsv_export(sheet, out, C.VALUATION_HEADERS, order_by=["code"], partition_by=["portfolio_id"],
               columns=["code", "name", "quantity", "base_value", "history", "quantity_text", "value_text",
                        "pnl_text", "pct_text", "note"])


def write_dividend_screens(spark: SparkSession, root: str, out: str) -> None:
    """One dividend-screen TSV per watch list, rows in list order."""
    t = Tables(spark, root)
    screen = SC.dividend_screen(t.watchlist, t.fundamentals, t.benefit_pages)
    tsv_export(screen, out, None, order_by=["ord"], partition_by=["list_id"],
               columns=[c for c in screen.columns if c not in ("list_id", "ord")])


def write_weekly_charts(spark: SparkSession, root: str, out: str) -> None:
    """The chart tables of the weekly report: sector allocation, sector returns and weekly trend."""
    t = Tables(spark, root)
    A.sector_allocation(_valuation(t), t.securities).write.mode("errorifexists").parquet(f"{out}/sector_allocation")
    alloc = spark.read.parquet(f"{out}/sector_allocation")
    A.sector_returns(alloc, t.sector_moves, C.REPORT_WEEK).write.mode("errorifexists").parquet(f"{out}/sector_returns")
    A.weekly_trend(t.holdings, t.splits, t.prices, C.TREND_FIRST_WEEK, C.TREND_LAST_WEEK) \
        .write.mode("errorifexists").partitionBy("week").parquet(f"{out}/weekly_trend")


def write_quarantine(spark: SparkSession, root: str, out: str) -> None:
    """Rejected holdings and suspect bars to quarantine tables; accepted holdings beside them."""
    t = Tables(spark, root)
    Q.holdings_validation(t.holdings, t.securities).write.mode("errorifexists").parquet(f"{out}/holdings_rejected")
    Q.accepted_holdings(t.holdings, t.securities).write.mode("errorifexists").parquet(f"{out}/holdings_accepted")
    PR.price_quality_flags(t.prices).write.mode("errorifexists").parquet(f"{out}/bars_flagged")


def write_prices_by_month(prices: DataFrame, out: str) -> None:
    """Daily bars in one folder per market month, of which ``price_history`` reads only those it needs."""
    by_month = prices.withColumn("month", F.date_format(local_time("ts"), "yyyy-MM"))
    by_month.repartition("month", F.pmod(F.xxhash64("code"), F.lit(16))).write.mode("errorifexists").partitionBy("month").parquet(out)


def merge_current_fundamentals(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Upsert the landed snapshots into the current fundamentals table keyed by code."""
    from kabuledger.streaming.upsert import FUNDAMENTALS

    cols = ["code", "fetched_at", "received_at", "price", "dps", "market_cap", "per", "pbr", "roe",
            "yield_pct", "equity_ratio", "operating_margin"]
    FUNDAMENTALS.append(Tables(spark, root).fundamentals.select(*cols), table)
    return FUNDAMENTALS.read(spark, table)


def merge_current_bars(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Upsert the landed bars into the current bar table keyed by code and market date."""
    from kabuledger.functions.timecols import local_date
    from kabuledger.streaming.upsert import BARS

    bars = Tables(spark, root).prices.select(
        "code", local_date("ts").alias("bar_date"), "open", "high", "low", "close", "volume", "received_at")
    BARS.append(bars, table)
    return BARS.read(spark, table)
