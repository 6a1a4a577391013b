"""Resumable reports: work is committed in batches and a restart does only what is left.

The codes still to do are split into ``batches`` groups by a hash of the
code. Each group is computed as one Spark job and written to its own folder
under ``store`` (``run=<id>/batch=<n>``); a folder counts only once Spark
has committed it. A restart reads the committed rows, keeps the finished
ones and computes the remaining codes. Reading the store back keeps one row
per key, preferring a finished row and then the latest run, so retried rows
never appear twice.

``max_batches`` lets a caller bound one invocation (for example to fit a
maintenance window); the next invocation continues where it stopped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger.config import FETCH_FAILED
from kabuledger.jobs.market import REPORT_COLUMNS
from kabuledger.operators import reports as R
from kabuledger.operators import screening as SC
from kabuledger.plans.session import durable, read_if_present
from kabuledger.sources.tables import Tables

SCREEN_COLUMNS = ["list_id", "ord", "code", "yield_pct", "yield_flag", "has_benefit", "min_shares", "publication"]


def _committed(spark: SparkSession, store: str) -> DataFrame | None:
    return read_if_present(spark, f"{store}/run=*/batch=*", basePath=store)


def _of(codes: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The rows of each table that belong to ``codes``, so that finished codes are not aggregated again."""
    return [table.join(codes, "code", "left_semi") for table in tables]


def _new_run_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _run_batches(pending: DataFrame, keys: list[str], compute, store: str, batches: int,
                 max_batches: int | None) -> int:
    """Compute ``pending`` keys group by group; returns the number of groups written."""
    run = _new_run_id()
    tagged = pending.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(batches)))
    done = 0
    for g in range(batches):
        if max_batches is not None and done >= max_batches:
            break
        part = tagged.where(F.col("_group") == g).drop("_group")
        compute(part).write.mode("errorifexists").parquet(f"{store}/run={run}/batch={g}")
        done += 1
    return done


def resume_market_split_report(spark: SparkSession, root: str, store: str, batches: int = 8,
                               max_batches: int | None = None) -> int:
    """Continue the market-wide split report in ``store``; failed rows are retried."""
    t = Tables(spark, root)
    codes = R.pending_keys(t.securities.select("code"), _committed(spark, store), ["code"],
                           ~F.col("name").startswith(FETCH_FAILED))

    def compute(part: DataFrame) -> DataFrame:
        codes = durable(part.select("code").distinct())
        return R.code_report(part, *_of(codes, t.securities, t.splits, t.prices, t.fetch_errors)).select(*REPORT_COLUMNS)

    return _run_batches(codes, ["code"], compute, store, batches, max_batches)


def read_split_report_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per code from the store: a finished row if any, else the latest attempt."""
    rows = _committed(spark, store)
    ok = ~F.col("name").startswith(FETCH_FAILED)
    best = rows.groupBy("code").agg(F.max(F.struct(ok.alias("_ok"), F.col("run").alias("_run"),
                                                   *[F.col(c) for c in REPORT_COLUMNS[1:]])).alias("b"))
    return best.select("code", *[F.col(f"b.{c}").alias(c) for c in REPORT_COLUMNS[1:]])


def resume_dividend_screen(spark: SparkSession, root: str, store: str, batches: int = 8,
                           max_batches: int | None = None) -> int:
    """Continue the dividend screen in ``store``; entries with a written row are skipped."""
    t = Tables(spark, root)
    uni = R.pending_keys(R.watchlist_universe(t.watchlist), _committed(spark, store), ["list_id", "code"])

    def compute(part: DataFrame) -> DataFrame:
        codes = durable(part.select("code").distinct())
        rows = SC.screen_rows(codes, *_of(codes, t.fundamentals, t.benefit_pages))
        return part.join(rows, "code", "left").select(*SCREEN_COLUMNS)

    return _run_batches(uni, ["list_id", "code"], compute, store, batches, max_batches)


def read_dividend_screen_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per watch-list entry from the store (the first run that wrote it)."""
    rows = _committed(spark, store)
    first = rows.groupBy("list_id", "code").agg(
        F.min(F.struct(F.col("run").alias("_run"), *[F.col(c) for c in SCREEN_COLUMNS if c not in ("list_id", "code")])).alias("b"))
    return first.select("list_id", F.col("b.ord").alias("ord"), "code",
                        *[F.col(f"b.{c}").alias(c) for c in SCREEN_COLUMNS[3:]])
