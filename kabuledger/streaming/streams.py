"""Restartable streams over landed delivery files.

Each function starts a Structured Streaming query over a folder of Parquet
files as they arrive, processes everything available, and stops
(``trigger(availableNow=True)``). Progress lives in ``checkpoint``, so the
next call reads only files that arrived since, and a run that died midway
resumes from its last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger.functions.timecols import local_date, local_time
from kabuledger.operators.common import latest_per_key
from kabuledger.operators.fundamentals import dividend_yield, yield_flag
from kabuledger.operators.screening import extract_benefits
from kabuledger.operators.splits import valid_ratio
from kabuledger.plans.session import durable
from kabuledger.sources.tables import SCHEMAS
from kabuledger.streaming.upsert import BARS, FUNDAMENTALS, append_new


def _source(spark: SparkSession, table: str, folder: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fundamentals_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int = 100) -> None:
    """Keep one current fundamentals row per code: latest ``fetched_at``, then ``received_at``, then price.

    ``upsert.FUNDAMENTALS.read`` returns them.
    """
    cols = ["code", "fetched_at", "received_at", "price", "dps", "market_cap", "per", "pbr", "roe",
            "yield_pct", "equity_ratio", "operating_margin"]

    def handle(batch: DataFrame, _batch_id: int) -> None:
        FUNDAMENTALS.append(batch.select(*cols), table)

    _run(_source(spark, "fundamentals", source, files_per_batch), handle, checkpoint)


def bar_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
               files_per_batch: int = 100) -> None:
    """Keep one current bar per code and market date: latest delivery, then larger close. ``upsert.BARS.read`` returns them."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("code", local_date("ts").alias("bar_date"), "close", "volume", "received_at")
        BARS.append(rows, table)

    _run(_source(spark, "prices", source, files_per_batch), handle, checkpoint)


def split_alerts(spark: SparkSession, source: str, holdings: DataFrame, table: str, checkpoint: str,
                 files_per_batch: int = 100) -> None:
    """Append one alert per newly delivered split event of a held security.

    The holder counts are computed once from the static holdings and kept
    in the checkpoint directory, so each micro-batch only joins to them.
    """
    holders = durable(holdings.groupBy("code").agg(F.countDistinct("portfolio_id").alias("n_portfolios")))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        ev = batch.where(F.col("ratio").isNotNull()).groupBy("code", "ex_ts", "ratio").agg(
            F.min("received_at").alias("first_received_at"))
        alerts = ev.join(holders, "code").select(
            "code", local_time("ex_ts").alias("ex_local"), "ratio", "n_portfolios",
            (~valid_ratio("ratio")).alias("is_anomalous"), "first_received_at",
        )
        append_new(alerts.withColumn("ex_year", F.year("ex_local")), table, ["code", "ex_local", "ratio"], "ex_year")

    _run(_source(spark, "splits", source, files_per_batch), handle, checkpoint)


#: What a refreshed snapshot adds to its key.
REFRESHED = ["yield_pct", "yield_flag", "has_benefit", "min_shares"]


def incremental_refresh(spark: SparkSession, source: str, benefit_pages: DataFrame, table: str,
                        checkpoint: str, files_per_batch: int = 100) -> None:
    """Screen arriving fundamentals snapshots: yield, outlier flag and benefit fields.

    Every micro-batch appends its rows with the measures they came from, without looking at earlier ones.
    ``read_refreshed`` returns one row per snapshot, that with the larger price, in whatever order they arrived.
    """
    benefits = durable(extract_benefits(benefit_pages).select("code", "has_benefit", "min_shares"))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        keys = ["code", "fetched_at", "received_at"]
        best = batch.groupBy(*keys).agg(F.max(F.struct("price", "dps")).alias("m"))
        y = dividend_yield(F.col("m.dps"), F.col("m.price"))
        rows = best.select(*keys, "m.price", "m.dps", y.alias("yield_pct")).withColumn("yield_flag", yield_flag("yield_pct"))
        rows = rows.join(benefits, "code", "left")
        rows.select(*keys, "price", "dps", *REFRESHED).write.mode("append").parquet(table)

    _run(_source(spark, "fundamentals", source, files_per_batch), handle, checkpoint)


def read_refreshed(spark: SparkSession, table: str) -> DataFrame:
    """One row per snapshot written by ``incremental_refresh``; repeats keep the larger price, then the larger dividend."""
    return latest_per_key(spark.read.parquet(table), ["code", "fetched_at", "received_at"], ["price", "dps"]).drop("price", "dps")
