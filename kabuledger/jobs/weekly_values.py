"""A store of weekly portfolio values that later runs extend, and the drawdown report on it.

``<store>/values`` holds the portfolios' values by week, one row per portfolio and run, ``<store>/shares`` what one original share of
each code was worth in the last week of each run. A run computes the missing weeks only, from the newest ``shares`` and the bars since
then. It writes ``shares`` last, so an interrupted run is repeated; readers take weeks that were written twice once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger import config as C
from kabuledger.operators import drawdown as D
from kabuledger.operators import valuation as V
from kabuledger.operators.analytics import fridays
from kabuledger.plans.joins import lookup_join
from kabuledger.plans.session import durable, read_if_present, scratch_folder
from kabuledger.sources.tables import Tables


def countable_positions(t: Tables) -> DataFrame:
    """Every position, with its quantity null if a doubtful split or a missing quantity keeps it out."""
    valuation = V.hold_valuation(t.holdings, t.splits, t.prices)
    return valuation.select("portfolio_id", "code", F.when(F.col("status") != "split_anomaly", F.col("quantity")).alias("quantity"))


def extend_weekly_values(spark: SparkSession, store: str, t: Tables, positions: DataFrame, last_week: str, first_week: str = C.DRAWDOWN_FIRST_WEEK) -> list[str]:
    """Add the weeks up to ``last_week`` that ``store`` lacks; returns them."""
    shares = read_if_present(spark, f"{store}/shares")
    done = shares.agg(F.max("week")).first()[0].isoformat() if shares is not None else ""
    missing = [week for week in fridays(first_week, last_week) if week > done]
    if missing:
        before = shares.where(F.col("week") == done).select("code", "share_value") if done else None
        values = durable(D.share_values(t.prices, t.splits, missing, before))
        held = positions.where(F.col("quantity").isNotNull())
        D.weekly_values(held, values, missing).write.mode("append").option("compression", "zstd").parquet(f"{store}/values")
        latest = values.select("code", F.element_at("values", -1).alias("share_value"), F.lit(missing[-1]).cast("date").alias("week"))
        latest.write.mode("append").parquet(f"{store}/shares")
    return missing


def drawdown_report(spark: SparkSession, store: str, positions: DataFrame) -> DataFrame:
    """The deepest fall of every portfolio from an earlier high over the stored weeks, and how many positions they leave out."""
    priced = spark.read.parquet(f"{store}/shares").select("code", F.lit(True).alias("priced")).distinct()
    known = lookup_join(positions, priced, ["code"], "left", salt_by=["portfolio_id"])
    left_out = known.groupBy("portfolio_id").agg(F.count_if(F.col("quantity").isNull() | F.col("priced").isNull()).alias("n_left_out"))
    return left_out.join(D.drawdowns(spark.read.parquet(f"{store}/values")), "portfolio_id", "left").select(
        "portfolio_id", "max_drawdown_pct", "peak_week", "trough_week", "drawdown_pct", "n_left_out")


def portfolio_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """The deepest fall of each buy-and-hold portfolio from an earlier high, from stored weekly values."""
    t, store = Tables(spark, root), scratch_folder(spark, "weekly-values")
    countable_positions(t).write.option("compression", "zstd").parquet(f"{store}/positions")
    positions = spark.read.parquet(f"{store}/positions")
    extend_weekly_values(spark, store, t, positions, C.TREND_LAST_WEEK)
    return drawdown_report(spark, store, positions)
