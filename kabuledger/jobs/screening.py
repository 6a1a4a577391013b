"""Fundamentals and dividend-screen jobs over the landed tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger.operators import fundamentals as FU
from kabuledger.operators import screening as SC
from kabuledger.operators import valuation as V
from kabuledger.plans.joins import lookup_join
from kabuledger.plans.session import durable, scratch_folder
from kabuledger.sources.tables import Tables


def latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Current fundamentals row per security."""
    return FU.latest_fundamentals(Tables(spark, root).fundamentals).drop("received_at")


def dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Locally computed yield per snapshot beside the provider's figure."""
    return FU.yields(Tables(spark, root).fundamentals)


def yield_flags(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flags on each security's current dividend yield."""
    return FU.yield_flags(Tables(spark, root).fundamentals)


def metric_grades(spark: SparkSession, root: str) -> DataFrame:
    """Six fundamentals of each security graded S to D."""
    return FU.metric_grades(Tables(spark, root).fundamentals)


def overall_grade(spark: SparkSession, root: str) -> DataFrame:
    """Overall fundamentals score and grade per security."""
    return FU.overall_grade(Tables(spark, root).fundamentals)


def grade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose overall grade changed from the previous one."""
    return FU.grade_changes(Tables(spark, root).fundamentals)


def holdings_grades(spark: SparkSession, root: str) -> DataFrame:
    """Each held position with its security's overall grade."""
    t = Tables(spark, root)
    pos = V.positions(t.holdings).select("portfolio_id", "code", "base_value")
    grades = FU.overall_grade(t.fundamentals)
    j = lookup_join(pos, grades, ["code"], "left", salt_by=["portfolio_id"])
    return j.select("portfolio_id", "code", "base_value", "score", "grade",
                    F.coalesce("n_metrics", F.lit(0)).cast("int").alias("n_metrics"))


def extract_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Shareholder-benefit fields from each security's latest good page."""
    return SC.extract_benefits(Tables(spark, root).benefit_pages)


def _report(t: Tables) -> DataFrame:
    return SC.dividend_report(t.securities, t.fundamentals, t.benefit_pages)


def dividend_report(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide dividend and benefit table."""
    return _report(Tables(spark, root)).select(
        "code", "price", "yield_pct", "dps", "per", "pbr", "market_cap", "has_benefit", "benefit_text",
        "min_shares", "yield_flag")


def ranking_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether each security may enter each ranking."""
    return _report(Tables(spark, root)).select("code", "dividend_ok", "benefit_ok", "overall_ok")


def publication_class(spark: SparkSession, root: str) -> DataFrame:
    """Publication category of each security."""
    return _report(Tables(spark, root)).select("code", "yield_flag", "publication")


def rankings(spark: SparkSession, root: str) -> DataFrame:
    """Top-50 dividend, benefit and overall rankings."""
    return SC.rankings(_report(Tables(spark, root)), 50)


def dividend_screen(spark: SparkSession, root: str) -> DataFrame:
    """The dividend and benefit screen of every watch-list entry."""
    t = Tables(spark, root)
    return SC.dividend_screen(t.watchlist, t.fundamentals, t.benefit_pages)


def benefit_qualification(spark: SparkSession, root: str) -> DataFrame:
    """Whether each position holds enough shares after splits for the benefit."""
    t = Tables(spark, root)
    adj = V.adjusted_quantity(t.holdings, t.splits).where(F.col("adj_quantity").isNotNull())
    ben = SC.extract_benefits(t.benefit_pages).where(F.col("has_benefit")).select("code", "min_shares")
    j = lookup_join(adj, ben, ["code"], "inner", salt_by=["portfolio_id"])
    need = F.col("min_shares").cast("double")
    return j.select(
        "portfolio_id", "code", "adj_quantity", "min_shares",
        F.when(F.col("min_shares").isNotNull(), F.col("adj_quantity") >= need).alias("qualifies"),
        F.when(F.col("min_shares").isNotNull(), F.greatest(need - F.col("adj_quantity"), F.lit(0.0))).alias("shares_short"),
    )


def sector_peer_grades(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals of each security graded against its sector's peers, by bands that are kept as a table."""
    t = Tables(spark, root)
    values = durable(FU.with_sector(FU.metric_grades(t.fundamentals).drop("grade"), t.securities))
    folder = scratch_folder(spark, "peer-bands")
    FU.peer_bands(values).write.parquet(folder)
    return FU.sector_grades(values, spark.read.parquet(folder))


def benefit_changes(spark: SparkSession, root: str) -> DataFrame:
    """What became of each security's shareholder benefit from one stored page to the next."""
    t = Tables(spark, root)
    return SC.benefit_changes(t.benefit_pages, t.holdings)
