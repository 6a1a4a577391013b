"""Working from a saved split report instead of the event tables.

A saved report carries split history as text (``2018/09 1:0.2 2024/06 1:5``)
and the close as one-decimal text. These operators turn that text back into
events and value holdings from it, as when the report is the only record
handed on. The text keeps six significant digits and drops the day, so
values are close to, not identical with, valuation from the event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuledger.config import FETCH_FAILED, NO_SPLITS, RATIO_HI, RATIO_LO
from kabuledger.operators.common import coalesce_false
from kabuledger.operators.valuation import VALUED, positions
from kabuledger.plans.joins import lookup_join

_LABEL = r"(\d{4})/(\d{2}) 1:(\S+)"


def parse_split_history(report: DataFrame) -> DataFrame:
    """One row per label of each found history: 1-based ``seq``, ``month`` and ``ratio``."""
    found = report.where(~F.col("history").isin(NO_SPLITS, FETCH_FAILED) & F.col("history").isNotNull())
    labels = found.select("code", F.posexplode(F.regexp_extract_all("history", F.lit(_LABEL), 0)).alias("pos", "label"))
    return labels.select(
        "code",
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.make_date(F.regexp_extract("label", _LABEL, 1).cast("int"), F.regexp_extract("label", _LABEL, 2).cast("int"),
                    F.lit(1)).alias("month"),
        F.regexp_extract("label", _LABEL, 3).try_cast("double").alias("ratio"),
    )


def report_factors(report: DataFrame, lo: float = RATIO_LO, hi: float = RATIO_HI) -> DataFrame:
    """Per report row: factor from the parsed ratios, anomaly flag, parsed close and history state."""
    events = parse_split_history(report)
    ok = coalesce_false(~F.isnan("ratio") & (F.col("ratio") >= lo) & (F.col("ratio") <= hi))
    per_code = events.groupBy("code").agg(
        F.product("ratio").alias("factor"), F.bool_or(~ok).alias("has_anomaly"))
    close = F.when(F.col("close").isNotNull() & (F.col("close") != "N/A"), F.col("close").try_cast("decimal(18,1)"))
    return report.join(per_code, "code", "left").select(
        "code",
        F.coalesce("factor", F.lit(1.0)).alias("factor"),
        coalesce_false(F.col("has_anomaly")).alias("has_anomaly"),
        close.alias("close_num"),
        (F.col("history").isNull() | (F.col("history") == FETCH_FAILED)).alias("no_history"),
    )


def valuation_from_report(holdings: DataFrame, report: DataFrame, report_rows: int | None = None) -> DataFrame:
    """Value every position from a saved report's history and close text."""
    marks = report_factors(report)
    j = lookup_join(positions(holdings), marks, ["code"], "left", salt_by=["portfolio_id"], lookup_rows=report_rows)
    status = (
        F.when(coalesce_false(F.col("no_history")) | F.col("factor").isNull(), "no_history")
        .when(coalesce_false(F.col("has_anomaly")), "split_anomaly")
        .when(F.col("quantity").isNull(), "no_quantity")
        .when(F.col("close_num").isNull(), "no_price")
        .otherwise(VALUED)
    )
    valued = status == VALUED
    adj_q = F.when(valued, F.col("quantity").cast("double") * F.col("factor"))
    value = adj_q * F.col("close_num").cast("double")
    pnl = value - F.col("base_value").cast("double")
    pct = F.when(F.col("base_value") != 0, 100.0 * pnl / F.col("base_value").cast("double"))
    return j.select("portfolio_id", "code", status.alias("status"), adj_q.alias("adj_quantity"),
                    value.alias("value"), pnl.alias("pnl"), pct.alias("pnl_pct"))
