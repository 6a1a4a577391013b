"""Stock-split events: cleaning, period filters, factors, labels and checks.

A split event says "from ``ex_ts`` on, one old share is ``ratio`` new
shares" (2 is a 1:2 split, 0.2 a 1:5 reverse split). The vendor feed
repeats deliveries, so every operator first reduces it to distinct
``(code, ex_ts, ratio)`` events. Ratios are never trusted blindly: a NaN or
a value outside ``[lo, hi]`` is a glitch that is flagged, not applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuledger.config import FETCH_FAILED, MARKET_ZONE, NO_SPLITS, RATIO_HI, RATIO_LO, Period
from kabuledger.functions.text import split_label
from kabuledger.functions.timecols import local_date, local_time, wall
from kabuledger.operators.common import coalesce_false


def valid_ratio(ratio: Column | str, lo: float = RATIO_LO, hi: float = RATIO_HI) -> Column:
    """True for a finite ratio within ``[lo, hi]``; false for NaN, out of range or null."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return coalesce_false(~F.isnan(r) & (r >= lo) & (r <= hi))


def split_events(splits: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Distinct ``(code, ex_ts, ratio)`` events with their wall-clock ex time ``ex_local``."""
    return (
        splits.select("code", "ex_ts", "ratio").dropDuplicates()
        .withColumn("ex_local", local_time("ex_ts", zone))
    )


def splits_in_range(events: DataFrame, period: Period = Period()) -> DataFrame:
    """Events whose wall-clock ex time lies in the period, both ends inclusive."""
    return events.where(F.col("ex_local").between(wall(period.start), wall(period.end)))


def split_anomalies(splits: DataFrame, lo: float = RATIO_LO, hi: float = RATIO_HI,
                    zone: str = MARKET_ZONE) -> DataFrame:
    """Every distinct event with ``is_anomalous`` for a null, NaN or out-of-range ratio."""
    ev = split_events(splits, zone)
    return ev.select("code", "ex_local", "ratio", (~valid_ratio("ratio", lo, hi)).alias("is_anomalous"))


def factors_by_code(events_in_period: DataFrame, lo: float = RATIO_LO, hi: float = RATIO_HI) -> DataFrame:
    """Per code with events: product of valid ratios, event count and anomaly flag.

    ``product`` is an ordinary aggregate, so it combines map-side and scales
    with the number of events.
    """
    ev = events_in_period.where(F.col("ratio").isNotNull())
    ok = valid_ratio("ratio", lo, hi)
    return ev.groupBy("code").agg(
        F.coalesce(F.product(F.when(ok, F.col("ratio"))), F.lit(1.0)).alias("factor"),
        F.count("*").cast("int").alias("n_events"),
        F.bool_or(~ok).alias("has_anomaly"),
    )


def split_factor(securities: DataFrame, splits: DataFrame, period: Period = Period(),
                 lo: float = RATIO_LO, hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """One row per security: ``factor`` (1.0 without events), ``n_events``, ``has_anomaly``."""
    per_code = factors_by_code(splits_in_range(split_events(splits, zone), period), lo, hi)
    return (
        securities.select("code").join(per_code, "code", "left")
        .select(
            "code",
            F.coalesce("factor", F.lit(1.0)).alias("factor"),
            F.coalesce("n_events", F.lit(0)).cast("int").alias("n_events"),
            coalesce_false(F.col("has_anomaly")).alias("has_anomaly"),
        )
    )


def split_labels(splits: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """The report label ``yyyy/MM 1:R`` of every distinct event with a ratio."""
    ev = split_events(splits, zone).where(F.col("ratio").isNotNull())
    return ev.select("code", "ex_local", "ratio", split_label("ex_local", "ratio").alias("label"))


def histories_by_code(events_in_period: DataFrame) -> DataFrame:
    """Per code with events: labels in ex-time then ratio order, joined by one space.

    The text needs every label of a code, so the labels are gathered per
    code; a security has at most a few dozen splits, so the group is small.
    """
    ev = events_in_period.where(F.col("ratio").isNotNull())
    labelled = ev.select("code", F.struct("ex_local", "ratio", split_label("ex_local", "ratio").alias("label")).alias("e"))
    return labelled.groupBy("code").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["label"]), " ").alias("history"),
        F.count("*").cast("int").alias("n_events"),
    )


def error_flags(fetch_errors: DataFrame) -> DataFrame:
    """Per code: whether the name, split or price fetch of the collector failed."""
    return fetch_errors.groupBy("code").agg(
        F.bool_or(F.col("stage") == "name").alias("name_failed"),
        F.bool_or(F.col("stage") == "splits").alias("splits_failed"),
        F.bool_or(F.col("stage") == "prices").alias("prices_failed"),
    )


def split_history(securities: DataFrame, splits: DataFrame, fetch_errors: DataFrame,
                  period: Period = Period(), zone: str = MARKET_ZONE) -> DataFrame:
    """One row per security: history text and status found / none / failed."""
    hist = histories_by_code(splits_in_range(split_events(splits, zone), period))
    failed = error_flags(fetch_errors).where("splits_failed").select("code", F.lit(True).alias("failed"))
    j = securities.select("code").join(hist, "code", "left").join(failed, "code", "left")
    is_failed = coalesce_false(F.col("failed"))
    return j.select(
        "code",
        F.when(is_failed, F.lit(FETCH_FAILED)).otherwise(F.coalesce("history", F.lit(NO_SPLITS))).alias("history"),
        F.when(is_failed, F.lit("failed")).when(F.col("history").isNull(), F.lit("none")).otherwise(F.lit("found")).alias("split_status"),
        F.when(is_failed, F.lit(0)).otherwise(F.coalesce("n_events", F.lit(0))).cast("int").alias("n_events"),
    )


def split_conflicts(splits: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Security-days whose events disagree on the ratio, with the distinct ratios."""
    ev = (
        splits.where(F.col("ratio").isNotNull())
        .select("code", local_date("ex_ts", zone).alias("ex_date"), "ratio").dropDuplicates()
    )
    return (
        ev.groupBy("code", "ex_date")
        .agg(F.array_sort(F.collect_list("ratio")).alias("ratios"), F.count("*").alias("_n"))
        .where(F.col("_n") >= 2).drop("_n")
    )


def split_calendar(splits: DataFrame, lo: float = RATIO_LO, hi: float = RATIO_HI,
                   zone: str = MARKET_ZONE) -> DataFrame:
    """Monthly split activity: events, forward and reverse splits, securities affected."""
    ev = split_events(splits, zone).where(valid_ratio("ratio", lo, hi))
    return (
        ev.withColumn("month", F.trunc(F.to_date("ex_local"), "month"))
        .groupBy("month").agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("ratio") > 1).alias("n_forward"),
            F.count_if(F.col("ratio") < 1).alias("n_reverse"),
            F.countDistinct("code").alias("n_codes"),
        )
    )


def local_times(splits: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Distinct ``(code, ex_ts)`` with the wall-clock time and date in ``zone``."""
    ev = splits.select("code", "ex_ts").dropDuplicates()
    return ev.select("code", "ex_ts", local_time("ex_ts", zone).alias("ex_local"),
                     local_date("ex_ts", zone).alias("ex_date"))
