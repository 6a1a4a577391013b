"""How far buy-and-hold portfolios have fallen from an earlier high, week by week.

Weekly values are additive: a new week needs the value of one original share of each code in the week before and the
bars since then, nothing older. ``jobs.weekly_values`` keeps both in tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuledger.config import PERIOD_START
from kabuledger.functions.timecols import day, instant, plus_days
from kabuledger.operators.prices import merged_daily_bars
from kabuledger.operators.splits import split_events, valid_ratio
from kabuledger.plans.joins import dealt_by, lookup_join


def share_values(prices: DataFrame, splits: DataFrame, weeks: Sequence[str], before: DataFrame | None = None, since: str = PERIOD_START[:10]) -> DataFrame:
    """Per code, what one share held on ``since`` is worth in each of ``weeks`` (dates a week apart): an array ``values``.

    A week takes the last bar with a positive close up to its date, and the valid splits up to that bar. ``before``
    has ``code`` and ``share_value`` of the week before the first; only later bars are read then, and other
    codes left out. Without it all earlier bars are read, and codes without a bar by the first week left out.
    """
    upto = prices.where(F.col("ts") < F.lit(instant(plus_days(weeks[-1], 1))))
    if before is not None:
        upto = upto.where(F.col("ts") >= F.lit(instant(plus_days(weeks[0], -6))))
    bars = merged_daily_bars(upto, columns=["close"]).where(F.col("close") > 0)
    week = F.greatest(F.lit(0), F.ceil(F.date_diff("bar_date", day(weeks[0])) / 7)).cast("int")
    last = bars.groupBy("code", week.alias("k")).agg(F.max(F.struct("bar_date", "close")).alias("bar"))
    valid = split_events(splits).where(valid_ratio("ratio")).select("code", F.to_date("ex_local").alias("ex_date"), "ratio").where(F.col("ex_date") >= day(since))
    events = valid.groupBy("code").agg(F.collect_list(F.struct("ex_date", "ratio")).alias("events"))
    until = F.filter(F.coalesce("events", F.array()), lambda e: e["ex_date"] <= F.col("bar.bar_date"))
    worth = F.aggregate(until, F.col("bar.close").cast("double"), lambda value, e: value * e["ratio"])
    known = last.join(events, "code", "left").select("code", "k", worth.alias("value"))
    if before is not None:
        known = known.join(before, "code", "left_semi").unionByName(before.select("code", F.lit(-1).alias("k"), F.col("share_value").alias("value")))
    per_code = known.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("k", "value"))).alias("known"))
    latest = lambda k: F.try_element_at(F.filter("known", lambda row: row["k"] <= k), F.lit(-1))["value"]
    return per_code.select("code", F.transform(F.sequence(F.lit(0), F.lit(len(weeks) - 1)), latest).alias("values")).where(F.get("values", F.lit(0)).isNotNull())


def weekly_values(held: DataFrame, values: DataFrame, weeks: Sequence[str]) -> DataFrame:
    """One row per portfolio for positions ``(portfolio_id, code, quantity)``: the first ``week`` and the ``totals`` (two decimals) of all.

    All weeks are summed side by side, so positions are not multiplied by their number. Positions are dealt out by portfolio
    before they meet the values, as rows with all weeks are many times as large.
    """
    joined = lookup_join(dealt_by(held, "portfolio_id"), values, ["code"], "inner", salt_by=["portfolio_id"])
    sums = joined.groupBy("portfolio_id").agg(*[F.expr(f"round(sum(cast(quantity as double) * values[{k}]), 2) as v{k}") for k in range(len(weeks))])
    return sums.select("portfolio_id", day(weeks[0]).alias("week"), F.array(*[f"v{k}" for k in range(len(weeks))]).alias("totals"))


_STRETCH = "struct<top: struct<value: double, day: int>, worst: struct<drawdown: double, week: date, peak: date>>"


def _drawdown(value: Column, top: Column) -> Column:
    return 100 * (F.try_divide(value, top["value"]) - 1)


def _fall(value: Column, week: Column, top: Column) -> Column:
    """What ``least`` ranks falls by: the deepest first, then the first week, then the first high."""
    return F.struct(_drawdown(value, top).alias("drawdown"), week.alias("week"), F.date_from_unix_date(-top["day"]).alias("peak"))


def _after_week(so_far: Column, now: Column) -> Column:
    """The highest week, the first of equal ones, and the worst fall of a stretch of weeks after one more."""
    top = F.greatest(so_far["top"], F.struct(now["value"].alias("value"), (-F.unix_date(now["week"])).alias("day")))
    return F.struct(top.alias("top"), F.least(so_far["worst"], _fall(now["value"], now["week"], top)).alias("worst")).cast(_STRETCH)


def _after_stretch(so_far: Column, now: Column) -> Column:
    """The same for all weeks up to a stretch. Its lowest week may have fallen deepest from an earlier high."""
    across = F.when(so_far["top"].isNotNull(), _fall(now["low"]["value"], now["low"]["week"], so_far["top"]))
    return F.struct(F.greatest(so_far["top"], now["found"]["top"]).alias("top"), F.least(so_far["worst"], now["found"]["worst"], across).alias("worst")).cast(_STRETCH)


def drawdowns(totals: DataFrame) -> DataFrame:
    """Per portfolio: its lowest drawdown in percent, when that fall began and ended, and the drawdown of the last week.

    All are null unless every week is above zero. ``totals`` has rows of ``weekly_values``, each for a stretch of weeks; of rows with the
    same first week the longest counts. Each is summed up where it is read, so the weeks themselves are not shuffled.
    """
    weeks = F.transform("totals", lambda value, k: F.struct(value.alias("value"), F.date_add("week", 7 * k).alias("week")))
    start = F.lit(None).cast(_STRETCH)
    stretch = F.struct(F.size("totals").alias("n"), F.array_min("weeks").alias("low"), F.element_at("totals", -1).alias("last"), F.aggregate("weeks", start, _after_week).alias("found"))
    stretches = totals.withColumn("weeks", weeks).select("portfolio_id", "week", stretch.alias("stretch"))
    once = dealt_by(stretches, "portfolio_id").groupBy("portfolio_id", "week").agg(F.max("stretch").alias("stretch"))
    all_of = once.groupBy("portfolio_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("week", "stretch"))), lambda s: s["stretch"]).alias("stretches"), F.min("stretch.low.value").alias("low"))
    found = all_of.where("low > 0").select("portfolio_id", F.aggregate("stretches", start, _after_stretch).alias("all"), F.element_at("stretches", -1)["last"].alias("last"))
    return found.select("portfolio_id", F.col("all.worst.drawdown").alias("max_drawdown_pct"), F.col("all.worst.peak").alias("peak_week"),
                        F.col("all.worst.week").alias("trough_week"), _drawdown(F.col("last"), F.col("all.top")).alias("drawdown_pct"))
