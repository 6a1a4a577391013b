"""Daily price bars: merging re-deliveries, lookups by date, restatement and checks.

Bars arrive unadjusted for splits and may be re-delivered with a corrected
close. Every operator works on merged bars: per security and day, the row
with the latest ``received_at`` wins, then the larger close (a null close
lowest). Date-bounded operators put literal instant bounds on ``ts`` so the
Parquet scan skips row groups outside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.config import MARKET_ZONE, RATIO_HI, RATIO_LO, WINDOW_DAYS, CloseLookup
from kabuledger.functions.timecols import (
    DAY_MICROS, day, instant, instant_range, local_date, local_time, micros_between, plus_days, wall,
)
from kabuledger.operators.common import latest_per_key
from kabuledger.operators.splits import split_events, valid_ratio

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _needed(columns: list[str]) -> list[str]:
    return ["close"] + [c for c in columns if c != "close"]


def merge_bars_by_ts(prices: DataFrame, zone: str = MARKET_ZONE, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """One bar per ``(code, bar_ts)``: latest delivery, then larger close.

    Only ``columns`` (plus the close that breaks ties) are carried, so the
    Parquet scan reads nothing else.
    """
    rows = prices.select("code", local_time("ts", zone).alias("bar_ts"), *_needed(columns), "received_at")
    return latest_per_key(rows, ["code", "bar_ts"], ["received_at", "close"])


def price_history(prices: DataFrame, start: str, end: str, zone: str = MARKET_ZONE,
                  columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """Merged bars with market date in ``[start, end)``; the bounds reach the scan.

    Of prices stored by ``month`` (market months as ``yyyy-MM``), only the folders of these months are read.
    """
    scoped = prices.where(instant_range("ts", start, end, zone))
    if "month" in prices.columns:
        scoped = scoped.where(F.col("month").between(start[:7], end[:7]))
    return merge_bars_by_ts(scoped, zone, columns).select("code", "bar_ts", *columns)


def price_bar_merge(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """One current bar per ``(code, bar_date)`` with delivery count and a correction flag.

    ``corrected`` is true when the day's rows hold more than one distinct
    close, a null close counting as a value of its own.
    """
    rows = prices.select("code", local_date("ts", zone).alias("bar_date"), *BAR_COLUMNS, "received_at")
    winner = F.struct(
        F.col("received_at").alias("_r"), F.col("close").alias("_c"),
        *[F.col(c) for c in BAR_COLUMNS], F.col("received_at"),
    )
    agg = rows.groupBy("code", "bar_date").agg(
        F.max(winner).alias("_w"),
        F.count("*").alias("n_rows"),
        F.min("close").alias("_lo"), F.max("close").alias("_hi"),
        F.count_if(F.col("close").isNull()).alias("_nulls"),
        F.count("close").alias("_vals"),
    )
    corrected = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)) | ((F.col("_nulls") > 0) & (F.col("_vals") > 0))
    return agg.select(
        "code", "bar_date", *[F.col(f"_w.{c}").alias(c) for c in BAR_COLUMNS],
        F.col("_w.received_at").alias("received_at"), "n_rows", corrected.alias("corrected"),
    )


def merged_daily_bars(prices: DataFrame, zone: str = MARKET_ZONE, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """Current bar per ``(code, bar_date)`` without the bookkeeping columns."""
    rows = prices.select("code", local_date("ts", zone).alias("bar_date"), *_needed(columns), "received_at")
    return latest_per_key(rows, ["code", "bar_date"], ["received_at", "close"])


def nearest_bars(prices: DataFrame, lookup: CloseLookup = CloseLookup(), zone: str = MARKET_ZONE) -> DataFrame:
    """Per code with a candidate: the bar nearest the target within the window.

    Only bars in the scan range are read. The smallest absolute distance
    wins, the earlier bar on a tie; the close is not looked at, so it may
    be null or zero.
    """
    bars = price_history(prices, lookup.scan_start, lookup.scan_end, zone, ["close"])
    target = wall(lookup.target)
    dist = F.abs(micros_between(F.col("bar_ts"), target))
    cand = bars.select("code", "bar_ts", "close", dist.alias("dist")).where(F.col("dist") <= lookup.window_days * DAY_MICROS)
    best = cand.groupBy("code").agg(F.min(F.struct("dist", "bar_ts", "close")).alias("b"))
    return best.select("code", target.alias("target_ts"), F.col("b.bar_ts").alias("price_ts"), F.col("b.close").alias("close"))


def nearest_close(securities: DataFrame, prices: DataFrame, lookup: CloseLookup = CloseLookup(),
                  zone: str = MARKET_ZONE) -> DataFrame:
    """One row per security: target, chosen bar time and its close (null when none)."""
    best = nearest_bars(prices, lookup, zone)
    return securities.select("code").join(best, "code", "left").select(
        "code", wall(lookup.target).alias("target_ts"), "price_ts", "close")


def restate_to_target(best: DataFrame, splits: DataFrame, window_days: int, target: str,
                      lo: float = RATIO_LO, hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """Put each chosen close on the share basis of the target time.

    A valid split between an earlier bar and the target divides the close by
    its ratio; one between the target and a later bar multiplies it. Only
    events within the lookup window can fall between, so the events are
    bounded to it before the join. Adds ``adj_close`` (double).
    """
    ev = (
        split_events(splits.where(instant_range(
            "ex_ts", plus_days(target, -window_days - 1), plus_days(target, window_days + 1), zone)), zone)
        .where(valid_ratio("ratio", lo, hi)).select("code", "ex_local", "ratio")
    )
    return restate_closes(best, ev)


def restate_closes(best: DataFrame, events: DataFrame) -> DataFrame:
    """``best`` with ``adj_close``: each close on the share basis of its own ``target_ts``.

    ``events`` holds valid splits as ``(code, ex_local, ratio)``. One between an earlier bar and its target divides the close by
    its ratio; one between the target and a later bar multiplies it.
    """
    ex, bar, target, ratio = F.col("e.ex_local"), F.col("b.price_ts"), F.col("b.target_ts"), F.col("e.ratio")
    between = (ex > F.least(bar, target)) & (ex <= F.greatest(bar, target))
    joined = best.alias("b").join(events.alias("e"), (F.col("b.code") == F.col("e.code")) & between, "left")
    product = lambda when: F.coalesce(F.product(F.when(when, ratio)), F.lit(1.0))
    grouped = joined.groupBy(*[F.col(f"b.{c}").alias(c) for c in best.columns]).agg(product(bar < target).alias("_div"), product(bar > target).alias("_mul"))
    return grouped.withColumn("adj_close", F.col("close").cast("double") / F.col("_div") * F.col("_mul")).drop("_div", "_mul")


def closes_near(targets: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS, zone: str = MARKET_ZONE) -> DataFrame:
    """The bar nearest each target time: ``code``, ``target_ts``, ``price_ts``, ``close``, one row per different target.

    ``targets`` has any number of ``(code, target_ts)`` rows, wall-clock times of the market. The nearest bar
    within ``window_days`` either way counts, the earlier one on a tie; bar and close are null if there is none. Time is
    cut into stretches of that length, so a target meets the bars of its own stretch and of the two beside it, never all of its code.
    """
    length = window_days * DAY_MICROS
    stretch = lambda ts: F.floor(micros_between(F.col(ts), wall("1970-01-01 00:00:00")) / length)
    bars = merge_bars_by_ts(prices, zone, ["close"]).select("code", "bar_ts", "close", stretch("bar_ts").alias("stretch"))
    own = stretch("target_ts")
    asked = targets.select("code", "target_ts").dropDuplicates().select("code", "target_ts", F.explode(F.array(own - 1, own, own + 1)).alias("stretch"))
    distance = F.abs(micros_between(F.col("bar_ts"), F.col("target_ts")))
    candidate = F.when(distance <= length, F.struct(distance.alias("distance"), "bar_ts", "close"))
    best = asked.join(bars, ["code", "stretch"], "left").groupBy("code", "target_ts").agg(F.min(candidate).alias("b"))
    return best.select("code", "target_ts", F.col("b.bar_ts").alias("price_ts"), F.col("b.close").alias("close"))


def adjusted_close(prices: DataFrame, splits: DataFrame, as_of: str, lo: float = RATIO_LO,
                   hi: float = RATIO_HI, zone: str = MARKET_ZONE) -> DataFrame:
    """Every merged bar restated to the share basis of ``as_of``.

    Valid events up to ``as_of`` are turned into per-code intervals
    ``[previous ex time, ex time)`` carrying the product of that event's and
    all later events' ratios; each bar falls in at most one interval, found
    by an equi-join on code plus a range condition.
    """
    bars = merge_bars_by_ts(prices, zone, ["close"]).select("code", "bar_ts", "close")
    ev = split_events(splits, zone).where(valid_ratio("ratio", lo, hi) & (F.col("ex_local") <= wall(as_of)))
    w = Window.partitionBy("code").orderBy("ex_local", "ratio")
    intervals = ev.select(
        "code",
        F.lag("ex_local").over(w).alias("from_ts"),
        F.col("ex_local").alias("to_ts"),
        F.product("ratio").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("cum"),
    )
    joined = bars.alias("b").join(
        intervals.alias("i"),
        (F.col("b.code") == F.col("i.code"))
        & (F.col("b.bar_ts") < F.col("i.to_ts"))
        & (F.col("i.from_ts").isNull() | (F.col("b.bar_ts") >= F.col("i.from_ts"))),
        "left",
    )
    return joined.select(
        F.col("b.code").alias("code"), F.col("b.bar_ts").alias("bar_ts"), F.col("b.close").alias("close"),
        (F.col("b.close").cast("double") / F.coalesce(F.col("i.cum"), F.lit(1.0))).alias("adj_close"),
    )


def missing_bars(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Calendar days inside a code's first-to-last bar range on which it has no bar.

    The calendar is every market date on which any code has a bar. Each code
    expands its own date range, keeps the calendar days by an equi-join and
    drops the days it has by an anti-join, so no range or cross join is needed.
    """
    dated = prices.select("code", local_date("ts", zone).alias("d")).dropDuplicates()
    calendar = dated.select("d").distinct()
    span = dated.groupBy("code").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    days = span.select("code", F.explode(F.sequence("first", "last")).alias("d"))
    trading = days.join(calendar, "d", "left_semi")
    return trading.join(dated, ["code", "d"], "left_anti").select("code", F.col("d").alias("missing_date"))


def stale_prices(securities: DataFrame, prices: DataFrame, target_date: str, stale_days: int = 5,
                 zone: str = MARKET_ZONE) -> DataFrame:
    """Per security: its last bar date on or before the target and why it may be stale."""
    upto = prices.where(F.col("ts") < F.lit(instant(plus_days(target_date, 1), zone)))
    last = upto.groupBy("code").agg(F.max(local_date("ts", zone)).alias("last_bar_date"))
    t = day(target_date)
    j = securities.select("code", "delisted_on").join(last, "code", "left")
    days_stale = F.datediff(t, F.col("last_bar_date"))
    return j.select(
        "code", "last_bar_date", days_stale.cast("int").alias("days_stale"),
        F.when(F.col("last_bar_date").isNull(), "no_bars")
        .when(F.col("delisted_on") <= t, "delisted")
        .when(days_stale > stale_days, "stale")
        .otherwise("fresh").alias("state"),
    )


def price_quality_flags(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """One row per (bar, issue) for merged bars that look wrong."""
    bars = merged_daily_bars(prices, zone)
    c, lo, hi = F.col("close"), F.col("low"), F.col("high")
    checks: list[tuple[str, Column]] = [
        ("null_close", c.isNull()),
        ("zero_close", c == 0),
        ("bad_range", lo > hi),
        ("close_outside", c.isNotNull() & (c != 0) & ((c < lo) | (c > hi))),
        ("null_volume", F.col("volume").isNull()),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        bars.select("code", "bar_date", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def usable_bars(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Merged daily bars with a non-null, non-zero close."""
    return (
        merged_daily_bars(prices, zone, ["close"])
        .where(F.col("close").isNotNull() & (F.col("close") != 0)).select("code", "bar_date", "close")
    )


def unrecorded_split_check(prices: DataFrame, splits: DataFrame, jump: float = 1.5,
                           zone: str = MARKET_ZONE) -> DataFrame:
    """Day-to-day close jumps by ``jump`` or more either way with no split event between."""
    bars = usable_bars(prices, zone)
    w = Window.partitionBy("code").orderBy("bar_date")
    steps = bars.select(
        "code", F.lag("bar_date").over(w).alias("prev_date"), "bar_date",
        F.lag("close").over(w).alias("prev_close"), "close",
    ).where(F.col("prev_date").isNotNull())
    steps = steps.withColumn("implied_ratio", F.col("prev_close").cast("double") / F.col("close").cast("double"))
    jumps = steps.where((F.col("implied_ratio") >= jump) | (F.col("implied_ratio") <= 1.0 / jump))
    ev = splits.where(F.col("ratio").isNotNull()).select("code", local_date("ex_ts", zone).alias("ex_date")).dropDuplicates()
    explained = (
        (F.col("j.code") == F.col("e.code"))
        & (F.col("e.ex_date") > F.col("j.prev_date")) & (F.col("e.ex_date") <= F.col("j.bar_date"))
    )
    return jumps.alias("j").join(ev.alias("e"), explained, "left_anti").select(
        "code", "prev_date", "bar_date", "prev_close", "close", "implied_ratio")


def split_price_check(prices: DataFrame, splits: DataFrame, tolerance: float = 0.25,
                      zone: str = MARKET_ZONE) -> DataFrame:
    """Each recorded split against the close move across its ex-date.

    Events and bars of a code are interleaved in one date-ordered window, so
    the last bar before and the first bar on or after each ex-date are found
    in a single pass without pairing every event with every bar.
    """
    bars = usable_bars(prices, zone).select(
        "code", F.col("bar_date").alias("d"), F.lit(1).alias("kind"), "close", F.lit(None).cast("double").alias("ratio"))
    ev = (
        splits.where(F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.abs("ratio") != float("inf")))
        .select("code", local_date("ex_ts", zone).alias("d"), "ratio").dropDuplicates()
        .select("code", "d", F.lit(0).alias("kind"), F.lit(None).cast("decimal(18,4)").alias("close"), "ratio")
    )
    # Both neighbours are running values, one in each direction: a frame that ends at the
    # last row would be evaluated anew for every row.
    w = Window.partitionBy("code").orderBy("d", "kind")
    back = Window.partitionBy("code").orderBy(F.desc("d"), F.desc("kind"))
    both = bars.unionByName(ev).select(
        "*",
        F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before_close"),
        F.last("close", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("after_close"),
    )
    checked = both.where((F.col("kind") == 0) & F.col("before_close").isNotNull() & F.col("after_close").isNotNull())
    implied = F.try_divide(F.col("before_close").cast("double"), F.col("after_close").cast("double"))
    rel = F.try_divide(implied, F.col("ratio")) - 1
    return checked.select(
        "code", F.col("d").alias("ex_date"), "ratio", "before_close", "after_close",
        implied.alias("implied_ratio"), rel.alias("rel_error"), (F.abs(rel) <= tolerance).alias("consistent"),
    )
