"""Provider fundamentals: current snapshot, dividend yield, outlier flags and grades.

Snapshots arrive monthly and sometimes late. The current row of a security
is the one with the latest ``fetched_at`` whatever its arrival time, so a
late older snapshot never overwrites a newer one. Grading maps six ratios to
S..D with fixed bands and averages the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabuledger.config import YIELD_BANDS
from kabuledger.operators.common import latest_per_key
from kabuledger.plans.joins import lookup_join

MEASURES = ["price", "dps", "market_cap", "per", "pbr", "roe", "yield_pct", "equity_ratio", "operating_margin"]

# Grade bands per metric: (metric, source column, higher_is_better, S/A/B/C thresholds).
# A lower-is-better metric earns the grade while below the threshold; a
# higher-is-better one from the threshold up; anything else is D.
GRADE_BANDS = [
    ("per", "per", False, (10.0, 15.0, 20.0, 30.0)),
    ("pbr", "pbr", False, (0.8, 1.2, 2.0, 4.0)),
    ("roe", "roe", True, (15.0, 10.0, 8.0, 5.0)),
    ("yield", "yield_pct", True, (4.0, 3.0, 2.0, 1.0)),
    ("equity_ratio", "equity_ratio", True, (70.0, 50.0, 35.0, 20.0)),
    ("operating_margin", "operating_margin", True, (20.0, 10.0, 5.0, 2.0)),
]
GRADES = ("S", "A", "B", "C")
POINTS = {"S": 5, "A": 4, "B": 3, "C": 2, "D": 1}
# Overall grade from mean points: S from 4.5, A from 3.5, B from 2.5, C from 1.5, else D.
OVERALL_CUTS = ((4.5, "S"), (3.5, "A"), (2.5, "B"), (1.5, "C"))


def snapshots(fundamentals: DataFrame) -> DataFrame:
    """One row per ``(code, fetched_at)``: the latest delivery, then the larger price."""
    return latest_per_key(
        fundamentals.select("code", "fetched_at", "received_at", *MEASURES),
        ["code", "fetched_at"], ["received_at", "price"],
    )


def latest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """The current snapshot per code and how many distinct snapshots it has."""
    cols = ["fetched_at", "received_at", *MEASURES]
    packed = F.struct(F.col("fetched_at").alias("_f"), F.col("received_at").alias("_r"),
                      F.col("price").alias("_p"), *[F.col(c) for c in cols])
    agg = fundamentals.groupBy("code").agg(F.max(packed).alias("_w"), F.countDistinct("fetched_at").alias("n_snapshots"))
    return agg.select("code", *[F.col(f"_w.{c}").alias(c) for c in cols], "n_snapshots")


def dividend_yield(dps: Column | str, price: Column | str) -> Column:
    """Yield in percent from dividend per share and price; null unless price > 0."""
    d = F.col(dps) if isinstance(dps, str) else dps
    p = F.col(price) if isinstance(price, str) else price
    return F.when((p > 0) & d.isNotNull(), d.cast("double") * 100.0 / p.cast("double"))


def yield_flag(y: Column | str, bands: tuple[float, float, float] = YIELD_BANDS) -> Column:
    """``exclude`` / ``suspect`` / ``check`` from the highest band down, else ``ok``; ``unknown`` for null."""
    y = F.col(y) if isinstance(y, str) else y
    check, suspect, exclude = bands
    return (
        F.when(y.isNull(), "unknown").when(y >= exclude, "exclude")
        .when(y >= suspect, "suspect").when(y >= check, "check").otherwise("ok")
    )


def yields(fundamentals: DataFrame) -> DataFrame:
    """Per ``(code, fetched_at)``: the locally computed yield beside the provider's figure."""
    snap = snapshots(fundamentals)
    return snap.select("code", "fetched_at", dividend_yield("dps", "price").alias("yield_pct"),
                       F.col("yield_pct").alias("provider_yield"))


def yield_flags(fundamentals: DataFrame, bands: tuple[float, float, float] = YIELD_BANDS) -> DataFrame:
    """Current yield per code with its outlier flag."""
    cur = latest_fundamentals(fundamentals)
    y = dividend_yield("dps", "price")
    return cur.select("code", y.alias("yield_pct"), yield_flag(y, bands).alias("yield_flag"))


def _ungraded(value: Column, metric: Column) -> Column:
    """Whether a value is missing or, for price ratios, says nothing because earnings or assets are not positive."""
    return value.isNull() | F.isnan(value) | (metric.isin("per", "pbr") & (value <= 0))


def _grade(value: Column, metric: str, higher_better: bool, cuts: tuple[float, ...]) -> Column:
    expr = None
    for g, cut in zip(GRADES, cuts):
        cond = value >= cut if higher_better else value < cut
        expr = F.when(cond, g) if expr is None else expr.when(cond, g)
    graded = expr.otherwise("D")
    return F.when(~_ungraded(value, F.lit(metric)), graded)


def metric_grades_of(snap: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and metric with the value and its grade (null when ungraded)."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(src).cast("double").alias("value"),
                 _grade(F.col(src).cast("double"), m, hb, cuts).alias("grade"))
        for m, src, hb, cuts in GRADE_BANDS
    ])).alias("g")
    return snap.select(*keys, stack).select(*keys, "g.metric", "g.value", "g.grade")


def points(grade: Column) -> Column:
    expr = None
    for g, p in POINTS.items():
        expr = F.when(grade == g, p) if expr is None else expr.when(grade == g, p)
    return expr


def overall_from_score(score: Column) -> Column:
    expr = None
    for cut, g in OVERALL_CUTS:
        expr = F.when(score >= cut, g) if expr is None else expr.when(score >= cut, g)
    return F.when(score.isNotNull(), expr.otherwise("D"))


def overall_of(grades: DataFrame, keys: list[str]) -> DataFrame:
    """Mean points of the graded metrics, the overall grade and how many were graded."""
    agg = grades.groupBy(*keys).agg(
        F.avg(points(F.col("grade")).cast("double")).alias("score"),
        F.count("grade").cast("int").alias("n_metrics"),
    )
    return agg.select(*keys, "score", overall_from_score(F.col("score")).alias("grade"), "n_metrics")


def metric_grades(fundamentals: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Six metric grades of each security's current snapshot, by the fixed bands or those of a table (see ``grade_by_bands``)."""
    graded = metric_grades_of(latest_fundamentals(fundamentals), ["code"])
    return graded if bands is None else grade_by_bands(graded.drop("grade"), bands).select("code", "metric", "value", "grade")


def overall_grade(fundamentals: DataFrame) -> DataFrame:
    """Overall score and grade of each security's current snapshot."""
    return overall_of(metric_grades(fundamentals), ["code"])


def grade_changes(fundamentals: DataFrame) -> DataFrame:
    """Snapshots whose overall grade differs from the code's previous snapshot.

    Each code's snapshots are ordered in a window per code; a security has
    one snapshot a month, so the window stays small.
    """
    snap = snapshots(fundamentals)
    overall = overall_of(metric_grades_of(snap, ["code", "fetched_at"]), ["code", "fetched_at"])
    w = Window.partitionBy("code").orderBy("fetched_at")
    seq = overall.select("code", "fetched_at", "score", "grade",
                         F.lag("grade").over(w).alias("prev_grade"), F.row_number().over(w).alias("_n"))
    return seq.where((F.col("_n") > 1) & ~F.col("grade").eqNullSafe(F.col("prev_grade"))).select(
        "code", "fetched_at", "prev_grade", "grade", "score")


BANDS_SCHEMA = "sector string, metric string, low double, high double, grade string"


def default_bands(spark: SparkSession) -> DataFrame:
    """The fixed bands as a table: a value from ``low`` up to, but not including, ``high`` gets the grade; a null bound is open."""
    rows = []
    for metric, _, higher_better, cuts in GRADE_BANDS:
        edges = [None, *(reversed(cuts) if higher_better else cuts), None]
        grades = reversed([*GRADES, "D"]) if higher_better else [*GRADES, "D"]
        rows += [(None, metric, low, high, grade) for low, high, grade in zip(edges, edges[1:], grades)]
    return spark.createDataFrame(rows, BANDS_SCHEMA)


def _group(sector: Column) -> Column:
    """A key for the sector that also stands for none."""
    return F.coalesce(F.concat(F.lit("="), sector), F.lit(""))


def grade_by_bands(values: DataFrame, bands: DataFrame) -> DataFrame:
    """``values`` with the ``grade`` of the band that holds each ``value``.

    ``bands`` has ``metric``, ``low``, ``high`` and ``grade``; if both tables have a ``sector``, each has its own bands, null
    included. Where bands overlap, the one that starts last counts; a value in a gap has no grade, nor has one that
    can't be graded. A metric's bands are few and travel as one array, so values are joined by key, not by range.
    """
    by = ["metric", *(["_group"] if "sector" in values.columns and "sector" in bands.columns else [])]
    keyed = lambda df: df.withColumn("_group", _group(F.col("sector"))) if "_group" in by else df
    packed = keyed(bands).groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("low", "high", "grade"))).alias("_bands"))
    value = F.col("value")
    holds = lambda band: (band["low"].isNull() | (value >= band["low"])) & (band["high"].isNull() | (value < band["high"]))
    joined = lookup_join(keyed(values), packed, by, "left", salt_by=[c for c in values.columns if c not in ("metric", "sector")])
    grade = F.try_element_at(F.filter("_bands", holds), F.lit(-1))["grade"]
    return joined.select(*values.columns, F.when(~_ungraded(value, F.col("metric")), grade).alias("grade"))


def band_faults(bands: DataFrame) -> DataFrame:
    """Gaps and overlaps between the bands of each sector and metric: ``fault``, from ``low`` to ``high`` (null: without end).

    A band that holds no value because its bounds are the wrong way round is reported as ``empty``.
    """
    bounds = bands.select("sector", "metric", F.coalesce("low", F.lit(float("-inf"))).alias("low"), F.coalesce("high", F.lit(float("inf"))).alias("high"))
    bad = F.col("low") >= F.col("high")
    window = Window.partitionBy("sector", "metric").orderBy("low", "high")
    reach = F.coalesce(F.max("high").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(float("-inf")))
    seen = bounds.where(~bad).select("*", reach.alias("reach"), F.lead("low").over(window).isNull().alias("is_last"))
    fault = lambda kind, low, high: F.struct(F.lit(kind).alias("fault"), low.alias("low"), high.alias("high"))
    low, reach, top = F.col("low"), F.col("reach"), F.greatest("reach", "high")
    between = F.when(low > reach, fault("gap", reach, low)).when(low < reach, fault("overlap", low, F.least("reach", "high")))
    after = F.when(F.col("is_last") & (top < float("inf")), fault("gap", top, F.lit(float("inf"))))
    faults = seen.select("sector", "metric", F.explode(F.array(between, after)).alias("f")).where("f is not null").select("sector", "metric", "f.*")
    empty = bounds.where(bad).select("sector", "metric", F.lit("empty").alias("fault"), "low", "high")
    open_ = lambda c: F.when(F.abs(c) < float("inf"), F.col(c)).alias(c)
    return faults.unionByName(empty).select("sector", "metric", "fault", open_("low"), open_("high"))


def with_sector(grades: DataFrame, securities: DataFrame) -> DataFrame:
    return lookup_join(grades, securities.select("code", "sector"), ["code"], "left", salt_by=["metric"])


def peer_bands(values: DataFrame) -> DataFrame:
    """Bands that grade each ``value`` by the share of its sector's values that are better: below a fifth is S, then A, B, C and D.

    Equal values count as one row with their number, so a sector's ranking takes as many rows as it has different values.
    """
    higher = [metric for metric, _, higher_better, _ in GRADE_BANDS if higher_better]
    usable = values.where(~_ungraded(F.col("value"), F.col("metric")))
    counted = usable.groupBy("sector", "metric", "value").agg(F.count("*").alias("n"))
    peers = Window.partitionBy("sector", "metric")
    worse_last = peers.orderBy(F.when(F.col("metric").isin(higher), -F.col("value")).otherwise(F.col("value")))
    better = F.coalesce(F.sum("n").over(worse_last.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fifth = F.floor(5 * F.col("better") / F.col("peers")).cast("int")
    ranked = counted.select("sector", "metric", "value", better.alias("better"), F.sum("n").over(peers).alias("peers"))
    starts = ranked.groupBy("sector", "metric", F.element_at(F.array(*map(F.lit, [*GRADES, "D"])), fifth + 1).alias("grade")).agg(F.min("value").alias("low"))
    upward = peers.orderBy("low")
    return starts.select("sector", "metric", F.when(F.lag("low").over(upward).isNotNull(), F.col("low")).alias("low"), F.lead("low").over(upward).alias("high"), "grade")


def sector_grades(values: DataFrame, bands: DataFrame) -> DataFrame:
    """Per code its sector, a grade for each metric by the sector's ``bands``, and the overall score and grade."""
    graded = grade_by_bands(values, bands)
    metrics = [metric for metric, *_ in GRADE_BANDS]
    wide = graded.groupBy("code", "sector").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("grade"))).alias(f"{m}_grade") for m in metrics],
        F.avg(points(F.col("grade")).cast("double")).alias("score"), F.count("grade").cast("int").alias("n_metrics"))
    return wide.select("code", "sector", *[f"{m}_grade" for m in metrics], "score", overall_from_score(F.col("score")).alias("grade"), "n_metrics")
