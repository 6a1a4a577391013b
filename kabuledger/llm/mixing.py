"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target over its size. Documents stand in a fixed order within their source;
expected copies are summed along it from one random offset, and a document is
taken once for each whole number its own share crosses. The copies of any run
of neighbours thus differ from their expectation by less than one, and since
the order is by length, the words taken come out close to the target too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.llm.texts import WORD, stored

#: Each length class of a source is cut into so many parts that are numbered on their own.
PARTS = 64


def _targets(totals: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """``(source, words)`` per source -> also ``target``.

    Shares go by weight. A source whose share is over ``most`` times its size is held there
    and the rest goes to the others. In order of size over weight, the held ones come first, so
    running sums tell which they are.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("long"))
    everything = Window.partitionBy()
    from_here = Window.orderBy(F.col("words") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(from_here), F.lit(0))
    held = weighted.withColumn("cap", most * F.col("words")).withColumn(
        "held", (F.sum("words").over(everything) - before("cap")) * F.col("weight")
        >= F.col("cap") * (F.sum("weight").over(everything) - before("weight")))
    left = F.sum("words").over(everything) - F.sum(F.when(F.col("held"), F.col("cap")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("held"), 0).otherwise(F.col("weight"))).over(everything)
    share = F.col("weight") * left.cast("double") / F.nullif(sharing, F.lit(0))
    return held.select("source", "words", F.when(F.col("held"), F.col("cap").cast("double")).otherwise(share).alias("target"))


def copies_to_take(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    seed: int = 42,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns the columns ``carry`` of every input row (all by default) as the struct ``row``, with ``size`` (its words; 0 for a
    null or blank text), ``source_size``, ``target`` (words wanted from its source) and
    ``copies`` (0 to ``most``). ``weights`` are dealt to the sources in code point order,
    over and over; null is a source of its own and comes last. Reruns give the same
    copies. Rows with the same id are separate documents; which of several
    identical rows is taken is open.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.lit(seed)).alias("draw"))
    sized = sized.select(
        "*", F.floor(32 * F.log2(F.col("size") + F.lit(1))).alias("length_class"), F.pmod("draw", F.lit(PARTS)).alias("part"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"))
    place = ["key", "length_class", "part"]
    counted = stored(sized.groupBy("source", *place).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "mix")
    targets = _targets(counted.groupBy("source").agg(F.sum("words").alias("words")), weights, most)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), F.col("words").alias("source_size"), "target")
    earlier = Window.partitionBy("key").orderBy("length_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(*place, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")).join(targets, "key")
    nth = F.col("start") + F.row_number().over(Window.partitionBy(*place).orderBy("size", "draw"))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(65536)) / 65536
    numbered = sized.join(starts, place).select("row", "size", "source_size", "target", nth.alias("nth"), rate.alias("rate"), offset.alias("offset"))
    crossed = F.floor(F.col("offset") + F.col("nth") * F.col("rate")) - F.floor(F.col("offset") + (F.col("nth") - 1) * F.col("rate"))
    return numbered.select("row", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the input's columns, each document repeated as often as it is taken."""
    taken = copies_to_take(docs, **settings).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
