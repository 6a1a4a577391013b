"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabuledger.llm.texts import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair with the smallest node among a and its neighbours in ``pairs``."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(low, "a")


def _contract(edges: DataFrame) -> DataFrame:
    """Hang larger neighbours on the smallest one, then smaller neighbours likewise."""
    large = _with_smallest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    small = _with_smallest(large.distinct())
    return (
        small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(small.select("a", F.col("low").alias("b")))
        .where("a > b").distinct()
    )


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(a, b)`` edges between comparable nodes -> one row ``(node, root)`` per node with an edge.

    ``root`` is the smallest node reachable. Every round is two joins on the node
    and is written to the shared folder; the number of rounds grows with the
    logarithm of the longest chain. Nothing is collected but one count and one
    checksum a round. Repeated edges and self-links are allowed.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            break
        mark, current = now, stored(_contract(current), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
