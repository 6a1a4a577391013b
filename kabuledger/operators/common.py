"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Written as a grouped ``max`` over a struct that leads with the ordering
    columns, so Spark combines map-side before the shuffle and a key with
    many rows never lands whole in one task. A null sorts lowest in each
    ordering column; the remaining columns break exact ties, so the winner
    does not depend on input order.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def coalesce_false(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))
