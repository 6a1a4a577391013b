"""Joining a large fact table to a small per-key lookup without skew.

Positions are skewed by security code: one code can sit in a large share of
all portfolios. A plain shuffle join on ``code`` would send all of those rows
to one task. ``lookup_join`` therefore

* broadcasts the lookup when its row count, measured before the join, is
  within ``max_broadcast_rows`` and that count times the schema's row width
  plus the measured bytes of its texts is within ``max_broadcast_bytes``
  (so the broadcast size is proven, not assumed), and
* otherwise salts the join: every lookup row is replicated into
  ``salt_buckets`` copies and each fact row picks one copy by a hash of its
  own columns. A hot key is then spread over ``salt_buckets`` tasks. The
  salt is a deterministic hash, so a retried task reproduces the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32

#: Rows that one task gets of a table dealt out by key, and the most it gets to keep the number of tasks at ``UNSORTED_TASKS``.
ROWS_PER_TASK, MOST_PER_TASK = 200_000, 2_000_000

#: Up to this many tasks, Spark writes rows to them as they come; for more it first gathers and sorts a whole input
#: split in memory, spilling what does not fit (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_TASKS = 200


def row_width(schema: T.StructType) -> int:
    """Rough bytes per row: fixed widths for scalars, 32 for strings, 8 elements for arrays and maps."""
    def width(dt: T.DataType) -> int:
        if isinstance(dt, T.StructType):
            return sum(width(f.dataType) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return 8 * width(dt.elementType)
        if isinstance(dt, T.MapType):
            return 8 * (width(dt.keyType) + width(dt.valueType))
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return 32
        if isinstance(dt, T.DecimalType):
            return 8 if dt.precision <= 18 else 16
        if isinstance(dt, (T.BooleanType, T.ByteType)):
            return 1
        if isinstance(dt, (T.ShortType,)):
            return 2
        if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
            return 4
        return 8
    return width(schema)


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    try:
        return int(df.sparkSession.conf.get(key, str(default)))
    except Exception:
        return default


def measured(df: DataFrame) -> tuple[int, int]:
    """Rows and rough bytes of ``df``; texts count with the bytes they have."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    n, *lengths = df.agg(F.count("*"), *[F.sum(F.octet_length(F.col(f"`{c}`"))) for c in texts]).first()
    return n, n * row_width(df.schema) + sum(length or 0 for length in lengths)


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` shuffled once so that those with equal ``key`` are in one task; groupings by it and other columns need no more shuffles.

    For keys with few rows each, such as portfolios. The number of tasks follows the rows, so a task's memory is bounded.
    """
    n = rows.count()
    return rows.repartition(max(min(1 + n // ROWS_PER_TASK, UNSORTED_TASKS), 1 + n // MOST_PER_TASK), key)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str] | None = None,
    lookup_rows: int | None = None,
    max_broadcast_rows: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup holding at most one row per ``on`` key.

    ``lookup_rows`` may pass a known upper bound of the lookup's rows (for
    example the number of securities for a per-code table); otherwise the
    lookup is counted. ``salt_by`` names fact columns that spread a hot key
    (default: all other fact columns).
    """
    on = list(on)
    if max_broadcast_rows is None:
        max_broadcast_rows = _conf_int(facts, "spark.kabuledger.broadcastMaxRows", DEFAULT_MAX_BROADCAST_ROWS)
    if salt_buckets is None:
        salt_buckets = _conf_int(facts, "spark.kabuledger.saltBuckets", DEFAULT_SALT_BUCKETS)
    max_bytes = _conf_int(facts, "spark.kabuledger.broadcastMaxBytes", DEFAULT_MAX_BROADCAST_BYTES)
    n, size = measured(lookup) if lookup_rows is None else (lookup_rows, lookup_rows * row_width(lookup.schema))
    if n <= max_broadcast_rows and size <= max_bytes:
        return facts.join(F.broadcast(lookup), on, how)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        return facts.join(lookup, on, how)
    spread = list(salt_by) if salt_by else [c for c in facts.columns if c not in on]
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salt_buckets)))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    return salted_facts.join(salted_lookup, on + ["_salt"], how).drop("_salt")
