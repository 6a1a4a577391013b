"""Keeping current rows from a stream of deliveries.

Each micro-batch is reduced to one row per key and appended to a plain Parquet
table. Reading takes, per key, the row with the largest ordering tuple (for
example the latest ``fetched_at``, then the latest ``received_at``). That rule does
not depend on arrival order, so a late, older delivery never replaces a newer
row, an exact re-delivery changes nothing, and a micro-batch that is replayed
after a failure gives the same rows.

The table grows with what is delivered. To shorten it, write what
``CurrentRows.read`` returns to a new folder and go on from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger.operators.common import latest_per_key
from kabuledger.plans.session import read_if_present


class CurrentRows(NamedTuple):
    """What identifies a row of a table, and by what the current one is chosen."""

    keys: Sequence[str]
    order: Sequence[str]

    def append(self, batch: DataFrame, table: str) -> None:
        """Add the latest row per key of ``batch`` to the table at ``table``."""
        latest_per_key(batch, self.keys, self.order).write.mode("append").parquet(table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The current row of every key."""
        return latest_per_key(spark.read.parquet(table), self.keys, self.order)


#: The latest snapshot of each security, and the latest delivery of each daily bar.
FUNDAMENTALS = CurrentRows(["code"], ["fetched_at", "received_at", "price"])
BARS = CurrentRows(["code", "bar_date"], ["received_at", "close"])


def append_new(rows: DataFrame, table: str, keys: Sequence[str], part: str) -> None:
    """Append the rows whose key is not in ``table`` yet; a replayed batch adds nothing twice.

    ``part`` is a coarse column that follows from the key, such as a year. The table is partitioned by
    it and only the batch's own partitions are searched.
    """
    spark = rows.sparkSession
    current = read_if_present(spark, table)
    if current is not None:
        parts = [r[0] for r in rows.select(part).distinct().collect()]
        seen = current.where(F.col(part).isin(parts)).select(*keys)
        rows = rows.join(seen, list(keys), "left_anti")
    rows.write.mode("append").partitionBy(part).parquet(table)
