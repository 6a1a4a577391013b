"""Dense positions inside groups without gathering a group into one task.

``row_number()`` over a window partitioned by the group needs every row of a
group in one task. Here the rows are range-partitioned by (group, order), so
a large group is cut into ordered chunks spread over many tasks. Each chunk
numbers its own rows, a small table of chunk sizes gives each chunk's offset
within its group, and position = offset + local number. The cut rows are
written to the checkpoint folder first: cut anew, they could fall into other chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.plans.joins import lookup_join
from kabuledger.plans.session import durable


def dense_positions(df: DataFrame, group: str, order: Sequence[str], name: str = "position",
                    chunks: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, 3 … within each ``group`` in ``order`` (ties broken by the order columns)."""
    order = list(order)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = durable(df.repartitionByRange(n, group, *order).withColumn("_chunk", F.spark_partition_id()))
    local_w = Window.partitionBy(group, "_chunk").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = local.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = lookup_join(local, offsets, [group, "_chunk"], "left", salt_by=order)
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_chunk", "_local", "_offset")
