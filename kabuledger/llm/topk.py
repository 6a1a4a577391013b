"""Exact top-k inner products by aggregation of sorted lists without random access.

The vectors of a block form one list per dimension: pairs of vector and
component, sorted by component. A query reads every list in sequence, from the
end that adds most to its score. Each pair read is added to its vector's score;
what is not read yet is no better than the last pair read and no worse than the
list's far end, which bounds every score from above and below. Reading stops
when few vectors can still reach the k-th best lower bound, and only theirs are
resolved to final scores.

Every task holds one block and reads the queries from the shared folder, so no
vector is copied or shuffled per query. Blocks are independent: a query's best
are the best of its blocks' best.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.llm.texts import open_folder, stored
from kabuledger.plans.session import scratch_folder

#: Vectors that a task is given to search, and queries read at a time.
BLOCK_ROWS, QUERY_ROWS = 8192, 1024

#: Shares of the lists after which the bounds are compared.
DEPTHS = (1 / 16, 1 / 4, 1 / 2, 5 / 8, 3 / 4, 7 / 8, 1.0)

#: Reading stops when no more than this share of the vectors can qualify.
FEW = 0.2


class SortedLists:
    """The lists of one block of vectors: two per dimension, by falling and by rising component.

    ``order`` holds the vectors and ``gain`` how far each component is from the list's far end.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        rising = np.argsort(vectors.T, axis=1, kind="stable")
        values = np.take_along_axis(vectors.T, rising, 1).astype(float)
        self.ends = values[:, [0, -1]]
        self.order = np.concatenate([rising[:, ::-1], rising])
        self.gain = np.concatenate([values[:, ::-1] - values[:, :1], values[:, -1:] - values])

    def qualified(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, float]:
        """Vectors that can be among the query's best ``k``, and the share of the lists read to tell; ``own`` take no part."""
        used, n = np.flatnonzero(query), self.order.shape[1]
        weights, places = np.abs(query[used]).astype(float), np.arange(len(used))[:, None]
        lists = used + len(query) * (query[used] < 0)
        slack = 1e-6 * len(query) * (weights @ np.abs(self.ends[used]).max(1, initial=0))  # sums are rounded
        lower = np.full(n, query[used] @ self.ends[used, (query[used] < 0).astype(int)])
        unread, read = np.ones((len(used), n), np.float32), 0
        for share in DEPTHS:
            until = ceil(share * n)
            seen = self.order[lists, read:until]
            lower += np.bincount(seen.ravel(), (self.gain[lists, read:until] * weights[:, None]).ravel(), n)
            unread[places, seen] = 0
            read = until
            upper = lower + (weights * self.gain[lists, until - 1]).astype(np.float32) @ unread
            rivals = np.delete(lower, own)
            least = np.partition(rivals, -k)[-k] if len(rivals) > k else -np.inf
            open_ = upper >= least - slack
            open_[own] = False
            if open_.sum() <= max(FEW * n, 2 * k):
                break
        return np.flatnonzero(open_), share


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lists: SortedLists, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(query id, vector id, score)``, as arrays, of each query's best ``k`` vectors of a block."""
    for query_id, query in zip(query_ids, queries):
        rows, _ = lists.qualified(query, k, np.flatnonzero(ids == query_id))
        scores = vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        yield np.full(len(best), query_id), ids[rows[best]], scores[best]


def _table(codes: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    lengths = codes.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(codes), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = codes.flatten().to_numpy(zero_copy_only=False)
    return table


def top_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Components count as ``floor(scale * x)``, so scores are whole numbers; ties go to the smaller
    id. ``queries`` has the same two columns; a vector is not compared with its own id.
    Vectors that are null or empty, hold a null or a non-finite component, or have no
    id take no part. Of rows that repeat an id, the smallest vector counts. Shorter vectors count as
    filled up with zeros. Scores must fit a long.
    """
    def coded(df: DataFrame) -> DataFrame:
        fit = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & fit).groupBy(F.col(vec_id).cast("bigint").alias("id"))
            .agg(F.min(F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))).alias("codes")))

    rows, asked = stored(coded(vectors), "vectors"), scratch_folder(vectors.sparkSession, "queries")
    coded(queries).write.parquet(asked)
    size = rows.agg(F.count("id").alias("rows"), F.max(F.size("codes")).alias("width")).first()
    longest = vectors.sparkSession.read.schema(rows.schema).parquet(asked).agg(F.max(F.size("codes"))).first()[0]
    width = max(size.width or 0, longest or 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, block = batch.column(0).to_numpy(), _table(batch.column(1), width)
            lists = SortedLists(block)
            files, folder = open_folder(asked)
            for part in ds.dataset(folder, filesystem=files, format="parquet").to_batches(columns=["id", "codes"], batch_size=QUERY_ROWS):
                found = list(best_of_block(part.column(0).to_numpy(), _table(part.column(1), width), ids, block, lists, k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, ceil(size.rows / BLOCK_ROWS))
    found = rows.repartition(parts, "id").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
