"""Whitening of embeddings with an exactly counted covariance.

Components are taken as whole numbers and centred, then squares are added up: of every dimension, and of
the sum of every pair of dimensions. As (a + b)^2 - a^2 - b^2 = 2ab, differences of these variances are
the covariances. Every total is a whole number, so the result depends neither on
the order of the rows nor on how they lie in partitions. Only totals by pair reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabuledger.llm.texts import stored

#: Vectors that a task takes at a time.
ROWS_AT_ONCE = 2048

_TOTALS = "a int, b int, total decimal(38,0)"


def whole_numbers(embedding: str, scale: int, width: int) -> Column:
    """Components as ``floor(scale * x)``, filled up with zeros to ``width``."""
    codes = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.concat(codes, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(embedding)))


def _tables(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, each with its vectors as a table of whole numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, width)


def _safe(table: np.ndarray, largest: int) -> np.ndarray:
    """The table as doubles if totals up to ``largest`` are exact in them, else as Python's whole numbers."""
    return table.astype(float if largest < 2**53 else object)


def _peak(table: np.ndarray) -> int:
    return max(int(table.max(initial=0)), -int(table.min(initial=0)))


def _totals(fit: DataFrame, width: int, of_table: Callable[[np.ndarray], np.ndarray], pairs: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Exact totals over all rows: each task adds up its own, Spark adds up the tasks'."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), object)
        for _, table in _tables(batches, 0, width):
            total += np.array([int(t) for t in of_table(table)], object)
        a, b = zip(*pairs)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["a", "b", "total"])

    summed = fit.select("x").mapInArrow(add, _TOTALS).groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r["a"], r["b"]): int(r["total"]) for r in summed.collect()}  # one row per pair of dimensions


def squares(table: np.ndarray) -> np.ndarray:
    """Totals of the squares of every dimension, then of the sum of every pair, first dimension first."""
    columns = np.ascontiguousarray(_safe(table, 4 * _peak(table) ** 2 * len(table)).T)
    sums = [columns, *(columns[i] + columns[i + 1:] for i in range(len(columns) - 1))]
    return np.concatenate([(s * s).sum(axis=1) if s.dtype == object else np.einsum("ij,ij->i", s, s) for s in sums])


class Fit(NamedTuple):
    """What whitening needs: ``n`` vectors, the whole number next to each mean, what is left of each sum, and the axes."""

    n: int
    centre: np.ndarray
    rest: np.ndarray  #: sum of the vectors less ``n * centre``
    axes: np.ndarray  #: a unit eigenvector per column, over the root of its eigenvalue
    explained: list[float]


def fit_axes(fit: DataFrame, width: int, components: int) -> Fit:
    """Mean, covariance and its first eigenvectors over the vectors in ``x``."""
    n = fit.count() if width else 0
    single = [(i, i) for i in range(width)]
    sums = _totals(fit, width, lambda t: _safe(t, _peak(t) * len(t)).sum(axis=0), single) if n else {}
    total = [sums.get(s, 0) for s in single]
    centre = [(2 * s + n) // (2 * n) if n else 0 for s in total]
    rest = [s - n * c for s, c in zip(total, centre)]
    shift = np.array(centre, np.int64)
    pairs = single + [(i, j) for i in range(width) for j in range(i + 1, width)]
    square = _totals(fit, width, lambda t: squares(t - shift), pairs) if n else {}
    cov = np.zeros((width, width))
    for a, b in square:
        product = square[a, a] if a == b else (square[a, b] - square[a, a] - square[b, b]) // 2
        cov[a, b] = cov[b, a] = (n * product - rest[a] * rest[b]) / n**2
    values, vectors = np.linalg.eigh(cov)
    least = np.trace(cov) * width * np.finfo(float).eps
    chosen = [i for i in range(width - 1, -1, -1) if values[i] > least][:components]
    return Fit(n, shift, np.array(rest, object), vectors[:, chosen] / np.sqrt(values[chosen]), [float(values[i] / np.trace(cov)) for i in chosen])


def project(rows: DataFrame, fit: Fit) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (a value per component) of each row ``(key, x)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, mean, constant = fit.n, (fit.rest / fit.n).astype(float), int((fit.rest**2).sum())
        for part, table in _tables(batches, 1, len(fit.centre)):
            centred = table - fit.centre
            peak = _peak(centred)
            square = (_safe(centred, peak**2 * table.shape[1]) ** 2).sum(axis=1)
            cross = _safe(centred, peak * n * table.shape[1]) @ _safe(fit.rest, peak * n * table.shape[1])
            # (n*x - S)^2 = (n*z - rest)^2 for z = x - centre
            deviation = [Decimal(n * n * int(s) - 2 * n * int(c) + constant) for s, c in zip(square, cross)]
            whitened = (centred - mean) @ fit.axes
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))], ["key", "deviation", "whitened"])

    return rows.select("key", "x").mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of each vector.

    Components count as ``x = floor(scale * c)``, which must fit a long. The mean and the covariance are those of the ``n``
    distinct vectors, so copies don't weigh more. ``deviation`` is the sum over dimensions of ``(n * x - S)^2``
    for their sum ``S``, exactly. ``whitened`` has variance 1 along each eigenvector, in order of falling
    eigenvalue; ``explained`` is that eigenvalue's share of all variance. ``identity_error`` is the largest absolute entry
    of the measured covariance of ``whitened`` less the identity.

    Vectors that are null or hold a null or non-finite component take no part. Shorter vectors count as filled up with
    zeros. Null ids are kept, and repeated rows each give a result. Directions without variance are left out, so
    a table with less than two distinct vectors gives no rows.
    """
    fits = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where(fits).select(F.col(vec_id).alias("key"), F.col(embedding).alias("embedding"))
    width = clean.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = clean.select("key", whole_numbers("embedding", scale, width).alias("x"))
    distinct = stored(rows.groupBy("x").agg(F.lit(0).alias("key")), "distinct-vectors")
    fit = fit_axes(distinct, width, components)
    axes = range(len(fit.explained))
    if axes:
        seen = project(distinct, fit)
        pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) - float(a == b)) for a in axes for b in axes if a <= b]
        error = max(seen.agg(*pairs).first())
    else:
        rows, error = rows.limit(0), 0.0
    each = F.posexplode(F.arrays_zip("whitened", F.array(*map(F.lit, fit.explained)).cast("array<double>").alias("explained"))).alias("at", "of")
    return project(rows, fit).select("key", "deviation", each).select(
        F.col("key").alias(vec_id), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation",
        "of.whitened", "of.explained", F.lit(error).alias("identity_error"))
