"""Quality classifier: kernel ridge regression on the form of a document.

Random Fourier features stand in for a Gaussian kernel over standardised document
statistics. The labelled rows of each partition are summed into normal equations, whose
size does not depend on the data; the driver solves them. Isotonic regression on
rows kept out of the fit turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.llm.shape import Shape, shape_of
from kabuledger.llm.texts import map_texts, stored

#: Random features, the kernel's width in standard deviations, and the ridge penalty per row.
FEATURES, WIDTH, RIDGE = 128, 4.0, 1e-4

#: Scores are counted in so many steps per unit for the calibration.
STEPS = 500


def statistics(s: Shape) -> list[float]:
    """Shares and mean lengths; all 0 for an empty text."""
    words, characters = max(1, s.n_words), max(1, s.word_chars)
    return [
        np.log1p(s.n_words), s.word_chars / words, np.log1p(s.n_symbols / words), s.n_dup_lines / max(1, s.n_lines), s.n_repeat_words / words,
        s.n_distinct / words, np.log1p(s.n_lines) / np.log1p(words), s.common.sum() / words, *(s.classes / characters)]


def isotonic(scores: np.ndarray, weights: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nondecreasing fit to ``means`` at ascending ``scores``: each flat part's mean score and value."""
    parts: list[list[float]] = []
    for score, weight, mean in zip(scores, weights, means):
        parts.append([score, weight, mean])
        while len(parts) > 1 and parts[-2][2] >= parts[-1][2]:
            (s1, w1, m1), (s2, w2, m2) = parts[-2:]
            parts[-2:] = [[(s1 * w1 + s2 * w2) / (w1 + w2), w1 + w2, (m1 * w1 + m2 * w2) / (w1 + w2)]]
    points = np.array(parts)
    return points[:, 0], points[:, 2]


class Features:
    """Random Fourier features of standardised statistics, with a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 42) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turn = draw.normal(size=(len(mean), FEATURES)) / WIDTH
        self.shift = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: pd.Series) -> np.ndarray:
        z = np.clip((np.stack(rows).astype(float) - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(z @ self.turn + self.shift) * np.sqrt(2 / FEATURES), np.ones(len(z))])


def _fit(rows: DataFrame, features: Features) -> np.ndarray:
    """Ridge weights from normal equations that Spark sums over partitions."""
    size = FEATURES + 1

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for frame in frames:
            if len(frame):
                z = features(frame["stats"])
                total += z.T @ np.column_stack([z, frame["label"]])
        yield pd.DataFrame({"line": np.arange(size), "terms": list(total)})

    lines = rows.select("stats", "label").mapInPandas(sums, "line int, terms array<double>")
    summed = lines.groupBy("line").agg(F.array(*[F.sum(F.get("terms", F.lit(j))) for j in range(size + 1)]).alias("terms"))
    system = np.array([r["terms"] for r in sorted(summed.collect(), key=lambda r: r["line"])])
    if not len(system):
        return np.zeros(size)
    return np.linalg.solve(system[:, :size] + np.eye(size) * (1e-9 + RIDGE * system[-1, size - 1]), system[:, size])


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row.

    ``labels`` has ``doc_id`` and 0 or 1 in ``label``; rows with a null are not used. ``held_out`` is a
    condition on ``doc_id``: labels of such documents are never read. All others are
    learnt from: a fifth of them calibrates, the rest fits. Scores depend on the text alone;
    null texts score as empty ones. Without any usable label every score is 0.5.
    """
    fields = [("stats", T.ArrayType(T.DoubleType()), pa.list_(pa.float64()))]
    renamed = docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("_text"))
    seen = stored(map_texts(renamed, [doc_id], "_text", fields, lambda texts: [[statistics(shape_of(t)) for t in texts]]), "statistics")
    known = labels.where(~held_out & F.col(label).isNotNull()).select(doc_id, F.col(label).cast("double").alias("label"))
    rows = stored(seen.join(known, doc_id).withColumn("calibrates", F.pmod(F.xxhash64(doc_id), F.lit(5)) == 0), "labelled")
    moments = rows.agg(*[f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(len(statistics(shape_of(b""))))]).first()
    if moments[0] is None:
        scored = seen.withColumn("score", F.lit(0.5))
    else:
        half = len(moments) // 2
        features = Features(np.array(moments[:half]), np.array(moments[half:]))
        weights = _fit(rows.where("not calibrates"), features)

        @F.pandas_udf(T.DoubleType())
        def ridge(stats: pd.Series) -> pd.Series:
            return pd.Series(features(stats) @ weights if len(stats) else [], dtype=float)

        steps = F.round(F.least(F.greatest(ridge("stats"), F.lit(-1.0)), F.lit(2.0)) * STEPS)
        fold = rows.where("calibrates") if rows.where("calibrates").limit(1).count() else rows
        counts = fold.groupBy(steps.alias("step")).agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("step").toPandas()  # 3 * STEPS rows at most
        at, value = isotonic(counts["step"].to_numpy() / STEPS, counts["n"].to_numpy(), counts["mean"].to_numpy())

        @F.pandas_udf(T.DoubleType())
        def calibrated(score: pd.Series) -> pd.Series:
            return pd.Series(np.interp(score, at, value))

        scored = seen.withColumn("score", calibrated(ridge("stats")))
    return scored.select(doc_id, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
