"""Toxicity classifier that does not hold the mention of a group against a text.

A text is described by which telling words, or beginnings of words, it has.
Logistic regression learns their weights from all labelled texts: these are dealt into parts of equal size at
random, each part is fitted by itself, and the mean of the parts' weights is taken. Sentences that name a
group of people are also seen with the name swapped for another of its kind; the change
in score between the two is penalised, so weights of the names themselves stay equal
and insults carry the decision.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.llm.texts import map_texts, slices, stored
from kabuledger.plans.joins import lookup_join

#: Names of groups; those of one line stand for each other in swapped sentences.
IDENTITY_TERMS = [line.split() for line in (
    "women men girls boys", "woman man girl boy", "female male",
    "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "black white asian latino arab", "african european american indian mexican chinese",
    "gay straight lesbian bisexual transgender", "immigrants refugees foreigners natives", "disabled deaf blind elderly young")]

#: Labelled texts that are fitted together, about, and the features chosen by all labelled texts.
PART_ROWS, VOCABULARY = 12_000, 1_000

#: Labels that are sent to every executor, at most; more are joined by a shuffle.
SENT_LABELS = 5_000_000

#: Features that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 300_000

#: Lengths of word beginnings that count as features, and the fewest texts that must have a feature.
BEGINNINGS, LEAST_TEXTS = (5, 6, 7), 4

#: Penalties on squared weights and on squared changes of score.
RIDGE, COUNTERFACTUAL = 1e-4, 10.0

_LETTERS = re.compile(r"[^\W\d_]+")
_SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def _features(words: set[str]) -> set[str]:
    """The words and, marked by a hyphen, the beginnings of longer words."""
    return words.union(f"{w[:n]}-" for w in words for n in BEGINNINGS if len(w) > n)


def _words(text: bytes | None) -> set[str]:
    return set(_LETTERS.findall((text or b"").decode().lower()))


def swapped_sentences(text: bytes | None) -> list[tuple[set[str], set[str]]]:
    """Words of each sentence that names a group, before and after the swap."""
    found = []
    for sentence in re.split(r"[.!?\n]", (text or b"").decode().lower()):
        words = set(_LETTERS.findall(sentence))
        if not words.isdisjoint(_SWAPS):
            found.append((words, {_SWAPS.get(w, w) for w in words}))
    return found


def _swap(before: set[str], after: set[str]) -> str:
    """The features that a swap removes and, behind a bar, those that it adds."""
    lost, gained = _features(before), _features(after)
    return " ".join(sorted(lost - gained)) + "|" + " ".join(sorted(gained - lost))


class Scorer:
    """Weights of the telling words; small enough to travel with each task."""

    def __init__(self, weights: dict[str, float], constant: float) -> None:
        self.weights, self.constant = weights, constant
        self.starts = {w[:4] for w in weights}

    def __call__(self, text: bytes | None) -> float:
        telling = {w for w in _words(text) if w[:4] in self.starts}
        total = self.constant + sum(self.weights.get(f, 0.0) for f in sorted(_features(telling)))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(texts: np.ndarray, labels: np.ndarray, moved: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights, the constant last, of logistic regression with both penalties.

    ``texts``: 0 or 1 per text and feature. ``moved``: mean product of what a swap does to each two features of a sentence.
    """
    x = np.column_stack([texts, np.ones(len(texts), np.float32)])
    weights, first, second = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32), -50, 50))) - labels
        slope = x.T @ off.astype(np.float32) / len(x)
        slope[:-1] += RIDGE * weights[:-1] + COUNTERFACTUAL * (moved @ weights[:-1])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def count_features(texts: DataFrame) -> DataFrame:
    """``feature``, and how many texts with it are labelled 1 (``toxic``) and 0 (``clean``).

    The feature "" stands for all texts. Swaps, which have a bar, count once for each sentence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[dict[str, int], dict[str, int]] = ({}, {})

        def counted() -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array([c.get(name, 0) for name in names], pa.int64()) for c in counts]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *columns], ["feature", "clean", "toxic"])

        for part in (part for batch in batches for part in slices(batch, 1)):
            for label, text in zip(*(c.to_pylist() for c in part.columns)):
                count = counts[label]
                for feature in chain([""], _features(_words(text)), (_swap(*pair) for pair in swapped_sentences(text))):
                    count[feature] = count.get(feature, 0) + 1
            if sum(map(len, counts)) >= COUNTED_AT_ONCE:
                yield counted()
        yield counted()

    found = texts.select("label", F.col("text").cast("binary")).mapInArrow(run, "feature string, clean bigint, toxic bigint")
    return stored(found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity")


def learn(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> Scorer:
    """Fit a scorer to all labelled texts."""
    known = labels.where(F.col(label).cast("int").isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    texts = lookup_join(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), known, ["id"], "inner", max_broadcast_rows=SENT_LABELS)
    counts = count_features(texts)
    total = counts.where("feature = ''").first()
    if not (total and total["toxic"] and total["clean"]):
        return Scorer({}, 50.0 * (bool(total and total["toxic"]) - bool(total and total["clean"])))
    is_swap = F.contains("feature", F.lit("|"))
    has = counts.where(~is_swap & (F.col("feature") != "") & (F.col("toxic") + F.col("clean") >= LEAST_TEXTS))
    rate = lambda column: (F.col(column) + 0.5) / (total[column] + 1)
    lean = F.abs(F.log(rate("toxic") / rate("clean"))) * F.sqrt(F.col("toxic") / total["toxic"] + F.col("clean") / total["clean"])
    names = [r["feature"] for r in has.orderBy(F.desc(lean), "feature").limit(VOCABULARY).collect()]
    names += sorted(set(chain.from_iterable(_features({t}) for t in _SWAPS)) - set(names))
    index, starts = {name: i for i, name in enumerate(names)}, {name[:4] for name in names}
    moved, sentences = np.zeros((len(names), len(names))), 0
    # Sentences differ in what is swapped only by the groups they name, so they are counted by that.
    for row in counts.where(is_swap).orderBy("feature").toLocalIterator():
        lost, gained = ([index[f] for f in side.split() if f in index] for side in row["feature"].split("|"))
        at, sign, n = np.array(lost + gained, int), np.array([1.0] * len(lost) + [-1.0] * len(gained)), row["toxic"] + row["clean"]
        moved[np.ix_(at, at)] += n * np.outer(sign, sign)
        sentences += n
    moved /= max(1, sentences)

    def places(text: bytes | None) -> list[int]:
        return sorted(index[f] for f in _features({w for w in _words(text) if w[:4] in starts}) if f in index)

    def fit_part(part: pa.Table) -> pa.Table:
        part = part.sort_by([("tie", "ascending"), ("label", "ascending")])
        table = np.zeros((part.num_rows, len(names)), np.float32)
        for line, has in zip(table, part["features"].to_pylist()):
            line[has] = 1
        return pa.table({"n": pa.array([part.num_rows], pa.int64()), "weights": [fit(table, part["label"].to_numpy(), moved)]})

    parts = -(-(total["toxic"] + total["clean"]) // PART_ROWS)
    described = map_texts(texts.withColumn("tie", F.xxhash64("id", "text")), ["tie", "label"], "text", [("features", T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))], lambda part: [[places(t) for t in part]])
    fitted = described.groupBy(F.pmod("tie", F.lit(parts)).alias("part")).applyInArrow(fit_part, "n bigint, weights array<double>")
    rows = sorted(fitted.collect())  # one for each part
    weights = np.average([r["weights"] for r in rows], axis=0, weights=[r["n"] for r in rows])
    return Scorer({name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-3}, float(weights[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row.

    ``labels`` has ``doc_id`` and 0 or 1 in ``label``. ``held_out`` is a condition on ``doc_id``: labels of such
    documents are never read. Scores depend on the text alone; null texts score as empty ones. If
    the labels are all alike, so are the scores; without labels every score is 0.5.
    """
    scorer = learn(docs, labels.where(~held_out), doc_id, text, label)
    renamed = docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("_text"))
    scored = map_texts(renamed, [doc_id], "_text", [("score", T.DoubleType(), pa.float64())], lambda texts: [[scorer(t) for t in texts]])
    return scored.select(doc_id, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    scorer = learn(docs, labels, doc_id, text, label)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    scored = map_texts(rows, ["row"], "text", [("score", T.DoubleType(), pa.float64())], lambda texts: [[scorer(t) for t in texts]])
    return scored.where(F.col("score") < threshold).select("row.*")
