"""Quality rule: documents whose form is far from that of prose in any language.

The reference of a language is the mean histogram of its documents, once over
classes of characters and once over common words. A document is compared with each
reference by the Jensen-Shannon distance (0 to 1) and judged by the nearest.
Documents of less than 50 words aren't compared, and short ones may be somewhat further from the common words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.llm.shape import CLASSES, COMMON_WORDS, WORD_INDEX, shape_of
from kabuledger.llm.texts import map_texts, stored

#: Largest distances of a kept document: by classes of characters, and by common words from 150 words on.
FARTHEST_CLASSES, FARTHEST_WORDS, SETTLED = 0.3, 0.27, 150

#: What a shorter document's squared distance by common words gains from chance, over its words; and the limit that no
#: allowance passes, just below the distance of texts without any common word.
RAGGED, WORDLESS = 4.0, 0.328

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of shares from the reference."""
    middle = (rows + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = [np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1) for p in (rows, np.broadcast_to(reference, rows.shape))]
    return np.sqrt(np.clip(sum(gain) / 2, 0, 1))


def farthest(n_words: Column) -> Column:
    """Largest distance by common words of a text of that length: few words make a ragged histogram, which is far from any reference."""
    chance = F.greatest(RAGGED / n_words - RAGGED / SETTLED, F.lit(0.0))
    return F.when(n_words < SETTLED, F.least(F.sqrt(FARTHEST_WORDS**2 + chance), F.lit(WORDLESS))).otherwise(FARTHEST_WORDS)


def profiles(docs: DataFrame, doc_id: str, text: str, lang: str) -> DataFrame:
    """Counts of each document and ``profile``: shares of character classes, then of common words and all others."""
    def compute(texts):
        shapes = [shape_of(t) for t in texts]
        rows = []
        for s in shapes:
            words = np.append(s.common, s.n_words - s.common.sum())
            rows.append(np.concatenate([s.classes / max(1, s.classes.sum()), words / max(1, s.n_words)]).astype(np.float32))
        return [*([getattr(s, c) for s in shapes] for c in _COUNTS), rows]

    fields = [(c, T.LongType(), pa.int64()) for c in _COUNTS]
    return map_texts(docs, [doc_id, lang], text, [*fields, ("profile", T.ArrayType(T.FloatType()), pa.list_(pa.float32()))], compute)


def distribution_filter(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id``, the counts of its text, ``base_failed``, both distances and ``kept``, for every row.

    ``base_failed``: fewer than 50 words, or over half of them in repeated passages. Such
    documents are not kept; others are unless a distance is over its limit.
    References come from all documents that pass the base rules and name a language of
    ``COMMON_WORDS``; without any, distances are 0. A document that names another language
    is held to the base rules alone; one that names none is compared. Null texts count as empty; repeated
    rows are judged alike and each weigh in the references.
    """
    renamed = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    seen = stored(profiles(renamed, "id", "text", "lang"), "profiles").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    width, classes = len(CLASSES) + len(WORD_INDEX) + 1, len(CLASSES)
    means = F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(width)])
    model = seen.where(~F.col("base_failed") & F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(means.alias("mean"))
    references = {r["lang"]: np.array(r["mean"]) for r in model.collect()}  # one row per known language

    @F.pandas_udf("by_class double, by_word double")
    def distances(profile: pd.Series) -> pd.DataFrame:
        rows = np.stack(profile).astype(float) if len(profile) else np.zeros((0, width))
        parts = (slice(0, classes), slice(classes, None))
        near = [np.min([_distance(rows[:, p], r[p]) for r in references.values()], axis=0) if references else np.zeros(len(rows)) for p in parts]
        return pd.DataFrame({"by_class": near[0], "by_word": near[1]})

    judged = seen.withColumn("distance", distances("profile"))
    near = (F.col("distance.by_class") <= FARTHEST_CLASSES) & (F.col("distance.by_word") <= farthest(F.col("n_words")))
    foreign = F.col("lang").isNotNull() & ~F.col("lang").isin(*references)
    return judged.select(F.col("id").alias(doc_id), *_COUNTS, "base_failed", F.col("distance.by_class").alias("class_distance"),
                         F.col("distance.by_word").alias("word_distance"), (~F.col("base_failed") & (foreign | near)).alias("kept"))
