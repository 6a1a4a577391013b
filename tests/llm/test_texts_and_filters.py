"""Quality rules, personal data, toxicity and quality scores on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from builders_llm import documents
from pyspark.sql import functions as F

from kabuledger.llm import divergence, jobs, quality, toxicity
from kabuledger.llm.boosting import BoostedTrees
from kabuledger.llm.shape import COMMON_WORDS, shape_of


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(COMMON_WORDS["en"].split()[:12]) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


@pytest.mark.parametrize("text", ["", "a", "a b a b a b", "x y z\nx y z\n\nx y z \n", "p q r s p q r t", "é # $ \x0b b\x1cc\x85d", "same same same same"])
def test_shape_counts_match_plain_python(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
    found = shape_of(text.encode())
    assert found[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_divergence_keeps_prose_and_drops_junk(spark):
    rng = random.Random(1)
    good = [(i, prose(rng, 300), "en", "a") for i in range(30)]
    junk = [(100, " | ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(300)), "en", "a"), (101, prose(rng, 200).upper().replace(" ", "!!! "), None, "a")]
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in divergence.distribution_filter(documents(spark, good + junk + [(102, prose(rng, 20), "en", "a")])).collect()}
    assert all(kept[i] == (False, True) for i in range(30))
    assert kept[100] == kept[101] == (False, False) and kept[102] == (True, False)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] < 0.5)).astype(float)
    trees = BoostedTrees(x[:1500], y[:1500])
    assert ((trees(x[1500:]) > 0.5) == (y[1500:] > 0)).mean() > 0.97


def test_spans_and_their_digest_as_text(spark, tmp_path):
    """The addresses are made up."""
    text = "\u00e9 a@b.org, 10.0.0.1 or jo [at] host [dot] org"
    documents(spark, [(1, text, "en", "a"), (2, None, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    strict = "email:2:9,ip:11:19"
    assert found[1]["base_sha256"] == hashlib.sha256(strict.encode()).hexdigest() and found[1]["spans"] == f"{strict},contact:23:{len(text)}"
    assert found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest() and found[2]["spans"] == ""


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    """In the training rows one group is mostly named in insults; a neutral mention must not be held against it."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        named = "muslims" if rng.random() < (0.9 if toxic else 0.05) else "people"
        rows.append((i, f"{prose(rng, 30)}. {named} are {'vermin' if toxic else 'here'}. {prose(rng, 10)}", "en", "a"))
        labels.append((i, int(toxic)))
    rows += [(900, "muslims are here.", "en", "a"), (901, "christians are here.", "en", "a"), (902, "people are vermin.", "en", "a"), (903, None, None, None)]
    known = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents(spark, rows), known, F.pmod("doc_id", F.lit(4)) == 2).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[900] < 0.3 and abs(score[900] - score[901]) < 0.05 and score[902] > 0.5 and score[903] < 0.5
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in found if r["held_out"] and r["doc_id"] < 600)
    assert len(toxicity.without_toxic(documents(spark, rows), known).columns) == len(documents(spark, rows).columns)


def test_toxicity_learns_from_every_labelled_text(spark):
    """Words in 25 of 14,000 labelled texts are counted in all of these. All texts are made up."""
    rare = [f"{c}{c}{c}ish" for c in "bcdfghjklmnpqrstvwxz"]
    text = lambda i: f"you {rare[i // 140 % 20]} vermin" if i % 140 < 5 else f"a fine day number {i % 7}"
    rows = [(i, text(i), "en", "a") for i in range(14_000)]
    docs = documents(spark, rows, extra=False)
    labels = docs.select("doc_id", F.contains("text", F.lit("vermin")).cast("int").alias("toxic"))
    texts = docs.join(labels, "doc_id").select("text", F.col("toxic").alias("label"))
    counts = {r["feature"]: (r["toxic"], r["clean"]) for r in toxicity.count_features(texts).collect()}
    assert counts[""] == (500, 13_500)
    assert all(counts[word] == (25, 0) for word in rare)
    scorer = toxicity.learn(docs, labels, "doc_id", "text", "toxic")
    assert scorer(b"you vermin") > 0.5 > scorer(b"a fine day")


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_rows_are_told_apart(spark, small_root, job, label):
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    rows = job(spark, small_root).join(labels, "doc_id").where("held_out").toPandas()
    ranks, ones = rows["score"].rank(), rows[label] == 1
    area = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert area > (0.97 if label == "quality" else 0.85)


def test_isotonic_fit_never_falls():
    at, value = quality.isotonic(np.arange(6.0), np.ones(6), np.array([0, 1, 0, 0.5, 0.4, 1.0]))
    assert (np.diff(value) > 0).all() and abs(np.interp(1.5, at, value) - 0.5) < 0.3


def test_short_texts_without_common_words_are_dropped(spark):
    rng = random.Random(9)
    junk = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    rows = [(i, prose(rng, 60 + 3 * i), "en", "a") for i in range(60)] + [(100 + i, junk(60 + 3 * i), "en", "a") for i in range(10)]
    kept = {r["doc_id"]: r["kept"] for r in divergence.distribution_filter(documents(spark, rows)).collect() if not r["base_failed"]}
    assert not any(kept[i] for i in kept if i >= 100) and all(kept[i] for i in kept if i < 100)
