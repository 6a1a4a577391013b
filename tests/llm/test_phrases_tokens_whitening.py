"""Phrase mining, whitening and token files against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders_llm import ODD, documents
from kabuledger.llm import collocations as C
from kabuledger.llm import idcoder, tokenfiles, whitening
from kabuledger.plans.session import scratch_folder


def plain_collocations(docs, least, best):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if phrases[q := p[i:i + k]] <= a}
        rows = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * phrases[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -phrases[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(found)


@pytest.mark.parametrize("budget", [1_000_000, 20])
def test_phrases_equal_a_plain_count(spark, budget):
    rng = np.random.default_rng(5)
    words = ["New", "york", "der", "a\x01", "a", "É", "city\x00", "\U0001F600"]
    texts = ["".join(words[i] + " \t.\n"[(i * j) % 9 % 4] for j, i in enumerate(rng.zipf(1.5, 400) % len(words))) for _ in range(12)]
    rows = [(i, t, ["en", None, "und"][i % 3], "s") for i, t in enumerate([*texts, "new york city " * 300, *texts[:2]])] + ODD
    got = C.collocations(documents(spark, rows), least=5, best=40, budget=budget)
    assert sorted(map(tuple, got.collect())) == plain_collocations([(t, lang) for _, t, lang, _ in rows], 5, 40)


def test_phrases_of_tables_without_any(spark):
    assert C.collocations(documents(spark, [])).count() == 0
    assert C.collocations(documents(spark, [(1, None, None, None), (2, "one", "en", "a")])).count() == 0


def test_few_other_prefixes_pass_for_one_of_many_frequent_ones(spark):
    keys = spark.range(2_000_000).select(F.xxhash64("id").alias("key"))
    table = C._bits(keys)
    assert C._set(table, np.array([r.key for r in keys.limit(1000).collect()])).all()
    others = np.random.default_rng(3).integers(-2**63, 2**63 - 1, 100_000)
    assert C._set(table, others).mean() < 0.04


def test_scores_are_exact_beyond_long_products(spark):
    row = spark.sql("select (cast(1000 as decimal(38,0)) * 99999999999L * 9999999999999L) div (cast(99999999999L as decimal(38,0)) * 100000000000L) as score").first()
    assert row.score == 1000 * 99999999999 * 9999999999999 // (99999999999 * 100000000000)


def vectors(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], "vec_id long, embedding array<float>, key string, x int")


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    table = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 1] + 1000).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += rows[:40] + [(None, table[3].tolist()), (900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    got = whitening.whiten(vectors(spark, rows), components=3).collect()
    valid = [(i, [math.floor(256 * c) for c in v] + [0] * (6 - len(v))) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in valid}), object)
    n, total = len(fit), fit.sum(axis=0)
    assert len(got) == 3 * len(valid) and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    deviation = lambda x: int(((n * np.array(x, object) - total) ** 2).sum())
    assert {(r.vec_id, int(r.deviation)) for r in got} == {(i, deviation(x)) for i, x in valid}
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    want = {(i, c + 1): abs((np.array(x) - total / n).astype(float) @ axes[:, -1 - c] / values[-1 - c] ** 0.5) for i, x in valid for c in range(3)}
    assert all(abs(abs(r.whitened) - want[r.vec_id, r.component]) < 1e-6 and abs(r.explained - values[-r.component] / values.sum()) < 1e-9 for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).count() == 0


def test_squares_stay_exact_for_large_numbers():
    table = np.array([[2**40 + 1, -(2**40) + 5], [3, 2**41]])
    exact = table.astype(object)
    assert [int(v) for v in whitening.squares(table)] == [*(exact**2).sum(axis=0), (exact.sum(axis=1) ** 2).sum()]


@pytest.mark.parametrize("distinct", [1, 2, 3, 300, 50_000])
def test_coded_blocks_decode_to_the_same_ranks(distinct):
    rng = np.random.default_rng(distinct)
    ranks = np.minimum(rng.zipf(1.2, (9, 700)) - 1, distinct - 1)
    ranks[3] = np.resize(ranks[3, :5], 700)
    coded = idcoder.encode_blocks(ranks, distinct)
    assert (idcoder.decode_blocks(coded, 700, distinct) == ranks).all()
    assert (idcoder.decode_blocks(coded[4:5], 700, distinct) == ranks[4]).all()  # by itself
    assert distinct < 3 or len(coded[3]) < len(coded[2]) / 3  # repeated ids are predicted


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = ODD + [(-4, "It's 12 o'clock, <|endoftext|> é ́x \r\n\r\n  yes", "en", "a"), (9, "x" * 5000, "en", "a")]
    files = tokenfiles.write_token_files(documents(spark, rows), scratch_folder(spark, "t"), path)
    got = sorted(tokenfiles.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    tokenizer, at, want = Tokenizer.from_file(path), 0, Counter()
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        at += r.n_tokens
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in rows)
    assert Counter((r.doc_id, *r.ids) for r in got) == want


def test_words_are_looked_up_without_capitals_and_marks():
    encode = tokenfiles.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Tree tree, TREE. tree tree. Tree,", "", " Tree.. a.Tree É, tree### 'tree' Tree's ×, a× .", "tree"]  # made up for the test
    ids, sizes = encode([t.encode() for t in texts[:1]], 1)
    assert set(encode.known) == {b"tree", b",", b"."}
    ids, sizes = encode([t.encode() for t in texts], 1)
    want = [encode.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]


def test_damaged_token_files_stop_the_read(spark, tmp_path):
    import io

    import pyarrow as pa

    ids = np.arange(3000) % 700
    data = tokenfiles.pack_segment(pa.record_batch({"doc_id": [1], "n_tokens": [3000]}), ids)
    (_, back), = tokenfiles.read_segments(io.BytesIO(data))
    assert (back == ids).all()
    with pytest.raises(ValueError, match="checksum"):
        list(tokenfiles.read_segments(io.BytesIO(data[:-9] + bytes([data[-9] ^ 1]) + data[-8:])))
    with pytest.raises(ValueError, match="within a segment"):
        list(tokenfiles.read_segments(io.BytesIO(data[:-1])))


def test_no_documents_no_files(spark):
    files = tokenfiles.write_token_files(documents(spark, []), scratch_folder(spark, "t"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokenfiles.read_token_files(files).count() == 0
