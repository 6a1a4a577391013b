"""Near-duplicates, mixing, archives, licences, vector search and pieces against plain versions."""

from __future__ import annotations

import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from builders_llm import LONG, ODD, documents

import corpus_pipeline
from kabuledger.llm import licences, mixing, pieces, simhash, topk, warc
from kabuledger.llm.components import smallest_reachable
from kabuledger.plans.session import scratch_folder


def classes(pairs, nodes):
    """Smallest node reachable from each, by plain search."""
    links = {n: set() for n in nodes}
    for a, b in pairs:
        links[a].add(b), links[b].add(a)
    found = {}
    for first in sorted(nodes):
        stack = [first]
        while stack:
            n = stack.pop()
            if n not in found:
                found[n] = first
                stack += links[n]
    return found


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 299), (300, 299)]
    found = {r["node"]: r["root"] for r in smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == classes(pairs, {n for p in pairs for n in p})


def test_near_codes_always_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in range(64)]
    b = a ^ np.array([flips[i] | flips[j] for i, j in rng.integers(0, 64, (3000, 2))])
    assert all(len(np.intersect1d(x, y)) for x, y in zip(simhash.golay_keys(a), simhash.golay_keys(b)))


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words) if rng.random() < 0.004 else w for w in base), "en", "a") for i in range(20, 140)]
    rows += [(i, " ".join(rng.choices(words, k=80)), "en", "a") for i in range(200, 240)] + [r for r in ODD if r[0] is not None] + [rows[0]]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    bits = {i: simhash.fingerprint(None if t is None else t.encode()) for i, t, *_ in rows}
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 2]
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == classes(near, bits)
    assert all(r["fingerprint"] == f"{bits[r['doc_id']]:016x}" for r in found)
    kept = simhash.without_near_duplicates(documents(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes(near, bits).values()))


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 60), "en", rng.choices(["a", "b", "c", None], [70, 10, 2, 18])[0]) for i in range(4000)]
    found = mixing.copies_to_take(documents(spark, rows)).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len(text.split())
    weight, target, rest = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(size.values())
    while over := [s for s in size if s not in target and rest * weight[s] / sum(w for t, w in weight.items() if t not in target) > 3 * size[s]]:
        share = {s: 3 * size[s] for s in over}
        target |= share
        rest -= sum(share.values())
    target |= {s: rest * weight[s] / sum(w for t, w in weight.items() if t not in target) for s in size if s not in target}
    taken = Counter()
    for r in found:
        assert r["source_size"] == size[r["source"]] and math.isclose(r["target"], target[r["source"]]) and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 60 for s in size)
    again = mixing.copies_to_take(documents(spark, rows).repartition(7)).select("row.doc_id", "copies").collect()
    assert {r["doc_id"]: r["copies"] for r in found} == {r["doc_id"]: r["copies"] for r in again}


def test_archives_give_every_page_back(spark):
    same, rng = "<p>" + "x" * 200, random.Random(7)
    pages = [(3, "http://a.example/ü b\r\n", same), (1, None, same), (2, "u", same), (4, "u", "short"), (5, "u", "short"), (6, None, None), (7, "u", ""), (None, "u", same), (8, "u", LONG)]
    pages += [(i, "u", "<html>" + " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=200)) + str(i)) for i in range(100, 400)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").coalesce(2)
    archives = warc.write_archives(table, scratch_folder(spark, "warc"))
    found = warc.read_archives(archives).collect()
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in found}
    assert len(found) == len(pages) and kinds[1] == ("response", None) and kinds[2] == kinds[3] == kinds[None] == ("revisit", 1) and kinds[4] == kinds[5] == ("response", None)
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    assert all(r["payload_bytes"] == len(texts[r["page_id"]]) and r["payload"] == (texts[r["page_id"]] if r["record_type"] == "response" else None) for r in found)
    first = archives.collect()[0]["path"].removeprefix("file:")
    with open(first, "rb") as stream:
        assert struct.unpack("<I", stream.read(4))[0] == warc.DICTIONARY_FRAME
    assert warc.read_archives(warc.write_archives(table.limit(0), scratch_folder(spark, "warc"))).count() == 0


def test_licences_match_in_other_dress(spark):
    known = licences.known_licences(spark)
    text = {r["licence"]: r["text"] for r in known.collect()}
    mit = text["MIT"]
    dressed = "Copyright © 2031 Some One\n\n" + mit[mit.index("Permission"):].upper().replace("SUBLICENSE", "SUB-LICENCE").replace(",", " ;")
    rows = [(1, mit, None, None), (2, dressed, None, None), (3, mit + " Not really.", None, None), (4, text["GPL-3.0"].replace("\n", "\r\n"), None, None), *((10 + i, r[1], None, None) for i, r in enumerate(ODD))]
    found = {r["doc_id"]: r["licence"] for r in licences.match_licences(documents(spark, rows), known).collect()}
    assert found.pop(1) == found.pop(2) == "MIT" and found.pop(4) == "GPL-3.0" and set(found.values()) == {None}
    assert licences.match_licences(documents(spark, []), known).count() == 0


BSD = """BSD {n}-Clause License

Copyright (c) 2019, Jane Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
THIRD = """
3. Neither the name of {name} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_usual_copies_of_licences_match(spark):
    known = licences.known_licences(spark)
    apache = next(r["text"] for r in known.collect() if r["licence"] == "Apache-2.0" and "[yyyy]" in r["text"])
    texts = [
        apache.replace("[yyyy] [name of copyright owner]", "2019 Jane Doe"), apache[:apache.index("APPENDIX")], BSD.format(n=2, third=""),
        BSD.format(n=3, third=THIRD.format(name="the copyright holder")), BSD.format(n=3, third=THIRD.format(name="Doe Works")), BSD.format(n=3, third="\n3. Send a card.\n")]
    found = licences.match_licences(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), known).collect()
    assert [r["licence"] for r in sorted(found, key=lambda r: r["doc_id"])] == ["Apache-2.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause", None]


@pytest.mark.parametrize("count", [3, 400])
def test_nearest_vectors_match_scoring_all(spark, monkeypatch, count):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(8)
    table = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8], 0) for i in range(count)]  # coarse, so scores tie
    odd = [(900, None, 0), (901, [1.0, None], 0), (902, [float("nan")], 0), (903, [float("inf")], 0), (None, [1.0], 0), (904, [], 0)]
    vectors = spark.createDataFrame(table + odd + table[:1], "vec_id long, embedding array<float>, score int")
    found = topk.top_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    codes, expected = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in table}, set()
    for q in range(0, count, 50):
        best = sorted((-int(codes[q] @ codes[i]), i) for i in codes if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.top_neighbours(vectors.limit(0), vectors).count() == 0


def test_reading_stops_early_where_few_vectors_stand_out():
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 21, (4000, 8))
    vectors[:12] *= 40
    lists = topk.SortedLists(vectors)
    for query in (vectors[3], vectors[70], np.array([0, 0, 7, 0, 1, 0, 0, 0])):
        rows, share = lists.qualified(query, 5, np.array([3]))
        scores = vectors @ query
        best = sorted((i for i in range(4000) if i != 3), key=lambda i: (-scores[i], i))[:5]
        assert share <= 1 / 8 and set(best) <= set(rows) and 3 not in rows


def test_pieces_decode_to_the_text_and_repeat(spark):
    found = pieces.sample_segmentations(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and all(r["lossless"] for r in found if r["pieces"] is not None) and sum(r["pieces"] is None for r in found) == 2
    again = pieces.sample_segmentations(documents(spark, ODD[::-1]).coalesce(1)).collect()
    key = lambda rows: sorted((str(r["doc_id"]), r["pieces"] or []) for r in rows)
    assert key(found) == key(again)
    assert pieces.sample_segmentations(documents(spark, [])).count() == 0


def test_segmentations_come_up_with_their_probability():
    v = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    weight = {v.texts[p].decode(): w for p, w in zip(v.piece, v.weight) if p >= 0}

    def cuts(text):
        return [((), 0.0)] if not text else [((text[:n], *rest), weight[text[:n]] + w) for n in range(1, len(text) + 1) if text[:n] in weight for rest, w in cuts(text[n:])]

    odds = {c: math.exp(w) for c, w in cuts(" there")}
    n = 50_000
    ids, counts = pieces.sample_words([" there"], np.zeros(n, int), np.random.default_rng(9).integers(0, 2**63, n).astype(np.uint64), v)
    drawn = Counter(tuple(v.texts[i].decode() for i in part) for part in np.split(ids, np.cumsum(counts)[:-1]))
    assert all(abs(drawn[c] / n - p / sum(odds.values())) < 0.01 for c, p in odds.items())


def test_pipeline_stages_fit_together(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_root)
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, odd_root).where("not lossless").count() == 0


def test_long_pages_first_still_give_a_dictionary(spark, tmp_path):
    """Archives are written straight from records here, to fix their order."""
    from pyarrow import fs

    rng = random.Random(8)
    page = lambda n: ("<p>" + " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=n)) + "</p>").encode()
    records = [warc._record(i, None, page(120_000 if i < 4 else 60), "0" * 64, None, "2000-01-01T00:00:00Z") for i in range(800)]
    path = str(tmp_path / "a.warc.zst")
    assert warc._write(iter(records), path, fs.LocalFileSystem())[0] == 800
    with open(path, "rb") as stream:
        assert struct.unpack("<I", stream.read(4))[0] == warc.DICTIONARY_FRAME
        stream.seek(0)
        assert sum(1 for _ in warc.records_of(stream)) == 800
