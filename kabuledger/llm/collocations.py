"""Mining of phrases whose words stand together more often than chance has it.

Phrases are counted in suffix trees cut off at the longest phrase, built part by part as in ERA (elastic range)
construction. First the texts are turned into numbers once and the frequencies of words and word pairs are
counted. These are the prefixes that the tree is divided by: suffixes with an infrequent prefix are in no frequent phrase
and stay out; a prefix with more suffixes than a task should hold is replaced by longer ones. Suffixes
are dealt to groups by prefix, each group sorts its own into a subtree, and the
total of the leaves below a node is its phrase's frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabuledger.llm.texts import slices, stored, word_table
from kabuledger.plans.joins import lookup_join

#: Words in the longest phrase.
DEPTH = 5

#: Suffixes that one subtree is built from.
BUDGET = 500_000

#: Bytes of text that are numbered together.
SEGMENT_BYTES = 2 << 20

#: Prefixes are looked up in tables of bits, 2**24 to 2**28 by their number. Two that share a bit are treated alike, which costs work, never a phrase.
TABLE_BITS = 24, 28

#: Rows of several megabytes: the writer looks at the size of its pages and blocks after each, not after a hundred.
_LARGE_ROWS = {"compression": "zstd", "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1"}

#: What each byte is: 1 separates words, 2 ends a piece that no phrase reaches beyond.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2


def numbered(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a text, and each word's place among them plus one, with 0 at the end of each piece."""
    data = np.frombuffer(text.lower(), np.uint8)
    kind = _KIND[data]
    words, starts = word_table(data, kind == 0)
    piece = np.cumsum(kind == 2)[starts]
    breaks = np.flatnonzero(np.diff(piece, append=-1)) + 1
    return words.dictionary, np.insert(words.indices.to_numpy() + 1, breaks, 0).astype(np.int32)


def _segments(docs: DataFrame) -> DataFrame:
    """``lang``, ``words``, ``keys`` (hashes of language and word), ``counts`` and ``ids`` for runs of texts in one language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def segment(lang: str) -> pa.RecordBatch:
            words, ids = numbered(b"\n".join(held.pop(lang)))
            size.pop(lang)
            seed = xxhash.xxh64_intdigest(lang.encode())
            keys = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64).view(np.int64)
            counts = np.bincount(ids, minlength=len(words) + 1)[1:]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([words.cast(pa.large_string()).cast(pa.string())], pa.list_(pa.string())), pa.array([keys]), pa.array([counts]), pa.array([ids.tobytes()])],
                ["lang", "words", "keys", "counts", "ids"])

        for part in (part for batch in batches for part in slices(batch, 1)):
            for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                held.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] >= SEGMENT_BYTES:
                    yield segment(lang)
        for lang in list(held):
            yield segment(lang)

    return stored(docs.mapInArrow(run, "lang string, words array<string>, keys array<bigint>, counts array<bigint>, ids binary"), "segments", **_LARGE_ROWS)


def _bits(keys: DataFrame) -> np.ndarray:
    """A table of bits, packed, with those of the column ``key`` set: one in 32 at most, until the table has its full size."""
    least, most = TABLE_BITS
    size = 1 << min(most, max(least, (32 * keys.count() - 1).bit_length()))
    place = F.pmod("key", F.lit(size)) + 1  # Spark counts places from 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros(size // 8, np.uint8)
    for row in rows:  # 4 KB each, 32 MB at most
        bucket = np.frombuffer(row["bits"], np.uint8)
        at = (row["bucket"] - 1) * len(bucket)
        table[at:at + len(bucket)] = bucket
    return table


def _set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    place = keys & 8 * len(table) - 1
    return table[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def _joined(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of phrases that are one word longer."""
    mixed = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ following.view(np.uint64)
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


class Prefixes(NamedTuple):
    """Which words and word pairs are frequent, and which have more suffixes than one task should hold."""

    words: np.ndarray
    heavy_words: np.ndarray
    pairs: np.ndarray | None = None
    heavy_pairs: np.ndarray | None = None

    def pairs_of(self, ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of pairs of frequent words, their keys, and the key at each place (0: the piece ends)."""
        key = np.append(0, keys)[ids]
        fine = np.append(False, _set(self.words, keys))[ids]
        at = np.flatnonzero(fine[:-1] & fine[1:])
        return at, _joined(key[at], key[at + 1]), key


def _pair_counts(segments: DataFrame, prefixes: Prefixes) -> DataFrame:
    """``key`` and ``n`` of pairs of frequent words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys in _rows(batches):
            key, n = np.unique(prefixes.pairs_of(np.frombuffer(ids.as_py(), np.int32), keys.values.to_numpy())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return segments.select("ids", "keys").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.columns))


def suffixes(ids: np.ndarray, keys: np.ndarray, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of two words and more, cut before the first infrequent pair: numbers of their words, how often each
    occurs, the key of the prefix it is grouped by, and that prefix's words."""
    at, pair, key = prefixes.pairs_of(ids, keys)
    known = _set(prefixes.pairs, pair)
    at, pair = at[known], pair[known]
    goes_on = np.zeros(len(ids) + DEPTH, bool)
    goes_on[at] = True
    table = np.zeros((len(at), DEPTH), np.int32)
    table[:, 0], table[:, 1] = ids[at], ids[at + 1]
    alive = np.ones(len(at), bool)
    for k in range(2, DEPTH):
        alive &= goes_on[at + k - 1]
        table[alive, k] = ids[at[alive] + k]
    order = np.lexsort(table.T[::-1])
    table = table[order]
    first = np.flatnonzero(np.append(True, (table[1:] != table[:-1]).any(axis=1))) if len(table) else order
    n = np.diff(np.append(first, len(table)))
    table, pair = table[first], pair[order][first]
    word = keys[table[:, 0] - 1]
    whole = pair.copy()
    for k in range(2, DEPTH):
        whole = _joined(whole, np.append(0, keys)[table[:, k]])
    split = np.where(_set(prefixes.heavy_words, word), np.where(_set(prefixes.heavy_pairs, pair), DEPTH, 2), 1)
    return table, n, np.choose(np.searchsorted([1, 2, DEPTH], split), [word, pair, whole]), split


def _phrases(words: pa.Array, table: np.ndarray) -> pa.Array:
    """Each row's words, joined by spaces; 0 stands for none."""
    columns = [words.take(pa.array(np.maximum(c - 1, 0), mask=c == 0)) for c in table.T]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip")


def subtree(lang: pa.Array, phrases: pa.Array, n: np.ndarray, split: np.ndarray, least: int) -> pa.RecordBatch:
    """``lang``, ``phrase`` and ``n`` of the nodes below the groups' prefixes that occur ``least`` times, and of all nodes above."""
    listed = pc.split_pattern(phrases, " ")
    words, langs = listed.flatten().dictionary_encode(), lang.dictionary_encode()
    size = pc.list_value_length(listed).to_numpy()
    table = np.zeros((len(n), DEPTH + 1), np.int32)
    table[:, 0] = langs.indices.to_numpy()
    table[:, 1:][np.arange(DEPTH) < size[:, None]] = words.indices.to_numpy() + 1
    order = np.lexsort(table.T[::-1])
    table, n, split = table[order], n[order], split[order]
    new, found = np.append(True, table[1:, 0] != table[:-1, 0]), []
    for k in range(1, DEPTH + 1):
        new = new | np.append(True, table[1:, k] != table[:-1, k])
        start = np.flatnonzero(new)
        total = np.add.reduceat(n, start)
        node = (table[start, k] > 0) & (k > 1) & ((total >= least) | (split[start] > k))
        path = np.where(np.arange(DEPTH + 1) <= k, table[start[node]], 0)
        found.append((path, total[node]))
    paths, totals = (np.concatenate(f) for f in zip(*found))
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(paths[:, 0])), _phrases(words.dictionary, paths[:, 1:]), pa.array(totals)], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int, text: str = "text", lang: str = "lang", budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``n`` of all phrases of one to five words that occur ``least`` times; ``lang`` and ``n`` of all words."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    segments = _segments(texts)
    sizes = segments.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    each = segments.select("lang", F.explode(F.arrays_zip("words", "keys", "counts")).alias("of"))
    words = stored(each.groupBy("lang", F.col("of.words").alias("phrase")).agg(F.sum("of.counts").alias("n"), F.min("of.keys").alias("key")).where(F.col("n") >= least), "words")
    prefixes = Prefixes(_bits(words), _bits(words.where(F.col("n") > budget)))
    pairs = stored(_pair_counts(segments, prefixes).where(F.col("n") >= least), "pairs")
    prefixes = Prefixes(*prefixes[:2], _bits(pairs), _bits(pairs.where(F.col("n") > budget)))
    groups = max(1, ceil((pairs.agg(F.sum("n")).first()[0] or 0) / budget))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, names, keys, ids in _rows(batches):
            table, n, prefix, split = suffixes(np.frombuffer(ids.as_py(), np.int32), keys.values.to_numpy(), prefixes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.uint64) % np.uint64(groups)).cast(pa.int64()), pa.array([language.as_py()] * len(n), pa.string()), _phrases(names.values, table), pa.array(n), pa.array(split)],
                ["group", "lang", "phrase", "n", "split"])

    def build(group: pa.Table) -> pa.Table:
        columns = group.combine_chunks().to_batches()[0]
        return pa.Table.from_batches([subtree(columns["lang"], columns["phrase"], columns["n"].to_numpy(), columns["split"].to_numpy(), least)])

    dealt = segments.select("lang", "words", "keys", "ids").mapInArrow(deal, "group bigint, lang string, phrase string, n bigint, split bigint")
    nodes = dealt.groupBy("group").applyInArrow(build, "lang string, phrase string, n bigint")
    longer = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(words.select("lang", "phrase", "n").unionByName(longer), "phrases"), sizes


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, absorbed: int = 100, best: int = 2000, budget: int = BUDGET) -> DataFrame:
    """Each language's ``best`` phrases of two to five words: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Letters A to Z count as small ones; ``. , ; : ! ?`` and line ends separate pieces, spaces and tabs words. A phrase that occurs
    ``a >= least`` times is cut in two parts that occur ``l`` and ``r`` times; with ``n`` words in the language, ``score`` is
    ``floor(1000 * a * n / (l * r))`` at the cut where that is lowest, the first of equals. A phrase is left
    out if a longer one that holds it occurs at least ``absorbed`` percent as often. Equal scores
    are ranked by ``a``, then by the phrase's bytes.

    Null texts have no words; a null language is ``und``. Repeated rows count as often as they occur.
    """
    counts, sizes = frequent_phrases(docs, least, text, lang, budget)
    words = F.split("phrase", " ")
    long = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("k")).where("k > 1")
    # A longer phrase is no more frequent than one between, so those longer by one word settle it.
    within = long.where("k > 2").select("lang", "a", F.explode(F.array(F.expr("slice(words, 1, k - 1)"), F.expr("slice(words, 2, k - 1)"))).alias("part"))
    most = within.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = long.join(most, ["lang", "phrase"], "left").where("longer is null or 100 * longer < {absorbed} * a".format(absorbed=int(absorbed)))
    cut = kept.select("lang", "phrase", "a", "words", "k", F.explode(F.expr("sequence(1, k - 1)")).alias("at"))
    cut = cut.select("lang", "phrase", "a", "at", F.array_join(F.expr("slice(words, 1, at)"), " ").alias("left"), F.array_join(F.expr("slice(words, at + 1, k - at)"), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = lookup_join(cut, counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side], "inner", salt_by=["phrase", "at"])
    whole = "cast({} as decimal(38,0))".format
    scored = cut.join(F.broadcast(sizes), "lang").withColumn("score", F.expr(f"({whole(1000)} * a * n) div ({whole('l')} * r)"))  # one row per language
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", rank).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
