"""Near-duplicate documents by SimHash, found through a Golay-code index.

Two fingerprints are linked when they differ in at most two of 64 bits. To find
links without comparing all pairs:

* A fingerprint is cut into segments of 23, 23 and 18 bits. Two differing bits
  leave at least one segment unspoiled, and at most two errors in any other.
* The binary Golay code is perfect: each 23-bit word lies within three bits of
  exactly one code word. A segment is filed under the code words of itself and
  of the words one bit away (one or six code words). Segments at most two bits
  apart have a word one bit from both in common, hence a code word.
* So linked fingerprints share a key made of one exact segment and a code word
  of the next one. A fingerprint whose keys nobody shares has no link.
* Those with a shared key are verified by the 65 words at most one bit away
  from each: two fingerprints have one in common exactly if they differ in two
  bits or fewer. At most 65 fingerprints meet at such a word, however large a
  family of copies is, so no group lists its pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.llm.components import smallest_reachable
from kabuledger.llm.texts import map_texts, stored

#: Words in a shingle.
SHINGLE_WORDS = 3

#: Seed of the shingles' 64-bit hash.
HASH_SEED = 42

#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of the text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    return map_texts(docs, [doc_id], text, [("bits", T.LongType(), pa.int64())],
                     lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of each word's polynomial, divided by the generator."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GOLAY << bit - 11, words)
    return words


def _nearest_errors() -> np.ndarray:
    """For each remainder, the at most three bits that separate its words from their code word."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def golay_keys(bits: np.ndarray) -> list[np.ndarray]:
    """The index keys of each fingerprint (unsigned 64-bit words)."""
    nearest, exact, near = _nearest_errors(), [], []
    for start, width in SEGMENTS:
        segment = (bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        around = segment[:, None] ^ np.array([0, *(1 << b for b in range(width))])
        exact.append(segment)
        near.append((around ^ nearest[_remainder(around)]) >> 11)
    keys = np.concatenate([(i << 35 | exact[i] << 12)[:, None] | near[(i + 1) % 3] for i in range(3)], axis=1)
    return [np.unique(row) for row in keys]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _index_keys(bits: pd.Series) -> pd.Series:
    return pd.Series(golay_keys(bits.to_numpy(np.int64).view(np.uint64)), dtype=object)


def links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most two bits apart, without listing every pair.

    ``prints``: distinct ``bits``. Of the fingerprints around one word, each is linked to the smallest.
    """
    keys = stored(prints.select("bits", F.explode(_index_keys("bits")).alias("key")), "index")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    met = keys.join(shared, "key", "left_semi").select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    around = met.select("bits", F.explode(flips).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("word"))
    groups = around.groupBy("word").agg(F.collect_list("bits").alias("group")).where(F.size("group") > 1)
    return groups.select(F.explode("group").alias("a"), F.array_min("group").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links of at most two
    differing bits, the row's own included. Null, empty and blank texts have
    fingerprint zero, which links like any other. Repeated rows are all kept.
    Rows with a null id are grouped too but never name a group; the id of a group
    of such rows alone is null. Other columns are ignored.
    """
    seen = stored(fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "id", "text", shingle_words), "prints")
    prints = seen.groupBy("bits").agg(F.min("id").alias("first_id"))
    roots = smallest_reachable(links(prints.select("bits"))).withColumnRenamed("node", "bits")
    rooted = prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("bits", "component_id")
    return seen.join(groups, "bits").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that name their group, with all their columns: one document of each group.

    Of rows that repeat both id and text one stays; different texts under one id stay
    together. Documents without an id stay too, once for each text.
    """
    groups = near_duplicates(docs, doc_id, text, shingle_words)
    first = groups.where(F.col(doc_id) == F.col("component_id")).select(F.col("component_id").alias("id")).distinct().withColumn("names", F.lit(True))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("of_text"))
    stay = rows.join(first, "id", "left").where("names or id is null")
    return stay.withColumn("nth", F.row_number().over(Window.partitionBy("id", "of_text").orderBy("of_text"))).where("nth = 1").select("row.*")
