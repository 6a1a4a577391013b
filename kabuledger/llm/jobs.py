"""Runnable corpus queries: functions of ``(spark, root)`` over the landed tables in ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuledger.llm import collocations, divergence, licences, mixing, personal, pieces, quality, simhash, tokenfiles, topk, toxicity, warc, whitening
from kabuledger.plans.session import scratch_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes of each document."""
    taken = mixing.copies_to_take(_table(spark, root, "documents"), carry=["doc_id"])
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages as written to web archives and read back from them."""
    archives = warc.write_archives(_table(spark, root, "pages"), scratch_folder(spark, "warc"))
    return warc.read_archives(archives, payloads=False).drop("url")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are the text of a known licence."""
    return licences.match_licences(_table(spark, root, "documents"), licences.known_licences(spark))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best-scoring vectors of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return topk.top_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def distribution_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the form of prose, with the counts the base rules use."""
    return divergence.distribution_filter(_table(spark, root, "documents"))


def fold(parts: int) -> Column:
    """A stable fold number of each document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from learning."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), fold(4) == 2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out from learning."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), fold(5) == 0)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans as text."""
    found = personal.find_personal_data(_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document into subword pieces."""
    return pieces.sample_segmentations(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """The documents' token ids as written to files and read back from them; the tokenizer is in ``TOKENIZER_DIR``."""
    files = tokenfiles.write_token_files(_table(spark, root, "documents"), scratch_folder(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenfiles.read_token_files(files, ids=False)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The vectors along their four main axes, scaled to variance 1. A deviation that no long holds is null."""
    whitened = whitening.whiten(_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most."""
    return collocations.collocations(_table(spark, root, "documents"))
