"""The corpus operators applied to the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import benchmark_leaks as benchmark
from tastegrid.llm import (bitplane_clusters, bpe, circulant_minhash, line_crf, maxscore, pseudonyms, recompression,
                           secret_scan, suffix_repeats, warc)
from tastegrid.session import shared_dir

PSEUDONYM_KEY = "TASTEGRID_PSEUDONYM_KEY"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key() -> str:
    """The secret key of the pseudonyms, from the environment; without one, a key for trial runs."""
    return os.environ.get(PSEUDONYM_KEY, "trial")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return maxscore.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return circulant_minhash.near_duplicates(_table(spark, data_dir, "documents"), threshold=85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and hashes of the ids and of the decoded text for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(_table(spark, data_dir, "documents"), path)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens, keys and random strings found in every document."""
    return secret_scan.scan_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    return line_crf.score_documents(docs, line_crf.fit_on_labels(docs, _table(spark, data_dir, "labels")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exact or slightly changed."""
    return benchmark.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def word_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-word sequences that earlier documents have."""
    return recompression.remove_repeats(_table(spark, data_dir, "documents"))


def byte_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier in the corpus."""
    return suffix_repeats.remove_repeats(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and listed from them, with equal payloads stored once."""
    return warc.archived_pages(_table(spark, data_dir, "pages"), f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds of k-means, with exact distances."""
    vectors = _table(spark, data_dir, "embeddings")
    return bitplane_clusters.describe_clusters(*bitplane_clusters.cluster_vectors(vectors, k=40, rounds=5))
