"""Prepare a training corpus: quality filter, near-duplicate removal, decontamination, pseudonyms, tokens.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns a
DataFrame; ``run`` applies them to the documents of a data folder and writes each
result before the next step reads it, so no step repeats the work of an earlier one.

In the near-duplicate step rows without a doc_id pass.  Rows that repeat a doc_id are
judged together, by the smallest text of that id, and of those with the same text one
stays.  Rows with a null text go there only if they repeat a doc_id; otherwise they
pass every filter and end without tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import benchmark_leaks, bpe, circulant_minhash, jobs, line_crf, pseudonyms
from tastegrid.session import shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line classifier, trained on the labelled documents, finds bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return line_crf.keep_good(docs, line_crf.fit_on_labels(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates, once, and rows without a doc_id."""
    groups = circulant_minhash.near_duplicates(docs, threshold=80)
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmark_leaks.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key()).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
