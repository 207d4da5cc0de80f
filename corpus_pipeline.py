"""Clean a document table for training, step by step, and encode it.

Each stage takes (spark, docs, data_dir) and returns a table that is written
before the next stage reads it, so a lost executor costs one stage at most.
``data_dir`` holds what stages compare with: ``labels`` (trusted documents) and
``benchmark`` (evaluation items). All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardledger import session
from cardledger.llm import decontamination, pieces, quality_rules, secret_scan, simhash


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return quality_rules.keep_good(docs, quality_rules.fit_ratios(docs, trusted))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document with the byte spans that they stand for."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark overlap", benchmark_overlap),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored under the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = session.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
