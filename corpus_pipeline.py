"""From raw documents to sampled pieces for training, in five stages.

Each stage works on what the one before it kept and is written before the next
one starts, so that a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.benchmark_leaks import without_leaks
from agentlens.llm.fuzzy_lines import remove_repeated_lines
from agentlens.llm.language_id import held_out, identify_languages
from agentlens.llm.near_duplicates import keep_one_per_class
from agentlens.llm.sampled_pieces import encode
from agentlens.llm.vocabulary import Vocabulary, default_model
from agentlens.sources.tables import storage_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages or have no letters."""
    rejected = identify_languages(docs, ~held_out()).where("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out; a document of which nothing is left goes."""
    cleaned = remove_repeated_lines(docs).where("n_removed is null or n_removed = 0 or text rlike '[^ \\t-\\r]'")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_per_class(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's sampled pieces, and as ``lossless`` whether they decode to the text."""
    back = encode(docs, Vocabulary.load(default_model()), with_decoded=True)
    return back.withColumn("lossless", F.col("text").eqNullSafe(F.col("decoded"))).drop("decoded")


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", no_benchmark_items),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result is stored under the session's shared storage folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
