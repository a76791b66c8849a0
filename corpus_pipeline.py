"""The corpus pipeline: raw documents to token ids for training.

Each stage is a function of (spark, docs, sf_dir) that works on all rows of its
predecessor.  `run` writes every stage's rows to the shared checkpoint folder
and reads them back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm import exact_dedup, jobs, mixing, pieces, quality, simhash
from roadspeed.session import stage


def fit_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequent lines; reject short, repetitive and depleted documents."""
    return quality.documents_of_quality(docs).withColumn("n_chars", F.length("text").cast("long"))


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_duplicates(docs)


def distant_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the weight of its source asks for."""
    return mixing.mixed_documents(docs, mixing.weights_by_rank(docs, jobs.MIX_CYCLE))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into the ids of a SentencePiece vocabulary."""
    rows = pieces.encoded(docs, jobs.piece_model())
    return rows.select("row.doc_id", "row.lang", "row.source", "n_tokens", "tokens", "exact")


STAGES = [
    ("quality rules", fit_for_training),
    ("exact dedup", different_texts),
    ("simhash near-dedup", distant_texts),
    ("mixing sources", weighted_sources),
    ("sentencepiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
