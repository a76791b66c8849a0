"""The text operators with production parameters, each a job(spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.llm import (exact_dedup, extraction, filter_audit, mixing, packing, pieces, quality, sharding, simhash,
                            toxicity, urls)
from roadspeed.session import stage

#: Weights of the sources, in code point order, repeating.
MIX_CYCLE = (5.0, 2.0, 1.0)
#: The SentencePiece vocabulary, in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"

#: The vocabulary that sequences are packed with, the id that ends a document, and the tokens of a sequence.
BYTE_TOKENIZER, END_ID, SEQUENCE = "byte_bpe_50k.json", 2, 1024
#: The letters of the audited filters.
AUDITED = {"A": "short", "B": "monotonous", "C": "shouting", "D": "symbols", "E": "copy"}

#: Which urls to allow or block whatever the model says: host and start of the path.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Shards of the corpus, shards to a rack and racks to a region.
SHARDS, PER_RACK, RACKS = 40, 5, 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    taken = mixing.mix_sources(docs, mixing.weights_by_rank(docs, MIX_CYCLE))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with its text."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return exact_dedup.index_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document and the group of near duplicates it is in."""
    return simhash.simhash_groups(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, whether it is fit for training, and what is
    left of its text if it is."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    return quality.judge_quality(docs).select("row.doc_id", *[
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed", "base_failed", "kept", "text"])


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return pieces.encoded(docs, piece_model()).select("row.doc_id", "n_tokens", "tokens", "exact")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES, urls.train(spark)).select("row.page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, and its shard once one more is added."""
    tree = sharding.even_tree(SHARDS, RACKS, PER_RACK)
    placed = sharding.place_documents(_documents(spark, data_dir), tree, sharding.with_own_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(_documents(spark, data_dir).select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extraction.extract(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of them."""
    judged = filter_audit.text_failures(_documents(spark, data_dir).select("doc_id", "source", "text"))
    judged = filter_audit.with_labels(judged, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return filter_audit.audit_orders(judged.withColumn("part", F.coalesce("source", F.lit(""))), AUDITED)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of one length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    pieces_of = packing.token_pieces(_documents(spark, data_dir).select("doc_id", "text"), tokenizer, END_ID, SEQUENCE)
    spans = stage(
        pieces_of.select(F.monotonically_increasing_id().alias("uid"), "row.doc_id", "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return packing.pack(spans, SEQUENCE).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
