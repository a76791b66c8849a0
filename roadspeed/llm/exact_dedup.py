"""Find documents with equal text through an extendible hash index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import SPACE
from roadspeed.session import stage


def normalized(text: str) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE + "+", " ")


def _directory_depth(keys: DataFrame, capacity: int) -> int:
    """Bits of the key that the directory needs so that no bucket holds more
    than ``capacity`` keys: it doubles as often as the fullest bucket asks for,
    until none is overfull."""
    depth = 0
    while True:
        bucket = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0)
        fullest = keys.groupBy(bucket.alias("b")).count().agg(F.max("count")).first()[0] or 0
        if fullest <= capacity:
            return depth
        depth += max(1, math.floor(math.log2(fullest / capacity)))


def index_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """One row for each document, with the group of equal texts it belongs to.

    Texts are equal when their bytes are, after `normalized`.  The index lies in
    shared files: pages hold the rows with a 64-bit key of their text, and a
    directory of key prefixes assigns keys to buckets, doubling while a bucket
    is overfull.  The owner of a bucket chains the different texts that meet
    under one key, comparing whole texts.  Copies are merged before they are
    shuffled, so a text that fills a third of the table burdens no task.

    ``docs`` needs doc_id and text; all columns return in the struct ``row``.
    Beside it: text_sha256, keep_id (least doc_id of the group; null only if
    all are), group_size and kept (true for exactly one row of each group, also
    where whole rows repeat).  Null text counts as empty text.
    """
    return _grouped(docs, capacity)[1].select("row", "text_sha256", "keep_id", "group_size", "kept")


def _grouped(docs: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """The index's pages, and their rows with their groups."""
    text = normalized("text")
    pages = stage(
        docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("key"),
                    F.monotonically_increasing_id().alias("uid")),
        "text-index")
    depth = _directory_depth(pages.select("key").distinct(), capacity)
    bucket = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    first = F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id").alias("doc_id"), "uid"))
    chains = (
        pages.withColumn("text", F.regexp_replace(F.coalesce("row.text", F.lit("")), SPACE + "+", " "))
        .groupBy("key", "text_sha256", "text")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(bucket.alias("bucket"), "key", "text_sha256", "first", "group_size")
    )
    chains = stage(chains.repartition(2**depth, "bucket").sortWithinPartitions("key"), "text-chains")
    grouped = pages.join(chains, ["key", "text_sha256"], "left").select(
        "uid", "row", "text_sha256",
        F.when(F.col("first").isNull(), F.col("row.doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.uid") == F.col("uid"), F.lit(True)).alias("kept"),
    )
    return pages, grouped


def without_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """The rows of ``docs`` that stay: one for each different text."""
    pages, grouped = _grouped(docs, capacity)
    extra = stage(grouped.filter(~F.col("kept")).select("uid"), "text-copies")
    return pages.join(extra, "uid", "left_anti").select("row.*")
