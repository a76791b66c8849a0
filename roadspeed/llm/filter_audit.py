"""Audit how text filters interact: what each removes in every order of them."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.session import ship_package, stage

CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failures(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py()
        plain = text.encode()
        words = plain.split()  # at ASCII white space
        rows.append({
            "short": len(words) < 50,
            "monotonous": 100 * len(set(words)) < 65 * len(words),
            "shouting": 100 * (len(plain) - len(plain.translate(None, CAPITALS))) > 5 * len(text),
            "symbols": len(plain.translate(None, SYMBOLS)) < len(plain),
        })
    kinds = pa.struct([(name, pa.bool_()) for name in ("short", "monotonous", "shouting", "symbols")])
    return pa.array(rows, kinds)


def text_failures(docs: DataFrame) -> DataFrame:
    """Which filters each document fails: doc_id, source, and the booleans

    * short: fewer than 50 words
    * monotonous: less than 65 % of the words differ
    * shouting: more than 5 % of the characters are A to Z
    * symbols: any of ``#$%&*|``
    * copy: a document with a smaller doc_id has the same text

    ``docs`` needs doc_id, source and text.  A null text is empty.  Rows that
    share a doc_id are no copies of each other, and one without an id is no
    copy of any.  Texts are compared by their SHA-256, and only ids and digests
    are shuffled; of texts that occur once, not even those are kept.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    fails = F.arrow_udf(_failures, "struct<short: boolean, monotonous: boolean, shouting: boolean, symbols: boolean>")
    read = stage(
        docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), fails(text).alias("fails")),
        "filter-failures")
    firsts = (
        read.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("same", "first"))
    return read.join(firsts, F.col("digest") == F.col("same"), "left").select(
        "doc_id", "source", "fails.*", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("copy"))


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step at which each order removes a
    document, by the set of filters that it fails (a bit mask).

    The step is a min-plus product: of the places that an order gives to the
    filters (its inverse permutation), the least among those that the document
    fails.  Documents that fail none get the step ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))))
    place = np.argsort(orders, axis=1)
    fails = np.arange(2**n_filters)[:, None] >> np.arange(n_filters) & 1
    penalty = np.where(fails, 0, n_filters)
    return orders, np.minimum((place[:, None, :] + penalty[None, :, :]).min(axis=2), n_filters)


def audit_orders(judged: DataFrame, filters: dict[str, str]) -> DataFrame:
    """What every filter removes in every order, for each part of a corpus.

    ``judged`` has one row for each document: ``part`` (null is a part), the
    booleans ``good`` and ``toxic``, and one boolean for each filter, true where
    the document fails it; nulls count as false.  ``filters`` maps a letter to
    each of these columns.

    Returns, for each part, order and step (from 1, its filter is that letter of
    ``filter_order``), the documents kept after the step, removed by it,
    redundant (failing its filter, but removed before), unique_fails (failing
    no other filter), good_lost and toxic_lost (good and toxic ones removed
    here), and shapley: what the filter removes, summed over all orders.  No
    rows give no parts.

    Only the counts of each set of failures leave the documents: at most
    2**filters numbers for each part, whatever its size.
    """
    ship_package(judged.sparkSession)
    letters, n = list(filters), len(filters)
    names = ["".join(letters[f] for f in order) for order in permutations(range(n))]
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * 2**i for i, c in enumerate(filters.values())), F.lit(0))
    tally = judged.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = tally.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("tally"))

    def removals(frames):
        orders, steps = removal_steps(n)
        row = np.arange(len(orders))[:, None]
        with_filter = [[m for m in range(2**n) if m >> f & 1] for f in range(n)]
        for frame in frames:
            for part, found in zip(frame["part"], frame["tally"]):
                weight = np.zeros((3, 2**n), dtype=np.int64)
                for t in found:
                    weight[:, t["mask"]] = t["all"], t["good"], t["toxic"]
                lost = np.zeros((3, len(orders), n + 1), dtype=np.int64)
                for counts, w in zip(lost, weight):
                    np.add.at(counts, (np.broadcast_to(row, steps.shape), steps), np.broadcast_to(w, steps.shape))
                removed, good, toxic = lost[:, :, :n]
                failing = np.array([weight[0, masks].sum() for masks in with_filter])
                in_all_orders = np.array([removed[orders == f].sum() for f in range(n)])
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1), len(orders)),
                    "kept": (weight[0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
                    "redundant": (failing[orders] - removed).ravel(),
                    "unique_fails": weight[0, 2**orders].ravel(), "good_lost": good.ravel(), "toxic_lost": toxic.ravel(),
                    "shapley": in_all_orders[orders].ravel()})

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return parts.mapInPandas(removals, f"part string, filter_order string, step int, {counts}")


def with_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` from the labels of a doc_id (quality or toxic
    is 1 in any of its rows); documents without a label are neither."""
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")
