"""Near-duplicate documents by the Hamming distance of their SimHash."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadspeed.operators.network import weak_components
from roadspeed.session import cut_lineage, ship_package, stage

SEED = 42
BYTES = 8
VOTES_AT_ONCE = 1 << 16


def simhash(text: bytes, width: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: bit b is 1 if it is set in more
    than half of the hashes of all ``width``-word shingles.  A shorter text is
    one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    if len(words) < width:
        words = [b" ".join(words)]
        width = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, width: int = 4) -> Column:
    """SimHash of a text column as a long; null text has fingerprint 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    text = F.col(text) if isinstance(text, str) else text
    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _grow(values: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links (lower, higher) that join what is linked in one posting list: one
    for each member but the first of each group.  What has been reached is not
    compared again, so a dense list costs little more than its length."""
    low, high = [], []
    while len(values):
        start, values = values[0], values[1:]
        reached = [start]
        while reached and len(values):
            near = np.bitwise_count(values ^ reached.pop()) <= max_bits
            if near.any():
                found = values[near]
                low.append(np.full(len(found), start))
                high.append(found)
                reached.extend(found)
                values = values[~near]
    return low, high


def _links_of_lists(max_bits: int):
    """Read posting lists sorted by (places, shared, fp); emit links."""

    def links(batches):
        held = None
        for batch in batches:
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            places, shared, fp = held
            starts = np.flatnonzero((places[1:] != places[:-1]) | (shared[1:] != shared[:-1])) + 1
            if len(starts):
                yield from emit(np.concatenate(([0], starts)), fp[: starts[-1]])
                held = [x[starts[-1] :] for x in held]  # the last list may go on in the next batch
        if held is not None:
            yield from emit(np.array([0]), held[2])

    def emit(starts, fp):
        fp = fp.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
        sizes = np.diff(np.append(starts, len(fp)))
        pairs = starts[sizes == 2]
        a, b = fp[pairs], fp[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        low, high = [a[near]], [b[near]]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            more = _grow(fp[at : at + size], max_bits)
            low += more[0]
            high += more[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (low, high)],
                                         names=["source", "target"])

    return links


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Groups of fingerprints that chains of links join; two are linked when
    they differ in at most ``max_bits`` bits.

    Fingerprints that differ in at most b bits share the byte at no fewer than
    8 - b of their 8 byte positions.  The inverted index therefore has one
    posting list for each choice of 8 - b positions and their bytes: a pair
    meets in a list exactly when its tally of shared positional bytes reaches
    that number.  Pairs that meet are verified bit by bit, and each list emits
    links that join its groups rather than all its pairs.

    ``fingerprints`` has the long column fp, repeats allowed.  Returns node_id
    and component_id (the least fingerprint of the group) for those that have
    a link; the others stand alone.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be 0 to {BYTES - 1}")
    ship_package(fingerprints.sparkSession)
    masks = []
    for places in combinations(range(BYTES), BYTES - max_bits):
        mask = sum(0xFF << 8 * p for p in places)
        masks.append(F.lit(mask - (1 << 64) if mask >> 63 else mask))
    postings = (
        fingerprints.select("fp").distinct()
        .select("fp", F.posexplode(F.array(*masks)).alias("places", "mask"))
        .select("places", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"), "fp")
        .repartition("places", "shared").sortWithinPartitions("places", "shared", "fp")
    )
    links = postings.mapInArrow(_links_of_lists(max_bits), "source long, target long").distinct()
    return weak_components(cut_lineage(links))


def _members(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, the least fingerprint of each row's group."""
    groups = near_fingerprints(fingerprints, max_bits)
    return fingerprints.join(groups, F.col("fp") == F.col("node_id"), "left").withColumn(
        "component", F.coalesce("component_id", "fp")).drop("node_id", "component_id")


def simhash_groups(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id: the least
    doc_id that links reach from the document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; equal fingerprints, that of texts without words included, are linked
    too.  Repeated rows stay repeated; a null doc_id never names a group that
    has another one.
    """
    ship_package(docs.sparkSession)
    prints = cut_lineage(docs.select("doc_id", fingerprint("text", width).alias("fp")))
    rows = _members(prints, max_bits)
    least = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(least, "component").select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay: of each group the one with the least
    doc_id (null last; of repeated rows, one)."""
    ship_package(docs.sparkSession)
    rows = stage(docs.select(F.struct("*").alias("row"), fingerprint("text", width).alias("fp"),
                             F.monotonically_increasing_id().alias("uid")), "simhash")
    members = _members(rows.select(F.col("row.doc_id").alias("doc_id"), "uid", "fp"), max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "uid")
    groups = members.groupBy("component").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("size"))
    more = groups.filter("size > 1").select("component", F.col("first.uid").alias("stays"))
    extra = members.join(more, "component").filter("uid != stays").select("uid")
    return rows.join(stage(extra, "simhash-extra"), "uid", "left_anti").select("row.*")
