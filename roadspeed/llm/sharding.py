"""Place documents in shards through a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import running_total
from roadspeed.session import cut_lineage

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int, racks: int, per_rack: int) -> Tree:
    """Shards 0, 1, 2... of weight 1, with ``per_rack`` to a rack and ``racks`` to a region."""
    tree: Tree = {}
    for s in range(shards):
        tree.setdefault(s // (racks * per_rack), {}).setdefault(s // per_rack, {})[s] = 1.0
    return tree


def with_own_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that no other
    subtree changes its weight and rows move into the new shard only."""
    return tree | {max(tree, default=-1) + 1: {max((r for racks in tree.values() for r in racks), default=-1) + 1: {shard: weight}}}


def _weight(node) -> float:
    return float(node) if not isinstance(node, dict) else sum(map(_weight, node.values()))


def _winner(key: Column, level: str, children: dict) -> Column:
    """The child with the least weighted draw.

    Draws are exponential with the child's weight as rate: each child wins in
    proportion to its weight, and a changed weight changes its own draw only.
    """
    nodes = F.array(*[F.struct(F.lit(k).alias("id"), F.lit(_weight(c)).alias("weight")) for k, c in children.items() if _weight(c) > 0])

    def draw(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["id"]), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["id"].alias("id"))

    return F.array_min(F.transform(nodes, draw))["id"]


def _by_id(chosen: Column, below: dict[int, Column]) -> Column:
    found = F.lit(None)
    for i, value in below.items():
        found = F.when(chosen == i, value).otherwise(found)
    return found


def shard_of(df: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add the shard of each key: one draw among the regions, one among the
    racks of the region that won and one among that rack's shards.  When the
    weight of a subtree changes, keys move into or out of that subtree and
    inside it, and nowhere else."""
    k = F.col(key)
    racks = {r: _winner(k, "rack", c) for r, c in tree.items() if _weight(c) > 0}
    shards = {r: _winner(k, "shard", c) for region in tree.values() for r, c in region.items() if _weight(c) > 0}
    return (df.withColumn("_region", _winner(k, "region", tree)).withColumn("_rack", _by_id(F.col("_region"), racks))
            .withColumn(name, _by_id(F.col("_rack"), shards)).drop("_region", "_rack"))


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Columns doc_id, size (UTF-8 bytes plus 16 for the record's head),
    text_crc32, shard, slot and grown_shard: the shard after the tree has grown.

    doc_id and the tree alone decide on the shard; null ids share one.  Slots
    count the rows of a shard from 0 without gaps, in hash order.  A null text
    is empty.  Repeated rows get slots of their own.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("draw"), F.lit(1).alias("one"))
    rows = cut_lineage(shard_of(shard_of(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard"))
    numbered = running_total(rows, "shard", "draw", "one", rows.count(), ties=False)
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("running") - 1).alias("slot"), "grown_shard")
