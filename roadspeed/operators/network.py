"""Road network: validation, usable edges, straight segments, nodes, components.

The network of one city is small next to the position feed, but every step
here is still a DataFrame job so it scales with the number of edges.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.geo import hypot
from roadspeed.schemas import EDGE_COLUMNS
from roadspeed.session import cut_lineage


def network_problems(edges: DataFrame) -> DataFrame:
    """One row per edge_id and problem: missing fields, broken geometry, ambiguous id."""
    e = edges.select(*EDGE_COLUMNS)
    g = F.col("geom")
    zero_length = (F.size(g) >= 2) & F.forall(
        g, lambda v: v["x"].eqNullSafe(g[0]["x"]) & v["y"].eqNullSafe(g[0]["y"])
    )
    per_row = e.select(
        "edge_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("source").isNull(), F.lit("null_source")),
                    F.when(F.col("target").isNull(), F.lit("null_target")),
                    F.when(F.col("cost").isNull(), F.lit("null_cost")),
                    F.when(g.isNull() | (F.size(g) < 2), F.lit("short_geometry")),
                    F.when(zero_length, F.lit("zero_length")),
                )
            )
        ).alias("problem"),
    )
    copies = e.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("edge_id").agg(
        F.max("_copies").alias("_max_copies"), F.count(F.lit(1)).alias("_variants")
    )
    id_problems = per_id.select(
        "edge_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_max_copies") >= 2, F.lit("duplicate_row")),
                    F.when(F.col("_variants") >= 2, F.lit("conflicting_id")),
                )
            )
        ).alias("problem"),
    )
    return per_row.unionByName(id_problems).distinct()


def require_fields(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Check the required columns exist; warn, or with ``strict`` fail, when edges lack a required value."""
    missing = [c for c in ("edge_id", "source", "target", "cost", "geom") if c not in edges.columns]
    if missing:
        raise ValueError(f"road network lacks required columns: {missing}")
    bad = edges.filter(
        F.col("edge_id").isNull() | F.col("source").isNull() | F.col("target").isNull() | F.col("cost").isNull()
    ).count()
    if bad:
        message = f"road network has {bad} edges with missing edge_id, source, target or cost"
        if strict:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    return edges


def usable_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges with both nodes and 2+ vertices; ids on differing rows are dropped."""
    distinct_rows = edges.select(*EDGE_COLUMNS).distinct()
    ambiguous = distinct_rows.groupBy("edge_id").count().filter(F.col("count") >= 2).select("edge_id")
    return distinct_rows.filter(
        F.col("source").isNotNull() & F.col("target").isNotNull() & (F.size("geom") >= 2)
    ).join(ambiguous, "edge_id", "left_anti")


def edge_segments(usable: DataFrame) -> DataFrame:
    """Straight pieces of each usable edge with offsets along the edge."""
    pieces = usable.select(
        "edge_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.size("geom") - 2),
                lambda i: F.struct(
                    F.col("geom")[i]["x"].alias("x1"),
                    F.col("geom")[i]["y"].alias("y1"),
                    F.col("geom")[i + 1]["x"].alias("x2"),
                    F.col("geom")[i + 1]["y"].alias("y2"),
                ),
            )
        ).alias("seg_idx", "_s"),
    ).select("edge_id", F.col("seg_idx").cast("int"), "_s.*")
    pieces = pieces.withColumn("seg_length_m", hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    w = Window.partitionBy("edge_id").orderBy("seg_idx")
    return pieces.withColumn(
        "start_offset_m",
        F.coalesce(F.sum("seg_length_m").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    ).withColumn(
        "edge_length_m", F.sum("seg_length_m").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )


def edge_lengths(segments: DataFrame) -> DataFrame:
    return segments.groupBy("edge_id").agg(F.first("edge_length_m").alias("length_m"))


def graph_edges(usable: DataFrame, segments: DataFrame) -> DataFrame:
    """Usable edges with their polyline length: edge_id, source, target, length_m."""
    return usable.select("edge_id", "source", "target").join(edge_lengths(segments), "edge_id")


def network_vertices(usable: DataFrame) -> DataFrame:
    """Graph nodes with a position and in- and out-degree."""
    first_v = usable.select(
        F.col("source").alias("node_id"),
        F.lit(0).alias("_pref"),
        "edge_id",
        F.col("geom")[0]["x"].alias("x"),
        F.col("geom")[0]["y"].alias("y"),
    )
    last_v = usable.select(
        F.col("target").alias("node_id"),
        F.lit(1).alias("_pref"),
        "edge_id",
        F.element_at("geom", -1)["x"].alias("x"),
        F.element_at("geom", -1)["y"].alias("y"),
    )
    ends = first_v.unionByName(last_v)
    return ends.groupBy("node_id").agg(
        F.min_by(F.struct("x", "y"), F.struct("_pref", "edge_id")).alias("_pos"),
        F.sum(1 - F.col("_pref")).cast("int").alias("out_degree"),
        F.sum("_pref").cast("int").alias("in_degree"),
    ).select("node_id", "_pos.x", "_pos.y", "out_degree", "in_degree")


def vertex_count(edges: DataFrame) -> DataFrame:
    """Distinct non-null node ids among source and target of all rows."""
    nodes = edges.select(F.explode(F.array("source", "target")).alias("n")).filter(F.col("n").isNotNull())
    return nodes.agg(F.count_distinct("n").alias("n_vertices"))


def weak_components(usable: DataFrame) -> DataFrame:
    """Weakly connected components by alternating large-star and small-star steps.

    Converges in a logarithmic number of rounds (Kiveris et al., 2014) and runs
    until a round changes nothing; each round is a few joins and aggregations
    over the edge list, checkpointed to keep the plan short.  Returns node_id,
    component_id (the least node id).
    """
    pairs = usable.select(F.col("source").alias("a"), F.col("target").alias("b")).filter(F.col("a") != F.col("b"))
    # Undirected edge set, each edge stored once as (hi, lo).
    und = pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    und = cut_lineage(und)
    before, now = None, _edge_set_digest(und)
    while now != before:
        und = cut_lineage(_small_star(cut_lineage(_large_star(und))))
        before, now = now, _edge_set_digest(und)
    nodes = usable.select(F.explode(F.array("source", "target")).alias("node_id")).distinct()
    star = und.groupBy(F.col("hi").alias("node_id")).agg(F.min("lo").alias("_m"))
    return nodes.join(star, "node_id", "left").select(
        "node_id", F.least(F.col("node_id"), F.coalesce("_m", F.col("node_id"))).alias("component_id")
    )


def _edge_set_digest(und: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges, whatever their order."""
    edge = F.xxhash64("hi", "lo")
    return tuple(und.agg(F.count(F.lit(1)), F.bit_xor(edge), F.sum(edge.cast("decimal(38,0)"))).first())


def _both_ways(und: DataFrame) -> DataFrame:
    return und.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        und.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(und: DataFrame) -> DataFrame:
    adj = _both_ways(und)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        adj.filter(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(und: DataFrame) -> DataFrame:
    # In (hi, lo) form every edge points from a node to a smaller neighbour.
    m = und.groupBy("hi").agg(F.min("lo").alias("m"))
    to_center = und.join(m, "hi").select(F.col("lo").alias("x"), "m").filter(F.col("x") != F.col("m"))
    own = m.select(F.col("hi").alias("x"), "m")
    return to_center.unionByName(own).select(F.col("x").alias("hi"), F.col("m").alias("lo")).distinct()


def components_with_size(vertices_components: DataFrame) -> DataFrame:
    size = vertices_components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return vertices_components.join(size, "component_id").select("node_id", "component_id", "component_size")
