"""Bounded shortest network distances, searched tile by tile, and the paths behind them.

No path of at most ``max_route_m`` leaves that radius around its start.  So the
network is cut into square tiles, each tile gets the roads within that radius
of it, and one pass per tile finds the distances from all of its nodes.  A task
holds the roads around one tile, which road density bounds, not the size of the
network.

The table also names the node halfway along each path.  Whole paths are found
by halving: in a number of joins that grows with the logarithm of their edges.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadspeed.functions.geo import hypot
from roadspeed.operators.matching import sorted_groups
from roadspeed.session import ship_package, stage

DISTANCES = "src long, dst long, dist_m double, last_edge long, middle long"
#: If a road's nodes lie so many times further apart than it is long, positions say nothing and one tile holds all.
MAX_STRETCH = 10.0


def shortest_from(start: int, roads: dict[int, list[tuple[float, int, int]]], max_route_m: float) -> Iterator[tuple]:
    """(dst, dist_m, last_edge, middle) of all nodes within ``max_route_m`` of ``start``.

    ``roads`` has (length, edge_id, target) by source node.  Of equally short
    paths the one with the fewest edges counts, so each half of a path is
    a shorter one.  ``middle`` is None for a path of one edge.
    """
    reached = {start: []}
    ways = [(length, 1, edge, node, start) for length, edge, node in roads.get(start, ())]
    heapq.heapify(ways)
    while ways:
        dist, hops, edge, node, before = heapq.heappop(ways)
        if node in reached or dist > max_route_m:
            continue
        path = reached[node] = [*reached[before], node]
        yield node, dist, edge, path[hops // 2 - 1] if hops > 1 else None
        for length, onward, target in roads.get(node, ()):
            if target not in reached:
                heapq.heappush(ways, (dist + length, hops + 1, onward, target, node))


def _tiled(graph: DataFrame, nodes: DataFrame, max_route_m: float, tile_m: float) -> DataFrame:
    """Roads by the tiles (tx, ty) that need them; ``own`` marks those that start inside."""
    place, road = nodes.select("node_id", "x", "y"), ["source", "target", "length_m", "edge_id"]
    roads = graph.join(place.withColumnRenamed("node_id", "source"), "source")
    ends = roads.join(place.select(F.col("node_id").alias("target"), F.col("x").alias("_x"), F.col("y").alias("_y")), "target")
    # None if each road is at least as long as the way between its nodes, as it should be.
    drawn = hypot(F.col("x") - F.col("_x"), F.col("y") - F.col("_y"))
    stretch = ends.filter(drawn > F.col("length_m") + 1e-6).agg(F.max(drawn / F.greatest("length_m", F.lit(1e-9)))).first()[0]
    if stretch and stretch > MAX_STRETCH:
        return roads.select(F.lit(0).alias("tx"), F.lit(0).alias("ty"), *road, F.lit(True).alias("own"))
    reach = max_route_m * (stretch or 1.0) + 1.0

    def tile(c: str, by: float = 0.0):
        return F.floor((F.col(c) + by) / tile_m)

    return (
        roads.withColumn("tx", F.explode(F.sequence(tile("x", -reach), tile("x", reach))))
        .withColumn("ty", F.explode(F.sequence(tile("y", -reach), tile("y", reach))))
        .select("tx", "ty", *road, ((F.col("tx") == tile("x")) & (F.col("ty") == tile("y"))).alias("own")))


def network_distances(graph: DataFrame, nodes: DataFrame, max_route_m: float = 5000.0, tile_m: float = 2500.0) -> DataFrame:
    """Shortest directed distance between distinct nodes, where at most ``max_route_m``.

    ``graph`` has edge_id, source, target and length_m per edge, ``nodes`` the
    node_id, x and y of each node.  Returns src, dst, dist_m, last_edge (the edge
    that enters dst) and middle (the node halfway, null for a single edge).
    The width of the tiles changes no row.
    """
    ship_package(graph.sparkSession)
    names = [c.split()[0] for c in DISTANCES.split(", ")]

    def search(frames):
        for _, found in sorted_groups(frames, ["tx", "ty"]):
            roads: dict[int, list] = {}
            for source, *road in zip(*(found[c].tolist() for c in ("source", "length_m", "edge_id", "target"))):
                roads.setdefault(source, []).append(tuple(road))
            for start in np.unique(found["source"][found["own"]]).tolist():
                if rows := [(start, *r) for r in shortest_from(start, roads, max_route_m)]:
                    out = pd.DataFrame(rows, columns=names)
                    out["middle"] = out["middle"].astype("Int64")
                    yield out

    loose = graph.filter((F.col("source") != F.col("target")) & (F.col("length_m") <= max_route_m))
    # A stated number of partitions: by their few bytes, Spark would search all tiles in one task.
    tasks = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _tiled(loose, nodes, max_route_m, tile_m).repartition(tasks, "tx", "ty").sortWithinPartitions("tx", "ty")
    return tiles.mapInPandas(search, DISTANCES)


def path_lists(pairs: DataFrame, dist: DataFrame) -> DataFrame:
    """src, dst and ``edges``, the edges of a shortest path, for each distinct pair of ``pairs``.

    Each round puts the two halves of a path in its place, until single edges
    are left.  Pairs without a path in ``dist`` have no row.
    """
    steps = dist.select(F.col("src").alias("a"), F.col("dst").alias("b"), "last_edge", "middle")
    split = pairs.select("src", "dst").distinct().withColumns({"a": F.col("src"), "b": F.col("dst"), "at": F.lit("")})
    found = None
    while True:
        split = stage(split.join(steps, ["a", "b"]), "path-halves")
        edges = split.filter("middle is null").select("src", "dst", "at", "last_edge")
        found = edges if found is None else found.unionByName(edges)
        split = split.filter("middle is not null")
        if split.isEmpty():
            break
        halves = F.array(F.struct("a", F.col("middle").alias("b"), F.concat("at", F.lit("0")).alias("at")),
                         F.struct(F.col("middle").alias("a"), "b", F.concat("at", F.lit("1")).alias("at")))
        split = split.select("src", "dst", F.inline(halves))
    ordered = F.array_sort(F.collect_list(F.struct("at", "last_edge")))
    return found.groupBy("src", "dst").agg(F.transform(ordered, lambda e: e["last_edge"]).alias("edges"))


def saved_network_distances(spark: SparkSession, graph: DataFrame, nodes: DataFrame, path: str | None,
                            max_route_m: float = 5000.0) -> DataFrame:
    """The distance table saved below ``path``, computed and saved first if there is none.

    Each save has a new folder, whose name is published once it is complete; only
    published tables are read.  So a save that died does no harm, and of several at
    once any may be used.
    """
    if not path:
        return stage(network_distances(graph, nodes, max_route_m), "distances")
    published = f"{path}/published"
    try:
        names = spark.read.schema("folder string").parquet(published).sort("folder").take(1)
    except AnalysisException:
        names = []
    folder = names[0].folder if names else f"table-{uuid.uuid4().hex}"
    if not names:
        network_distances(graph, nodes, max_route_m).write.parquet(f"{path}/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(published)
    return spark.read.schema(DISTANCES).parquet(f"{path}/{folder}")
