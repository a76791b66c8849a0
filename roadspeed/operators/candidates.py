"""Spatial range join of fixes to road edges.

A bare distance predicate would plan as a nested-loop join, so both sides are
keyed by grid cell: each straight road segment is listed under every cell
its ``radius``-padded outline can reach, each fix under its own cell, and the
equi-join on the cell is followed by the exact distance test.  Spark picks the
kind of join by the size of the segment side, and adaptive execution splits
skewed cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.config import MatchConfig
from roadspeed.functions.geo import closest_on_segment, hypot, point_on_segment


def segment_cells(segments: DataFrame, radius_m: float, cell_m: float) -> DataFrame:
    """(cx, cy) grid cells each segment may have a fix within ``radius_m`` in."""
    r, c = float(radius_m), float(cell_m)
    lo_x = F.floor((F.least("x1", "x2") - r) / c).cast("long")
    hi_x = F.floor((F.greatest("x1", "x2") + r) / c).cast("long")
    lo_y = F.floor((F.least("y1", "y2") - r) / c).cast("long")
    hi_y = F.floor((F.greatest("y1", "y2") + r) / c).cast("long")
    cells = segments.withColumn("cx", F.explode(F.sequence(lo_x, hi_x))).withColumn(
        "cy", F.explode(F.sequence(lo_y, hi_y))
    )
    # Drop cells whose centre is farther from the segment than radius + half the cell diagonal.
    mx = (F.col("cx") + 0.5) * c
    my = (F.col("cy") + 0.5) * c
    _, px, py = closest_on_segment(mx, my, F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    reach = r + c * math.sqrt(2.0) / 2.0
    return cells.filter(hypot(mx - px, my - py) <= reach)


def edges_within_radius(fixes: DataFrame, segments: DataFrame, keys: list[str],
                        cfg: MatchConfig = MatchConfig()) -> DataFrame:
    """Every usable edge within ``radius_m`` of each fix: keys, edge_id, dist_m, offset_m.

    ``fixes`` carries ``keys`` plus x, y.  dist_m is the least distance to the
    polyline and offset_m the distance along it to the closest point (the
    smallest offset when several points are equally close).
    """
    cells = segment_cells(
        segments.select("edge_id", "x1", "y1", "x2", "y2", "start_offset_m", "seg_length_m"),
        cfg.radius_m,
        cfg.cell_m,
    )
    pts = fixes.select(
        *keys,
        F.col("x").alias("_px"),
        F.col("y").alias("_py"),
        F.floor(F.col("x") / cfg.cell_m).cast("long").alias("cx"),
        F.floor(F.col("y") / cfg.cell_m).cast("long").alias("cy"),
    )
    ends = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    t, _, _ = closest_on_segment(F.col("_px"), F.col("_py"), *ends)
    qx, qy = point_on_segment(F.col("_t"), *ends)
    place = F.struct(
        hypot(F.col("_px") - F.col("_qx"), F.col("_py") - F.col("_qy")).alias("dist_m"),
        (F.col("start_offset_m") + F.col("_t") * F.col("seg_length_m")).alias("offset_m"))
    # Each step is a column of its own, and inline keeps the filter behind them: pushed
    # below the steps, it would repeat the whole geometry many times over.
    near = (
        pts.join(cells, ["cx", "cy"])
        .withColumn("_t", t)
        .withColumns({"_qx": qx, "_qy": qy})
        .select(*keys, "edge_id", F.inline(F.array(place)))
        .filter(F.col("dist_m") <= cfg.radius_m)
    )
    best = near.groupBy(*keys, "edge_id").agg(F.min(F.struct("dist_m", "offset_m")).alias("_best"))
    return best.select(*keys, "edge_id", "_best.dist_m", "_best.offset_m")


def nearest_edges(candidates: DataFrame, keys: list[str], k: int = 4) -> DataFrame:
    """Keep the k nearest candidates per fix (ties to the smaller edge id), ranked from 1."""
    w = Window.partitionBy(*keys).orderBy("dist_m", "edge_id")
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def cell_segment_lists(segments: DataFrame, cfg: MatchConfig = MatchConfig()) -> DataFrame:
    """Per grid cell, the segments a fix in that cell may lie within ``radius_m`` of.

    One row per (cx, cy) with an array of segments: a fix joins exactly one
    row, so its nearest edge is found with array functions and no grouping,
    which keeps a streaming snap stateless.  A cell's list is bounded by the
    road density, not by the data volume.
    """
    cells = segment_cells(segments.select("edge_id", "x1", "y1", "x2", "y2"), cfg.radius_m, cfg.cell_m)
    return cells.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("edge_id", "x1", "y1", "x2", "y2")).alias("segs")
    )


def nearest_edge_by_cell(points: DataFrame, cell_lists: DataFrame, cfg: MatchConfig = MatchConfig()) -> DataFrame:
    """Add edge_id and dist_m of the nearest segment within ``radius_m`` (ties to the smaller
    edge id); points with none are dropped.  ``points`` carries x, y.

    The join always goes by cell, so the search is spread over the tasks of the join
    even where the points come in one partition.
    """
    keyed = points.withColumn("cx", F.floor(F.col("x") / cfg.cell_m).cast("long")).withColumn(
        "cy", F.floor(F.col("y") / cfg.cell_m).cast("long")
    )
    x, y = F.col("x"), F.col("y")

    # Functions on arrays repeat an expression wherever it is used, so each step has its own pass.
    def place(s):
        t, _, _ = closest_on_segment(x, y, s["x1"], s["y1"], s["x2"], s["y2"])
        return F.struct(s.alias("s"), t.alias("t"))

    def offset(p):
        qx, qy = point_on_segment(p["t"], *(p["s"][c] for c in ("x1", "y1", "x2", "y2")))
        return F.struct((x - qx).alias("dx"), (y - qy).alias("dy"), p["s"]["edge_id"].alias("edge_id"))

    def dist(o):
        return F.struct(hypot(o["dx"], o["dy"]).alias("dist_m"), o["edge_id"].alias("edge_id"))

    nearest = F.array_min(F.transform(F.transform(F.transform("segs", place), offset), dist))
    # inline keeps the filter behind the search: pushed below, it would search a second time.
    return (
        keyed.join(cell_lists.hint("merge"), ["cx", "cy"])
        .select(*points.columns, F.inline(F.array(nearest)))
        .filter(F.col("dist_m") <= cfg.radius_m)
        .select(*points.columns, "edge_id", "dist_m")
    )
