"""Inspection layers, exported roads and untimed track matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.config import UTM49_EPSG, MatchConfig
from roadspeed.functions.wkt import wkt_track_points as parse_tracks
from roadspeed.functions.wkt import wkt_track_problems as track_problems
from roadspeed.operators import trajectories as tr
from roadspeed.plans.matching_jobs import MatchRun, flagship_run
from roadspeed.plans.network_jobs import load_network
from roadspeed.plans.trajectory_jobs import projected_points
from roadspeed.schemas import EDGE_COLUMNS
from roadspeed.session import prepare
from roadspeed.sources import layers as ly
from roadspeed.sources.tables import gps_fixes, road_edges, wkt_tracks

log = logging.getLogger(__name__)


def trajectory_point_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range fixes of all kept trajectories as point features with idx and EPSG code."""
    prepare(spark)
    proj = projected_points(tr.trajectory_points(gps_fixes(spark, data_dir)))
    return proj.select(
        "vehicle_id", "traj_seq", F.col("point_idx").alias("idx"), "x", "y", F.lit(UTM49_EPSG).alias("epsg")
    )


def matched_road_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road with at least one matched fix, once, with attributes and geometry."""
    run = flagship_run(spark, data_dir)
    used = run.matched_edges.select("edge_id").distinct()
    return road_edges(spark, data_dir).select(*EDGE_COLUMNS).distinct().join(used, "edge_id", "left_semi")


def _chosen_points(spark: SparkSession, data_dir: str, n: int, offset: int) -> DataFrame:
    pts = tr.trajectory_points(gps_fixes(spark, data_dir), keep_bucket=True)
    return tr.take_trajectories(pts, n=n, offset=offset)


def inspection_points(spark: SparkSession, data_dir: str, n: int = 1, offset: int = 2) -> DataFrame:
    """Point layer of the chosen trajectory (the third in key order by default)."""
    prepare(spark)
    proj = projected_points(_chosen_points(spark, data_dir, n, offset))
    return proj.select("vehicle_id", "traj_seq", "point_idx", "x", "y", F.lit(UTM49_EPSG).alias("epsg"))


def inspection_roads(spark: SparkSession, data_dir: str, n: int = 1, offset: int = 2) -> DataFrame:
    """Roads matched to the chosen trajectory's fixes, once each, all attributes.

    The trajectory is chosen before matching, so only it is matched.
    """
    prepare(spark)
    run = MatchRun(_chosen_points(spark, data_dir, n, offset), load_network(spark, data_dir))
    used = run.matched_edges.select("edge_id").distinct()
    return road_edges(spark, data_dir).select(*EDGE_COLUMNS).distinct().join(used, "edge_id", "left_semi")


def export_inspection_layers(spark: SparkSession, data_dir: str, out_dir: str, n: int = 1, offset: int = 2) -> bool:
    """Write the chosen trajectory's point layer and road layer; False when no road matched."""
    pts = inspection_points(spark, data_dir, n, offset)
    roads = inspection_roads(spark, data_dir, n, offset)
    ly.write_point_layer(pts.withColumnRenamed("point_idx", "idx"), f"{out_dir}/points",
                         ["vehicle_id", "traj_seq", "idx"])
    ly.write_road_layer(roads, f"{out_dir}/roads", ["edge_id", "source", "target", "cost", "x1", "y1", "x2", "y2"])
    if roads.isEmpty():
        log.warning("the chosen trajectory has no matched road")
        return False
    return True


def wkt_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of each parsable WKT track."""
    prepare(spark)
    return parse_tracks(wkt_tracks(spark, data_dir))


def wkt_track_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that cannot be matched as given, with the first reason."""
    prepare(spark)
    return track_problems(wkt_tracks(spark, data_dir))


def track_match_run(tracks: DataFrame, network, mcfg: MatchConfig = MatchConfig()) -> MatchRun:
    points = parse_tracks(tracks)
    return MatchRun(points, network, mcfg, group_key=["track_id"], key_types=[T.LongType()], timed=False)


def match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each untimed projected WKT track; the edge chosen for each point."""
    prepare(spark)
    run = track_match_run(wkt_tracks(spark, data_dir), load_network(spark, data_dir))
    return run.matched_edges.select("track_id", "point_idx", "edge_id")
