"""Complete routes and route lines on a small made-up street network."""

import re

import pytest
from pyspark.sql import types as T

from roadspeed.config import MatchConfig
from roadspeed.operators.routing import path_lists, saved_network_distances
from roadspeed.plans.matching_jobs import MatchRun, road_travel_speeds_of
from roadspeed.plans.network_jobs import load_network
from tests.test_matching import toy_network


def run_for(spark, tracks):
    pts = spark.createDataFrame(tracks, "track_id long, point_idx int, x double, y double")
    return MatchRun(pts, toy_network(spark), MatchConfig(), group_key=["track_id"], key_types=[T.LongType()],
                    timed=False)


def test_travel_speeds_share_distance_and_time_along_the_route(spark):
    pts = [(1, 0, 480.0, 1.0, 1000.0), (1, 1, 1000.0, 250.0, 1077.0),  # 20 m of 10, all of 20, 250 m of 30
           (2, 0, 100.0, 0.0, 290.0), (2, 1, 160.0, 0.0, 310.0),       # 60 m along 10, counted where it began
           (3, 0, 1000.5, 200.0, 600.0), (3, 1, 1000.2, 197.0, 640.0),  # drifts back: only time
           (4, 0, 300.0, 0.0, 600.0), (4, 1, 310.0, 0.0, 600.0)]       # no time between the fixes
    frame = spark.createDataFrame(pts, "track_id long, point_idx int, x double, y double, s double").selectExpr(
        "track_id", "point_idx", "x", "y", "timestamp_seconds(s) as ts")
    run = MatchRun(frame, toy_network(spark), MatchConfig(), group_key=["track_id"], key_types=[T.LongType()])
    got = {(r.edge_id, r.slot): (r.distance_m, r.time_s, r.speed_kmh) for r in road_travel_speeds_of(run).collect()}
    want = {(10, 3): (20.0, 2.0), (20, 3): (500.0, 50.0), (30, 3): (250.0, 25.0), (10, 0): (60.0, 20.0), (30, 2): (0.0, 40.0)}
    assert got.keys() == want.keys()
    for key, (metres, seconds) in want.items():
        assert got[key] == pytest.approx((metres, seconds, 3.6 * metres / seconds), abs=1e-6)


def test_paths_by_halves_are_connected_and_as_long_as_the_distance(spark, sf0001):
    network = load_network(spark, sf0001)
    dist = network.distances()
    ends = {r.edge_id: r for r in network.graph.collect()}
    want = {(r.src, r.dst): r.dist_m for r in dist.collect()}
    got = path_lists(dist.union(dist), dist).collect()
    assert {(r.src, r.dst) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        edges = [ends[e] for e in r.edges]
        assert [r.src, *[e.target for e in edges]] == [*[e.source for e in edges], r.dst]
        assert sum(e.length_m for e in edges) == pytest.approx(want[r.src, r.dst], abs=1e-6)


def test_saves_that_died_do_no_harm(spark, sf0001, tmp_path):
    network = load_network(spark, sf0001)
    whole = network.distances(900.0).count()
    for at, parts in (("a", 1), ("b", 0)):
        path = f"{tmp_path}/{at}"
        for _ in range(parts):  # made up: a part of a table that was never published
            network.distances(900.0).limit(3).write.parquet(f"{path}/table-dead")
        (tmp_path / at / "published" / "_temporary").mkdir(parents=True)
        for _ in range(2):
            assert saved_network_distances(spark, network.graph, network.vertices, path, 900.0).count() == whole
    assert len(list((tmp_path / "a").glob("table-*"))) == 2
