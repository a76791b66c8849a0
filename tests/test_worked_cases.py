"""Hand-worked cases on a made-up street: what each step keeps, joins and writes."""

import datetime as dt
import json

import pytest

from roadspeed.operators import network as net
from roadspeed.operators import trajectories as tr
from roadspeed.operators.speeds import edge_slot_speeds
from roadspeed.plans import layer_jobs, matching_jobs
from roadspeed.schemas import EDGE_SCHEMA, FIX_SCHEMA
from tests.helpers import street

START = dt.datetime(2019, 4, 1, 8)


def fixes(vehicle, *steps):
    """Occupied fixes of a made-up taxi: (second, longitude, latitude)."""
    return [(vehicle, "t", "c", lon, lat, START + dt.timedelta(seconds=s), "dev", 30.0, 90, "0", "", "", "1", "blue",
             START.date(), START + dt.timedelta(seconds=s)) for s, lon, lat in steps]


EAST = fixes("A", (0, 114.001, 22.5), (30, 114.002, 91.0), (60, 114.004, 22.5), (90, 114.007, 22.5))
NOWHERE = fixes("B", (0, 114.001, 91.0), (30, 114.001, 91.0), (60, 114.001, 91.0))
FAR = fixes("C", (0, 114.001, 22.5), (30, 115.0, 22.5), (60, 114.001, 22.5))
LEAP = fixes("D", (0, 114.001, 22.5), (1, 114.015, 22.5), (2, 114.001, 22.5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables of the street, with each road stored twice."""
    root = str(tmp_path_factory.mktemp("street"))
    spark.createDataFrame(EAST + NOWHERE + FAR + LEAP, FIX_SCHEMA).write.parquet(f"{root}/gps_fixes.parquet")
    edges = street(spark).edges
    edges.unionByName(edges).write.parquet(f"{root}/road_edges.parquet")
    return root


def test_fixes_around_a_bad_position_keep_their_numbers_and_edges(spark, folder):
    matched = matching_jobs.map_match_fixes(spark, folder).collect()
    assert sorted((r.vehicle_id, r.point_idx, r.edge_id) for r in matched) == [("A", 0, 0), ("A", 2, 2), ("A", 3, 4)]


def test_unmatched_trajectories_have_the_first_reason(spark, folder):
    got = {r.vehicle_id: (r.n_points, r.n_valid, r.reason) for r in matching_jobs.unmatched_trajectories(spark, folder).collect()}
    assert got == {"B": (3, 0, "no_valid_fix"), "C": (3, 3, "no_candidate"), "D": (3, 3, "no_feasible_path")}


def test_layers_hold_each_matched_road_once(spark, folder, tmp_path):
    assert sorted(r.edge_id for r in layer_jobs.matched_road_layer(spark, folder).collect()) == [0, 2, 4]
    assert layer_jobs.export_inspection_layers(spark, folder, str(tmp_path / "first"), offset=0)
    points = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "first/points")).collect()]
    roads = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "first/roads")).collect()]
    assert sorted(p["properties"]["idx"] for p in points) == [0, 2, 3]
    assert {(p["geometry"]["type"], p["crs"]) for p in points} == {("Point", "EPSG:32649")}
    assert sorted(r["properties"]["edge_id"] for r in roads) == [0, 2, 4]
    assert all(len(r["geometry"]["coordinates"]) == 2 for r in roads)
    assert not layer_jobs.export_inspection_layers(spark, folder, str(tmp_path / "third"))


def test_track_without_times_is_matched_point_by_point(spark):
    network = street(spark)
    x, y = network.edges.filter("edge_id = 0").select("x1", "y1").first()
    wkt = "LINESTRING(" + ",".join(f"{x + m} {y + 3}" for m in (1000, 700, 100)) + ")"
    tracks = spark.createDataFrame([(5, wkt), (6, "LINESTRING EMPTY")], "track_id long, wkt string")
    matched = layer_jobs.track_match_run(tracks, network).matched_edges.collect()
    assert sorted((r.track_id, r.point_idx, r.edge_id) for r in matched) == [(5, 0, 7), (5, 1, 5), (5, 2, 1)]


def test_arrays_flatten_back_and_whole_trajectories_are_chosen(spark):
    rows = EAST + NOWHERE + FAR + fixes("A", (900, 114.0, 22.5), (910, 114.0, 22.5), (920, 114.0, 22.5))
    points = tr.trajectory_points(spark.createDataFrame(rows, FIX_SCHEMA))
    arrays = tr.trajectory_arrays(points)
    nested = {(r.vehicle_id, r.traj_seq): [f.point_idx for f in r.fixes] for r in arrays.collect()}
    assert nested == {("A", 0): [0, 1, 2, 3], ("A", 1): [0, 1, 2], ("B", 0): [0, 1, 2], ("C", 0): [0, 1, 2]}
    flat = tr.explode_trajectories(arrays)
    assert sorted(flat.collect()) == sorted(points.select(flat.columns).collect())
    third = tr.take_trajectories(points).collect()
    assert [(r.vehicle_id, r.traj_seq) for r in third] == [("B", 0)] * 3
    some = [(r.vehicle_id, r.traj_seq) for r in tr.sample_trajectories(points, n=2).collect()]
    assert len(set(some)) == 2 and all(some.count(k) == len(nested[k]) for k in some)
    again = tr.sample_trajectories(points.repartition(3, "lon"), n=2).collect()
    assert sorted(some) == sorted((r.vehicle_id, r.traj_seq) for r in again)


def test_speeds_are_means_by_edge_and_five_minutes(spark):
    rows = [(1, START, 10.0), (1, START + dt.timedelta(seconds=299), 40.0), (1, START + dt.timedelta(seconds=300), 7.0), (2, START, 5.0)]
    slot = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) // 300
    got = edge_slot_speeds(spark.createDataFrame(rows, "edge_id long, ts timestamp, speed double")).collect()
    assert sorted(map(tuple, got)) == [(1, slot, 25.0, 2), (1, slot + 1, 7.0, 1), (2, slot, 5.0, 1)]


def test_network_faults_are_named_and_reported(spark):
    bent, point = [{"x": 0.0, "y": 0.0}, {"x": 9.0, "y": 0.0}], {"x": 0.0, "y": 0.0}
    road = lambda i, s=1, t=2, cost=9.0, geom=bent: (i, s, t, cost, 0.0, 0.0, 9.0, 0.0, geom)
    rows = [road(1), road(2, s=None), road(3, cost=None), road(4, geom=[point]), road(5, geom=[point, point]),
            road(6), road(6), road(7), road(7, t=3)]
    edges = spark.createDataFrame(rows, EDGE_SCHEMA)
    assert sorted(map(tuple, net.network_problems(edges).select("edge_id", "problem").collect())) == [
        (2, "null_source"), (3, "null_cost"), (4, "short_geometry"), (5, "zero_length"), (6, "duplicate_row"), (7, "conflicting_id")]
    with pytest.warns(UserWarning, match="2 edges"):
        net.require_fields(edges)
    with pytest.raises(ValueError, match="2 edges"):
        net.require_fields(edges, strict=True)
    with pytest.raises(ValueError, match="geom"):
        net.require_fields(edges.drop("geom"))
