"""Streaming fix jobs on small made-up feeds, replayed file by file with restarts."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest

from roadspeed.config import MatchConfig
from roadspeed.functions.geo import project_utm
from roadspeed.operators import network as net
from roadspeed.operators.candidates import cell_segment_lists, edges_within_radius, nearest_edge_by_cell, nearest_edges
from roadspeed.operators.trajectories import points_to_match
from roadspeed.sources.tables import road_edges

T0 = dt.datetime(2019, 4, 1, 8, 0, 0)
FAR = dt.datetime(2100, 1, 1)


def fix(vehicle, ts, recv, lon=114.0, lat=22.5, speed=30.0, status="1"):
    """One made-up fix row in table column order."""
    day = (ts or recv).date()
    return (vehicle, "t", "c", lon, lat, ts, "dev", speed, 90, "0", "", "", status, "blue", day, recv)


def sec(s):
    return T0 + dt.timedelta(seconds=s)


def end_marker():
    """Made-up lone fix at (0, 0) long after the feed: no session, no road, moves the watermark."""
    return [fix("end-of-feed", FAR, FAR, lon=0.0, lat=0.0)]


def _tiny_network(spark):
    """Two made-up parallel road pieces, 10 m north and 30 m south of a base point."""
    base = project_utm(spark.createDataFrame([(114.0, 22.5)], "lon double, lat double")).first()
    x0, y0 = base.x, base.y
    segs = spark.createDataFrame(
        [(7, x0 - 50, y0 + 10, x0 + 50, y0 + 10), (8, x0 - 50, y0 - 30, x0 + 50, y0 - 30)],
        "edge_id long, x1 double, y1 double, x2 double, y2 double",
    )
    return cell_segment_lists(segs)


def test_cell_snap_equals_nearest_candidate(spark, sf0001):
    usable = net.usable_edges(road_edges(spark, sf0001))
    segs = net.edge_segments(usable)
    rows = segs.select("x1", "y1").collect()
    rnd = random.Random(5)
    lo_x, hi_x = min(r.x1 for r in rows), max(r.x1 for r in rows)
    lo_y, hi_y = min(r.y1 for r in rows), max(r.y1 for r in rows)
    pts = spark.createDataFrame(
        [(i, lo_x + rnd.random() * (hi_x - lo_x), lo_y + rnd.random() * (hi_y - lo_y)) for i in range(400)],
        "pid int, x double, y double",
    )
    cfg = MatchConfig(cell_m=53.0)
    got = {r.pid: (r.edge_id, r.dist_m) for r in nearest_edge_by_cell(pts, cell_segment_lists(segs, cfg), cfg).collect()}
    near = nearest_edges(edges_within_radius(pts, segs, ["pid"], cfg), ["pid"], 1)
    want = {r.pid: (r.edge_id, r.dist_m) for r in near.collect()}
    assert set(got) == set(want)
    for k, (e, d) in want.items():
        assert got[k][1] == pytest.approx(d, abs=1e-6)
        assert got[k][0] == e or math.isclose(got[k][1], d, abs_tol=1e-9)
