import heapq
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.config import MatchConfig
from roadspeed.operators import network as net
from roadspeed.operators.candidates import edges_within_radius, nearest_edges
from roadspeed.operators.matching import best_paths, block_paths
from roadspeed.operators.routing import network_distances
from roadspeed.plans.matching_jobs import MatchRun
from roadspeed.plans.network_jobs import Network
from roadspeed.schemas import EDGE_SCHEMA
from roadspeed.sources.tables import road_edges


def edge(eid, s, t, *pts):
    geom = [{"x": float(x), "y": float(y)} for x, y in pts]
    length = sum(math.dist(a, b) for a, b in zip(pts, pts[1:]))
    return (eid, s, t, length, float(pts[0][0]), float(pts[0][1]), float(pts[-1][0]), float(pts[-1][1]), geom)


def exhaustive(cands: pd.DataFrame, moves: pd.DataFrame):
    steps = sorted(cands.point_idx.unique())
    options = [sorted(cands[cands.point_idx == p][["edge_id", "obs_cost"]].itertuples(index=False)) for p in steps]
    trans = {(r.a_idx, r.a_edge, r.b_idx, r.b_edge): r.trans_cost for r in moves.itertuples(index=False)}
    best = None
    for combo in itertools.product(*options):
        cost = sum(c.obs_cost for c in combo)
        ok = True
        for i in range(len(steps) - 1):
            key = (steps[i], combo[i].edge_id, steps[i + 1], combo[i + 1].edge_id)
            if key not in trans:
                ok = False
                break
            cost += trans[key]
        if ok:
            cand = (cost, [c.edge_id for c in combo])
            if best is None or cand < best:
                best = cand
    return None if best is None else best[1]


@pytest.mark.parametrize("block_fixes", [1, 3, 7, 1024])
def test_best_paths_equal_exhaustive_search(spark, block_fixes):
    """Also with ties, fixes without a candidate, and tracks that reach over several blocks."""
    rnd = random.Random(block_fixes)
    want, all_cands, all_moves = {}, [], []
    for track in range(120):
        steps = sorted(rnd.sample(range(20), rnd.randint(1, 6)))
        rows = [(p, e, rnd.choice([0, 5, 5, 9])) for p in steps for e in rnd.sample(range(8), rnd.randint(1, 3))]
        cands = pd.DataFrame(rows, columns=["point_idx", "edge_id", "obs_cost"])
        mv = [(a, ea, b, eb, rnd.choice([0, 1, 3])) for a, b in zip(steps, steps[1:])
              for p, ea, _ in rows if p == a for q, eb, _ in rows if q == b and rnd.random() < 0.8]
        moves = pd.DataFrame(mv, columns=["a_idx", "a_edge", "b_idx", "b_edge", "trans_cost"])
        best = exhaustive(cands, moves)
        if track % 10 == 9:
            rows.append((rnd.choice([21, -1]) if track % 20 == 9 else 21, None, None))
            best = None
        if best is not None:
            want[track] = dict(zip(steps, best))
        all_cands += [(track, *r) for r in rows]
        all_moves += [(track, *m, True) for m in mv]
    cands = spark.createDataFrame(all_cands, "track_id long, point_idx int, edge_id long, obs_cost long")
    moves = spark.createDataFrame(
        all_moves, "track_id long, a_idx int, a_edge long, b_idx int, b_edge long, trans_cost long, feasible boolean")
    got = {}
    for r in best_paths(cands, moves, ["track_id"], [T.LongType()], block_fixes).collect():
        assert r.point_idx not in got.setdefault(r.track_id, {})
        got[r.track_id][r.point_idx] = r.edge_id
    assert got == want and len(want) > 50


def test_blocks_of_different_length_are_searched_together():
    rows = pd.DataFrame([
        # Block 0 has one fix, whose cheaper candidate is a dead end; two moves leave the block.
        (0, 0, 0, 5, 0, 0, 1), (0, 0, 0, 6, 0, 0, 9), (0, 1, 0, 6, 1, 8, 2), (0, 1, 0, 6, 1, 7, 2),
        # The fix at 4 of block 1 has no candidate.
        (1, 0, 3, 5, 0, 0, 1), (1, -1, 3, 0, 0, 0, 0), (1, -1, 4, 0, 0, 0, 0),
        # Block 2 ends its trajectory.
        (2, 0, 3, 5, 0, 0, 1), (2, 0, 5, 6, 0, 0, 1), (2, 1, 3, 5, 5, 6, 4), (2, -1, 3, 0, 0, 0, 0),
    ], columns=["of", "kind", "a_idx", "a_edge", "b_idx", "b_edge", "cost"])
    columns = {c: rows[c].to_numpy() for c in rows.columns}
    found = [(block, start, out, bool(leaves), cost, rank, steps.tolist(), edges.tolist())
             for block, start, out, leaves, cost, rank, steps, edges in block_paths(columns, columns.pop("of"), 3)]
    assert [f for f in found if f[0] == 0] == [(0, 6, 7, True, 11, 0, [0], [6]), (0, 6, 8, True, 11, 1, [0], [6])]
    assert [f[1] for f in found if f[0] == 1] == []
    assert [(*f[:2], *f[3:]) for f in found if f[0] == 2] == [(2, 5, False, 6, 0, [3, 5], [5, 6])]


def test_distance_to_a_road_is_computed_once(spark):
    """A filter or join that repeats the geometry makes every pair of fix and road slow."""
    segs = spark.createDataFrame(
        [(1, 0.0, 0.0, 50.0, 0.0, 0.0, 50.0)],
        "edge_id long, x1 double, y1 double, x2 double, y2 double, start_offset_m double, seg_length_m double")
    fixes = spark.createDataFrame([(1, 10.0, 100.0), (2, 10.0, 100.5)], "pid int, x double, y double")
    near = edges_within_radius(fixes, segs, ["pid"])
    assert [tuple(r) for r in near.collect()] == [(1, 1, 100.0, 10.0)]
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if ("Filter" in step or "Join" in step) and "_px" in step]


def test_candidates_equal_cross_join(spark, sf0001):
    edges = road_edges(spark, sf0001)
    usable = net.usable_edges(edges)
    segs = net.edge_segments(usable)
    seg_rows = segs.collect()
    rnd = random.Random(3)
    xs = [r.x1 for r in seg_rows]
    ys = [r.y1 for r in seg_rows]
    pts = [(i, min(xs) + rnd.random() * (max(xs) - min(xs)), min(ys) + rnd.random() * (max(ys) - min(ys)))
           for i in range(150)]
    fixes = spark.createDataFrame(pts, "pid int, x double, y double")
    got = {(r.pid, r.edge_id): (r.dist_m, r.offset_m)
           for r in edges_within_radius(fixes, segs, ["pid"], MatchConfig(cell_m=37.0)).collect()}
    want = {}
    for pid, x, y in pts:
        for s in seg_rows:
            dx, dy = s.x2 - s.x1, s.y2 - s.y1
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - s.x1) * dx + (y - s.y1) * dy) / l2))
            d = math.hypot(x - (s.x1 + t * dx), y - (s.y1 + t * dy))
            if d <= 100.0:
                cur = want.get((pid, s.edge_id))
                val = (d, s.start_offset_m + t * s.seg_length_m)
                if cur is None or val < cur:
                    want[(pid, s.edge_id)] = val
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], abs=1e-6)
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-6)


def test_distances_equal_dijkstra(spark, sf0001):
    usable = net.usable_edges(road_edges(spark, sf0001))
    graph = net.graph_edges(usable, net.edge_segments(usable))
    got = {(r.src, r.dst): r.dist_m for r in network_distances(graph, net.network_vertices(usable), 1500.0).collect()}
    adj = {}
    for r in graph.collect():
        if r.source != r.target:
            adj.setdefault(r.source, []).append((r.target, r.length_m))
    want = {}
    for s in adj:
        dist = {s: 0.0}
        heap = [(0.0, s)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist.get(u, math.inf):
                continue
            for v, w in adj.get(u, []):
                nd = d + w
                if nd <= 1500.0 and nd < dist.get(v, math.inf):
                    dist[v] = nd
                    heapq.heappush(heap, (nd, v))
        want.update({(s, v): d for v, d in dist.items() if v != s})
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_components_equal_union_find(spark, sf0001):
    usable = net.usable_edges(road_edges(spark, sf0001))
    got = {r.node_id: r.component_id for r in net.weak_components(usable).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in usable.collect():
        ra, rb = find(r.source), find(r.target)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want


def toy_network(spark):
    # Two-way street 0-1-2 along y = 0 (edges 10/11, 20/21), a one-way edge 30
    # from 2 to 3, and an unconnected road 40 at y = 30.
    rows = [
        edge(10, 0, 1, (0, 0), (500, 0)), edge(11, 1, 0, (500, 0), (0, 0)),
        edge(20, 1, 2, (500, 0), (1000, 0)), edge(21, 2, 1, (1000, 0), (500, 0)),
        edge(30, 2, 3, (1000, 0), (1000, 400), (1200, 600)),
        edge(40, 8, 9, (0, 30), (1000, 30)),
    ]
    return Network(spark, spark.createDataFrame(rows, EDGE_SCHEMA))


def match(spark, network, tracks, timed=False):
    schema = "track_id long, point_idx int, x double, y double" + (", ts timestamp" if timed else "")
    pts = spark.createDataFrame(tracks, schema)
    run = MatchRun(pts, network, MatchConfig(), group_key=["track_id"], key_types=[T.LongType()], timed=timed)
    out = {}
    for r in run.matched_edges.collect():
        out.setdefault(r.track_id, {})[r.point_idx] = r.edge_id
    return out


def test_direction_parallel_road_and_waiting(spark):
    network = toy_network(spark)
    tracks = [
        # Eastbound along the street; the middle fix is nearer the unconnected road.
        (1, 0, 100.0, 2.0), (1, 1, 300.0, 18.0), (1, 2, 700.0, 1.0),
        # Westbound.
        (2, 0, 900.0, -1.0), (2, 1, 600.0, 1.0), (2, 2, 200.0, -1.0),
        # Waiting taxi drifting 3 m backwards on the one-way edge 30.
        (3, 0, 1000.5, 200.0), (3, 1, 1000.2, 197.0), (3, 2, 1000.1, 260.0),
        # A fix 101 m from every road: the whole track is unmatched.
        (4, 0, 100.0, 2.0), (4, 1, 300.0, -101.0),
        # Fixes on the first and last of three edges.
        (5, 0, 480.0, 1.0), (5, 1, 1000.0, 250.0),
    ]
    got = match(spark, network, tracks)
    assert got[1] == {0: 10, 1: 10, 2: 20}
    assert got[2] == {0: 21, 1: 21, 2: 11}
    assert got[3] == {0: 30, 1: 30, 2: 30}
    assert 4 not in got
    assert got[5] == {0: 10, 1: 30}


def test_impossible_jump_only_with_times(spark):
    import datetime as dt

    network = toy_network(spark)
    t0 = dt.datetime(2019, 4, 1, 8, 0, 0)
    tracks = [(1, 0, 10.0, 1.0, t0), (1, 1, 990.0, 1.0, t0 + dt.timedelta(seconds=5))]
    assert match(spark, network, tracks, timed=True) == {}
    untimed = [(1, 0, 10.0, 1.0), (1, 1, 990.0, 1.0)]
    assert match(spark, network, untimed) == {1: {0: 10, 1: 20}}
