import datetime as dt
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadspeed.config import TrajectoryConfig
from roadspeed.operators.trajectories import trajectory_points, with_time_gap
from roadspeed.schemas import FIX_SCHEMA

T0 = dt.datetime(2019, 4, 1, 23, 50, 0)


def fix(vid, seconds, lon=114.0, lat=22.5, speed=10.0, status="1"):
    ts = T0 + dt.timedelta(seconds=seconds)
    return (vid, "t", "c", lon, lat, ts, "d", speed, 0, "0", "", "", status, "blue", ts.date(), ts)


def frame(spark, rows):
    return spark.createDataFrame(rows, FIX_SCHEMA)


def cut(rows, gap_s=180.0, min_points=3, wrap=False):
    """Brute-force reference: sort per vehicle, cut, keep, number."""
    out = []
    by_vid = {}
    for r in rows:
        if r[12] == "0" or r[5] is None:
            continue
        by_vid.setdefault(r[0], []).append(r)
    for vid, rs in by_vid.items():
        rs.sort(key=lambda r: (r[5], r[3], r[4], r[7]))
        trajs, cur = [], [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            gap = (r[5] - prev[5]).total_seconds()
            if wrap:
                gap = gap % 86400
            if gap >= gap_s:
                trajs.append(cur)
                cur = [r]
            else:
                cur.append(r)
        trajs.append(cur)
        kept = [t for t in trajs if len(t) >= min_points]
        for seq, t in enumerate(kept):
            for i, r in enumerate(t):
                out.append((vid, seq, i, r[5], r[3]))
    return sorted(out)


def result(df):
    return sorted((r.vehicle_id, r.traj_seq, r.point_idx, r.ts, r.lon) for r in df.collect())


def test_gap_boundary_and_day_wrap(spark):
    rows = [fix("A", s) for s in (0, 10, 20, 199.999, 210, 390, 400, 410)]
    rows += [fix("B", s) for s in (0, 10, 20, 86450, 86460, 86470)]
    df = frame(spark, rows)
    got = result(trajectory_points(df))
    assert got == cut(rows)
    seqs_a = {(p, s) for v, s, p, _, _ in got if v == "A"}
    assert (3, 0) in seqs_a  # 179.999 s continues
    assert (0, 1) in seqs_a  # exactly 180 s splits
    wrapped = result(trajectory_points(df, TrajectoryConfig(wrap_days=True)))
    assert wrapped == cut(rows, wrap=True)
    assert len({s for v, s, *_ in wrapped if v == "B"}) == 1


def test_status_rules_and_repeats(spark):
    rows = [fix("C", 0, status="0"), fix("C", 5, status=""), fix("C", 5, status=""), fix("C", 7, status="00"),
            fix("C", 9, status=None), fix("C", 11, status="2")]
    got = result(trajectory_points(frame(spark, rows)))
    assert len(got) == 5 and [p for _, _, p, _, _ in got] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("bucket_s,bucket_rows", [(1, 10**5), (60, 10**5), (3600, 10**5), (10**7, 10**5), (10**7, 5), (600, 20)])
def test_matches_brute_force_for_any_bucket_width(spark, bucket_s, bucket_rows):
    rnd = random.Random(7)
    rows = []
    for v in range(6):
        t = 0.0
        for _ in range(rnd.randint(5, 60)):
            t += rnd.choice([0, 0.5, 10, 30, 179, 180, 181, 600, 86430])
            rows.append(fix(f"V{v}", t, lon=114 + rnd.random() / 100, status=rnd.choice(["1", "1", "0", ""])))
    # A hot key holding a large share of all rows.
    rows += [fix("HOT", i * 7.0 + (i % 3) * 0.25, lon=113.9 + (i % 5) / 1000) for i in range(400)]
    rnd.shuffle(rows)
    df = frame(spark, rows).repartition(5)
    assert result(trajectory_points(df, TrajectoryConfig(bucket_s=bucket_s, bucket_rows=bucket_rows))) == cut(rows)


def test_tasks_grow_in_number_not_in_size(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = [fix(f"V{i % 7}", i * 20.0) for i in range(40 * few)]
    points = trajectory_points(frame(spark, rows), TrajectoryConfig(bucket_s=60, task_rows=10))
    assert result(points) == cut(rows)
    assert points.rdd.getNumPartitions() == 4 * few


def test_gap_first_fix_null_and_repeat_zero(spark):
    rows = [fix("A", 0), fix("A", 0), fix("A", 30)]
    gaps = sorted((r.gap_us is None, r.gap_us) for r in with_time_gap(frame(spark, rows), 60).collect())
    assert [g for _, g in gaps] == [0, 30_000_000, None]


SPILLING_RUN = """
from pyspark.sql import SparkSession
from tests.test_trajectories import fix, frame, result, trajectory_points
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.driver.memory", "3g")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "7").getOrCreate())
rows = [fix(f"V{v}", t, lon=114 + t / 1e5) for v in range(9) for t in (0, 0, 0, 20, 20, 400, 400, 400, 420, 420, 900, 900, 900)]
got = result(trajectory_points(frame(spark, rows)))
runs = {}
for vehicle, seq, idx, *_ in got:
    runs.setdefault((vehicle, seq), []).append(idx)
assert {k: sorted(v) for k, v in runs.items()} == {
    (f"V{v}", s): list(range(n)) for v in range(9) for s, n in enumerate((5, 5, 3))}, runs
"""


def test_repeated_fixes_stay_together_when_sorts_spill():
    root = Path(__file__).resolve().parents[1]
    run = subprocess.run([sys.executable, "-c", SPILLING_RUN], cwd=root, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]


def test_full_buckets_are_cut_so_that_none_holds_a_plates_hour(spark):
    rows = [fix("HOT", i * 3.6) for i in range(1000)] + [fix("B", i * 360.0) for i in range(10)]
    sizes = {}
    for r in with_time_gap(frame(spark, rows), 3600, 50).groupBy("vehicle_id", "_b").count().collect():
        sizes.setdefault(r.vehicle_id, []).append(r["count"])
    assert max(sizes["HOT"]) <= 51 and len(sizes["B"]) <= 2


def test_whole_fixes_are_sorted_only_twice(spark):
    plan = trajectory_points(frame(spark, [fix("A", s) for s in range(5)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange")[0].count("Sort [") == 2
