"""Passenger trips and the complete speed table on small made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from roadspeed.operators.speeds import complete_speeds
from roadspeed.operators.trips import passenger_trips

START = datetime(2019, 4, 1, 23, 58, tzinfo=timezone.utc)


@pytest.mark.parametrize("bucket_s", [60, 3600])
def test_trips_equal_a_cut_fix_by_fix(spark, bucket_s):
    rng = random.Random(6)
    rows, want = [], []
    for plate, device in (("A", "1"), ("A", "2"), ("B", "1")):
        at, run = 0, []
        for _ in range(160):
            gap = rng.choice([20, 60, 179, 180, 181, 400]) if rng.random() < 0.3 else 20
            at += gap
            status = "0" if rng.random() < 0.08 else rng.choice(["1", None, ""])
            row = (plate, device, START + timedelta(seconds=at), 114.0, 22.5, status)
            rows += [row] * rng.choice([1, 1, 2])
            if run and (status == "0" or gap >= 180):
                want.append((plate, device, len(run), run[0], run[-1]))
                run = []
            if status != "0":
                run.append(at)
        want.append((plate, device, len(run), run[0], run[-1]))
    rows += [("A", "1", None, 114.0, 22.5, "1"), ("A", "1", START, float("nan"), 22.5, "0"), ("A", "1", START, 114.0, 91.0, "0")]
    rng.shuffle(rows)
    fixes = spark.createDataFrame(rows, "vehicle_id string, device string, ts timestamp, lon double, lat double, status string")
    second = lambda fix: round(fix.ts.replace(tzinfo=timezone.utc).timestamp() - START.timestamp())
    got = [(r.vehicle_id, r.device, r.n_points, second(r.first), second(r.last))
           for r in passenger_trips(fixes, bucket_s=bucket_s).collect()]
    assert sorted(got) == sorted(w for w in want if w[2] >= 3)


def test_gaps_take_the_closest_mean(spark):
    day = 288 * 18_000
    speeds = [(1, day + 5, 10.0, 1), (1, day + 288 + 5, 40.0, 2), (1, day + 7, 70.0, 1), (2, day + 3 * 288, 20.0, 6)]
    frame = spark.createDataFrame(speeds, "edge_id long, slot long, avg_speed double, n_points long")
    rows = complete_speeds(frame, spark.createDataFrame([(1,), (2,), (3,), (3,)], "edge_id long")).collect()
    got = {(r.edge_id, r.slot - day): (r.avg_speed, r.n_points, r.basis) for r in rows}
    assert len(rows) == len(got) == 3 * 3 * 288
    assert sorted((r.edge_id, r.slot, r.avg_speed, r.n_points) for r in rows if r.basis == "observed") == sorted(speeds)
    assert got[1, 3 * 288 + 5] == (30.0, 0, "time_of_day") and got[1, 288 + 7] == (70.0, 0, "time_of_day")
    assert got[1, 0] == (40.0, 0, "edge") and got[2, 9] == (20.0, 0, "edge") and got[3, 5] == (28.0, 0, "network")
    assert complete_speeds(frame.limit(0), frame.select("edge_id")).count() == 0
