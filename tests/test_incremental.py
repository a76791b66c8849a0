import os
import tempfile

from pyspark.sql import functions as F

from roadspeed.operators.speeds import merge_speeds
from roadspeed.plans.incremental import committed_days, run_incremental
from roadspeed.plans.network_jobs import load_network
from roadspeed.sources.tables import gps_fixes
from tests.helpers import assert_same_rows, spark_to_pandas


def test_stop_and_restart_equals_uninterrupted(spark, sf0001):
    fixes = gps_fixes(spark, sf0001)
    network = load_network(spark, sf0001)
    a = tempfile.mkdtemp(prefix="inc-a-")
    b = tempfile.mkdtemp(prefix="inc-b-")
    full = spark_to_pandas(run_incremental(spark, fixes, network, a))
    run_incremental(spark, fixes, network, b, max_days=2)
    assert len(committed_days(spark, b)) == 2
    resumed = spark_to_pandas(run_incremental(spark, fixes, network, b))
    assert_same_rows(resumed, full)
    again = spark_to_pandas(run_incremental(spark, fixes, network, b))
    assert_same_rows(again, full)

    days = [r.source_day for r in fixes.select("source_day").distinct().collect()]
    # Reference: each source day through the batch job on its own, then merged.
    from roadspeed.operators import trajectories as tr
    from roadspeed.plans.matching_jobs import MatchRun, road_speeds_of

    parts = [
        road_speeds_of(MatchRun(tr.trajectory_points(fixes.filter(F.col("source_day") == d), keep_bucket=True), network))
        for d in days
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert_same_rows(full, spark_to_pandas(merge_speeds(union)))


def test_backlog_is_matched_in_one_run_and_days_stay_apart(spark, sf0001):
    fixes, state = gps_fixes(spark, sf0001), tempfile.mkdtemp(prefix="inc-c-")
    run_incremental(spark, fixes, load_network(spark, sf0001), state)
    days = {r.source_day for r in fixes.select("source_day").distinct().collect()}
    assert 1 < len(days) <= 16 and committed_days(spark, state) == days
    assert len(os.listdir(f"{state}/versions")) == 1
