"""Road speeds processed by source day, restartable.

The state folder holds the speeds of each source day, added by runs of one or
more days (``roadspeed.sources.runs``).  A day counts once its run is complete, so
a crash never counts it twice and a restart skips it; reading merges the days
(counts add, means weight by count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S, MatchConfig, TrajectoryConfig
from roadspeed.operators import trajectories as tr
from roadspeed.operators.speeds import edge_slot_speeds
from roadspeed.plans.matching_jobs import MatchRun, matched_fixes
from roadspeed.plans.network_jobs import Network, load_network
from roadspeed.schemas import SPEED_COLUMNS
from roadspeed.session import prepare, scratch_path
from roadspeed.sources.results import read_speeds, write_speeds
from roadspeed.sources.runs import stored_keys
from roadspeed.sources.tables import gps_fixes

#: Of a backlog, so many source days are matched together: each run of the matcher has a fixed cost.
DAYS_AT_ONCE = 16


def committed_days(spark: SparkSession, state_dir: str) -> set:
    try:
        return {r.source_day for r in stored_keys(spark, state_dir).collect()}
    except FileNotFoundError:
        return set()


def process_days(spark: SparkSession, fixes: DataFrame, days: list, network: Network, state_dir: str,
                 tcfg: TrajectoryConfig, mcfg: MatchConfig, slot_s: int = SLOT_S) -> None:
    """Run some source days through road speeds and add them to the table in one commit.

    Each vehicle counts as another one on every source day, so no trajectory
    spans two of them, and the speeds of each day are kept apart.
    """
    of_day = F.concat(F.col("source_day").cast("string"), F.lit(" "), F.col("vehicle_id"))
    batch = fixes.filter(F.col("source_day").isin(days)).withColumn("vehicle_id", of_day)
    run = MatchRun(tr.points_to_match(batch, tcfg, "source_day"), network, mcfg)
    write_speeds(edge_slot_speeds(matched_fixes(run, "source_day"), slot_s, "source_day"), days, state_dir, slot_s)
    run.release()


def run_incremental(spark: SparkSession, fixes: DataFrame, network: Network, state_dir: str,
                    tcfg: TrajectoryConfig = TrajectoryConfig(), mcfg: MatchConfig = MatchConfig(),
                    slot_s: int = SLOT_S, max_days: int | None = None) -> DataFrame:
    """Process source days not yet committed, in ascending order; return the merged table.

    ``max_days`` stops after that many new days (a controlled stop); calling
    again resumes with the next uncommitted day.
    """
    prepare(spark)
    done = committed_days(spark, state_dir)
    days = sorted(r.source_day for r in fixes.select("source_day").distinct().collect() if r.source_day is not None)
    todo = [d for d in days if d not in done]
    if max_days is not None:
        todo = todo[:max_days]
    for first in range(0, len(todo), DAYS_AT_ONCE):
        process_days(spark, fixes, todo[first:first + DAYS_AT_ONCE], network, state_dir, tcfg, mcfg, slot_s)
    try:
        return read_speeds(spark, state_dir).select(*SPEED_COLUMNS)
    except FileNotFoundError:
        return spark.createDataFrame([], "edge_id bigint, slot bigint, avg_speed double, n_points bigint")


def incremental_road_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speeds built day by day in a fresh state folder below the checkpoint root."""
    prepare(spark)
    state_dir = scratch_path(spark, "incremental-road-speeds")
    return run_incremental(spark, gps_fixes(spark, data_dir), load_network(spark, data_dir), state_dir)
