"""Passenger trips and where they lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions.timecols import time_bucket
from roadspeed.operators.fixes import in_range, is_occupied
from roadspeed.operators.trajectories import with_previous

TERMINAL = ["vehicle_id", "device"]
ORDER = ["ts", "lon", "lat", "status"]


def passenger_trips(fixes: DataFrame, gap_s: float = 180.0, min_points: int = 3, bucket_s: int = 3600) -> DataFrame:
    """Trips with passengers, one row each: vehicle_id, device, trip, n_points, first and last fix.

    A trip is a run of occupied fixes of one terminal with gaps under ``gap_s``; a
    vacant fix ends it.  Terminals that share a plate stay apart, re-sent fixes
    count once, and fixes without a time or a possible position not at all.

    Fixes are spread over time buckets.  Whether a fix starts a trip depends only
    on the one before it, and trips are numbered by adding up the starts in all
    earlier buckets, so a trip may span any number of them.
    """
    seen = fixes.filter(F.col("ts").isNotNull() & in_range()).select(*TERMINAL, *ORDER).distinct()
    seen = seen.withColumns({"_b": time_bucket(F.col("ts"), bucket_s), "occupied": is_occupied()})
    linked = with_previous(seen, TERMINAL, ORDER, ["ts", "occupied"])
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    goes_on = F.coalesce(F.col("prev_occupied") & (gap_us < int(gap_s * 1_000_000)), F.lit(False))
    linked = linked.withColumn("_start", (F.col("occupied") & ~goes_on).cast("int"))

    earlier = Window.partitionBy(*TERMINAL).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = linked.groupBy(*TERMINAL, "_b").agg(F.sum("_start").alias("_n")).select(
        *TERMINAL, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*TERMINAL, "_b").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    numbered = linked.withColumn("_nth", F.sum("_start").over(inside)).join(before, [*TERMINAL, "_b"])
    fix = F.struct(*ORDER)
    return (
        numbered.filter("occupied").groupBy(*TERMINAL, (F.col("_before") + F.col("_nth")).alias("trip"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.min(fix).alias("first"), F.max(fix).alias("last"))
        .filter(F.col("n_points") >= min_points))


def trip_flows(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips and their mean duration by UTC hour of the start and by the areas at both ends."""
    def area(end: str, c: str):
        return F.floor(F.col(f"{end}.{c}") * cells_per_degree).cast("long")

    seconds = (F.unix_micros("last.ts") - F.unix_micros("first.ts")) / 1e6
    return trips.groupBy(
        F.hour("first.ts").alias("hour"), area("first", "lon").alias("from_lon"), area("first", "lat").alias("from_lat"),
        area("last", "lon").alias("to_lon"), area("last", "lat").alias("to_lat"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg(seconds).alias("avg_duration_s"))
