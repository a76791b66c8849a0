"""Feed quality and fleet activity reports over the typed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S
from roadspeed.functions.timecols import slot_of
from roadspeed.operators import trajectories as tr
from roadspeed.operators.fixes import is_occupied
from roadspeed.operators.trips import passenger_trips, trip_flows
from roadspeed.schemas import FEED_COLUMNS, FIX_COLUMNS
from roadspeed.session import prepare
from roadspeed.sources.tables import gps_fixes

CONTENT_COLUMNS = FEED_COLUMNS  # every column except the arrival ones (recv_ts, source_day)


def dedup_fixes_of(fixes: DataFrame) -> DataFrame:
    """One row per distinct report content; the earliest arrival and its source day.

    Grouping compares nulls as equal and NaN as equal.  Partial aggregation
    collapses re-sends before the shuffle, so a hot plate is spread over its
    distinct contents rather than landing in one task.
    """
    first = F.min(F.struct("recv_ts", "source_day")).alias("_first")
    return fixes.groupBy(*CONTENT_COLUMNS).agg(first).select(
        *CONTENT_COLUMNS, F.col("_first.source_day").alias("source_day"), F.col("_first.recv_ts").alias("recv_ts")
    )


def dedup_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove re-sent position reports, keeping the first arrival of each."""
    prepare(spark)
    return dedup_fixes_of(gps_fixes(spark, data_dir)).select(*FIX_COLUMNS)


def duplicate_fixes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: exact repeats, later re-sends and conflicting positions at one time."""
    prepare(spark)
    g = gps_fixes(spark, data_dir).select(*FIX_COLUMNS)
    rows = g.groupBy(*FIX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_vehicle_rows = rows.groupBy("vehicle_id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    contents = g.groupBy(*CONTENT_COLUMNS).agg(F.lit(1).alias("_one")).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_distinct_content")
    )
    combos = (
        g.filter(F.col("ts").isNotNull())
        .select("vehicle_id", "ts", "lon", "lat", "speed", "status")
        .distinct()
        .groupBy("vehicle_id", "ts")
        .agg(F.count(F.lit(1)).alias("_combos"))
        .groupBy("vehicle_id")
        .agg(F.count_if(F.col("_combos") >= 2).alias("n_time_conflicts"))
    )
    report = (
        per_vehicle_rows.join(contents, "vehicle_id")
        .join(combos, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "n_rows",
            (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"),
            (F.col("_distinct") - F.col("_distinct_content")).alias("n_late_resends"),
            F.coalesce("n_time_conflicts", F.lit(0)).alias("n_time_conflicts"),
        )
    )
    return report.filter((F.col("n_exact_repeats") > 0) | (F.col("n_late_resends") > 0) | (F.col("n_time_conflicts") > 0))


def late_arrival_report(spark: SparkSession, data_dir: str, late_s: float = 600.0) -> DataFrame:
    """Per filed day: rows, rows without time, late rows, rows of another day, worst delay."""
    prepare(spark)
    g = gps_fixes(spark, data_dir)
    lag_s = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / 1e6
    return g.groupBy("source_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
        F.count_if(lag_s > late_s).alias("n_late"),
        F.count_if(F.to_date("ts") != F.col("source_day")).alias("n_other_day"),
        F.max(lag_s).alias("max_lag_s"),
    )


def plate_device_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates reported by two or more terminals, with their share of all rows."""
    prepare(spark)
    g = gps_fixes(spark, data_dir)
    total = g.agg(F.count(F.lit(1)).alias("_total"))
    per = g.groupBy("vehicle_id").agg(
        F.count_distinct("device").alias("n_devices"), F.count(F.lit(1)).alias("n_rows")
    ).filter(F.col("n_devices") >= 2)
    return per.crossJoin(F.broadcast(total)).select(
        "vehicle_id", "n_devices", "n_rows", (F.col("n_rows") / F.col("_total")).alias("row_share")
    )


def vehicle_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and UTC day: reports, occupied reports, devices, first and last report."""
    prepare(spark)
    g = gps_fixes(spark, data_dir).filter(F.col("ts").isNotNull())
    return g.groupBy("vehicle_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_if(is_occupied()).alias("n_occupied"),
        F.count_distinct("device").alias("n_devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def fleet_occupancy_by_slot(spark: SparkSession, data_dir: str, slot_s: int = SLOT_S) -> DataFrame:
    """Per five-minute slot: vehicles reporting and vehicles carrying passengers."""
    prepare(spark)
    g = gps_fixes(spark, data_dir).filter(F.col("ts").isNotNull())
    per_vehicle = g.groupBy(slot_of(F.col("ts"), slot_s).alias("slot"), "vehicle_id").agg(
        F.max(is_occupied().cast("int")).alias("_occ")
    )
    return per_vehicle.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.sum("_occ").cast("long").alias("n_occupied_vehicles")
    )


def approx_distinct_vehicles_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact row count and a HyperLogLog++ estimate of distinct vehicles."""
    prepare(spark)
    g = gps_fixes(spark, data_dir).filter(F.col("ts").isNotNull())
    return g.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("n_vehicles_est"),
    )


def approx_sampling_interval_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle: approximate median and 90th percentile of the reporting interval."""
    prepare(spark)
    gaps = tr.fix_time_gaps(gps_fixes(spark, data_dir)).filter(F.col("gap_us").isNotNull())
    q = F.percentile_approx(F.col("gap_us") / 1e6, [0.5, 0.9], accuracy)
    return gaps.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        "vehicle_id", "n_gaps", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s")
    )


def passenger_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where passengers travel: trips between areas by hour of day, with their mean duration."""
    prepare(spark)
    return trip_flows(passenger_trips(gps_fixes(spark, data_dir)))
