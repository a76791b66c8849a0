"""Trajectory-level jobs over the typed position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.config import TrajectoryConfig
from roadspeed.functions.geo import hypot, project_utm
from roadspeed.functions.wkt import linestring_wkt
from roadspeed.operators import fixes as fx
from roadspeed.operators import trajectories as tr
from roadspeed.schemas import FIX_COLUMNS, POINT_COLUMNS
from roadspeed.session import prepare
from roadspeed.sources.tables import gps_fixes

PROJECTED_COLUMNS = ["vehicle_id", "traj_seq", "point_idx", "ts", "speed", "x", "y"]


def points_of(fixes: DataFrame, cfg: TrajectoryConfig = TrajectoryConfig()) -> DataFrame:
    """Kept trajectory points, keeping the time-bucket column for later steps."""
    return tr.trajectory_points(fixes, cfg, keep_bucket=True)


def projected_points(points: DataFrame, zone: int = 49) -> DataFrame:
    """In-range points with UTM x, y (bucket column kept when present)."""
    return project_utm(fx.filter_valid_coords(points), zone=zone)


def occupied_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose status marks the taxi as carrying passengers."""
    prepare(spark)
    return fx.filter_occupied(gps_fixes(spark, data_dir)).select(*FIX_COLUMNS)


def fix_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microseconds since each vehicle's previous occupied fix."""
    prepare(spark)
    return tr.fix_time_gaps(gps_fixes(spark, data_dir))


def trajectory_points(spark: SparkSession, data_dir: str, cfg: TrajectoryConfig = TrajectoryConfig()) -> DataFrame:
    """Occupied fixes cut at gaps of 180 s or more, trajectories of 3+ fixes, numbered."""
    prepare(spark)
    return tr.trajectory_points(gps_fixes(spark, data_dir), cfg).select(*POINT_COLUMNS)


def trajectory_points_wrap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory cutting under the legacy rule that ignores whole days in a gap."""
    return trajectory_points(spark, data_dir, TrajectoryConfig(wrap_days=True))


def valid_coordinate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory points with possible positions; dropped fixes leave holes in point_idx."""
    prepare(spark)
    pts = tr.trajectory_points(gps_fixes(spark, data_dir))
    return fx.filter_valid_coords(pts).select(*POINT_COLUMNS)


def trajectory_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trajectory's fixes gathered into one ordered array."""
    prepare(spark)
    return tr.trajectory_arrays(tr.trajectory_points(gps_fixes(spark, data_dir)))


def trajectory_points_from_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested trajectories flattened back to one row per fix."""
    return tr.explode_trajectories(trajectory_arrays(spark, data_dir))


def sample_trajectories(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 2) -> DataFrame:
    """Seeded sample of n whole trajectories, for spot checks."""
    prepare(spark)
    pts = tr.trajectory_points(gps_fixes(spark, data_dir))
    return tr.sample_trajectories(pts, n=n, seed=seed).select(*POINT_COLUMNS)


def projected_fixes(spark: SparkSession, data_dir: str, zone: int = 49) -> DataFrame:
    """In-range trajectory fixes projected to metres in one fixed UTM zone."""
    prepare(spark)
    pts = tr.trajectory_points(gps_fixes(spark, data_dir))
    return projected_points(pts, zone).select(*PROJECTED_COLUMNS)


def trajectory_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One projected WKT line string per trajectory, the matcher's input form."""
    return linestring_wkt(projected_fixes(spark, data_dir), ["vehicle_id", "traj_seq"])


def _consecutive_projected(points: DataFrame) -> DataFrame:
    """Projected rows with the previous projected row of the same trajectory."""
    proj = projected_points(points)
    return tr.with_previous(proj, ["vehicle_id", "traj_seq"], ["point_idx"], ["x", "y", "ts"])


def trajectory_summary_of(points: DataFrame) -> DataFrame:
    """Per trajectory: span, fix counts, straight-line length, mean speed."""
    overall = points.groupBy("vehicle_id", "traj_seq").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.avg("speed").alias("avg_speed"),
    )
    pairs = _consecutive_projected(points)
    step = F.when(F.col("prev_x").isNotNull(), hypot(F.col("x") - F.col("prev_x"), F.col("y") - F.col("prev_y")))
    valid = pairs.groupBy("vehicle_id", "traj_seq").agg(
        F.count(F.lit(1)).cast("int").alias("n_valid"), F.sum(step).alias("length_m")
    )
    return overall.join(valid, ["vehicle_id", "traj_seq"], "left").select(
        "vehicle_id",
        "traj_seq",
        "start_ts",
        "end_ts",
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1e6).alias("duration_s"),
        "n_points",
        F.coalesce("n_valid", F.lit(0)).cast("int").alias("n_valid"),
        F.coalesce("length_m", F.lit(0.0)).alias("length_m"),
        "avg_speed",
    )


def trajectory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trajectory: time span, fix counts, straight-line length and mean speed."""
    prepare(spark)
    return trajectory_summary_of(points_of(gps_fixes(spark, data_dir)))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and time each vehicle carries passengers per day (by trajectory start)."""
    s = trajectory_summary(spark, data_dir)
    return s.groupBy("vehicle_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trajectories"),
        F.sum("length_m").alias("distance_m"),
        F.sum("duration_s").alias("occupied_s"),
    )


def speed_consistency(spark: SparkSession, data_dir: str, implausible_kmh: float = 150.0) -> DataFrame:
    """Reported speed against the speed implied by consecutive positions, per vehicle."""
    prepare(spark)
    pairs = _consecutive_projected(points_of(gps_fixes(spark, data_dir)))
    dt = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    implied = hypot(F.col("x") - F.col("prev_x"), F.col("y") - F.col("prev_y")) / F.col("_dt") * 3.6
    return (
        pairs.withColumn("_dt", dt)
        .filter(F.col("prev_x").isNotNull() & (F.col("_dt") > 0))
        .withColumn("_implied", implied)
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg(F.abs(F.col("speed") - F.col("_implied"))).alias("mean_abs_diff"),
            F.sum((F.col("_implied") > implausible_kmh).cast("long")).alias("n_implausible"),
        )
    )
