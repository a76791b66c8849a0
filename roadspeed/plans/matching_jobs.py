"""Map matching and road speeds: the flagship jobs and what derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.config import SLOT_S, MatchConfig, TrajectoryConfig
from roadspeed.operators import candidates as cd
from roadspeed.operators import congestion, forecast
from roadspeed.operators import matching as mm
from roadspeed.operators import speeds as sp
from roadspeed.operators import trajectories as tr
from roadspeed.plans.network_jobs import Network, load_network
from roadspeed.plans.trajectory_jobs import projected_points
from roadspeed.session import prepare, stage
from roadspeed.sources.tables import gps_fixes, read_table

TRAJ_KEY = ["vehicle_id", "traj_seq"]
FIX_KEY = ["vehicle_id", "traj_seq", "point_idx"]
# Candidate work is keyed by the fix plus its time bucket, which keeps the
# rows in the partitions the trajectory cutter already produced.
CAND_KEY = ["vehicle_id", "_b", "traj_seq", "point_idx"]


class MatchRun:
    """The stages of matching one set of trajectories, built lazily and reused.

    Only what several steps read is cached: all candidates and moves, the largest
    tables by far, are read once.
    """

    def __init__(self, points: DataFrame, network: Network, mcfg: MatchConfig = MatchConfig(),
                 group_key: list[str] = TRAJ_KEY, key_types: list[T.DataType] | None = None,
                 timed: bool = True, distance_path: str | None = None):
        self.points = points
        self.network = network
        self.cfg = mcfg
        self.group_key = group_key
        self.key_types = key_types or [T.StringType(), T.IntegerType()]
        self.timed = timed
        self.distance_path = distance_path
        self._proj = self._cands = self._near = self._moves = self._matched = None

    @property
    def projected(self) -> DataFrame:
        """Valid fixes in metres; for untimed input, the points as given."""
        if self._proj is None:
            if "x" in self.points.columns:
                self._proj = self.points
            else:
                self._proj = projected_points(self.points, self.cfg.zone)
            self._proj = self._proj.persist()
        return self._proj

    @property
    def fix_key(self) -> list[str]:
        return self.group_key + ["point_idx"]

    @property
    def cand_key(self) -> list[str]:
        b = ["_b"] if "_b" in self.projected.columns else []
        return self.group_key[:1] + b + self.group_key[1:] + ["point_idx"]

    @property
    def candidates(self) -> DataFrame:
        if self._cands is None:
            self._cands = cd.edges_within_radius(
                self.projected, self.network.segments, self.cand_key, self.cfg
            )
        return self._cands

    @property
    def nearest(self) -> DataFrame:
        if self._near is None:
            self._near = cd.nearest_edges(self.candidates, self.cand_key, self.cfg.k).persist()
        return self._near

    @property
    def moves(self) -> DataFrame:
        if self._moves is None:
            values = ["point_idx", "x", "y"] + (["ts"] if self.timed else [])
            b = "_b" if "_b" in self.projected.columns else None
            proj = self.projected if b else self.projected.withColumn("_b", F.lit(0))
            steps = tr.with_previous(proj, self.group_key, ["point_idx"], values)
            if not self.timed:
                steps = steps.withColumn("ts", F.lit(None).cast("timestamp")).withColumn(
                    "prev_ts", F.lit(None).cast("timestamp")
                )
            dist = self.network.distances(self.cfg.max_route_m, self.distance_path)
            self._moves = mm.score_transitions(
                steps, self.nearest, self.network.graph, dist, self.group_key, self.cfg
            )
        return self._moves

    @property
    def matched_edges(self) -> DataFrame:
        """group key, point_idx, edge_id for every fix of a matched trajectory."""
        if self._matched is None:
            near = mm.score_candidates(self.nearest, self.cfg).select(*self.fix_key, "edge_id", "obs_cost")
            every_fix = self.projected.select(*self.fix_key)
            self._matched = mm.best_paths(near.unionByName(every_fix, allowMissingColumns=True), self.moves, self.group_key, self.key_types).persist()
        return self._matched

    def release(self) -> None:
        """Drop the cached stages of this run (the network's tables stay cached)."""
        for df in (self._proj, self._near, self._matched):
            if df is not None:
                df.unpersist()
        self._proj = self._cands = self._near = self._moves = self._matched = None


def flagship_run(spark: SparkSession, data_dir: str, tcfg: TrajectoryConfig = TrajectoryConfig(),
                 mcfg: MatchConfig = MatchConfig(), fixes: DataFrame | None = None) -> MatchRun:
    prepare(spark)
    fixes = gps_fixes(spark, data_dir) if fixes is None else fixes
    points = tr.points_to_match(fixes, tcfg)
    return MatchRun(points, load_network(spark, data_dir), mcfg)


def matched_fixes(run: MatchRun, *columns: str) -> DataFrame:
    """Matched fixes: vehicle_id, traj_seq, point_idx, ts, speed, further ``columns``, edge_id."""
    return run.projected.select(*FIX_KEY, "ts", "speed", *columns).join(run.matched_edges, FIX_KEY)


def fix_edge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable road edge within 100 m of each projected fix."""
    run = flagship_run(spark, data_dir)
    return run.candidates.select(*FIX_KEY, "edge_id", "dist_m", "offset_m")


def nearest_four_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four nearest candidate edges of each fix, ranked."""
    run = flagship_run(spark, data_dir)
    return run.nearest.select(*FIX_KEY, "edge_id", "dist_m", "offset_m", F.col("rank").cast("int"))


def transition_scores_of(run: MatchRun) -> DataFrame:
    into = run.moves.filter("feasible").select(
        *TRAJ_KEY, F.col("b_idx").alias("point_idx"), F.col("b_edge").alias("edge_id"),
        F.col("a_idx").alias("from_point_idx"), F.col("a_edge").alias("from_edge_id"), "route_m", "trans_cost")
    scored = mm.score_candidates(run.nearest, run.cfg).select(*FIX_KEY, "edge_id", "obs_cost")
    return scored.join(into, [*FIX_KEY, "edge_id"], "left")


def transition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate with its score and the feasible moves that reach it; the
    move's columns are null where none does."""
    return transition_scores_of(flagship_run(spark, data_dir))


def map_match_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One road edge per in-range fix: the least-cost feasible path of its trajectory."""
    return matched_fixes(flagship_run(spark, data_dir))


def road_speeds_of(run: MatchRun, slot_s: int = SLOT_S) -> DataFrame:
    return sp.edge_slot_speeds(matched_fixes(run), slot_s)


def road_speeds(spark: SparkSession, data_dir: str, tcfg: TrajectoryConfig = TrajectoryConfig(),
                mcfg: MatchConfig = MatchConfig(), slot_s: int = SLOT_S) -> DataFrame:
    """Flagship: mean reported speed and fix count per road edge and five-minute slot."""
    return road_speeds_of(flagship_run(spark, data_dir, tcfg, mcfg), slot_s)


def complete_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A speed for every road in every slot of the observed days; gaps are estimated and marked."""
    run = flagship_run(spark, data_dir)
    return sp.complete_speeds(stage(road_speeds_of(run), "road-speeds"), run.network.usable)


def congestion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic jams: connected roads and times with speeds far below the usual."""
    run = flagship_run(spark, data_dir)
    return congestion.congestion_events(stage(road_speeds_of(run), "road-speeds"), run.network.usable)


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_speeds(stage(road_speeds(spark, data_dir), "road-speeds"))


def road_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What earlier days forecast for each observed speed; `road_speed_forecast_errors` tells how well."""
    return _forecasts(spark, data_dir).select("edge_id", "slot", "avg_speed", "forecast_speed")


def road_speed_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test of the forecasts, by day and over all days, beside the plainest forecast."""
    return forecast.forecast_errors(_forecasts(spark, data_dir))


def road_speeds_with_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speeds of the whole fleet, with the vehicles that report without a
    break: one trajectory of theirs can span days, and is matched in blocks."""
    fixes = gps_fixes(spark, data_dir).unionByName(read_table(spark, data_dir, "shift_fixes"))
    return road_speeds_of(flagship_run(spark, data_dir, fixes=fixes))


def nearest_edge_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each in-range trajectory fix to its nearest edge; mean speed per edge and slot."""
    run = flagship_run(spark, data_dir)
    nearest = cd.nearest_edges(run.candidates, run.cand_key, 1)
    snapped = run.projected.select(*run.cand_key, "ts", "speed").join(nearest, run.cand_key)
    return sp.edge_slot_speeds(snapped)


def unmatched_of(run: MatchRun) -> DataFrame:
    pts = run.points.groupBy(*TRAJ_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_points"))
    has_cand = run.nearest.select(*FIX_KEY).distinct().withColumn("_has", F.lit(1))
    valid = (
        run.projected.select(*FIX_KEY)
        .join(has_cand, FIX_KEY, "left")
        .groupBy(*TRAJ_KEY)
        .agg(F.count(F.lit(1)).cast("int").alias("n_valid"), F.min(F.coalesce("_has", F.lit(0))).alias("_all"))
    )
    matched = run.matched_edges.select(*TRAJ_KEY).distinct()
    reason = (
        F.when(F.col("n_valid") == 0, F.lit("no_valid_fix"))
        .when(F.col("_all") == 0, F.lit("no_candidate"))
        .otherwise(F.lit("no_feasible_path"))
    )
    return (
        pts.join(valid, TRAJ_KEY, "left")
        .join(matched, TRAJ_KEY, "left_anti")
        .select(*TRAJ_KEY, "n_points", F.coalesce("n_valid", F.lit(0)).cast("int").alias("n_valid"), "_all")
        .select(*TRAJ_KEY, "n_points", "n_valid", reason.alias("reason"))
    )


def unmatched_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories with no road match, with the first reason that applies."""
    return unmatched_of(flagship_run(spark, data_dir))


def approx_edge_speed_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median matched speed per road (rank error well under 1 %)."""
    m = map_match_fixes(spark, data_dir)
    return m.groupBy("edge_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.percentile_approx("speed", 0.5, accuracy).alias("median_speed"),
    )


def edge_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed on each road by UTC hour of day, pooled over all days."""
    m = map_match_fixes(spark, data_dir)
    return m.groupBy("edge_id", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct(F.to_date("ts")).cast("int").alias("n_days"),
        F.avg("speed").alias("avg_speed"),
    )


def edge_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road and UTC day: count, mean, sample deviation and range of matched speeds."""
    m = map_match_fixes(spark, data_dir)
    return m.groupBy("edge_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("speed").alias("avg_speed"),
        F.stddev_samp("speed").alias("std_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def edge_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: roads, fixes, vehicles and trajectories covered by matched data."""
    m = map_match_fixes(spark, data_dir)
    return m.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("edge_id").alias("n_edges"),
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.count_distinct("vehicle_id", "traj_seq").alias("n_trajectories"),
    )


def slowest_edges_per_day(spark: SparkSession, data_dir: str, min_points: int = 20, k: int = 10) -> DataFrame:
    """Per day, the k slowest roads with at least min_points matched fixes."""
    speeds = road_speeds(spark, data_dir)
    return sp.slowest_edges(speeds, min_points=min_points, k=k)


def uncovered_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable roads that no matched fix touched, with length and component size."""
    from roadspeed.plans.network_jobs import network_components_of
    from roadspeed.operators.network import edge_lengths

    run = flagship_run(spark, data_dir)
    used = run.matched_edges.select("edge_id").distinct()
    comps = network_components_of(run.network).select(F.col("node_id").alias("source"), "component_size")
    return (
        run.network.usable.select("edge_id", "source")
        .join(used, "edge_id", "left_anti")
        .join(edge_lengths(run.network.segments), "edge_id")
        .join(comps, "source", "left")
        .select("edge_id", "length_m", "component_size")
    )


def match_quality_by_day(spark: SparkSession, data_dir: str, far_m: float = 50.0) -> DataFrame:
    """Daily share of fixes and trajectories matched and distance to the chosen road."""
    run = flagship_run(spark, data_dir)
    chosen = run.matched_edges.join(run.nearest.select(*FIX_KEY, "edge_id", "dist_m"), [*FIX_KEY, "edge_id"])
    fixes = run.projected.select(*FIX_KEY, F.to_date("ts").alias("day")).join(
        chosen.select(*FIX_KEY, "dist_m"), FIX_KEY, "left"
    )
    unmatched = unmatched_of(run).select(*TRAJ_KEY).withColumn("_unmatched", F.lit(True))
    per_traj_day = (
        fixes.select(*TRAJ_KEY, "day").distinct().join(unmatched, TRAJ_KEY, "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_trajectories"),
            F.count("_unmatched").alias("n_unmatched"),
        )
    )
    per_fix_day = fixes.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count("dist_m").alias("n_matched"),
        F.avg("dist_m").alias("mean_dist_m"),
        F.count(F.when(F.col("dist_m") > far_m, 1)).alias("n_far"),
    )
    return per_fix_day.join(per_traj_day, "day", "left").select(
        "day", "n_fixes", "n_matched", "mean_dist_m", "n_far", "n_trajectories", "n_unmatched"
    )


def matched_with_offsets(run: MatchRun) -> DataFrame:
    """Matched fixes with the distance along the chosen edge (from the candidate)."""
    offsets = run.nearest.select(*run.fix_key, "edge_id", "offset_m", "dist_m")
    return run.matched_edges.join(offsets, [*run.fix_key, "edge_id"])


def road_travel_speeds_of(run: MatchRun, slot_s: int = SLOT_S) -> DataFrame:
    from roadspeed.operators import routes as rt

    matched = matched_with_offsets(run).join(run.projected.select(*run.fix_key, "ts"), run.fix_key)
    dist = run.network.distances(run.cfg.max_route_m, run.distance_path)
    return rt.travel_speeds(matched, dist, run.network.graph, run.group_key, run.cfg, slot_s)


def road_travel_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed on each road and slot from distance driven and time taken, also on
    roads passed between fixes, whatever speeds the devices report."""
    return road_travel_speeds_of(flagship_run(spark, data_dir))


def complete_routes_of(run: MatchRun) -> DataFrame:
    from roadspeed.operators import routes as rt

    dist = run.network.distances(run.cfg.max_route_m, run.distance_path)
    return rt.complete_routes(matched_with_offsets(run), dist, run.network.graph, run.group_key, run.cfg)


def complete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched trajectory: the edge of each fix and every edge driven, in order."""
    return complete_routes_of(flagship_run(spark, data_dir))


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched route of each trajectory as a WKT line cut at its first and last fix."""
    from roadspeed.operators import routes as rt

    run = flagship_run(spark, data_dir)
    routes = complete_routes_of(run)
    return rt.route_geometry(routes, matched_with_offsets(run), run.network.segments, run.group_key)
