"""Cut each vehicle's fixes into trajectories without a per-vehicle task.

A plate can hold a large share of all rows (placeholder plates are sent by
many terminals at once), so nothing here partitions by vehicle alone.  Rows
are spread over ``(vehicle_id, time bucket)``, where a bucket that holds many
rows is cut finer, and every quantity that crosses
a bucket boundary -- the gap to the previous fix, the length and numbering of
a trajectory that spans buckets -- is carried by a per-bucket summary table.
Summaries have one row per vehicle and bucket, so the windows over them are
bounded by the time span, not by the number of fixes.  The result does not
depend on the bucket width; only the physical plan does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.config import TrajectoryConfig
from roadspeed.operators.fixes import usable_for_trajectories
from roadspeed.schemas import FIX_COLUMNS

# Fix order within a vehicle: time, then position and speed; the remaining
# columns only make the order total, so numbering is repeatable.
ORDER = ["ts", "lon", "lat", "speed"]
TIE_BREAK = ["direction", "status", "device", "recv_ts", "source_day", "taxi_type",
             "company", "pstatus", "warning", "cardno", "color"]
DAY_US = 86_400_000_000
#: Into how many parts a time bucket can be cut at most.
FINEST = 1_000_000


def _order_cols(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in ORDER + [c for c in TIE_BREAK if c in df.columns]]


def with_bucket(df: DataFrame, bucket_s: int, bucket_rows: int) -> DataFrame:
    """Add ``_b``, a bucket number that grows with ``_t`` (epoch micros).

    Buckets are ``bucket_s`` wide.  Where a vehicle has more than ``bucket_rows``
    rows in one, the time between its first and last row is cut into equal spans.
    """
    width = bucket_s * 1_000_000
    wide = F.floor(F.col("_t") / width).cast("long")
    full = (
        df.groupBy(F.col("vehicle_id").alias("_of"), wide.alias("_wide"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_from"), (F.max("_t") - F.min("_t") + 1).alias("_span"))
        .filter(F.col("_n") > bucket_rows)
        .select("_of", "_wide", "_from", "_span", F.least(F.ceil(F.col("_n") / bucket_rows), F.lit(FINEST)).alias("_parts")))
    part = F.coalesce(F.floor((F.col("_t") - F.col("_from")) / F.col("_span") * F.col("_parts")), F.lit(0))
    return df.join(full, (F.col("vehicle_id") == F.col("_of")) & (wide == F.col("_wide")), "left").withColumn(
        "_b", wide * FINEST + part.cast("long")).drop(*full.columns)


def in_small_tasks(df: DataFrame, rows: int, task_rows: int) -> DataFrame:
    """Deal ``df`` out by bucket to tasks of about ``task_rows`` where the session's
    number of shuffle partitions would give them more: a task sorts all that it gets."""
    tasks = -(-rows // task_rows)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if few else df.repartition(tasks, "vehicle_id", "_b")


def with_time_gap(fixes: DataFrame, bucket_s: int = 3600, bucket_rows: int = 100_000,
                  task_rows: int = 200_000) -> DataFrame:
    """Add ``gap_us``: microseconds since the vehicle's previous fix in fix order.

    Null for a vehicle's first fix, 0 for a repeat of the same time.  Also adds
    the helper columns ``_t`` (epoch micros), ``_b`` (time bucket) and ``_rn``,
    the fix's place in its bucket.  The small table of buckets is joined by hash,
    so that whole fixes are sorted only once.
    """
    df = with_bucket(fixes.withColumn("_t", F.unix_micros("ts")), bucket_s, bucket_rows)
    last_in_bucket = df.groupBy("vehicle_id", "_b").agg(F.max("_t").alias("_last_t"))
    by_bucket = Window.partitionBy("vehicle_id").orderBy("_b")
    prev_bucket = last_in_bucket.select(
        "vehicle_id", "_b", F.lag("_last_t").over(by_bucket).alias("_prev_bucket_t")
    )
    w = Window.partitionBy("vehicle_id", "_b").orderBy(*_order_cols(fixes))
    return (
        in_small_tasks(df, fixes.count(), task_rows).join(prev_bucket.hint("shuffle_hash"), ["vehicle_id", "_b"])
        .withColumn("gap_us", F.col("_t") - F.coalesce(F.lag("_t").over(w), F.col("_prev_bucket_t")))
        .withColumn("_rn", F.row_number().over(w))
        .drop("_prev_bucket_t")
    )


def fix_time_gaps(fixes: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Time since each vehicle's previous usable occupied fix."""
    return with_time_gap(usable_for_trajectories(fixes), bucket_s).select(
        "vehicle_id", "ts", "lon", "lat", "speed", "gap_us"
    )


def _break_flag(cfg: TrajectoryConfig) -> Column:
    threshold = int(round(cfg.gap_s * 1_000_000))
    gap = F.col("gap_us")
    measured = F.pmod(gap, F.lit(DAY_US)) if cfg.wrap_days else gap
    return (gap.isNull() | (measured >= threshold)).cast("int")


def split_trajectories(fixes: DataFrame, cfg: TrajectoryConfig = TrajectoryConfig(),
                       keep_bucket: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Cut usable occupied fixes into numbered trajectories of at least ``min_points``.

    Returns all input columns, or only ``columns`` (vehicle_id, ts, lon, lat and
    speed at least), so that no others are shuffled, plus ``traj_seq`` (kept trajectories of a vehicle
    from 0 in time order) and ``point_idx`` (fixes of a trajectory from 0).
    Out-of-range coordinates are kept; they count towards the minimum.
    """
    minp = int(cfg.min_points)
    base_cols = columns or fixes.columns
    d = with_time_gap(usable_for_trajectories(fixes).select(*base_cols), cfg.bucket_s, cfg.bucket_rows, cfg.task_rows).withColumn("_brk", _break_flag(cfg))

    # A sort holds all columns of a task's fixes, so the windows share two: by fix order and by _run.
    bucket = Window.partitionBy("vehicle_id", "_b")
    # _run: trajectories started so far in this bucket; 0 marks rows that
    # continue a trajectory begun in an earlier bucket.  Equal fixes count
    # together, so it does not matter which of them the gap was measured at.
    d = d.withColumn("_run", F.sum("_brk").over(bucket.orderBy(*_order_cols(fixes.select(*base_cols)))))
    per_run = Window.partitionBy("vehicle_id", "_b", "_run")
    d = d.withColumn("_rn_run", F.col("_rn") - F.min("_rn").over(per_run) + 1).withColumn(
        "_run_len", F.count(F.lit(1)).over(per_run)
    )
    locally_kept = (F.col("_brk") == 1) & (F.col("_run_len") >= minp)
    d = d.withColumn("_kept_rank", F.sum(locally_kept.cast("int")).over(bucket.orderBy("_run")))

    summary = d.groupBy("vehicle_id", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_run").alias("nb"),
        F.sum((F.col("_run") == 0).cast("int")).alias("f0"),
        F.max_by("_run_len", "_run").alias("last_len"),
        F.sum(locally_kept.cast("int")).alias("kept_local"),
    )
    summary = _link_buckets(summary, minp)

    d = d.join(summary, ["vehicle_id", "_b"])
    is_cont = F.col("_run") == 0
    is_last = (F.col("_run") == F.col("nb")) & (F.col("_run") > 0)
    traj_len = F.when(is_cont, F.col("prv_len")).when(is_last, F.col("last_total")).otherwise(F.col("_run_len"))
    point_idx = F.when(is_cont, F.col("carry_in") + F.col("_rn_run") - 1).otherwise(F.col("_rn_run") - 1)
    traj_seq = (
        F.when(is_cont, F.col("prv_seq"))
        .when(is_last, F.col("kept_before") + F.col("kept_int"))
        .otherwise(F.col("kept_before") + F.col("_kept_rank") - 1)
    )
    out = (
        d.withColumn("_traj_len", traj_len)
        .filter(F.col("_traj_len") >= minp)
        .withColumn("traj_seq", traj_seq.cast("int"))
        .withColumn("point_idx", point_idx.cast("int"))
    )
    cols = base_cols + ["traj_seq", "point_idx"] + (["_b"] if keep_bucket else [])
    return out.select(*cols)


def _link_buckets(s: DataFrame, minp: int) -> DataFrame:
    """Resolve trajectories that span buckets, on one row per vehicle and bucket.

    For a bucket whose last run continues into later buckets, ``last_total``
    is that trajectory's full length.  For rows continuing a trajectory from
    an earlier bucket, ``prv_len``, ``prv_seq`` and ``carry_in`` give its full
    length, its number and the fixes it had before this bucket.
    """
    v = Window.partitionBy("vehicle_id").orderBy("_b")
    before = v.rowsBetween(Window.unboundedPreceding, -1)
    after = v.rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy("vehicle_id")
    has_brk = F.col("nb") > 0
    s = (
        s.withColumn("cum_excl", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("total_n", F.sum("n").over(whole))
        .withColumn(
            "_nxt",
            F.first(F.when(has_brk, F.struct(F.col("cum_excl").alias("cum"), F.col("f0").alias("f0"))),
                    ignorenulls=True).over(after),
        )
    )
    end_excl = F.col("cum_excl") + F.col("n")
    s = s.withColumn(
        "last_total",
        F.when(
            has_brk,
            F.col("last_len")
            + F.when(F.col("_nxt").isNull(), F.col("total_n") - end_excl).otherwise(
                F.col("_nxt.cum") - end_excl + F.col("_nxt.f0")
            ),
        ),
    )
    last_kept_local = (has_brk & (F.col("last_len") >= minp)).cast("int")
    kept_last = (has_brk & (F.col("last_total") >= minp)).cast("int")
    s = s.withColumn("kept_int", F.col("kept_local") - last_kept_local).withColumn(
        "kept_in", F.col("kept_int") + kept_last
    )
    s = s.withColumn("kept_before", F.coalesce(F.sum("kept_in").over(before), F.lit(0)))
    prv = F.last(
        F.when(
            has_brk,
            F.struct(
                F.col("cum_excl").alias("cum"),
                F.col("n").alias("n"),
                F.col("last_len").alias("len_local"),
                F.col("last_total").alias("total"),
                (F.col("kept_before") + F.col("kept_int")).alias("seq"),
            ),
        ),
        ignorenulls=True,
    ).over(before)
    s = s.withColumn("_prv", prv)
    return s.select(
        "vehicle_id",
        "_b",
        "nb",
        "last_total",
        "kept_int",
        "kept_before",
        F.col("_prv.total").alias("prv_len"),
        F.col("_prv.seq").alias("prv_seq"),
        (F.col("_prv.len_local") + F.col("cum_excl") - F.col("_prv.cum") - F.col("_prv.n")).alias("carry_in"),
    )


def trajectory_points(fixes: DataFrame, cfg: TrajectoryConfig = TrajectoryConfig(),
                      keep_bucket: bool = False) -> DataFrame:
    """Kept trajectories of the typed feed, one row per fix with all fix columns."""
    cols = [c for c in FIX_COLUMNS if c in fixes.columns]
    return split_trajectories(fixes.select(*cols), cfg, keep_bucket=keep_bucket)


def points_to_match(fixes: DataFrame, cfg: TrajectoryConfig = TrajectoryConfig(), *columns: str) -> DataFrame:
    """Trajectories with only what map matching and speeds need, and further ``columns``."""
    needed = ["vehicle_id", *ORDER, *columns]
    return split_trajectories(fixes, cfg, keep_bucket=True, columns=needed)


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket: str = "_b", prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``values`` within ``keys`` in ``order``.

    Windows run per ``keys`` and time bucket; the first row of a bucket takes
    the last row of the previous non-empty bucket from a per-bucket summary,
    so a long group never lands in a single task.  ``bucket`` must be
    non-decreasing in ``order`` within ``keys``.
    """
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    order_key = F.struct(*[F.col(c) for c in order])
    last = df.groupBy(*keys, bucket).agg(F.max_by(packed, order_key).alias("_last"))
    prev_bucket = last.select(
        *keys, bucket, F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_prev_bucket")
    )
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    out = df.join(prev_bucket, [*keys, bucket]).withColumn(
        "_prev", F.coalesce(F.lag(packed).over(w), F.col("_prev_bucket"))
    )
    for v in values:
        out = out.withColumn(prefix + v, F.col("_prev")[v])
    return out.drop("_prev", "_prev_bucket")


def trajectory_arrays(points: DataFrame) -> DataFrame:
    """Nested form: one row per trajectory with its fixes ordered by point_idx."""
    elem = F.struct("point_idx", "ts", "lon", "lat", "speed", "status")
    return (
        points.groupBy("vehicle_id", "traj_seq")
        .agg(F.array_sort(F.collect_list(elem)).alias("fixes"))
        .select("vehicle_id", "traj_seq", F.size("fixes").cast("int").alias("n_points"), "fixes")
    )


def explode_trajectories(trajs: DataFrame) -> DataFrame:
    """Flatten nested trajectories back to one row per fix."""
    return trajs.select("vehicle_id", "traj_seq", F.inline("fixes")).select(
        "vehicle_id", "traj_seq", "point_idx", "ts", "lon", "lat", "speed", "status"
    )


def sample_trajectories(points: DataFrame, n: int = 1, seed: int = 2) -> DataFrame:
    """Seeded sample of whole trajectories, without replacement.

    Keys are ranked by a hash of the seed and the key, so the choice does not
    depend on row order or partitioning; the top-n is a distributed take.
    """
    keys = points.select("vehicle_id", "traj_seq").distinct()
    rank = F.sha2(F.concat_ws("\u0001", F.lit(str(seed)), F.col("vehicle_id"), F.col("traj_seq").cast("string")), 256)
    chosen = keys.orderBy(rank, "vehicle_id", "traj_seq").limit(int(n))
    return points.join(F.broadcast(chosen), ["vehicle_id", "traj_seq"], "left_semi")


def take_trajectories(points: DataFrame, n: int = 1, offset: int = 2) -> DataFrame:
    """The trajectories at positions offset .. offset+n-1 in (vehicle_id, traj_seq) order."""
    keys = points.select("vehicle_id", "traj_seq").distinct()
    chosen = keys.orderBy("vehicle_id", "traj_seq").offset(int(offset)).limit(int(n))
    return points.join(F.broadcast(chosen), ["vehicle_id", "traj_seq"], "left_semi")
