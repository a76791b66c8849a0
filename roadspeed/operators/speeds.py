"""Speed aggregation, merging and the tuple text form of speed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S
from roadspeed.functions.numbers import INTEGER_RE, decimal_or_null, is_finite, plain_decimal
from roadspeed.functions.timecols import slot_day, slot_of
from roadspeed.schemas import SPEED_COLUMNS


def edge_slot_speeds(matched: DataFrame, slot_s: int = SLOT_S, *keys: str) -> DataFrame:
    """Mean reported speed and fix count per edge, slot and further ``keys`` (partial aggregation map-side)."""
    return matched.groupBy(*keys, "edge_id", slot_of(F.col("ts"), slot_s).alias("slot")).agg(
        F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("n_points")
    )


def merge_speeds(speeds: DataFrame) -> DataFrame:
    """Combine rows of one edge and slot: counts add, means weight by count."""
    return speeds.groupBy("edge_id", "slot").agg(
        (F.sum(F.col("avg_speed") * F.col("n_points")) / F.sum("n_points")).alias("avg_speed"),
        F.sum("n_points").alias("n_points"),
    )


def speeds_to_text(speeds: DataFrame) -> DataFrame:
    """``((edge, slot), (mean, count))`` lines; the mean keeps a fractional part."""
    return speeds.select(
        F.concat(
            F.lit("(("), F.col("edge_id").cast("string"), F.lit(", "), F.col("slot").cast("string"),
            F.lit("), ("), plain_decimal(F.col("avg_speed")), F.lit(", "), F.col("n_points").cast("string"), F.lit("))"),
        ).alias("line")
    )


def parse_speed_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows from saved result lines; lines that do not give 4 valid fields drop out."""
    parts = F.split(F.regexp_replace(F.col(line_col), r"[()\s]", ""), ",", -1)

    def part(i: int):
        return F.try_element_at(parts, F.lit(i + 1))

    def integer(i: int):
        return F.when(part(i).rlike(INTEGER_RE), part(i).try_cast("bigint"))

    parsed = lines.select(
        integer(0).alias("edge_id"),
        integer(1).alias("slot"),
        decimal_or_null(part(2)).alias("avg_speed"),
        integer(3).alias("n_points"),
        F.size(parts).alias("_n"),
    )
    return parsed.filter(
        (F.col("_n") == 4)
        & F.col("edge_id").isNotNull()
        & F.col("slot").isNotNull()
        & F.col("n_points").isNotNull()
        & is_finite(F.col("avg_speed"))
    ).select(*SPEED_COLUMNS)


def daily_matched(speeds: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Matched fixes and result rows per UTC day of the slot."""
    return speeds.groupBy(slot_day(F.col("slot"), slot_s).alias("day")).agg(
        F.sum("n_points").alias("n_matched"), F.count(F.lit(1)).alias("n_rows")
    )


def slowest_edges(speeds: DataFrame, min_points: int = 20, k: int = 10, slot_s: int = SLOT_S) -> DataFrame:
    """Per day, the k slowest edges with at least min_points fixes, ranked from 1."""
    daily = speeds.groupBy(slot_day(F.col("slot"), slot_s).alias("day"), "edge_id").agg(
        (F.sum(F.col("avg_speed") * F.col("n_points")) / F.sum("n_points")).alias("avg_speed"),
        F.sum("n_points").alias("n_points"),
    )
    w = Window.partitionBy("day").orderBy("avg_speed", "edge_id")
    return (
        daily.filter(F.col("n_points") >= min_points)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "edge_id", "avg_speed", "n_points")
    )


def complete_speeds(speeds: DataFrame, edges: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """A speed for each edge and each slot of every UTC day that has any, and its ``basis``.

    ``observed`` rows are those of ``speeds``.  Other slots have no points and the
    mean of the first group of fixes that has any: the edge's in that slot of the
    day on other days (``time_of_day``), all of the edge (``edge``), or all of the
    network (``network``).  ``speeds`` is read several times, so it should be a
    stored table; ``edges`` has the edge_id of each road.  ``slot_s`` divides a day.

    Means are joined before the days are filled in, so only the observed speeds
    meet the full grid.
    """
    per_day = 86_400 // slot_s
    mean = (F.sum(F.col("avg_speed") * F.col("n_points")) / F.sum("n_points"))
    days = [r.day for r in speeds.select(F.floor(F.col("slot") / per_day).cast("long").alias("day")).distinct().collect()]
    overall = speeds.agg(mean).first()[0]
    time = F.pmod(F.col("slot"), F.lit(per_day)).alias("time")
    usual = (
        edges.select("edge_id").distinct()
        .join(speeds.groupBy("edge_id").agg(mean.alias("of_edge")), "edge_id", "left")
        .withColumn("time", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(per_day - 1).cast("long"))))
        .join(speeds.groupBy("edge_id", time).agg(mean.alias("of_time")), ["edge_id", "time"], "left"))
    day = F.explode(F.array(*map(F.lit, days)).cast("array<bigint>"))
    grid = usual.withColumn("_day", day).withColumn("slot", F.col("_day") * per_day + F.col("time"))
    seen = F.col("n_points").isNotNull()
    basis = (F.when(seen, "observed").when(F.col("of_time").isNotNull(), "time_of_day")
             .when(F.col("of_edge").isNotNull(), "edge").otherwise("network"))
    return grid.join(speeds.select(*SPEED_COLUMNS), ["edge_id", "slot"], "left").select(
        "edge_id", "slot", F.coalesce("avg_speed", "of_time", "of_edge", F.lit(overall)).alias("avg_speed"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), basis.alias("basis"))
