"""Road speeds a day ahead, learned from the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S

HOURS = 24


def forecast_speeds(speeds: DataFrame, weight: float = 300.0, slot_s: int = SLOT_S) -> DataFrame:
    """The speed that earlier days let expect for each row of ``speeds``, but those of the first UTC day.

    ``plain_speed`` is the mean of all fixes of earlier days.  ``forecast_speed``
    starts from it and moves towards the edge's own mean, and from there towards
    the edge's mean in that hour of the day, the further the more fixes those
    have: a mean counts as much as ``weight`` fixes of the next finer one.  It is
    high because fixes come in runs from one vehicle, which tell less than as
    many from different ones.  Roads and hours without earlier fixes get a
    forecast too.

    Only sums by edge, hour and day are ordered by day, never the rows
    themselves, so a window grows with the number of days alone.
    """
    day = F.floor(F.col("slot") * slot_s / 86_400).cast("int")
    hour = F.pmod(F.floor(F.col("slot") * slot_s / (86_400 // HOURS)), F.lit(HOURS)).cast("int")
    rows = speeds.select("edge_id", "slot", "avg_speed", "n_points", day.alias("day"), hour.alias("hour"))
    sums = rows.groupBy("edge_id", "hour", "day").agg(
        F.sum("n_points").alias("n"), F.sum(F.col("avg_speed") * F.col("n_points")).alias("s"))

    def earlier(value: str, *keys: str) -> Column:
        days = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(days), F.lit(0))

    daily = sums.groupBy("day", F.lit(0).alias("_all")).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    plain = daily.select("day", F.try_divide(earlier("s", "_all"), earlier("n", "_all")).alias("plain_speed"))

    def towards(mean: Column, total: str, n: str) -> Column:
        return (F.lit(weight) * mean + F.col(total)) / (weight + F.col(n))

    expected = (
        sums.select(
            "edge_id", "hour", "day", earlier("s", "edge_id").alias("edge_s"), earlier("n", "edge_id").alias("edge_n"),
            earlier("s", "edge_id", "hour").alias("hour_s"), earlier("n", "edge_id", "hour").alias("hour_n"))
        .join(plain.filter("plain_speed is not null"), "day")
        .withColumn("of_edge", towards(F.col("plain_speed"), "edge_s", "edge_n"))
        .select("edge_id", "hour", "day", "plain_speed", towards(F.col("of_edge"), "hour_s", "hour_n").alias("forecast_speed")))
    return rows.join(expected, ["edge_id", "hour", "day"]).select(
        "edge_id", "slot", "avg_speed", "n_points", "forecast_speed", "plain_speed")


def forecast_errors(forecasts: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Root mean square error of the forecasts and of the plain ones, by UTC day
    and over all days (day null); a row counts once for each of its fixes."""
    def error(of: str) -> Column:
        return F.sqrt(F.sum(F.col("n_points") * F.pow(F.col(of) - F.col("avg_speed"), 2)) / F.sum("n_points"))

    day = F.to_date(F.timestamp_seconds(F.col("slot") * slot_s))
    return forecasts.withColumn("day", day).rollup("day").agg(
        F.sum("n_points").alias("n_points"), error("forecast_speed").alias("forecast_rmse"), error("plain_speed").alias("plain_rmse"))
