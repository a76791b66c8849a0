"""Row filters on position fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.numbers import is_finite


def is_occupied():
    """Status other than exactly '0' means carrying passengers; null counts too."""
    return ~F.col("status").eqNullSafe("0")


def filter_occupied(fixes: DataFrame) -> DataFrame:
    return fixes.filter(is_occupied())


def usable_for_trajectories(fixes: DataFrame) -> DataFrame:
    """Occupied fixes with a time and finite position and speed."""
    return fixes.filter(
        is_occupied()
        & F.col("ts").isNotNull()
        & is_finite(F.col("lon"))
        & is_finite(F.col("lat"))
        & is_finite(F.col("speed"))
    )


def in_range():
    """Longitude in [-180, 180] and latitude in [-80, 80], bounds inclusive."""
    return F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-80.0, 80.0)


def filter_valid_coords(points: DataFrame) -> DataFrame:
    """Drop impossible positions after trajectories are formed (holes stay in point_idx)."""
    return points.filter(in_range())
