"""WKT LINESTRING text written and read with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.numbers import is_finite

# One coordinate: plain decimal with an optional exponent.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
POINT_RE = rf"^\s*({_NUM})\s+({_NUM})\s*$"
LINESTRING_RE = r"(?is)^\s*LINESTRING\s*\((.*)\)\s*$"
EMPTY_RE = r"(?i)^\s*LINESTRING\s+EMPTY\s*$"


def coord_text(x: Column, y: Column) -> Column:
    """'x y' with three decimals, never in exponent form."""
    return F.format_string("%.3f %.3f", x, y)


def linestring_wkt(points: DataFrame, keys: list[str], idx: str = "point_idx",
                   x: str = "x", y: str = "y") -> DataFrame:
    """One ``LINESTRING(x y,x y,...)`` per key, points in ``idx`` order."""
    pts = F.array_sort(F.collect_list(F.struct(F.col(idx).alias("i"), F.col(x).alias("x"), F.col(y).alias("y"))))
    return (
        points.groupBy(*keys)
        .agg(pts.alias("_pts"))
        .select(
            *keys,
            F.size("_pts").cast("int").alias("n_points"),
            F.concat(
                F.lit("LINESTRING("),
                F.array_join(F.transform("_pts", lambda p: coord_text(p["x"], p["y"])), ","),
                F.lit(")"),
            ).alias("wkt"),
        )
    )


def _coordinate_pairs(wkt: Column) -> Column:
    """Points of a LINESTRING; x and y are null where a point does not parse.
    Each point is matched alone, so that a track may have any number of them."""
    return F.transform(
        F.split(F.regexp_extract(wkt, LINESTRING_RE, 1), ","),
        lambda p: F.struct(
            F.regexp_extract(p, POINT_RE, 1).try_cast("double").alias("x"),
            F.regexp_extract(p, POINT_RE, 2).try_cast("double").alias("y"),
        ),
    )


def parse_linestrings(tracks: DataFrame, id_col: str = "track_id", wkt_col: str = "wkt") -> DataFrame:
    """Add ``_pts``: the track's points, or null when the text does not parse."""
    parsed = tracks.withColumn("_pts", _coordinate_pairs(F.col(wkt_col)))
    ok = F.forall("_pts", lambda p: is_finite(p["x"]) & is_finite(p["y"]))
    return parsed.withColumn("_pts", F.when(ok, F.col("_pts")))


def wkt_track_points(tracks: DataFrame, id_col: str = "track_id", wkt_col: str = "wkt") -> DataFrame:
    """One row per point of each parsable track: track_id, point_idx from 0, x, y."""
    return (
        parse_linestrings(tracks, id_col, wkt_col)
        .filter(F.col("_pts").isNotNull())
        .select(F.col(id_col), F.posexplode("_pts").alias("point_idx", "_p"))
        .select(id_col, F.col("point_idx").cast("int"), F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))
    )


def wkt_track_problems(tracks: DataFrame, id_col: str = "track_id", wkt_col: str = "wkt") -> DataFrame:
    """Tracks that cannot be matched as given, with the first reason that applies."""
    parsed = parse_linestrings(tracks, id_col, wkt_col)
    first_id = parsed.filter(F.col(wkt_col).isNotNull()).groupBy(wkt_col).agg(F.min(id_col).alias("_first_id"))
    w = F.col(wkt_col)
    problem = (
        F.when(w.isNull(), F.lit("null"))
        .when(w.rlike(EMPTY_RE), F.lit("empty"))
        .when(F.col("_pts").isNull(), F.lit("malformed"))
        .when(F.size("_pts") == 1, F.lit("single_point"))
        .when(F.col(id_col) > F.col("_first_id"), F.lit("duplicate"))
    )
    return (
        parsed.join(first_id, wkt_col, "left")
        .select(id_col, problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
