"""Map layers for checking match quality in a GIS, written as GeoJSON features.

Each feature row carries its geometry, its attributes and the coordinate
system as an EPSG code; Spark writes them as JSON-lines part files that GIS
tools read directly or after concatenation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.config import UTM49_EPSG


def point_features(points: DataFrame, attrs: list[str], epsg: int = UTM49_EPSG) -> DataFrame:
    """GeoJSON Point features from x, y plus attributes."""
    return points.select(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates")).alias("geometry"),
        F.struct(*attrs).alias("properties"),
        F.lit(f"EPSG:{epsg}").alias("crs"),
    )


def line_features(edges: DataFrame, attrs: list[str], epsg: int = UTM49_EPSG) -> DataFrame:
    """GeoJSON LineString features from a ``geom`` array of (x, y) vertices."""
    coords = F.transform("geom", lambda v: F.array(v["x"], v["y"]))
    return edges.select(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct(*attrs).alias("properties"),
        F.lit(f"EPSG:{epsg}").alias("crs"),
    )


def write_point_layer(points: DataFrame, path: str, attrs: list[str], epsg: int = UTM49_EPSG) -> None:
    point_features(points, attrs, epsg).write.json(path)


def write_road_layer(edges: DataFrame, path: str, attrs: list[str], epsg: int = UTM49_EPSG) -> None:
    line_features(edges, attrs, epsg).write.json(path)
