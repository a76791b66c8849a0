"""Typed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def gps_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_fixes")


def road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_edges")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def speed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speed_lines")


def wkt_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wkt_tracks")
