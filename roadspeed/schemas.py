"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 feed fields in file order, then the two arrival columns of the typed feed.
FEED_FIELDS = [
    ("vehicle_id", T.StringType()),
    ("taxi_type", T.StringType()),
    ("company", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("ts", T.TimestampType()),
    ("device", T.StringType()),
    ("speed", T.DoubleType()),
    ("direction", T.IntegerType()),
    ("pstatus", T.StringType()),
    ("warning", T.StringType()),
    ("cardno", T.StringType()),
    ("status", T.StringType()),
    ("color", T.StringType()),
]
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]
FIX_COLUMNS = FEED_COLUMNS + ["source_day", "recv_ts"]
FIX_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in FEED_FIELDS]
    + [T.StructField("source_day", T.DateType()), T.StructField("recv_ts", T.TimestampType())]
)
POINT_COLUMNS = FIX_COLUMNS + ["traj_seq", "point_idx"]
TRAJ_KEY = ["vehicle_id", "traj_seq"]
FIX_KEY = ["vehicle_id", "traj_seq", "point_idx"]

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
EDGE_COLUMNS = ["edge_id", "source", "target", "cost", "x1", "y1", "x2", "y2", "geom"]
EDGE_SCHEMA = T.StructType(
    [
        T.StructField("edge_id", T.LongType()),
        T.StructField("source", T.LongType()),
        T.StructField("target", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
        T.StructField("geom", T.ArrayType(VERTEX)),
    ]
)
SPEED_COLUMNS = ["edge_id", "slot", "avg_speed", "n_points"]
SPEED_SCHEMA = T.StructType(
    [
        T.StructField("edge_id", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("n_points", T.LongType()),
    ]
)
