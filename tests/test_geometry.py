import pytest
from pyspark.sql import functions as F

from roadspeed.functions.geo import project_utm
from roadspeed.functions.wkt import linestring_wkt, wkt_track_points, wkt_track_problems

# Published check values of the zone-49 projection (metres).
CHECKS = [
    (111.0, 0.0, 500000.000, 0.000),
    (113.820396, 22.802, 789540.715, 2524364.820),
    (114.076897, 22.540199, 816491.153, 2495881.132),
    (114.076118, 22.55085, 816386.652, 2497059.684),
]


def test_projection_check_values(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CHECKS], "lon double, lat double")
    got = project_utm(df).collect()
    for row, (_, _, x, y) in zip(got, CHECKS):
        assert row.x == pytest.approx(x, abs=0.01)
        assert row.y == pytest.approx(y, abs=0.01)


def test_wkt_round_trip_and_format(spark):
    pts = spark.createDataFrame(
        [(1, 0, 789540.7151, 2524364.8199), (1, 1, 789541.0, 12345678.9), (2, 0, 1.0, 2.0)],
        "k int, point_idx int, x double, y double",
    )
    rows = {r.k: r for r in linestring_wkt(pts, ["k"]).collect()}
    assert rows[1].wkt == "LINESTRING(789540.715 2524364.820,789541.000 12345678.900)"
    assert rows[1].n_points == 2
    back = wkt_track_points(linestring_wkt(pts, ["k"]).withColumnRenamed("k", "track_id")).orderBy("track_id", "point_idx")
    assert [(r.track_id, r.point_idx) for r in back.collect()] == [(1, 0), (1, 1), (2, 0)]


def test_wkt_parsing_rules(spark):
    # Invented track texts covering the accepted and rejected forms.
    tracks = spark.createDataFrame(
        [
            (1, "LINESTRING(1 2,3 4)"),
            (2, "  LineString ( 1.5e2  2 , 3   4 ) "),
            (3, None),
            (4, "LINESTRING EMPTY"),
            (5, "LINESTRING(1 2,3"),
            (6, "LINESTRING(7 8)"),
            (7, "LINESTRING(1 2,3 4)"),
            (8, "LINESTRING(1e999 2,3 4)"),
        ],
        "track_id long, wkt string",
    )
    pts = {(r.track_id, r.point_idx): (r.x, r.y) for r in wkt_track_points(tracks).collect()}
    assert pts[(2, 0)] == (150.0, 2.0)
    assert (5, 0) not in pts and (8, 0) not in pts
    assert pts[(7, 1)] == (3.0, 4.0)
    problems = {r.track_id: r.problem for r in wkt_track_problems(tracks).collect()}
    assert problems == {3: "null", 4: "empty", 5: "malformed", 6: "single_point", 7: "duplicate", 8: "malformed"}


def test_wkt_of_any_length_and_with_line_breaks(spark):
    long = "LINESTRING(" + ",".join(f"{i} {i}.5" for i in range(50_000)) + ")"
    texts = [long, "LineString (1 2,\n3\n4 )\n", "LINESTRING(1 2,3)", "LINESTRING(1 2,,3 4)", "LINESTRING(1 2 3)", "LINESTRING()", "POINT(1 2)", None]
    tracks = spark.createDataFrame(list(enumerate(texts)), "track_id int, wkt string")
    points = wkt_track_points(tracks).groupBy("track_id").agg(F.count("x").alias("n"), F.max("y").alias("y")).collect()
    assert {(r.track_id, r.n, r.y) for r in points} == {(0, 50_000, 49_999.5), (1, 2, 4.0)}
    problems = {r.track_id: r.problem for r in wkt_track_problems(tracks).collect()}
    assert problems == {2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed", 7: "null"}
