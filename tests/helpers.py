"""Comparison of Spark results with expected rows, order-insensitive."""

from __future__ import annotations

import datetime
import math

import pandas as pd

from roadspeed.functions.geo import project_utm
from roadspeed.plans.network_jobs import Network
from roadspeed.schemas import EDGE_SCHEMA


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v, digits)
                          for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6):
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = normalized_rows(actual, cols, digits)
    e = normalized_rows(expected, cols, digits)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)


def spark_to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def street(spark):
    """A made-up street of six two-way pieces of 300 m, eastward from (114.0, 22.5)."""
    base = project_utm(spark.createDataFrame([(114.0, 22.5)], "lon double, lat double")).first()
    rows = []
    for i in range(6):
        ends = [(base.x + 300.0 * i, base.y), (base.x + 300.0 * (i + 1), base.y)]
        for back in (0, 1):
            (x1, y1), (x2, y2) = ends[::-1] if back else ends
            rows.append((2 * i + back, i + back, i + 1 - back, 300.0, x1, y1, x2, y2, [{"x": x1, "y": y1}, {"x": x2, "y": y2}]))
    return Network(spark, spark.createDataFrame(rows, EDGE_SCHEMA))
