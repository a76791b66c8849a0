"""Helpers that the text operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: ASCII white space and its complement, as one character of a regex.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def word_count(text: str | Column) -> Column:
    """Words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def slice_of(draw: str, rows: int, rows_per_slice: int = 200_000) -> Column:
    """Cut the range of a uniform 63-bit ``draw`` into slices, in its order, of
    about ``rows_per_slice`` rows each, however many rows there are."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / rows_per_slice)))
    return F.shiftright(draw, 62 - bits)


def running_total(df: DataFrame, group: str, draw: str, value: str, rows: int, ties: bool = True) -> DataFrame:
    """Add ``running``: the sum of ``value`` over the rows of ``group`` whose
    ``draw`` is not larger, and ``group_total``.

    A group may hold most rows.  Each is cut into slices by its draw; a window
    sums inside a slice, and a small table of slice totals gives the rest.
    Equal draws share one running total, or with ``ties`` off come one after
    the other; a null group is a group.
    """
    df = df.withColumn("_slice", slice_of(draw, rows))
    ordered = Window.partitionBy("_group").orderBy("_in_slice")
    before = (
        df.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_in_slice"))
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.sum("_sum").over(ordered) - F.col("_sum"))
        .withColumn("group_total", F.sum("_sum").over(Window.partitionBy("_group")))
        .drop("_sum")
    )
    inside = Window.partitionBy(group, "_slice").orderBy(draw)
    inside = inside if ties else inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum(value).over(inside))
        .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_in_slice")))
        .withColumn("running", F.col("_before") + F.col("_inside"))
        .drop("_slice", "_group", "_in_slice", "_before", "_inside")
    )
