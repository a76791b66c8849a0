"""Time slots and calendar days, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S


def slot_of(ts: Column, slot_s: int = SLOT_S) -> Column:
    """floor(UTC epoch seconds / slot_s): a batch tumbling window number."""
    return F.floor(F.unix_micros(ts) / F.lit(slot_s * 1_000_000)).cast("long")


def slot_day(slot: Column, slot_s: int = SLOT_S) -> Column:
    """UTC calendar date on which a slot starts."""
    return F.to_date(F.timestamp_seconds(slot * F.lit(slot_s)))


def utc_day(ts: Column) -> Column:
    """UTC date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def time_bucket(ts: Column, bucket_s: int) -> Column:
    """Coarse time bucket used to split a hot key over many tasks."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)).cast("long")
