"""The raw position feed: gzip text in one directory per day.

Lines are read as text and split on commas without quoting (the CSV reader
would turn empty fields into nulls and skip blank lines, which changes the
counts).  Every line either becomes a typed fix or is quarantined with the
first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions.numbers import INTEGER_RE, decimal_or_null, is_finite
from roadspeed.schemas import FEED_FIELDS

FEED_FILE_RE = r"(^|/)part[^/]*\.gz$"
# The day directory "YYYY-MM-DD.gz" directly above the file (a "name=" prefix is allowed).
DAY_DIR_RE = r"(^|/|=)([0-9]{4}-[0-9]{2}-[0-9]{2})\.gz/[^/]*$"
# Event time: seconds, a dot, 1, 3 or 6 fraction digits and a literal Z (UTC).
TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]|[0-9]{3}|[0-9]{6})Z$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Scan feed text for a day or month glob (``<root>/YYYY-MM/YYYY-MM-DD.gz/part*.gz``).

    Returns ``line`` and ``file_path``; keep ``part*.gz`` in the glob so stray
    files in the day directories are not read.  Lines end at a newline only,
    so a trailing carriage return stays part of the last field.
    """
    raw = spark.read.option("lineSep", "\n").text(glob)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))


def is_feed_file(path: Column) -> Column:
    return path.rlike(FEED_FILE_RE)


def source_day(path: Column) -> Column:
    """Date named by the day directory ``YYYY-MM-DD.gz`` holding the file."""
    return F.try_to_date(F.regexp_extract(path, DAY_DIR_RE, 2), "yyyy-MM-dd")


def feed_only(lines: DataFrame) -> DataFrame:
    return lines.filter(is_feed_file(F.col("file_path")))


def _field(parts: Column, i: int) -> Column:
    """0-based field i, or null when the line has fewer fields."""
    return F.try_element_at(parts, F.lit(i + 1))


def _fields(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    clean = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return lines.withColumn("_clean", clean).withColumn("_f", F.split(F.col("_clean"), ",", -1))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Typed fields plus ``reject_reason`` (null for accepted lines) of feed-file lines."""
    d = _fields(feed_only(lines))
    f = F.col("_f")
    ts_text = _field(f, 5)
    d = d.withColumn(
        "_ts", F.when(ts_text.rlike(TIME_RE), F.try_to_timestamp(ts_text, F.lit(TIME_FORMAT)))
    )
    d = d.withColumn("_lon", decimal_or_null(_field(f, 3))).withColumn(
        "_lat", decimal_or_null(_field(f, 4))
    ).withColumn("_speed", decimal_or_null(_field(f, 7)))
    n = F.size(f)
    reason = (
        F.when(F.col("_clean") == "", F.lit("blank"))
        .when(n != 14, F.lit("field_count"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(~(is_finite(F.col("_lon")) & is_finite(F.col("_lat")) & is_finite(F.col("_speed"))), F.lit("bad_number"))
    )
    typed = []
    for i, (name, _) in enumerate(FEED_FIELDS):
        if name == "lon":
            typed.append(F.col("_lon").alias(name))
        elif name == "lat":
            typed.append(F.col("_lat").alias(name))
        elif name == "ts":
            typed.append(F.col("_ts").alias(name))
        elif name == "speed":
            typed.append(F.col("_speed").alias(name))
        elif name == "direction":
            typed.append(F.when(_field(f, i).rlike(INTEGER_RE), _field(f, i).try_cast("int")).alias(name))
        else:
            typed.append(_field(f, i).alias(name))
    # Typed fields stay top-level columns: a conditional struct would be
    # copied into every field extraction by the optimizer.  They are only
    # read for accepted lines, which all have 14 fields.
    return d.select(
        "file_path",
        "line",
        *[c.alias(f"_fix_{name}") for c, (name, _) in zip(typed, FEED_FIELDS)],
        source_day(F.col("file_path")).alias("source_day"),
        reason.alias("reject_reason"),
    )


def accepted_fixes(parsed: DataFrame) -> DataFrame:
    """Well-formed lines as typed fixes labelled with their source day."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        *[F.col(f"_fix_{name}").alias(name) for name, _ in FEED_FIELDS], "source_day"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: file, original line and first failing reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "line", F.col("reject_reason").alias("reason")
    )


def occupied_flag(line: Column) -> Column:
    """Next-to-last comma field exists and is not exactly '0' (raw line, no cleaning)."""
    parts = F.split(line, ",", -1)
    return (F.size(parts) >= 2) & (F.try_element_at(parts, F.lit(-2)) != F.lit("0"))


def daily_line_counts(lines: DataFrame) -> DataFrame:
    """Per directory day: all lines and occupied lines, in one pass over the scan."""
    return (
        feed_only(lines)
        .groupBy(source_day(F.col("file_path")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_all"), F.count_if(occupied_flag(F.col("line"))).alias("n_occupied"))
    )


def feed_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, whether it is a feed file, lines accepted and rejected."""
    d = _fields(lines)
    feed = is_feed_file(F.col("file_path"))
    f = F.col("_f")
    ts_ok = _field(f, 5).rlike(TIME_RE) & F.try_to_timestamp(_field(f, 5), F.lit(TIME_FORMAT)).isNotNull()
    nums_ok = (
        is_finite(decimal_or_null(_field(f, 3)))
        & is_finite(decimal_or_null(_field(f, 4)))
        & is_finite(decimal_or_null(_field(f, 7)))
    )
    accepted = feed & (F.col("_clean") != "") & (F.size(f) == 14) & ts_ok & nums_ok
    return d.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_and(feed).alias("is_feed"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(feed & ~accepted).alias("n_rejected"),
    )
