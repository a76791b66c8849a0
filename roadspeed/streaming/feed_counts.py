"""Daily raw and occupied line counts kept current as feed files arrive.

The file source records every file it has read in the query's checkpoint,
so a restart neither re-counts a file nor skips one; the per-day counts are
streaming aggregation state, also in the checkpoint.  Each micro-batch
rewrites the small result table whole, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspeed.sources.feed import daily_line_counts
from roadspeed.sources.runs import current_rows, replace_rows


def feed_line_stream(spark: SparkSession, feed_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the ``part*.gz`` files below ``feed_root`` as a stream of line, file_path."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "part*.gz")
        .option("lineSep", "\n")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.load(feed_root)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))


def start_feed_day_counts(spark: SparkSession, feed_root: str, checkpoint_dir: str, table_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the counting stream; ``current_rows`` of ``table_path`` are the day counts so far."""
    counts = daily_line_counts(feed_line_stream(spark, feed_root, max_files_per_trigger))

    def publish(batch: DataFrame, _epoch: int) -> None:
        replace_rows(batch, table_path, ["day"])

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_feed_day_counts(spark: SparkSession, feed_root: str, checkpoint_dir: str, table_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every file available now, then return the day-count table."""
    query = start_feed_day_counts(spark, feed_root, checkpoint_dir, table_path, max_files_per_trigger)
    query.awaitTermination()
    return current_rows(spark, table_path)
