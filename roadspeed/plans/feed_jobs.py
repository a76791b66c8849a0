"""Jobs over the raw feed text and the saved speed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.config import SLOT_S, MatchConfig, TrajectoryConfig
from roadspeed.operators import speeds as sp
from roadspeed.operators import trajectories as tr
from roadspeed.plans.matching_jobs import MatchRun, matched_fixes, road_speeds_of
from roadspeed.plans.network_jobs import Network, load_network
from roadspeed.session import prepare, scratch_path, spread
from roadspeed.sources import feed as fd
from roadspeed.sources import results as rs
from roadspeed.sources.runs import current_rows
from roadspeed.sources.tables import feed_lines, speed_lines


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fixes of the well-formed lines of feed files, with their source day."""
    prepare(spark)
    return fd.accepted_fixes(fd.parse_feed(feed_lines(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot become fixes, with the first reason."""
    prepare(spark)
    return fd.rejected_lines(fd.parse_feed(feed_lines(spark, data_dir)))


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines read, accepted, rejected, and whether it is a feed file."""
    prepare(spark)
    return fd.feed_file_report(feed_lines(spark, data_dir))


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source day: all raw lines and occupied lines, before cleaning."""
    prepare(spark)
    return fd.daily_line_counts(feed_lines(spark, data_dir))


def monthly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-month raw and occupied line counts."""
    daily = daily_line_counts(spark, data_dir)
    return daily.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("n_all").alias("n_all"), F.sum("n_occupied").alias("n_occupied")
    )


def read_speed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved speed result text back as typed rows; nothing merged."""
    prepare(spark)
    return sp.parse_speed_text(speed_lines(spark, data_dir))


def daily_matched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched fixes and rows per UTC day of the saved results."""
    return sp.daily_matched(read_speed_results(spark, data_dir))


def merged_speed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result parts merged per edge and slot; identical re-written lines count once."""
    return sp.merge_speeds(read_speed_results(spark, data_dir).distinct())


def _merged_where(spark: SparkSession, data_dir: str, old: bool) -> DataFrame:
    lines = speed_lines(spark, data_dir)
    in_old = F.col("file_path").rlike(r"(00|01)$")
    part = lines.filter(in_old if old else ~in_old)
    return sp.merge_speeds(sp.parse_speed_text(part).distinct())


def speeds_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert: result files ending 00/01 form the stored table, the rest the new batch."""
    prepare(spark)
    table = scratch_path(spark, "speeds")
    for old in (True, False):
        rs.upsert_stored_speeds(_merged_where(spark, data_dir, old), table)
    return current_rows(spark, table)


def funnel_of(lines: DataFrame, speeds: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Raw, occupied (by directory day) and matched (by slot day) counts side by side."""
    raw = fd.daily_line_counts(lines)
    matched = sp.daily_matched(speeds, slot_s).select("day", "n_matched")
    return raw.join(matched, "day", "full_outer").select("day", "n_all", "n_occupied", "n_matched")


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: raw lines, occupied lines and matched fixes."""
    prepare(spark)
    return funnel_of(feed_lines(spark, data_dir), sp.parse_speed_text(speed_lines(spark, data_dir)))


def summary_json(funnel: DataFrame) -> DataFrame:
    """One JSON object of three day-to-count maps, days ascending, null counts left out."""
    def day_map(col: str):
        entries = F.array_sort(
            F.collect_list(F.when(F.col(col).isNotNull(), F.struct(F.date_format("day", "yyyy-MM-dd").alias("k"),
                                                                    F.col(col).alias("v"))))
        )
        return F.map_from_entries(entries)

    return funnel.agg(
        F.to_json(
            F.struct(
                day_map("n_all").alias("all_num_per_day"),
                day_map("n_occupied").alias("zaike_num_per_day"),
                day_map("n_matched").alias("matched_num_per_day"),
            )
        ).alias("summary")
    )


def funnel_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily funnel as the project's one-object JSON summary."""
    return summary_json(daily_funnel(spark, data_dir))


def write_daily_funnel(spark: SparkSession, lines_glob: str, speeds_path: str, out_path: str) -> DataFrame:
    """Summary job over stored data: feed text by glob and Parquet speeds; writes the JSON file."""
    prepare(spark)
    funnel = funnel_of(fd.read_lines(spark, lines_glob), rs.read_speeds(spark, speeds_path))
    rs.write_summary_json(summary_json(funnel), out_path)
    return funnel


def speeds_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road speeds in the tuple text form of the old result files."""
    from roadspeed.plans.matching_jobs import road_speeds

    return sp.speeds_to_text(road_speeds(spark, data_dir))


def feed_match_run(lines: DataFrame, network: Network, tcfg: TrajectoryConfig = TrajectoryConfig(),
                   mcfg: MatchConfig = MatchConfig()) -> MatchRun:
    # Parsed once and kept: the accept filter would otherwise re-split each line per checked field.
    fixes = fd.accepted_fixes(fd.parse_feed(spread(lines)).persist())
    points = tr.points_to_match(fixes, tcfg)
    return MatchRun(points, network, mcfg)


def road_speeds_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship on raw text: parse, quarantine rejects, trajectories, matching, speeds."""
    prepare(spark)
    run = feed_match_run(feed_lines(spark, data_dir), load_network(spark, data_dir))
    return road_speeds_of(run)


def run_road_speeds_job(spark: SparkSession, lines_glob: str, network_path: str, out_path: str,
                        quarantine_path: str, tcfg: TrajectoryConfig = TrajectoryConfig(),
                        mcfg: MatchConfig = MatchConfig(), slot_s: int = SLOT_S) -> DataFrame:
    """Production entry point: a day or month glob of feed files in, speeds by day out.

    Rejected lines are written to ``quarantine_path`` with file and reason;
    both are kept by source day, and a run replaces the days that it reads.
    Returns the speeds of all days stored so far.
    """
    prepare(spark)
    lines = spread(fd.read_lines(spark, lines_glob))
    parsed = fd.parse_feed(lines).persist()
    days = [r.source_day for r in parsed.select("source_day").distinct().collect()]
    rs.write_quarantine(fd.rejected_lines(parsed), days, quarantine_path)
    points = tr.points_to_match(fd.accepted_fixes(parsed), tcfg, "source_day")
    network = Network(spark, spark.read.parquet(network_path), source_path=network_path)
    run = MatchRun(points, network, mcfg)
    rs.write_speeds(sp.edge_slot_speeds(matched_fixes(run, "source_day"), slot_s, "source_day"), days, out_path, slot_s)
    run.release()
    parsed.unpersist()
    return rs.read_speeds(spark, out_path)
