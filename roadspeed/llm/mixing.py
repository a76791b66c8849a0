"""Mix the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.llm.common import running_total, word_count
from roadspeed.session import cut_lineage, stage


def weights_by_rank(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """One weight for each source: ``cycle``, repeated along the sources in code
    point order, with the null source last.  Columns: source, weight."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().select("source", F.get(values, rank % len(cycle)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = 3,
                seed: int = 0) -> DataFrame:
    """Say how often each document enters a mix of ``share`` of all words.

    Weighted fair queueing: each source queues its documents in shuffled order,
    up to ``max_passes`` times over.  A document's virtual finish time is the
    number of words its source has sent by its end, divided by the source's
    weight.  All copies are sorted by that time over the whole cluster and cut
    where the total reaches the budget.  A source that runs out leaves its
    share to the others in proportion to their weights.

    ``docs`` needs doc_id, source and text; ``weights`` has source and weight.
    Returns doc_id, source, text and all other columns in the struct ``row``,
    and beside it size, source_size, target and copies.

    Null texts and texts without words have size 0.  A null source is a source.
    A source without a positive weight is left out (0 copies, target 0).  Rows
    that repeat in doc_id and text share one fate.  An empty table gives an
    empty result.  The order depends on ``seed``, doc_id and text alone, so
    that reruns agree.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), word_count("text").alias("size"),
                       draw.alias("draw"))
    sizes = cut_lineage(rows.select("source", "size", "draw"))
    by_source = stage(_targets(sizes, weights, share, max_passes), "source-targets")
    last = _last_taken(sizes, by_source, max_passes)
    facts = stage(by_source.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of", "weight"), "source-cuts")
    whole = F.coalesce("last_pass", F.lit(0))
    partly = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("int")
    return rows.join(facts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row", "size", "source_size", "target", (whole + partly).alias("copies")
    )


def _targets(sizes: DataFrame, weights: DataFrame, share: float, max_passes: int) -> DataFrame:
    """For each source ``of``: weight, source_size and target words.

    Targets are the least of the source's limit and level * weight, where the
    level makes them sum to the budget.  Sources fill up in the order of
    limit / weight; the first that does not fill gives the level.
    """
    weights = weights.select(F.col("source").alias("w_of"), "weight")
    per = (
        sizes.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
        .join(weights, F.col("of").eqNullSafe(F.col("w_of")), "left").drop("w_of")
        .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0))
    )
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    limit = F.col("source_size") * F.lit(float(max_passes))
    up_to = Window.orderBy("fills_at", "of")
    per = per.withColumn("budget", budget).withColumn(
        "fills_at", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(-1.0))
    counted = F.when(F.col("weight") > 0, limit).otherwise(0.0)
    full = F.sum(counted).over(up_to.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(up_to.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(F.col("weight") > 0, (F.col("budget") - F.coalesce(full, F.lit(0.0))) / open_weight)
    per = per.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("fills_at"), F.col("level"))
    per = per.withColumn("level", F.min_by(fits, F.when(fits.isNotNull(), F.col("fills_at"))).over(everything))
    reached = F.coalesce(F.col("level") * F.col("weight"), limit)
    return per.select("of", "weight", "source_size",
                      F.when(F.col("weight") > 0, F.least(limit, reached)).otherwise(0.0).alias("target"))


def _last_taken(sizes: DataFrame, by_source: DataFrame, max_passes: int) -> DataFrame:
    """Where the mix leaves each source: full passes and the last draw taken."""
    budget = by_source.agg(F.round(F.sum("target")).cast("long")).first()[0] or 0
    queued = running_total(sizes, "source", "draw", "size", sizes.count()).join(
        by_source.filter("weight > 0").select("of", "weight"), F.col("source").eqNullSafe(F.col("of")))
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    sent = F.col("pass") * F.col("group_total") + F.col("running")
    copies = queued.select("of", "size", "draw", "weight", "group_total", "running", passes.alias("pass")).select(
        "of", "size", "draw", "pass", (sent / F.col("weight")).alias("finish"))
    # Written before use, so that every reader sees the same ranges.
    line = cut_lineage(copies.repartitionByRange("finish").withColumn("range", F.spark_partition_id()))
    in_order = Window.orderBy("range")
    totals = (line.groupBy("range").agg(F.sum("size").alias("total"))
              .withColumn("before", F.sum("total").over(in_order) - F.col("total")))
    cut = totals.filter(F.col("before") <= budget).orderBy(F.desc("range")).select("range", "before").first()
    if cut is None:
        taken = line.limit(0)
    else:
        within = (line.filter(F.col("range") == cut["range"])
                  .withColumn("sent", F.sum("size").over(Window.orderBy("finish")) + cut["before"])
                  .filter(F.col("sent") <= budget).drop("sent"))
        taken = line.filter(F.col("range") < cut["range"]).unionByName(within)
    last = taken.groupBy(F.col("of").alias("last_of")).agg(F.max(F.struct("pass", "draw")).alias("last"))
    return last.select("last_of", F.col("last.pass").alias("last_pass"), F.col("last.draw").alias("last_draw"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix_sources(docs, weights, **options).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
