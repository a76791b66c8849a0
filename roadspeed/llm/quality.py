"""Quality rules: base measures of a text and the frequency of its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import WORD
from roadspeed.session import stage

SYMBOLS = "[#*$%&|<>]"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) brings
    equal windows together; each repeated window then adds the words that the
    one before it has not covered.
    """
    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
        positions = F.sort_array(F.transform(_bound(F.sort_array(windows), repeated), lambda x: x["i"]))
        nothing = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last"))
        total = F.aggregate(positions, nothing, lambda a, i: F.struct(
            (a["covered"] + F.least(F.lit(3), i - a["last"])).alias("covered"), i.alias("last")), lambda a: a["covered"])
        return F.when(F.size(words) >= 4, total).otherwise(0)

    # Bound, or a filter on the result would split the text anew for each word.
    return _bound(words, covered)


def base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row``, its source and text_key, and the measures
    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.  A null text
    has no words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source").alias("source"), F.xxhash64("text").alias("text_key"),
        F.regexp_extract_all(text, F.lit(WORD + "+"), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    return rows.select(
        "row", "source", "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _plain_lines(text: Column) -> Column:
    """The lines of a text as they are compared: case and white space aside."""
    return F.transform(F.split(F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", " "), "\n"), lambda line: F.trim(line))


def frequent_lines(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """For each source, an array ``frequent`` of its lines that too many texts hold.

    A line is frequent when more than the share ``max_share`` of a source's
    different texts hold it, and at least ``min_documents`` do.  So equal texts
    count once, and a larger corpus of the same kind has the same frequent lines.
    They are few: at most the lines of a mean text divided by ``max_share``.
    ``holder`` is the least text_key that has the line.
    """
    texts = docs.select("source", F.xxhash64("text").alias("text_key"), F.explode(_plain_lines(F.col("text"))).alias("line"))
    held = texts.filter("line != ''").groupBy("source", F.xxhash64("line").alias("line")).agg(
        F.count_distinct("text_key").alias("documents"), F.min("text_key").alias("holder"))
    sizes = docs.groupBy(F.col("source").alias("of")).agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    return (
        held.filter(F.col("documents") >= min_documents)
        .join(sizes, F.col("source").eqNullSafe(F.col("of")))
        .filter(F.col("documents") > max_share * F.col("texts"))
        .groupBy("of").agg(F.collect_list(F.struct("line", "holder")).alias("frequent")))


def _lost_lines(text: Column, text_key: Column, frequent: Column) -> Column:
    """Places (from 0) and words of the frequent lines in a text; null if there are none."""
    known = F.transform(F.filter(frequent, lambda f: f["holder"] != text_key), lambda f: f["line"])

    def places(lines: Column, found: Column) -> Column:
        each = F.transform(lines, lambda line, i: F.struct(
            F.xxhash64(line).alias("line"), i.alias("at"), (F.regexp_count(line, F.lit(" ")) + 1).alias("n")))
        return F.filter(each, lambda x: F.array_contains(found, x["line"]))

    def lost(lines: Column) -> Column:
        return _bound(F.array_intersect(F.transform(lines, lambda line: F.xxhash64(line)), known),
                      lambda found: F.when(F.size(found) > 0, places(lines, found)))

    return F.when(F.size(known) > 0, _bound(_plain_lines(text), lost))


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the places ``gone``; null takes none."""
    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    return F.when(gone.isNull(), text).otherwise(_bound(F.split(text, "\n"), rest))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_share: float = 0.01,
                  min_documents: int = 10, min_left: float = 0.3) -> DataFrame:
    """Judge each document by its own measures and by the lines it shares.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``max_repeated`` of them in repeated 3-word windows.  ``kept`` is false for
    these, and for depleted documents: those of whose words less than the share
    ``min_left`` is left once frequent lines are gone (`frequent_lines`).  Each
    of these stays in one text, so that of many near copies one stays whole.

    ``docs`` needs source and text; all columns return in the struct ``row``,
    beside the measures, n_removed, base_failed, kept and ``text``: what is left
    of a kept text without its frequent lines.  Null and empty texts
    have no words and fail.  A null source is a source.  Repeated rows get
    equal verdicts.
    """
    # The frequent lines go to the documents, so that no text is shuffled while they fit a broadcast.
    frequent = stage(frequent_lines(docs, max_share, min_documents), "frequent-lines")
    judged = base_measures(docs).join(frequent, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "lost", _lost_lines(F.col("row.text"), F.col("text_key"), F.col("frequent")))
    removed = F.coalesce(F.aggregate("lost", F.lit(0), lambda n, x: n + x["n"]), F.lit(0)).cast("long")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = judged.select("*", removed.alias("n_removed"), failed.alias("base_failed"))
    kept = ~F.col("base_failed") & (F.col("n_words") - F.col("n_removed") >= min_left * F.col("n_words"))
    return judged.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed", "base_failed",
        kept.alias("kept"),
        F.when(kept, _without_lines(F.col("row.text"), F.transform("lost", lambda x: x["at"]))).alias("text"))


def documents_of_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that pass `judge_quality`, their texts without frequent lines."""
    # Not a filter: Spark would evaluate it below the measures, and so compute them twice.
    row = F.struct(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    return judge_quality(docs, **options).select(F.explode(F.when(F.col("kept"), F.array(row))).alias("_doc")).select("_doc.*")
