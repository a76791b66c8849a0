"""Allow or block web pages by their url."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Urls of the kinds that a training corpus leaves out: gambling, pills, adult pages, spam, trackers.
BLOCKED = """
casino.test/ online-casino.test/en/31 www.casino-bonus.test/fr/7.html big-win.test/en/casino win-money.test/en/802 poker-win.test/de/45/
bets.test/en/9 www.free-bet.test/en/61 sports-bets.test/es/odds m.bet-free.test/en/553.html betting.test/free free-spins.test/en/casino
pills.test/en/12 www.buy-pills.test/de/cheap cheap-meds.test/en/90 blog.cheap-pharmacy.test/en/pills diet-pills.test/fr/3 cheap-watches.test/sale
adult.test/en/4 adult-video.test/en/xxx www.xxx.test/es/76 sex-chat.test/adult m.adult-dating.test/en/318 hot-x.test/adult adult-x-rated.test/de/5
spam.test/en/87 blog.spam-mail.test/en/list link-farm.test/fr/6 content-farm.test/en/seo www.mail-spam.test/en/44.html click-farm.test/en/709
ads.test/en/1 ads-server.test/banner track.test/en/260 m.ad-track.test/click www.tracker.test/es/ads ads-click.test/en/track
""".split()
#: Urls of ordinary pages.
ALLOWED = """
news.test/world/2021 www.library.test/catalogue/12 university.test/physics/lecture blog.garden.test/roses.html
museum.test/en/visit www.weather.test/today town-hall.test/council history.test/en/rome recipes.test/soup/8
docs.python.test/tutorial www.science.test/article/77 m.travel.test/fr/paris journal.test/issue/4 poems.test/en/3
wiki.test/en/river www.school.test/maths forum.linux.test/kernel blog.music.test/en/jazz theatre.test/de/plan
hospital.test/en/advice www.trains.test/timetable books.test/review/9 www.birds.test/es/aves language.test/grammar
maps.test/en/alps www.orchestra.test/season blog.tea.test/en/green farmers-union.test/news stories.test/en/12
football-club.test/team www.parliament.test/en/bill chess.test/openings www.ocean.test/en/tides m.art.test/fr/45
cooking.test/bread www.astronomy.test/moon thought.test/en/ethics blog.nation.test/en/303 www.theory.test/en/18.html
garden.test/en/654 m.weekly.test/en/871 blog.station.test/de/92/ www.history.test/es/511.html other.test/fr/36 letters.test/en/7
www.anthem.test/en/229 blog.motion.test/en/610.html m.teaching.test/es/48/ brother.test/en/907 earth.test/de/133 www.winter.test/en/75
breadth.test/en/481/ blog.mention.test/fr/290 www.thesis.test/en/5.html thunder.test/en/816 tradition.test/es/62 northern.test/de/744
""".split()


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (lower case A-Z) and path of a url; empty where it has no ``://``."""
    after = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """Struct rule, verdict of the longest rule that fits, or null.

    A rule is a host and the start of a path, like ``net/es/``; it fits the
    host and its subdomains.  ``rules`` is a policy written by hand and is part
    of the query plan.
    """
    longest = sorted(rules, key=lambda r: (-len(r), r))
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rules[r]).alias("verdict"), F.lit(r.partition("/")[0]).alias("host"),
                               F.lit("/" + r.partition("/")[2]).alias("path")) for r in longest])
    fits = F.filter(table, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                    & F.startswith(path, r["path"]))
    return F.get(fits, F.lit(0))


def _ngrams(text: Column, mark: str, sizes: range) -> Column:
    """Character n-grams, marked by the part of the url that they come from."""
    grams = [F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                                                    lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))))
             .otherwise(F.array().cast("array<string>")) for n in sizes]
    return F.concat(*grams)


def with_features(df: DataFrame) -> DataFrame:
    """Add ``ngrams`` from host and path.  The last part of the host, which says
    nothing about the page, is left out."""
    name = F.concat(F.lit("."), F.regexp_replace("host", r"\.[^.]*$", ""), F.lit("."))
    return df.withColumn("ngrams", F.concat(_ngrams(name, "h", range(3, 6)), _ngrams(F.col("path"), "p", range(3, 6))))


def train(spark: SparkSession, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED, features: int = 1 << 16) -> PipelineModel:
    """Logistic regression on hashed n-grams of a small labelled url table."""
    rows = [(f"http://{u}", 1.0) for u in blocked] + [(f"http://{u}", 0.0) for u in allowed]
    host, path = host_and_path("url")
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1).withColumns({"host": host, "path": path})
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.02, standardization=False),
    ]).fit(with_features(table))


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """All columns of ``pages`` in the struct ``row``; beside it host, path, the
    ``rule`` that decides (or null) and the ``verdict``, allow or block: the
    rule's, else the model's.

    A null url, or one without ``://``, has an empty host and path, which speak
    for nothing bad: it is allowed.  Repeated rows get equal verdicts.
    """
    host, path = host_and_path("url")
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("by_rule", longest_rule(rules, F.col("host"), F.col("path")))
    judged = model.transform(with_features(rows))
    by_model = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("row", "host", "path", F.col("by_rule.rule").alias("rule"),
                         F.coalesce("by_rule.verdict", by_model).alias("verdict"))
