"""Score documents by the labelled examples that are nearest to them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.session import ship_package, stage

WORD = re.compile(r"[^\W\d_]+")
#: Scripts that set no spaces between words: Thai to Myanmar, Khmer, kana, Han.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
#: Letters of the beginnings that stand for a word's inflected forms, and of terms in unspaced scripts.
BEGINNINGS, GRAMS = range(4, 13), range(1, 5)
BLOCK = 128
COUNTS = "array<struct<term:string,n:int>>"
COUNTS_ARROW = pa.list_(pa.struct([("term", pa.string()), ("n", pa.int32())]))


def word_terms(word: str) -> list[str]:
    """The word itself, marked by a space, and its beginnings; in a script
    without spaces, the short runs of letters at every place."""
    if UNSPACED.search(word):
        return [word[i : i + n] for n in GRAMS for i in range(len(word) - n + 1)]
    return [word + " ", *[word[:n] for n in BEGINNINGS if n <= len(word)]]


class Vocabulary(frozenset):
    """A set of terms that tells quickly which words can have none of them."""

    def __init__(self, known: Iterable[str] = ()):
        self.once = {term.split(" ", 1)[1] if term[0].isdigit() else term for term in self}
        self.heads = {term[:4] for term in self.once}


def terms(text: str | None, known: Vocabulary | None = None) -> Counter:
    """How often each term occurs in the whole text, or each of the ``known`` ones.

    Some words are harmless alone, so a term that is found 2, 4, 8 ... times
    also counts as the terms "2 term", "4 term", "8 term" ...
    """
    text = (text or "").lower()
    heads = None if known is None or UNSPACED.search(text) else known.heads
    found: Counter = Counter()
    for word, n in Counter(WORD.findall(text)).items():
        if heads is None or (word + " ")[:4] in heads:
            for term in word_terms(word):
                if known is None or term in known.once:
                    found[term] += n
    for term, n in [x for x in found.items() if x[1] > 1]:
        for power in range(1, n.bit_length()):
            found[f"{1 << power} {term}"] = 1
    return found if known is None else Counter({term: n for term, n in found.items() if term in known})


class ExampleIndex:
    """Inverted index of labelled examples with the greatest weights per block.

    A term's postings lie in the order of the examples, so that those of a
    block of examples are a slice: from ``starts[term, block]`` to the next.
    ``most[term, block]`` is the greatest weight in it.  The sum of a query's
    weights times ``most`` bounds every cosine in a block.
    """

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], frequency: dict[str, int], documents: int):
        self.ids = np.array([i for i, _, _ in examples], np.int64)
        self.labels = np.array([y for _, y, _ in examples], np.float64)
        self.place = {t: k for k, t in enumerate(sorted(frequency))}
        seen = np.array([frequency[t] for t in sorted(frequency)], np.float64)
        self.idf = np.log((1 + documents) / (1 + seen)) + 1
        vectors = [self.vector(counts) for _, _, counts in examples]
        of = np.repeat(np.arange(len(examples)), [len(at) for at, _ in vectors])
        term = np.concatenate([np.zeros(0, np.int64), *[at for at, _ in vectors]])
        weight = np.concatenate([np.zeros(0), *[w for _, w in vectors]])
        order = np.lexsort((of, term))
        self.example, self.weight = of[order], weight[order]
        blocks = -(-len(examples) // BLOCK)
        slot = term * blocks + of // BLOCK
        self.starts = np.searchsorted(slot[order], np.arange(len(self.place) * blocks + 1))
        self.most = np.zeros(len(self.place) * blocks)
        np.maximum.at(self.most, slot, weight)
        self.most = self.most.reshape(len(self.place), blocks)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and unit-length weights of the vocabulary's terms."""
        place = self.place
        known = [(place[t], n) for t, n in counts.items() if t in place]
        if not known:
            return np.zeros(0, np.int64), np.zeros(0)
        at, n = np.array(known).T
        weight = (1 + np.log(n)) * self.idf[at]
        return at, weight / np.sqrt(weight @ weight)

    def nearest(self, counts: dict[str, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k nearest examples that share a term,
        exactly: blocks are read in the order of their bounds, until none can
        hold a nearer one."""
        at, query = self.vector(counts)
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        bounds = query @ self.most[at]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(cosines) == k and cosines[-1] > bounds[block] + 1e-9):
                break
            here = np.zeros(BLOCK)
            for slot, weight in zip(at * len(bounds) + block, query):
                postings = slice(self.starts[slot], self.starts[slot + 1])
                here[self.example[postings] - block * BLOCK] += weight * self.weight[postings]
            sharing = np.flatnonzero(here)
            found = np.concatenate([found, sharing + block * BLOCK])
            cosines = np.concatenate([cosines, here[sharing]])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, counts: dict[str, int], k: int, but: int | None = None) -> tuple[float, list[int]]:
        """Share of label 1 among the neighbours, weighted by the inverse of
        their distance, with half a vote for each side; and their ids.  The
        example with the id ``but`` has no vote."""
        found, cosines = self.nearest(counts, k if but is None else k + 1)
        if but is not None:
            others = np.flatnonzero(self.ids[found] != but)[:k]
            found, cosines = found[others], cosines[others]
        weight = 1 / (1.05 - np.minimum(cosines, 1))
        return float((weight @ self.labels[found] + 0.5) / (weight.sum() + 1)), self.ids[found].tolist()


def _calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on the log-odds of the votes,
    by Newton steps that are halved until they lower the loss."""
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], 1)
    start = np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(labels > 0, -1, 1) * (x @ w)).sum() + 0.05 * ((w - start) ** 2).sum())

    w = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _telling_terms(texts: DataFrame, min_evidence: float) -> list[str]:
    """Terms that occur more often under one label than chance explains.

    ``texts`` has the examples' terms and toxic.  The measure is the
    log-likelihood ratio of a term's presence and the label.
    """
    of = texts.agg(F.sum("toxic").alias("ones"), F.count(F.lit(1)).alias("all")).first()
    if not of["all"] or of["ones"] in (0, of["all"]):
        return []
    seen = texts.select("toxic", F.explode("terms.term").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("ones"), F.count(F.lit(1)).alias("all"))

    def part(rows: Column, label_rows: int, term_rows: Column) -> Column:
        return F.when(rows > 0, rows * F.log(rows * of["all"] / (label_rows * term_rows))).otherwise(0)

    ones, every, zeros = of["ones"], of["all"], of["all"] - of["ones"]
    without, zeros_with = every - F.col("all"), F.col("all") - F.col("ones")
    evidence = 2 * (part(F.col("ones"), ones, F.col("all")) + part(zeros_with, zeros, F.col("all"))
                    + part(ones - F.col("ones"), ones, without) + part(zeros - zeros_with, zeros, without))
    return [r.term for r in seen.filter(evidence > min_evidence).select("term").collect()]


def _document_frequency(found: DataFrame) -> dict[str, int]:
    """In how many rows of ``found`` each term occurs.  A task hands on one row
    for each term, however many documents hold it."""
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for term in pc.value_counts(batch.column(0).flatten()):
                seen[term["values"].as_py()] += term["counts"].as_py()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    counts = found.select("terms.term").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counts.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 1024, calibration: int = 2048, k: int = 15,
                   min_evidence: float = 20.0) -> DataFrame:
    """Score each document from 0 to 1; higher means that label 1 is likelier.

    ``labels`` (doc_id, toxic) has the rows to learn from.  ``examples`` of
    them, as many of either label as there are up to half each, make the index,
    and ``calibration`` rows, an example among them having no vote on itself,
    turn votes into probabilities; both bounds hold at any size of the corpus,
    and rows are picked by a hash of doc_id.  Texts are compared by the terms
    that tell the examples' labels apart: a log-likelihood ratio of
    ``min_evidence`` comes about by chance once in 100,000 terms.  Whole texts
    are read, and the frequency of terms is counted over all documents.  Scores
    come from texts alone.

    Returns doc_id, score and ``evidence``, the doc_ids of the nearest examples.
    Texts without such a term, null and empty ones among them, get the score of
    an even vote.  Without any examples all scores do.  Repeated rows get equal
    scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.select("doc_id").join(labels.filter("toxic in (0, 1) and doc_id is not null"), "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = [r for y in (0, 1) for r in known.filter(F.col("toxic") == y).orderBy(order, "doc_id").limit(examples // 2).collect()]
    index_ids = {r.doc_id: r.toxic for r in picked}
    tested = known.orderBy(F.xxhash64("doc_id", F.lit("calibration")), "doc_id").limit(calibration).collect()

    def counted(vocabulary: list[str] | None):
        held: dict = {}

        @F.arrow_udf(COUNTS)
        def count(texts: pa.Array) -> pa.Array:
            if "known" not in held:
                held["known"] = None if vocabulary is None else Vocabulary(vocabulary)
            return pa.array([[{"term": t, "n": n} for t, n in sorted(terms(x.as_py(), held["known"]).items())] for x in texts], COUNTS_ARROW)

        return count("text").alias("terms")

    def of_rows(table: DataFrame, ids: dict[int, int]) -> DataFrame:
        """The rows of ``ids``, which are no more than the two bounds, with their labels."""
        return table.join(F.broadcast(spark.createDataFrame(list(ids.items()), "doc_id long, toxic int")), "doc_id")

    # Of rows that share a doc_id, the least text is the example.
    texts = of_rows(docs, index_ids).groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    vocabulary = sorted(_telling_terms(stage(texts.select("toxic", counted(None)), "example-terms"), min_evidence))
    found = stage(docs.select("doc_id", counted(vocabulary)), "telling-terms")
    frequency = _document_frequency(found)
    wanted = of_rows(found, index_ids | {r.doc_id: r.toxic for r in tested}).groupBy("doc_id").agg(F.min("terms").alias("terms"))
    counts = {r.doc_id: {t.term: t.n for t in r.terms} for r in wanted.collect()}
    rows = sorted(((i, y, counts[i]) for i, y in index_ids.items()), key=lambda r: (r[1], r[0]))
    learned = rows, frequency, found.count()
    sent = spark.sparkContext.broadcast(learned)
    index = ExampleIndex(*learned)
    votes = np.array([index.vote(counts[r.doc_id], k, but=r.doc_id)[0] for r in tested])
    slope, offset = _calibration(votes, np.array([r.toxic for r in tested], float)) if tested else (1.0, 0.0)
    result = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
    ready: dict = {}

    @F.arrow_udf("struct<score:double,evidence:array<long>>")
    def score(found: pa.Array) -> pa.Array:
        if "index" not in ready:
            ready["index"] = ExampleIndex(*sent.value)
        voted = (ready["index"].vote({t["term"]: t["n"] for t in row.as_py()}, k) for row in found)
        return pa.array([{"score": float(1 / (1 + np.exp(-(slope * np.log(v / (1 - v)) + offset)))), "evidence": ids} for v, ids in voted], result)

    return found.select("doc_id", score("terms").alias("s")).select("doc_id", "s.score", "s.evidence")
