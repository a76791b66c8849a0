"""Removals equal those of filters that run one after another."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from roadspeed.llm import filter_audit

from .rows import ODD, documents, words

LETTERS = {"A": "short", "B": "monotonous", "C": "shouting", "D": "symbols", "E": "copy"}


def test_failures(spark):
    rng = random.Random(2)
    texts = [*ODD, *[words(rng, rng.choice([10, 49, 50, 200])) for _ in range(30)], "a b " * 40, words(rng, 80) + " #", "ÀB " + words(rng, 60).upper()]
    texts += texts[::3]
    docs = documents(spark, texts)
    first = {}
    for i, t in enumerate(texts):
        first.setdefault(t or "", i)
    for r in filter_audit.text_failures(docs).collect():
        text = texts[r.doc_id] or ""
        said = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\f", " ").replace("\r", " ").split(" ") if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        assert (r.short, r.monotonous) == (len(said) < 50, 100 * len(set(said)) < 65 * len(said))
        assert (r.shouting, r.symbols) == (100 * capitals > 5 * len(text), any(c in "#$%&*|" for c in text))
        assert r.copy == (first[text] < r.doc_id)


@pytest.mark.parametrize("letters", ["AB", "ABCDE"])
def test_every_order(spark, letters):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), *[rng.choice([True, False, False, None]) for _ in range(7)]) for _ in range(300)]
    names = ["part", "good", "toxic", *LETTERS.values()]
    judged = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n == 'part' else 'boolean'}" for n in names))
    filters = {c: LETTERS[c] for c in letters}
    expected = {}
    for part in ("x", "y", None):
        docs = [dict(zip(names, r)) for r in rows if r[0] == part]
        removed_by = Counter()
        for order in permutations(letters):
            left = docs
            for step, f in enumerate(order, 1):
                fails, gone = filters[f], [d for d in left if d[filters[f]]]
                left = [d for d in left if not d[fails]]
                removed_by[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(bool(d[fails]) for d in docs) - len(gone),
                    sum([x for x in letters if d[filters[x]]] == [f] for d in docs),
                    sum(bool(d["good"]) for d in gone), sum(bool(d["toxic"]) for d in gone)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    got = filter_audit.audit_orders(judged, filters).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in got} == expected
    assert len(got) == len(expected)
    assert filter_audit.audit_orders(judged.limit(0), filters).count() == 0


def test_labels(spark):
    docs = spark.range(4).toDF("doc_id").union(spark.createDataFrame([(None,)], "doc_id long"))
    labels = spark.createDataFrame([(0, 1, None), (0, 0, 1), (1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.with_labels(docs, labels).select("doc_id", F.coalesce("good", F.lit(False)), F.coalesce("toxic", F.lit(False)))
    assert sorted(map(tuple, got.collect()), key=str) == [(0, True, True), (1, False, False), (2, False, False), (3, False, False), (None, False, False)]
