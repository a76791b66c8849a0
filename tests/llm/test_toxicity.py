"""Neighbours are exact, and held-out labels are told from texts."""

import random

import numpy as np

from roadspeed.llm import toxicity
from tests.llm.rows import ODD, documents, words

#: Made-up rude words for the test.
RUDE = ["zorgface", "blugbrain", "snotwit", "grumpfool"]


def text(rng, toxic):
    body = words(rng, rng.randint(20, 120)).split()
    return " ".join(w if not toxic or rng.random() > 0.15 else rng.choice(RUDE) for w in body)


def test_nearest_equals_comparing_all():
    rng = random.Random(1)
    examples = [(i, i % 2, toxicity.terms(text(rng, i % 2))) for i in range(300)]
    vocabulary = {t for _, _, c in examples for t in c}
    index = toxicity.ExampleIndex(examples, {t: rng.randint(1, 900) for t in vocabulary}, 1000)
    dense = np.zeros((300, len(vocabulary)))
    for n, (_, _, c) in enumerate(examples):
        at, weight = index.vector(c)
        dense[n, at] = weight
    for _ in range(40):
        query = toxicity.terms(text(rng, 1))
        at, weight = index.vector(query)
        cosines = dense[:, at] @ weight
        found, got = index.nearest(query, 9)
        assert np.allclose(got, np.sort(cosines)[::-1][:9], atol=1e-5) and np.allclose(cosines[found], got, atol=1e-5)


def test_held_out_documents(spark):
    rng = random.Random(2)
    toxic = [rng.random() < 0.2 for _ in range(700)]
    texts = [text(rng, y) for y in toxic] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(0, 500)] + [(None, 1), (5, None), (10**6, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels, examples=128, calibration=300).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= 0.5, toxic[r.doc_id]) for r in rows if 500 <= r.doc_id < 700]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(i < 500 for r in rows for i in r.evidence)
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter("score = 0.5").count() == len(texts)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_whole_words_are_read():
    def read(text):
        return set(toxicity.terms(text))

    assert {"idiot ", "idio", "idiot"} == read("Idiot!") and "idiot " not in read("idiotic idiom")
    assert len(read("connard") & read("connaitre")) == 2 and "connard " not in read("connaitre")
    assert {"大傻瓜", "瓜"} <= read("你是一个大傻瓜")
    assert toxicity.terms("scum scum, SCUM") == {"scum ": 3, "scum": 3, "2 scum ": 1, "2 scum": 1}
    assert not toxicity.terms(None) and not toxicity.terms("12 _ !")
    long = "a" * 1_000_000
    assert len(toxicity.terms(long)) == 10
    known = toxicity.Vocabulary(["el ", "scum", "2 scum", "2 ele ", "傻"])
    for text in ("el scumbag scum", "ele scu ele", "大傻瓜 el", long):
        assert toxicity.terms(text, known) == {t: n for t, n in toxicity.terms(text).items() if t in known}


def test_telling_terms_equal_a_direct_count(spark):
    rows = [(i % 2, [(t, 1) for t in ("all", "odd" if i % 2 else "even", f"of {i % 3}", f"only {i}")]) for i in range(60)]
    table = spark.createDataFrame(rows, f"toxic int, terms {toxicity.COUNTS}")
    assert sorted(toxicity._telling_terms(table, 20.0)) == ["even", "odd"]
    assert toxicity._telling_terms(table.filter("toxic = 1"), 20.0) == []
