"""Documents are mixed to the weights of their sources."""

import random
import re

import pytest

from roadspeed.llm import mixing
from tests.llm.rows import ODD, documents, words


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes, weights, passes):
    """Raise a common level until all words are shared out."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(passes * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if given < sum(sizes.values()) else (low, level)
    return {s: min(passes * sizes[s], high * weights[s]) for s in sizes}


@pytest.mark.parametrize("seed", [1, 2])
def test_words_taken_are_near_the_targets(spark, seed):
    rng = random.Random(seed)
    names = [None, "a", "b", "c", "d"]
    texts = [words(rng, rng.randint(0, 30)) for _ in range(900)] + ODD[:5]
    sources = [rng.choices(names, [3, 20, 1, 5, 5])[0] for _ in texts]
    docs = documents(spark, texts, sources)
    weights = mixing.weights_by_rank(docs, (5.0, 2.0, 1.0))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    rows = mixing.mix_sources(docs, weights).collect()
    assert len(rows) == len(texts)
    sizes = {s: sum(size(t) for t, o in zip(texts, sources) if o == s) for s in names}
    want = targets(sizes, {r.source: r.weight for r in weights.collect()}, 3)
    taken = dict.fromkeys(names, 0)
    for r in rows:
        assert r.size == size(r.row.text) and r.source_size == sizes[r.row.source] and 0 <= r.copies <= 3
        assert r.target == pytest.approx(want[r.row.source])
        taken[r.row.source] += r.copies * r.size
    for s in names:
        assert abs(taken[s] - want[s]) <= 60, (s, taken, want)
    again = mixing.mix_sources(docs.repartition(7), weights).collect()
    assert {(r.row.doc_id, r.copies) for r in again} == {(r.row.doc_id, r.copies) for r in rows}


def test_slices_change_no_running_total(spark, monkeypatch):
    from roadspeed.llm import common

    rng = random.Random(3)
    data = [(rng.choice(["a", None]), rng.randrange(1 << 63), rng.randint(0, 9)) for _ in range(400)]
    data += data[:20]
    cut = common.slice_of
    monkeypatch.setattr(common, "slice_of", lambda draw, rows: cut(draw, rows, 10))
    df = spark.createDataFrame(data, "g string, d long, v long")
    for r in common.running_total(df, "g", "d", "v", len(data)).collect():
        assert r.running == sum(v for g, d, v in data if g == r.g and d <= r.d)
        assert r.group_total == sum(v for g, _, v in data if g == r.g)


def test_sources_without_weight_are_left_out_and_the_mix_repeats_rows(spark):
    docs = documents(spark, ["a b", "c d", "e f"], ["x", "x", "y"])
    weights = spark.createDataFrame([("x", None), ("y", 1.0)], "source string, weight double")
    mix = mixing.mixed_documents(docs, weights)
    assert mix.columns == docs.columns
    assert [r.text for r in mix.collect()] == ["e f"] * 3
    assert mixing.mixed_documents(docs.limit(0), weights).count() == 0
