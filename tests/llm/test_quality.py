"""Measures equal a plain count; frequent lines deplete documents."""

import random
import re

from roadspeed.llm import quality
from tests.llm.rows import ODD, documents, words

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    found = re.findall(WORD, text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [t for t in ODD if len(t or "") < 1000] + ["a a a", "a a a a", "a b a b a b", "#x <b>\n#x <b>\n\n \n#x  <b>"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(3, 90, 7)]
    rows = quality.judge_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.row.text
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])


def test_very_long_text(spark):
    text = "x y " * 30_000
    (row,) = quality.judge_quality(documents(spark, [text])).collect()
    assert (row.n_words, row.n_repeat_words, row.kept) == (60_000, 60_000, False)


def test_documents_that_frequent_lines_fill_go(spark):
    rng = random.Random(2)
    banner = "\n".join(words(rng, 20) for _ in range(4))
    filled = [f"{banner}\n{words(rng, 12)}" for _ in range(8)]
    clean = [f"{words(rng, 60)}\n{banner[:90]}" for _ in range(8)]
    copies = [words(rng, 70)] * 9  # equal texts are one document
    elsewhere = [f"{banner}\n{words(rng, 9)}"]
    texts = filled + clean + copies + elsewhere
    docs = documents(spark, texts, ["s"] * 25 + [None])
    rows = quality.judge_quality(docs, min_documents=5).collect()
    kept = [r.row.doc_id for r in rows if r.kept]
    assert len([i for i in kept if i < 8]) == 1  # the one that holds the lines
    assert [i for i in sorted(kept) if i >= 8] == list(range(8, 26))
    assert quality.documents_of_quality(docs).columns == docs.columns
    assert quality.documents_of_quality(docs.limit(0)).count() == 0


def test_kept_texts_lose_their_frequent_lines(spark):
    rng = random.Random(3)
    own = [[words(rng, 40), "", words(rng, 30) + " "] for _ in range(6)]
    texts = [f"{a}\n  Read  MORE here\n{b}\n{c}\nread more\there\n" for a, b, c in own]
    docs = documents(spark, texts, ["s"] * 6)
    rows = {r.doc_id: r.text for r in quality.documents_of_quality(docs, min_documents=5).collect()}
    stripped = [f"{a}\n{b}\n{c}\n" for a, b, c in own]
    assert sorted(rows) == list(range(6))
    assert sum(rows[i] == stripped[i] for i in rows) == 5 and sum(rows[i] == texts[i] for i in rows) == 1  # one text keeps the line


def test_frequent_lines_equal_a_plain_count_at_every_size(spark):
    rng = random.Random(4)
    common = [words(rng, 5) for _ in range(12)]
    lines = [[rng.choice(common) if rng.random() < 0.3 else words(rng, 4) for _ in range(6)] for _ in range(120)]
    sources = [rng.choice(["a", "b", None]) for _ in lines]
    found = []
    for times in (1, 3):  # the same lines in so many times the texts
        texts = [f"\n".join([*text, words(rng, 3)]) for _ in range(times) for text in lines]
        docs = documents(spark, texts + [None], sources * times + ["a"])
        got = {r.of: len(r.frequent) for r in quality.frequent_lines(docs, 0.05, 2).collect()}
        held = {s: [set(x) for x, of in zip(lines, sources) if of == s] for s in ("a", "b", None)}
        want = {s: sum(sum(line in t for t in ts) > 0.05 * (len(ts) + (s == "a") / times) for line in common) for s, ts in held.items()}
        assert got == want
        found.append(got)
    assert found[0] == found[1] and min(found[0].values()) > 0
