"""Equal texts are found whatever their spacing, however many there are."""

import hashlib
import random
import re

import pytest

from roadspeed.llm import exact_dedup
from tests.llm.rows import ODD, documents, words


@pytest.mark.parametrize("capacity", [3, 100_000])
def test_groups_equal_a_plain_search(spark, capacity):
    rng = random.Random(5)
    texts = ODD + [words(rng, 3) for _ in range(40)]
    texts += [rng.choice(texts) for _ in range(60)] + ["the same  text"] * 50 + ["the same\ttext"] * 5
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = documents(spark, texts, ids=ids).repartition(5)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in zip(ids, texts)}
    groups = {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    rows = exact_dedup.index_duplicates(docs, capacity).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[plain[r.row.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.row.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(plain[r.row.doc_id].encode()).hexdigest()


def test_one_row_stays_where_rows_repeat_or_ids_are_null(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b", None], ids=[4, 4, None, None, None, 7])
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or -1) for r in kept.collect()) == [("", 7), ("a", 4), ("b", -1)]
    assert exact_dedup.without_duplicates(docs.limit(0)).count() == 0
