"""Keys move into new subtrees only; slots have no gaps."""

import zlib
from collections import Counter

from roadspeed.llm import sharding
from tests.llm.rows import ODD, documents


def test_places(spark):
    tree = sharding.even_tree(40, 2, 5)
    assert sorted(s for r in tree.values() for k in r.values() for s in k) == list(range(40)) and len(tree) == 4
    texts = ODD + ["t"] * 4000
    ids = [None, None, 7, 7, *range(100, 100 + len(texts) - 4)]
    docs = documents(spark, texts, ids=ids)
    rows = sharding.place_documents(docs, tree, sharding.with_own_region(tree, 40)).collect()
    assert len(rows) == len(texts)
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    slots = {}
    for r in rows:
        assert r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and 50 < len(s) < 160 for s in slots.values()) and len(slots) == 40
    assert 50 < sum(r.grown_shard == 40 for r in rows) < 160
    assert sharding.place_documents(docs.limit(0), tree, tree).count() == 0


def test_weights_decide_and_moves_stay_in_the_subtree(spark):
    tree = {0: {0: {0: 1.0, 1: 1.0}, 1: {2: 1.0, 3: 1.0}}, 1: {2: {4: 4.0, 5: 0.0}}}
    lighter = {0: {0: {0: 1.0, 1: 1.0}, 1: {2: 1.0, 3: 0.5}}, 1: {2: {4: 4.0, 5: 0.0}}}
    keys = spark.range(20_000)
    rows = sharding.shard_of(sharding.shard_of(keys, "id", tree, "a"), "id", lighter, "b").collect()
    share = Counter(r.a for r in rows)
    assert 5 not in share and abs(share[4] - 10_000) < 400 and all(abs(share[s] - 2500) < 250 for s in range(4))
    moved = {(r.a, r.b) for r in rows if r.a != r.b}
    # Rows leave the lighter rack and region; none enters them, or moves where no weight has changed.
    assert moved and all(a != 4 and (a in (2, 3) or b == 4) for a, b in moved)
