"""Packed sequences hold every token once and are as few as can be."""

import os
import random
from collections import defaultdict
from itertools import combinations_with_replacement, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadspeed.llm import packing

from .rows import ODD, documents, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_all_tokens_have_a_place(spark):
    rng = random.Random(4)
    texts = [*ODD, "it's <|endoftext|>\xa0 x　 ", *[words(rng, rng.randint(1, 60)) for _ in range(150)], *["same text"] * 100]
    spans = packing.token_pieces(documents(spark, texts), VOCABULARY, 2, 64).select(
        F.monotonically_increasing_id().alias("uid"), "row.doc_id", "piece", "start", "length", "ids").persist()
    packed = packing.pack(spans, 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    library = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        found = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in found), dtype="<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [sum(r.length for r in found[:k]) for k in range(len(found))]
        assert all(r.length == 64 for r in found[1:]) and found[0].length <= 64
    for rows in by_sequence.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.pack(spans.limit(0), 64).count() == 0


def fewest(counts: tuple[int, ...], fillings) -> int:
    """Least number of sequences for so many documents of each length, by trying all."""
    reached, n = {counts}, 0
    while tuple([0] * len(counts)) not in reached:
        reached = {tuple(max(0, c - f) for c, f in zip(left, filling)) for left in reached for filling in fillings}
        n += 1
    return n


def test_few_sequences():
    capacity, lengths = 12, (3, 4, 5, 7)
    fillings = {tuple(chosen.count(x) for x in lengths) for n in range(1, 5)
                for chosen in combinations_with_replacement(lengths, n) if sum(chosen) <= capacity}
    more = []
    for counts in product(range(3), repeat=4):
        if any(counts):
            places = packing.fill_sequences(dict(zip(lengths, counts)), capacity)
            more.append(places.groupby("first")["sequences"].first().sum() - fewest(counts, fillings))
    assert max(more) <= 1 and np.mean(more) < 0.1


@pytest.mark.parametrize("seed", range(3))
def test_many_documents_fill_their_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5, 1.2, 200_000).astype(int) + 1, 1024)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))))
    for scale in (1, 10**6):  # a million times the documents take no more kinds of sequences
        places = packing.fill_sequences({k: n * scale for k, n in counts.items()}, 1024)
        assert (places["copies"] * places["sequences"]).groupby(places["length"]).sum().to_dict() == {k: n * scale for k, n in counts.items()}
        used = places.groupby("first")["sequences"].first().sum()
        assert used <= 1.001 * np.ceil(lengths.sum() * scale / 1024) + 1
        assert len(places) < 30_000
