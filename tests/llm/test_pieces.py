"""Texts survive encoding; the segmentation is that of the vocabulary's kind."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from roadspeed.llm import pieces
from tests.llm.rows import ODD, documents, words


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def some_texts():
    rng = random.Random(1)
    return [words(rng, 30) for _ in range(50)] + [
        "The quick brown fox, isn't it?", "x = 1;  y = 2", "日本語 text", "The committee\n\n  met  \n on\tMonday ", "a" * 999]


def test_equals_the_library(model):
    library = SentencePieceProcessor(model_file=model)
    codec = pieces.PieceCodec(pieces.Vocabulary.read(model))
    for text in some_texts():
        assert list(codec.encode(text)) == library.encode(text), text


def test_equals_the_unigram_search_of_the_library(model, tmp_path):
    """The library's own Viterbi search over the same pieces and scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    unigram = tmp_path / "unigram.model"
    unigram.write_bytes(proto.SerializeToString())
    library = SentencePieceProcessor(model_file=str(unigram))
    codec = pieces.PieceCodec(pieces.Vocabulary.read(str(unigram)))
    for text in some_texts():
        assert list(codec.encode(text)) == library.encode(text), text


def test_best_score_of_all_segmentations():
    rng = random.Random(2)
    found = {c: (0, -9.0) for c in "ab "} | {"".join(rng.choices("ab", k=n)): (0, -rng.randint(5, 20)) for n in (2, 2, 3, 3, 4)}
    vocabulary = [(p, 256 + i, float(s)) for i, (p, (_, s)) in enumerate(found.items())]
    codec = pieces.PieceCodec(pieces.Vocabulary(vocabulary, list(range(256))))
    gain = {p: s for p, _, s in vocabulary}
    score = {i: s for _, i, s in vocabulary}

    def best(text):
        return max([gain[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in gain], default=0.0) if text else 0.0

    for _ in range(60):
        text = "".join(rng.choices("aab", k=9))
        assert sum(score[i] for i in codec.best_path(text)) == best(text)


def test_round_trip(spark, model):
    rng = random.Random(3)
    texts = ODD + [words(rng, 50), "  lead and trail  ", "a" * 5000, "".join(chr(rng.randrange(1, 0xD800)) for _ in range(3000))]
    docs = documents(spark, texts)
    _, decode = pieces.encoder_and_decoder(spark, model)
    rows = pieces.encoded(docs, model).withColumn("decoded", decode("tokens")).collect()
    assert [r.decoded for r in rows] == texts
    assert [r.row.text for r in rows] == texts and all(r.exact for r in rows)
    assert [r.n_tokens for r in rows[:2]] == [0, 0] and rows[0].tokens is None
    assert pieces.encoded(docs.limit(0), model).count() == 0
