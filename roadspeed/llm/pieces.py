"""Encode texts to the ids of a SentencePiece vocabulary and back."""

from __future__ import annotations

import re
from array import array
from itertools import chain
from operator import itemgetter
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from roadspeed.session import ship_package

#: Encoded words that a task remembers, and the longest that it does.
REMEMBERED, REMEMBERED_CHARS = 200_000, 64
#: A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """Pieces with ids and scores, as plain values that tasks can be sent.

    The scores of a unigram vocabulary are log probabilities, those of a BPE
    vocabulary the ranks of its merges.  The latter has ``merges``: the model
    without its changes to texts, as the SentencePiece library reads it.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int], merges: bytes = b""):
        self.pieces, self.byte_ids, self.merges = pieces, byte_ids, merges

    @classmethod
    def read(cls, model_file: str) -> "Vocabulary":
        """Read a .model file that has a piece for each byte."""
        model = SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids = [], [-1] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces.append((piece.replace("▁", " "), i, model.get_score(i)))
        if min(byte_ids) < 0:
            raise ValueError(f"{model_file} has no byte pieces, so not every text has an encoding")
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        kinds = sentencepiece_model_pb2.TrainerSpec
        if proto.trainer_spec.model_type == kinds.UNIGRAM:
            return cls(pieces, byte_ids)
        if proto.trainer_spec.model_type != kinds.BPE:
            raise ValueError(f"{model_file} is neither a unigram nor a BPE model")
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        return cls(pieces, byte_ids, proto.SerializeToString())


class EncodedWords(dict):
    """Words with their ids as the bytes of 32-bit numbers, found when first asked for."""

    def __init__(self, segment):
        self.segment = segment

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.segment(word)).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Segmentation of a text into pieces: the best-scoring one for a unigram
    vocabulary, that of the merges in the order of their ranks for a BPE one.

    A space before the text marks its first word, as the vocabulary expects.
    Characters without a piece become the pieces of their UTF-8 bytes, so that
    decoding gives the text back exactly.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        self.single = {p for p, _, _ in vocabulary.pieces if len(p) == 1}
        # (length, id, score) of the step over a character without a piece
        self.gap = (1, -1, min(s for _, _, s in vocabulary.pieces) - UNKNOWN_PENALTY)
        self.automaton = ahocorasick.Automaton()
        for piece, i, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()
        self.bytes_of = {i: p.encode() for p, i, _ in vocabulary.pieces} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # If no piece goes on after a word's or line's end, the pieces of a text are those of its words, one after the other.
        whole = any(re.search("[^ ] |\n", p) for p, _, _ in vocabulary.pieces)
        self.words = (lambda text: [text]) if whole else re.compile(r" *[^ \n]+| +|\n+").findall
        self.library = SentencePieceProcessor(model_proto=vocabulary.merges) if vocabulary.merges else None
        self.known = EncodedWords(self.merged if self.library else self.best_path)

    def merged(self, text: str) -> list[int]:
        """Pieces after all merges.  The library takes ▁ for a space, so it
        gets what stands between them, and each ▁ becomes its bytes."""
        first, *others = map(self.library.encode, text.split("▁"))
        mark = [self.byte_ids[b] for b in "▁".encode()]
        return first + [i for ids in others for i in mark + ids]

    def best_path(self, text: str) -> tuple[int, ...]:
        """One pass over ``text``: the automaton reports, by its output links,
        every piece that ends at a position, and each relaxes the best score."""
        n = len(text)
        found = self.automaton.iter(text)
        if not self.single.issuperset(text):
            gaps = [(at, self.gap) for at, c in enumerate(text) if c not in self.single]
            found = sorted(chain(gaps, found), key=itemgetter(0))
        # Both lists are indexed by a position's last character; -1, their last place, is the start of the text.
        score, step = [float("-inf")] * n + [0.0], [self.gap] * n
        for last, piece in found:
            size, _, gain = piece
            gain += score[last - size]
            if gain > score[last]:
                score[last], step[last] = gain, piece
        ids, at = [], n
        while at:
            size, i, _ = step[at - 1]
            if i >= 0:
                ids.append(i)
            else:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            at -= size
        return tuple(reversed(ids))

    def encode(self, text: str) -> array:
        return array("i", b"".join(map(self.known.__getitem__, self.words(" " + text)))) if text else array("i")

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


_CODECS: dict[int, PieceCodec] = {}


def _codec(key: int, sent) -> PieceCodec:
    """The codec of this Python worker, which serves one task after the other."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = PieceCodec(sent.value)
    return _CODECS[key]


def encoder_and_decoder(spark: SparkSession, model_file: str):
    """Two functions on columns: text to the struct of its ``tokens``, an array
    of ids, and ``exact``, whether they decode to the text; and ids to text.

    ``model_file`` is read once, where the job is started, and its pieces (a
    fixed vocabulary of some hundred kilobytes) are broadcast.  Null stays
    null, an empty text has no ids, and every other text, however long, comes
    back as it was.
    """
    ship_package(spark)
    vocabulary = Vocabulary.read(model_file)
    key = crc32(repr((vocabulary.pieces, vocabulary.byte_ids, vocabulary.merges)).encode())
    sent = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<tokens: array<int>, exact: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, ids, ends, null, exact = _codec(key, sent), array("i"), [0], [], []
        for text in texts:
            text = text.as_py()
            null.append(text is None)
            tokens = codec.encode(text or "")
            exact.append(codec.decode(tokens) == (text or ""))
            ids.extend(tokens)
            ends.append(len(ids))
        values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(null))
        return pa.StructArray.from_arrays([lists, pa.array(exact)], names=["tokens", "exact"])

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(key, sent)  # row by row, as Python's numbers take much more room than Arrow's
        lists = (row.values.to_numpy().tolist() if row.is_valid else None for row in rows)
        return pa.array((None if ids is None else codec.decode(ids) for ids in lists), pa.string())

    return encode, decode


def encoded(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with its ``tokens``, ``n_tokens`` and
    ``exact``: whether the decoded tokens equal the text."""
    encode, _ = encoder_and_decoder(docs.sparkSession, model_file)
    rows = docs.select(F.struct("*").alias("row"), encode(F.col(text)).alias("encoded"))
    tokens = F.col("encoded.tokens")
    return rows.select("row", tokens.alias("tokens"), F.coalesce(F.size(tokens), F.lit(0)).alias("n_tokens"), "encoded.exact")
