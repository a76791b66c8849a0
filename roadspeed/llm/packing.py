"""Pack tokenized documents into sequences of a fixed length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadspeed.llm.common import running_total
from roadspeed.session import ship_package

#: How byte-level BPE vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "array<struct<piece: int, start: long, length: int, ids: binary>>"
_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])


def byte_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary (tokenizer.json).

    The file writes each byte as a letter: printable Latin-1 ones as themselves,
    the others as the letters from U+0100 on.  Ids grow in the order of merges.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of each document, in pieces of at most ``capacity``.

    A document is its text's ids, then ``end_id``; a null text has none but
    that.  Only longer ones are cut, and then the first piece takes what the
    full ones leave.  Returns the columns of ``docs`` as the struct ``row``, and
    piece (from 0), start, length and ids, as little-endian 32-bit numbers.

    The ids are those of the tokenizers library; tiktoken finds them three times
    as fast.  The vocabulary, which the file fixes, is broadcast.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(byte_encoding(tokenizer_file))

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = np.array(sent.value.encode(text.as_py() or "", allowed_special="all") + [end_id], dtype="<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
            rows.append([{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(rows, pa.list_(_PIECE))

    return docs.select(F.struct("*").alias("row"), F.explode(pieces("text")).alias("_piece")).select("row", "_piece.*")


def fill_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Fill sequences with documents of which only the number of each length is known.

    Best-two-fit: a sequence takes the longest document that still fits, time
    and again.  Then its shortest one gives way to two others, if they fill the
    place better, until none do.  As many sequences as the documents allow are
    filled alike.

    A row says where the documents of one length go, in any order: the next
    ``copies * sequences`` of them fill ``copies`` places side by side, from
    ``offset`` on, in each of the sequences from ``first`` on.  A length can run
    short at most capacity / length times, so there are at most
    capacity * ln(capacity) kinds of sequences, however many documents.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    rows, first = [], 0
    while left.any():
        free, taken, gap = left.copy(), Counter(), capacity
        while (fits := np.flatnonzero(free[: gap + 1])).size:
            longest = int(fits[-1])
            n = int(min(gap // longest, free[longest]))
            taken[longest] += n
            free[longest] -= n
            gap -= n * longest
        while gap:
            shortest = min(taken)
            room = gap + shortest
            free[shortest] += 1
            # for each length, the longest other document that fits beside it
            longest_to = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            one = np.flatnonzero(free[: room + 1])
            other = longest_to[np.minimum(room - one, one - 1)]
            other = np.where((free[one] > 1) & (2 * one <= room), one, other)
            both = np.where(other > 0, one + other, 0)
            best = int(both.argmax()) if one.size else 0
            if not one.size or both[best] <= shortest:
                free[shortest] -= 1
                break
            taken -= Counter([shortest])
            taken += Counter([int(one[best]), int(other[best])])
            free[one[best]] -= 1
            free[other[best]] -= 1
            gap = room - int(both[best])
        alike = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            rows.append((length, n, alike, first, offset))
            left[length] -= n * alike
            offset += n * length
        first += alike
    return pd.DataFrame(rows, columns=["length", "copies", "sequences", "first", "offset"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset: the place of each piece in sequences of at most
    ``capacity`` tokens, gapless from 0.

    ``pieces`` needs ``length`` (1 to ``capacity``) and a unique number ``uid``,
    and is read several times, so it should be a stored table.  Which lengths
    share a sequence is decided on their counts (`fill_sequences`); then each
    piece takes the next place of its length.  Pieces of one length are
    interchangeable, and are numbered in slices, so that no task has to hold all
    of them.  No pieces give no rows.
    """
    ship_package(pieces.sparkSession)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = fill_sequences(counts, capacity).sort_values("length", kind="stable")
    size = (places["copies"] * places["sequences"]).to_numpy(dtype=np.int64)
    copies, first, offset = (places[c].to_numpy(dtype=np.int64) for c in ("copies", "first", "offset"))
    starts = size.cumsum() - size
    before = np.zeros(capacity + 1, dtype=np.int64)  # shorter pieces than this
    for length, n in counts.items():
        before[length + 1 :] += n

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = before[length] + nth.to_numpy() - 1
        row = np.searchsorted(starts, at, side="right") - 1
        at = at - starts[row]
        return pd.DataFrame({"sequence_id": first[row] + at // copies[row], "offset": offset[row] + at % copies[row] * length})

    shuffled = F.shiftrightunsigned(F.xxhash64("uid"), 1)
    numbered = running_total(
        pieces.withColumns({"_draw": shuffled, "_one": F.lit(1)}), "length", "_draw", "_one", sum(counts.values()), ties=False)
    return numbered.withColumn("_place", place("length", "running")).select(*pieces.columns, "_place.*")
