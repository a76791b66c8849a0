"""Format conversations as training windows with a loss mask."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.session import ship_package

#: A turn is OPEN role newline text CLOSE.  Escaping leaves no "<" in roles and texts.
OPEN, CLOSE = "<s>", "</s>"
TURN = re.compile(f"{OPEN}([^\n]*)\n([^<]*){CLOSE}")
TOKEN = re.compile(r"\w+|[^\w\s]")
WINDOWS = "conv_id long, window int, text string, n_repeated int, loss array<struct<start:int,end:int>>"
WINDOWS_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
                           ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&#10;", "\n").replace("&lt;", "<").replace("&amp;", "&")


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class _Windows:
    """The windows of one conversation, made as its turns come in.

    ``ends`` has the prefix sums of the tokens of the turns at hand.  Of these,
    the first ``repeated`` stood in the window before.
    """

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system, self.turns, self.ends, self.repeated, self.made = [], [], [0], 0, 0

    def add(self, role: str, text: str) -> Iterator[tuple]:
        turn = (role, text, len(TOKEN.findall(text)) + 4)
        if role == "system" and not self.system and not self.turns:
            self.system = [turn]
            return
        head = sum(t[2] for t in self.system)
        if len(self.turns) > self.repeated and head + self.ends[-1] + turn[2] > self.budget:
            yield self.window()
            # the latest turns that fit the history, and leave room for the new one
            room = min(self.history, self.budget - head - turn[2])
            kept = max(0, len(self.turns) - bisect_left(self.ends, self.ends[-1] - room))
            self.turns = self.turns[len(self.turns) - kept :]
            self.repeated, self.ends = kept, [0]
            for t in self.turns:
                self.ends.append(self.ends[-1] + t[2])
        self.turns.append(turn)
        self.ends.append(self.ends[-1] + turn[2])

    def window(self) -> tuple:
        again = len(self.system) * bool(self.made) + self.repeated
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(self.system + self.turns):
            head, body = f"{OPEN}{escape(role).replace(chr(10), '&#10;')}\n", escape(text)
            if role == "assistant" and i >= again:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, CLOSE]
            at += len(head) + len(body) + len(CLOSE)
        self.made += 1
        return self.conv_id, self.made - 1, "".join(parts), again, loss

    def rest(self) -> Iterator[tuple]:
        if len(self.turns) > self.repeated or (self.system and not self.made):
            yield self.window()


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Cut conversations into windows of at most ``budget`` tokens, at turns.

    Prefix sums of the turns' tokens (words and signs, and 4 for the marks)
    choose each span.  Every window begins with the conversation's opening
    system turn, then repeats the latest turns of up to ``history`` tokens, and
    goes on with new ones.  ``loss`` has the places of the new assistant texts,
    in code points, so each is learned once.  A turn longer than a window gets
    one of its own.

    ``conversations`` has conv_id, turn, role and text.  Null roles and texts
    are empty; null ids form one conversation; equal turn numbers are ordered
    by role and text, and repeated rows are turns of their own.  Turns stream
    through a task, which holds one window at a time however long a
    conversation is.
    """
    ship_package(conversations.sparkSession)

    def windows(batches):
        now, out = None, []
        for conv_id, role, text in _rows(batches):
            if now is None or now.conv_id != conv_id:
                out += now.rest() if now else ()
                now = _Windows(conv_id, budget, history)
            out += now.add(role or "", text or "")
            if len(out) >= 256:
                yield _batch(out)
                out = []
        out += now.rest() if now else ()
        yield _batch(out)

    rows = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(windows, WINDOWS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(WINDOWS_ARROW.names, r)) for r in rows], schema=WINDOWS_ARROW)


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say: number and SHA-256 of its
    turns (role, newline, text, newline), length and SHA-256 of all text under
    the loss mask, and the length of the windows."""
    ship_package(windows.sparkSession)
    names = [c.split()[0] for c in DIGESTS.split(", ")]

    def digests(batches):
        now, done = None, []

        def end():
            if now:
                done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        for conv_id, text, repeated, loss in _rows(batches):
            if now is None or now[0] != conv_id:
                end()
                now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, body in TURN.findall(text)[repeated:]:
                now[1] += 1
                now[2].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
            for span in loss:
                learned = unescape(text[span["start"] : span["end"]])
                now[3] += len(learned)
                now[4].update(learned.encode())
            now[5] += len(text)
        end()
        columns = list(zip(*done)) or [()] * len(names)
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    rows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return rows.select("conv_id", "text", "n_repeated", "loss").mapInArrow(digests, DIGESTS)
