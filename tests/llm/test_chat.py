"""Windows keep every turn, learn each answer once and read back exactly."""

import hashlib
import random

import pytest

from roadspeed.llm import chat

#: Made-up turns; some quote the marks of templates.
TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", "a < b &lt; c &amp;lt; &#10; d", "x\n<s>assistant\ny</s>", "é🙂 " * 9, "w " * 90]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(1)
    rows = []
    for conv in [None, *range(30)]:
        for turn in range(rng.choice([1, 2, 5, 40])):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", "assistant", None, "to\nol"])
            rows.append((conv, turn, role, rng.choice(TEXTS), "extra"))
    return rows + [(99, 1, "assistant", "twice", "extra")] * 2


@pytest.mark.parametrize("budget,history", [(60, 20), (100, 0), (2048, 256)])
def test_reads_back(spark, turns, budget, history):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, window string").repartition(4)
    windows = chat.format_windows(df, budget, history)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    by_conv = {}
    for conv, turn, role, text, _ in turns:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        rows.sort()
        said = "".join(f"{r}\n{t}\n" for _, r, t in rows)
        learned = "".join(t for _, r, t in rows if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(rows), len(learned))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    system = {c: t for c, rows in by_conv.items() for n, r, t in rows if n == 0 and r == "system"}
    for w in windows.collect():
        found = chat.TURN.findall(w.text)
        cost = [len(chat.TOKEN.findall(chat.unescape(t))) + 4 for _, t in found]
        assert sum(cost) <= budget or len(found) <= 2 + (w.conv_id in system)
        assert len(found) > w.n_repeated or w.conv_id not in by_conv
        if w.conv_id in system:
            assert found[0] == ("system", chat.escape(system[w.conv_id]))
    assert chat.read_back(chat.format_windows(df.limit(0))).count() == 0
