"""Each stage of the corpus pipeline acts on what the one before it kept."""

import random

import corpus_pipeline
import pytest
from sentencepiece import SentencePieceProcessor

from roadspeed.llm import jobs
from tests.llm.rows import ODD, words


@pytest.mark.parametrize("empty", [False, True])
def test_stages_one_after_the_other(spark, tmp_path, empty):
    rng = random.Random(8)
    clean = [words(rng, 90) for _ in range(12)]
    near = [f"{clean[0]} x", f"{clean[1]} y"]  # a word more than another document
    texts = [*clean, *clean[:4], *[t.replace(" ", "  ", 1) for t in clean[4:6]], *near, *ODD, "too short", "again and " * 60]
    rows = [] if empty else [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for name, step in corpus_pipeline.STAGES[:4]:
        docs = step(spark, docs, str(tmp_path)).persist()
        assert docs.columns == columns, name
        kept.append(sorted(r.doc_id for r in docs.collect()))
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if empty:
        assert kept == [[]] * 4 and final == []
        return
    assert set(range(20)) <= set(kept[0]) and not any(len((texts[i] or "").split()) < 50 for i in kept[0])
    assert set(kept[1]) == {i for i in kept[0] if i not in range(12, 18)}
    assert set(kept[2]) <= set(kept[1]) and set(range(2, 12)) <= set(kept[2])
    assert set(kept[3]) <= set(kept[2]) and len(set(kept[3])) > 6
    assert sorted(r.doc_id for r in final) == kept[3] and all(r.exact for r in final)
    model = SentencePieceProcessor(model_file=jobs.piece_model())
    assert all(len(r.tokens) == r.n_tokens > 0 and max(r.tokens) < model.get_piece_size() for r in final)
