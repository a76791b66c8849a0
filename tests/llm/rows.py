"""Made-up documents for the tests of the text operators."""

import random

#: Columns of documents, and extra ones named like columns that operators make.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, key string, uid string, size string, "
          "row string, fp string, words string, component string, tokens string, copies string")


def documents(spark, texts, sources=None, ids=None):
    rows = []
    for i, text in enumerate(texts):
        source = sources[i] if sources else f"s{i % 3}"
        rows.append((ids[i] if ids else i, text, None, source, None, *["x"] * 9))
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


#: Null, empty, blank, repeated and long texts.
ODD = [None, "", " ", "\t\n \x0b\f\r", "a", "a", "A b", "a  b", "a\tb", "x " * 40_000, "▁ ▁x", " ", "🙂\n🙂", "\x00"]
