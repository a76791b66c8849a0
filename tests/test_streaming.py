import gzip
import os
import tempfile

from roadspeed.streaming.feed_counts import run_feed_day_counts

# Invented feed lines for the test.
LINE_OCC = "粤B00001,红的,示例公司,114.0005,22.5,2019-04-01T23:40:00.000Z,1000001,23,90,0,,,1,蓝色"
LINE_VAC = "粤B00002,红的,示例公司,114.0005,22.5,2019-04-01T23:40:00.000Z,1000002,23,90,0,,,0,蓝色"


def put(path, lines, binary=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if binary is not None:
        with open(path, "wb") as f:
            f.write(binary)
        return
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(x + "\n" for x in lines))


def counts(df):
    return sorted((r.day.isoformat(), r.n_all, r.n_occupied) for r in df.collect())


def test_files_counted_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="feedstream-")
    feed, ckpt, table = f"{root}/feed", f"{root}/ckpt", f"{root}/table"
    put(f"{feed}/2019-04/2019-04-01.gz/part-00000.gz", [LINE_OCC, LINE_VAC, "", "noComma", LINE_OCC + "\r"])
    put(f"{feed}/2019-04/2019-04-01.gz/hh000", [], binary=b"\x00\x01junk")  # made-up stray file
    first = counts(run_feed_day_counts(spark, feed, ckpt, table))
    assert first == [("2019-04-01", 5, 2)]
    put(f"{feed}/2019-04/2019-04-02.gz/part-00001.gz", [LINE_VAC, LINE_OCC])
    second = counts(run_feed_day_counts(spark, feed, ckpt, table))
    assert second == [("2019-04-01", 5, 2), ("2019-04-02", 2, 1)]
    assert counts(run_feed_day_counts(spark, feed, ckpt, table)) == second
