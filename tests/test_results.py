"""Stored speeds, quarantined lines and the text form of speeds."""

import gzip
import re
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from roadspeed.operators.speeds import parse_speed_text, speeds_to_text

DAY2, DAY3 = date(2019, 4, 2), date(2019, 4, 3)


def test_text_form_has_plain_decimals_and_reads_back(spark):
    means = [0.0005, 1.2345678901234567e-10, 0.0, 12.5, 3.0, 1e7, 12345678.25, 1.5e20, -2.5e-5]
    speeds = spark.createDataFrame([(i, 7, m, 2) for i, m in enumerate(means)], "edge_id long, slot long, avg_speed double, n_points long")
    lines = speeds_to_text(speeds)
    texts = [r.line for r in lines.collect()]
    assert texts[0] == "((0, 7), (0.00050, 2))" and texts[5] == "((5, 7), (10000000.0, 2))"
    assert not any("E" in t for t in texts)
    assert sorted(parse_speed_text(lines).collect()) == sorted(speeds.collect())
