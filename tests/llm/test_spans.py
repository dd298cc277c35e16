"""Positions and replacement of matches against Python's own engine, on made-up texts."""

import random
import re
import time

from pyspark.sql import functions as F

from ledgerlens.llm.spans import match_spans, replace_spans


def test_spans_and_surroundings(spark):
    rng = random.Random(2)
    texts = ["", "none", "7", "a77", "77b"] + ["".join(rng.choice(["12", "é", "🙂 ", "x", "3"]) for _ in range(n)) for n in (20, 700, 2_000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, *texts])], "id int, text string")
    df = df.withColumn("spans", match_spans(F.col("text"), "[0-9]+", 5))
    for row in df.withColumn("out", replace_spans(F.col("text"), F.col("spans"), "<n>")).collect():
        text = row.text or ""
        assert [tuple(s) for s in row.spans] == [
            (m.start(), m.end(), m[0], text[max(m.start() - 5, 0):m.start()], text[m.end():m.end() + 1]) for m in re.finditer("[0-9]+", text)]
        assert row.out == (None if row.text is None else re.sub("[0-9]+", "<n>", text))


def test_time_grows_with_the_matches(spark):
    def seconds(n):
        df = spark.createDataFrame([("a1@b.org " * n,)], "text string").select(match_spans(F.col("text"), r"\w+@[\w.]+", 24).alias("s"))
        start = time.monotonic()
        assert df.select(F.size("s"), F.element_at("s", -1)["end"]).first() == (n, 9 * n - 1)
        return time.monotonic() - start

    seconds(1_000)
    # A list copied for every match would take hundreds of times as long.
    assert seconds(100_000) < 10 * seconds(20_000) + 5
