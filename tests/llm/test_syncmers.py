"""Anchors against a plain loop, the edited copies, and likeness."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm import syncmers


def made(n):
    rng = random.Random(2)
    words = ["w%d" % i for i in range(900)] + ["ü🙂", "x" * 60]
    return [(i * i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 4, 6, 200, 400])))) for i in range(n)]


def test_edits_and_likeness(spark):
    rows = made(60)
    df = spark.createDataFrame([*rows, (5000, None), (None, "lost")], "doc_id long, text string").selectExpr("*", "1 as n", "2 as of")
    found = {r.doc_id: r for r in syncmers.compare_with_edits(df).collect()}
    rows.append((5000, ""))
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(text) > 800:
            assert found[i].near_edited > 0.3 and found[i].near_next < 0.1
            assert found[i].fingerprint != found[i].edited_fingerprint


def test_anchor_positions(spark):
    text = " ".join(random.Random(1).choice("abcdefghij") * 3 for _ in range(80))
    row = spark.createDataFrame([(text,)], "t string").select(
        syncmers.anchors(F.col("t")).alias("a"),
        F.transform(F.split("t", " "), lambda w: F.xxhash64(w)).alias("w")).first()
    pairs = [r.h for r in spark.createDataFrame(list(zip(range(79), row.w, row.w[1:])), "i int, a long, b long")
             .select("i", F.xxhash64("a", "b").alias("h")).orderBy("i").collect()]
    windows = [pairs[i:i + syncmers.K - 1] for i in range(len(row.w) - syncmers.K + 1)]
    assert [a["at"] for a in row.a] == [i for i, w in enumerate(windows) if min(w) in (w[0], w[-1])]


def test_single_and_empty(spark):
    one = syncmers.compare_with_edits(spark.createDataFrame([(1, "only one text here")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert syncmers.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_changes_and_shared_passages_in_long_texts(spark):
    rng = random.Random(8)
    first, second = ([f"w{rng.randrange(50_000)}" for _ in range(6_000)] for _ in range(2))
    second[3_000:3_060] = first[1_000:1_060]
    changed = first[:2_000] + second[:50] + first[2_050:]
    rows = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "doc_id long, text string")
    assert all(0.002 < r.near_next < 0.01 for r in syncmers.compare_with_edits(rows).collect())
    marks = [syncmers.numbered(F.transform(syncmers.anchors(F.lit(" ".join(t))), lambda a: a["hash"])) for t in (first, changed, first * 2)]
    row = spark.range(1).select(*[m.alias(f"m{i}") for i, m in enumerate(marks)]).select(
        syncmers.likeness(F.col("m0"), F.col("m1")).alias("changed"), syncmers.likeness(F.col("m0"), F.col("m2")).alias("twice")).first()
    assert 0.97 < row.changed < 1 and 0.49 < row.twice < 0.51
