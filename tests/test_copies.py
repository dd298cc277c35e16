from pyspark.sql import functions as F

from ledgerlens.functions.copies import drop_known, split_copies


def test_only_rows_with_copies_are_set_aside(spark):
    rows = [(i, f"text {i}") for i in range(2_000)] + [(7, "text 7")] * 3 + [(None, None)] * 2
    df = spark.createDataFrame(rows, "a int, b string")
    single, repeated = split_copies(df, ["a", "b"])
    assert single.count() + repeated.count() == len(rows)
    assert single.groupBy("a", "b").count().where("count > 1").isEmpty()
    found = {(r.a, r.b): r["count"] for r in repeated.groupBy("a", "b").count().collect()}
    assert found[7, "text 7"] == 4 and found[None, None] == 2
    # Rows without a copy stay in place; hardly any of them shares a bit with a copy.
    assert len(found) < 10


def test_other_columns_do_not_tell_copies_apart(spark):
    df = spark.range(10).select((F.col("id") % 9).alias("key"), "id")
    _, repeated = split_copies(df, ["key"])
    assert {r.id for r in repeated.collect()} >= {0, 9}


def test_known_rows_are_dropped(spark):
    df = spark.createDataFrame([(i, f"text {i}", 5) for i in range(1_000)] + [(3, "text 3", 1), (None, "x", 5)], "a int, b string, at int")
    known = spark.createDataFrame([(3, "text 3", 2), (4, "text 4", 9), (5, "other", 1), (None, "x", 1)], "a int, b string, seen int")
    left = drop_known(df, known, ["a", "b"])
    assert left.columns == df.columns and left.count() == 1_000 + 2 - 3
    assert left.where("a in (3, 4)").isEmpty() and left.where("a = 5 or a is null").count() == 2
    # Known only from a later time on: these rows stay.
    kept = drop_known(df, known, ["a", "b"], F.col("seen") <= F.col("at"))
    assert {(r.a, r["at"]) for r in kept.where("a in (3, 4)").collect()} == {(3, 1), (4, 5)}
