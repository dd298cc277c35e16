"""Buckets and order statistics found by counting equal those of a sorted table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.selection import add_buckets, keys_at, percentile_subqueries, percentiles, quantile_ends, tile_ends


@pytest.mark.parametrize("n", [2, 3, 7, 10, 33, 101])
def test_quantile_buckets_match_qcut(spark, n):
    got = add_buckets(spark.range(1, n + 1), {"q": [F.col("id")]}, quantile_ends(5)).orderBy("id").toPandas()
    assert list(got["q"]) == list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5]).astype(int))


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 11])
def test_tiles_match_ntile(spark, n):
    spark.range(n).createOrReplaceTempView("numbers")
    want = [r[0] for r in spark.sql("SELECT ntile(4) OVER (ORDER BY id DESC) AS t, id FROM numbers ORDER BY id").collect()]
    got = [r[0] for r in add_buckets(spark.range(n), {"t": [-F.col("id")]}, tile_ends(4)).orderBy("id").select("t").collect()]
    assert got == want


@pytest.mark.parametrize("at_once", [40, 300, 10_000])
def test_narrowing_finds_every_place_among_heavy_ties(spark, at_once):
    # made-up values: a third of the rows share one value, some have none
    rng = np.random.default_rng(3)
    values = [None if i % 50 == 0 else 5 if rng.random() < 0.34 else int(rng.integers(0, 40)) for i in range(6000)]
    rows = [(f"c{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(5)
    places = [1, 2, 1999, 2000, 3000, 5999, 6000]
    n, found = keys_at(df, {"up": [F.col("v"), F.length("id"), F.col("id")], "value": [F.col("v")]}, lambda n: places, at_once=at_once)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, len(r[0]), r[0]))
    assert n == 6000
    assert found["up"] == [(ordered[p - 1][1], len(ordered[p - 1][0]), ordered[p - 1][0]) for p in places]
    assert found["value"] == [(ordered[p - 1][1],) for p in places]


@pytest.mark.parametrize("at_once", [20, 10_000])
def test_weights_count_as_repeated_rows(spark, at_once):
    counts = spark.createDataFrame([(i, 1 + i % 7 * 100) for i in range(500)], "v int, rows int")
    repeated = np.repeat(np.arange(500), [1 + i % 7 * 100 for i in range(500)])
    places = [1, 777, len(repeated) // 2, len(repeated)]
    n, found = keys_at(counts, {"v": [F.col("v")]}, lambda n: places, F.col("rows"), at_once)
    assert n == len(repeated)
    assert found["v"] == [(int(repeated[p - 1]),) for p in places]
    assert np.allclose(percentiles(counts, F.col("v"), [0.1, 0.999], F.col("rows")), np.percentile(repeated, [10, 99.9]))


@pytest.mark.parametrize("p", [0.0, 0.5, 0.999, 1.0])
def test_percentile_subqueries_match_numpy(spark, p):
    # made-up values: one column with heavy ties, one spread over eight decades
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"q": np.where(rng.random(4000) < 0.4, 1, rng.integers(1, 90, 4000)), "v": 10 ** rng.uniform(-2, 6, 4000)})
    df = spark.createDataFrame(pdf)
    got = spark.range(1).select(*percentile_subqueries(df, {"q": F.col("q"), "v": F.col("v")}, p)).first()
    assert np.allclose(list(got), [np.percentile(pdf["q"], 100 * p), np.percentile(pdf["v"], 100 * p)], rtol=1e-12)
    none = percentile_subqueries(df.where("q < 0"), {"q": F.col("q")}, p)
    assert spark.range(1).select(*none).first()[0] is None
