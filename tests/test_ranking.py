"""Distributed ranking helpers against brute-force pandas and numpy versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import (exact_percentiles, histogram, ntile_of_rank,
                                          with_global_rank, with_previous)


def brute_ntile(n, k):
    q, e = divmod(n, k)
    tiles = []
    for t in range(1, k + 1):
        tiles += [t] * (q + (1 if t <= e else 0))
    return tiles


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 11, 26, 100])
def test_ntile_formula(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "r")
    got = [r[0] for r in df.select(ntile_of_rank(F.col("r"), F.lit(n), 5)).orderBy(F.col("r")).collect()]
    assert got == brute_ntile(n, 5)


def test_global_rank_and_prefix_sum_with_heavy_ties(spark):
    # made-up values: one value repeated by a third of the rows, as a hot key would be
    rng = np.random.default_rng(7)
    vals = np.where(rng.random(3000) < 0.34, 5, rng.integers(0, 50, 3000))
    pdf = pd.DataFrame({"id": [f"c{i}" for i in range(3000)], "v": vals})
    df = spark.createDataFrame(pdf)
    ranked = with_global_rank(df, [F.col("v").desc(), F.length("id"), F.col("id")], "rank",
                              running_sums={"cum": "v"}, partitions=7).toPandas()
    pdf["len"] = pdf["id"].str.len()
    want = pdf.sort_values(["v", "len", "id"], ascending=[False, True, True]).reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    want["cum"] = want["v"].cumsum()
    got = ranked.sort_values("rank").reset_index(drop=True)
    assert list(got["id"]) == list(want["id"])
    assert list(got["rank"]) == list(want["rank"])
    assert list(got["cum"]) == list(want["cum"])


def test_previous_row_across_partitions(spark):
    # made-up orders: customer "big" holds most rows so it spans several range partitions
    rows = [("big", i, f"i{i:05d}") for i in range(0, 2000, 3)]
    rows += [(f"s{j}", j % 7, f"j{j}") for j in range(300)]
    rows += [("big", 5, "dup-a"), ("big", 5, "dup-b")]
    pdf = pd.DataFrame(rows, columns=["cust", "t", "inv"])
    df = spark.createDataFrame(pdf)
    got = with_previous(df, ["cust"], ["t", "inv"], ["t", "inv"], partitions=9).toPandas()
    pdf = pdf.sort_values(["cust", "t", "inv"]).reset_index(drop=True)
    pdf["prev_t"] = pdf.groupby("cust")["t"].shift(1)
    pdf["prev_inv"] = pdf.groupby("cust")["inv"].shift(1)
    m = got.merge(pdf, on=["cust", "t", "inv"], suffixes=("", "_want"))
    assert len(m) == len(pdf)
    assert (m["prev_t"].fillna(-1) == m["prev_t_want"].fillna(-1)).all()
    assert (m["prev_inv"].fillna("") == m["prev_inv_want"].fillna("")).all()


@pytest.mark.parametrize("values", [[1, 2, 3, 11], [5], [3.5, 3.5, 3.5, 1.0, 8.25, 100.0, 2.0]])
def test_exact_percentiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_percentiles(df, "x", [0.25, 0.5, 0.75, 0.999]).first()
    want = np.percentile(np.array(values, dtype=float), [25, 50, 75, 99.9])
    assert np.allclose(list(got), want)


def test_exact_percentiles_empty_is_null(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_percentiles(df, "x", [0.5]).first()[0] is None


@pytest.mark.parametrize("values,bins", [([1, 2, 2, 3, 10], 4), ([7, 7, 7], 3), ([0.5, 1.5, 9.0, 2.2, 3.3], 6)])
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = histogram(df, "x", bins).orderBy("bin").toPandas()
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(values, bins=bins, range=(lo, hi))
    assert list(got["count"]) == list(counts)
    assert np.allclose(got["lower"], edges[:-1]) and np.allclose(got["upper"], edges[1:])
