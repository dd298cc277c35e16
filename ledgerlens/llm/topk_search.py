"""Exact top-k search by aggregating sorted lists without random access.

The score of a vector is an inner product.  Its dimensions are dealt into a few
parts, and each part gives a list of partial scores in descending order.  The
lists are read from the top.  What has been read bounds every vector's score:
an unread partial score lies between the list's least value and the last value
read.  Once the k-th best lower bound reaches the upper bound of all but a few
vectors, the others cannot qualify any more; the final scores of those few are
resolved and the best k kept.

Queries and candidates are dealt into blocks of bounded size; every pair of
blocks is one task's group, and a query's blockwise winners are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def whole_numbers(df: DataFrame, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """vec_id and v (array<long>): floor(scale * x) of every component.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (df.where(F.col("vec_id").isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .select("vec_id", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def best_by_lists(parts: np.ndarray, k: int, few: int = 64) -> np.ndarray:
    """Positions that may be among the k best sums over axis 0 of `parts` (lists x vectors).

    Each round reads the lists four times as deep.  Ties with the k-th best stay.
    """
    lists, n = parts.shape
    depth = max(4 * k, n // 32, 1)
    least = parts.min(axis=1, keepdims=True)
    while depth < n:
        last = -np.partition(-parts, depth - 1, axis=1)[:, depth - 1:depth]
        lower = np.where(parts >= last, parts, least).sum(axis=0)
        upper = np.maximum(parts, last).sum(axis=0)
        bar = np.partition(lower, n - k)[n - k]
        left = np.flatnonzero(upper >= bar)
        if len(left) <= max(few, 2 * k):
            return left
        depth *= 4
    return np.arange(n)


def search_block(query_ids, queries, ids, vectors, k: int, lists: int) -> list[tuple[int, int, int]]:
    """The k best candidates of one block for every query; equal scores go to the smaller vec_id."""
    dims = np.array_split(np.arange(vectors.shape[1]), min(lists, vectors.shape[1]))
    out = []
    for at in range(0, len(queries), 64):
        some = queries[at:at + 64]
        # Whole numbers below 2^53, so the products are exact.
        parts = np.stack([some[:, d] @ vectors[:, d].T for d in dims], axis=1)
        for own, scores in zip(query_ids[at:at + 64], parts):
            left = best_by_lists(scores, min(k + 1, len(ids))) if len(ids) else np.arange(0)
            final = scores[:, left].sum(axis=0)
            order = [i for i in np.lexsort((ids[left], -final)) if ids[left[i]] != own][:k]
            out += [(int(own), int(ids[left[i]]), int(final[i])) for i in order]
    return out


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8_192, lists: int = 4) -> DataFrame:
    """query_id, rank, vec_id, score: the k candidates with the highest inner product for each query.

    Both inputs have vec_id and v (see `whole_numbers`).  A candidate with the
    query's own vec_id takes no part; only vectors of equal length are compared.
    A query without candidates has no rows.
    """
    sizes = [max(1, -(-df.count() // block_rows)) for df in (queries, candidates)]

    def dealt(df: DataFrame, own: int, name: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(sizes[own])).cast("int")
        return (df.select("vec_id", "v", block.alias(name), F.size("v").alias("n"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - own] - 1)))))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        def arrays(table):
            v = table["v"].combine_chunks()
            return table["vec_id"].to_numpy(), v.flatten().to_numpy().reshape(len(v), -1).astype(np.float64)

        found = search_block(*arrays(left), *arrays(right), k, lists) if len(left) and len(right) else []
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["query_block", "block", "n"]
    found = (dealt(queries, 0, "query_block", "block").groupBy(*keys)
             .cogroup(dealt(candidates, 1, "block", "query_block").groupBy(*keys)).applyInArrow(search, RESULT))
    # At most k rows per query and candidate block.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
