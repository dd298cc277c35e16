"""Exact order statistics and equal-count buckets without sorting the table.

Cutting customers into tiles needs the few keys at which one tile ends, not
the place of every customer.  Those keys are found by counting: a bounded
sample proposes two keys around each wanted place, one pass counts the rows on
either side of them, and the search goes on where the place lies.  A billion
rows need about four such passes; the sample affects only their number, never
the result.  Once few enough keys are left they are read in order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# Most keys of one range that are read at once, and the expected size of a sample.
READ_AT_ONCE = 10_000


@dataclass(frozen=True)
class _Range:
    """The keys of one order strictly between `low` and `high` (None: open), with their rows and total weight."""

    order: str
    rows: int
    weight: int
    low: tuple | None = None
    high: tuple | None = None


def _literal(keyed: DataFrame, order: str, key: tuple) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, keyed.schema[order].dataType)])


def _inside(keyed: DataFrame, r: _Range) -> Column:
    inside = F.lit(True)
    if r.low is not None:
        inside = inside & (F.col(r.order) > _literal(keyed, r.order, r.low))
    if r.high is not None:
        inside = inside & (F.col(r.order) < _literal(keyed, r.order, r.high))
    return inside


def _read_keys(keyed: DataFrame, ranges: Sequence[_Range], seed: int, at_once: int) -> list[list[tuple[tuple, int]]]:
    """Per range its keys with their weights, in order: all of them, or a sample where there are too many."""
    lists = []
    for i, r in enumerate(ranges):
        wanted = _inside(keyed, r)
        if r.rows > at_once:
            wanted = wanted & (F.col("_draw") < at_once / r.rows)
        lists.append(F.sort_array(F.collect_list(F.when(wanted, F.struct(r.order, "_weight")))).alias(f"keys_{i}"))
    found = keyed.withColumn("_draw", F.rand(seed)).agg(*lists).first()
    return [[(tuple(key), weight) for key, weight in keys] for keys in found]


def _at(keys: Sequence[tuple[tuple, int]], rank: float) -> int:
    """Index of the key that covers place `rank`, counting every key as often as its weight."""
    seen = 0
    for i, (_, weight) in enumerate(keys):
        seen += weight
        if seen >= rank:
            return i
    return len(keys) - 1


def _parts(keyed: DataFrame, splits: Sequence[tuple[_Range, tuple | None, tuple | None]]) -> list[list[tuple[int, int]]]:
    """Per range and two keys in it: rows and weight below, at, between, at and above these keys."""
    sums = []
    for i, (r, low, high) in enumerate(splits):
        key, part = F.col(r.order), F.when(~_inside(keyed, r), -1)
        for first, bound in ((0, low), (2, high)):
            if bound is not None:
                part = part.when(key < _literal(keyed, r.order, bound), first).when(key == _literal(keyed, r.order, bound), first + 1)
        part = part.otherwise(4)
        sums += [F.struct(F.count_if(part == p), F.coalesce(F.sum(F.when(part == p, F.col("_weight"))), F.lit(0))).alias(f"part_{i}_{p}")
                 for p in range(5)]
    counted = [tuple(c) for c in keyed.agg(*sums).first()]
    return [counted[i:i + 5] for i in range(0, len(counted), 5)]


def keys_at(df: DataFrame, orders: Mapping[str, Sequence[Column]], places: Callable[[int], Sequence[int]],
            weight: Column | None = None, at_once: int = READ_AT_ONCE) -> tuple[int, dict[str, list[tuple]]]:
    """The number of rows n and, per named ascending order, the keys at the places (from 1) that `places(n)` lists.

    With `weight`, every row counts as that many equal rows.  `df` is read a
    few times, so it should be a written or checkpointed table.  Rows with equal keys
    are fine; nulls come first.  An empty table gives no keys.
    """
    keyed = df.select(*[F.struct(*[c.alias(f"k{i}") for i, c in enumerate(keys)]).alias(name) for name, keys in orders.items()],
                      (F.lit(1) if weight is None else weight).cast("long").alias("_weight"))
    rows, n = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum("_weight"), F.lit(0))).first()
    if not n:
        return 0, {name: [] for name in orders}
    wanted = list(places(n))
    found: dict[tuple[str, int], tuple] = {}
    # (order, place in the whole table) -> range that holds it and its place in that range
    open_ = {(name, place): (_Range(name, rows, n), place) for name in orders for place in wanted}
    seed = 0
    while open_:
        ranges = list(dict.fromkeys(r for r, _ in open_.values()))
        keys = dict(zip(ranges, _read_keys(keyed, ranges, seed, at_once)))
        seed += 1
        splits = {}
        for target, (r, rank) in list(open_.items()):
            if r.rows <= at_once:
                found[target] = keys[r][_at(keys[r], rank)][0]
                del open_[target]
                continue
            sample = keys[r]
            near, margin = _at(sample, rank / r.weight * sum(w for _, w in sample)), 2 * int(len(sample) ** 0.5) + 1
            splits[target] = (r, sample[near - margin][0] if near >= margin else None,
                              sample[near + margin][0] if near + margin < len(sample) else None)
        if not splits:
            continue
        for (target, (r, low, high)), parts in zip(splits.items(), _parts(keyed, list(splits.values()))):
            rank = open_.pop(target)[1]
            bounds = [(r.low, low), low, (low or r.low, high), high, (high or low or r.low, r.high)]
            for (size, total), bound, exact in zip(parts, bounds, (False, True, False, True, False)):
                if rank > total:
                    rank -= total
                elif exact:
                    found[target] = bound
                    break
                else:
                    open_[target] = (_Range(r.order, size, total, *bound), rank)
                    break
    return n, {name: [found[name, place] for place in wanted] for name in orders}


def add_buckets(df: DataFrame, orders: Mapping[str, Sequence[Column]], ends: Callable[[int], Sequence[int]],
                at_once: int = READ_AT_ONCE) -> DataFrame:
    """Add, per named order, the bucket (from 1) of each row, where bucket i ends at place `ends(n)[i - 1]`.

    Each order must be total, so that exactly the wanted number of rows falls
    in each bucket.  The rows are checkpointed once; nothing is sorted.
    """
    checkpoint_root(df.sparkSession)
    held = df.checkpoint(eager=True)
    _, cuts = keys_at(held, orders, ends, at_once=at_once)
    keys = {name: F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]) for name, order in orders.items()}
    typed = held.select(*[key.alias(name) for name, key in keys.items()])
    return held.withColumns({name: sum([(key > _literal(typed, name, cut)).cast("int") for cut in cuts[name]], F.lit(1))
                             for name, key in keys.items()})


def tile_ends(k: int) -> Callable[[int], list[int]]:
    """Last places of the first k - 1 of k tiles as SQL's NTILE cuts them: the first n mod k hold one row more."""
    return lambda n: [i * (n // k) + min(i, n % k) for i in range(1, k)]


def quantile_ends(k: int) -> Callable[[int], list[int]]:
    """Last places of the first k - 1 buckets when places 1..n are cut at their j/k quantiles, bins closed on the right."""
    return lambda n: [(n - 1) * j // k + 1 for j in range(1, k)]


def percentiles(df: DataFrame, value: Column, ps: Sequence[float], weight: Column | None = None) -> list[float | None]:
    """Exact percentiles, linearly interpolated, of a column without nulls; None for an empty table.

    `df` is read a few times, as in `keys_at`.
    """
    def around(n: int) -> list[int]:
        return [place for p in ps for place in (int((n - 1) * p) + 1, min(int((n - 1) * p) + 2, n))]

    n, keys = keys_at(df, {"value": [value.cast("double")]}, around, weight)
    if not n:
        return [None] * len(ps)
    ends = [key[0] for key in keys["value"]]
    return [low + (high - low) * ((n - 1) * p - int((n - 1) * p)) for p, low, high in zip(ps, ends[::2], ends[1::2])]


def percentile_subqueries(df: DataFrame, values: Mapping[str, Column], p: float) -> list[Column]:
    """The p-th percentile of each named column of numbers, as scalar subqueries; null for an empty table.

    For plans that use a percentile of the rows they filter: nothing runs
    before the plan does, and Spark shares the shuffle behind `df` between both.
    Equal values are counted on all tasks first.  Only the distinct values are
    then put in order, one column per task, on disk where memory is short.
    """
    named = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("double").alias("value")) for name, value in values.items()])
    column = Window.partitionBy("name")
    counts = (df.select(F.inline(named)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("up_to", F.sum("n").over(column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("place", (F.sum("n").over(column) - 1) * F.lit(p) + 1))

    def percentile(name: str) -> Column:
        def value_at(at: Column) -> Column:
            return F.max(F.when((F.col("name") == name) & (F.col("up_to") - F.col("n") < at) & (at <= F.col("up_to")), F.col("value")))

        low, high = value_at(F.floor("place")), value_at(F.ceil("place"))
        share = F.max(F.when(F.col("name") == name, F.col("place") - F.floor("place")))
        return counts.agg((low + (high - low) * share).alias("percentile")).scalar()

    return [percentile(name) for name in values]
