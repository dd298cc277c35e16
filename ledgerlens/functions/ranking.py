"""Distributed global ordering: rank, tiles, prefix sums, exact percentiles, histograms.

A window with an ORDER BY but no PARTITION BY runs in a single task, which
does not survive a table of billions of customers.  `with_global_rank` instead
range-partitions the rows on the full sort key (so one heavily repeated value
is still split across tasks, because the identifier is part of the key),
sorts inside each partition and cuts lineage with a reliable checkpoint in the
shared checkpoint folder.  The checkpoint fixes the sampled range boundaries,
so every later read sees the same partitions.  A row's rank is its position
inside its partition plus the number of rows in all earlier partitions; those
per-partition counts form a table with one row per partition, so broadcasting
it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.selection import percentiles
from ledgerlens.session import checkpoint_root

_PART = "_gr_part"
_POS = "_gr_pos"
# monotonically_increasing_id() holds the partition index in its upper 31
# bits and the row number inside the partition in its lower 33 bits.
_ROW_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on `order`, checkpointed, with their place in that order.

    Adds `_gr_part` (the range partition, in global order) and `_gr_pos` (the
    1-based position inside the partition).  `order` should be a total order.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    # The id is taken right after the in-partition sort, in the same stage, so
    # it encodes (range partition, position); the checkpoint then stores it as
    # plain data, which keeps everything computed from it deterministic.
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn(_POS, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    return (ordered
            .withColumn(_PART, F.shiftright(F.col(_POS), _ROW_BITS))
            .withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART), _ROW_BITS) + 1))


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                     running_sums: dict[str, str] | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over `order` (which must be a total order) without a single-task window.

    `running_sums` maps an output column to a numeric input column; each output
    is the sum of the input over ranks 1..rank (a prefix sum in rank order).
    """
    positioned = range_sorted(df, order, partitions)
    running_sums = running_sums or {}

    stats_aggs = [F.count(F.lit(1)).alias("_gr_n")]
    stats_aggs += [F.sum(src).alias(f"_gr_sum_{out}") for out, src in running_sums.items()]
    stats = positioned.groupBy(_PART).agg(*stats_aggs)
    # One row per range partition: the window and the broadcast are bounded by
    # the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART,
        F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_off"),
        *[F.sum(f"_gr_sum_{out}").over(before).alias(f"_gr_off_{out}") for out in running_sums],
    )
    ranked = positioned.join(F.broadcast(offsets), _PART)
    if running_sums:
        local = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        for out, src in running_sums.items():
            ranked = ranked.withColumn(
                out, F.sum(src).over(local) + F.coalesce(F.col(f"_gr_off_{out}"), F.lit(0)))
    ranked = ranked.withColumn(rank_col, (F.col(_POS) + F.col("_gr_off")).cast("long"))
    drop = [_PART, _POS, "_gr_off"] + [f"_gr_off_{out}" for out in running_sums]
    return ranked.drop(*drop)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """For each row, the `carry` columns of the previous row with the same `keys` (ordered by `order`).

    Adds `prev_<c>` for each carried column, null on a key's first row.  This
    is LAG over PARTITION BY keys, but a key holding a large share of all rows
    is split over several range partitions instead of being sorted in one
    task: rows are globally sorted on keys + order, the lag is taken inside
    each range partition, and the first row of a partition reads the last row
    of the partition before it from a table with one row per partition.
    """
    full_order = [F.col(c).asc() for c in list(keys) + list(order)]
    positioned = range_sorted(df, full_order, partitions)
    local = Window.partitionBy(_PART).orderBy(_POS)
    key_struct = F.struct(*[F.col(k) for k in keys])
    out = positioned.withColumn("_gr_key", key_struct)
    for c in ["_gr_key", *carry]:
        out = out.withColumn(f"_gr_prev_{c}", F.lag(c).over(local))
    # Last row of every non-empty partition, then (over this table of one row
    # per partition) the last row of the nearest earlier non-empty partition.
    last = (positioned.groupBy(_PART)
            .agg(F.max_by(F.struct(key_struct.alias("_gr_key"), *[F.col(c) for c in carry]),
                          F.col(_POS)).alias("_gr_tail"))
            .select(_PART, F.lag("_gr_tail").over(Window.orderBy(_PART)).alias("_gr_last")))
    out = out.join(F.broadcast(last), _PART, "left")
    first_in_part = F.col(_POS) == 1
    prev_key = F.when(first_in_part, F.col("_gr_last._gr_key")).otherwise(F.col("_gr_prev__gr_key"))
    same = prev_key == F.col("_gr_key")
    for c in carry:
        prev = F.when(first_in_part, F.col(f"_gr_last.{c}")).otherwise(F.col(f"_gr_prev_{c}"))
        out = out.withColumn(f"prev_{c}", F.when(same, prev))
    drop = [_PART, _POS, "_gr_key", "_gr_last", "_gr_prev__gr_key"] + [f"_gr_prev_{c}" for c in carry]
    return out.drop(*drop)


def ntile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """Tile (1..k) of a 1-based rank among n rows, SQL NTILE semantics.

    The first n mod k tiles hold one row more than n div k.
    """
    q = F.floor(n / k)
    e = n - q * k
    big = e * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = e + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def value_bucket(value: Column, edges: Sequence[Column]) -> Column:
    """1 + number of edges strictly below value (right-closed bins; ties stay together)."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(value.cast("double") > e, 1).otherwise(0)
    return total.cast("int")


def exact_percentiles(df: DataFrame, value_col: str, ps: Sequence[float],
                      names: Sequence[str] | None = None) -> DataFrame:
    """One row of exact, linearly interpolated percentiles of a column (nulls ignored).

    Spark's `percentile` aggregate holds every distinct value of a group in
    one task's memory.  Here repeated values are first counted (a partially
    aggregated groupBy), and the wanted values are found among them by
    `selection.percentiles`.  Suitable for columns with as many distinct
    values as rows, such as customer revenue.  Nulls on empty input.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in ps])
    checkpoint_root(df.sparkSession)
    counts = (df.select(F.col(value_col).cast("double").alias("value"))
              .where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
              .checkpoint(eager=True))
    found = percentiles(counts, F.col("value"), ps, F.col("rows"))
    return df.sparkSession.range(1).select(*[F.lit(v).cast("double").alias(name) for v, name in zip(found, names)])


def histogram(df: DataFrame, value_col: str, bins: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram from min to max of a column, per group.

    Bin i (1..bins) covers [lower, upper); the last bin also holds the
    maximum.  If min = max the range is widened by 0.5 on each side.  Every
    bin of every group with values appears, empty ones with count 0.  Output:
    *group_cols, bin, lower, upper, count.
    """
    groups = list(group_cols) or ["_hg"]
    v = F.col(value_col).cast("double")
    data = df.select(*(group_cols or [F.lit(0).alias("_hg")]), v.alias("_hv")).where(F.col("_hv").isNotNull())
    ranges = (data.groupBy(*groups)
              .agg(F.min("_hv").alias("_lo"), F.max("_hv").alias("_hi"))
              .withColumn("_same", F.col("_lo") == F.col("_hi"))
              .withColumn("_lo", F.when(F.col("_same"), F.col("_lo") - 0.5).otherwise(F.col("_lo")))
              .withColumn("_hi", F.when(F.col("_same"), F.col("_hi") + 0.5).otherwise(F.col("_hi")))
              .drop("_same"))
    width = (F.col("_hi") - F.col("_lo")) / bins

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / bins

    # The range table has one row per group and the caller fixes the groups
    # (a measure name, or a single constant group), so it is safe to broadcast.
    # The division may land one bin off near an edge, so the edges as published decide.
    near, v = F.col("_near"), F.col("_hv")
    binned = (data.join(F.broadcast(ranges), groups)
              .withColumn("_near", F.least(F.greatest(F.floor((v - F.col("_lo")) / width).cast("int") + 1, F.lit(1)), F.lit(bins)))
              .withColumn("bin", F.when((near > 1) & (v < edge(near - 1)), near - 1)
                          .when((near < bins) & (v >= edge(near)), near + 1).otherwise(near)))
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = (ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
             .withColumn("lower", edge(F.col("bin") - 1))
             .withColumn("upper", F.when(F.col("bin") == bins, F.col("_hi")).otherwise(edge(F.col("bin")))))
    out = (edges.join(counts, groups + ["bin"], "left")
           .select(*group_cols, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                   F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return out
