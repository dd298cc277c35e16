"""Mix sources to target weights by hierarchical token budgets.

Sources form a tree, for instance domain - language - source.  A node's budget is
shared among its children by weight.  A child cannot use more than its tokens
times the allowed epochs; what it leaves over goes to its siblings, by weight,
and only when all of them are full does the parent pass tokens back up.

A leaf with a budget of e whole epochs and a rest takes every document e times
and then a prefix of one more epoch.  Each epoch has its own seeded order.
Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

_SLICE_BITS = 12  # the seeded order of an epoch is cut into 2^12 slices


def budgets(leaves: DataFrame, levels: list[str], total: float, epochs: float,
            weights: list[dict[str, float]] | None = None) -> DataFrame:
    """Add `budget` to a table of leaves (levels and tokens; one row per leaf).

    `weights` gives, per level, the weight of names; names not listed weigh 1.
    """
    weights = weights or [{} for _ in levels]
    tree = leaves.withColumn("budget", F.lit(float(total)))
    for depth, (level, named) in enumerate(zip(levels, weights)):
        own, parent = levels[:depth + 1], levels[:depth]
        nodes = tree.groupBy(*own).agg((F.sum("tokens") * F.lit(float(epochs))).alias("most"), F.first("budget").alias("given"))
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        # Children that fill up first come first; each later one sees what is left
        # over.  The largest rate met is the one the unfilled children share.
        by_rate = Window.partitionBy(*parent or [F.lit(0)]).orderBy(F.try_divide("most", "weight").asc_nulls_last(), *own)
        before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
        after = by_rate.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        nodes = (nodes.withColumn("rate", F.try_divide(left, F.sum("weight").over(after)))
                 .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent or [F.lit(0)])))
                 .select(*own, F.least("most", F.greatest(F.coalesce(F.col("rate") * F.col("weight"), F.lit(0.0)), F.lit(0.0)))
                         .alias("budget")))
        tree = tree.drop("budget").join(nodes, own)
    return tree


def mix_sources(df: DataFrame, levels: list[str], tokens: Column | DataFrame, id_col: str = "doc_id", share: float = 1.0, epochs: float = 4.0,
                weights: list[dict[str, float]] | None = None, seed: int = 17) -> DataFrame:
    """Add `copies`, how often each row is used in the mixture (0: not at all).

    `tokens` gives a row's size (null or negative: 0), either as a column or as a
    table of the levels, the id and `tokens`.  `share` is the mixture's size as a
    share of all tokens.  Null level values form a group of their own.  Rows
    with equal ids stand or fall together.  A prefix never exceeds its budget,
    so a leaf may miss it by less than one document per epoch.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    named = {n: F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for n, c in zip(names, levels)}
    rows = df.withColumns(named)
    sized, size = (tokens.withColumns(named), F.col("tokens")) if isinstance(tokens, DataFrame) else (rows, tokens)
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    small = written(sized.select(*names, F.col(id_col).alias("_id"), size.alias("tokens")), "mixture-sizes")
    leaves = small.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    plan = (budgets(leaves, names, total, epochs, weights)
            .withColumn("epoch", F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)))
            .withColumn("rest", F.floor(F.greatest(F.col("budget") - F.col("epoch") * F.col("tokens"), F.lit(0.0)) + 1e-6))
            .select(*names, "epoch", "rest"))
    plan = written(plan, "mixture-plan")

    def place(key: Column) -> Column:
        """A row's place (0 to 2^63) in the seeded order of the leaf's last epoch."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epoch"), key), 1)

    # Sums per slice show in which slice the prefix ends; only its rows are added up one by one.
    width = 63 - _SLICE_BITS
    placed = (small.join(plan.where("rest > 0"), names).withColumn("place", place(F.col("_id")))
              .withColumn("slice", F.shiftright("place", width)))
    earlier = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("held"))
            .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .where("before <= rest and before + held > rest").select(*names, "slice", "before"))
    so_far = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (placed.join(ends, [*names, "slice"])
            .withColumn("used", F.col("before") + F.sum("tokens").over(so_far))
            .groupBy(*names).agg(F.coalesce(F.max(F.when(F.col("used") <= F.col("rest"), F.col("place"))),
                                            F.shiftleft(F.min("slice"), width) - 1).alias("cut")))
    # One row per leaf.
    marked = written(plan.join(cuts, names, "left"), "mixture-cuts")
    in_prefix = F.coalesce((F.col("rest") > 0) & (place(F.col(id_col)) <= F.col("cut")), F.lit(False))
    return (rows.drop("copies", "epoch", "rest", "cut").join(marked, names)
            .withColumn("copies", (F.col("epoch") + in_prefix.cast("int")).cast("int"))
            .select(*[F.col(c) for c in df.columns if c != "copies"], "copies"))
