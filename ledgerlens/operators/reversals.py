"""Sales net of the units that were cancelled later.

A cancellation takes its units from the latest earlier sales of the same
customer, product and price that have units left.  Sales and cancellations of
such a triple are therefore a stack: a sale puts units on top, a cancellation
takes some off, and what it finds missing is ignored.  Whether a sale's units
are still there at the end depends only on how low the stack falls afterwards,
so running sums and minima give the answer without replaying the moves.

A large account may buy one product at one price very often.  The running
values are taken per month and then linked over a table with one row per month,
so such a triple is spread over as many tasks as it has months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_label, strip_ws
from ledgerlens.operators.cleaning import drop_duplicate_lines, first_failed_row_rule, is_cancellation
from ledgerlens.session import checkpoint_root

TRIPLE = ["customer_id", "stock_code", "price"]
_MONTH = [*TRIPLE, "month"]


def _moves(raw: DataFrame) -> DataFrame:
    """Sales (cleaning rules 1-6) and cancellations of known customers; `reversible` marks triples with a cancellation."""
    sale = first_failed_row_rule().isNull()
    moves = (drop_duplicate_lines(raw)
             .where(F.col("customer_id").isNotNull() & (sale | (is_cancellation() & (F.col("quantity") < 0))))
             .select("invoice", strip_ws("stock_code").alias("stock_code"), "invoice_date", strip_ws("customer_id").alias("customer_id"),
                     "quantity", "price", sale.alias("sale"), month_label("invoice_date").alias("month")))
    cancelled = moves.where("not sale").select(*TRIPLE).distinct().withColumn("reversible", F.lit(True))
    return moves.join(cancelled, TRIPLE, "left")


def _with_units_after(moves: DataFrame) -> DataFrame:
    """Add `after`: the triple's uncancelled units right after each move."""
    in_order = (Window.partitionBy(*_MONTH)
                .orderBy("invoice_date", F.desc("sale"), F.asc_nulls_first("invoice"), "quantity")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = (moves.withColumn("total", F.sum("quantity").over(in_order))
             .withColumn("least", F.min("total").over(in_order)))
    earlier = Window.partitionBy(*TRIPLE).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (moves.groupBy(*_MONTH).agg(F.sum("quantity").alias("moved"), F.min("total").alias("least_total"))
              .withColumn("before", F.coalesce(F.sum("moved").over(earlier), F.lit(0)))
              .withColumn("least_before", F.coalesce(F.min(F.col("before") + F.col("least_total")).over(earlier), F.lit(0)))
              .select(*_MONTH, "before", "least_before"))
    # Below zero there is nothing to take: the lowest total so far is the new ground.
    ground = F.least(F.lit(0), "least_before", F.col("before") + F.col("least"))
    return (moves.join(months, _MONTH).withColumn("after", F.col("before") + F.col("total") - ground)
            .drop("total", "least", "before", "least_before"))


def _with_least_later(moves: DataFrame) -> DataFrame:
    """Add `least_later`: the fewest units that any later cancellation leaves; null without one."""
    # A cancellation at the time of a sale comes after it.
    left = F.when(~F.col("sale"), F.col("after"))
    from_here = Window.partitionBy(*_MONTH).orderBy(F.desc("invoice_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*TRIPLE).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (moves.groupBy(*_MONTH).agg(F.min(left).alias("least"))
              .select(*_MONTH, F.min("least").over(later).alias("later_months")))
    return (moves.withColumn("this_month", F.min(left).over(from_here)).join(months, _MONTH)
            .withColumn("least_later", F.least("this_month", "later_months")))


def net_cancelled_sales(raw: DataFrame) -> DataFrame:
    """One row per sale with the units cancelled later, the units left and their revenue."""
    checkpoint_root(raw.sparkSession)
    moves = _moves(raw).checkpoint(eager=True)
    placed = _with_units_after(moves.where("reversible")).checkpoint(eager=True)
    below = F.col("after") - F.col("quantity")
    net = F.when(F.col("least_later").isNull(), F.col("quantity")).otherwise(
        F.least(F.col("quantity"), F.greatest(F.col("least_later") - below, F.lit(0))))
    columns = ["invoice", "stock_code", "invoice_date", "customer_id", "quantity", "price"]
    reversible = _with_least_later(placed).where("sale").select(*columns, net.cast("int").alias("net_quantity"))
    untouched = moves.where("reversible is null").select(*columns, F.col("quantity").alias("net_quantity"))
    return reversible.unionByName(untouched).select(
        *columns, (F.col("quantity") - F.col("net_quantity")).alias("cancelled_quantity"), "net_quantity",
        (F.col("net_quantity") * F.col("price")).cast("decimal(18,4)").alias("net_revenue"))
