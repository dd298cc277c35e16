"""Revenue by the segment that customers held before the month of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rfm import RFM_SEGMENT_HISTORY_SQL

NEW = "New"


def revenue_by_segment_at_sale(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Per month and segment: customers who hold it, those of them who buy, and their revenue.

    `history` has the dated periods of `rfm_segment_history`.  A month's sales count for
    the segment held at the end of the last earlier month with sales; customers who buy
    for the first time are 'New'.
    """
    # One row per month.
    months = (tx.select("order_month").distinct()
              .withColumn("before", F.lag("order_month").over(Window.orderBy("order_month"))))
    spent = tx.groupBy("customer_id", "order_month").agg(F.sum("revenue").alias("revenue")).join(F.broadcast(months), "order_month")
    # Periods and purchases in one order per customer: the last period begun is the one that holds.
    # A customer has at most two rows per month.
    events = (history.select("customer_id", F.col("valid_from").alias("month"), F.lit(0).alias("kind"), "segment",
                             F.lit(None).cast("string").alias("order_month"), F.lit(None).cast("decimal(28,4)").alias("revenue"))
              .union(spent.select("customer_id", "before", F.lit(1), F.lit(None).cast("string"), "order_month", money("revenue"))))
    in_order = Window.partitionBy("customer_id").orderBy(F.col("month").asc_nulls_first(), "kind")
    bought = (events.withColumn("held", F.coalesce(F.last("segment", ignorenulls=True).over(in_order), F.lit(NEW))).where("kind = 1")
              .groupBy("order_month", F.col("held").alias("segment"))
              .agg(F.count(F.lit(1)).alias("buyers"), money(F.sum("revenue")).alias("revenue")))
    # Holders are the periods begun less those ended, summed up over the months.
    steps = (history.select("segment", F.col("valid_from").alias("month"), F.lit(1).alias("more"))
             .union(history.where("valid_to is not null").join(F.broadcast(months), F.col("before") == F.col("valid_to"))
                    .select("segment", "order_month", F.lit(-1)))
             .groupBy("segment", "month").agg(F.sum("more").alias("more")))
    # From here on, one row per month and segment.
    grid = months.where("before is not null").crossJoin(F.broadcast(steps.select("segment").distinct()))
    holders = (grid.join(steps.withColumnRenamed("segment", "of"), (F.col("segment") == F.col("of")) & (F.col("month") <= F.col("before")))
               .groupBy("order_month", "segment").agg(F.sum("more").alias("holders")).where("holders > 0"))
    return (holders.join(bought, ["order_month", "segment"], "full")
            .select("order_month", "segment", F.coalesce("holders", "buyers").alias("holders"), F.coalesce("buyers", F.lit(0)).alias("buyers"),
                    F.coalesce("revenue", money(F.lit(0))).alias("revenue")))


REVENUE_BY_SEGMENT_AT_SALE_SQL = f"""
WITH history AS ({RFM_SEGMENT_HISTORY_SQL}),
sales AS (WITH {CLEAN_LINES_CTES} SELECT customer_id, order_month, sum(revenue) AS revenue FROM tx GROUP BY 1, 2),
months AS (SELECT order_month, lag(order_month) OVER (ORDER BY order_month) AS before FROM (SELECT DISTINCT order_month FROM sales)),
held AS (SELECT order_month, customer_id, segment
         FROM months JOIN history ON valid_from <= before AND coalesce(valid_to, '9999') >= before)
SELECT order_month, coalesce(segment, '{NEW}') AS segment, count(*) AS holders, count(revenue) AS buyers,
       coalesce(sum(revenue), 0)::DECIMAL(28,4) AS revenue
FROM held FULL JOIN sales USING (order_month, customer_id) GROUP BY 1, 2
"""
