"""Shared reductions of clean lines: order grain, customer grain, customer-month grain.

Analyses aggregate from these reduced grains instead of re-aggregating lines,
so distinct counts run over orders, not lines.  An order is (customer_id,
invoice): nothing guarantees that an invoice has a single timestamp or
customer, so orders keep their own earliest and latest times.

Skew: one wholesale account can hold a large share of all lines.  Every
aggregate here is partially aggregated on the map side, so that account
reaches the shuffle as one row per task, not as its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import calendar_days, elapsed_days
from ledgerlens.operators.cleaning import reference_time


def order_grain(tx: DataFrame) -> DataFrame:
    """One row per (customer_id, invoice) with its revenue, items, lines, times and first country.

    `first_line` is the (invoice_date, country) of the order's earliest line,
    used to find a customer's home country.  A null invoice forms its own row,
    which distinct order counts skip.
    """
    return (tx.groupBy("customer_id", "invoice")
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("quantity").cast("long").alias("items"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("invoice_date").alias("order_date"),
                 F.max("invoice_date").alias("last_date"),
                 F.min(F.struct("invoice_date", "country")).alias("first_line")))


def with_invoice_totals(orders: DataFrame) -> DataFrame:
    """Add `invoice_total`: revenue of the whole invoice, across all its customers.

    Null invoices get null.  Aggregated per invoice and joined back; the join
    key is the invoice, so a null key never matches and builds no group.
    """
    totals = (orders.where(F.col("invoice").isNotNull())
              .groupBy("invoice").agg(F.sum("revenue").alias("invoice_total")))
    return orders.join(totals, "invoice", "left")


def customer_rollup(tx: DataFrame, with_order_value: bool = False) -> DataFrame:
    """One row per customer_id of the clean lines.

    Columns: total_revenue, total_orders (distinct non-null invoices),
    total_items, lines, first_purchase, last_purchase, country (of the earliest
    line; ties by invoice, then country), recency and tenure in whole 24-hour
    periods (`recency`, `tenure`) and in calendar days (`recency_days`,
    `tenure_days`), measured to R, the latest invoice_date of `tx`.  With
    `with_order_value`, also avg_order_value: the mean over the customer's
    lines of their invoice's total (line-weighted, as order_total is).
    """
    orders = order_grain(tx)
    aggs = [
        F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.count("invoice").alias("total_orders"),
        F.sum("items").cast("long").alias("total_items"),
        F.sum("lines").cast("long").alias("lines"),
        F.min("order_date").alias("first_purchase"),
        F.max("last_date").alias("last_purchase"),
        F.min(F.struct(F.col("first_line.invoice_date"), F.col("invoice"),
                       F.col("first_line.country"))).alias("_first"),
    ]
    if with_order_value:
        orders = with_invoice_totals(orders)
        weighted = F.when(F.col("invoice_total").isNotNull(), F.col("lines"))
        aggs += [F.sum(F.col("invoice_total") * F.col("lines")).alias("_ov_sum"),
                 F.sum(weighted).alias("_ov_lines")]
    r = reference_time(tx)
    out = (orders.groupBy("customer_id").agg(*aggs)
           .withColumn("country", F.col("_first.country")).drop("_first")
           .withColumns({
               "recency": elapsed_days("last_purchase", r),
               "tenure": elapsed_days("first_purchase", "last_purchase"),
               "recency_days": calendar_days("last_purchase", r),
               "tenure_days": calendar_days("first_purchase", "last_purchase"),
           }))
    if with_order_value:
        out = (out.withColumn("avg_order_value",
                              F.try_divide(F.col("_ov_sum").cast("double"), F.col("_ov_lines").cast("double")))
               .drop("_ov_sum", "_ov_lines"))
    return out


def customer_months(tx: DataFrame) -> DataFrame:
    """One row per (customer_id, order_month) with the month's revenue, plus the cohort month.

    `cohort_month` is the customer's first order_month, found with a window
    over the customer's months (a few hundred rows per customer at most).
    """
    from pyspark.sql import Window

    months = (tx.groupBy("customer_id", "order_month")
              .agg(F.sum("revenue").alias("revenue"), F.min("invoice_date").alias("month_first")))
    return months.withColumn("cohort_month",
                             F.min("order_month").over(Window.partitionBy("customer_id")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Builds on cleaning.CLEAN_LINES_CTES: `cust` has one row per customer with both
# day counts, measured to ref.r.

CUSTOMER_CTES = """
inv_tot AS (SELECT invoice, sum(revenue) AS order_total FROM tx WHERE invoice IS NOT NULL GROUP BY invoice),
cust AS (
  SELECT customer_id,
         CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
         count(DISTINCT invoice) AS total_orders,
         sum(quantity)::BIGINT AS total_items,
         count(*) AS lines,
         avg(inv_tot.order_total)::DOUBLE AS avg_order_value,
         min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
         first(country ORDER BY invoice_date, tx.invoice NULLS FIRST, country) AS country
  FROM tx LEFT JOIN inv_tot USING (invoice) GROUP BY customer_id),
custx AS (
  SELECT cust.*,
         floor((epoch_us(ref.r) - epoch_us(last_purchase)) / 86400000000)::INT AS recency,
         floor((epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000)::INT AS tenure,
         date_diff('day', last_purchase::DATE, ref.r::DATE)::INT AS recency_days,
         date_diff('day', first_purchase::DATE, last_purchase::DATE)::INT AS tenure_days
  FROM cust, ref)
"""
