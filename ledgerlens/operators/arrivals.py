"""How a month's sales figures fill in as late lines arrive.

The nightly extract normally delivers a line the night after the sale, but a
few percent arrive days or weeks later, so a month's revenue reported early
understates the final figure.  `late_arrival_impact` shows, per order month,
how much of the final revenue was known after each number of nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import calendar_days, month_label, pct
from ledgerlens.functions.copies import split_copies
from ledgerlens.functions.selection import percentile_subqueries
from ledgerlens.operators import cleaning
from ledgerlens.operators.cleaning import OUTLIER_PERCENTILE, first_failed_row_rule
from ledgerlens.sources.tables import SOURCE_COLUMNS


def clean_lines_with_first_arrival(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """The clean lines, each with `first_ingested_at`: when its earliest copy arrived.

    Rule 1 keeps one line of every group of repeated lines; for reporting
    arrival that line counts as known from its first delivery, so the
    de-duplication keeps the earliest `ingested_at` (a partially aggregated
    min per group).  Rules 2-7 and the normalisation are those of
    `cleaning.clean_lines`, over the same population, so the lines and their
    revenue are exactly the clean lines.
    """
    rows = raw.select(*SOURCE_COLUMNS, "ingested_at").where(first_failed_row_rule().isNull())
    # As in `cleaning.valid_distinct_lines`: only lines that may have a copy are
    # grouped, and quantity and price also leave as columns of their own, so the
    # caps and the kept rows share one shuffle.
    single, repeated = split_copies(rows, SOURCE_COLUMNS)
    quantity, price = F.col("quantity"), F.col("price").cast("double")
    valid = (single.withColumnRenamed("ingested_at", "first_ingested_at").withColumns({"_q": quantity, "_p": price})
             .union(repeated.groupBy(*SOURCE_COLUMNS)
                    .agg(F.min("ingested_at").alias("first_ingested_at"), F.max(quantity).alias("_q"), F.max(price).alias("_p"))))
    cap_q, cap_p = percentile_subqueries(valid, {"quantity": F.col("_q"), "price": F.col("_p")}, p)
    kept = valid.where((F.col("_q") <= cap_q) & (F.col("_p") <= cap_p)).drop("_q", "_p")
    return (kept.transform(cleaning.normalize_values)
            .transform(cleaning.add_revenue)
            .withColumn("order_month", month_label("invoice_date")))


def late_arrival_impact(lines: DataFrame) -> DataFrame:
    """Per order month and arrival delay in nights: revenue arriving then and revenue known by then.

    `delay_days` counts date boundaries from the sale to the first arrival
    (1 = the usual next-night delivery).  `known_revenue` is the month's
    revenue that had arrived by that delay, `month_revenue` the final figure
    and `known_pct` their ratio.  The running sum is a window over the
    aggregated table, partitioned by month, so it holds at most one row per
    delay in a task.
    """
    delay = calendar_days("invoice_date", "first_ingested_at")
    g = (lines.groupBy("order_month", delay.alias("delay_days"))
         .agg(F.count(F.lit(1)).alias("lines"),
              F.sum("revenue").cast("decimal(28,4)").alias("revenue")))
    running = Window.partitionBy("order_month").orderBy("delay_days").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("order_month")
    return (g.withColumn("known_revenue", F.sum("revenue").over(running).cast("decimal(28,4)"))
            .withColumn("month_revenue", F.sum("revenue").over(whole).cast("decimal(28,4)"))
            .withColumn("known_pct", pct("known_revenue", "month_revenue", 2))
            .select("order_month", "delay_days", "lines", "revenue", "known_revenue", "month_revenue",
                    "known_pct")
            .orderBy("order_month", "delay_days"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATE_ARRIVAL_IMPACT_SQL = """
WITH v AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
                  min(ingested_at) AS first_ingested_at
           FROM invoice_lines
           WHERE customer_id IS NOT NULL AND description IS NOT NULL
             AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 AND price > 0
           GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country),
caps AS (SELECT quantile_cont(quantity::DOUBLE, 0.999) AS cq, quantile_cont(price::DOUBLE, 0.999) AS cp FROM v),
k AS (SELECT strftime(invoice_date, '%Y-%m') AS order_month,
             datediff('day', invoice_date::DATE, first_ingested_at::DATE) AS delay_days,
             CAST(quantity * price AS DECIMAL(18,4)) AS revenue
      FROM v, caps WHERE quantity::DOUBLE <= cq AND price::DOUBLE <= cp),
g AS (SELECT order_month, delay_days, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
      FROM k GROUP BY order_month, delay_days),
w AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_month ORDER BY delay_days) AS DECIMAL(28,4))
                  AS known_revenue,
             CAST(sum(revenue) OVER (PARTITION BY order_month) AS DECIMAL(28,4)) AS month_revenue
      FROM g)
SELECT order_month, delay_days, lines, revenue, known_revenue, month_revenue,
       round(known_revenue::DECIMAL(38,10) * 100 / month_revenue, 2)::DOUBLE AS known_pct
FROM w ORDER BY order_month, delay_days
"""
