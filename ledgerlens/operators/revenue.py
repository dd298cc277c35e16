"""Revenue reports: monthly trend, activity, countries, order values, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES

from ledgerlens.functions.columns import pct, ratio
from ledgerlens.functions.ranking import exact_percentiles

# Day names, Monday first (day_number 1..7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _month_invoice_grain(tx: DataFrame) -> DataFrame:
    """Lines reduced to (order_month, customer_id, invoice) before distinct counting."""
    return (tx.groupBy("order_month", "customer_id", "invoice")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("items")))


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    """Per observed month: revenue, orders, customers, AOV and growth against the previous observed month.

    The month table has one row per month of history, so the LAG window over
    it is small whatever the number of lines.
    """
    m = (_month_invoice_grain(tx).groupBy("order_month")
         .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
              F.count_distinct("invoice").alias("orders"),
              F.count_distinct("customer_id").alias("customers")))
    prev = F.lag("revenue").over(Window.orderBy("order_month"))
    return (m.withColumn("aov", ratio("revenue", "orders"))
            .withColumn("revenue_growth_pct",
                        (F.try_divide(F.col("revenue").cast("double"), prev.cast("double")) - 1) * 100)
            .orderBy("order_month"))


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Per observed month: active customers, orders, revenue, AOV and items sold."""
    m = (_month_invoice_grain(tx).groupBy("order_month")
         .agg(F.count_distinct("customer_id").alias("active_customers"),
              F.count_distinct("invoice").alias("orders"),
              F.sum("revenue").cast("decimal(28,4)").alias("monthly_revenue"),
              F.sum("items").cast("long").alias("items_sold")))
    return (m.withColumn("aov", ratio("monthly_revenue", "orders"))
            .select("order_month", "active_customers", "orders", "monthly_revenue", "aov", "items_sold")
            .orderBy("order_month"))


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n countries of sale with the largest revenue (ties by name)."""
    g = tx.groupBy("country").agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("country").asc()]
    return (g.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "country", "revenue").orderBy("rank"))


def revenue_by_country(tx: DataFrame) -> DataFrame:
    """Per country of sale: customers, orders, revenue, share of all revenue and AOV."""
    g = (tx.groupBy("country", "customer_id", "invoice").agg(F.sum("revenue").alias("revenue"))
         .groupBy("country")
         .agg(F.count_distinct("customer_id").alias("unique_customers"),
              F.count_distinct("invoice").alias("total_orders"),
              F.sum("revenue").cast("decimal(28,4)").alias("total_revenue")))
    total = F.sum("total_revenue").over(Window.partitionBy())
    return (g.withColumn("revenue_pct", pct(F.col("total_revenue"), total, 2))
            .withColumn("aov", ratio("total_revenue", "total_orders"))
            .orderBy(F.col("total_revenue").desc(), "country"))


def order_value_stats(tx: DataFrame) -> DataFrame:
    """One row: orders, revenue, AOV, and minimum, maximum and median line revenue."""
    row = tx.agg(F.count_distinct("invoice").alias("total_orders"),
                 F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
                 F.min("revenue").alias("min_line_value"),
                 F.max("revenue").alias("max_line_value"))
    median = exact_percentiles(tx, "revenue", [0.5], ["median_line_value"]).scalar()
    return row.select("total_orders", "total_revenue",
                      ratio("total_revenue", "total_orders").alias("avg_order_value"),
                      F.col("min_line_value").cast("decimal(18,4)").alias("min_line_value"),
                      F.col("max_line_value").cast("decimal(18,4)").alias("max_line_value"),
                      median.alias("median_line_value"))


def average_order_value(tx: DataFrame) -> DataFrame:
    """Mean of per-invoice revenue totals over non-null invoices, and the number of invoices."""
    totals = (tx.where(F.col("invoice").isNotNull())
              .groupBy("invoice").agg(F.sum("revenue").alias("order_total")))
    return totals.agg(F.count(F.lit(1)).alias("orders"),
                      F.try_divide(F.sum("order_total").cast("double"),
                                   F.count(F.lit(1))).alias("avg_order_value"))


def revenue_by_weekday(tx: DataFrame) -> DataFrame:
    """Seven rows, Monday (1) to Sunday (7); a weekday without sales has null revenue."""
    day = F.weekday("invoice_date") + 1
    row = tx.agg(*[F.sum(F.when(day == i, F.col("revenue"))).cast("decimal(28,4)").alias(f"_d{i}")
                   for i in range(1, 8)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("day_number"), F.lit(name).alias("day_name"),
                 F.col(f"_d{i}").alias("revenue"))
        for i, name in enumerate(WEEKDAYS, start=1)])))


def revenue_by_hour(tx: DataFrame) -> DataFrame:
    """Revenue per observed hour of the day."""
    return (tx.groupBy("order_hour")
            .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
            .orderBy("order_hour"))


def basket_size_trend(tx: DataFrame) -> DataFrame:
    """Per month: orders and their size in lines and units (mean, and median units).

    Each invoice is one order, dated by its earliest line; lines without an
    invoice number are left out.  Orders are formed by a partially
    aggregated groupBy on the invoice, so a very large invoice reaches the
    shuffle as one row per task.  The median is Spark's exact `percentile`
    per month over whole units per order, whose distinct values are bounded
    by order sizes, not by the number of orders.
    """
    orders = (tx.where(F.col("invoice").isNotNull())
              .groupBy("invoice")
              .agg(F.min("invoice_date").alias("first_line"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("quantity").cast("long").alias("units")))
    return (orders.groupBy(F.date_format("first_line", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("lines").cast("double")).alias("mean_lines_per_order"),
                 F.avg(F.col("units").cast("double")).alias("mean_units_per_order"),
                 F.percentile(F.col("units").cast("double"), 0.5).alias("median_units_per_order"))
            .orderBy("order_month"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_REVENUE_TREND_SQL = f"""
WITH {CLEAN_LINES_CTES},
m AS (SELECT order_month, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue, count(DISTINCT invoice) AS orders,
             count(DISTINCT customer_id) AS customers FROM tx GROUP BY order_month)
SELECT order_month, revenue, orders, customers,
       CASE WHEN orders > 0 THEN revenue::DOUBLE / orders END AS aov,
       (revenue::DOUBLE / lag(revenue::DOUBLE) OVER (ORDER BY order_month) - 1) * 100 AS revenue_growth_pct
FROM m ORDER BY order_month
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTES}
SELECT order_month, count(DISTINCT customer_id) AS active_customers, count(DISTINCT invoice) AS orders,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS monthly_revenue,
       CASE WHEN count(DISTINCT invoice) > 0 THEN sum(revenue)::DOUBLE / count(DISTINCT invoice) END AS aov,
       sum(quantity)::BIGINT AS items_sold
FROM tx GROUP BY order_month ORDER BY order_month
"""

TOP_COUNTRIES_SQL = f"""
WITH {CLEAN_LINES_CTES},
g AS (SELECT country, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue FROM tx GROUP BY country)
SELECT * FROM (SELECT row_number() OVER (ORDER BY revenue DESC, country)::INT AS rank, country, revenue FROM g)
WHERE rank <= 10 ORDER BY rank
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {CLEAN_LINES_CTES},
g AS (SELECT country, count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice) AS total_orders,
             CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue FROM tx GROUP BY country)
SELECT country, unique_customers, total_orders, total_revenue,
       round(total_revenue::DECIMAL(38,10) * 100 / sum(total_revenue) OVER (), 2)::DOUBLE AS revenue_pct,
       CASE WHEN total_orders > 0 THEN total_revenue::DOUBLE / total_orders END AS aov
FROM g
"""

ORDER_VALUE_STATS_SQL = f"""
WITH {CLEAN_LINES_CTES}
SELECT count(DISTINCT invoice) AS total_orders, CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue,
       sum(revenue)::DOUBLE / count(DISTINCT invoice) AS avg_order_value,
       min(revenue) AS min_line_value, max(revenue) AS max_line_value,
       quantile_cont(revenue::DOUBLE, 0.5) AS median_line_value
FROM tx
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {CLEAN_LINES_CTES},
t AS (SELECT invoice, sum(revenue) AS total FROM tx WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT count(*) AS orders, sum(total)::DOUBLE / count(*) AS avg_order_value FROM t
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_LINES_CTES},
d AS (SELECT isodow(invoice_date) AS day_number, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
      FROM tx GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_number, day_name))
SELECT days.day_number::INT AS day_number, day_name, d.revenue
FROM days LEFT JOIN d USING (day_number) ORDER BY day_number
"""

REVENUE_BY_HOUR_SQL = f"""
WITH {CLEAN_LINES_CTES}
SELECT order_hour::INT AS order_hour, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
FROM tx GROUP BY order_hour ORDER BY order_hour
"""

BASKET_SIZE_TREND_SQL = f"""
WITH {CLEAN_LINES_CTES},
o AS (SELECT invoice, strftime(min(invoice_date), '%Y-%m') AS order_month, count(*) AS lines,
             sum(quantity) AS units
      FROM tx WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT order_month, count(*) AS orders, avg(lines::DOUBLE) AS mean_lines_per_order,
       avg(units::DOUBLE) AS mean_units_per_order, quantile_cont(units::DOUBLE, 0.5) AS median_units_per_order
FROM o GROUP BY order_month ORDER BY order_month
"""
