"""Retention: overall, monthly, churn rate, repeat buying, lifetime and repeat trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rollups import CUSTOMER_CTES

from ledgerlens.functions.columns import month_label, pct
from ledgerlens.operators.rollups import customer_months, customer_rollup, order_grain


def overall_retention(tx: DataFrame) -> DataFrame:
    """One row: customers, returning (more than one order), one-time, and both rates."""
    c = customer_rollup(tx)
    row = c.agg(F.count(F.lit(1)).alias("total_customers"),
                F.count_if(F.col("total_orders") > 1).alias("returning_customers"))
    return row.select(
        "total_customers", "returning_customers",
        (F.col("total_customers") - F.col("returning_customers")).alias("one_time_customers"),
        pct("returning_customers", "total_customers", 2).alias("retention_rate_pct"),
        pct(F.col("total_customers") - F.col("returning_customers"), F.col("total_customers"), 2)
        .alias("one_time_rate_pct"))


def monthly_retention(tx: DataFrame) -> DataFrame:
    """Per observed month: active, retained (seen in any earlier month), new, and the rate
    against the previous observed month's actives (may exceed 100)."""
    m = (customer_months(tx).groupBy("order_month")
         .agg(F.count(F.lit(1)).alias("active_customers"),
              F.count_if(F.col("order_month") > F.col("cohort_month")).alias("retained_customers")))
    prev = F.lag("active_customers").over(Window.orderBy("order_month"))
    return (m.withColumn("new_customers", F.col("active_customers") - F.col("retained_customers"))
            .withColumn("monthly_retention_rate_pct", pct(F.col("retained_customers"), prev, 2))
            .select("order_month", "active_customers", "retained_customers", "new_customers",
                    "monthly_retention_rate_pct")
            .orderBy("order_month"))


def monthly_churn(tx: DataFrame) -> DataFrame:
    """Per observed month: actives, previous observed month's actives and net churn % (may be negative)."""
    m = customer_months(tx).groupBy("order_month").agg(F.count(F.lit(1)).alias("active_count"))
    prev = F.lag("active_count").over(Window.orderBy("order_month"))
    return (m.withColumn("prev_month_active", prev)
            .withColumn("monthly_churn_rate_pct",
                        pct(F.col("prev_month_active") - F.col("active_count"), F.col("prev_month_active"), 2))
            .orderBy("order_month"))


def repeat_purchase_rate(tx: DataFrame) -> DataFrame:
    """One row: customers with 2+, 3+ and 5+ orders, repeat rate and mean orders."""
    c = customer_rollup(tx)
    row = c.agg(F.count(F.lit(1)).alias("total_customers"),
                F.count_if(F.col("total_orders") >= 2).alias("repeat_customers"),
                F.count_if(F.col("total_orders") >= 3).alias("loyal_customers_3plus"),
                F.count_if(F.col("total_orders") >= 5).alias("high_frequency_5plus"),
                F.avg(F.col("total_orders").cast("double")).alias("avg_orders_per_customer"))
    return row.select("total_customers", "repeat_customers", "loyal_customers_3plus",
                      "high_frequency_5plus",
                      pct("repeat_customers", "total_customers", 2).alias("repeat_purchase_rate_pct"),
                      "avg_orders_per_customer")


def customer_lifetime(tx: DataFrame) -> DataFrame:
    """One row on calendar-day tenure: truncated means, maximum, mean revenue and tenure bands."""
    c = customer_rollup(tx)
    t = F.col("tenure_days")
    n = F.count(F.lit(1))
    return c.agg(
        F.floor(F.sum(t) / n).cast("long").alias("avg_tenure_days"),
        F.floor(F.sum("total_orders") / n).cast("long").alias("avg_orders"),
        F.max(t).cast("int").alias("max_tenure_days"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_lifetime_revenue"),
        F.count_if(t == 0).alias("one_day_customers"),
        F.count_if(t.between(1, 30)).alias("under_30d"),
        F.count_if(t.between(31, 90)).alias("under_90d"),
        F.count_if(t.between(91, 180)).alias("under_180d"),
        F.count_if(t > 180).alias("over_180d"))


def repeat_purchase_trend(tx: DataFrame) -> DataFrame:
    """Per observed month: active customers, those with a second-or-later order dated in it, share.

    An order is second-or-later unless it is the customer's first, so a
    customer repeats in a month when their orders dated in it outnumber the
    one first order that may fall there.  This needs only aggregates, not a
    per-customer numbering window (which would sort a very large customer's
    orders in one task).
    """
    orders = (order_grain(tx).where(F.col("invoice").isNotNull())
              .withColumn("order_month", month_label("order_date")))
    per_month = orders.groupBy("customer_id", "order_month").agg(F.count(F.lit(1)).alias("n_orders"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    repeaters = (per_month.withColumn("_first_month", first)
                 .where(F.col("n_orders") > F.when(F.col("order_month") == F.col("_first_month"), 1)
                        .otherwise(0))
                 .groupBy("order_month").agg(F.count(F.lit(1)).alias("repeat_customers")))
    active = tx.groupBy("order_month").agg(F.count_distinct("customer_id").alias("active_customers"))
    return (active.join(repeaters, "order_month", "left")
            .select("order_month", "active_customers",
                    F.coalesce("repeat_customers", F.lit(0)).alias("repeat_customers"))
            .withColumn("repeat_pct", F.col("repeat_customers") * 100.0 / F.col("active_customers"))
            .orderBy("order_month"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

OVERALL_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT count(*) AS total_customers, count(*) FILTER (WHERE total_orders > 1) AS returning_customers,
       count(*) FILTER (WHERE total_orders <= 1) AS one_time_customers,
       round((count(*) FILTER (WHERE total_orders > 1))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
         AS retention_rate_pct,
       round((count(*) FILTER (WHERE total_orders <= 1))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
         AS one_time_rate_pct
FROM cust
"""

_CUSTOMER_MONTHS = """
cm AS (SELECT DISTINCT customer_id, order_month FROM tx),
cmf AS (SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)
"""

MONTHLY_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_CUSTOMER_MONTHS},
m AS (SELECT order_month, count(*) AS active_customers,
             count(*) FILTER (WHERE order_month > cohort_month) AS retained_customers FROM cmf GROUP BY 1)
SELECT order_month, active_customers, retained_customers, active_customers - retained_customers AS new_customers,
       round(retained_customers::DECIMAL(38,10) * 100
             / lag(active_customers) OVER (ORDER BY order_month), 2)::DOUBLE AS monthly_retention_rate_pct
FROM m ORDER BY order_month
"""

MONTHLY_CHURN_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_CUSTOMER_MONTHS},
m AS (SELECT order_month, count(*) AS active_count FROM cm GROUP BY 1),
p AS (SELECT order_month, active_count, lag(active_count) OVER (ORDER BY order_month) AS prev_month_active FROM m)
SELECT order_month, active_count, prev_month_active,
       round((prev_month_active - active_count)::DECIMAL(38,10) * 100 / prev_month_active, 2)::DOUBLE
         AS monthly_churn_rate_pct
FROM p ORDER BY order_month
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT count(*) AS total_customers, count(*) FILTER (WHERE total_orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE total_orders >= 3) AS loyal_customers_3plus,
       count(*) FILTER (WHERE total_orders >= 5) AS high_frequency_5plus,
       round((count(*) FILTER (WHERE total_orders >= 2))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
         AS repeat_purchase_rate_pct,
       avg(total_orders)::DOUBLE AS avg_orders_per_customer
FROM cust
"""

CUSTOMER_LIFETIME_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT floor(sum(tenure_days) / count(*))::BIGINT AS avg_tenure_days,
       floor(sum(total_orders) / count(*))::BIGINT AS avg_orders,
       max(tenure_days)::INT AS max_tenure_days, avg(total_revenue::DOUBLE) AS avg_lifetime_revenue,
       count(*) FILTER (WHERE tenure_days = 0) AS one_day_customers,
       count(*) FILTER (WHERE tenure_days BETWEEN 1 AND 30) AS under_30d,
       count(*) FILTER (WHERE tenure_days BETWEEN 31 AND 90) AS under_90d,
       count(*) FILTER (WHERE tenure_days BETWEEN 91 AND 180) AS under_180d,
       count(*) FILTER (WHERE tenure_days > 180) AS over_180d
FROM custx
"""

REPEAT_PURCHASE_TREND_SQL = f"""
WITH {CLEAN_LINES_CTES},
o AS (SELECT customer_id, invoice, min(invoice_date) AS od FROM tx WHERE invoice IS NOT NULL GROUP BY 1, 2),
n AS (SELECT customer_id, od, row_number() OVER (PARTITION BY customer_id ORDER BY od, invoice) AS k FROM o),
r AS (SELECT strftime(od, '%Y-%m') AS order_month, count(DISTINCT customer_id) AS repeat_customers
      FROM n WHERE k >= 2 GROUP BY 1),
a AS (SELECT order_month, count(DISTINCT customer_id) AS active_customers FROM tx GROUP BY 1)
SELECT a.order_month, active_customers, coalesce(repeat_customers, 0) AS repeat_customers,
       coalesce(repeat_customers, 0) * 100.0 / active_customers AS repeat_pct
FROM a LEFT JOIN r USING (order_month) ORDER BY a.order_month
"""
