"""One-row headline tables behind the executive dashboards.

Each KPI comes from the same shared rollups; the row is assembled from
scalar subqueries over one-row aggregates, so the lines are reduced once per
rollup rather than once per figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rollups import CUSTOMER_CTES

from ledgerlens.functions.columns import ratio


def key_findings(cust: DataFrame, shares: DataFrame, leakage: DataFrame, threshold: DataFrame,
                 hvi: DataFrame, curve: DataFrame) -> DataFrame:
    """Revenue, customers, top-20% share, annual leakage, repeat and churn rates, count of
    high-value inactive customers and month-1 / month-3 retention."""
    from ledgerlens.operators.churn import threshold_or_default

    t = threshold_or_default(threshold, clamp=False)
    top20 = shares.where(F.col("top_pct") == 20).agg(F.max("revenue_share")).scalar()
    leak = leakage.select("annual_leakage").scalar()
    hv = hvi.agg(F.count(F.lit(1))).scalar()
    m1 = curve.where(F.col("cohort_index") == 1).agg(F.max("avg_retention_pct")).scalar()
    m3 = curve.where(F.col("cohort_index") == 3).agg(F.max("avg_retention_pct")).scalar()
    row = cust.agg(F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
                   F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.col("total_orders") > 1).alias("_repeat"),
                   F.count_if(F.col("recency") > t).alias("_churned"))
    return row.select("total_revenue", "customers", top20.alias("top20_share"),
                      leak.alias("annual_leakage"),
                      (ratio("_repeat", "customers") * 100).alias("repeat_pct"),
                      (ratio("_churned", "customers") * 100).alias("churn_pct"),
                      hv.alias("high_value_inactive"),
                      m1.alias("month1_retention"), m3.alias("month3_retention"))


def executive_kpis(cust: DataFrame, retention: DataFrame, repeat: DataFrame, aov: DataFrame,
                   loss: DataFrame, churn_days: int = 90) -> DataFrame:
    """The eight dashboard KPIs: revenue, active customers, churn rate, retention rate, repeat
    rate, average order value, lifetime value and estimated annual revenue loss."""
    d = F.col("recency_days")
    row = cust.agg(F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
                   F.count_if(d <= churn_days).alias("active_customers"),
                   F.count_if(d > churn_days).alias("_churned"),
                   F.count(F.lit(1)).alias("_n"),
                   F.avg(F.col("total_revenue").cast("double")).alias("lifetime_value"))
    return row.select(
        "total_revenue", "active_customers",
        (ratio("_churned", "_n") * 100).alias("churn_rate_pct"),
        retention.select("retention_rate_pct").scalar().alias("retention_rate_pct"),
        repeat.select("repeat_purchase_rate_pct").scalar().alias("repeat_purchase_rate_pct"),
        aov.select("avg_order_value").scalar().alias("avg_order_value"),
        "lifetime_value",
        loss.select("estimated_annual_revenue_loss").scalar().alias("annual_revenue_loss"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXECUTIVE_KPIS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
m AS (SELECT (year(r) * 12 + month(r)) - (year(r_first) * 12 + month(r_first)) AS months FROM ref),
inv AS (SELECT invoice, sum(revenue) AS t FROM tx WHERE invoice IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,4)) AS total_revenue,
             count(*) FILTER (WHERE recency_days <= 90) AS active_customers,
             count(*) FILTER (WHERE recency_days > 90) * 100.0 / count(*) AS churn_rate_pct,
             round((count(*) FILTER (WHERE total_orders > 1))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
               AS retention_rate_pct,
             round((count(*) FILTER (WHERE total_orders >= 2))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
               AS repeat_purchase_rate_pct,
             avg(total_revenue::DOUBLE) AS lifetime_value, sum(total_revenue) AS rev, count(*) AS n,
             count(*) FILTER (WHERE recency_days > 365) AS churned FROM custx)
SELECT total_revenue, active_customers, churn_rate_pct, retention_rate_pct, repeat_purchase_rate_pct,
       (SELECT sum(t)::DOUBLE / count(*) FROM inv) AS avg_order_value, lifetime_value,
       CASE WHEN months > 0 THEN round(rev::DECIMAL(38,6) * churned * 12 / (n * months), 2)::DOUBLE END
         AS annual_revenue_loss
FROM a, m
"""
