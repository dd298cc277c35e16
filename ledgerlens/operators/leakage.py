"""Revenue leakage: revenue tied to lapsed customers and what re-engagement could recover.

Two conventions are kept.  The fixed-cut reports (`revenue_by_status`,
`lost_high_value_customers`, `annual_revenue_loss`,
`monthly_revenue_by_status`, `products_at_risk`, `reengagement_opportunity`)
measure silence in calendar days and use a fixed 90-day cut.  The
threshold reports (`high_value_inactive` and what builds on it) measure
recency in whole 24-hour periods against the data-derived churn threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import (CLEAN_LINES_CTES, SQL_WHITESPACE, add_revenue, is_cancellation,
                                           valid_distinct_lines)
from ledgerlens.operators.rollups import CUSTOMER_CTES

from ledgerlens.functions.columns import elapsed_days, id_order, mean_money, month_number, pct, strip_ws
from ledgerlens.functions.ranking import exact_percentiles, histogram
from ledgerlens.operators.churn import STATUSES, threshold_or_default
from ledgerlens.operators.rollups import customer_months, customer_rollup
from ledgerlens.operators.customers import SEGMENT_COLUMNS
from ledgerlens.sources.tables import SOURCE_COLUMNS


def _status_fixed(d: Column, churn_days: int) -> Column:
    return (F.when(d <= 30, STATUSES[0]).when(d <= churn_days, STATUSES[1])
            .when(d <= 365, STATUSES[2]).otherwise(STATUSES[3]))


def revenue_by_status(tx: DataFrame, churn_days: int = 90) -> DataFrame:
    """Per observed status (calendar days since last purchase, fixed cut): customers, revenue,
    mean revenue, truncated mean days and share of revenue."""
    c = customer_rollup(tx).withColumn("status", _status_fixed(F.col("recency_days"), churn_days))
    g = (c.groupBy("status")
         .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").alias("_rev"),
              F.sum("recency_days").alias("_days")))
    return g.select(
        "status", "customers",
        F.round("_rev", 2).cast("decimal(28,2)").alias("total_revenue"),
        mean_money("_rev", "customers").alias("avg_revenue"),
        F.floor(F.col("_days") / F.col("customers")).cast("long").alias("avg_days_since_last_purchase"),
        pct(F.col("_rev"), F.sum("_rev").over(Window.partitionBy()), 1).alias("revenue_pct"),
    ).orderBy(F.col("total_revenue").desc(), "status")


def lost_high_value_customers(tx: DataFrame, rfm: DataFrame, accounts: DataFrame,
                              churn_days: int = 90, p: float = 0.75, n: int = 30) -> DataFrame:
    """Top n lapsed customers (over churn_days silent) with revenue at or above the p-th
    percentile of all customers, with the segment the refreshed customer dimension holds.

    The segment is the customer's current NTILE segment when an account row
    exists for the customer_id, else null.  Only the n result rows are joined
    to the segment and account tables.
    """
    c = customer_rollup(tx)
    cut = exact_percentiles(c, "total_revenue", [p], ["cut"]).scalar()
    lapsed = c.where((F.col("recency_days") > churn_days) & (F.col("total_revenue").cast("double") >= cut))
    order = [F.col("total_revenue").desc()] + id_order()
    top = (lapsed.orderBy(*order).limit(n)
           .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    known = accounts.select("customer_id").distinct().withColumn("_has_account", F.lit(True))
    seg = rfm.select("customer_id", F.col("segment").alias("_segment"))
    out = top.join(seg, "customer_id", "left").join(known, "customer_id", "left")
    return out.select(
        "rank", "customer_id", "country",
        F.when(F.col("_has_account"), F.col("_segment")).alias("rfm_segment"),
        "total_revenue", "total_orders", F.col("recency_days").alias("days_since_last"),
        F.when(F.col("recency_days") > 365, "Churned (>1yr)").otherwise("Inactive").alias("status"),
    ).orderBy("rank")


def annual_revenue_loss(tx: DataFrame) -> DataFrame:
    """Mean monthly revenue per customer over the calendar months spanned, customers silent
    over a year, and their estimated yearly loss (exact decimal arithmetic, then rounded)."""
    span = tx.agg((month_number(F.max("invoice_date")) - month_number(F.min("invoice_date")))
                  .alias("months"))
    months = span.scalar()
    c = customer_rollup(tx)
    row = c.agg(F.sum("total_revenue").alias("_rev"), F.count(F.lit(1)).alias("_n"),
                F.count_if(F.col("recency_days") > 365).alias("churned_customers"))
    denom = (F.col("_n") * months).cast("decimal(38,0)")
    avg = F.try_divide(F.col("_rev").cast("decimal(38,6)"), denom)
    loss = F.round(F.try_divide(F.col("_rev").cast("decimal(38,6)") * F.col("churned_customers") * 12,
                                denom), 2)
    return row.select(avg.cast("double").alias("avg_monthly_revenue_per_customer"),
                      "churned_customers",
                      loss.cast("double").alias("estimated_annual_revenue_loss"))


def monthly_revenue_by_status(tx: DataFrame, churn_days: int = 90) -> DataFrame:
    """Per month and current status ('Active' or 'Inactive/Churned'): customers and revenue."""
    status = (customer_rollup(tx)
              .select("customer_id",
                      F.when(F.col("recency_days") <= churn_days, "Active")
                      .otherwise("Inactive/Churned").alias("status")))
    return (customer_months(tx).join(status, "customer_id")
            .groupBy("order_month", "status")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
            .orderBy("order_month", "status"))


def products_at_risk(tx: DataFrame, churn_days: int = 90, n: int = 20) -> DataFrame:
    """Top n products by all-time revenue from customers silent churn_days..365 calendar days.

    Lines are reduced to customer-product grain before the semi join, so a
    customer with a huge number of lines enters the join once per product.
    """
    at_risk = (customer_rollup(tx)
               .where(F.col("recency_days").between(churn_days, 365)).select("customer_id"))
    grain = (tx.groupBy("customer_id", "description", "stock_code")
             .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    g = (grain.join(at_risk, "customer_id", "left_semi")
         .groupBy("description", "stock_code")
         .agg(F.count(F.lit(1)).alias("at_risk_customers"),
              F.sum("revenue").cast("decimal(28,4)").alias("total_revenue"),
              F.sum("units").cast("long").alias("total_units")))
    order = [F.col("total_revenue").desc(), F.col("description").asc(), F.col("stock_code").asc()]
    return (g.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "description", "stock_code", "at_risk_customers", "total_revenue",
                    "total_units").orderBy("rank"))


# Target groups: (name, low day bound, high day bound or None, two recovery rates).
REENGAGEMENT_GROUPS = [("At Risk", 90, 365, 0.30, 0.15), ("Churned (>1yr)", 366, None, 0.10, 0.05)]


def reengagement_opportunity(tx: DataFrame) -> DataFrame:
    """Two rows: historical revenue of at-risk and churned customers and two recovery estimates."""
    c = customer_rollup(tx)
    d = F.col("recency_days")
    aggs = []
    for i, (_, lo, hi, _, _) in enumerate(REENGAGEMENT_GROUPS):
        hit = (d >= lo) if hi is None else d.between(lo, hi)
        aggs += [F.count_if(hit).alias(f"_n{i}"), F.sum(F.when(hit, F.col("total_revenue"))).alias(f"_r{i}")]
    row = c.agg(*aggs)

    def money(x: Column) -> Column:
        return F.round(x, 2).cast("decimal(28,2)")

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("target_group"), F.col(f"_n{i}").alias("customers"),
                 money(F.col(f"_r{i}")).alias("historical_revenue"),
                 money(F.col(f"_r{i}") * F.lit(r1).cast("decimal(3,2)")).alias("estimated_recoverable_30pct"),
                 money(F.col(f"_r{i}") * F.lit(r2).cast("decimal(3,2)")).alias("estimated_recoverable_15pct"))
        for i, (name, _, _, r1, r2) in enumerate(REENGAGEMENT_GROUPS)])))


def high_value_inactive(segments: DataFrame, threshold: DataFrame, p: float = 0.75) -> DataFrame:
    """Customers silent beyond the (unclamped) churn threshold whose revenue is at or above the
    p-th percentile of the inactive customers' revenue."""
    t = threshold_or_default(threshold, clamp=False)
    inactive = segments.where(F.col("recency") > t)
    cut = exact_percentiles(inactive, "total_revenue", [p], ["cut"]).scalar()
    return (inactive.where(F.col("total_revenue").cast("double") >= cut)
            .select(*SEGMENT_COLUMNS))


def inactive_exposure(cust: DataFrame, threshold: DataFrame, hvi: DataFrame) -> DataFrame:
    """One row: count and revenue of the inactive, and of the high-value inactive."""
    t = threshold_or_default(threshold, clamp=False)
    inactive = cust.agg(F.count_if(F.col("recency") > t).alias("inactive_customers"),
                        F.coalesce(F.sum(F.when(F.col("recency") > t, F.col("total_revenue"))), F.lit(0))
                        .cast("decimal(28,4)").alias("inactive_revenue"))
    hv = hvi.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_revenue"), F.lit(0))
                 .cast("decimal(28,4)").alias("r"))
    return inactive.select("inactive_customers", "inactive_revenue",
                           hv.select("n").scalar().alias("high_value_customers"),
                           hv.select("r").scalar().alias("high_value_revenue"))


def leakage_summary(tx: DataFrame, cust: DataFrame, threshold: DataFrame) -> DataFrame:
    """One row: revenue, inactive and churned customers, annual leakage from elapsed days / 30."""
    t = threshold_or_default(threshold, clamp=False)
    months = tx.agg((elapsed_days(F.min("invoice_date"), F.max("invoice_date")) / 30.0)
                    .alias("m")).scalar()
    row = cust.agg(F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
                   F.count(F.lit(1)).alias("_n"),
                   F.count_if(F.col("recency") > t).alias("inactive_customers"),
                   F.coalesce(F.sum(F.when(F.col("recency") > t, F.col("total_revenue"))), F.lit(0))
                   .cast("decimal(28,4)").alias("inactive_revenue"),
                   F.count_if(F.col("recency") > 365).alias("churned_customers"))
    avg = F.try_divide(F.col("total_revenue").cast("double"), F.col("_n") * months)
    leak = F.col("churned_customers") * avg * 12
    return row.select("total_revenue", "inactive_customers", "inactive_revenue", "churned_customers",
                      leak.alias("annual_leakage"),
                      (F.try_divide(leak, F.col("total_revenue").cast("double")) * 100).alias("leakage_pct"))


def reengagement_targets(hvi: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("total_revenue").desc()] + id_order()
    return (hvi.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "customer_id", "total_revenue", "total_orders", "avg_order_value",
                    "recency", "country").orderBy("rank"))


def high_value_inactive_histogram(hvi: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(hvi, "total_revenue", bins)


def product_returns(raw: DataFrame) -> DataFrame:
    """Per stock code: units and revenue sold against units and value cancelled, and the return rate.

    Both sides cover the same trade: lines of identified customers with a
    description and a positive price, repeats counted once, very large orders
    included.  Sales have a positive quantity; cancellations have an invoice
    starting with an upper-case `C` and take units back (negative quantity).
    The repeat check only looks at a row's own values, so the filters run
    before the de-duplication.  Both sides are aggregated to one row per stock
    code before the full join, so the join is bounded by the number of
    products.  `return_rate_pct` is cancelled units over sold units (null when
    nothing was sold).
    """
    tx = valid_distinct_lines(raw).withColumn("stock_code", strip_ws("stock_code")).transform(add_revenue)
    identified = F.col("customer_id").isNotNull() & F.col("description").isNotNull() & (F.col("price") > 0)
    cancels = (raw.where(is_cancellation() & (F.col("quantity") < 0) & identified)
               .select(*SOURCE_COLUMNS).dropDuplicates()
               .groupBy(strip_ws("stock_code").alias("stock_code"))
               .agg(F.count(F.lit(1)).alias("cancelled_lines"),
                    (-F.sum("quantity")).cast("long").alias("cancelled_units"),
                    (-F.sum(F.col("quantity") * F.col("price"))).cast("decimal(28,4)").alias("cancelled_value")))
    sold = (tx.groupBy("stock_code")
            .agg(F.sum("quantity").cast("long").alias("sold_units"),
                 F.sum("revenue").cast("decimal(28,4)").alias("sold_revenue")))
    zero_money = F.lit(0).cast("decimal(28,4)")
    joined = sold.join(cancels, "stock_code", "full")
    return (joined.select(
                "stock_code",
                F.coalesce("sold_units", F.lit(0).cast("long")).alias("sold_units"),
                F.coalesce("sold_revenue", zero_money).alias("sold_revenue"),
                F.coalesce("cancelled_lines", F.lit(0).cast("long")).alias("cancelled_lines"),
                F.coalesce("cancelled_units", F.lit(0).cast("long")).alias("cancelled_units"),
                F.coalesce("cancelled_value", zero_money).alias("cancelled_value"))
            .withColumn("return_rate_pct", pct("cancelled_units", "sold_units", 2))
            .orderBy(F.col("cancelled_value").desc(), "stock_code"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_BY_STATUS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
s AS (SELECT *, CASE WHEN recency_days <= 30 THEN 'Active (≤30d)' WHEN recency_days <= 90 THEN 'At Risk'
                     WHEN recency_days <= 365 THEN 'Inactive' ELSE 'Churned (>1yr)' END AS status FROM custx)
SELECT status, count(*) AS customers, round(sum(total_revenue), 2)::DECIMAL(28,2) AS total_revenue,
       round(sum(total_revenue) / count(*), 2)::DECIMAL(28,2) AS avg_revenue,
       floor(sum(recency_days) / count(*))::BIGINT AS avg_days_since_last_purchase,
       round(sum(total_revenue)::DECIMAL(38,10) * 100 / (SELECT sum(total_revenue) FROM s), 1)::DOUBLE AS revenue_pct
FROM s GROUP BY status
"""

ANNUAL_REVENUE_LOSS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
m AS (SELECT (year(r) * 12 + month(r)) - (year(r_first) * 12 + month(r_first)) AS months FROM ref),
a AS (SELECT sum(total_revenue) AS rev, count(*) AS n, count(*) FILTER (WHERE recency_days > 365) AS churned
      FROM custx)
SELECT CASE WHEN months > 0 THEN (rev::DECIMAL(38,6) / (n * months))::DOUBLE END
         AS avg_monthly_revenue_per_customer,
       churned AS churned_customers,
       CASE WHEN months > 0 THEN round(rev::DECIMAL(38,6) * churned * 12 / (n * months), 2)::DOUBLE END
         AS estimated_annual_revenue_loss
FROM a, m
"""

MONTHLY_REVENUE_BY_STATUS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
s AS (SELECT customer_id, CASE WHEN recency_days <= 90 THEN 'Active' ELSE 'Inactive/Churned' END AS status FROM custx)
SELECT order_month, status, count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue
FROM tx JOIN s USING (customer_id) GROUP BY 1, 2
"""

PRODUCTS_AT_RISK_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
g AS (SELECT description, stock_code, count(DISTINCT customer_id) AS at_risk_customers,
             CAST(sum(revenue) AS DECIMAL(28,4)) AS total_revenue, sum(quantity)::BIGINT AS total_units
      FROM tx WHERE customer_id IN (SELECT customer_id FROM custx WHERE recency_days BETWEEN 90 AND 365)
      GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_revenue DESC, description, stock_code)::INT AS rank,
                      description, stock_code, at_risk_customers, total_revenue, total_units FROM g)
WHERE rank <= 20 ORDER BY rank
"""

REENGAGEMENT_OPPORTUNITY_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
grp AS (SELECT * FROM (VALUES ('At Risk', 90, 365, 0.30, 0.15), ('Churned (>1yr)', 366, 1000000000, 0.10, 0.05))
        v(target_group, lo, hi, r1, r2))
SELECT target_group, count(custx.customer_id) AS customers,
       round(sum(total_revenue), 2)::DECIMAL(28,2) AS historical_revenue,
       round(sum(total_revenue) * r1::DECIMAL(3,2), 2)::DECIMAL(28,2) AS estimated_recoverable_30pct,
       round(sum(total_revenue) * r2::DECIMAL(3,2), 2)::DECIMAL(28,2) AS estimated_recoverable_15pct
FROM grp LEFT JOIN custx ON recency_days BETWEEN lo AND hi
GROUP BY target_group, r1, r2
"""

_HVI_CTES = """
o AS (SELECT customer_id, invoice, min(invoice_date) AS od FROM tx WHERE invoice IS NOT NULL GROUP BY 1, 2),
g AS (SELECT od, lag(od) OVER (PARTITION BY customer_id ORDER BY od, invoice) AS pd FROM o),
thr AS (SELECT coalesce(floor(2 * avg(floor((epoch_us(od) - epoch_us(pd)) / 86400000000)))::BIGINT, 90) AS t
        FROM g WHERE pd IS NOT NULL),
inact AS (SELECT custx.* FROM custx, thr WHERE recency > t),
p75 AS (SELECT quantile_cont(total_revenue::DOUBLE, 0.75) AS cut FROM inact),
hvi AS (SELECT inact.* FROM inact, p75 WHERE total_revenue::DOUBLE >= cut)
"""

INACTIVE_EXPOSURE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_HVI_CTES}
SELECT (SELECT count(*) FROM inact) AS inactive_customers,
       (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(28,4)) FROM inact) AS inactive_revenue,
       (SELECT count(*) FROM hvi) AS high_value_customers,
       (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(28,4)) FROM hvi) AS high_value_revenue
"""

REENGAGEMENT_TARGETS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_HVI_CTES}
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id)::INT AS rank,
                      customer_id, total_revenue, total_orders, avg_order_value, recency, country FROM hvi)
WHERE rank <= 15 ORDER BY rank
"""

LEAKAGE_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_HVI_CTES},
m AS (SELECT floor((epoch_us(r) - epoch_us(r_first)) / 86400000000) / 30.0 AS months FROM ref),
a AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,4)) AS total_revenue, count(*) AS n,
             count(*) FILTER (WHERE recency > 365) AS churned_customers FROM custx)
SELECT total_revenue, (SELECT count(*) FROM inact) AS inactive_customers,
       (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(28,4)) FROM inact) AS inactive_revenue,
       churned_customers,
       CASE WHEN n * months > 0 THEN churned_customers * (total_revenue::DOUBLE / (n * months)) * 12 END
         AS annual_leakage,
       CASE WHEN n * months > 0 AND total_revenue <> 0
            THEN churned_customers * (total_revenue::DOUBLE / (n * months)) * 12 / total_revenue::DOUBLE * 100 END
         AS leakage_pct
FROM a, m
"""

LOST_HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
cut AS (SELECT quantile_cont(total_revenue::DOUBLE, 0.75) AS p FROM custx),
sc AS (SELECT customer_id,
              ntile(5) OVER (ORDER BY recency_days DESC, length(customer_id), customer_id) AS r_score,
              ntile(5) OVER (ORDER BY total_orders, length(customer_id), customer_id) AS f_score,
              ntile(5) OVER (ORDER BY total_revenue, length(customer_id), customer_id) AS m_score FROM custx),
seg AS (SELECT customer_id, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
     WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
     WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent'
     WHEN r_score >= 3 AND f_score <= 2 AND m_score >= 3 THEN 'Potential Loyalists'
     WHEN r_score = 2 AND f_score >= 2 THEN 'At Risk'
     WHEN r_score <= 2 AND f_score >= 3 THEN 'Cant Lose Them'
     WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
     WHEN r_score + f_score + m_score <= 5 THEN 'Hibernating'
     ELSE 'Needs Attention' END AS segment FROM sc),
top AS (SELECT row_number() OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id)::INT AS rank, custx.*
        FROM custx, cut WHERE recency_days > 90 AND total_revenue::DOUBLE >= p)
SELECT rank, top.customer_id, country,
       CASE WHEN top.customer_id IN (SELECT customer_id FROM customer_accounts) THEN seg.segment END AS rfm_segment,
       total_revenue, total_orders, recency_days AS days_since_last,
       CASE WHEN recency_days > 365 THEN 'Churned (>1yr)' ELSE 'Inactive' END AS status
FROM top LEFT JOIN seg USING (customer_id) WHERE rank <= 30 ORDER BY rank
"""

PRODUCT_RETURNS_SQL = f"""
WITH {CLEAN_LINES_CTES},
c AS (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
      FROM invoice_lines WHERE coalesce(starts_with(invoice, 'C'), false) AND quantity < 0
        AND customer_id IS NOT NULL AND description IS NOT NULL AND price > 0),
cg AS (SELECT trim(stock_code, {SQL_WHITESPACE}) AS stock_code, count(*) AS cancelled_lines,
              (-sum(quantity))::BIGINT AS cancelled_units,
              CAST(-sum(quantity * price) AS DECIMAL(28,4)) AS cancelled_value
       FROM c GROUP BY 1),
sg AS (SELECT trim(stock_code, {SQL_WHITESPACE}) AS stock_code, sum(quantity)::BIGINT AS sold_units,
              CAST(sum(quantity * price) AS DECIMAL(28,4)) AS sold_revenue
       FROM s6 GROUP BY 1)
SELECT coalesce(sg.stock_code, cg.stock_code) AS stock_code,
       coalesce(sold_units, 0) AS sold_units, coalesce(sold_revenue, 0) AS sold_revenue,
       coalesce(cancelled_lines, 0) AS cancelled_lines, coalesce(cancelled_units, 0) AS cancelled_units,
       coalesce(cancelled_value, 0) AS cancelled_value,
       round(coalesce(cancelled_units, 0)::DECIMAL(38,10) * 100 / nullif(sold_units, 0), 2)::DOUBLE
         AS return_rate_pct
FROM sg FULL JOIN cg ON sg.stock_code = cg.stock_code
"""
