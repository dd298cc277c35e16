"""Cohort retention: a customer's cohort is the month of their first clean line.

Two indexes are offered.  `cohort_retention` and `cohort_pivot` count true
calendar months since the cohort month.  The `_30d` family divides the days
between month starts by 30, so two months can share an index (kept for
compatibility with reports built on that convention).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES

from ledgerlens.functions.columns import pct
from ledgerlens.operators.rollups import customer_months


def _month_no(label: Column) -> Column:
    """year * 12 + month of a 'yyyy-MM' label."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def _month_start(label: Column) -> Column:
    return F.to_date(F.concat(label, F.lit("-01")))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Long table: cohort, its size, calendar month index, active customers and retention %."""
    cm = customer_months(tx).withColumn(
        "month_index", (_month_no(F.col("order_month")) - _month_no(F.col("cohort_month"))).cast("int"))
    cells = (cm.groupBy("cohort_month", "month_index")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "cohort_size", "month_index", "active_customers",
                    pct("active_customers", "cohort_size", 1).alias("retention_pct"))
            .orderBy("cohort_month", "month_index"))


def home_country(tx: DataFrame) -> DataFrame:
    """One row per customer: the country of the customer's earliest line (ties by invoice, then country).

    The same rule as the customer metrics' country, found with a partially
    aggregated `min` over (invoice_date, invoice, country) per customer.
    """
    return (tx.groupBy("customer_id")
            .agg(F.min(F.struct("invoice_date", "invoice", "country")).alias("_first"))
            .select("customer_id", F.col("_first.country").alias("country")))


def cohort_retention_by_country(tx: DataFrame) -> DataFrame:
    """The long cohort table split by home country: per country, cohort and calendar month index,
    the cohort's size, active customers and retention %.

    Customer-months (at most one row per customer and month) are joined to
    the one-row-per-customer home country on the customer id, so neither side
    of the join grows with a customer's number of lines.
    """
    cm = (customer_months(tx).join(home_country(tx), "customer_id")
          .withColumn("month_index",
                      (_month_no(F.col("order_month")) - _month_no(F.col("cohort_month"))).cast("int")))
    cells = (cm.groupBy("country", "cohort_month", "month_index")
             .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("country", "cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("country", "cohort_month", "cohort_size", "month_index", "active_customers",
                    pct("active_customers", "cohort_size", 1).alias("retention_pct"))
            .orderBy("country", "cohort_month", "month_index"))


def cohort_pivot(retention: DataFrame, months: int = 12) -> DataFrame:
    """One row per cohort (returning customers or not) with retention for months 1..`months`."""
    return (retention.groupBy("cohort_month")
            .agg(F.max("cohort_size").alias("cohort_size"),
                 *[F.max(F.when(F.col("month_index") == k, F.col("retention_pct"))).alias(f"month_{k}")
                   for k in range(1, months + 1)])
            .orderBy("cohort_month"))


def cohort_counts_30d(tx: DataFrame) -> DataFrame:
    """Distinct customers per cohort and index = days between month starts // 30."""
    cm = customer_months(tx).withColumn(
        "cohort_index",
        F.floor(F.datediff(_month_start(F.col("order_month")), _month_start(F.col("cohort_month")))
                / 30).cast("int"))
    return (cm.groupBy("cohort_month", "cohort_index")
            .agg(F.count_distinct("customer_id").alias("customers"))
            .orderBy("cohort_month", "cohort_index"))


def cohort_matrix_30d(counts: DataFrame) -> DataFrame:
    """Every cohort x every index observed anywhere: round(customers / size, 3, half even) x 100.

    Cohorts and indexes are both bounded by the months of history; the list
    of observed indexes is one small array that each cohort row explodes.
    """
    sizes = (counts.groupBy("cohort_month")
             .agg(F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).alias("cohort_size")))
    indexes = counts.agg(F.array_sort(F.collect_set("cohort_index"))).scalar()
    grid = sizes.select("cohort_month", "cohort_size", F.explode(indexes).alias("cohort_index"))
    cells = grid.join(counts, ["cohort_month", "cohort_index"], "left")
    share = pct("customers", "cohort_size", 1, half_even=True)
    return (cells.select("cohort_month", "cohort_index", share.alias("retention_pct"))
            .orderBy("cohort_month", "cohort_index"))


def cohort_matrix_wide(matrix: DataFrame) -> DataFrame:
    """Wide form of the 30-day matrix: cohort first, then one column per index in ascending order."""
    idx = [r[0] for r in matrix.select("cohort_index").distinct().orderBy("cohort_index").collect()]
    return (matrix.groupBy("cohort_month")
            .pivot("cohort_index", idx).agg(F.first("retention_pct"))
            .orderBy("cohort_month"))


def retention_curve(matrix: DataFrame, periods: int = 12) -> DataFrame:
    """Unweighted mean of non-null cells for the first `periods` observed indexes above 0."""
    g = (matrix.where(F.col("cohort_index") > 0)
         .groupBy("cohort_index").agg(F.avg("retention_pct").alias("avg_retention_pct")))
    return g.orderBy("cohort_index").limit(periods)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COHORT_CTES = """
cm AS (SELECT DISTINCT customer_id, order_month FROM tx),
cf AS (SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
cells AS (SELECT cohort_month,
                 ((left(order_month, 4)::INT * 12 + right(order_month, 2)::INT)
                  - (left(cohort_month, 4)::INT * 12 + right(cohort_month, 2)::INT))::INT AS month_index,
                 count(*) AS active_customers FROM cf GROUP BY 1, 2),
cr AS (SELECT cohort_month, max(active_customers) FILTER (WHERE month_index = 0)
                            OVER (PARTITION BY cohort_month) AS cohort_size,
              month_index, active_customers FROM cells),
crp AS (SELECT *, round(active_customers::DECIMAL(38,10) * 100 / cohort_size, 1)::DOUBLE AS retention_pct FROM cr),
c30 AS (SELECT cohort_month,
               floor(date_diff('day', (cohort_month || '-01')::DATE, (order_month || '-01')::DATE) / 30)::INT
                 AS cohort_index,
               count(DISTINCT customer_id) AS customers FROM cf GROUP BY 1, 2),
m30 AS (SELECT s.cohort_month, i.cohort_index,
               (round_even(c30.customers::DECIMAL(38,10) / s.cohort_size, 3) * 100)::DOUBLE AS retention_pct
        FROM (SELECT cohort_month, max(customers) FILTER (WHERE cohort_index = 0) AS cohort_size
              FROM c30 GROUP BY 1) s
        CROSS JOIN (SELECT DISTINCT cohort_index FROM c30) i
        LEFT JOIN c30 ON c30.cohort_month = s.cohort_month AND c30.cohort_index = i.cohort_index)
"""

COHORT_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_COHORT_CTES}
SELECT cohort_month, cohort_size, month_index, active_customers, retention_pct FROM crp
"""

COHORT_PIVOT_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_COHORT_CTES}
SELECT cohort_month, max(cohort_size) AS cohort_size,
       {", ".join(f"max(retention_pct) FILTER (WHERE month_index = {k}) AS month_{k}" for k in range(1, 13))}
FROM crp GROUP BY cohort_month
"""

COHORT_COUNTS_30D_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_COHORT_CTES}
SELECT cohort_month, cohort_index, customers FROM c30
"""

COHORT_MATRIX_30D_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_COHORT_CTES}
SELECT cohort_month, cohort_index, retention_pct FROM m30
"""

RETENTION_CURVE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_COHORT_CTES}
SELECT cohort_index, avg(retention_pct) AS avg_retention_pct FROM m30 WHERE cohort_index > 0
GROUP BY cohort_index ORDER BY cohort_index LIMIT 12
"""

COHORT_RETENTION_BY_COUNTRY_SQL = f"""
WITH {CLEAN_LINES_CTES},
home AS (SELECT customer_id, arg_min(country, (invoice_date, invoice, country)) AS country
         FROM (SELECT customer_id, country, invoice_date, invoice FROM tx
               ORDER BY invoice_date, invoice NULLS FIRST, country)
         GROUP BY customer_id),
cm AS (SELECT DISTINCT customer_id, order_month FROM tx),
cf AS (SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
cells AS (SELECT home.country, cohort_month,
                 ((left(order_month, 4)::INT * 12 + right(order_month, 2)::INT)
                  - (left(cohort_month, 4)::INT * 12 + right(cohort_month, 2)::INT))::INT AS month_index,
                 count(*) AS active_customers
          FROM cf JOIN home USING (customer_id) GROUP BY 1, 2, 3),
cr AS (SELECT country, cohort_month, max(active_customers) FILTER (WHERE month_index = 0)
                                     OVER (PARTITION BY country, cohort_month) AS cohort_size,
              month_index, active_customers FROM cells)
SELECT country, cohort_month, cohort_size, month_index, active_customers,
       round(active_customers::DECIMAL(38,10) * 100 / cohort_size, 1)::DOUBLE AS retention_pct
FROM cr ORDER BY country, cohort_month, month_index
"""
