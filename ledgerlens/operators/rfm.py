"""RFM (recency, frequency, monetary) scoring and segmentation.

Two scorings are provided:

* ``ntile`` (warehouse variant): recency in calendar days; scores are equal-count
  tiles of the customers ordered by recency descending, frequency ascending
  and monetary ascending, SQL NTILE style (the first n mod 5 tiles are one
  larger);
* ``quantile`` (notebook variant): recency in whole 24-hour periods; the
  recency score comes from value quintiles (ties share a score), frequency
  and monetary scores from rank quintiles.

Ties are always broken by customer_id ascending, shorter text first, so that
scores do not depend on partitioning.  The customers are not sorted: only the
keys at which one score ends are looked up (`functions.selection`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rollups import CUSTOMER_CTES

from ledgerlens.functions.columns import id_keys, id_order, mean_money, pct
from ledgerlens.functions.ranking import ntile_of_rank, value_bucket, with_global_rank
from ledgerlens.functions.selection import add_buckets, quantile_ends, tile_ends
from ledgerlens.operators.rollups import customer_rollup

# The nine segment labels and their rules, first match wins.
SEGMENTS = ["Champions", "Loyal", "Recent", "Potential Loyalists", "At Risk",
            "Cant Lose Them", "Lost", "Hibernating", "Needs Attention"]


def rfm_segment(r: str | Column = "r_score", f: str | Column = "f_score",
                m: str | Column = "m_score") -> Column:
    """Segment label of a score triple (first matching rule)."""
    r, f, m = (F.col(c) if isinstance(c, str) else c for c in (r, f, m))
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal")
            .when((r >= 4) & (f <= 2), "Recent")
            .when((r >= 3) & (f <= 2) & (m >= 3), "Potential Loyalists")
            .when((r == 2) & (f >= 2), "At Risk")
            .when((r <= 2) & (f >= 3), "Cant Lose Them")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
            .when(r + f + m <= 5, "Hibernating")
            .otherwise("Needs Attention"))


def rfm_code(r: str = "r_score", f: str = "f_score", m: str = "m_score") -> tuple[Column, Column]:
    """(three-digit code as text, r + f + m)."""
    code = F.concat(F.col(r).cast("string"), F.col(f).cast("string"), F.col(m).cast("string"))
    return code, (F.col(r) + F.col(f) + F.col(m)).cast("int")


def rfm_base_calendar(tx: DataFrame) -> DataFrame:
    """Per customer: country, recency in calendar days, frequency and monetary."""
    return customer_rollup(tx).select(
        "customer_id", "country", F.col("recency_days").alias("recency"),
        F.col("total_orders").alias("frequency"), F.col("total_revenue").alias("monetary"))


def rfm_base_elapsed(cust: DataFrame) -> DataFrame:
    """From customer metrics: recency in whole 24-hour periods, frequency and monetary."""
    return cust.select("customer_id", "recency", F.col("total_orders").alias("frequency"),
                       F.col("total_revenue").alias("monetary"))


def rfm_scores_ntile(base: DataFrame) -> DataFrame:
    """Add r/f/m scores as NTILE(5) over three global orders of the customers."""
    return add_buckets(base, {"r_score": [-F.col("recency"), *id_keys()], "f_score": [F.col("frequency"), *id_keys()],
                              "m_score": [F.col("monetary"), *id_keys()]}, tile_ends(5))


def rfm_scores_quantile(base: DataFrame) -> DataFrame:
    """Recency score from value quintiles (5 = most recent), f and m from rank quintiles."""
    scored = add_buckets(base, {"f_score": [F.col("frequency"), *id_keys()], "m_score": [F.col("monetary"), *id_keys()]}, quantile_ends(5))
    # Recency is a whole number of days, so the exact `percentile` aggregate
    # holds at most one counter per day of history.
    edges_row = scored.agg(*[F.percentile(F.col("recency").cast("double"), q / 5).alias(f"e{q}")
                             for q in range(1, 5)])
    edges = [edges_row.select(f"e{q}").scalar() for q in range(1, 5)]
    return scored.withColumn("r_score", (6 - value_bucket(F.col("recency"), edges)).cast("int"))


def rfm_table_ntile(tx: DataFrame) -> DataFrame:
    """Per customer: country, recency, frequency, monetary, scores, code, total and segment."""
    scored = rfm_scores_ntile(rfm_base_calendar(tx))
    code, total = rfm_code()
    return scored.select(
        "customer_id", "country", F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(28,4)").alias("monetary"),
        "r_score", "f_score", "m_score", code.alias("rfm_code"), total.alias("rfm_total"),
        rfm_segment().alias("segment"))


def rfm_table_quantile(cust: DataFrame) -> DataFrame:
    """The notebook scoring over customer metrics (see the module docstring)."""
    scored = rfm_scores_quantile(rfm_base_elapsed(cust))
    code, total = rfm_code()
    return scored.select(
        "customer_id", F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(28,4)").alias("monetary"),
        "r_score", "f_score", "m_score", code.alias("rfm_score"), total.alias("rfm_total"),
        rfm_segment().alias("segment"))


def _share_of_all(value: str) -> Column:
    """Sum of `value` over all rows of a small grouped result (segments, statuses)."""
    return F.sum(value).over(Window.partitionBy())


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per NTILE segment: customers, truncated mean recency and frequency, revenue and share.

    Works on the nine-row grouped result, so the grand-total window is tiny.
    """
    g = (rfm.groupBy("segment")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.sum("recency").alias("_rec"), F.sum("frequency").alias("_freq"),
              F.sum("monetary").alias("_rev")))
    return g.select(
        "segment", "customers",
        F.floor(F.col("_rec") / F.col("customers")).cast("long").alias("avg_recency"),
        F.floor(F.col("_freq") / F.col("customers")).cast("long").alias("avg_frequency"),
        F.round(F.col("_rev"), 2).cast("decimal(28,2)").alias("total_revenue"),
        mean_money("_rev", "customers").alias("avg_revenue"),
        pct(F.col("_rev"), _share_of_all("_rev"), 1).alias("revenue_pct"),
    ).orderBy(F.col("total_revenue").desc(), "segment")


def rfm_segment_summary_quantile(rfm_q: DataFrame) -> DataFrame:
    """Per quantile segment: customers, mean recency and frequency, revenue and share (half to even)."""
    g = (rfm_q.groupBy("segment")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.avg(F.col("recency").cast("double")).alias("avg_recency"),
              F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
              F.sum("monetary").cast("decimal(28,4)").alias("total_revenue")))
    return g.select("segment", "customers", "avg_recency", "avg_frequency", "total_revenue",
                    pct(F.col("total_revenue"), _share_of_all("total_revenue"), 1,
                        half_even=True).alias("revenue_pct")
                    ).orderBy(F.col("total_revenue").desc(), "segment")


def rfm_segment_distribution(rfm_q: DataFrame) -> DataFrame:
    """Customers and share of customers per segment, largest first."""
    g = rfm_q.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return (g.select("segment", "customers",
                     (F.col("customers") * 100.0 / _share_of_all("customers")).alias("customer_pct"))
            .orderBy(F.col("customers").desc(), "segment"))


def rfm_points(rfm_q: DataFrame) -> DataFrame:
    """Per customer: recency, frequency, ln(1 + monetary) and segment."""
    return rfm_q.select("customer_id", "recency", "frequency",
                        F.log1p(F.col("monetary").cast("double")).alias("log_monetary"), "segment")


def top_segments(summary_q: DataFrame, n: int = 3) -> DataFrame:
    """The n quantile segments with the most revenue (ties by segment); at most nine rows in."""
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("segment").asc())
    return (summary_q.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("rank", "segment", "customers", "total_revenue", "revenue_pct"))


def revenue_risk_by_segment(rfm: DataFrame, churn_days: int = 90) -> DataFrame:
    """Per NTILE segment: customers and revenue in total and among those silent over churn_days."""
    silent = F.col("recency") > churn_days
    g = (rfm.groupBy("segment")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.sum("monetary").cast("decimal(28,4)").alias("total_revenue"),
              F.count_if(silent).alias("at_risk_customers"),
              F.coalesce(F.sum(F.when(silent, F.col("monetary"))), F.lit(0))
              .cast("decimal(28,4)").alias("at_risk_revenue")))
    return g.withColumn("at_risk_revenue_pct",
                        F.try_divide(F.col("at_risk_revenue").cast("double") * 100,
                                     F.col("total_revenue").cast("double")))


def _customers_at_month_ends(tx: DataFrame) -> DataFrame:
    """Per customer and month with sales, from their first one on: last purchase, orders and revenue so far."""
    first_seen = (tx.where(F.col("invoice").isNotNull()).groupBy("customer_id", "invoice").agg(F.min("order_month").alias("order_month"))
                  .groupBy("customer_id", "order_month").agg(F.count(F.lit(1)).alias("orders")))
    bought = (tx.groupBy("customer_id", "order_month").agg(F.sum("revenue").alias("revenue"), F.max("invoice_date").alias("last"))
              .join(first_seen, ["customer_id", "order_month"], "left"))
    # A customer has at most one row per month, and history has few months.
    months = Window.partitionBy("customer_id").orderBy("order_month")
    all_months = tx.agg(F.collect_set("order_month")).scalar()
    return (bought.select("customer_id", "order_month", F.lead("order_month").over(months).alias("until"),
                          F.to_date(F.max("last").over(months)).alias("last_day"),
                          F.coalesce(F.sum("orders").over(months), F.lit(0)).alias("frequency"),
                          F.sum("revenue").over(months).alias("monetary"), all_months.alias("months"))
            .withColumn("month", F.explode(F.filter("months", lambda m: (m >= F.col("order_month"))
                                                    & (F.col("until").isNull() | (m < F.col("until"))))))
            .select("customer_id", "month", "last_day", "frequency", "monetary"))


def rfm_segment_history(tx: DataFrame) -> DataFrame:
    """Dated periods of each customer's NTILE segment, scored at the end of every month with sales.

    Every month is scored as if later lines did not exist.  A period runs from
    `valid_from` to `valid_to` (months, both included); the current one has no
    end.  As in the single scoring, ranks are global, here on (month, measure,
    customer id), less each month's offset.
    """
    scored, per_month = _customers_at_month_ends(tx), None
    # The longest silence has the earliest last day.
    for name, measure in (("r_score", "last_day"), ("f_score", "frequency"), ("m_score", "monetary")):
        ranked = with_global_rank(scored, [F.col("month").asc(), F.col(measure).asc()] + id_order(), rank_col="_rank")
        if per_month is None:
            # One row per month.
            before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
            per_month = (ranked.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
                         .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))))
        scored = (ranked.join(F.broadcast(per_month), "month")
                  .withColumn(name, ntile_of_rank(F.col("_rank") - F.col("_off"), F.col("_n"), 5)).drop("_rank", "_n", "_off"))
    own = Window.partitionBy("customer_id").orderBy("month")
    labelled = scored.select("customer_id", "month", rfm_segment().alias("segment"))
    changed = F.coalesce((F.lag("segment").over(own) != F.col("segment")).cast("int"), F.lit(0))
    latest = per_month.agg(F.max("month")).scalar()
    return (labelled.withColumn("changed", changed).withColumn("period", F.sum("changed").over(own))
            .groupBy("customer_id", "period", "segment").agg(F.min("month").alias("valid_from"), F.max("month").alias("_last"))
            .select("customer_id", "valid_from", F.when(F.col("_last") < latest, F.col("_last")).alias("valid_to"), "segment"))


def refresh_rfm_segments(accounts: DataFrame, rfm: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """New snapshot of the customer accounts with current segments written in.

    Accounts whose customer_id has a current segment get it (every account
    sharing that id gets the same one) and `segment_updated_at` = `updated_at`
    (default: the run's current timestamp); the others keep both values.
    A left join on customer_id; the segment table has one row per customer.
    """
    stamp = updated_at if updated_at is not None else F.localtimestamp()
    seg = rfm.select("customer_id", F.col("segment").alias("_new_segment"))
    joined = accounts.join(seg, "customer_id", "left")
    changed = F.col("_new_segment").isNotNull()
    return joined.select(
        "customer_key", "customer_id", "country_key",
        F.when(changed, F.col("_new_segment")).otherwise(F.col("rfm_segment")).alias("rfm_segment"),
        F.when(changed, stamp.cast("timestamp_ntz")).otherwise(F.col("segment_updated_at"))
        .alias("segment_updated_at"),
        "created_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SEGMENT_CASE = """CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
     WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
     WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent'
     WHEN r_score >= 3 AND f_score <= 2 AND m_score >= 3 THEN 'Potential Loyalists'
     WHEN r_score = 2 AND f_score >= 2 THEN 'At Risk'
     WHEN r_score <= 2 AND f_score >= 3 THEN 'Cant Lose Them'
     WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
     WHEN r_score + f_score + m_score <= 5 THEN 'Hibernating'
     ELSE 'Needs Attention' END"""

_RFM_NTILE = f"""
sc AS (SELECT customer_id, country, recency_days AS recency, total_orders AS frequency, total_revenue AS monetary,
              ntile(5) OVER (ORDER BY recency_days DESC, length(customer_id), customer_id)::INT AS r_score,
              ntile(5) OVER (ORDER BY total_orders, length(customer_id), customer_id)::INT AS f_score,
              ntile(5) OVER (ORDER BY total_revenue, length(customer_id), customer_id)::INT AS m_score
       FROM custx),
rfm AS (SELECT customer_id, country, recency::INT AS recency, frequency::BIGINT AS frequency,
               monetary::DECIMAL(28,4) AS monetary, r_score, f_score, m_score,
               r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code,
               (r_score + f_score + m_score)::INT AS rfm_total, {_SEGMENT_CASE} AS segment FROM sc)
"""

RFM_TABLE_NTILE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_NTILE}
SELECT * FROM rfm
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_NTILE}
SELECT segment, count(*) AS customers, floor(sum(recency) / count(*))::BIGINT AS avg_recency,
       floor(sum(frequency) / count(*))::BIGINT AS avg_frequency,
       round(sum(monetary), 2)::DECIMAL(28,2) AS total_revenue,
       round(sum(monetary) / count(*), 2)::DECIMAL(28,2) AS avg_revenue,
       round(sum(monetary)::DECIMAL(38,10) * 100 / (SELECT sum(monetary) FROM rfm), 1)::DOUBLE AS revenue_pct
FROM rfm GROUP BY segment ORDER BY total_revenue DESC
"""

REVENUE_RISK_BY_SEGMENT_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_NTILE}
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(28,4)) AS total_revenue,
       count(*) FILTER (WHERE recency > 90) AS at_risk_customers,
       CAST(coalesce(sum(monetary) FILTER (WHERE recency > 90), 0) AS DECIMAL(28,4)) AS at_risk_revenue,
       CASE WHEN sum(monetary) <> 0 THEN coalesce(sum(monetary) FILTER (WHERE recency > 90), 0)::DOUBLE * 100
            / sum(monetary)::DOUBLE END AS at_risk_revenue_pct
FROM rfm GROUP BY segment
"""

RFM_SEGMENT_HISTORY_SQL = f"""
WITH {CLEAN_LINES_CTES},
months AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month FROM tx),
so_far AS (SELECT month, customer_id, max(invoice_date)::DATE AS last_day, count(DISTINCT invoice) AS frequency,
                  sum(revenue) AS monetary
           FROM tx JOIN months ON strftime(invoice_date, '%Y-%m') <= month GROUP BY 1, 2),
sc AS (SELECT month, customer_id,
              ntile(5) OVER (PARTITION BY month ORDER BY last_day, length(customer_id), customer_id) AS r_score,
              ntile(5) OVER (PARTITION BY month ORDER BY frequency, length(customer_id), customer_id) AS f_score,
              ntile(5) OVER (PARTITION BY month ORDER BY monetary, length(customer_id), customer_id) AS m_score
       FROM so_far),
seg AS (SELECT month, customer_id, {_SEGMENT_CASE} AS segment FROM sc),
runs AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month)
                   - row_number() OVER (PARTITION BY customer_id, segment ORDER BY month) AS run FROM seg)
SELECT customer_id, min(month) AS valid_from,
       CASE WHEN max(month) < (SELECT max(month) FROM months) THEN max(month) END AS valid_to, segment
FROM runs GROUP BY customer_id, segment, run
"""

_RFM_QUANTILE = f"""
qe AS (SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS e, count(*) AS n FROM custx),
qr AS (SELECT customer_id, recency, total_orders AS frequency, total_revenue AS monetary,
              (5 - (recency > e[1])::INT - (recency > e[2])::INT - (recency > e[3])::INT
                 - (recency > e[4])::INT)::INT AS r_score,
              row_number() OVER (ORDER BY total_orders, length(customer_id), customer_id) AS fr,
              row_number() OVER (ORDER BY total_revenue, length(customer_id), customer_id) AS mr, n
       FROM custx, qe),
qs AS (SELECT *, (1 + ((n - 1) * 1 < (fr - 1) * 5)::INT + ((n - 1) * 2 < (fr - 1) * 5)::INT
                  + ((n - 1) * 3 < (fr - 1) * 5)::INT + ((n - 1) * 4 < (fr - 1) * 5)::INT)::INT AS f_score,
                 (1 + ((n - 1) * 1 < (mr - 1) * 5)::INT + ((n - 1) * 2 < (mr - 1) * 5)::INT
                  + ((n - 1) * 3 < (mr - 1) * 5)::INT + ((n - 1) * 4 < (mr - 1) * 5)::INT)::INT AS m_score
       FROM qr),
rq AS (SELECT customer_id, recency::INT AS recency, frequency::BIGINT AS frequency,
              monetary::DECIMAL(28,4) AS monetary, r_score, f_score, m_score,
              r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_score,
              (r_score + f_score + m_score)::INT AS rfm_total, {_SEGMENT_CASE} AS segment FROM qs)
"""

RFM_TABLE_QUANTILE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_QUANTILE}
SELECT * FROM rq
"""

RFM_SEGMENT_SUMMARY_QUANTILE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_QUANTILE}
SELECT segment, count(*) AS customers, avg(recency::DOUBLE) AS avg_recency, avg(frequency::DOUBLE) AS avg_frequency,
       CAST(sum(monetary) AS DECIMAL(28,4)) AS total_revenue,
       round_even(sum(monetary)::DECIMAL(38,10) * 100 / (SELECT sum(monetary) FROM rq), 1)::DOUBLE AS revenue_pct
FROM rq GROUP BY segment
"""

RFM_SEGMENT_DISTRIBUTION_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_QUANTILE}
SELECT segment, count(*) AS customers, count(*) * 100.0 / (SELECT count(*) FROM rq) AS customer_pct
FROM rq GROUP BY segment
"""

RFM_POINTS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_QUANTILE}
SELECT customer_id, recency, frequency, ln(1 + monetary::DOUBLE) AS log_monetary, segment FROM rq
"""

TOP_SEGMENTS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_RFM_QUANTILE},
s AS (SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(28,4)) AS total_revenue,
             round_even(sum(monetary)::DECIMAL(38,10) * 100 / (SELECT sum(monetary) FROM rq), 1)::DOUBLE
               AS revenue_pct FROM rq GROUP BY segment)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_revenue DESC, segment)::INT AS rank, segment, customers,
                      total_revenue, revenue_pct FROM s) WHERE rank <= 3 ORDER BY rank
"""
