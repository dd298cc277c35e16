"""Purchase gaps, the data-derived churn threshold and recency-based customer status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rollups import CUSTOMER_CTES

from ledgerlens.functions.columns import elapsed_days, month_label, pct
from ledgerlens.functions.ranking import histogram, with_previous
from ledgerlens.operators.rollups import order_grain

# Status labels in band order.
STATUSES = ["Active (≤30d)", "At Risk", "Inactive", "Churned (>1yr)"]
DEFAULT_THRESHOLD = 90


def purchase_gaps(tx: DataFrame) -> DataFrame:
    """Per (customer_id, non-null invoice): order_date, the previous order's date and the gap.

    Orders are dated by their earliest line and ordered by (order_date,
    invoice) within a customer; gap_days counts whole 24-hour periods.  The
    previous order is found by `with_previous`, which splits a very large
    customer over several tasks.
    """
    orders = (order_grain(tx).where(F.col("invoice").isNotNull())
              .select("customer_id", "invoice", "order_date"))
    prev = with_previous(orders, keys=["customer_id"], order=["order_date", "invoice"],
                         carry=["order_date"])
    return prev.select("customer_id", "invoice", "order_date",
                       F.col("prev_order_date").alias("prev_date"),
                       elapsed_days("prev_order_date", "order_date").alias("gap_days"))


def churn_threshold(gaps: DataFrame, multiplier: float = 2) -> DataFrame:
    """One row: number of gaps, their pooled mean and floor(multiplier x mean); nulls without gaps."""
    return (gaps.where(F.col("gap_days").isNotNull())
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.avg(F.col("gap_days").cast("double")).alias("mean_gap_days"))
            .withColumn("threshold",
                        F.floor(F.col("mean_gap_days") * F.lit(float(multiplier))).cast("long")))


def threshold_or_default(threshold_row: DataFrame, clamp: bool) -> Column:
    """Scalar column: the threshold, 90 when it is null, optionally clamped to [30, 365]."""
    t = F.coalesce(threshold_row.select("threshold").scalar(), F.lit(DEFAULT_THRESHOLD))
    if clamp:
        t = F.least(F.greatest(t, F.lit(30)), F.lit(365))
    return t


def customer_status(recency: Column, threshold: Column) -> Column:
    """Right-closed recency bands: <= 30, <= threshold, <= 365, above."""
    return (F.when(recency <= 30, STATUSES[0])
            .when(recency <= threshold, STATUSES[1])
            .when(recency <= 365, STATUSES[2])
            .otherwise(STATUSES[3]))


def status_summary(segments: DataFrame) -> DataFrame:
    """All four statuses in band order: customers, revenue (0 if none), share (half to even).

    Conditional aggregates give one row; `inline` turns it into the four band
    rows, so empty bands appear without a join to a label table.
    """
    total = F.sum("total_revenue")
    aggs = [total.alias("_all")]
    for i, s in enumerate(STATUSES, start=1):
        hit = F.col("status") == s
        aggs += [F.count_if(hit).alias(f"_n{i}"),
                 F.coalesce(F.sum(F.when(hit, F.col("total_revenue"))), F.lit(0))
                 .cast("decimal(28,4)").alias(f"_r{i}")]
    row = segments.agg(*aggs)
    bands = [F.struct(F.lit(i).alias("band"), F.lit(s).alias("status"),
                      F.col(f"_n{i}").alias("customers"), F.col(f"_r{i}").alias("total_revenue"),
                      pct(F.col(f"_r{i}"), F.col("_all"), 1, half_even=True).alias("revenue_pct"))
             for i, s in enumerate(STATUSES, start=1)]
    return row.select(F.inline(F.array(*bands)))


def recency_histogram(cust: DataFrame, bins: int = 80) -> DataFrame:
    return histogram(cust, "recency", bins)



# Upper bounds (days, inclusive) of the recency bands of the monthly trend;
# a fifth band holds everything above the last one.
RECENCY_BAND_BOUNDS = (30, 90, 180, 365)
LAPSED_AFTER_DAYS = 90


def customer_recency_trend(tx: DataFrame) -> DataFrame:
    """Per calendar month: how long the customers acquired so far have been silent.

    For every month from the first to the last month with sales, the
    customers who had bought by the end of that month, with the distribution
    of their days since last purchase measured on the month's last day
    (calendar days): mean, median, counts in the bands 0-30, 31-90, 91-180,
    181-365 and over 365 days, and the share silent for over 90 days.  A
    rising share shows the customer base lapsing over time.

    Lines are first reduced to one row per customer and purchase month (a
    partially aggregated groupBy, so a customer with a large share of the
    lines becomes at most one row per month).  Each such row stands for the
    months up to the customer's next purchase month; expanding it over those
    months multiplies the rows by at most the number of months in the data,
    and the monthly statistics are then partially aggregated before the
    shuffle.  The window that finds the next purchase month sees one row per
    customer and month.
    """
    month = F.trunc(F.to_date("invoice_date"), "month")
    bought = (tx.groupBy("customer_id", month.alias("month"))
              .agg(F.max(F.to_date("invoice_date")).alias("last_bought")))
    last_month = tx.agg(F.max(month)).scalar()
    next_month = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    spans = bought.withColumn("until", F.coalesce(F.add_months(next_month, -1), last_month))
    per_month = spans.select(
        "last_bought",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rd = F.datediff(F.last_day("month"), "last_bought")
    recency = per_month.select("month", rd.alias("rd"))
    lo = 0
    bands = []
    for hi in RECENCY_BAND_BOUNDS:
        bands.append(F.count_if((F.col("rd") >= lo) & (F.col("rd") <= hi)).alias(f"days_{lo}_{hi}"))
        lo = hi + 1
    bands.append(F.count_if(F.col("rd") > RECENCY_BAND_BOUNDS[-1]).alias(f"over_{RECENCY_BAND_BOUNDS[-1]}"))
    out = recency.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("rd").cast("double")).alias("mean_recency_days"),
        F.percentile(F.col("rd").cast("double"), 0.5).alias("median_recency_days"),
        *bands,
        F.count_if(F.col("rd") > LAPSED_AFTER_DAYS).alias("_lapsed"))
    return (out.withColumn("lapsed_pct", pct("_lapsed", "customers", 2))
            .select(month_label("month").alias("month"), "customers", "mean_recency_days",
                    "median_recency_days", *[b for b in out.columns if b.startswith(("days_", "over_"))],
                    "lapsed_pct")
            .orderBy("month"))

# ---------------------------------------------------------------- reference SQL (DuckDB)

_GAP_CTES = """
o AS (SELECT customer_id, invoice, min(invoice_date) AS od FROM tx WHERE invoice IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_id, invoice, od AS order_date,
             lag(od) OVER (PARTITION BY customer_id ORDER BY od, invoice) AS prev_date FROM o),
gd AS (SELECT *, floor((epoch_us(order_date) - epoch_us(prev_date)) / 86400000000)::INT AS gap_days FROM g),
thr AS (SELECT count(gap_days) AS gaps, avg(gap_days::DOUBLE) AS mean_gap_days,
               floor(2 * avg(gap_days::DOUBLE))::BIGINT AS threshold FROM gd)
"""

PURCHASE_GAPS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_GAP_CTES}
SELECT customer_id, invoice, order_date, prev_date, gap_days FROM gd
"""

CHURN_THRESHOLD_SQL = f"""
WITH {CLEAN_LINES_CTES}, {_GAP_CTES}
SELECT gaps, mean_gap_days, threshold FROM thr
"""

STATUS_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_GAP_CTES},
st AS (SELECT total_revenue,
              CASE WHEN recency <= 30 THEN 1
                   WHEN recency <= least(greatest(coalesce(threshold, 90), 30), 365) THEN 2
                   WHEN recency <= 365 THEN 3 ELSE 4 END AS band FROM custx, thr),
bands AS (SELECT * FROM (VALUES (1, 'Active (≤30d)'), (2, 'At Risk'), (3, 'Inactive'), (4, 'Churned (>1yr)'))
          v(band, status))
SELECT bands.band::INT AS band, status, count(st.band) AS customers,
       CAST(coalesce(sum(st.total_revenue), 0) AS DECIMAL(28,4)) AS total_revenue,
       round_even(coalesce(sum(st.total_revenue), 0)::DECIMAL(38,10) * 100
                  / (SELECT sum(total_revenue) FROM custx), 1)::DOUBLE AS revenue_pct
FROM bands LEFT JOIN st USING (band) GROUP BY bands.band, status ORDER BY bands.band
"""

RECENCY_HISTOGRAM_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
rg AS (SELECT CASE WHEN min(recency) = max(recency) THEN min(recency) - 0.5 ELSE min(recency)::DOUBLE END AS lo,
              CASE WHEN min(recency) = max(recency) THEN max(recency) + 0.5 ELSE max(recency)::DOUBLE END AS hi
       FROM custx),
b AS (SELECT s.bin::INT AS bin, lo + (s.bin - 1) * (hi - lo) / 80 AS lower,
             CASE WHEN s.bin = 80 THEN hi ELSE lo + s.bin * (hi - lo) / 80 END AS upper
      FROM rg, range(1, 81) s(bin))
SELECT bin, lower, upper, count(recency) AS count
FROM b LEFT JOIN custx ON recency >= lower AND (recency < upper OR bin = 80)
GROUP BY bin, lower, upper
"""

CUSTOMER_RECENCY_TREND_SQL = f"""
WITH {CLEAN_LINES_CTES},
b AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month,
             max(invoice_date::DATE) AS last_bought FROM tx GROUP BY 1, 2),
lm AS (SELECT max(date_trunc('month', invoice_date))::DATE AS last_month FROM tx),
sp AS (SELECT last_bought, month,
              coalesce((lead(month) OVER (PARTITION BY customer_id ORDER BY month) - INTERVAL 1 MONTH)::DATE,
                       last_month) AS until
       FROM b, lm),
m AS (SELECT last_bought, unnest(generate_series(month, until, INTERVAL 1 MONTH))::DATE AS month FROM sp),
r AS (SELECT month, datediff('day', last_bought, last_day(month)) AS rd FROM m)
SELECT strftime(month, '%Y-%m') AS month, count(*) AS customers, avg(rd)::DOUBLE AS mean_recency_days,
       quantile_cont(rd::DOUBLE, 0.5) AS median_recency_days,
       count(*) FILTER (WHERE rd BETWEEN 0 AND 30) AS days_0_30,
       count(*) FILTER (WHERE rd BETWEEN 31 AND 90) AS days_31_90,
       count(*) FILTER (WHERE rd BETWEEN 91 AND 180) AS days_91_180,
       count(*) FILTER (WHERE rd BETWEEN 181 AND 365) AS days_181_365,
       count(*) FILTER (WHERE rd > 365) AS over_365,
       round((count(*) FILTER (WHERE rd > 90))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE AS lapsed_pct
FROM r GROUP BY month ORDER BY month
"""
