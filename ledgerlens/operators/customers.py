"""Customer value: metrics, published segments, top lists, Pareto, quartiles, correlations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import id_keys, id_order, pct
from ledgerlens.functions.ranking import (exact_percentiles, ntile_of_rank, value_bucket,
                                          with_global_rank)
from ledgerlens.functions.selection import add_buckets, tile_ends
from ledgerlens.operators.churn import churn_threshold, customer_status, purchase_gaps, threshold_or_default
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rollups import CUSTOMER_CTES, customer_months, customer_rollup

METRIC_COLUMNS = ["customer_id", "total_revenue", "total_orders", "total_items", "avg_order_value",
                  "first_purchase", "last_purchase", "country", "recency", "tenure", "clv_proxy"]
SEGMENT_COLUMNS = METRIC_COLUMNS + ["status", "spend_quartile"]

# Spend quartile labels, lowest first.
SPEND_QUARTILES = ["Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)"]
# Equal-count revenue tile labels, bottom first.
REVENUE_TILES = ["Q1 — Bottom 25%", "Q2 — 25–50%", "Q3 — 50–75%", "Q4 — Top 25%"]


def customer_metrics(tx: DataFrame) -> DataFrame:
    """Per customer: revenue, orders, items, line-weighted order value, dates, country, recency, tenure."""
    return (customer_rollup(tx, with_order_value=True)
            .withColumn("clv_proxy", F.col("total_revenue"))
            .select(*METRIC_COLUMNS))


def customer_segments(tx: DataFrame, metrics: DataFrame | None = None,
                      threshold: DataFrame | None = None) -> DataFrame:
    """Customer metrics plus churn status and spend quartile (the published customer table).

    Status uses the churn threshold clamped to [30, 365] (90 when there are no
    repeat orders).  Spend quartiles come from exact 25/50/75th percentiles of
    revenue over all customers; a customer's quartile is 1 + the number of
    edges strictly below their revenue.
    """
    cust = metrics if metrics is not None else customer_metrics(tx)
    thr = threshold if threshold is not None else churn_threshold(purchase_gaps(tx))
    t = threshold_or_default(thr, clamp=True)
    edges = exact_percentiles(cust, "total_revenue", [0.25, 0.5, 0.75], ["e1", "e2", "e3"])
    edge_cols = [edges.select(e).scalar() for e in ("e1", "e2", "e3")]
    quartile = value_bucket(F.col("total_revenue"), edge_cols)
    labels = F.array(*[F.lit(s) for s in SPEND_QUARTILES])
    return (cust.withColumn("status", customer_status(F.col("recency"), t))
            .withColumn("spend_quartile", F.element_at(labels, quartile))
            .select(*SEGMENT_COLUMNS))


def _top_by_revenue(df: DataFrame, n: int) -> DataFrame:
    """The n rows with the largest total_revenue (ties by customer id), ranked 1..n.

    `orderBy().limit()` plans as a distributed top-k (each task keeps n rows);
    the rank window then runs over those n rows only.
    """
    order = [F.col("total_revenue").desc()] + id_order()
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(tx: DataFrame, today: dt.date, n: int = 10) -> DataFrame:
    """Top n customers by revenue with line value and days since the last order as of `today`.

    `today` is an argument: the job never reads the clock.
    """
    cust = customer_rollup(tx).withColumn(
        "avg_line_value", F.try_divide(F.col("total_revenue").cast("double"), F.col("lines")))
    top = _top_by_revenue(cust, n)
    return top.select(
        "rank", "customer_id", "country", "total_revenue", "total_orders", "avg_line_value",
        "first_purchase", "last_purchase",
        F.datediff(F.lit(today), F.to_date("last_purchase")).cast("int").alias("days_since_last_order"),
    ).orderBy("rank")


def top_customer_profiles(cust: DataFrame, n: int = 10) -> DataFrame:
    return (_top_by_revenue(cust, n)
            .select("rank", "customer_id", "total_revenue", "total_orders", "avg_order_value",
                    "recency", "country").orderBy("rank"))


def pareto_curve(cust: DataFrame) -> DataFrame:
    """Cumulative revenue and customer shares in descending revenue order (distributed prefix sum)."""
    ranked = with_global_rank(cust.select("customer_id", "total_revenue"),
                              [F.col("total_revenue").desc()] + id_order(),
                              running_sums={"cumulative_revenue": "total_revenue"})
    n = ranked.agg(F.count(F.lit(1))).scalar()
    total = ranked.agg(F.sum("total_revenue")).scalar()
    return ranked.select(
        "customer_id", "rank", "total_revenue",
        F.col("cumulative_revenue").cast("decimal(38,4)").alias("cumulative_revenue"),
        (F.try_divide(F.col("cumulative_revenue").cast("double"), total.cast("double")) * 100)
        .alias("revenue_pct"),
        (F.col("rank") * 100.0 / n).alias("customer_pct"))


def pareto_shares(curve: DataFrame, pcts: tuple[int, ...] = (10, 20)) -> DataFrame:
    """For each p: largest cumulative revenue share among ranks with customer share <= p."""
    n = curve.agg(F.count(F.lit(1))).scalar()
    aggs = [F.max(F.when(F.col("rank") * 100 <= n * p, F.col("revenue_pct"))).alias(f"_s{p}")
            for p in pcts]
    row = curve.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("top_pct"), F.col(f"_s{p}").alias("revenue_share")) for p in pcts])))


def revenue_quartiles(cust: DataFrame) -> DataFrame:
    """Four equal-count tiles of customers by ascending revenue: customers, revenue, share."""
    tiles = add_buckets(cust.select("customer_id", "total_revenue"),
                        {"tile": [F.col("total_revenue"), *id_keys()]}, tile_ends(4))
    total = tiles.agg(F.sum("total_revenue")).scalar()
    labels = F.array(*[F.lit(s) for s in REVENUE_TILES])
    return (tiles.groupBy("tile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").cast("decimal(28,4)").alias("total_revenue"))
            .select("tile", F.element_at(labels, F.col("tile")).alias("label"), "customers",
                    "total_revenue", pct(F.col("total_revenue"), total, 1).alias("revenue_pct"))
            .orderBy("tile"))


def spend_quartile_behavior(segments: DataFrame) -> DataFrame:
    """Per spend quartile, all four: mean orders, mean recency, customers (0 and nulls if empty)."""
    aggs = []
    for i, q in enumerate(SPEND_QUARTILES):
        hit = F.col("spend_quartile") == q
        aggs += [F.avg(F.when(hit, F.col("total_orders").cast("double"))).alias(f"_o{i}"),
                 F.avg(F.when(hit, F.col("recency").cast("double"))).alias(f"_r{i}"),
                 F.count_if(hit).alias(f"_n{i}")]
    row = segments.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("spend_quartile"), F.col(f"_o{i}").alias("avg_orders"),
                 F.col(f"_r{i}").alias("avg_recency"), F.col(f"_n{i}").alias("customer_cnt"))
        for i, q in enumerate(SPEND_QUARTILES)])))


CORRELATION_MEASURES = ["total_revenue", "total_orders", "recency", "tenure"]


def customer_correlations(cust: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the four measures (16 rows).

    covar_samp / (stddev_a * stddev_b), exactly 1 for a measure with itself.
    Null where a measure is constant, which its minimum and maximum show
    without rounding, or there are fewer than two customers.
    """
    m = CORRELATION_MEASURES
    data = cust.select(*[F.col(c).cast("double").alias(c) for c in m])
    aggs = [F.stddev_samp(c).alias(f"_sd_{c}") for c in m]
    aggs += [(F.min(c) < F.max(c)).alias(f"_varies_{c}") for c in m]
    aggs += [F.covar_samp(a, b).alias(f"_cv_{i}_{j}")
             for i, a in enumerate(m) for j, b in enumerate(m) if i <= j]
    row = data.agg(*aggs)

    def corr(i: int, j: int) -> Column:
        a, b = m[i], m[j]
        cov = F.col(f"_cv_{min(i, j)}_{max(i, j)}")
        value = F.lit(1.0) if i == j else cov / (F.col(f"_sd_{a}") * F.col(f"_sd_{b}"))
        return F.when(F.col(f"_varies_{a}") & F.col(f"_varies_{b}"), value)

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                 corr(i, j).alias("correlation"))
        for i, a in enumerate(m) for j, b in enumerate(m)])))


def new_vs_returning(tx: DataFrame) -> DataFrame:
    """Per month: customers in their first month, returning customers and all active."""
    cm = customer_months(tx)
    return (cm.groupBy("order_month")
            .agg(F.count_if(F.col("order_month") == F.col("cohort_month")).alias("new_customers"),
                 F.count(F.lit(1)).alias("total_active"))
            .select("order_month", "new_customers",
                    (F.col("total_active") - F.col("new_customers")).alias("returning_customers"),
                    "total_active")
            .orderBy("order_month"))


def revenue_bridge(tx: DataFrame) -> DataFrame:
    """Per month: how new, returning, growing, shrinking and lost customers move revenue from the month before.

    "Before" is the nearest earlier month with sales.  A customer's month
    counts twice, as the current amount of that month and as the earlier amount
    of the next one; both meet in one grouping, without joining customers to
    themselves.  previous_revenue plus the five parts is revenue, exactly.
    """
    cm = customer_months(tx)
    in_order = Window.orderBy("order_month")  # one row per month
    months = (cm.groupBy("order_month").agg(F.sum("revenue").alias("revenue"))
              .select("order_month", "revenue", F.lag("revenue").over(in_order).alias("previous_revenue"),
                      F.lead("order_month").over(in_order).alias("next_month")))
    current = cm.select("order_month", "customer_id", F.col("revenue").alias("now"), F.lit(None).cast("decimal(28,4)").alias("before"),
                        (F.col("order_month") == F.col("cohort_month")).alias("new"))
    earlier = (cm.join(F.broadcast(months.select("order_month", "next_month")), "order_month").where("next_month is not null")
               .select("next_month", "customer_id", F.lit(None).cast("decimal(28,4)"), "revenue", F.lit(False)))
    both = (current.union(earlier).groupBy("order_month", "customer_id")
            .agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("new").alias("new")))
    parts = {
        "new_revenue": F.expr("case when new then now end"),
        "reactivated_revenue": F.expr("case when not new and before is null then now end"),
        "expansion": F.expr("case when now > before then now - before end"),
        "contraction": F.expr("case when now < before then now - before end"),
        "lost_revenue": F.expr("case when now is null then -before end"),
    }

    def money(c: Column) -> Column:
        return c.cast("decimal(28,4)")

    sums = both.groupBy("order_month").agg(*[money(F.coalesce(F.sum(c), F.lit(0))).alias(name) for name, c in parts.items()])
    return (sums.join(months, "order_month")
            .select("order_month", money(F.col("previous_revenue")).alias("previous_revenue"), *parts,
                    money(F.col("revenue")).alias("revenue"))
            .orderBy("order_month"))


def _quarter_label(qidx: Column) -> Column:
    """'yyyy-Qn' from a quarter number year * 4 + (quarter - 1)."""
    return F.concat(F.floor(qidx / 4).cast("string"), F.lit("-Q"), (qidx % 4 + 1).cast("string"))


def spend_tier_migration(tx: DataFrame) -> DataFrame:
    """Per pair of consecutive quarters: customers moving from one spend tier to another.

    A customer's tier in a quarter is NTILE(4) of their revenue in that
    quarter among the customers buying in it (1 = lowest, ties by customer
    id); tier 0 means no purchase in that quarter.  Each row counts the
    customers going from `from_tier` in `from_quarter` to `to_tier` in the
    next quarter, with their share of the customers in `from_tier`.  Pairs
    where the customer bought in neither quarter are not counted.

    The tiles come from one global ranking on (quarter, revenue, customer id)
    by `with_global_rank`, minus each quarter's offset from a table with one
    row per quarter, so no quarter is ranked in a single task however many
    customers it has.  The two quarters of a pair are matched by a full join
    on (customer, quarter), one row per customer and quarter on each side.
    """
    cq = (tx.groupBy("customer_id", (F.year("invoice_date") * 4 + F.quarter("invoice_date") - 1).alias("qidx"))
          .agg(F.sum("revenue").alias("revenue")))
    ranked = with_global_rank(cq, [F.col("qidx").asc(), F.col("revenue").asc()] + id_order(), rank_col="_rank")
    sizes = ranked.groupBy("qidx").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("qidx").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("qidx", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per quarter of history: broadcasting it keeps the customers'
    # rows where they are instead of shuffling each quarter into one task.
    tiers = (ranked.join(F.broadcast(offsets), "qidx")
             .select("customer_id", "qidx",
                     ntile_of_rank(F.col("_rank") - F.col("_off"), F.col("_n"), 4).alias("tier")))
    first_q = sizes.agg(F.min("qidx")).scalar()
    last_q = sizes.agg(F.max("qidx")).scalar()
    a = tiers.select("customer_id", F.col("qidx").alias("from_q"), F.col("tier").alias("from_tier"))
    b = tiers.select("customer_id", (F.col("qidx") - 1).alias("from_q"), F.col("tier").alias("to_tier"))
    moves = (a.join(b, ["customer_id", "from_q"], "full")
             .where((F.col("from_q") >= first_q) & (F.col("from_q") < last_q))
             .groupBy("from_q", F.coalesce("from_tier", F.lit(0)).alias("from_tier"),
                      F.coalesce("to_tier", F.lit(0)).alias("to_tier"))
             .agg(F.count(F.lit(1)).alias("customers")))
    in_tier = F.sum("customers").over(Window.partitionBy("from_q", "from_tier"))
    return (moves.withColumn("share_pct", pct(F.col("customers"), in_tier, 2))
            .select(_quarter_label(F.col("from_q")).alias("from_quarter"),
                    _quarter_label(F.col("from_q") + 1).alias("to_quarter"),
                    "from_tier", "to_tier", "customers", "share_pct")
            .orderBy("from_quarter", "from_tier", "to_tier"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_METRICS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT customer_id, total_revenue, total_orders, total_items, avg_order_value, first_purchase, last_purchase,
       country, recency, tenure, total_revenue AS clv_proxy
FROM custx
"""

_GAPS_CTES = """
o AS (SELECT customer_id, invoice, min(invoice_date) AS od FROM tx WHERE invoice IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_id, invoice, od, lag(od) OVER (PARTITION BY customer_id ORDER BY od, invoice) AS pd FROM o),
thr AS (SELECT floor(2 * avg(floor((epoch_us(od) - epoch_us(pd)) / 86400000000)))::BIGINT AS t FROM g
        WHERE pd IS NOT NULL),
tc AS (SELECT least(greatest(coalesce(t, 90), 30), 365) AS t_clamped, coalesce(t, 90) AS t_raw FROM thr),
edges AS (SELECT quantile_cont(total_revenue::DOUBLE, [0.25, 0.5, 0.75]) AS e FROM custx),
seg AS (
  SELECT custx.*, total_revenue AS clv_proxy,
         CASE WHEN recency <= 30 THEN 'Active (≤30d)' WHEN recency <= t_clamped THEN 'At Risk'
              WHEN recency <= 365 THEN 'Inactive' ELSE 'Churned (>1yr)' END AS status,
         ['Q1 (Lowest)', 'Q2', 'Q3', 'Q4 (Highest)'][1 + (total_revenue::DOUBLE > e[1])::INT
              + (total_revenue::DOUBLE > e[2])::INT + (total_revenue::DOUBLE > e[3])::INT] AS spend_quartile
  FROM custx, tc, edges)
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_GAPS_CTES}
SELECT customer_id, total_revenue, total_orders, total_items, avg_order_value, first_purchase, last_purchase,
       country, recency, tenure, clv_proxy, status, spend_quartile FROM seg
"""

SPEND_QUARTILE_BEHAVIOR_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_GAPS_CTES},
labels AS (SELECT * FROM (VALUES (1, 'Q1 (Lowest)'), (2, 'Q2'), (3, 'Q3'), (4, 'Q4 (Highest)')) v(k, spend_quartile))
SELECT labels.spend_quartile, avg(total_orders::DOUBLE) AS avg_orders, avg(recency::DOUBLE) AS avg_recency,
       count(seg.customer_id) AS customer_cnt
FROM labels LEFT JOIN seg USING (spend_quartile) GROUP BY labels.k, labels.spend_quartile ORDER BY labels.k
"""

TOP_CUSTOMER_PROFILES_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id)::INT AS rank,
         customer_id, total_revenue, total_orders, avg_order_value, recency, country FROM custx)
WHERE rank <= 10 ORDER BY rank
"""

TOP_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id)::INT AS rank,
         customer_id, country, total_revenue, total_orders, total_revenue::DOUBLE / lines AS avg_line_value,
         first_purchase, last_purchase,
         date_diff('day', last_purchase::DATE, ref.r::DATE + 1)::INT AS days_since_last_order
  FROM custx, ref)
WHERE rank <= 10 ORDER BY rank
"""

_PARETO = """
pc AS (SELECT customer_id,
              row_number() OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id) AS rank,
              total_revenue,
              sum(total_revenue) OVER (ORDER BY total_revenue DESC, length(customer_id), customer_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
              count(*) OVER () AS n, sum(total_revenue) OVER () AS total
       FROM cust)
"""

PARETO_CURVE_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_PARETO}
SELECT customer_id, rank::BIGINT AS rank, total_revenue, cumulative_revenue::DECIMAL(38,4) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / total::DOUBLE * 100 AS revenue_pct, rank * 100.0 / n AS customer_pct
FROM pc
"""

PARETO_SHARES_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES}, {_PARETO},
ps AS (SELECT * FROM (VALUES (10), (20)) v(top_pct))
SELECT top_pct::INT AS top_pct,
       (SELECT max(cumulative_revenue::DOUBLE / total::DOUBLE * 100) FROM pc WHERE rank * 100 <= n * top_pct)
         AS revenue_share
FROM ps ORDER BY top_pct
"""

REVENUE_QUARTILES_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
t AS (SELECT total_revenue, ntile(4) OVER (ORDER BY total_revenue, length(customer_id), customer_id) AS tile
      FROM cust)
SELECT tile::INT AS tile,
       ['Q1 — Bottom 25%', 'Q2 — 25–50%', 'Q3 — 50–75%', 'Q4 — Top 25%'][tile] AS label,
       count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(28,4)) AS total_revenue,
       round(sum(total_revenue)::DECIMAL(38,10) * 100 / (SELECT sum(total_revenue) FROM cust), 1)::DOUBLE
         AS revenue_pct
FROM t GROUP BY tile ORDER BY tile
"""

CUSTOMER_CORRELATIONS_SQL = f"""
WITH {CLEAN_LINES_CTES}, {CUSTOMER_CTES},
l AS (SELECT customer_id, k, v FROM (
        SELECT customer_id, total_revenue::DOUBLE AS total_revenue, total_orders::DOUBLE AS total_orders,
               recency::DOUBLE AS recency, tenure::DOUBLE AS tenure FROM custx)
      UNPIVOT (v FOR k IN (total_revenue, total_orders, recency, tenure))),
pairs AS (SELECT a.k AS measure_a, b.k AS measure_b, a.v AS x, b.v AS y
          FROM l a JOIN l b ON a.customer_id = b.customer_id)
SELECT measure_a, measure_b,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM pairs GROUP BY 1, 2
"""

NEW_VS_RETURNING_SQL = f"""
WITH {CLEAN_LINES_CTES},
cm AS (SELECT DISTINCT customer_id, order_month FROM tx),
f AS (SELECT customer_id, min(order_month) AS first_month FROM cm GROUP BY 1)
SELECT order_month, count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month <> first_month) AS returning_customers, count(*) AS total_active
FROM cm JOIN f USING (customer_id) GROUP BY order_month ORDER BY order_month
"""

REVENUE_BRIDGE_SQL = f"""
WITH {CLEAN_LINES_CTES},
cm AS (SELECT customer_id, order_month, sum(revenue) AS r FROM tx GROUP BY 1, 2),
f AS (SELECT customer_id, min(order_month) AS first_month FROM cm GROUP BY 1),
m AS (SELECT order_month, lag(order_month) OVER (ORDER BY order_month) AS p FROM (SELECT DISTINCT order_month FROM tx)),
j AS (SELECT m.order_month, a.r AS a, b.r AS b, first_month
      FROM m CROSS JOIN f LEFT JOIN cm a ON a.customer_id = f.customer_id AND a.order_month = m.order_month
      LEFT JOIN cm b ON b.customer_id = f.customer_id AND b.order_month = m.p)
SELECT order_month, lag(sum(a)) OVER (ORDER BY order_month) AS previous_revenue,
       coalesce(sum(a) FILTER (WHERE first_month = order_month), 0) AS new_revenue,
       coalesce(sum(a) FILTER (WHERE first_month < order_month AND b IS NULL), 0) AS reactivated_revenue,
       coalesce(sum(a - b) FILTER (WHERE a > b), 0) AS expansion, coalesce(sum(a - b) FILTER (WHERE a < b), 0) AS contraction,
       coalesce(-sum(b) FILTER (WHERE a IS NULL), 0) AS lost_revenue, sum(a) AS revenue
FROM j GROUP BY order_month ORDER BY order_month
"""

SPEND_TIER_MIGRATION_SQL = f"""
WITH {CLEAN_LINES_CTES},
cq AS (SELECT customer_id, year(invoice_date) * 4 + quarter(invoice_date) - 1 AS qidx, sum(revenue) AS revenue
       FROM tx GROUP BY 1, 2),
t AS (SELECT customer_id, qidx,
             ntile(4) OVER (PARTITION BY qidx ORDER BY revenue, length(customer_id), customer_id) AS tier
      FROM cq),
bounds AS (SELECT min(qidx) AS first_q, max(qidx) AS last_q FROM cq),
mv AS (SELECT coalesce(a.qidx, b.qidx - 1) AS from_q, coalesce(a.tier, 0) AS from_tier,
              coalesce(b.tier, 0) AS to_tier
       FROM t a FULL JOIN t b ON a.customer_id = b.customer_id AND b.qidx = a.qidx + 1),
g AS (SELECT from_q, from_tier, to_tier, count(*) AS customers FROM mv, bounds
      WHERE from_q >= first_q AND from_q < last_q GROUP BY 1, 2, 3)
SELECT (from_q // 4)::VARCHAR || '-Q' || (from_q % 4 + 1)::VARCHAR AS from_quarter,
       ((from_q + 1) // 4)::VARCHAR || '-Q' || ((from_q + 1) % 4 + 1)::VARCHAR AS to_quarter,
       from_tier::INT AS from_tier, to_tier::INT AS to_tier, customers,
       round(customers::DECIMAL(38,10) * 100 / sum(customers) OVER (PARTITION BY from_q, from_tier), 2)::DOUBLE
         AS share_pct
FROM g ORDER BY from_quarter, from_tier, to_tier
"""
