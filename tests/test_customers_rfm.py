"""Customer measures, RFM scores and segments, churn and leakage on the hand-made lines."""

import itertools
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from fixtures import micro_raw
from ledgerlens.operators import churn, cleaning, customers, leakage, rfm
from ledgerlens.operators.rollups import customer_rollup


def tx(spark):
    return cleaning.clean_lines(micro_raw(spark))


def test_customer_measures(spark):
    c = {r.customer_id: r for r in customers.customer_metrics(tx(spark)).collect()}
    assert set(c) == {"101", "102", "103", "104", "105", "106"}
    assert c["101"].total_revenue == Decimal("150.0000") and c["101"].total_orders == 3
    assert abs(c["101"].avg_order_value - 47.5) < 1e-9
    assert c["102"].country == "France"
    assert (c["103"].recency, c["104"].recency, c["105"].recency) == (89, 30, 365)
    r = {r.customer_id: r for r in customer_rollup(tx(spark)).collect()}
    assert (r["103"].recency_days, r["104"].recency_days, r["105"].recency_days) == (90, 31, 366)


def test_ntile_codes_and_segments(spark):
    got = {r.customer_id: (r.rfm_code, r.segment) for r in rfm.rfm_table_ntile(tx(spark)).collect()}
    assert got == {"101": ("554", "Champions"), "102": ("135", "Cant Lose Them"),
                   "103": ("312", "Needs Attention"), "104": ("411", "Recent"),
                   "105": ("121", "Lost"), "106": ("243", "At Risk")}


def test_segment_rules_cover_all_score_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = {(r.r_score, r.f_score, r.m_score): r.segment
           for r in df.select("*", rfm.rfm_segment().alias("segment")).collect()}

    def rule(r, f, m):
        if r >= 4 and f >= 4 and m >= 4:
            return "Champions"
        if r >= 3 and f >= 3:
            return "Loyal"
        if r >= 4 and f <= 2:
            return "Recent"
        if r >= 3 and f <= 2 and m >= 3:
            return "Potential Loyalists"
        if r == 2 and f >= 2:
            return "At Risk"
        if r <= 2 and f >= 3:
            return "Cant Lose Them"
        if r <= 2 and f <= 2 and m <= 2:
            return "Lost"
        if r + f + m <= 5:
            return "Hibernating"
        return "Needs Attention"

    assert all(got[t] == rule(*t) for t in triples)
    counts = pd.Series(list(got.values())).value_counts().to_dict()
    assert counts["Champions"] == 8 and counts["Loyal"] == 37 and counts["Hibernating"] == 2


def test_churn_threshold_and_status_bands(spark):
    gaps = churn.purchase_gaps(tx(spark))
    thr = churn.churn_threshold(gaps).first()
    assert (thr.gaps, thr.mean_gap_days, thr.threshold) == (4, 299.0, 598)
    statuses = (spark.createDataFrame([(d,) for d in (30, 31, 90, 91, 365, 366)], "recency int")
                .select(churn.customer_status(F.col("recency"), F.lit(90)).alias("s")).collect())
    assert [r.s for r in statuses] == ["Active (≤30d)", "At Risk", "At Risk", "Inactive", "Inactive",
                                      "Churned (>1yr)"]


def test_fixed_cut_leakage(spark):
    t = tx(spark)
    got = {r.status: (r.customers, float(r.total_revenue), r.avg_days_since_last_purchase)
           for r in leakage.revenue_by_status(t).collect()}
    assert got == {"Active (≤30d)": (1, 150.0, 0), "At Risk": (2, 35.0, 60), "Inactive": (1, 65.0, 191),
                   "Churned (>1yr)": (2, 225.0, 497)}
    loss = leakage.annual_revenue_loss(t).first()
    assert loss.churned_customers == 2 and abs(loss.estimated_annual_revenue_loss - 82.61) < 1e-9
    opp = {r.target_group: (r.customers, float(r.historical_revenue), float(r.estimated_recoverable_30pct),
                            float(r.estimated_recoverable_15pct))
           for r in leakage.reengagement_opportunity(t).collect()}
    assert opp == {"At Risk": (2, 95.0, 28.5, 14.25), "Churned (>1yr)": (2, 225.0, 22.5, 11.25)}


def test_results_do_not_depend_on_partitioning(spark):
    t = tx(spark)
    a = sorted(tuple(r) for r in rfm.rfm_table_ntile(t).collect())
    b = sorted(tuple(r) for r in rfm.rfm_table_ntile(t.repartition(5, "invoice")).collect())
    assert a == b
