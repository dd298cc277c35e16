"""Churn predictions: outcomes recounted by hand, and how well the hindcast orders and sizes the risk."""

import datetime as dt
import os

from ledgerlens.operators import cleaning
from ledgerlens.operators.predictions import predict_churn
from ledgerlens.sources.tables import read_invoice_lines


def ranking_quality(pairs):
    """Area under the ROC curve of (score, outcome) pairs; equal scores count half."""
    ordered, wins, below = {}, 0.0, 0
    for score, churned in pairs:
        ordered.setdefault(score, [0, 0])[churned] += 1
    for score in sorted(ordered):
        stayed, left = ordered[score]
        wins += left * (below + stayed / 2)
        below += stayed
    return wins / (below * (sum(n for _, n in ordered.values())))


def test_hindcast(spark, data_root):
    tx = cleaning.clean_lines(read_invoice_lines(spark, os.path.join(data_root, "sf0.01"))).checkpoint()
    rows = predict_churn(tx).collect()
    bought = {}
    for r in tx.select("customer_id", "invoice_date").distinct().collect():
        bought.setdefault(r.customer_id, []).append(r.invoice_date)
    latest = max(max(times) for times in bought.values())
    quarter = dt.timedelta(days=90)
    expected = {}
    for customer, times in bought.items():
        for as_of in (latest, latest - quarter):
            before = [t for t in times if t <= as_of]
            if before:
                again = any(as_of < t <= as_of + quarter for t in times)
                expected[as_of, customer] = ((as_of - max(before)).days, None if as_of == latest else not again)
    assert {(r.as_of, r.customer_id): (r.recency, r.churned) for r in rows} == expected
    assert len(rows) == len(expected) and all(0 <= r.churn_probability <= 1 for r in rows)
    past = [r for r in rows if r.as_of < latest]
    by_model = ranking_quality((r.churn_probability, r.churned) for r in past)
    assert by_model >= ranking_quality((r.recency, r.churned) for r in past) - 0.05
    assert abs(sum(r.churn_probability - r.churned for r in past)) / len(past) < 0.1


def test_without_history_there_is_no_prediction(spark):
    lines = spark.createDataFrame(
        [("1", "7", dt.datetime(2021, 1, 5), 2.0), ("2", "8", dt.datetime(2021, 1, 9), 3.0)],
        "invoice string, customer_id string, invoice_date timestamp_ntz, revenue double")
    rows = predict_churn(lines).collect()
    assert [(r.churned, r.churn_probability) for r in rows] == [(None, None)] * 2
    assert predict_churn(lines.limit(0)).collect() == []
