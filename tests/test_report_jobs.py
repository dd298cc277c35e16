"""Whole reports and exports over the hand-made lines, with figures worked out by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import micro_raw
from ledgerlens.plans import jobs


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extract"))
    micro_raw(spark).write.parquet(f"{path}/invoice_lines.parquet")
    return path


def test_describe_raw_lines(spark, data_dir):
    got = {r.column_name: r for r in jobs.describe_raw_lines(spark, data_dir).collect()}
    assert list(got) == ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country", "ingested_at"]
    assert got["invoice"][1:5] == (19, 17, "1002", 3)
    assert got["customer_id"][1:5] == (18, 7, "101", 7)
    assert got["description"].non_null == 18 and got["invoice_date"].distinct_count is None
    q = got["quantity"]
    assert (q.min, q.p25, q.p50, q.p75, q.max) == (-2, 1, 2, 4.5, 5000) and math.isclose(q.mean, 5052 / 19)


def test_log_histograms(spark, data_dir):
    rows = jobs.log_histograms(spark, data_dir, bins=4).collect()
    assert [r["count"] for r in rows if r.measure == "quantity"] == [15, 0, 0, 1]
    assert [r["count"] for r in rows if r.measure == "price"] == [10, 5, 0, 1]
    assert math.isclose(rows[0].lower, math.log(2)) and math.isclose(rows[3].upper, math.log(5001))


def test_schema_report(spark, data_dir):
    rows = jobs.schema_report(spark, data_dir).collect()
    assert [r.position for r in rows] == list(range(1, 17)) and {r.non_null for r in rows} == {11}
    got = {r.column_name: (r.dtype, r.sample) for r in rows}
    assert got["invoice"] == ("string", "1001") and got["description"] == ("string", "RED MUG")
    assert got["quantity"] == ("int", "2") and got["revenue"] == ("decimal(18,4)", "10.0000")


def test_high_value_inactive(spark, data_dir):
    # The gaps of 23, 644, 64 and 465 days set the limit at 598 days; only 102 has been away longer.
    rows = jobs.high_value_inactive(spark, data_dir).collect()
    assert [(r.customer_id, r.total_revenue, r.recency, r.total_orders) for r in rows] == [("102", Decimal("210"), 629, 2)]
    bins = jobs.high_value_inactive_histogram(spark, data_dir, bins=2).orderBy("bin").collect()
    assert [tuple(b) for b in bins] == [(1, 209.5, 210.0, 0), (2, 210.0, 210.5, 1)]


def test_key_findings(spark, data_dir):
    r = jobs.key_findings(spark, data_dir).first()
    assert (r.total_revenue, r.customers, r.high_value_inactive) == (Decimal("475"), 6, 1)
    assert math.isclose(r.top20_share, 100 * 210 / 475)
    assert math.isclose(r.repeat_pct, 50) and math.isclose(r.churn_pct, 100 / 6)
    # One customer is gone for over a year; 693 days are 23.1 months.
    assert math.isclose(r.annual_leakage, 475 / (6 * 23.1) * 12)
    # Only the January cohort, one customer, came back in the second span of 30 days; nobody did in the fourth.
    assert (r.month1_retention, r.month3_retention) == (100.0, None)


def test_exports_hold_what_the_reports_return(spark, data_dir):
    counts = {r.table: r.rows for r in jobs.export_analysis_tables(spark, data_dir).collect()}
    assert counts == {"Customer_Segments": 6, "RFM_Segments": 6, "High_Value_Inactive": 1, "Cohort_Retention": 5}
    exported, table = jobs.export_clean_csv(spark, data_dir), jobs.clean_invoice_lines(spark, data_dir)
    assert exported.count() == 11 and exported.schema == table.schema
    assert exported.exceptAll(table).isEmpty() and table.exceptAll(exported).isEmpty()


def test_csv_export_is_compressed(spark, data_dir):
    files = jobs.export_clean_csv(spark, data_dir).inputFiles()
    assert files and all(name.endswith(".csv.gz") for name in files)


def test_product_caps_against_global_caps(spark, tmp_path):
    # Made-up sales: 900 of a cheap product at 1.00 and one at 40.00; 100 of an expensive one at 50.00 and one at 60.00.
    prices = [("pin", "1.00")] * 900 + [("pin", "40.00")] + [("sofa", "50.00")] * 100 + [("sofa", "60.00")]
    rows = [(str(i), code, "made up", 1, "2011-01-01 10:00:00", price, "1", "France") for i, (code, price) in enumerate(prices)]
    micro_raw(spark, rows).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = {r.stock_code: tuple(r)[1:] for r in jobs.product_outlier_caps(spark, str(tmp_path)).collect()}
    # Of 1002 lines, the 99.9th percentile of the price lies just above 50.00: only the sofa at 60.00 is removed.
    assert got == {"pin": (901, 1, Decimal("1"), 0, Decimal("0"), 1), "sofa": (101, 1, Decimal("50"), 0, Decimal("0"), 0)}


def test_offers_name_the_purchase_behind_them(spark, tmp_path):
    # Made-up baskets: A1 and B2 go together, POST stands on every invoice; customer 9 has bought only A1, 200 days ago.
    baskets = [(f"{i}", codes, "2011-12-01 10:00:00", "1") for i, codes in enumerate([["A1", "B2", "POST"]] * 3 + [["C3", "POST"]] * 3)]
    baskets.append(("77", ["A1", "POST"], "2011-05-15 10:00:00", "9"))
    rows = [(invoice, code, "made up", 1, when, "1.00", customer, "France") for invoice, codes, when, customer in baskets for code in codes]
    micro_raw(spark, rows).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = [tuple(r) for r in jobs.reengagement_offers(spark, str(tmp_path)).collect()]
    assert got == [("9", 1, "B2", "A1", 3 * 7 / (4 * 3))]
