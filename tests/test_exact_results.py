"""Results worked out by hand where rounding, bin edges or repeated lines could change them.

All rows are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from fixtures import MICRO_ROWS, micro_raw
from ledgerlens.functions.columns import mean_money, pct
from ledgerlens.functions.ranking import histogram
from ledgerlens.operators import cleaning, leakage
from ledgerlens.operators.customers import customer_correlations
from ledgerlens.plans import snapshots
from ledgerlens.sources.sinks import write_csv
from ledgerlens.sources.tables import CSV_HEADER, SOURCE_COLUMNS, read_csv, read_raw_csv


def test_ratios_are_rounded_once(spark):
    df = spark.createDataFrame([(1234999999, 10000000000, 1), (1235, 10000, 2), (1245, 10000, 3), (-1235, 10000, 4), (5, 0, 5),
                                (None, 3, 6)], "part long, whole long, i int")
    got = df.orderBy("i").select(pct("part", "whole", 1), pct("part", "whole", 1, half_even=True)).collect()
    assert [tuple(r) for r in got] == [(12.3, 12.3), (12.4, 12.4), (12.5, 12.4), (-12.4, -12.4), (None, None), (None, None)]


def test_mean_money_is_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("0.0149"), 3), (Decimal("1.0050"), 1), (Decimal("2.0000"), 3), (Decimal("1.0000"), 0)],
                               "total decimal(28,4), n long")
    assert [r[0] for r in df.select(mean_money("total", "n")).collect()] == [Decimal("0.00"), Decimal("1.01"), Decimal("0.67"), None]


def test_histogram_values_lie_within_the_printed_edges(spark):
    values = list(range(45))
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v int"), "v", 80).collect()
    for b in bins:
        assert b["count"] == sum(b.lower <= v < b.upper or (b.bin == 80 and v == b.upper) for v in values), b


def test_constant_measures_have_no_correlation(spark):
    # One order for everyone, and revenues whose mean is not a round binary number.
    rows = [(Decimal("0.1") * i, 1, i % 7, 3) for i in range(1, 99)]
    cust = spark.createDataFrame(rows, "total_revenue decimal(28,4), total_orders long, recency int, tenure int")
    got = {(r.measure_a, r.measure_b): r.correlation for r in customer_correlations(cust).collect()}
    assert got["total_revenue", "total_revenue"] == got["recency", "recency"] == 1.0
    assert got["total_revenue", "recency"] == pytest.approx(got["recency", "total_revenue"])
    assert all(v is None for k, v in got.items() if "total_orders" in k or "tenure" in k)


def test_every_copy_of_a_repeated_line_is_tagged(spark):
    line = ("5001", "A1", "red mug", 2, "2011-01-15 10:00:00", "5.00", "102", "France")
    raw = micro_raw(spark, [line] * 3)
    many = spark.range(25_000).crossJoin(raw.limit(1)).select(*raw.columns)
    tagged = cleaning.quarantine_invalid_lines(raw.union(many))
    assert {r[0]: r[1] for r in tagged.groupBy("failed_rule").count().collect()} == {None: 1, 1: 25_002}
    assert dict(tagged.dtypes)["failed_rule"] == "int"
    # All arrivals are still there.
    assert tagged.select("ingested_at").distinct().count() == 3


def test_returns_and_sales_cover_the_same_trade(spark):
    raw = micro_raw(spark, [
        ("6001", "A1", "mug", 10, "2011-01-01 10:00:00", "5.00", "1", "Spain"),
        ("6002", "A1", "mug", 90, "2011-01-02 10:00:00", "5.00", None, "Spain"),
        ("C6003", "A1", "mug", -2, "2011-01-03 10:00:00", "5.00", "1", "Spain"),
        ("C6004", "A1 ", "mug", -50, "2011-01-04 10:00:00", "5.00", None, "Spain")])
    row = leakage.product_returns(raw).first()
    assert (row.stock_code, row.sold_units, row.cancelled_units, row.return_rate_pct) == ("A1", 10, 2, 20.0)


def test_csv_extract_comes_back_as_written(spark):
    rows = [("0012", " A1\t", 'a "red", mug\\', 2, "2011-01-15 10:00:00.000001", "5.00", "007", "France"),
            ("13", "NA", "two\nlines", 1, "2011-01-15 10:00:00", "0.10", "null", "Na"),
            (None, "B2", "", -3, "2011-01-15 10:00:00", "-1.25", None, " NA")]
    raw = micro_raw(spark, rows).select(*SOURCE_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "extract")
    write_csv(raw.toDF(*CSV_HEADER), path)
    want = [tuple(None if v in ("NA", "null", "") else v for v in r) for r in raw.collect()]
    back = read_raw_csv(spark, path)
    assert back.dtypes == raw.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_unreadable_date_stops_the_load(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "bad.csv")
    with open(path, "w") as f:
        f.write(",".join(CSV_HEADER) + "\n1,A1,mug,2,the first of May,5.00,7,France\n")
    with pytest.raises(Exception, match="unreadable invoice_date"):
        read_raw_csv(spark, path).collect()


def test_clean_table_survives_its_csv_form(spark):
    clean = cleaning.clean_invoice_lines(micro_raw(spark))
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "clean")
    write_csv(clean.toDF(*cleaning.CLEAN_CSV_HEADER), path)
    back = read_csv(spark, path, cleaning.CLEAN_SCHEMA)
    assert back.dtypes == clean.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))


def _extract(spark):
    folder = tempfile.mkdtemp(prefix="run-extract-", dir="/tmp")
    micro_raw(spark, MICRO_ROWS).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    return folder


def test_interrupted_clean_write_is_done_again(spark, monkeypatch):
    folder = _extract(spark)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(snapshots.cleaning, "clean_lines", stopped)
        with pytest.raises(RuntimeError):
            snapshots.clean_lines_snapshot(spark, folder)
    assert snapshots.clean_lines_snapshot(spark, folder).count() == 11


def test_reports_read_the_configured_clean_table(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-clean-", dir="/tmp"), "clean")
    cleaning.write_clean_table(cleaning.clean_invoice_lines(micro_raw(spark)), table)
    spark.conf.set(snapshots.CLEAN_TABLE_SETTING, table)
    try:
        lines = snapshots.clean_lines_snapshot(spark, "/no/such/folder")
        assert lines.columns == cleaning.LINE_COLUMNS and lines.count() == 11
    finally:
        spark.conf.unset(snapshots.CLEAN_TABLE_SETTING)
