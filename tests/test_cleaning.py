"""Cleaning rules, their audit and the quarantine tags on the hand-made lines."""

from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import micro_raw, ts
from ledgerlens.operators import cleaning


def test_cleaning_log_counts(spark):
    log = cleaning.cleaning_log(micro_raw(spark)).orderBy("step").collect()
    assert [r.rows_before for r in log] == [19, 18, 17, 16, 15, 14, 13]
    assert [r.rows_after for r in log] == [18, 17, 16, 15, 14, 13, 11]
    assert [r.step_name for r in log] == cleaning.RULE_NAMES
    assert log[0].removed_pct == round(100 / 19, 2)


def test_outlier_caps_are_interpolated_percentiles(spark):
    rule6 = micro_raw(spark).transform(cleaning.drop_duplicate_lines)
    for step in (cleaning.drop_missing_customer, cleaning.drop_missing_description,
                 cleaning.drop_cancellations, cleaning.keep_positive_quantity, cleaning.keep_positive_price):
        rule6 = step(rule6)
    cap_q, cap_p = cleaning.outlier_caps(rule6)
    row = rule6.select(cap_q.alias("q"), cap_p.alias("p")).first()
    assert abs(row.q - 4940.12) < 1e-6 and abs(row.p - 889.44) < 1e-6


def test_clean_table_values(spark):
    clean = cleaning.clean_invoice_lines(micro_raw(spark))
    assert clean.columns == cleaning.CLEAN_COLUMNS
    agg = clean.agg(F.count(F.lit(1)), F.sum("revenue"), F.count_distinct("invoice"),
                    F.count_distinct("customer_id"), F.max("invoice_date")).first()
    assert tuple(agg) == (11, Decimal("475.0000"), 10, 6, ts("2011-12-09 12:00:00"))
    mug = clean.where(F.col("invoice") == "1002").where(F.col("stock_code") == "A1").first()
    assert mug.description == "RED MUG"
    assert mug.order_total == Decimal("40.0000")  # 4 x 5.00 + 1 x 20.00 (its repeat removed)
    assert mug.order_day_of_week == "Wednesday" and mug.order_month == "2010-02"
    last = clean.where(F.col("invoice") == "1009").first()
    assert last.days_since_purchase == 30


def test_null_invoice_kept_with_null_order_total(spark):
    # made-up line with no invoice number
    rows = [(None, "A1", "red mug", 2, "2011-01-01 10:00:00", "5.00", "900", "France"),
            ("2001", "A1", "red mug", 2, "2011-01-02 10:00:00", "5.00", "900", "France")]
    clean = cleaning.clean_invoice_lines(micro_raw(spark, rows), p=1.0)
    got = {r.invoice: r.order_total for r in clean.collect()}
    assert got == {None: None, "2001": Decimal("10.0000")}


def test_lower_case_c_and_whitespace_text_survive(spark):
    # made-up lines: a lower-case c invoice and a tab-padded customer number
    rows = [("c3001", "A1 ", "\tmug\t", 1, "2011-01-01 10:00:00", "5.00", " 901\t", "Spain "),
            ("3002", "A1", "   ", 1, "2011-01-01 11:00:00", "5.00", "902", "Spain")]
    clean = cleaning.clean_invoice_lines(micro_raw(spark, rows), p=1.0).orderBy("invoice").collect()
    assert [r.invoice for r in clean] == ["3002", "c3001"]
    assert clean[1].customer_id == "901" and clean[1].stock_code == "A1" and clean[1].country == "Spain"
    assert clean[1].description == "MUG" and clean[0].description == ""


def test_quarantine_tags_match_log(spark):
    raw = micro_raw(spark)
    tagged = cleaning.quarantine_invalid_lines(raw)
    counts = {r[0]: r[1] for r in tagged.groupBy("failed_rule").count().collect()}
    assert counts == {None: 11, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2}
    assert tagged.count() == raw.count()
