import datetime as dt

from ledgerlens.operators.offers import reengagement_offers


def test_candidates_are_reduced_beside_the_purchases(spark):
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    tx = spark.createDataFrame([("a", "p1", old), ("a", "p2", old), ("b", "p9", new)],
                               "customer_id string, stock_code string, invoice_date timestamp_ntz")
    pairs = spark.createDataFrame([("p1", "p2", 4, 4, 4, 9.0), ("p1", "p3", 4, 4, 2, 2.0), ("p1", "p4", 4, 4, 1, 1.5), ("p2", "p4", 4, 4, 3, 3.0)],
                                  "stock_code_a string, stock_code_b string, invoices_a long, invoices_b long, invoices_both long, lift double")
    offers = reengagement_offers(tx, pairs, 1)
    assert [tuple(r) for r in offers.collect()] == [("a", 1, "p4", "p2", 3.0)]
    # Candidates are many times the purchases: they must neither be sorted before they are reduced nor shuffled.
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "LeftAnti" not in plan
