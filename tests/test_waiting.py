"""Return times against a table worked out by hand."""

import datetime as dt

from ledgerlens.operators.waiting import return_limits, time_to_next_order


def test_open_waits_count(spark):
    """First orders: back after 10 and 30 days, away for 20 and 50 days so far."""
    start = dt.datetime(2022, 1, 1)

    def order(customer, day):
        return (customer, f"{customer}{day}", start + dt.timedelta(days=day), 1)

    rows = [order("a", 0), order("a", 10), order("b", 5), order("b", 35), order("c", 40), order("d", 10), order("a", 60)]
    tx = spark.createDataFrame(rows, "customer_id string, invoice string, invoice_date timestamp_ntz, n int").selectExpr(
        "*", "cast(1 as decimal(18,4)) as revenue", "1 as quantity", "'x' as country", "date_format(invoice_date, 'yyyy-MM') as order_month")
    curve = time_to_next_order(tx)
    found = {(r.order_number, r.day): (r.waiting, r.returned, round(r.still_away, 9)) for r in curve.collect()}
    # Second orders: one back after 50 days, one open for 25; third: open.
    assert found == {(1, 10): (4, 1, 0.75), (1, 30): (2, 1, 0.375), (2, 50): (1, 1, 0.0)}
    limits = {r.order_number: (r.day_50, r.day_75, r.day_90) for r in return_limits(curve).collect()}
    assert limits == {1: (30, None, None), 2: (50, 50, 50)}
