"""A hand-made set of raw invoice lines, small enough to check by hand.

All rows are made up for the tests.  Each cleaning rule removes at least
one row, and the customers cover day-count edges, a country change and ties.
"""

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.tables import INVOICE_LINES_SCHEMA


def ts(s):
    return dt.datetime.fromisoformat(s)


MICRO_ROWS = [
    ("1001", "A1", "red mug", 2, "2010-01-15 10:00:00", "5.00", "102", "France"),
    ("1002", "A1", " red mug ", 4, "2010-02-10 09:00:00", "5.00", "101", "United Kingdom"),
    ("1002", "B2", '7" frame, oak', 1, "2010-02-10 09:00:00", "20.00", "101", "United Kingdom"),
    ("1002", "B2", '7" frame, oak', 1, "2010-02-10 09:00:00", "20.00", "101", "United Kingdom"),
    ("1003", "C3", "tea towel", 10, "2010-02-20 14:00:00", "2.50", "106", "Germany"),
    ("1004", "C3", "tea towel", 4, "2010-03-05 10:00:00", "2.50", "101", "United Kingdom"),
    ("1005", "B2", '7" frame, oak', 10, "2010-03-20 11:00:00", "20.00", "102", "Belgium"),
    ("1006", "A1", "red mug", 3, "2010-12-08 23:00:00", "5.00", "105", "United Kingdom"),
    ("1007", "B2", '7" frame, oak', 2, "2011-06-01 13:00:00", "20.00", "106", "Germany"),
    ("1008", "A1", "red mug", 6, "2011-09-10 15:00:00", "5.00", "103", "France"),
    ("1009", "C3", "tea towel", 2, "2011-11-08 18:00:00", "2.50", "104", "United Kingdom"),
    ("1010", "B2", '7" frame, oak', 5, "2011-12-09 12:00:00", "20.00", "101", "United Kingdom"),
    ("1011", "A1", "red mug", 1, "2011-03-01 10:00:00", "5.00", None, "United Kingdom"),
    ("1012", "D4", None, 1, "2011-03-02 10:00:00", "5.00", "101", "United Kingdom"),
    ("C1013", "A1", "red mug", -2, "2011-03-03 10:00:00", "5.00", "101", "United Kingdom"),
    ("1014", "A1", "red mug", 0, "2011-03-04 10:00:00", "5.00", "103", "France"),
    ("1015", "A1", "red mug", 1, "2011-03-05 10:00:00", "0.00", "103", "France"),
    ("1016", "C3", "tea towel", 5000, "2011-03-06 10:00:00", "2.50", "107", "Spain"),
    ("1017", "E5", "sideboard", 1, "2011-03-07 10:00:00", "900.00", "107", "Spain"),
]


def micro_raw(spark, rows=MICRO_ROWS):
    data = []
    for i, (inv, code, desc, q, when, price, cust, country) in enumerate(rows):
        t = ts(when)
        data.append((inv, code, desc, q, t, Decimal(price), cust, country,
                     t.replace(hour=2, minute=0) + dt.timedelta(days=1, minutes=i)))
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)
