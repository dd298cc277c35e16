"""Quarterly spend tier moves against a brute-force count on hand-made lines.

All rows are made up for the test: revenue ties that only the customer id
breaks (shorter id first), a customer who skips a quarter, a customer who
stops, one who starts late, and a quarter with fewer customers than tiers.
"""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import types as T

from ledgerlens.operators.customers import spend_tier_migration

LINES = [
    # customer, invoice_date, revenue
    ("7", "2021-01-05 10:00:00", "10.00"),
    ("10", "2021-01-06 10:00:00", "10.00"),
    ("100", "2021-02-07 10:00:00", "10.00"),
    ("11", "2021-03-08 10:00:00", "30.00"),
    ("12", "2021-03-09 10:00:00", "5.00"),
    ("12", "2021-03-10 10:00:00", "5.00"),
    ("7", "2021-04-05 10:00:00", "50.00"),
    ("11", "2021-05-05 10:00:00", "1.00"),
    ("13", "2021-06-30 23:59:00", "20.00"),
    ("10", "2021-06-01 10:00:00", "20.00"),
    ("7", "2021-07-01 00:00:00", "3.00"),
    ("100", "2021-08-01 10:00:00", "3.00"),
    ("14", "2021-09-01 10:00:00", "2.00"),
]

SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("revenue", T.DecimalType(18, 4)),
])


def _quarter(t):
    return t.year * 4 + (t.month - 1) // 3


def _ntile(n, k):
    """SQL NTILE tile of each 1-based position among n rows."""
    q, r = divmod(n, k)
    tiles = []
    for tile in range(1, k + 1):
        tiles += [tile] * (q + (1 if tile <= r else 0))
    return tiles


def _label(q):
    return f"{q // 4}-Q{q % 4 + 1}"


def _brute_force(lines):
    revenue = defaultdict(Decimal)
    for cust, when, rev in lines:
        revenue[(cust, _quarter(dt.datetime.fromisoformat(when)))] += Decimal(rev)
    quarters = sorted({q for _, q in revenue})
    tier = {}
    for q in quarters:
        custs = sorted((c for c, qq in revenue if qq == q),
                       key=lambda c: (revenue[(c, q)], len(c), c))
        for c, t in zip(custs, _ntile(len(custs), 4)):
            tier[(c, q)] = t
    counts = Counter()
    for q in quarters:
        if q == quarters[-1]:
            continue
        for c in {c for c, qq in tier if qq in (q, q + 1)}:
            counts[(q, tier.get((c, q), 0), tier.get((c, q + 1), 0))] += 1
    per_from = Counter()
    for (q, a, _), n in counts.items():
        per_from[(q, a)] += n
    out = []
    for (q, a, b), n in counts.items():
        share = (Decimal(n) * 100 / per_from[(q, a)]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append((_label(q), _label(q + 1), a, b, n, float(share)))
    return sorted(out)


def test_spend_tier_migration_matches_brute_force(spark):
    rows = [(c, dt.datetime.fromisoformat(w), Decimal(r)) for c, w, r in LINES]
    tx = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in spend_tier_migration(tx).collect())
    assert got == _brute_force(LINES)
