"""Cancelled units against a replay of every move; all lines are made up for the test."""

import datetime as dt
import random
from collections import Counter

from fixtures import micro_raw

from ledgerlens.operators.reversals import net_cancelled_sales


def made_up_lines():
    rng = random.Random(11)
    lines = []
    for n in range(500):
        when = dt.datetime(2021, 1, 1, 9) + dt.timedelta(days=rng.randrange(0, 150, 3))
        cancels = rng.random() < 0.45
        invoice = None if rng.random() < 0.05 and not cancels else f"{'C' if cancels else ''}{rng.randrange(60)}"
        lines.append((invoice, rng.choice(["A1", "A1 ", "B2"]), "mug", (-1 if cancels else 1) * rng.randrange(1, 9), str(when),
                      rng.choice(["5.00", "5.00", "6.00"]), rng.choice(["101", " 101", "102", None]), "France"))
    return lines + lines[:40] + [("900", "Z9", "mug", 3, "2021-02-01 09:00:00", "5.00", "101", "France")]


def replayed(lines):
    moves = []
    for invoice, code, _, quantity, when, price, customer, _ in set(lines):
        if customer is not None:
            moves.append(((customer.strip(), code.strip(), price), when, quantity < 0, invoice is not None, invoice or "", quantity))
    left = {}
    for triple, when, cancels, _, invoice, quantity in sorted(moves):
        stack = left.setdefault(triple, [])
        if not cancels:
            stack.append([invoice, when, quantity, quantity])
            continue
        for sale in reversed(stack):
            taken = min(sale[3], -quantity)
            sale[3] -= taken
            quantity += taken
    return Counter((*triple, *sale) for triple, stack in left.items() for sale in stack)


def test_cancellations_take_units_from_the_latest_sales(spark):
    lines = made_up_lines()
    rows = net_cancelled_sales(micro_raw(spark, lines).repartition(5)).collect()
    assert all(r.net_quantity + r.cancelled_quantity == r.quantity and r.net_revenue == r.net_quantity * r.price for r in rows)
    found = Counter((r.customer_id, r.stock_code, f"{r.price:.2f}", r.invoice or "", str(r.invoice_date), r.quantity, r.net_quantity)
                    for r in rows)
    assert found == replayed(lines)
    assert 0 < sum(r.cancelled_quantity > 0 for r in rows) < len(rows)


def test_no_lines(spark):
    assert net_cancelled_sales(micro_raw(spark, [])).collect() == []
