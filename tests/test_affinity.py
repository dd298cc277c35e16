"""Product pairs against counting every pair of every invoice."""

import random
from collections import Counter
from itertools import combinations

from ledgerlens.operators.affinity import product_affinity


def test_equals_counting_all_pairs(spark):
    rng = random.Random(3)
    codes = [f"{i}{'a' if i % 3 else 'A'}" for i in range(40)]
    baskets = {f"n{i}": rng.choices(codes, [1 / (c + 1) for c in range(40)], k=rng.randint(1, 12)) for i in range(300)}
    baskets["long"] = codes * 2  # every product, more than one block
    rows = [(invoice, code) for invoice, held in baskets.items() for code in held] + [(None, "0A"), (None, "1a")]
    n = len(baskets)
    single = Counter(c for held in baskets.values() for c in set(held))
    both = Counter(pair for held in baskets.values() for pair in combinations(sorted(set(held)), 2))
    tx = spark.createDataFrame(rows, "invoice string, stock_code string")
    for block in (200, 7):
        found = {(r.stock_code_a, r.stock_code_b): r for r in product_affinity(tx, one_in=50, block=block).collect()}
        assert set(found) == {pair for pair, k in both.items() if k * 50 >= n}
        for (a, b), r in found.items():
            k = both[a, b]
            assert (r.invoices_a, r.invoices_b, r.invoices_both) == (single[a], single[b], k)
            assert (r.support, r.confidence_ab, r.confidence_ba) == (k / n, k / single[a], k / single[b])
            assert abs(r.lift - k * n / (single[a] * single[b])) < 1e-9


def test_without_invoices(spark):
    assert product_affinity(spark.createDataFrame([(None, "a"), (None, "b")], "invoice string, stock_code string")).count() == 0
