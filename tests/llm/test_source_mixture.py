"""Budgets against a recursive plain-Python version, and prefixes that keep to them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, queries, source_mixture as mixture


def shared_out(tree, given, epochs, weights, depth=0):
    """tree: nested dicts down to token counts.  Returns leaf path -> budget."""
    if not isinstance(tree, dict):
        return {(): min(given, tree * epochs)}

    def most(t):
        return sum(map(most, t.values())) if isinstance(t, dict) else t * epochs

    open_names, budget, left = set(tree), {}, given
    while open_names:
        total = sum(weights[depth].get(n, 1) for n in open_names)
        full = {n for n in open_names if most(tree[n]) <= left * weights[depth].get(n, 1) / total}
        if not full:
            budget |= {n: left * weights[depth].get(n, 1) / total for n in open_names}
            break
        for n in full:
            budget[n] = most(tree[n])
            left -= budget[n]
        open_names -= full
    return {(n, *path): b for n in tree for path, b in shared_out(tree[n], budget[n], epochs, weights, depth + 1).items()}


@pytest.mark.parametrize("share,epochs", [(0.5, 1.0), (1.0, 3.0), (5.0, 2.0)])
def test_budgets_and_prefixes(spark, share, epochs):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        domain = rng.choice(["a", "a", "a", "b", None])
        rows.append((i, domain, rng.choice("xyyy"), rng.choice([0, 3, 50])))
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, domain string, lang string, size int").selectExpr("*", "1 as tokens", "2 as rest")
    weights = [{"a": 1.0, "b": 3.0}, {"x": 2.0}]
    tree = defaultdict(lambda: defaultdict(int))
    for _, d, g, n in rows + rows[:3]:
        tree[d][g] += n
    total = sum(n for t in tree.values() for n in t.values())
    want = shared_out({d: dict(t) for d, t in tree.items()}, total * share, epochs, weights)
    found = mixture.mix_sources(df, ["domain", "lang"], F.col("size"), share=share, epochs=epochs, weights=weights).collect()
    assert len(found) == len(rows) + 3 and {"tokens", "rest", "copies"} <= set(found[0].asDict())
    used = defaultdict(int)
    for r in found:
        used[(r.domain, r.lang)] += r["size"] * r.copies
    for leaf, budget in want.items():
        assert budget - 101 <= used[leaf] <= budget + 1e-3, leaf


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, n int")
    assert mixture.mix_sources(df, ["lang"], F.col("n")).count() == 0


def test_sources_get_equal_shares_of_real_tokens(spark, tmp_path):
    """Two sources as long in characters, but not in tokens; the lengths of some texts are not known."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    texts = {"plain": "the house and the water " * 10, "dense": "žluťoučký kůň úpěl ďábel" * 10}
    docs = [(i, texts[s], "en", s, None if i % 3 == 0 else len(texts[s])) for i, s in enumerate(["plain", "dense"] * 150)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    size = {s: len(codec.ids(t)) for s, t in texts.items()}
    assert size["dense"] > 1.5 * size["plain"]
    used = dict.fromkeys(texts, 0)
    for row in queries.source_mixture(spark, str(tmp_path)).collect():
        assert row.domain == "note"
        used[row.source] += row.copies * size[row.source]
    half = 150 * sum(size.values()) / 2
    assert all(0.98 * half - size[s] <= n <= 1.02 * half for s, n in used.items())
