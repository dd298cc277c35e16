"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from ledgerlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def ranked(queries, docs, k):
    held = [(i, Counter(split(t))) for i, t in docs if i is not None]
    n_docs = sum(1 for _, c in held if c)
    length = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item in {i for i, _ in queries}:
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in {t for i, text in queries if i == item for t in split(text)} if counts[t])
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_scoring_everything(spark):
    rng = random.Random(8)
    words = ["w%d" % i for i in range(60)] + ["É", "É", "tab tab", "漢字", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))) for i in range(1500)]
    docs += [(5000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(7000, None), (7001, ""), (7002, "w3 " * 50_000), (None, "w3")]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(0, "w1"), (20, None), (21, "unheard"), (22, docs[7][1])]
    frames = (spark.createDataFrame(queries, "item_id long, text string"),
              spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, terms int"))
    for group_size in (2_000, 6):
        found = ranked_search.search(*frames, k=20, group_size=group_size, block_docs=300).collect()
        assert {tuple(r) for r in found} == ranked(queries, docs, 20)
        assert len(found) == len({(r.item_id, r.rank) for r in found})


def test_scores_only_promising_documents():
    """A few documents with high impacts: the bounds rule out most others."""
    rng = np.random.default_rng(3)
    docs, numbers = np.repeat(np.arange(4000), 3), np.tile(np.arange(3), 4000)
    impacts = rng.integers(1, 100, len(docs))
    impacts[np.isin(docs, [500, 2900, 3100])] = 10_000
    lists = ranked_search.PostingLists(np.arange(4000), docs, numbers, impacts)
    best = []
    assert lists.search(np.arange(3), best, 3) < 1000
    assert sorted(-d for _, d in best) == [500, 2900, 3100]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(items, docs).count() == 0
    assert ranked_search.search(items.limit(0), docs.union(items)).count() == 0
