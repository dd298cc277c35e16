"""The join against a comparison of all pairs, on made-up documents."""

import random

from ledgerlens.llm import shingle_join as sj


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made(seed, n):
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(3000)]
    line = " ".join(words[:12])
    out = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "one two\x0bthree")]
    base = [[rng.choice(words) for _ in range(rng.choice([4, 8, 9, 12, 20, 40, 90, 300]))] for _ in range(n // 6)]
    for i in range(10, n):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.4:
            text = text[:rng.randrange(len(text)) + 1] + [line]
        out.append((i * 3, " ".join(text)))
    return out


def test_components_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sj, "_COMMON", 3)
    monkeypatch.setattr(sj, "_BLOCK", 10)
    rows = made(1, 500)
    sets = {i: plain_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    df = spark.createDataFrame([*rows, rows[20], (None, "lost")], "doc_id long, text string").selectExpr("*", "1 as a", "2 as component")
    found = sj.link_documents(df).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id)), r


def test_linked_sizes_share_a_band():
    for small in range(4, 3000, 7):
        for large in {small, small + 1, small * 5 // 4}:
            if 5 * small >= 4 * large:
                shared = {b[0]: b for b in sj.bands(small)}.keys() & {b[0] for b in sj.bands(large)}
                differ = (small + large) // 9
                assert any(b[1] - differ >= b[2] + b[3] for b in sj.bands(small) if b[0] in shared), (small, large)


def test_empty_table(spark):
    assert sj.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
