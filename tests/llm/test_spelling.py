"""Pairs and forms against a plain comparison of all words."""

import random
from collections import Counter

from ledgerlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words(rng, n):
    """Made-up words over few letters, so that many are near each other."""
    found = set()
    while len(found) < n:
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 9)))
        found.add(word)
    return sorted(found)


def test_acceptor_pairs():
    rng = random.Random(4)
    for _ in range(30):
        words = made_words(rng, rng.randint(1, 40))
        pairs = spelling.Acceptor(words).one_edit_apart()
        assert len(set(pairs)) == len(pairs)
        assert {frozenset((words[i], words[j])) for i, j in pairs} == {
            frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_acceptor_shares_states():
    words = sorted(a + b + "ing" for a in "abcdef" for b in "uvwxyz")
    assert len(spelling.Acceptor(words).arcs) == 6


def test_forms_and_roots(spark):
    rng = random.Random(5)
    words = [(w, 10 ** rng.randint(0, 4) * rng.randint(1, 3)) for w in made_words(rng, 300)]
    count = dict(words)
    near = {w: [v for v in count if one_edit(v, w)] for w in count}

    def form(word):
        best = min(near[word], key=lambda v: (-count[v], v), default=None)
        return best if best and count[best] >= 10 * count[word] else None

    rows = spelling.group_variants(spark.createDataFrame(words, "word string, n long")).collect()
    assert len(rows) == len(words)
    for r in rows:
        root = r.word
        while form(root):
            root = form(root)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form(r.word), root, count[r.word], len(near[r.word]), count.get(form(r.word))), r


def test_counts_whole_texts(spark):
    texts = ["Résumé,resumé RESUMÉ x", None, "", "naïvely—naïvely 漢naïvely7naïvely", "a" * 300_000, "a" * 300_000 + " -"]
    found = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"), min_letters=6).collect()}
    want = Counter({"naïvely": 4, "a" * 300_000: 2})
    assert found == want  # É stays large, so RESUMÉ is a word of its own
    forms = spelling.group_variants(spelling.word_counts(spark.createDataFrame([(t,) for t in texts + ["b" + "a" * 300_000] * 2], "text string")))
    assert {r.n_near for r in forms.collect()} == {0, 1}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, word string")
    assert spelling.group_variants(spelling.word_counts(empty)).count() == 0
