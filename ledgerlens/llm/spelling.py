"""Spelling variants in a corpus: words one edit apart, found by composing automata.

The vocabulary is read by a minimised acceptor.  Composed with a transducer that
makes one edit (inserts, deletes or replaces a letter) and with the acceptor
again, it accepts exactly the pairs of words that are one edit apart.

The composition is cut by the state that the first letters lead to.  Of two words
one edit apart, of which the shorter has m letters, the first or the last m // 2
letters agree.  So every word goes to the partition of its first half, and
reversed to that of its second half, and each partition is composed by itself.
A partition holds words of two neighbouring lengths with half of their letters
alike, which bounds it by the alphabet and not by the corpus.  The acceptor also
numbers its words, so a pair is two whole numbers until it is written.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

# Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z become small, all else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_HELD = 200_000  # distinct words that a task holds before it passes their counts on


def letter_runs(text: str | None) -> list[bytes]:
    """All maximal runs of letters, one byte for each letter (Latin-1)."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(df: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """word, n: how often each word of at least `min_letters` letters occurs in all texts.

    Words with fewer than `min_count` occurrences are left out, null texts have none.
    """

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in letter_runs(text.as_py()) if len(w) >= min_letters)
                if len(held) > _HELD:
                    yield _counts(held)
                    held = Counter()
        yield _counts(held)

    return (df.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array((w.decode("latin-1") for w in held), pa.string()),
                                       "n": pa.array(held.values(), pa.int64())})


class Acceptor:
    """The minimal automaton of a sorted list of distinct words.

    `arcs[s]` maps a letter to the next state and to the number of words from `s`
    that come before those of this arc.  Along a word these numbers add up to its
    place in the list.  States are kept in an order in which targets come first.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        # The states along the last word may still get arcs: [ends a word, {letter: state}].
        path, last = [[False, {}]], ""
        for word in words:
            common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, common)
            path += [[False, {}] for _ in word[common:]]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, last: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1][last[len(path) - 1]] = state

    def _state(self, final: bool, targets: dict[str, int]) -> int:
        """The state with this future; equal futures share one state."""
        key = (final, *targets.items())
        if key not in self._known:
            arcs, size = {}, int(final)
            for letter, target in targets.items():
                arcs[letter] = (target, size)
                size += self._sizes[target]
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self._sizes.append(size)
        return self._known[key]

    def one_edit_apart(self) -> list[tuple[int, int]]:
        """Places of all pairs of words one edit apart, each pair once.

        What follows a state is composed once, however many words lead there.
        """
        below: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            found = [(at + i, at + j) for target, at in arcs.values() for i, j in below[target]]
            steps = list(arcs.items())
            for k, (letter, (target, at)) in enumerate(steps):
                for _, (other, other_at) in steps[k + 1:]:  # one letter for another
                    found += self._shared(target, other, at, other_at)
                # A letter more, unless the next letter is the same: that pair has its edit further on.
                if self.final[state] and self.final[target]:
                    found.append((0, at))
                ahead = self.arcs[target]
                for after, (following, after_at) in steps:
                    if after != letter and after in ahead:
                        found += self._shared(following, ahead[after][0], after_at, at + ahead[after][1])
            below.append(found)
        return below[self.start]

    def _shared(self, a: int, b: int, i: int, j: int) -> list[tuple[int, int]]:
        """Places of what both states accept, counted from i and j."""
        found, open_pairs = [], [(a, b, i, j)]
        while open_pairs:
            a, b, i, j = open_pairs.pop()
            if self.final[a] and self.final[b]:
                found.append((i, j))
            ahead = self.arcs[b]
            for letter, (target, at) in self.arcs[a].items():
                if letter in ahead:
                    other, other_at = ahead[letter]
                    open_pairs.append((target, other, i + at, j + other_at))
        return found


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every pair of words one edit apart, from both sides.

    `words` has distinct words and their counts (word, n).
    """
    # A word is the shorter or an equally long one of a pair (m letters), or the longer one (m + 1).
    sides = (words.withColumn("m", F.explode(F.array(F.length("word"), F.length("word") - 1)))
             .withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
             .select("m", "turned", F.expr("left(text, m div 2)").alias("half"), "text", "n"))
    keys = ["m", "turned", "half"]

    def compose(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for (m, turned, half), group in groupby(rows, key=lambda row: row[:3]):
            texts, counts = zip(*((text, n) for *_, text, n in group))
            if len(texts) == 1:
                continue
            for i, j in Acceptor([t[len(half):] for t in texts]).one_edit_apart():
                a, b = texts[i], texts[j]
                if min(len(a), len(b)) != m:
                    continue
                if turned:
                    a, b = a[::-1], b[::-1]
                    if a[:m // 2] == b[:m // 2]:  # found by the first half
                        continue
                out += [(a, b, counts[j]), (b, a, counts[i])]
            if len(out) > 50_000:
                yield _pairs(out)
                out = []
        yield _pairs(out)

    return sides.repartition(*keys).sortWithinPartitions(*keys, "text").mapInArrow(compose, "word string, near string, near_n long")


def _pairs(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    word, near, n = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                                      ["word", "near", "near_n"])


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of `words` (word, n).

    A word's form is its most frequent near word (equally frequent: the first in
    code-point order) if that is at least `times` as frequent, else null.  Its root
    is the word that forms lead to in the end, or the word itself.
    """
    words = written(words.select("word", "n"), "words")
    near = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    # Counts grow `times`-fold with each step, so the chains are short; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return found.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
