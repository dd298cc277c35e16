"""Ranked lexical search with range-maximum tables over posting lists.

Every term of a query has a posting list: the documents that hold it, in order,
each with its impact, the term's share of the document's score.  A sparse table
over the list gives the largest impact within any interval of documents in
constant time.  The sum of these maxima over a query's terms bounds the score of
every document in the interval.  The search always takes the interval with the
highest bound, scores the document where the largest maximum lies, splits the
interval there and bounds the two parts.  It ends when no bound reaches the k-th
best score so far.  Short intervals are scored as a whole.

Documents are searched where they lie, in blocks of some thousand; a task carries
its best documents from block to block, so later blocks mostly stop early.
Queries are taken in groups of bounded size, each against all documents.

A document's score sums w * ((10^9 tf) div (1000 tf + 20 m)) over the query's
terms, where tf counts the term in the document, m = 50 + (50 n N) div L, n is
the document's length in terms, N the number of documents with a term, L the
length of them all, w = floor(1000 ln((2 N + 2) / (2 df + 1))) and df the number
of documents with the term.  Apart from w, all numbers are whole.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

# Terms are runs of 0-9, A-Z, a-z and everything beyond ASCII; A-Z become small.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_SHORT = 128  # documents in an interval that is scored as a whole


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERMS).split()


def term_counts(documents: DataFrame, numbers, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """doc_id, n (terms in the whole text), and number and count of each term found in `numbers`, a broadcast map."""
    lists = pa.list_(pa.int32())

    def count(batches):
        known = numbers.value
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                sizes, found, tfs = [], [], []
                for text in part.column(1):
                    held = terms(text.as_py())
                    pairs = sorted((known[t], n) for t, n in Counter(held).items() if t in known)
                    sizes.append(len(held))
                    found.append([t for t, _ in pairs])
                    tfs.append([n for _, n in pairs])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(found, lists), pa.array(tfs, lists)],
                                                 ["doc_id", "n", "terms", "tfs"])

    return (documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>"))


class PostingLists:
    """Posting lists of one block of documents, one after the other, with one sparse table over all of them."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, numbers: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, numbers))
        self.doc_ids, self.size = doc_ids, len(doc_ids)
        self.docs, self.impacts = docs[order], impacts[order]
        self.places = numbers[order].astype(np.int64) * self.size + self.docs
        longest = int(np.bincount(numbers).max(initial=0))
        # Row j holds, for each place, where the largest of the 2^j impacts from there on lies.
        self.table = [np.arange(len(docs), dtype=np.int32)]
        while 2 << len(self.table) - 1 <= longest:
            half, below = 1 << len(self.table) - 1, self.table[-1]
            left, right = below[:-half], below[half:]
            row = below.copy()
            row[:-half] = np.where(self.impacts[left] >= self.impacts[right], left, right)
            self.table.append(row)
        self.table = np.stack(self.table)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the largest impact of each stretch [start, end) lies; no stretch is empty."""
        row = np.frexp(end - start)[1] - 1
        left, right = self.table[row, start], self.table[row, end - (1 << row)]
        return np.where(self.impacts[left] >= self.impacts[right], left, right)

    def search(self, query: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Put this block's documents among the `best` (a heap of score and negative doc_id); returns how many were scored."""
        waiting, scored = [], 0

        def bound(low: int, high: int, start: np.ndarray, end: np.ndarray, firsts: np.ndarray) -> None:
            held = end > start
            if low < high and held.any():
                start, end, firsts = start[held], end[held], firsts[held]
                tops = self.largest(start, end)
                most = self.impacts[tops]
                total = int(most.sum())
                if total > 0 and (len(best) < k or total >= best[0][0]):
                    heapq.heappush(waiting, (-total, low, high, int(self.docs[tops[most.argmax()]]), start, end, firsts))

        def offer(doc: int, score: int) -> None:
            entry = (score, -int(self.doc_ids[doc]))
            if score > 0 and len(best) < k:
                heapq.heappush(best, entry)
            elif score > 0 and entry > best[0]:
                heapq.heapreplace(best, entry)

        firsts = query.astype(np.int64) * self.size
        bound(0, self.size, np.searchsorted(self.places, firsts), np.searchsorted(self.places, firsts + self.size), firsts)
        while waiting:
            total, low, high, split, start, end, firsts = heapq.heappop(waiting)
            if len(best) == k and -total < best[0][0]:
                break
            if high - low <= _SHORT:
                sizes = end - start
                at = np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
                # Sums stay far below 2^53, so they are exact.
                scores = np.bincount(self.docs[at] - low, self.impacts[at], high - low).astype(np.int64)
                for doc in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                    offer(low + int(doc), int(scores[doc]))
                scored += high - low
                continue
            here = np.searchsorted(self.places, firsts + split)
            held = (here < end) & (self.docs[np.minimum(here, len(self.docs) - 1)] == split)
            offer(split, int(self.impacts[here[held]].sum()))
            scored += 1
            bound(low, split, start, here, firsts)
            bound(split + 1, high, here + held, end, firsts)
        return scored


def search(queries: DataFrame, documents: DataFrame, k: int = 50, query_id: str = "item_id", text_col: str = "text",
           group_size: int = 2_000, block_docs: int = 4_096) -> DataFrame:
    """item_id, rank, doc_id, score: the k best documents with a score above 0 for every query.

    Equal scores go to the smaller doc_id.  A query's terms count once; rows that
    share an item_id are one query.  Null texts have no terms, rows without an id
    take no part.  Repeated documents are ranked each.
    """
    queries = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    groups = max(1, -(-queries.count() // group_size))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = None
    for i in range(groups):
        some = _search_group(queries.where(group == i).collect(), documents, k, text_col, block_docs)
        found = some if found is None else found.union(some)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_group(rows: list, documents: DataFrame, k: int, text_col: str, block_docs: int) -> DataFrame:
    """The best documents of every task for a group of queries, which is small enough for each task to hold."""
    spark = documents.sparkSession
    wanted: dict[int, set[bytes]] = {}
    for row in rows:
        wanted.setdefault(row["item_id"], set()).update(terms(row["text"]))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    counted = written(term_counts(documents, spark.sparkContext.broadcast(numbers), text_col), "term-counts")
    n_docs, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = spark.sparkContext.broadcast((
        {item: np.array(sorted(numbers[t] for t in own), np.int64) for item, own in wanted.items()}, weights, n_docs, length))

    def run(batches):
        queries, weights, n_docs, length = plan.value
        best: dict[int, list] = {item: [] for item in queries}
        for batch in batches:
            for block in (batch.slice(at, block_docs) for at in range(0, batch.num_rows, block_docs)):
                found, tfs = block.column("terms"), block.column("tfs")
                held = np.diff(found.offsets.to_numpy())
                m = 50 + 50 * block.column("n").to_numpy() * n_docs // max(length, 1)
                docs, tf = np.repeat(np.arange(len(held)), held), tfs.flatten().to_numpy().astype(np.int64)
                own = found.flatten().to_numpy()
                if not len(own):
                    continue
                lists = PostingLists(block.column("doc_id").to_numpy(), docs, own, weights[own] * (10**9 * tf // (1000 * tf + 20 * m[docs])))
                for item, query in queries.items():
                    lists.search(query, best[item], k)
        rows = [(item, -doc, score) for item, held in best.items() for score, doc in held]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")
