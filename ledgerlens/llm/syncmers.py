"""Document fingerprints from closed syncmers.

A text is a row of words; longer runs without white space are cut into pieces of
24 characters.  A window of K words is a closed syncmer if, of the pairs of
neighbouring words in it, the one with the smallest hash is the first or the
last.  Whether a window is chosen depends on nothing outside it, so two texts
that share a passage choose the same anchors in it.  The fingerprint is the list
of all anchors with their positions.  Two texts are as alike as the share of
anchors that pair up; anchors that occur repeatedly pair up in the order of their
positions.  Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import with_previous

K = 6


def anchors(text: Column) -> Column:
    """array<struct<at: int, hash: int>>: word position and hash of every closed syncmer.

    A text of fewer than K words is one anchor as a whole, an empty one has none.
    """
    words = F.transform(F.regexp_extract_all(text, F.lit(r"\S{1,24}"), F.lit(0)), lambda w: F.xxhash64(w))
    return _with(words, lambda w: F.when(F.size(w) < K, F.when(F.size(w) > 0, F.array(_anchor(F.lit(0), F.hash(w)))).otherwise(
        F.array().cast("array<struct<at: int, hash: int>>"))).otherwise(_with(_pairs(w), lambda p: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(w) - K), lambda i: _closed(p, i)),
            lambda i: _anchor(i, F.hash(*[F.get(p, i + j) for j in range(0, K - 1, 2)], F.get(p, i + K - 2)))))))


def _with(value: Column, use) -> Column:
    """use(value) with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchor(at: Column, hashed: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), hashed.alias("hash"))


def _pairs(words: Column) -> Column:
    n = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def _closed(pairs: Column, i: Column) -> Column:
    """Whether the smallest of the K - 1 pairs from i on is the first or the last."""
    edge = F.least(F.get(pairs, i), F.get(pairs, i + K - 2))
    inner = F.least(*[F.get(pairs, i + j) for j in range(1, K - 2)])
    return edge <= inner


def numbered(hashes: Column) -> Column:
    """array<long>: every anchor hash with the number of equal ones before it, so that all values differ."""

    def number(ordered: Column) -> Column:
        return F.transform(ordered, lambda h, i: F.shiftleft(h.cast("long"), 32) + F.when(
            (i > 0) & (F.get(ordered, i - 1) == h), i + 1 - F.array_position(ordered, h)).otherwise(F.lit(0)))

    return _with(F.sort_array(hashes), number)


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors (0 to 1) that two texts have in common, from their numbered hashes; 1 for two empty texts."""
    return _with(F.size(F.array_intersect(a, b)), lambda common: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        common / (F.size(a) + F.size(b) - common)))


def digest(fingerprint: Column) -> Column:
    """32 hexadecimal digits for all anchors and positions.  Equal fingerprints have equal digests."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), fingerprint)), 16, "0") for seed in (1, 2)])


def following(documents: DataFrame) -> DataFrame:
    """doc_id, of: for every document `of` the next larger doc_id, and for the largest the smallest.

    Also `taken`, the characters to take from its start: a quarter of the length of `of`.
    """
    sizes = (documents.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n")).withColumn("_all", F.lit(0)))
    ordered = with_previous(sizes, ["_all"], ["doc_id"], ["doc_id", "n"])
    last = sizes.agg(F.max_by(F.struct("doc_id", "n"), "doc_id").alias("last"))  # one row
    return ordered.join(F.broadcast(last)).select(
        "doc_id", F.coalesce("prev_doc_id", "last.doc_id").alias("of"),
        F.floor(F.coalesce("prev_n", "last.n") / 4).cast("int").alias("taken"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Digests of the fingerprints of every document and of an edited copy, and their likeness.

    The edited copy ends in the start of the next document (by doc_id) instead
    of its own last quarter.  Null texts count as empty.  Rows without doc_id
    have no place in the order and are left out; of rows that share a doc_id the
    first text in order stands for the document that others take from.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = (texts.join(following(documents), "doc_id")
             .select(F.col("of").alias("doc_id"), F.substring("text", F.lit(1), F.col("taken")).alias("head"),
                     F.transform(anchors(F.col("text")), lambda a: a["hash"]).alias("hashes"))
             .groupBy("doc_id").agg(F.min(F.struct("head", "hashes")).alias("next")))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next.head", F.lit(1), quarter))
    return (texts.join(heads, "doc_id").withColumn("edited", edited)
            .withColumns({"print": anchors(F.col("text")), "edited_print": anchors(F.col("edited"))})
            .withColumn("own", numbered(F.col("print.hash")))
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    digest(F.col("print")).alias("fingerprint"), digest(F.col("edited_print")).alias("edited_fingerprint"),
                    likeness(F.col("own"), numbered(F.col("edited_print.hash"))).alias("near_edited"),
                    likeness(F.col("own"), numbered(F.col("next.hashes"))).alias("near_next")))
