"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Two documents link when their shingle sets have a Jaccard likeness of at least
0.8.  Candidates come from PartEnum signatures.  Sets are put into bands of
similar size.  For two sets in reach of each other, the likeness bounds in how
many shingles they can differ, say k.  The domain of shingles is cut into more
than k parts, so at least one part holds exactly the same shingles in both sets.
A signature is the content of one part; small sets, whose parts hold too little,
use every pair of parts instead.

Sets of any size take part and no link is lost:

* Documents with equal sets form a class; one of them stands for all.
* There are more parts than k + 1, so linked sets agree in several of them.  A
  set may therefore pass over that many signatures shared by very many sets
  (empty parts, a line that everyone quotes).  Sets with more of those keep them.
* In a group with the same signature, each set is first compared with a central
  one, then with one that shares its rarest signature.  What is linked is then
  one component, and only pairs from different components are still of interest.
* A parity sketch of each set gives a lower bound of the difference.  In large
  groups the remaining sets are held against the others by their sketches, block
  by block, and only pairs within the bound become rows and have their sets compared.
  Each set first meets only the closest one of another component: near copies then
  join their component by a single link, and few pairs are left for the last round.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import small_batches, written

WORDS = 5
_COMMON = 24  # a signature shared by more sets is common
_BLOCK = 4_000  # sets compared by sketch in one go
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[4]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words.

    Words are parted by ASCII white space, A-Z are lower-cased.  A text of fewer
    words is one shingle, one without words an empty set.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        total = _mixed(total + hashes[i:i + n] * _ODD[i])
    return np.unique(total)


def bands(size: int) -> list[tuple[int, int, int, int]]:
    """For a set's size, its roles as (band, parts, parts per signature, spare agreements).

    A band holds the smaller set of a pair; a set also takes part in the band
    below if a linked smaller set could lie there.
    """
    found, low = [], 4
    for band in itertools.count():
        high = low * 3 // 2
        if low > size:
            return found
        if size * 4 // 5 < high:  # sizes of linked sets differ by at most a fifth
            # |r| + |s| <= 2.25 (high - 1), and linked sets differ in at most a ninth of that.
            differ = (high - 1) // 4
            if differ <= 6:
                found.append((band, differ + 2, 2, 0))
            else:
                spare = 1 + differ // 8
                found.append((band, differ + 1 + spare, 1, spare))
        low = high


def signatures(hashes: np.ndarray) -> list[dict]:
    """One list of signatures per role; sorted hashes make every part a slice."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes))])
    out = []
    for band, parts, picked, spare in bands(len(hashes)):
        edges = (np.arange(1, parts, dtype=np.float64) * 2.0**64 / parts).astype(np.uint64)
        cut = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
        held = _mixed((sums[cut[1:]] - sums[cut[:-1]]) ^ _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        if picked == 2:
            i, j = np.triu_indices(parts, 1)
            held = _mixed(held[i] * _ODD[0] + held[j])
        out.append({"spare": spare, "own": held.view(np.int64)})
    return out


def sketch(hashes: np.ndarray) -> bytes:
    """Parities of shingle counts in 2^b cells, four to eight for each shingle.

    A shingle in only one of two sets flips one cell, so the sets differ in at
    least as many shingles as their sketches do in cells.
    """
    cells = max(64, 4 << int(len(hashes)).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1, bitorder="little").tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the size of the shortest."""
    rows = [np.frombuffer(x, np.uint64) for x in sketches]
    size = min(map(len, rows), default=1)
    return np.array([np.bitwise_xor.reduce(x.reshape(-1, size), axis=0) for x in rows], np.uint64).reshape(-1, size)


def least_difference(a: bytes, b: bytes) -> int:
    """Cells in which two sketches differ."""
    x, y = folded([a, b])
    return int(np.bitwise_count(x ^ y).sum())


def within_bound(ids, in_component, sizes, sketches, closest: bool = False) -> list[np.ndarray]:
    """Pairs of different components whose sketches allow a link, each once, and the cells in which they differ.

    The largest component's members are only compared with those of others.  With
    `closest`, every set outside the largest component has one pair at most, that
    with the least difference.
    """
    names, own = np.unique(in_component, return_inverse=True)
    rest = np.flatnonzero(own != np.bincount(own).argmax())
    cells, left, right, cells_apart = folded(sketches), [], [], []
    for i in rest:
        far = own != own[i]
        if not closest:
            far[rest[rest < i]] = False  # met from their side
        near = np.flatnonzero(far & (5 * np.minimum(sizes, sizes[i]) >= 4 * np.maximum(sizes, sizes[i])))
        differ = np.bitwise_count(cells[near] ^ cells[i]).sum(axis=1, dtype=np.int64)
        allowed = 9 * differ <= sizes[near] + sizes[i]
        near, differ = near[allowed], differ[allowed]
        if closest and len(near):
            near, differ = near[[differ.argmin()]], differ[[differ.argmin()]]
        left.append(np.full(len(near), ids[i]))
        right.append(ids[near])
        cells_apart.append(differ)
    none = np.empty(0, np.int64)
    return [np.concatenate([none, *column]) for column in (left, right, cells_apart)]


def _per_text(df: DataFrame, text_col: str, schema: str, build) -> DataFrame:
    """doc_id and what `build` makes of the list of shingle sets of some hundred texts."""

    def run(batches):
        for batch in batches:
            for rows in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                made = build([shingle_set(t) for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), **made})

    return df.select(F.col("doc_id").cast("long"), text_col).mapInArrow(run, "doc_id long, " + schema)


def described(df: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, digest (null for an empty set) and sketch of every whole text."""

    def build(sets: list[np.ndarray]) -> dict:
        import xxhash

        return {"n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "sketch": pa.array(map(sketch, sets), pa.binary())}

    return _per_text(df, text_col, "n_shingles long, digest binary, sketch binary", build)


def signed(df: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id, role, spare, signature: one row per signature of every whole text."""
    roles = pa.list_(pa.struct([("spare", pa.int32()), ("own", pa.list_(pa.int64()))]))
    made = _per_text(df, text_col, "roles array<struct<spare: int, own: array<long>>>",
                     lambda sets: {"roles": pa.array([signatures(s) for s in sets], roles)})
    return (made.select("doc_id", F.posexplode("roles").alias("role", "s"))
            .select("doc_id", "role", "s.spare", F.explode("s.own").alias("signature")))


def _shared(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """signature, doc_id, sets (how many have it) for signatures of several sets, less the common ones a set may pass over."""
    # A set has at most one row per signature and hundreds of signatures, so even
    # one that all sets share is a small part of all rows; the window only counts.
    counted = rows.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("sets > 1")
    # Few signatures are shared, so it is cheaper to leave out copies only now.
    counted = written(written(counted, "signatures").join(copies, "doc_id", "left_anti"), "signatures")
    common = F.col("sets") > _COMMON
    many = counted.groupBy("doc_id", "role", "spare").agg(F.count_if(common).alias("common"))
    return (counted.join(many.where("common > spare").select("doc_id", "role", F.lit(True).alias("keeps")), ["doc_id", "role"], "left")
            .where(~common | F.col("keeps")).select("signature", "doc_id", "sets").distinct())


def _remaining(placed: DataFrame, sets: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) that share a signature, lie in different components and may be linked.

    With `closest`, only large groups take part, with one pair per set.
    """
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count(F.lit(1)).alias("members")).where("low < high")
    placed = placed.select("signature", "doc_id", "component").join(split.select("signature", "members"), "signature")
    few = placed.where(F.col("members") <= _COMMON)
    left, right = (few.select("signature", F.col("doc_id").alias(n), F.col("component").alias(f"in_{n}")) for n in "ab")
    pairs = left.join(right, "signature").where("in_a < in_b").select("a", "b")
    # Every pair of blocks of a large group is a group of its own.
    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    many = (placed.where(F.col("members") > _COMMON).join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def compare(rows: pa.Table) -> pa.Table:
        return pa.table(within_bound(rows["doc_id"].to_numpy(), rows["component"].to_numpy(), rows["n_shingles"].to_numpy(),
                                     rows["sketch"].to_pylist(), closest), ["a", "b", "differ"])

    near = (many.groupBy("signature", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .applyInArrow(compare, "a long, b long, differ long"))
    if closest:
        pairs = near.groupBy("a").agg(F.min(F.struct("differ", "b"))["b"].alias("b"))
    else:
        pairs = pairs.union(near.select("a", "b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, df: DataFrame, text_col: str) -> DataFrame:
    """Of the pairs (a, b), those whose sets are alike enough."""

    @F.arrow_udf("boolean")
    def possible(x: pa.Array, y: pa.Array, total: pa.Array) -> pa.Array:
        return pa.array([9 * least_difference(a.as_buffer(), b.as_buffer()) <= n for a, b, n in zip(x, y, total.to_pylist())], pa.bool_())

    @F.arrow_udf("binary")
    def set_of(texts: pa.Array) -> pa.Array:
        return pa.array((shingle_set(t.as_py()).tobytes() for t in texts), pa.binary())

    @F.arrow_udf("boolean")
    def alike(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(x, y):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= 80 * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)").where(possible("sketch_a", "sketch_b", F.expr("n_a + n_b")))
            .select("a", "b"))
    near = written(near, "candidates")
    wanted = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    whole = written(df.select(F.col("doc_id").cast("long"), text_col).join(wanted, "doc_id")
                    .select("doc_id", set_of(text_col).alias("set")), "shingle-sets")
    return (near.join(whole.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(whole.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
            .where(alike("set_a", "set_b")).select("a", "b"))


def link_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    A document without words has an empty set and only itself as component.
    Rows that share a doc_id count as one document with several texts; rows
    without doc_id are left out.
    """
    with small_batches(df.sparkSession):
        return _link_documents(df.where("doc_id is not null"), text_col)


def _link_documents(df: DataFrame, text_col: str) -> DataFrame:
    sets = written(described(df, text_col), "shingles")
    classes = written(sets.where("digest is not null").groupBy("digest")
                      .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "classes")
    copies = (sets.select("doc_id", "digest").join(classes.where("first < last"), "digest").where("doc_id <> first")
              .select("doc_id").distinct())
    groups = written(_shared(signed(df, text_col), copies), "groups")
    # A set that shares its signatures with most others lies in the middle of its group.
    central = groups.groupBy("doc_id").agg(F.sum("sets").alias("central"))
    placed = written(groups.join(central, "doc_id").withColumn("component", F.col("doc_id")), "placed")
    links = None
    for step in ("central", "rarest", "closest", "remaining"):
        if step in ("closest", "remaining"):
            pairs = _remaining(placed, sets, step == "closest")
        else:
            middle = placed.groupBy("signature").agg(F.max(F.struct("central", "doc_id", "component")).alias("m"))
            other = placed.join(middle, "signature").where("component <> m.component").groupBy(F.col("doc_id").alias("a"))
            pairs = other.agg((F.max("m") if step == "central" else F.min_by("m", "sets"))["doc_id"].alias("b"))
        found = written(_linked(pairs, sets, df, text_col), "links")
        links = found if links is None else links.union(found)
        if step != "remaining":
            placed = written(placed.drop("component").join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
                             .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    joined = components(links).withColumnRenamed("node", "first")
    named = classes.join(joined, "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
