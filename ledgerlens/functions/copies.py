"""Tell rows that have no equal row from those that may have one, without moving whole rows.

Grouping a wide table by all its columns shuffles every row, although few rows
have a copy.  Equal rows have equal hashes, so a row whose hash occurs once has
no copy.  Only the hashes are shuffled and counted; those that occur again are
marked in a bitmap of fixed size.  Rows with an unmarked hash stay where they
are, in the order of the source.  The others, all real copies and a few rows
that share a bit with one, are then compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# The bitmap has 2^26 bits in words of 64: at most about 30 MB on each executor.
_WORDS = 1 << 20


def _word(code: Column) -> Column:
    return F.shiftrightunsigned(code, 6).bitwiseAND(_WORDS - 1)


def _bit(code: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int"))


def _marks(codes: DataFrame) -> DataFrame:
    """The bitmap of the hashes in column `code`, one row per word that has a bit set."""
    checkpoint_root(codes.sparkSession)
    return (codes.groupBy(_word(F.col("code")).alias("_word")).agg(F.bit_or(_bit(F.col("code"))).alias("_marked"))
            .checkpoint(eager=True))


def _split(df: DataFrame, columns: Sequence[str], marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` whose hash is unmarked, and those whose hash is marked."""
    code = F.xxhash64(*columns)
    marked = df.withColumn("_word", _word(code)).join(F.broadcast(marks), "_word", "left")
    found = F.coalesce(F.col("_marked").bitwiseAND(_bit(code)) != 0, F.lit(False))
    return marked.where(~found).select(*df.columns), marked.where(found).select(*df.columns)


def split_copies(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` without a row equal in `columns` (nulls equal), and all others, which may have one."""
    codes = df.groupBy(F.xxhash64(*columns).alias("code")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _split(df, columns, _marks(codes))


def drop_known(df: DataFrame, known: DataFrame, columns: Sequence[str], also: Column | None = None) -> DataFrame:
    """The rows of `df` that equal no row of `known` in `columns` (a null equals nothing).

    `also` is a further condition on both rows, so `known` may hold other columns
    under names of their own.  Only rows whose hash occurs on both sides are joined.
    """
    code = F.xxhash64(*columns).alias("code")
    marks = _marks(df.select(code).join(known.select(code), "code", "left_semi"))
    new, maybe = _split(df, columns, marks)
    _, held = _split(known, columns, marks)
    held = held.withColumnsRenamed({c: f"_known_{c}" for c in columns})
    equal = F.lit(True) if also is None else also
    for c in columns:
        equal = equal & (F.col(c) == F.col(f"_known_{c}"))
    return new.union(maybe.join(held, equal, "left_anti"))
