"""Positions of pattern matches in texts, with column functions only.

Work on a text is about proportional to its length, however many matches it has:
positions are sums over blocks of matches, and no list is built by appending, which
copies it each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64
_SPAN = "array<struct<start: int, end: int, value: string, before: string, after: string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(size: Column) -> Column:
    """Numbers of the first items of all blocks, from 0; the size must be above 0."""
    return F.sequence(F.lit(0), size - 1, F.lit(_BLOCK))


def _block(first: Column, size: Column) -> Column:
    """Numbers of a block's items.  Items are read one by one, as `slice` copies the whole list first."""
    return F.sequence(first, F.least(first + _BLOCK, size) - 1)


def _up_to(n: Column) -> Column:
    """0 to n - 1; empty for 0."""
    return F.when(n >= 1, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def match_spans(text: Column, pattern: str, before: int = 0) -> Column:
    """Start, end, value and surroundings of all matches from left to right, as an array of structs.

    Positions count code points, the end is exclusive.  `before` in a span holds
    up to that many characters in front of it, `after` the one behind it.  The
    text between the matches and the matches themselves take turns, so their
    lengths give the positions.  The pattern must not match the empty string.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPAN)

    def placed(parts: Column) -> Column:
        """Of (gaps, values, size); there is one gap more than there are values."""

        def length(i: Column) -> Column:
            return F.length(F.get(parts["gaps"], i)) + F.length(F.get(parts["values"], i))

        in_blocks = F.transform(_blocks(parts["size"]), lambda first: F.aggregate(
            _block(first, parts["size"]), F.lit(0), lambda total, i: total + length(i)))
        return bound(in_blocks, lambda sizes: F.flatten(F.transform(_blocks(parts["size"]), lambda first: bound(
            F.aggregate(_up_to(first / _BLOCK), F.lit(0), lambda total, b: total + F.get(sizes, b)),
            lambda start: F.transform(_block(first, parts["size"]), lambda i: span(parts, i, F.aggregate(
                _up_to(i - first), start, lambda total, j: total + length(first + j))))))))

    def span(parts: Column, i: Column, at: Column) -> Column:
        """Match i, where `at` is the end of the one before."""
        gap, value = F.get(parts["gaps"], i), F.get(parts["values"], i)
        behind = F.concat(F.get(parts["gaps"], i + 1), F.coalesce(F.get(parts["values"], i + 1), F.lit("")))
        # Matches have a character or more, so that many of them are enough.
        earlier = F.array_join(F.transform(_up_to(F.least(i, F.lit(before))), lambda j: F.concat(
            F.right(F.get(parts["gaps"], i - F.least(i, F.lit(before)) + j), F.lit(before)),
            F.get(parts["values"], i - F.least(i, F.lit(before)) + j))), "")
        lead = F.when(F.length(gap) >= before, F.right(gap, F.lit(before))).otherwise(F.right(F.concat(earlier, gap), F.lit(before)))
        return bound(at + F.length(gap), lambda start: F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), lead.alias("before"),
            F.left(behind, F.lit(1)).alias("after")))

    # Most texts have no match; they need only the first search.
    return F.when(F.size(found) > 0, bound(
        F.struct(F.split(text, pattern, -1).alias("gaps"), found.alias("values"), F.size(found).alias("size")), placed)).otherwise(none)


def replace_spans(text: Column, spans: Column, label: str) -> Column:
    """The text with every span (start, end; ascending and apart from each other) replaced by a label.

    Cutting a piece out of a text means counting characters from its start, so
    the text is first cut into a part for each block of spans.
    """

    def replaced(row: Column) -> Column:
        def end_before(i: Column) -> Column:
            return F.when(i > 0, F.get(row["spans"], i - 1)["end"]).otherwise(0)

        def block(first: Column) -> Column:
            start, last = end_before(first), F.least(first + _BLOCK, row["size"]) - 1
            part = F.substring(row["text"], start + 1, F.get(row["spans"], last)["end"] - start)
            return bound(F.struct(part.alias("text"), start.alias("start")), lambda p: F.array_join(F.transform(
                _block(first, row["size"]), lambda i: F.concat(F.substring(
                    p["text"], end_before(i) - p["start"] + 1, F.get(row["spans"], i)["start"] - end_before(i)), F.lit(label))), ""))

        rest = F.substring(row["text"], end_before(row["size"]) + 1, F.length(row["text"]))
        return F.concat(F.array_join(F.transform(_blocks(row["size"]), block), ""), rest)

    return F.when(F.size(spans) > 0, bound(
        F.struct(text.alias("text"), spans.alias("spans"), F.size(spans).alias("size")), replaced)).otherwise(text)
