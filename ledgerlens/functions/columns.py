"""Column expressions: text clean-up, day counts, rounding and ordering keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text fields: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (a JVM-side `btrim`)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, floored (negative if end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Number of date boundaries crossed from start to end (date(end) - date(start))."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("int")


def month_number(ts: str | Column) -> Column:
    """year * 12 + month, for month arithmetic."""
    return F.year(col(ts)) * 12 + F.month(col(ts))


def month_label(ts: str | Column) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def day_name(ts: str | Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(col(ts), "EEEE")


def pct(part: str | Column, whole: str | Column, scale: int, half_even: bool = False) -> Column:
    """100 * part / whole rounded to `scale` decimals, as a double.

    Rounded once, half away from zero or, with `half_even`, half to even.
    Undefined ratios (whole = 0 or null) give null.
    """
    return _rounded_ratio(part, whole, scale + 2, half_even).cast("double") / F.lit(float(10**scale))


def mean_money(total: str | Column, n: str | Column) -> Column:
    """total / n rounded to whole cents (half away from zero), null when n is 0."""
    return (_rounded_ratio(total, n, 2).cast("decimal(26,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)")


def _rounded_ratio(part: str | Column, whole: str | Column, digits: int, half_even: bool = False) -> Column:
    """part / whole as a whole number of 10^-digits.

    Counts and money (four decimals) are exact in decimal(38,4), so quotient
    and remainder are too, and the remainder alone decides the rounding.
    """
    exact = "decimal(38,4)"
    part, whole = col(part).cast(exact), col(whole).cast(exact)
    scaled, size = F.abs(part) * F.lit(10**digits), F.when(whole != 0, F.abs(whole))
    units, rest = F.call_function("div", scaled, size), 2 * (scaled % size)
    up = (rest > size) | ((rest == size) & (units % 2 == 1)) if half_even else rest >= size
    units = units + up.cast("long")
    return F.when((part < 0) != (whole < 0), -units).otherwise(units)


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double"))


def id_keys(c: str | Column = "customer_id") -> list[Column]:
    """What identifiers are ordered by: shorter text first, then by text.

    For digit strings this is numeric order.
    """
    return [F.length(col(c)), col(c)]


def id_order(c: str | Column = "customer_id") -> list[Column]:
    """Ascending order of identifiers (see `id_keys`)."""
    return [key.asc() for key in id_keys(c)]


def money(c: str | Column, scale: int = 4) -> Column:
    return col(c).cast(f"decimal(28,{scale})")
