"""Column -> Column building blocks. All are native Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO dates first, then US month/day/two-digit-year (two-digit years read as 20yy).
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yy")

# Traffic channels of the site and of the survey approach, in their canonical spelling.
CHANNELS = ("Landing Page", "Website", "Email", "Facebook")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conditional_value(test: Column, if_true: Column | str, otherwise: Column | str) -> Column:
    """``if_true`` where ``test`` holds, ``otherwise`` elsewhere (a null test takes ``otherwise``)."""
    t = if_true if isinstance(if_true, Column) else F.lit(if_true)
    o = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return F.when(test, t).otherwise(o)


def format_code(prefix: Column | str, number: Column | str, width: int = 4) -> Column:
    """Prefix followed by the number zero-padded to at least ``width`` digits; null if either is null.

    Unlike ``lpad`` this never cuts digits, so 12345 stays 12345.
    """
    p = prefix if isinstance(prefix, Column) else F.lit(prefix)
    n = _col(number)
    padded = F.format_string(f"%0{width}d", n.cast("long"))
    return F.when(p.isNotNull() & n.isNotNull(), F.concat(p, padded))


def classify_prefix(code: Column | str, labels: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first (case-sensitive) prefix the code starts with, else ``default`` (also for null)."""
    c = _col(code)
    expr = None
    for prefix, label in labels:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_date(text: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS, trim: bool = True) -> Column:
    """First format that parses the (trimmed) text as a real calendar date; null otherwise."""
    t = _col(text)
    if trim:
        t = F.trim(t)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def parse_date_strict(text: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Like :func:`parse_date` but fails the query when non-null text matches no format."""
    t = _col(text)
    parsed = parse_date(t, formats)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable date: "), t))).otherwise(parsed)


def date_span(start: Column | str, end: Column | str, inclusive: bool = False) -> Column:
    """Days from start to end, plus one when the last day counts."""
    span = F.datediff(_col(end), _col(start))
    return span + 1 if inclusive else span


def date_offset(start: Column | str, days: Column | str) -> Column:
    """Start date moved by a per-row number of days."""
    return F.date_add(_col(start), _col(days).cast("int"))


def cast_flag(value: Column | str, null_as: bool | None = True) -> Column:
    """0 is false and any other number true; null becomes ``null_as`` (true by default)."""
    v = _col(value)
    test = v != F.lit(0)
    return test if null_as is None else F.coalesce(test, F.lit(null_as))


def trim_upper(value: Column | str) -> Column:
    return F.upper(F.trim(_col(value)))


def trim_lower(value: Column | str) -> Column:
    return F.lower(F.trim(_col(value)))


def canonical_choice(value: Column | str, choices: Sequence[str], unknown: str = "unknown") -> Column:
    """Match trimmed text case-insensitively to one of ``choices``, returned in their spelling."""
    key = trim_lower(value)
    expr = None
    for choice in choices:
        cond = key == F.lit(choice.lower())
        expr = F.when(cond, F.lit(choice)) if expr is None else expr.when(cond, F.lit(choice))
    return expr.otherwise(F.lit(unknown))


def canonical_channel(value: Column | str) -> Column:
    """Traffic channel in its canonical spelling, or ``unknown`` for anything else and null."""
    return canonical_choice(value, CHANNELS, "unknown")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock (zone-free, so no DST jumps)."""
    return F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00:00 (zone-free)."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (timestamps), microsecond exact."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def seconds_between_floor(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def date_key(d: Column | str) -> Column:
    """yyyymmdd of a date or timestamp as an integer."""
    dd = F.to_date(_col(d))
    return (F.year(dd) * 10000 + F.month(dd) * 100 + F.dayofmonth(dd)).cast("int")
