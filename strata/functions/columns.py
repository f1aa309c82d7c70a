"""Column expressions shared by the reports.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst can push them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
PCT = "decimal(18,2)"
EPOCH = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_ntz(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ts_ntz('2024-02-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def in_period(ts: str | Column, period: Sequence[str]) -> Column:
    """``start <= ts <= end`` with both ends inclusive; a NULL time is outside."""
    start, end = period
    return col(ts).between(ts_ntz(start), ts_ntz(end))


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch of a zone-less timestamp, read as UTC wall clock."""
    return F.unix_timestamp(col(ts))


def ntz_from_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return ts_ntz(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def epoch_bucket(ts: str | Column, seconds: int) -> Column:
    """Start of the fixed-width bucket holding ``ts``, buckets aligned to the epoch."""
    s = epoch_seconds(ts)
    return ntz_from_seconds(s - F.pmod(s, F.lit(seconds)))


def count_if(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; 0 when none (a NULL predicate does not count)."""
    return F.count(F.when(predicate, F.lit(1)))


def sum_if(predicate: Column, value: str | Column) -> Column:
    """``SUM(CASE WHEN p THEN v END)``: NULL when no row qualifies or every value is NULL."""
    return F.sum(F.when(predicate, col(value)))


def money_sum(value: str | Column) -> Column:
    return F.sum(col(value)).cast(MONEY_SUM)


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division ``floor(a / b)`` for positive ``b``, without doubles."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return (a - F.pmod(a, b)) / b


def half_up_ratio(num: str | Column, den: str | Column, scale: int = 100) -> Column:
    """``round(scale * num / den, 2)`` for non-negative counts, exact and half up.

    Integer arithmetic avoids the double rounding of a rounded quotient.
    A zero or NULL divisor gives NULL.
    """
    n, d = col(num), col(den)
    hundredths = int_div(n.cast("decimal(38,0)") * (200 * scale) + d, d * 2)
    return F.when(d > 0, (hundredths / 100).cast(PCT))


def half_up_money_ratio(amount: str | Column, den: str | Column, scale: int) -> Column:
    """``round(scale * amount / den, 2)`` for a money amount over a positive count, half up."""
    cents = (col(amount) * 100).cast("decimal(38,0)")
    d = col(den)
    mag = int_div(F.abs(cents) * (2 * scale) + d, d * 2)
    hundredths = F.when(cents < 0, -mag).otherwise(mag)
    return F.when(d > 0, (hundredths / 100).cast(PCT))


def money_text(amount: str | Column, symbol: str) -> Column:
    """``'$12.50'`` or ``'$-12.50'``: the symbol, then the amount with exactly two decimals."""
    return F.concat(F.lit(symbol), col(amount).cast(MONEY_SUM).cast("string"))


def percent_text(value: str | Column) -> Column:
    """``'12.50%'``: a percentage with exactly two decimals and a percent sign."""
    return F.concat(col(value).cast(PCT).cast("string"), F.lit("%"))


def format_percent(num: str | Column, den: str | Column, scale: int = 100) -> Column:
    """``round(scale * num / den, 2)`` followed by ``%``; ``scale=1`` gives the unscaled fraction text."""
    return F.concat(half_up_ratio(num, den, scale).cast("string"), F.lit("%"))


def quarter_end(d: str | Column) -> Column:
    """Last day of the calendar quarter holding the date."""
    first = F.trunc(col(d).cast("date"), "quarter")
    return F.date_sub(F.add_months(first, 3), 1)


def month_start(ts: str | Column) -> Column:
    return F.trunc(col(ts).cast("date"), "month")


def shift_from_next_day(d: str | Column, months: int) -> Column:
    """``add_months(d + 1 day, months)``: shifts a date so that month ends line up."""
    return F.add_months(F.date_add(col(d), 1), months)


def quantize(value: str | Column, step: int) -> Column:
    """``step * trunc(value / step)``, truncating toward zero, exact for decimals."""
    v = col(value)
    return F.when(v >= 0, F.floor(v / step)).otherwise(F.ceil(v / step)) * step
