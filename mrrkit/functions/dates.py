"""Date expressions shared by the revenue operators.

All timestamp columns are instants. Business rules compare their calendar date
in UTC, which ``utc_date`` computes from the epoch value, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (floor of the epoch day)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(day)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def whole_months(term: Column | str) -> Column:
    """A fractional month count rounded half away from zero (12.5 -> 13)."""
    term = F.col(term) if isinstance(term, str) else term
    return F.round(term.cast("double"), 0).cast("int")


def inclusive_term_end(effective: Column | str, term_months: Column | str) -> Column:
    """Last day covered by a term that starts on ``effective``.

    ``effective`` plus the term in whole calendar months (clamped to the month's
    last day, so Jan 31 + 1 month is the end of February), minus one day.
    NULL when either input is NULL.
    """
    effective = F.col(effective) if isinstance(effective, str) else effective
    return F.date_sub(F.add_months(effective, whole_months(term_months)), 1)


def month_sequence(first: Column, last: Column) -> Column:
    """Array of first-of-month dates from ``first`` to ``last`` inclusive.

    Empty when ``first`` is after ``last`` (Spark's sequence would raise).
    """
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
