"""Helpers for calendar quarters and run timestamps."""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal


def quarter_number(date_col: Column | str) -> Column:
    """Return ``year * 4 + quarter``, so that consecutive quarters differ by 1."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(date_col, "quarter")


def to_timestamp_ntz(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, independent of the session and system time zones."""
    return F.expr(literal(timestamp))


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    year = day.year - years
    return day.replace(
        year=year, day=min(day.day, calendar.monthrange(year, day.month)[1])
    )
