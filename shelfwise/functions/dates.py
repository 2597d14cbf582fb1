"""Date expressions: parsing landed text dates, calendar periods and month shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar grains of the trend charts, finest first.
GRAINS = ("day", "week", "month", "quarter", "year")

# Two-part dates with a four-digit year last (day-first or month-first), or first.
_YEAR_LAST = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_sale_date(text: Column | str) -> Column:
    """Parse a landed sale date, preferring day-first.

    '/', '.' and '-' are equal separators.  ``d-m-yyyy`` is tried first; when
    that is not a real calendar date the same digits are read month-first;
    ``yyyy-m-d`` is read as year-month-day.  Anything else - null, empty text,
    words, extra characters or spaces, three-digit parts, impossible dates -
    gives null.  A regex guard fixes the shape; ``try_to_date`` resolves
    strictly, so 31-02 gives null instead of raising.  All of it runs inside
    whole-stage codegen.
    """
    text = F.col(text) if isinstance(text, str) else text
    norm = F.translate(text, "/.", "--")
    year_last = F.coalesce(F.try_to_date(norm, "d-M-yyyy"), F.try_to_date(norm, "M-d-yyyy"))
    return F.when(norm.rlike(_YEAR_LAST), year_last).when(norm.rlike(_YEAR_FIRST), F.try_to_date(norm, "yyyy-M-d"))


def period_start(day: Column | str, grain: str) -> Column:
    """First day of the day, Monday-started week, month, quarter or year holding ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    if grain == "day":
        return day
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.trunc(day, grain)


def period_start_by(day: Column | str, grain: Column | str) -> Column:
    """Like :func:`period_start`, with the grain taken from a column (one per row)."""
    day = F.col(day) if isinstance(day, str) else day
    grain = F.col(grain) if isinstance(grain, str) else grain
    expr = None
    for g in GRAINS:
        branch = period_start(day, g)
        expr = F.when(grain == g, branch) if expr is None else expr.when(grain == g, branch)
    return expr


def shift_months(day: Column | str, months: int | Column) -> Column:
    """Calendar shift by whole months, keeping the day and clamping to the month's end."""
    day = F.col(day) if isinstance(day, str) else day
    return F.add_months(day, months)
