"""Numeric expressions: NaN handling, percent change and the log target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so sums and means skip it the way they skip missing values."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def percent_change(value: Column | str, previous: Column | str) -> Column:
    """100 * (value - previous) / previous; 0 when previous is 0 (or missing)."""
    value, previous = _col(value), _col(previous)
    change = F.try_divide((value - previous) * F.lit(100.0), previous)
    return F.when(F.coalesce(previous, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(change)


def percent_change_defined(value: Column | str, previous: Column | str) -> Column:
    """Like :func:`percent_change`, but null when either side is null; 0 when previous is 0."""
    value, previous = _col(value), _col(previous)
    change = F.try_divide((value - previous) * F.lit(100.0), previous)
    return (
        F.when(value.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(previous == 0, F.lit(0.0))
        .otherwise(change)
    )


def log_target(amount: Column | str) -> Column:
    """ln(amount + 1); null for null, NaN or amounts at or below -1."""
    amount = nan_to_null(amount)
    return F.when(amount > -1, F.log1p(amount))
