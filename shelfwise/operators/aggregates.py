"""Sums per period and per member, running totals and stacked bands.

All aggregations are hash aggregates with map-side partial aggregation, so a
hot key (a flagship store, a view selecting the whole table) is combined on
each executor before the shuffle.  Windows run only after aggregation, over
one row per period or member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import period_start, period_start_by


def _sum_total(amount: str = "amount"):
    # Sum of non-null amounts; 0 when every amount of the group is null.
    return F.coalesce(F.sum(amount), F.lit(0.0)).alias("total")


def period_totals(
    df: DataFrame,
    grain: str | None = "month",
    by: Sequence[str] = (),
    day: str = "sale_day",
    amount: str = "amount",
    grain_col: str | None = None,
) -> DataFrame:
    """``by..., period, total, n_rows``: one row per period holding a dated row.

    Undated rows and rows with a null ``by`` key drop out; there is no gap
    filling.  ``grain_col`` takes the grain from a column instead (one grain
    per row, as each saved view has its own).
    """
    period = period_start_by(day, grain_col) if grain_col else period_start(day, grain)
    kept = df.where(F.col(day).isNotNull())
    for b in by:
        kept = kept.where(F.col(b).isNotNull())
    return kept.groupBy(*by, period.alias("period")).agg(_sum_total(amount), F.count("*").alias("n_rows"))


def totals_by(df: DataFrame, keys: Sequence[str], amount: str = "amount") -> DataFrame:
    """``keys..., total, n_rows`` per distinct non-null key; dates are ignored."""
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(_sum_total(amount), F.count("*").alias("n_rows"))


def running_total(
    df: DataFrame, order: str = "period", partition: Sequence[str] = (), value: str = "total", name: str = "cumulative"
) -> DataFrame:
    """Add the running sum of ``value`` along ``order`` within ``partition``.

    Meant for aggregated input (one row per period), where the window holds a
    bounded number of rows per partition.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def stack_bands(df: DataFrame, within: Sequence[str], member_order: Sequence[str], value: str = "total") -> DataFrame:
    """Stack members within each ``within`` group: ``band_lo`` sums earlier members, ``band_hi`` adds this one."""
    w = Window.partitionBy(*within).orderBy(*member_order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("band_lo", F.coalesce(F.sum(value).over(w), F.lit(0.0))).withColumn(
        "band_hi", F.col("band_lo") + F.col(value)
    )
