"""KPI cards: period changes by observed position and order baselines.

Sales cards compare the latest month with the month one and twelve
positions earlier in the list of months that have rows, so a missing month
shifts the comparison.  Order cards compare a selection with the whole,
unfiltered table in a window before the selection's earliest date (the
anchor): ``[a - 1 month, a)`` and ``[a - 1 year, a - 1 year + 1 month)``.

Everything is computed from additive partial aggregates - per (view, month)
and per calendar day of the whole table - so the same assembly serves a
batch run and a stream that merges micro-batch partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import percent_change, percent_change_defined, shift_months


def observed_change(
    totals: DataFrame, group_by: Sequence[str], period: str = "period", total: str = "total"
) -> DataFrame:
    """Per group: latest period, its total, totals 1 and 12 observed periods earlier, period count.

    Input has one row per (group, period); the window holds one group's
    periods, which are bounded by the calendar.
    """
    w = Window.partitionBy(*group_by).orderBy(F.desc(period))
    ranked = totals.withColumn("_rn", F.row_number().over(w))
    return ranked.groupBy(*group_by).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(period))).alias("latest_period"),
        F.max(F.when(F.col("_rn") == 1, F.col(total))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col(total))).alias("prev_1"),
        F.max(F.when(F.col("_rn") == 13, F.col(total))).alias("prev_12"),
        F.count("*").alias("n_periods"),
    )


def change_columns(changes: DataFrame, lag: int, prefix: str = "") -> list:
    """``value, previous, pct`` for a lag of 1 or 12 observed periods; all 0 with too few periods."""
    need = lag + 1
    prev = "prev_1" if lag == 1 else "prev_12"
    enough = F.col("n_periods") >= need
    value = F.when(enough, F.col("latest")).otherwise(F.lit(0.0))
    previous = F.when(enough, F.col(prev)).otherwise(F.lit(0.0))
    pct = F.when(enough, percent_change(F.col("latest"), F.col(prev))).otherwise(F.lit(0.0))
    return [value.alias(f"{prefix}value"), previous.alias(f"{prefix}previous"), pct.alias(f"{prefix}pct")]


def view_month_partials(selected: DataFrame) -> DataFrame:
    """Additive partials of selected rows per (view, month); month is null for undated rows."""
    return selected.groupBy("view_id", F.trunc("sale_day", "month").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.min("sale_day").alias("first_day"),
    )


def daily_partials(facts: DataFrame) -> DataFrame:
    """Additive partials of the whole table per calendar day (dated rows only)."""
    return (
        facts.where(F.col("sale_day").isNotNull())
        .groupBy(F.col("sale_day").alias("day"))
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n"))
    )


def merge_view_month_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("view_id", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"),
        F.min("first_day").alias("first_day"),
    )


def merge_daily_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("amount_sum").alias("amount_sum"), F.sum("amount_n").alias("amount_n")
    )


def baseline_windows(anchors: DataFrame) -> DataFrame:
    """Add the prior-month and prior-year windows of each ``anchor``; shifts clamp to month end."""
    return (
        anchors.withColumn("mom_start", shift_months("anchor", -1))
        .withColumn("mom_end", F.col("anchor"))
        .withColumn("yoy_start", shift_months("anchor", -12))
        .withColumn("yoy_end", shift_months("yoy_start", 1))
    )


def baseline_stats(windows: DataFrame, daily: DataFrame, key: str = "view_id") -> DataFrame:
    """Add whole-table row counts and amount sums inside each key's two windows.

    ``daily`` has one row per calendar day - a size bounded by the calendar -
    so it is the broadcast side of the range join.  Every other column of
    ``windows`` is carried through with ``first`` (it is constant per key), so
    the plan stays one chain with no self-join.
    """
    d = F.broadcast(daily.select(
        "day", F.col("n_rows").alias("_d_rows"), F.col("amount_sum").alias("_d_sum"), F.col("amount_n").alias("_d_n")
    ))
    in_mom = (F.col("day") >= F.col("mom_start")) & (F.col("day") < F.col("mom_end"))
    in_yoy = (F.col("day") >= F.col("yoy_start")) & (F.col("day") < F.col("yoy_end"))
    joined = windows.join(d, in_mom | in_yoy, "left")

    def cond_sum(flag, c):
        return F.sum(F.when(flag, F.col(c)))

    carried = [F.first(c).alias(c) for c in windows.columns if c != key]
    return joined.groupBy(key).agg(
        *carried,
        F.coalesce(cond_sum(in_mom, "_d_rows"), F.lit(0)).alias("mom_rows"),
        cond_sum(in_mom, "_d_sum").alias("mom_amount_sum"),
        F.coalesce(cond_sum(in_mom, "_d_n"), F.lit(0)).alias("mom_amount_n"),
        F.coalesce(cond_sum(in_yoy, "_d_rows"), F.lit(0)).alias("yoy_rows"),
        cond_sum(in_yoy, "_d_sum").alias("yoy_amount_sum"),
        F.coalesce(cond_sum(in_yoy, "_d_n"), F.lit(0)).alias("yoy_amount_n"),
    )


def view_kpis(views: DataFrame, view_months: DataFrame, daily: DataFrame) -> DataFrame:
    """One wide row per view with every KPI input: orders, order value, anchor, windows and sales changes.

    One aggregate per view gives the order statistics, the anchor and the
    view's month sums, newest first (a list bounded by the calendar, not by
    the rows); positions 1, 2 and 13 of that list are the latest month and
    the months one and twelve observed months earlier.
    """
    month_total = F.struct(F.col("month").alias("period"), F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("total"))
    per_view = view_months.groupBy("view_id").agg(
        F.sum("n_rows").alias("orders"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").alias("amount_n"),
        F.min("first_day").alias("anchor"),
        F.sort_array(F.collect_list(F.when(F.col("month").isNotNull(), month_total)), asc=False).alias("months"),
    )
    months = F.col("months")
    base = views.select("view_id").join(per_view, "view_id", "left").select(
        "view_id",
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        "amount_sum", "amount_n", "anchor",
        F.coalesce(F.size(months), F.lit(0)).alias("n_periods"),
        F.get(months, 0)["period"].alias("latest_period"),
        F.get(months, 0)["total"].alias("latest"),
        F.get(months, 1)["total"].alias("prev_1"),
        F.get(months, 12)["total"].alias("prev_12"),
    )
    stats = baseline_stats(baseline_windows(base), daily)
    return (
        stats.withColumn("order_value", F.try_divide(F.col("amount_sum"), F.col("amount_n").cast("double")))
        .withColumn("mom_mean", F.try_divide(F.col("mom_amount_sum"), F.col("mom_amount_n").cast("double")))
        .withColumn("yoy_mean", F.try_divide(F.col("yoy_amount_sum"), F.col("yoy_amount_n").cast("double")))
    )


def scorecard_rows(kpis: DataFrame) -> DataFrame:
    """Six cards per view: sales, orders and order_value, each mom and yoy."""
    def card(metric, comparison, value, previous, pct):
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(comparison).alias("comparison"),
            value.cast("double").alias("value"),
            previous.cast("double").alias("previous"),
            pct.cast("double").alias("pct"),
        )

    s1 = change_columns(kpis, 1)
    s12 = [s1[0], *change_columns(kpis, 12)[1:]]  # both cards show the latest month
    orders = F.col("orders").cast("double")
    mom_rows = F.col("mom_rows").cast("double")
    yoy_rows = F.col("yoy_rows").cast("double")
    cards = F.array(
        card("sales", "mom", *s1),
        card("sales", "yoy", *s12),
        card("orders", "mom", orders, mom_rows, percent_change(orders, mom_rows)),
        card("orders", "yoy", orders, yoy_rows, percent_change(orders, yoy_rows)),
        card("order_value", "mom", F.col("order_value"), F.col("mom_mean"),
             percent_change_defined(F.col("order_value"), F.col("mom_mean"))),
        card("order_value", "yoy", F.col("order_value"), F.col("yoy_mean"),
             percent_change_defined(F.col("order_value"), F.col("yoy_mean"))),
    )
    return kpis.select("view_id", F.inline(cards))
