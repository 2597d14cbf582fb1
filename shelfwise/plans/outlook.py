"""Weekly sales of every store for the coming quarter, and how well the same method did in the last one.

A store's forecast is its usual level times the season's.  The level is the median
of its weekly totals over a year, each divided by the season of its week; medians
leave single outliers without effect.  The season of a week is the median over all
stores of a total against the store's median, and is expected to return 52 weeks later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.aggregates import period_totals
from shelfwise.plans.common import sales
from shelfwise.session import ensure_checkpoint_dir

WEEKS = 13
YEAR = 52
#: Weeks that a store's level is taken from, and years that a season is averaged over.
LEVEL_WEEKS = 52
SEASONS = 2


def _weeks(start: int, end: int) -> Column:
    """A row for each week from ``start`` to ``end`` weeks after ``last``."""
    return F.explode(F.sequence(F.date_add("last", 7 * start), F.date_add("last", 7 * end), F.expr("INTERVAL 7 DAYS"))).alias("week_start")


def forecast_quarter(totals: DataFrame, stores: DataFrame, last: DataFrame) -> DataFrame:
    """``store, week_start, forecast`` for the 13 weeks after the week in ``last`` (one row, ``last``).

    Only ``totals`` (store, week_start, total) up to that week count.  A week
    without sales is 0, back to the first week of any store; a store without any gets 0.
    """
    known = totals.join(F.broadcast(last)).where("week_start <= last")
    first = known.agg(F.min("week_start").alias("first"))
    grid = stores.join(F.broadcast(last)).join(F.broadcast(first)).select("store", "last", "first", _weeks(1 - SEASONS * YEAR, 0))
    filled = grid.where("week_start >= first").join(known.drop("last"), ["store", "week_start"], "left").fillna(0.0, ["total"])
    recent = F.col("week_start") > F.date_sub("last", 7 * LEVEL_WEEKS)
    # At most two years of weeks for each store.
    usual = filled.groupBy("store").agg(F.median(F.when(recent, F.col("total"))).alias("usual"))
    filled = filled.join(usual, "store")
    seasons = filled.where("usual > 0").groupBy("week_start").agg(F.percentile_approx(F.col("total") / F.col("usual"), 0.5, 10_000).alias("season"))
    seasons = seasons.where("season > 0")
    even = filled.where(recent).join(F.broadcast(seasons), "week_start", "left")
    level = even.groupBy("store").agg(F.median(F.col("total") / F.coalesce("season", F.lit(1.0))).alias("level"))
    again = [seasons.select(F.date_add("week_start", 7 * YEAR * years).alias("week_start"), "season") for years in range(1, SEASONS + 1)]
    expected = reduce(DataFrame.unionByName, again).groupBy("week_start").agg(F.avg("season").alias("season"))
    weeks = stores.join(F.broadcast(last)).select("store", _weeks(1, WEEKS))
    found = weeks.join(level, "store", "left").join(F.broadcast(expected), "week_start", "left")
    return found.select("store", "week_start", F.coalesce(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast"))


def forecast_stores(totals: DataFrame) -> DataFrame:
    """``store, week_start, actual, naive, forecast``: 13 held-out and 13 future weeks for each store of ``totals``.

    Held-out weeks are forecast from earlier sales alone.  ``naive`` is the total of 52 weeks earlier.
    """
    ensure_checkpoint_dir(totals.sparkSession)
    totals = totals.select("store", "week_start", "total").checkpoint()
    stores = totals.select("store").distinct()
    latest = totals.agg(F.max("week_start").alias("last")).where("last IS NOT NULL")
    past = forecast_quarter(totals, stores, latest.select(F.date_sub("last", 7 * WEEKS).alias("last")))
    coming = forecast_quarter(totals, stores, latest)
    both = past.withColumn("held_out", F.lit(True)).unionByName(coming.withColumn("held_out", F.lit(False)))
    actual = totals.withColumnRenamed("total", "actual")
    naive = totals.select("store", F.date_add("week_start", 7 * YEAR).alias("week_start"), F.col("total").alias("naive"))
    joined = both.join(actual, ["store", "week_start"], "left").join(naive, ["store", "week_start"], "left")
    return joined.select(
        "store", "week_start", F.when(F.col("held_out"), F.coalesce("actual", F.lit(0.0))).alias("actual"),
        F.coalesce("naive", F.lit(0.0)).alias("naive"), "forecast",
    )


def store_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every store's weekly sales for the coming quarter, after a held-out quarter to judge the forecasts by."""
    totals = period_totals(sales(spark, folder, ["amount"]), "week", by=["store"])
    return forecast_stores(totals.withColumnRenamed("period", "week_start"))
