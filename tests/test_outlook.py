import datetime
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.outlook import forecast_stores, store_sales_forecast
from shelfwise.plans.sales import store_week_totals

MONDAY = datetime.date(2021, 1, 4)


def _week(i):
    return MONDAY + datetime.timedelta(weeks=i)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_year(spark, data_root, name):
    folder = os.path.join(data_root, name)
    totals = {(r["store"], r["week_start"]): r["total"] for r in store_week_totals(spark, folder).collect()}
    got = store_sales_forecast(spark, folder).collect()
    last = max(week for _, week in totals)
    weeks = [last + datetime.timedelta(weeks=i) for i in range(-12, 14)]
    assert sorted((r["store"], r["week_start"]) for r in got) == sorted((s, w) for s in {s for s, _ in totals} for w in weeks)
    for r in got:
        assert r["actual"] == (pytest.approx(totals.get((r["store"], r["week_start"]), 0.0)) if r["week_start"] <= last else None)
        assert r["naive"] == pytest.approx(totals.get((r["store"], r["week_start"] - datetime.timedelta(weeks=52)), 0.0))
    held_out = [r for r in got if r["actual"] is not None]
    assert sum(abs(r["actual"] - r["forecast"]) for r in held_out) < sum(abs(r["actual"] - r["naive"]) for r in held_out)


def test_level_and_season_return(spark):
    """Made-up stores that sell a multiple of one seasonal curve are forecast exactly; later sales don't reach back."""
    curve = lambda i: 100.0 + 50.0 * (i % 52 == 50) + i % 4
    rows = [(store, _week(i), store * curve(i)) for store in (1, 2, 7) for i in range(156)]
    totals = spark.createDataFrame([*rows, (9, _week(155), 5.0)], "store long, week_start date, total double")
    got = {(r["store"], r["week_start"]): r["forecast"] for r in forecast_stores(totals).collect()}
    assert all(got[s, _week(i)] == pytest.approx(s * curve(i), rel=0.01) for s in (1, 2, 7) for i in range(143, 169))
    assert all(got[9, _week(i)] == 0 for i in range(143, 169))
    later = totals.withColumn("total", F.when(F.col("week_start") >= _week(143), 1e6).otherwise(F.col("total")))
    again = {(r["store"], r["week_start"]): r["forecast"] for r in forecast_stores(later).collect()}
    assert all(again[s, _week(i)] == got[s, _week(i)] for s in (1, 2, 7, 9) for i in range(143, 156))


def test_no_sales_no_forecast(spark):
    assert forecast_stores(spark.createDataFrame([], "store long, week_start date, total double")).count() == 0
