import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import percent_change, percent_change_defined
from shelfwise.operators.kpis import change_columns, daily_partials, observed_change, scorecard_rows, view_kpis, view_month_partials

D = dt.date


def _changes(spark, totals, lag):
    df = spark.createDataFrame([(1, D(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 1), float(t)) for m, t in totals],
                               "g int, period date, total double")
    ch = observed_change(df, ["g"])
    r = ch.select(*change_columns(ch, lag)).first()
    return r["value"], r["previous"], r["pct"]


def test_single_month_gives_zeros(spark):
    assert _changes(spark, [(1, 100)], 1) == (0.0, 0.0, 0.0)


def test_gap_compares_with_previous_observed_month(spark):
    assert _changes(spark, [(1, 100), (3, 150)], 1) == (150.0, 100.0, 50.0)


def test_year_threshold(spark):
    assert _changes(spark, [(m, m) for m in range(1, 13)], 12) == (0.0, 0.0, 0.0)
    assert _changes(spark, [(m, m) for m in range(1, 14)], 12) == (13.0, 1.0, 1200.0)


@pytest.mark.parametrize("value,previous,want", [(50.0, 0.0, 0.0), (50.0, -100.0, -150.0), (150.0, 100.0, 50.0)])
def test_percent_change(spark, value, previous, want):
    r = spark.range(1).select(percent_change(F.lit(value), F.lit(previous))).first()[0]
    assert r == pytest.approx(want)


def test_percent_change_defined_nulls(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (1.0, 0.0), (3.0, 2.0)], "v double, p double")
    got = [r[0] for r in df.select(percent_change_defined("v", "p")).collect()]
    assert got == [None, None, 0.0, 50.0]


@pytest.mark.parametrize("months,want", [(1, [(0, 0, 0), (0, 0, 0)]), (2, [(2, 1, 100), (2, 0, 0)]), (12, [(12, 11, 100 / 11), (12, 0, 0)]), (13, [(13, 12, 100 / 12), (13, 1, 1200)])])
def test_both_sales_cards_show_the_latest_month(spark, months, want):
    rows = spark.createDataFrame([(7, D(2022 + m // 12, m % 12 + 1, 3), m + 1.0) for m in range(months)], "view_id long, sale_day date, amount double")
    cards = scorecard_rows(view_kpis(rows.select("view_id").distinct(), view_month_partials(rows), daily_partials(rows)))
    got = {r["comparison"]: (r["value"], r["previous"], r["pct"]) for r in cards.where("metric = 'sales'").collect()}
    assert [got["mom"], got["yoy"]] == [pytest.approx(w) for w in want]
