import datetime as dt

from shelfwise.operators.selection import select_for_views
from shelfwise.plans.common import row_counts

D = dt.date
FACTS = "record_id long, sale_day date, store long, category string, product string, store_type string, is_holiday boolean, amount double"
VIEWS = ("view_id long, start_date date, end_date date, stores array<long>, categories array<string>, "
         "products array<string>, store_types array<string>, holiday array<boolean>, drill_stores array<long>, "
         "drill_categories array<string>, drill_products array<string>, grain string, stack_by string")


def _facts(spark):
    # Made-up rows for the test: odd text variants, a null store and an undated row.
    rows = [
        (1, D(2022, 1, 7), 1, "Bakery", "Bread", "A", False, 10.0),
        (2, D(2022, 1, 14), 2, "Bakery ", "Bread", "B", True, 20.0),
        (3, D(2022, 1, 21), None, "bakery", "Rolls", "A", False, 30.0),
        (4, None, 1, "Dairy", "Milk", "A", False, 40.0),
        (4, None, 1, "Dairy", "Milk", "A", False, 40.0),
    ]
    return spark.createDataFrame(rows, FACTS)


def _ids(spark, view, **kw):
    views = spark.createDataFrame([view], VIEWS)
    return sorted(r["record_id"] for r in select_for_views(_facts(spark), views, **kw).collect())


def _view(**over):
    base = dict(view_id=1, start_date=None, end_date=None, stores=None, categories=None, products=None,
                store_types=None, holiday=None, drill_stores=None, drill_categories=None, drill_products=None,
                grain="month", stack_by=None)
    base.update(over)
    return tuple(base.values())


def test_no_filters_keep_everything_with_repeats(spark):
    assert _ids(spark, _view()) == [1, 2, 3, 4, 4]
    assert _ids(spark, _view(stores=[], categories=[])) == [1, 2, 3, 4, 4]


def test_date_range_inclusive_and_drops_undated(spark):
    assert _ids(spark, _view(start_date=D(2022, 1, 7), end_date=D(2022, 1, 14))) == [1, 2]
    assert _ids(spark, _view(start_date=D(2022, 1, 14), end_date=D(2022, 1, 7))) == []
    assert _ids(spark, _view(start_date=D(2022, 1, 14), end_date=None)) == [1, 2, 3, 4, 4]


def test_lists_match_exactly_and_nulls_fail(spark):
    assert _ids(spark, _view(categories=["Bakery"])) == [1]
    assert _ids(spark, _view(stores=[1, 2])) == [1, 2, 4, 4]
    assert _ids(spark, _view(holiday=[True])) == [2]
    assert _ids(spark, _view(products=["Nope"])) == []


def test_drill_down_only_narrows(spark):
    assert _ids(spark, _view(stores=[1, 2], drill_stores=[2]), drill=True) == [2]
    assert _ids(spark, _view(stores=[1], drill_stores=[2]), drill=True) == []


def test_chunked_broadcast_equals_single(spark, monkeypatch):
    import shelfwise.operators.selection as sel

    views = spark.createDataFrame([_view(view_id=i, stores=[1 + i % 2]) for i in range(1, 8)], VIEWS)
    one = sorted(map(tuple, select_for_views(_facts(spark), views).select("view_id", "record_id").collect()))
    monkeypatch.setattr(sel, "MAX_BROADCAST_VIEWS", 2)
    many = sorted(map(tuple, select_for_views(_facts(spark), views).select("view_id", "record_id").collect()))
    assert one == many


def test_sentinel_month_dates_are_not_duplicated(spark):
    # Made-up rows dated in January of year 1, the month the "any month" key uses.
    rows = [(1, D(1, 1, 5), 1, "Bakery", "Bread", "A", False, 1.0), (2, D(1, 2, 5), 1, "Bakery", "Bread", "A", False, 2.0)]
    facts = spark.createDataFrame(rows, FACTS)
    views = spark.createDataFrame([_view(view_id=1), _view(view_id=2, start_date=D(1, 1, 1), end_date=D(1, 1, 31))], VIEWS)
    got = sorted(map(tuple, select_for_views(facts, views).select("view_id", "record_id").collect()))
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_ranges_of_any_length_select_their_rows(spark):
    for months in (240, 241, 242, 400):
        start = D(2022 - months // 12, 12 - months % 12 or 12, 1)
        assert _ids(spark, _view(start_date=start, end_date=D(2022, 12, 31))) == [1, 2, 3], months
    assert _ids(spark, _view(start_date=D(2060, 1, 1), end_date=D(2022, 12, 31))) == []


def _count_pairs(spark, folder, **filters):
    """Counts of one view over made-up rows, record 4 landed twice; and what the plan exchanges."""
    _facts(spark).drop("sale_day").selectExpr(
        "*", "CASE WHEN record_id < 4 THEN concat('2022-01-', 7 * record_id) END AS sale_date"
    ).write.parquet(f"{folder}/weekly_sales.parquet")
    view = _view(stores=[1, 2], drill_stores=[1], start_date=D(2022, 1, 7), end_date=D(2022, 1, 14))
    spark.createDataFrame([view, _view(view_id=2)], VIEWS).write.parquet(f"{folder}/dashboard_views.parquet")
    counts = row_counts(spark, folder, **filters)
    exchanged = [line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    # Pairs of a view and a record would be as many as all selected rows.
    assert exchanged and not any("view_id" in line and "record_id" in line for line in exchanged)
    return sorted(map(tuple, counts.collect()))


def test_date_counts_tell_only_repeated_records_apart(spark, tmp_path):
    assert _count_pairs(spark, str(tmp_path), dims=False) == [(1, 2, 2, 30.0), (2, 5, 4, 140.0)]


def test_dimension_counts_tell_only_repeated_records_apart(spark, tmp_path):
    assert _count_pairs(spark, str(tmp_path), dates=False) == [(1, 4, 3, 110.0), (2, 5, 4, 140.0)]


def test_drill_down_counts_tell_only_repeated_records_apart(spark, tmp_path):
    assert _count_pairs(spark, str(tmp_path), drill=True) == [(1, 1, 1, 10.0), (2, 5, 4, 140.0)]
