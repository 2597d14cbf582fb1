import datetime as dt
import os

import pytest

from shelfwise.operators.selection import select_for_views
from shelfwise.plans.file_dashboards import csv_file_dashboards

FILTERS = (("stores", "store"), ("categories", "category"), ("products", "product"), ("store_types", "store_type"), ("holiday", "is_holiday"))


def _same(got, want):
    got = {(r["file_name"], r["view_id"]): list(r)[2:] for r in got}
    assert set(got) == set(want)
    for key, cells in want.items():
        assert got[key] == [pytest.approx(c) if isinstance(c, float) else c for c in cells], key


def test_filters_on_absent_columns_are_skipped(spark, small_dir):
    facts = spark.createDataFrame([(1.0,), (2.0,)], "amount double")
    views = spark.read.parquet(f"{small_dir}/dashboard_views.parquet")
    assert select_for_views(facts, views).count() == 2 * views.count()
