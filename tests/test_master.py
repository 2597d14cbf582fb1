import os

import pytest

from shelfwise.plans.master import sales_master_table
from shelfwise.plans.sales import sales_by_category
from shelfwise.sources.tables import SALES_COLUMNS, read_table
from tests.compare import same_rows


def test_names_take_their_commonest_spelling(spark, tmp_path):
    # Made-up landed rows; record 4 arrived three times, which gives its spelling no further votes.
    names = [(1, "Bakery"), (2, "Bakery "), (3, "bakery"), (4, "BAKERY"), (4, "BAKERY"), (4, "BAKERY"), (5, "  "), (6, None), (7, "dairy"), (8, "Dairy"), (9, "Bäkery")]
    columns = {"record_id": "n", "category": "name", "sale_date": "'8.1.2021'", "amount": "double('NaN')", "store": "1L", "is_holiday": "true",
               "loaded_at": "TIMESTAMP_NTZ '2021-01-09 00:00:00'", "product": "'\tx '", "store_type": "'A'"}
    rows = spark.createDataFrame(names, "n long, name string").selectExpr(*[f"{columns.get(c, 'double(1)')} AS {c}" for c in SALES_COLUMNS])
    rows.write.parquet(str(tmp_path / "weekly_sales.parquet"))
    got = {r["record_id"]: r for r in sales_master_table(spark, str(tmp_path), str(tmp_path / "clean")).collect()}
    assert {k: r["category"] for k, r in got.items()} == {
        1: "Bakery", 2: "Bakery", 3: "Bakery", 4: "Bakery", 5: None, 6: None, 7: "Dairy", 8: "Dairy", 9: "Bäkery"}
    assert {(r["sale_date"], r["amount"], r["product"]) for r in got.values()} == {("2021-01-08", None, "\tx")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cleaning_again_changes_nothing(spark, data_root, tmp_path, name):
    once = sales_master_table(spark, os.path.join(data_root, name), str(tmp_path / "once"))
    assert once.schema == read_table(spark, os.path.join(data_root, name), "weekly_sales").schema
    same_rows(sales_master_table(spark, str(tmp_path / "once"), str(tmp_path / "twice")), once)
    assert sales_by_category(spark, str(tmp_path / "once")).count() == once.where("category IS NOT NULL").select("category").distinct().count()
