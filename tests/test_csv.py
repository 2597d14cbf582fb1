import csv
import os

import pytest

from shelfwise.plans.sales import sales_by_store
from shelfwise.sources.csv_folder import load_sales_folder
from shelfwise.sources.tables import read_table

LINES = "line_id long, file_name string, line_no int, line string"


def test_every_line_is_a_row_a_header_or_quarantined(spark, mid_dir, tmp_path):
    from shelfwise.plans.ingest import sales_csv_ingest, sales_csv_quarantine

    lines = spark.read.parquet(os.path.join(mid_dir, "sales_csv_lines.parquet"))
    rows = sales_csv_ingest(spark, mid_dir, str(tmp_path / "a"))
    rejected = sales_csv_quarantine(spark, mid_dir, str(tmp_path / "b"))
    headers = lines.where("line_no = 1").count()
    assert rows.count() + rejected.count() + headers == lines.count()
    assert rows.join(rejected, "line_id").count() == 0
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= {
        "blank", "header", "field_count", "bad_store", "bad_number", "bad_holiday"}


def test_folder_of_files_becomes_a_sales_table(spark, tmp_path):
    # Made-up export files for the test; the long one is read in several blocks.
    folder = tmp_path / "in coming+100%"
    (folder / "x").mkdir(parents=True)
    (folder / "x" / "b 1+2%.csv").write_text("Store,Product_Name\n" + "".join(f"{i},p{i}\n" for i in range(2, 20_002)), newline="")
    (folder / "a.csv").write_text("Product_Name,Store\r\nold\rname,7\r\n\nBread,x\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = load_sales_folder(spark, str(folder), str(tmp_path / "out")).collect()
        again = load_sales_folder(spark, str(folder), str(tmp_path / "again"))
        assert {(r["record_id"], r["product"]) for r in rows} == {(r["record_id"], r["product"]) for r in again.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r["file_name"], r["line_no"], r["store"], r["product"]) for r in rows}
    assert got == {("x/b 1+2%.csv", i, i, f"p{i}") for i in range(2, 20_002)} | {("a.csv", 2, 7, "old\rname")}
    assert len({r["record_id"] for r in rows}) == len(rows) and all(r["loaded_at"] for r in rows)
    rejected = read_table(spark, str(tmp_path / "out"), "quarantine").collect()
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in rejected} == {("a.csv", 3, "blank"), ("a.csv", 4, "bad_store")}
    assert sales_by_store(spark, str(tmp_path / "out")).count() == 20_000
    with pytest.raises(FileNotFoundError):
        load_sales_folder(spark, str(tmp_path / "none"), str(tmp_path / "out2"))
