"""A dashboard of every export file on its own, under every saved view.

Files differ in their columns.  A view's filter on a column that a file lacks is
skipped for that file, and so is a card that needs the column; a null in a column
that the file has still fails a filter.  All files are selected in one pass: each
row carries the columns of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import nan_to_null, parse_sale_date
from shelfwise.operators.selection import GLOBAL_LISTS, select_for_views
from shelfwise.session import run_dir
from shelfwise.sources.csv_lines import file_has, write_checked
from shelfwise.sources.tables import read_csv_lines, read_views


def _leader(member: str, grouping: Column) -> Column:
    """The member with the largest total, ties going to the smallest; null if no row has one."""
    order = F.struct((-F.coalesce("total", F.lit(0.0))).alias("negated"), F.col(member).alias("member"))
    return F.min(F.when(grouping & F.col(member).isNotNull(), order)).alias(f"top_{member}")


def file_cards(rows: DataFrame, views: DataFrame) -> DataFrame:
    """Cards and leaders of every (file, view); ``rows`` are accepted lines as checked by the CSV reader.

    ``sales`` is the latest selected month's sum, 0 with fewer than two months.
    Every view has a row for every file with rows, even where it selects nothing.
    """
    facts = rows.select(
        "file_name", "present", parse_sale_date("sale_date").alias("sale_day"), nan_to_null("amount").alias("amount"),
        *[c for _, c in GLOBAL_LISTS],
    )
    held = {"sale_day": file_has("sale_date")} | {c: file_has(c) for _, c in GLOBAL_LISTS}
    chosen = select_for_views(facts, views, held=held)
    month = F.trunc("sale_day", "month").alias("month")
    # One pass gives the totals of months, products and stores, each summed where the rows lie.
    keys = [F.col("file_name"), F.col("view_id")]
    chosen = chosen.select(*keys, month, "product", "store", "amount")
    sets = [[*keys, F.col(c)] for c in ("month", "product", "store")]
    totals = chosen.groupingSets(sets, *keys, F.col("month"), F.col("product"), F.col("store")).agg(
        F.grouping_id().alias("kind"), F.count("*").alias("n"), F.sum("amount").alias("total"), F.count("amount").alias("amounts"),
    )
    by_month, by_product, by_store = (F.col("kind") == k for k in (0b011, 0b101, 0b110))
    dated = by_month & F.col("month").isNotNull()
    cards = totals.groupBy("file_name", "view_id").agg(
        F.sum(F.when(by_month, F.col("n"))).alias("orders"),
        F.sum(F.when(by_month, F.col("total"))).alias("total"), F.sum(F.when(by_month, F.col("amounts"))).alias("amounts"),
        F.count(F.when(dated, 1)).alias("months"), F.max_by(F.coalesce("total", F.lit(0.0)), F.when(dated, F.col("month"))).alias("latest"),
        _leader("product", by_product), _leader("store", by_store),
    )
    every = facts.select("file_name").distinct().join(F.broadcast(views.select("view_id")))
    leaders = [x for c in ("product", "store") for x in (F.col(f"top_{c}.member").alias(f"top_{c}"), (0.0 - F.col(f"top_{c}.negated")).alias(f"top_{c}_total"))]
    return every.join(cards, ["file_name", "view_id"], "left").select(
        "file_name", "view_id", F.when(F.col("months") >= 2, F.col("latest")).otherwise(0.0).alias("sales"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.try_divide("total", F.col("amounts").cast("double")).alias("order_value"), *leaders,
    )


def csv_file_dashboards(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cards and leaders of every export file of ``sales_csv_lines`` under every saved view.

    The parsed lines are written to ``out_dir``, by default a fresh folder under the shared checkpoint folder.
    """
    checked = write_checked(read_csv_lines(spark, folder), f"{out_dir or run_dir(spark, 'csv_file_dashboards')}/lines")
    return file_cards(checked.where("rejected = 0"), read_views(spark, folder))
