"""Shared inputs of the jobs: cleaned fact rows and view selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.selection import select_for_views
from shelfwise.sources.tables import read_sales, read_views

FILTER_COLUMNS = ("sale_day", "store", "category", "product", "store_type", "is_holiday")


def sales(spark: SparkSession, folder: str, columns: Sequence[str] = ()) -> DataFrame:
    """Cleaned fact rows restricted to the filter columns plus ``columns``."""
    wanted = list(dict.fromkeys([*FILTER_COLUMNS, *columns]))
    return read_sales(spark, folder).select(*wanted)


def selection(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("record_id", "amount"),
    *,
    dates: bool = True,
    dims: bool = True,
    drill: bool = False,
    keep_view_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """(views, selected rows): every view with the fact rows it selects, repeats kept."""
    views = read_views(spark, folder)
    facts = sales(spark, folder, columns)
    return views, select_for_views(facts, views, dates=dates, dims=dims, drill=drill, keep_view_cols=keep_view_cols)


def row_counts(spark: SparkSession, folder: str, *, dates: bool = True, dims: bool = True, drill: bool = False) -> DataFrame:
    """``view_id, n_rows, n_records, total`` for every view with these filters; views selecting nothing get 0."""
    views = read_views(spark, folder)
    facts = sales(spark, folder, ("record_id", "amount"))
    # Found once for the table: only records that occur again in it need to be told apart in each view.
    again = F.count("*").over(Window.partitionBy("record_id")) > 1
    facts = facts.withColumn("again", F.when(again, F.col("record_id")))
    per = select_for_views(facts, views, dates=dates, dims=dims, drill=drill).groupBy("view_id").agg(
        F.count("*").alias("n_rows"),
        (F.count(F.when(F.col("again").isNull(), F.col("record_id"))) + F.countDistinct("again")).alias("n_records"),
        F.sum("amount").alias("total"),
    )
    out = views.select("view_id").join(per, "view_id", "left")
    return out.select(
        "view_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
    )


# Reference SQL (DuckDB) for the cleaned fact rows and the view selections,
# used by the tests as an independent statement of what the jobs compute.
CLEAN_SALES_SQL = r"""
sales AS (
  SELECT * EXCLUDE (t),
    CASE
      WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(
        try_strptime(split_part(t, '-', 3) || '-' || split_part(t, '-', 2) || '-' || split_part(t, '-', 1), '%Y-%m-%d'),
        try_strptime(split_part(t, '-', 3) || '-' || split_part(t, '-', 1) || '-' || split_part(t, '-', 2), '%Y-%m-%d'))::DATE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')::DATE
    END AS sale_day
  FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount),
               translate(sale_date, '/.', '--') AS t
        FROM weekly_sales)
)"""

VIEW_DATES_SQL = "(v.start_date IS NULL OR v.end_date IS NULL OR coalesce(s.sale_day BETWEEN v.start_date AND v.end_date, false))"
VIEW_LISTS_SQL = """(v.stores IS NULL OR len(v.stores) = 0 OR coalesce(list_contains(v.stores, s.store), false))
  AND (v.categories IS NULL OR len(v.categories) = 0 OR coalesce(list_contains(v.categories, s.category), false))
  AND (v.products IS NULL OR len(v.products) = 0 OR coalesce(list_contains(v.products, s.product), false))
  AND (v.store_types IS NULL OR len(v.store_types) = 0 OR coalesce(list_contains(v.store_types, s.store_type), false))
  AND (v.holiday IS NULL OR len(v.holiday) = 0 OR coalesce(list_contains(v.holiday, s.is_holiday), false))"""
VIEW_DRILL_SQL = """(v.drill_stores IS NULL OR len(v.drill_stores) = 0 OR coalesce(list_contains(v.drill_stores, s.store), false))
  AND (v.drill_categories IS NULL OR len(v.drill_categories) = 0 OR coalesce(list_contains(v.drill_categories, s.category), false))
  AND (v.drill_products IS NULL OR len(v.drill_products) = 0 OR coalesce(list_contains(v.drill_products, s.product), false))"""

SELECTED_SQL = f"""
sel AS (
  SELECT v.view_id, s.* FROM sales s JOIN dashboard_views v
  ON {VIEW_DATES_SQL} AND {VIEW_LISTS_SQL}
)"""

DRILLED_SQL = f"""
drilled AS (
  SELECT v.view_id, v.grain, v.stack_by, s.* FROM sales s JOIN dashboard_views v
  ON {VIEW_DATES_SQL} AND {VIEW_LISTS_SQL} AND {VIEW_DRILL_SQL}
)"""


def row_counts_sql(condition: str) -> str:
    return f"""WITH {CLEAN_SALES_SQL},
sel AS (SELECT v.view_id, s.* FROM sales s JOIN dashboard_views v ON {condition})
SELECT v.view_id, count(sel.view_id) AS n_rows, count(DISTINCT sel.record_id) AS n_records,
       coalesce(sum(sel.amount), 0) AS total
FROM dashboard_views v LEFT JOIN sel ON sel.view_id = v.view_id GROUP BY v.view_id"""
