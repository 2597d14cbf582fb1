"""The whole dashboard of every saved view as one long table.

``dashboard_snapshot`` returns ``view_id, section, item`` where ``item`` is a
JSON object: one row per KPI card, leader, trend point, treemap tile, top
store, histogram bin, box plot, correlation cell, cumulative-chart point,
what-if range and the export's row and sales totals.
``dashboard_snapshot_sections`` gives the same as single numbers, each under a
name of its own, for checks and comparisons.

The views are applied to the fact rows once.  That selection - every view
with its rows, carrying the view's grain, its stacking choice and whether the
drill-down keeps the row - is written to the shared checkpoint folder; every section,
the drill-down ones included, is derived from it instead of joining the
facts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import distributions as dist
from shelfwise.operators.selection import DRILL_LISTS, list_allows, select_for_views
from shelfwise.plans import views as jobs
from shelfwise.plans.common import sales
from shelfwise.session import ensure_checkpoint_dir, run_dir
from shelfwise.sources.tables import read_views

_DRILLS = tuple(name for name, _ in DRILL_LISTS)
_CARRIED = ("grain", "stack_by", *_DRILLS)


def _item(section: str, df: DataFrame) -> DataFrame:
    payload = [c for c in df.columns if c != "view_id"]
    return df.select("view_id", F.lit(section).alias("section"), F.to_json(F.struct(*payload)).alias("item"))


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The table behind every section, all from one selection."""
    ensure_checkpoint_dir(spark)
    views = read_views(spark, folder)
    facts = sales(spark, folder, ["record_id", *jobs.CORRELATION_COLUMNS])
    drill_ok = F.lit(True)
    for list_col, row_col in DRILL_LISTS:
        drill_ok = drill_ok & list_allows(F.col(list_col), F.col(row_col))
    sel = select_for_views(facts, views, keep_view_cols=_CARRIED).withColumn("drilled", drill_ok).drop(*_DRILLS)
    # Written by column, as most sections read only a few.
    path = run_dir(spark, "dashboard_selection")
    sel.write.parquet(path)
    sel = spark.read.schema(sel.schema).parquet(path)
    drilled = sel.where("drilled")
    by_store = jobs.member_totals_from(sel, "store")
    return {
        "cards": jobs.scorecard_from(views, sel, facts),
        "top_product": jobs.top_product_from(jobs.member_totals_from(sel, "product")),
        "top_store": jobs.top_store_from(by_store),
        "trend": jobs.trend_from(drilled),
        "categories": jobs.category_ranking_from(jobs.member_totals_from(sel, "category")),
        "top_stores": jobs.top_ten_from(by_store),
        "order_values": dist.round_histogram(sel, "amount", ["view_id"]),
        "box": jobs.box_summary_from(sel),
        "correlations": jobs.correlations_from(views, sel),
        "cumulative": jobs.cumulative_from(drilled),
        "what_if_ranges": jobs.ranges_from(views, sel),
        "export": jobs.order_stats_from(views, sel),
        "selected": sel,
    }


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every section of every view's dashboard, one JSON item per row."""
    tables = _tables(spark, folder)
    return reduce(DataFrame.unionByName, [_item(name, df) for name, df in tables.items() if name != "selected"])


def _cells(section: str, df: DataFrame, key: list[str | Column], values: dict[str, str]) -> DataFrame:
    """``view_id, section, item, value``: a cell for each of a row's ``values`` (ending of the item: column)."""
    keys = [F.col(k).cast("string") if isinstance(k, str) else k for k in key]
    cells = [F.struct(F.concat_ws("/", *keys, *([F.lit(end)] if end else [])).alias("item"), F.col(c).cast("double").alias("value")) for end, c in values.items()]
    return df.select("view_id", F.lit(section).alias("section"), F.inline(F.array(*cells)))


def dashboard_snapshot_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard of every view cell by cell: ``view_id, section, item, value``.

    An item names its cell within the section: a card and its column
    (``sales/mom/pct``), a period, a store, the k-th bin's edge (``3/lo``), a pair of
    columns.  It is unique there, so two snapshots can be compared by a join.
    """
    t = _tables(spark, folder)
    themselves = lambda *names: {c: c for c in names}
    box = t["box"].withColumn("reach", 1.5 * (F.col("q3") - F.col("q1")))
    # One row for each view meets the view's rows where they lie.
    amounts = t["selected"].join(F.broadcast(box.select("view_id", "q1", "q3", "reach")), "view_id")
    beyond = amounts.where((F.col("amount") < F.col("q1") - F.col("reach")) | (F.col("amount") > F.col("q3") + F.col("reach")))
    bins = t["order_values"].withColumn("bin", F.row_number().over(Window.partitionBy("view_id").orderBy("lo")))
    return reduce(DataFrame.unionByName, [
        _cells("cards", t["cards"], ["metric", "comparison"], themselves("value", "previous", "pct")),
        _cells("top_product", t["top_product"], ["product"], {"": "total"}),
        _cells("top_store", t["top_store"], ["store"], {"": "total"}),
        _cells("trend", t["trend"], ["period"], {"": "total"}),
        _cells("categories", t["categories"], ["category"], {"": "total"}),
        _cells("stores", t["top_stores"], ["store"], {"": "total"}),
        _cells("histogram", bins, ["bin"], themselves("lo", "hi", "n")),
        _cells("box", t["box"], [], themselves("n", "q1", "median", "q3", "whisker_lo", "whisker_hi")),
        _cells("outliers", beyond.select("view_id", "record_id", "amount").dropDuplicates(["view_id", "record_id"]), ["record_id"], {"": "amount"}),
        _cells("correlations", t["correlations"], ["col_x", "col_y"], {"": "r"}),
        _cells("cumulative", t["cumulative"], ["period", "member"], {"": "band_hi"}),
        _cells("export", t["export"], [], {"rows": "orders"}),
    ])
