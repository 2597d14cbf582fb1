"""Live sales totals and KPI cards from a stream of landed sales records.

Records are cleaned exactly as in batch (day-first dates, NaN amounts null).
Each micro-batch writes additive partials; the current totals are their
sums, merged every so often.  Late records add to the period they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import period_start
from shelfwise.operators.kpis import (
    daily_partials,
    merge_daily_partials,
    merge_view_month_partials,
    scorecard_rows,
    view_kpis,
    view_month_partials,
)
from shelfwise.operators.selection import select_for_views
from shelfwise.sources.tables import clean_sales
from shelfwise.streaming.compaction import compact, read_partials
from shelfwise.streaming.runner import batch_folder, file_stream, start

SALES_SCHEMA = (
    "record_id bigint, loaded_at timestamp_ntz, sale_date string, store bigint, category string, product string, "
    "store_type string, is_holiday boolean, amount double, temperature double, fuel_price double, cpi double, "
    "unemployment double, markdown double"
)

WEEKLY = "week_start date, total double, n_rows bigint"
STORE_MONTH = "store bigint, period date, total double, n_rows bigint"
VIEW_MONTH = "view_id bigint, month date, n_rows bigint, amount_sum double, amount_n bigint, first_day date"
DAILY = "day date, n_rows bigint, amount_sum double, amount_n bigint"


def _merged_totals(parts: DataFrame) -> DataFrame:
    keys = [c for c in parts.columns if c not in ("total", "n_rows")]
    return parts.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows"))


def _partial_totals(batch: DataFrame, keys: dict) -> DataFrame:
    cleaned = clean_sales(batch).where(F.col("sale_day").isNotNull())
    for name, expr in keys.items():
        cleaned = cleaned.withColumn(name, expr)
    for name in keys:
        cleaned = cleaned.where(F.col(name).isNotNull())
    return cleaned.groupBy(*keys).agg(F.sum("amount").alias("total"), F.count("*").alias("n_rows"))


def start_weekly_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per batch: sales and rows per Monday-started week."""
    keys = {"week_start": period_start("sale_day", "week")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        compact(spark, out_dir, "weekly", WEEKLY, _merged_totals, batch_id)
        _partial_totals(batch, keys).write.mode("overwrite").parquet(batch_folder(out_dir, "weekly", batch_id))

    return start(file_stream(spark, landing_dir, SALES_SCHEMA, files_per_batch), handle, checkpoint, available_now)


def weekly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current weekly totals: the sum of every batch's partials."""
    return _merged_totals(read_partials(spark, out_dir, "weekly", WEEKLY)).fillna(0.0, ["total"])


def start_store_month_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per batch: sales and rows per store and calendar month."""
    keys = {"store": F.col("store"), "period": period_start("sale_day", "month")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        compact(spark, out_dir, "store_month", STORE_MONTH, _merged_totals, batch_id)
        _partial_totals(batch, keys).write.mode("overwrite").parquet(batch_folder(out_dir, "store_month", batch_id))

    return start(file_stream(spark, landing_dir, SALES_SCHEMA, files_per_batch), handle, checkpoint, available_now)


def store_month_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals of every store and month, likewise."""
    return _merged_totals(read_partials(spark, out_dir, "store_month", STORE_MONTH)).fillna(0.0, ["total"])


def start_view_scorecard(spark: SparkSession, landing_dir: str, views: DataFrame, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per batch: (view, month) partials of the selection and whole-table daily partials."""
    view_rows = views.count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        compact(spark, out_dir, "view_month", VIEW_MONTH, merge_view_month_partials, batch_id)
        compact(spark, out_dir, "daily", DAILY, merge_daily_partials, batch_id)
        cleaned = clean_sales(batch)
        selected = select_for_views(cleaned, views, view_count=view_rows)
        view_month_partials(selected).write.mode("overwrite").parquet(batch_folder(out_dir, "view_month", batch_id))
        daily_partials(cleaned).write.mode("overwrite").parquet(batch_folder(out_dir, "daily", batch_id))

    return start(file_stream(spark, landing_dir, SALES_SCHEMA, files_per_batch), handle, checkpoint, available_now)


def view_scorecard(spark: SparkSession, views: DataFrame, out_dir: str) -> DataFrame:
    """The six KPI cards per view from the merged partials (identical assembly to the batch job)."""
    vm = merge_view_month_partials(read_partials(spark, out_dir, "view_month", VIEW_MONTH))
    daily = merge_daily_partials(read_partials(spark, out_dir, "daily", DAILY))
    return scorecard_rows(view_kpis(views, vm, daily))


def streaming_weekly_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    start_weekly_totals(spark, landing_dir, out_dir, checkpoint).awaitTermination()
    return weekly_totals(spark, out_dir)


def streaming_store_month_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    start_store_month_totals(spark, landing_dir, out_dir, checkpoint).awaitTermination()
    return store_month_totals(spark, out_dir)


def streaming_view_scorecard(spark: SparkSession, landing_dir: str, views: DataFrame, out_dir: str,
                             checkpoint: str) -> DataFrame:
    start_view_scorecard(spark, landing_dir, views, out_dir, checkpoint).awaitTermination()
    return view_scorecard(spark, views, out_dir)
