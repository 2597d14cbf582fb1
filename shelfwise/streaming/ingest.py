"""Continuous CSV ingest: export lines land as files; each batch parses whole files.

Each landed file holds the lines of whole export files (never part of
one), so a micro-batch always sees a file's header with its data lines and
the batch parser applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.csv_lines import OUTPUT_COLUMNS, QUARANTINE_COLUMNS, checked_lines, divide
from shelfwise.streaming.runner import batch_folder, file_stream, read_batches, start

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
ROWS_SCHEMA = (
    "line_id bigint, file_name string, store bigint, sale_date string, amount double, category string, "
    "product string, store_type string, is_holiday boolean, temperature double, fuel_price double, cpi double, "
    "unemployment double, markdown double"
)
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no int, reason string, line string"


def start_csv_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed line files into ``<out_dir>/rows`` and ``<out_dir>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch).persist()
        rows, quarantine = divide(checked)
        rows.write.mode("overwrite").parquet(batch_folder(out_dir, "rows", batch_id))
        quarantine.write.mode("overwrite").parquet(batch_folder(out_dir, "quarantine", batch_id))
        checked.unpersist()

    stream = file_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch)
    return start(stream, handle, checkpoint, available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "rows", ROWS_SCHEMA).select(*OUTPUT_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def streaming_csv_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Ingest everything landed so far (resuming from ``checkpoint``) and return all accepted rows."""
    start_csv_ingest(spark, landing_dir, out_dir, checkpoint).awaitTermination()
    return ingested_rows(spark, out_dir)
