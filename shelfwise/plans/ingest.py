"""Batch CSV ingest: typed sales rows and a quarantine from landed export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_dir
from shelfwise.sources.csv_lines import ingest_csv_lines
from shelfwise.sources.tables import read_csv_lines


def sales_csv_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``sales_csv_lines`` of ``folder``; write accepted and rejected lines; return the rows.

    A missing input table raises ``FileNotFoundError``.  ``out_dir`` defaults
    to a fresh folder under the shared checkpoint folder.
    """
    lines = read_csv_lines(spark, folder)
    rows, _ = ingest_csv_lines(lines, out_dir or run_dir(spark, "sales_csv_ingest"))
    return rows



def sales_csv_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The landed lines the ingest rejects: ``line_id, file_name, line_no, reason, line``.

    Reasons are ``blank``, ``no_header`` (a file without line 1), ``header`` (a
    repeated header line), ``field_count``, ``bad_store``, ``bad_number`` and ``bad_holiday``; line 1 of each file is its
    header and is neither a row nor quarantined.
    """
    lines = read_csv_lines(spark, folder)
    _, quarantine = ingest_csv_lines(lines, out_dir or run_dir(spark, "sales_csv_ingest"))
    return quarantine
