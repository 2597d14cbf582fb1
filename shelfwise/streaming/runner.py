"""Shared plumbing: a file stream, idempotent per-batch folders and reading them back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_folder(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{table}/batch={batch_id}"


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` per micro-batch with the given checkpoint folder.

    ``available_now`` processes what has landed and stops (a scheduled job);
    otherwise the query keeps running and picks up files as they land.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, out_dir: str, table: str, schema: str | None = None) -> DataFrame:
    """Every batch folder of ``table`` (the ``batch`` partition column dropped)."""
    reader = spark.read
    path = f"{out_dir.rstrip('/')}/{table}"
    if schema:
        reader = reader.schema(f"{schema}, batch long")
    return reader.parquet(path).drop("batch")
