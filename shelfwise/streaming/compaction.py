"""Merging the partials of many micro-batches, so that readers open few files however long a stream has run.

Every so many batches a stream first merges all partials of the batches before into
one snapshot, and readers take the latest snapshot and the batches after it.  A
batch starts only once all before it are committed, so no batch in a
snapshot is ever replayed.  A snapshot counts once Spark has marked its folder as
complete, which is a single step: a run that ends while merging leaves a folder
that nobody reads, and the replayed batch merges again into another one.

Merged batches stay on disk; they are no longer read and can be removed by the
storage's own retention rules.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.streaming.runner import batch_folder

#: Batches after which a stream merges its partials.
COMPACT_EVERY = 50


def _names(spark: SparkSession, folder: str, marker: str = "") -> list[str]:
    """Names of the folders in ``folder`` that hold ``marker``; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"*/{marker}" if marker else "*"))
    return [(f.getPath().getParent() if marker else f.getPath()).getName() for f in found or []]


def _latest(spark: SparkSession, out_dir: str, table: str) -> tuple[str, int] | None:
    """Folder of the latest complete snapshot and the first batch that it lacks."""
    folder = f"{out_dir.rstrip('/')}/{table}_merged"
    names = _names(spark, folder, "_SUCCESS")
    name = max(names, key=lambda n: int(n.split("-")[0]), default=None)
    return name and (f"{folder}/{name}", int(name.split("-")[0]))


def _parts(spark: SparkSession, out_dir: str, table: str, until: float = math.inf) -> list[str]:
    """The latest snapshot, if there is one, and the folders of the batches after it and before ``until``."""
    latest = _latest(spark, out_dir, table)
    start = latest[1] if latest else 0
    batches = [int(n.removeprefix("batch=")) for n in _names(spark, f"{out_dir.rstrip('/')}/{table}") if n.startswith("batch=")]
    return [*([latest[0]] if latest else []), *[batch_folder(out_dir, table, b) for b in sorted(batches) if start <= b < until]]


def read_partials(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """Partials of ``table`` that add up to all batches so far, each batch counted once."""
    parts = _parts(spark, out_dir, table)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def compact(spark: SparkSession, out_dir: str, table: str, schema: str, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Merge the partials of all batches before ``batch_id`` if it is time to; call it before that batch writes its own.

    ``merge`` adds up partials and keeps their columns.
    """
    if batch_id == 0 or batch_id % COMPACT_EVERY:
        return
    latest = _latest(spark, out_dir, table)
    if latest and latest[1] == batch_id:  # merged before the batch was replayed
        return
    parts = spark.read.schema(schema).parquet(*_parts(spark, out_dir, table, until=batch_id))
    merge(parts).write.parquet(f"{out_dir.rstrip('/')}/{table}_merged/{batch_id}-{uuid.uuid4().hex}")
