"""Keeping every core busy when an input arrives in too few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default: the cluster's cores).

    A parquet file with a single row group is read by a single task, and so
    is everything pipelined after the scan.  Inputs that already arrive in at
    least that many splits - any table large enough to matter - are returned
    unchanged, so no shuffle is added at scale.  Give it tables as they are
    read: counting the splits of a shuffled result would run the shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the scan remotely; leave it as it is.
        return df
    if splits >= target:
        return df
    return df.repartition(target)
