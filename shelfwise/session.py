"""Session helpers: a local session for tests and tools, and shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfwise", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and tools.

    ``checkpoint_dir`` is used only when the environment names no
    ``spark.checkpoint.dir`` of its own.  Jobs never call this: they use
    whatever session they are given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir.fallback", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory.  Raises when neither
    is set: jobs that write intermediate tables need a folder every executor
    can reach, never a machine-local temporary one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example "
            "on HDFS or object storage) so jobs can write intermediate tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the SparkContext at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"
