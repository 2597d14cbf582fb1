"""Loading a folder of CSV export files into a table with every column of the sales table.

Large files are read in blocks by many tasks, so a line's number is the count
of lines in its file's earlier blocks plus its place in its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.csv_lines import divide, write_checked
from shelfwise.sources.tables import SALES, SALES_COLUMNS, table_path

# A record id is the file's place among the sorted names, then the line number in this many bits.
LINE_BITS = 40


def relative_name(spark: SparkSession, folder: str) -> Column:
    """The path of the file that a row comes from, as seen from ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # The path is percent-encoded, but a plus sign in it is a plus sign.
    found = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(found, F.locate(root, found) + len(root), F.length(found))


def numbered_lines(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """``line_id, file_name, line_no, line`` of every file under ``folder``; ids are the same at every load.

    A missing folder raises ``FileNotFoundError``.  The lines are first written
    to ``work_dir``, which fixes their order within blocks.
    """
    try:
        text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no folder of export files at {folder}") from exc
        raise
    text = text.select(
        F.col("value").alias("line"), relative_name(spark, folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
    )
    text.write.mode("overwrite").parquet(f"{work_dir}/text")
    text = spark.read.parquet(f"{work_dir}/text")
    blocks = text.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of a file: few, however long the files are.
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("file_no", F.dense_rank().over(Window.orderBy("file_name")).cast("long"))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    return text.join(blocks, ["file_name", "block"]).select(
        (F.shiftleft("file_no", LINE_BITS) + line_no).alias("line_id"), "file_name", line_no.cast("int").alias("line_no"), "line"
    )


def load_sales_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the export files of ``folder`` as the sales table of ``out_dir``, so that every job runs on ``out_dir``.

    Besides the sales columns a row has its ``file_name`` and ``line_no``.
    Rejected lines go to the table ``quarantine`` with file, line number and reason.
    """
    checked = write_checked(numbered_lines(spark, folder, out_dir), f"{out_dir}/lines")
    divide(checked.where("rejected = 1"))[1].write.mode("overwrite").parquet(table_path(out_dir, "quarantine"))
    rows = checked.where("rejected = 0").withColumnRenamed("line_id", "record_id").withColumn("loaded_at", F.localtimestamp())
    path = table_path(out_dir, SALES)
    rows.select(*SALES_COLUMNS, "file_name", "line_no").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
