"""Reading the corpus tables and dealing documents into blocks of consecutive ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source and whatever else it carries."""
    return read_table(spark, folder, "documents")


def dealt(docs: DataFrame) -> DataFrame:
    """Deal rows evenly over the shuffle partitions.

    Texts often arrive in few, large parquet row groups, each read by one task;
    per-text work that costs far more than moving the text is dealt out first.
    """
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def computed_once(value: Column) -> Column:
    """The value, as an expression that the optimizer neither repeats nor moves.

    A filter on a later column would else be pushed below a costly step and
    compute it for every element of another.  The condition is always true.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def number_array(values: list[int]) -> Column:
    """A constant ``array<bigint>`` column, as one literal whatever its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def block_starts(docs: DataFrame, block_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """The first ids of blocks of consecutive documents holding about ``block_bytes`` of text each.

    Every start is an id of the data.  Only the starts reach the driver: one
    number per block.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    total = docs.agg(F.sum(size), F.min(id_col)).first()
    n = math.ceil((total[0] or 0) / block_bytes)
    if total[1] is None:
        return []
    if n <= 1:
        return [total[1]]
    at = [i / n for i in range(1, n)]
    # An id counts once for each share of a block that its text fills, so blocks are even in bytes.
    weighed = docs.select(F.explode(F.array_repeat(id_col, (1 + size / (block_bytes / 256)).cast("int"))).alias(id_col))
    cuts = weighed.agg(F.percentile_approx(id_col, at, max(10_000, 20 * n))).first()[0]
    return sorted({total[1], *cuts})


def block_of(id_value: Column, starts: list[int]) -> Column:
    """The 1-based block of an id; 0 for a null id, which so comes before all others.

    A binary search, as a fold over the steps: ever smaller powers of two.
    """
    if not starts:
        return F.lit(0)
    steps = number_array([1 << b for b in reversed(range(len(starts).bit_length()))]).cast("array<int>")
    first = number_array(starts)
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(first, at + step - 1) <= id_value, at + step).otherwise(at))
    return F.when(id_value.isNull(), F.lit(0)).otherwise(below)
