"""First-appearance codes, the dashboard's encoding of text values.

Each distinct value (null included) is coded by the order of its smallest
record_id, ties by code point.  Applying the codes maps values never seen to
0 - the same code as the first value - which is how the dashboard encodes
what-if input.  The training pipeline uses sorted codes instead (see
:mod:`shelfwise.ml.features`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_seen_codes(df: DataFrame, columns: Sequence[str], order_by: str = "record_id") -> DataFrame:
    """``column_name, value, code`` for every distinct value of ``columns``.

    The first appearance of each value is a grouped ``min`` (partial
    aggregation map-side); numbering then runs per column over its vocabulary.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.col(order_by).alias("seen"))
        for c in columns
    ])))
    first = stacked.groupBy("column_name", "value").agg(F.min("seen").alias("seen"))
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("seen"), F.asc_nulls_first("value"))
    return first.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_first_seen(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column by its first-appearance code; unseen values become 0."""
    out = df
    for c in columns:
        vocab = codes.where(F.col("column_name") == c).select(F.col("value").alias("__v"), F.col("code").alias("__code"))
        out = (
            out.join(vocab, F.col(c).eqNullSafe(F.col("__v")), "left")
            .withColumn(c, F.coalesce(F.col("__code"), F.lit(0)))
            .drop("__v", "__code")
        )
    return out
