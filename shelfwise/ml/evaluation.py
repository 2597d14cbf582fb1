"""Held-out scoring: R^2 = 1 - SSE/SST as one aggregate over the test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def r_squared(scored: DataFrame, label: str = "label", prediction: str = "prediction", group_by: tuple = (), extra: tuple = ()) -> DataFrame:
    """``r2`` and ``n_test``, one row in all or for each group, beside the aggregates ``extra``.

    SST uses the labels' own mean.  All sums are combined where the rows lie.

    A constant label (SST = 0) scores 1 for a perfect fit and 0 otherwise;
    no rows give null.  For 0/1 predictions this is 1 - error rate / (p(1 - p)).
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.groupBy(*group_by).agg(
        F.count("*").alias("n_test"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        *extra,
    )
    r2 = (
        F.when(F.col("n_test") == 0, F.lit(None).cast("double"))
        .when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - F.col("sse") / F.col("sst"))
    )
    return agg.withColumn("r2", r2).drop("sse", "sst").select(*group_by, "r2", "n_test", *agg.columns[len(group_by) + 3 :])
