"""Model inputs: kept rows, log target, sorted text codes, the above-median label and the split.

Rows are kept for training when no column is null, the amount is not NaN
and amount > -1 (so ln(amount + 1) exists); repeats stay.  Text columns -
the raw ``sale_date`` text included - are coded by their position among the
column's distinct kept values in code-point order, so text dates are coded
alphabetically, not chronologically.  The class label is 1 when the log
target is strictly above the exact median of the kept rows.  Encoders and
the median are fitted on all kept rows, before the split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import log_target
from shelfwise.operators.ordering import exact_quantiles, per_group
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import SALES_COLUMNS

TEXT_FEATURES = ("sale_date", "category", "product", "store_type")
NUMERIC_FEATURES = ("store", "temperature", "fuel_price", "cpi", "unemployment", "markdown")
# Model input columns in table order; text columns enter as their codes.
FEATURES = (
    "sale_date_code", "store", "category_code", "product_code", "store_type_code", "is_holiday",
    "temperature", "fuel_price", "cpi", "unemployment", "markdown",
)
RAW_INPUTS = ("sale_date", "store", "category", "product", "store_type", "is_holiday",
              "temperature", "fuel_price", "cpi", "unemployment", "markdown")
TARGET = "log_amount"
LABEL = "high_sales"
SPLIT_SEED = 42
TEST_SHARE = 0.2


def complete(raw: DataFrame) -> DataFrame:
    """Rows with no null column and a non-NaN amount (junk date text still counts as present)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in raw.columns])
    return raw.where(cond & ~F.isnan("amount"))


def kept_rows(raw: DataFrame) -> DataFrame:
    """Complete rows with amount > -1, plus ``log_amount`` = ln(amount + 1)."""
    return complete(raw).where(F.col("amount") > -1).withColumn(TARGET, log_target("amount"))


def sorted_codes(kept: DataFrame, columns=TEXT_FEATURES) -> DataFrame:
    """``column_name, value, code``: each column's distinct values numbered from 0 in code-point order.

    Distinct values are de-duplicated map-side first; the numbering window
    then runs over one column's vocabulary, which is bounded by the
    catalogue and calendar rather than by the number of rows.
    """
    values = kept.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode(kept: DataFrame, codes: DataFrame, columns=TEXT_FEATURES) -> DataFrame:
    """Add ``<column>_code`` for each text column by joining its vocabulary, whose few values go to the rows."""
    ensure_checkpoint_dir(kept.sparkSession)
    codes = codes.checkpoint()
    out = kept
    for c in columns:
        vocab = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(per_group(vocab), c, "left")
    return out


def median_target(kept: DataFrame) -> DataFrame:
    """``n, median`` of the log target: exact, from the distributed ranking (one row)."""
    q = exact_quantiles(kept, TARGET, {"median": 0.5}).select("median")
    n = kept.agg(F.count("*").alias("n"))
    return n.join(q, how="left").select("n", "median")


def with_label(kept: DataFrame) -> DataFrame:
    """Add the 0/1 ``high_sales`` label: log target strictly above the kept rows' median."""
    m = exact_quantiles(kept, TARGET, {"median": 0.5}).select("median")
    return kept.crossJoin(F.broadcast(m)).withColumn(LABEL, (F.col(TARGET) > F.col("median")).cast("int")).drop("median")


def is_test(record_id="record_id", seed: int = SPLIT_SEED, share: float = TEST_SHARE):
    """Seeded hash split on the record id: copies land together and row order never matters."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(record_id) if isinstance(record_id, str) else record_id), F.lit(10000))
    return bucket < int(round(share * 10000))


def model_rows(raw: DataFrame) -> DataFrame:
    """Kept rows with the raw model inputs, ``log_amount``, ``high_sales`` and ``is_test``.

    This is what the pipelines are fitted on: their first stages encode the
    raw inputs, so a saved pipeline scores raw rows the same way.
    """
    kept = kept_rows(raw.select(*SALES_COLUMNS))
    return with_label(kept).select("record_id", *RAW_INPUTS, TARGET, LABEL, is_test().alias("is_test"))


def training_features(raw: DataFrame) -> DataFrame:
    """The coded model input table: record_id, the eleven features, log target and label."""
    kept = kept_rows(raw.select(*SALES_COLUMNS))
    coded = encode(kept, sorted_codes(kept))
    return with_label(coded).select(
        "record_id",
        F.col("sale_date_code").cast("int").alias("sale_date_code"),
        "store",
        F.col("category_code").cast("int").alias("category_code"),
        F.col("product_code").cast("int").alias("product_code"),
        F.col("store_type_code").cast("int").alias("store_type_code"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
        "temperature", "fuel_price", "cpi", "unemployment", "markdown",
        TARGET, LABEL,
    )
