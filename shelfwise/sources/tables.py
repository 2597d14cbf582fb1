"""Table readers for the sales tables and the cleaned fact rows the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import nan_to_null, parse_sale_date
from shelfwise.operators.parallelism import spread

SALES = "weekly_sales"
VIEWS = "dashboard_views"
SCENARIOS = "what_if_inputs"
CSV_LINES = "sales_csv_lines"

# Columns of the landed fact table, in table order.
SALES_COLUMNS = (
    "record_id", "loaded_at", "sale_date", "store", "category", "product", "store_type",
    "is_holiday", "amount", "temperature", "fuel_price", "cpi", "unemployment", "markdown",
)
# Numeric columns of the conditions and the dimension filters of a view.
CONDITION_COLUMNS = ("temperature", "fuel_price", "cpi", "unemployment", "markdown")
DIMENSIONS = ("store", "category", "product", "store_type", "is_holiday")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of ``folder``; a missing table raises a clear error."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # AnalysisException: PATH_NOT_FOUND
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"table {name!r} not found at {path}") from exc
        raise


def clean_sales(raw: DataFrame) -> DataFrame:
    """Fact rows as every job reads them: ``sale_day`` parsed day-first, NaN amounts null.

    All landed columns are kept (``sale_date`` stays the raw text), so column
    pruning still reaches the parquet scan for jobs that need only a few.
    """
    return raw.withColumn("sale_day", parse_sale_date("sale_date")).withColumn("amount", nan_to_null("amount"))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ``weekly_sales`` fact rows of ``folder``, spread over the cores when the file is thin."""
    return clean_sales(spread(read_table(spark, folder, SALES)))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed export lines of ``folder``, spread likewise."""
    return spread(read_table(spark, folder, CSV_LINES))


def read_views(spark: SparkSession, folder: str) -> DataFrame:
    """Saved dashboard views (filter states) of ``folder``."""
    return read_table(spark, folder, VIEWS)
