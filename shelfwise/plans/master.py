"""A master copy of the landed sales: each record once, readable dates, one spelling for each name.

The cleaned table has the columns of ``weekly_sales`` and lies in a folder of its
own, so that dashboards and training can read it in place of the landed one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import nan_to_null, parse_sale_date
from shelfwise.operators.ordering import per_group
from shelfwise.plans.common import CLEAN_SALES_SQL
from shelfwise.session import run_dir
from shelfwise.sources.tables import SALES, SALES_COLUMNS, read_table, table_path

NAMES = ("category", "product", "store_type")


def respellings(rows: DataFrame, names: Sequence[str] = NAMES) -> DataFrame:
    """``name, value, spelling`` of every value that differs from the usual spelling of its name.

    Values that are equal in lower case are one name.  Its usual spelling is the
    one that most rows have, the smallest by code point among equals.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names])
    counts = rows.select(F.inline(values)).where("value IS NOT NULL").groupBy("name", "value").count()
    usual = counts.groupBy("name", F.lower("value").alias("key")).agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("spelling"), F.collect_set("value").alias("values")
    )
    # Spellings of one name differ in case alone, so a set of them stays small.
    return usual.select("name", F.explode("values").alias("value"), "spelling").where("value != spelling")


def master_rows(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` (columns of ``weekly_sales``) cleaned, before names are respelled."""
    trimmed = {c: F.nullif(F.trim(c), F.lit("")) for c in NAMES}
    day = F.date_format(parse_sale_date("sale_date"), "yyyy-MM-dd")
    once = raw.select(*SALES_COLUMNS).dropDuplicates(["record_id"])
    return once.withColumns(trimmed | {"sale_date": day, "amount": nan_to_null("amount")})


def sales_master_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned sales as the sales table of ``out_dir``, by default a fresh folder under the shared checkpoint folder.

    Copies of a record count once, for spellings too.  Undated text, NaN amounts and
    blank names become null.  Cleaning a cleaned table changes nothing.
    """
    out = out_dir or run_dir(spark, "sales_master")
    master_rows(read_table(spark, folder, SALES)).write.mode("overwrite").parquet(f"{out}/distinct_records")
    rows = spark.read.parquet(f"{out}/distinct_records")
    respellings(rows).write.mode("overwrite").parquet(f"{out}/respellings")
    changes = spark.read.parquet(f"{out}/respellings")

    def respell(df: DataFrame, name: str) -> DataFrame:
        found = changes.where(F.col("name") == name).select(F.col("value").alias(name), "spelling")
        return df.join(per_group(found), name, "left").withColumn(name, F.coalesce("spelling", name)).drop("spelling")

    reduce(respell, NAMES, rows).select(*SALES_COLUMNS).write.mode("overwrite").parquet(table_path(out, SALES))
    return spark.read.parquet(table_path(out, SALES))


# -- reference SQL (DuckDB) ---------------------------------------------------------------------


def _spelling_sql(name: str) -> str:
    return f"""{name}_usual AS (
  SELECT lower({name}) AS key, arg_min({name}, (-n, encode({name}))) AS spelling
  FROM (SELECT {name}, count(*) AS n FROM once WHERE {name} IS NOT NULL GROUP BY ALL) GROUP BY ALL)"""


SALES_MASTER_TABLE_SQL = f"""WITH {CLEAN_SALES_SQL},
once AS (
  SELECT DISTINCT ON (record_id) * REPLACE (
    nullif(trim(category, ' '), '') AS category, nullif(trim(product, ' '), '') AS product,
    nullif(trim(store_type, ' '), '') AS store_type, strftime(sale_day, '%Y-%m-%d') AS sale_date)
  FROM sales),
{", ".join(_spelling_sql(name) for name in NAMES)}
SELECT record_id, loaded_at, sale_date, store, c.spelling AS category, p.spelling AS product, t.spelling AS store_type,
       is_holiday, amount, temperature, fuel_price, cpi, unemployment, markdown
FROM once
LEFT JOIN category_usual c ON c.key = lower(category)
LEFT JOIN product_usual p ON p.key = lower(product)
LEFT JOIN store_type_usual t ON t.key = lower(store_type)"""
