"""Whole-table profiling, distribution and model-input jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import log_target
from shelfwise.ml import features as feat
from shelfwise.ml.encoding import first_seen_codes
from shelfwise.operators import distributions as dist
from shelfwise.operators import profiling as prof
from shelfwise.operators.ordering import number_rows
from shelfwise.plans.common import CLEAN_SALES_SQL
from shelfwise.sources.tables import SALES, read_sales, read_table

# Numeric columns of the sales table summarised by the profile.
SUMMARY_COLUMNS = ("record_id", "store", "amount", "temperature", "fuel_price", "cpi", "unemployment", "markdown")


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales column classified numeric, text or other, in table order."""
    return prof.column_kinds(read_table(spark, folder, SALES))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, type names and non-null counts (NaN counts as null) of the sales table."""
    return prof.table_profile(read_table(spark, folder, SALES))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric sales column."""
    return prof.numeric_summary(read_table(spark, folder, SALES), SUMMARY_COLUMNS)


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows with no missing value in any column (record_id, amount)."""
    return feat.complete(read_table(spark, folder, SALES)).select("record_id", "amount")


def log_sales_target(spark: SparkSession, folder: str) -> DataFrame:
    """ln(amount + 1) of every row; null where the amount is null, NaN or at most -1."""
    return read_table(spark, folder, SALES).select("record_id", log_target("amount").alias("log_amount"))


def sales_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every row numbered by parsed date (undated last), ties by record_id, with distributed numbering."""
    rows = read_sales(spark, folder).select("record_id", "sale_day")
    numbered = number_rows(rows, [F.asc_nulls_last("sale_day"), F.asc("record_id")])
    return numbered.select("position", "record_id", "sale_day")


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of the amounts, empty bins included."""
    return dist.equal_width_histogram(read_sales(spark, folder).select("amount"), "amount", 50)


def log_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins of ln(amount + 1), empty bins included."""
    logs = read_table(spark, folder, SALES).select(log_target("amount").alias("log_amount"))
    return dist.equal_width_histogram(logs, "log_amount", 50)


def store_sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond their own store's 1.5 IQR box-plot fences."""
    rows = read_sales(spark, folder).where(F.col("store").isNotNull()).select("store", "record_id", "amount")
    return dist.box_outliers(rows, "amount", ["store"], ["record_id", "amount"])


def approx_store_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sales quartiles of every store from mergeable sketches."""
    rows = read_sales(spark, folder).where(F.col("store").isNotNull()).select("store", "amount")
    return dist.approx_quartiles(rows, "amount", ["store"])


def median_log_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the log target over the kept training rows."""
    return feat.median_target(feat.kept_rows(read_table(spark, folder, SALES)))


def approx_median_log_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of the log target (rank error at most n/10000), exact row count."""
    kept = feat.kept_rows(read_table(spark, folder, SALES))
    return kept.agg(
        F.count("*").alias("n"), F.percentile_approx(feat.TARGET, 0.5, 10000).alias("median")
    )


def high_sales_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The above-median class label of every kept row."""
    kept = feat.kept_rows(read_table(spark, folder, SALES))
    return feat.with_label(kept).select("record_id", feat.TARGET, feat.LABEL)


def sorted_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the text features: position in code-point order among the kept rows' values."""
    return feat.sorted_codes(feat.kept_rows(read_table(spark, folder, SALES)))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded, record-level 80/20 split of the kept rows shared by both tasks."""
    kept = feat.kept_rows(read_table(spark, folder, SALES))
    return kept.select("record_id", feat.is_test().alias("is_test"))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded model input table."""
    return feat.training_features(read_table(spark, folder, SALES))


def first_seen_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's first-appearance codes for category, product and store type (null included)."""
    return first_seen_codes(read_table(spark, folder, SALES), ["category", "product", "store_type"])


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

_KEPT_SQL = """kept AS (
  SELECT *, ln(amount + 1) AS log_amount FROM weekly_sales
  WHERE record_id IS NOT NULL AND loaded_at IS NOT NULL AND sale_date IS NOT NULL AND store IS NOT NULL
    AND category IS NOT NULL AND product IS NOT NULL AND store_type IS NOT NULL AND is_holiday IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND temperature IS NOT NULL AND fuel_price IS NOT NULL
    AND cpi IS NOT NULL AND unemployment IS NOT NULL AND markdown IS NOT NULL AND amount > -1)"""

COMPLETE_ROWS_SQL = """SELECT record_id, amount FROM weekly_sales
  WHERE record_id IS NOT NULL AND loaded_at IS NOT NULL AND sale_date IS NOT NULL AND store IS NOT NULL
    AND category IS NOT NULL AND product IS NOT NULL AND store_type IS NOT NULL AND is_holiday IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND temperature IS NOT NULL AND fuel_price IS NOT NULL
    AND cpi IS NOT NULL AND unemployment IS NOT NULL AND markdown IS NOT NULL"""

LOG_SALES_TARGET_SQL = """SELECT record_id,
  CASE WHEN amount IS NULL OR isnan(amount) OR amount <= -1 THEN NULL ELSE ln(amount + 1) END AS log_amount
FROM weekly_sales"""

SALES_IN_DATE_ORDER_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT row_number() OVER (ORDER BY sale_day NULLS LAST, record_id) AS position, record_id, sale_day FROM sales"""

MEDIAN_LOG_SALES_SQL = f"WITH {_KEPT_SQL} SELECT count(*) AS n, quantile_cont(log_amount, 0.5) AS median FROM kept"

HIGH_SALES_LABELS_SQL = f"""WITH {_KEPT_SQL}
SELECT record_id, log_amount, CAST(log_amount > (SELECT quantile_cont(log_amount, 0.5) FROM kept) AS INTEGER) AS high_sales
FROM kept"""

SORTED_CATEGORY_CODES_SQL = f"""WITH {_KEPT_SQL},
v AS (SELECT DISTINCT 'sale_date' AS column_name, sale_date AS value FROM kept
      UNION SELECT DISTINCT 'category', category FROM kept
      UNION SELECT DISTINCT 'product', product FROM kept
      UNION SELECT DISTINCT 'store_type', store_type FROM kept)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code FROM v"""

TRAINING_FEATURES_SQL = f"""WITH {_KEPT_SQL},
v AS (SELECT DISTINCT 'sale_date' AS column_name, sale_date AS value FROM kept
      UNION SELECT DISTINCT 'category', category FROM kept
      UNION SELECT DISTINCT 'product', product FROM kept
      UNION SELECT DISTINCT 'store_type', store_type FROM kept),
c AS (SELECT column_name, value,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code FROM v)
SELECT k.record_id, d.code AS sale_date_code, k.store, cc.code AS category_code, p.code AS product_code,
       t.code AS store_type_code, CAST(k.is_holiday AS INTEGER) AS is_holiday, k.temperature, k.fuel_price, k.cpi,
       k.unemployment, k.markdown, k.log_amount,
       CAST(k.log_amount > (SELECT quantile_cont(log_amount, 0.5) FROM kept) AS INTEGER) AS high_sales
FROM kept k
JOIN c d ON d.column_name = 'sale_date' AND d.value = k.sale_date
JOIN c cc ON cc.column_name = 'category' AND cc.value = k.category
JOIN c p ON p.column_name = 'product' AND p.value = k.product
JOIN c t ON t.column_name = 'store_type' AND t.value = k.store_type"""


def _histogram_sql(values: str) -> str:
    return f"""WITH vals AS ({values}),
b AS (SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM b),
g AS (SELECT CAST(floor((x - lo) / w) AS INTEGER) + 1 AS guess, x, lo, w FROM vals, w),
f AS (SELECT least(greatest(CASE WHEN x < lo + (guess - 1) * w THEN guess - 1
                                 WHEN x >= lo + guess * w THEN guess + 1 ELSE guess END, 1), 50) AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, w.lo + (r.bin - 1) * w.w AS bin_lo, w.lo + r.bin * w.w AS bin_hi,
       coalesce(c.n, 0) AS n
FROM w, (SELECT unnest(range(1, 51)) AS bin) r LEFT JOIN c ON c.bin = r.bin"""


SALES_HISTOGRAM_SQL = _histogram_sql(
    "SELECT amount AS x FROM weekly_sales WHERE amount IS NOT NULL AND NOT isnan(amount)")
LOG_SALES_HISTOGRAM_SQL = _histogram_sql(
    "SELECT ln(amount + 1) AS x FROM weekly_sales WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > -1")

STORE_SALES_OUTLIERS_SQL = """WITH vals AS (
  SELECT store, record_id, amount FROM weekly_sales WHERE store IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
r AS (SELECT store, amount AS x, row_number() OVER (PARTITION BY store ORDER BY amount) AS rk,
             count(*) OVER (PARTITION BY store) AS n FROM vals),
h AS (SELECT DISTINCT store, n, p, least(greatest(p * n + 0.5, 1), n) AS h FROM r, (VALUES (0.25), (0.75)) t(p)),
q AS (SELECT h.store, h.p, lo.x + (h.h - floor(h.h)) * (hi.x - lo.x) AS qv FROM h
      JOIN r lo ON lo.store = h.store AND lo.rk = CAST(floor(h.h) AS BIGINT)
      JOIN r hi ON hi.store = h.store AND hi.rk = CAST(ceil(h.h) AS BIGINT)),
qq AS (SELECT store, max(qv) FILTER (WHERE p = 0.25) AS q1, max(qv) FILTER (WHERE p = 0.75) AS q3 FROM q GROUP BY store)
SELECT v.store, v.record_id, v.amount, qq.q1, qq.q3 FROM vals v JOIN qq USING (store)
WHERE v.amount < qq.q1 - 1.5 * (qq.q3 - qq.q1) OR v.amount > qq.q3 + 1.5 * (qq.q3 - qq.q1)"""

FIRST_SEEN_CATEGORY_CODES_SQL = """WITH v AS (
  SELECT 'category' AS column_name, category AS value, min(record_id) AS seen FROM weekly_sales GROUP BY ALL
  UNION ALL SELECT 'product', product, min(record_id) FROM weekly_sales GROUP BY ALL
  UNION ALL SELECT 'store_type', store_type, min(record_id) FROM weekly_sales GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY seen NULLS FIRST, value COLLATE "C" NULLS FIRST) - 1 AS INTEGER) AS code
FROM v"""

NUMERIC_SUMMARY_SQL = """WITH long AS (
  SELECT unnest(['record_id', 'store', 'amount', 'temperature', 'fuel_price', 'cpi', 'unemployment', 'markdown']) AS column_name,
         unnest([CAST(record_id AS DOUBLE), CAST(store AS DOUBLE), amount, temperature, fuel_price, cpi, unemployment, markdown]) AS v
  FROM weekly_sales),
clean AS (SELECT column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM clean GROUP BY column_name"""

TABLE_PROFILE_SQL = """WITH n AS (SELECT count(*) AS n_rows,
  count(record_id) AS c1, count(loaded_at) AS c2, count(sale_date) AS c3, count(store) AS c4, count(category) AS c5,
  count(product) AS c6, count(store_type) AS c7, count(is_holiday) AS c8,
  count(amount) FILTER (WHERE NOT isnan(amount)) AS c9, count(temperature) FILTER (WHERE NOT isnan(temperature)) AS c10,
  count(fuel_price) FILTER (WHERE NOT isnan(fuel_price)) AS c11, count(cpi) FILTER (WHERE NOT isnan(cpi)) AS c12,
  count(unemployment) FILTER (WHERE NOT isnan(unemployment)) AS c13, count(markdown) FILTER (WHERE NOT isnan(markdown)) AS c14
  FROM weekly_sales)
SELECT unnest(['record_id', 'loaded_at', 'sale_date', 'store', 'category', 'product', 'store_type', 'is_holiday', 'amount',
               'temperature', 'fuel_price', 'cpi', 'unemployment', 'markdown']) AS column_name,
       CAST(unnest(range(1, 15)) AS INTEGER) AS position,
       unnest(['bigint', 'timestamp', 'string', 'bigint', 'string', 'string', 'string', 'boolean', 'double', 'double',
               'double', 'double', 'double', 'double']) AS dtype,
       unnest([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14]) AS non_null,
       n_rows, 14 AS n_cols
FROM n"""

COLUMN_KINDS_SQL = """SELECT unnest(['record_id', 'loaded_at', 'sale_date', 'store', 'category', 'product', 'store_type',
  'is_holiday', 'amount', 'temperature', 'fuel_price', 'cpi', 'unemployment', 'markdown']) AS column_name,
  CAST(unnest(range(1, 15)) AS INTEGER) AS position,
  unnest(['numeric', 'other', 'text', 'numeric', 'text', 'text', 'text', 'other', 'numeric', 'numeric', 'numeric',
          'numeric', 'numeric', 'numeric']) AS kind"""
