"""Whole-table sales jobs: cleaned dates, trends, totals per member, scorecards and stacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import GRAINS, percent_change, period_start, shift_months
from shelfwise.operators.aggregates import period_totals, running_total, stack_bands, totals_by
from shelfwise.operators.kpis import change_columns, observed_change
from shelfwise.plans.common import CLEAN_SALES_SQL, sales
from shelfwise.sources.tables import read_sales


def sales_date_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its day-first parsed date; unparseable dates become null, rows stay."""
    return read_sales(spark, folder).select("record_id", "sale_day")


def sales_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest parsed sale date, and the number of undated rows."""
    return read_sales(spark, folder).agg(
        F.min("sale_day").alias("min_date"),
        F.max("sale_day").alias("max_date"),
        F.count_if(F.col("sale_day").isNull()).alias("n_undated"),
    )


def sales_trend_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per day, week, month, quarter and year over the whole table.

    The facts are scanned once into daily partials; the coarser grains roll
    those up (sums and counts are additive), so five trends cost one scan.
    """
    daily = period_totals(sales(spark, folder, ["amount"]), "day").select(
        F.col("period").alias("day"), "total", "n_rows"
    )
    grains = F.array(*[F.lit(g) for g in GRAINS])
    exploded = daily.select("day", "total", "n_rows", F.explode(grains).alias("grain"))
    period = None
    for g in GRAINS:
        branch = period_start("day", g)
        period = F.when(F.col("grain") == g, branch) if period is None else period.when(F.col("grain") == g, branch)
    return exploded.groupBy("grain", period.alias("period")).agg(
        F.sum("total").alias("total"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def monthly_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month and store."""
    return period_totals(sales(spark, folder, ["amount"]), "month", by=["store"]).select(
        "period", "store", "total", "n_rows"
    )


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month and category (exact text)."""
    return period_totals(sales(spark, folder, ["amount"]), "month", by=["category"]).select(
        "period", "category", "total", "n_rows"
    )


def cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with their running total (one row per month, so the window is small)."""
    monthly = period_totals(sales(spark, folder, ["amount"]), "month")
    return running_total(monthly.select("period", "total")).select("period", "total", "cumulative")


def cumulative_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per store with each store's own running total."""
    monthly = period_totals(sales(spark, folder, ["amount"]), "month", by=["store"])
    return running_total(monthly, partition=["store"]).select("store", "period", "total", "cumulative")


def stacked_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store sales stacked within each month in ascending store number."""
    monthly = period_totals(sales(spark, folder, ["amount"]), "month", by=["store"])
    return stack_bands(monthly, ["period"], ["store"]).select("period", "store", "total", "band_lo", "band_hi")


def stacked_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category sales stacked within each month in code-point order."""
    monthly = period_totals(sales(spark, folder, ["amount"]), "month", by=["category"])
    return stack_bands(monthly, ["period"], ["category"]).select("period", "category", "total", "band_lo", "band_hi")


def store_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per store and Monday-started week: rows, distinct records, sales and holiday flag."""
    facts = sales(spark, folder, ["record_id", "amount"]).where(
        F.col("sale_day").isNotNull() & F.col("store").isNotNull()
    )
    return facts.groupBy("store", period_start("sale_day", "week").alias("week_start")).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("record_id").alias("n_records"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
        F.coalesce(F.max(F.col("is_holiday").cast("int")) == 1, F.lit(False)).alias("holiday"),
    )


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return totals_by(sales(spark, folder, ["amount"]), ["product"])


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return totals_by(sales(spark, folder, ["amount"]), ["store"])


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return totals_by(sales(spark, folder, ["amount"]), ["category"])


def _member_scorecards(spark: SparkSession, folder: str, member: str) -> DataFrame:
    monthly = period_totals(sales(spark, folder, ["amount"]), "month", by=[member])
    changes = observed_change(monthly, [member])
    mom = change_columns(changes, 1, "mom_")
    yoy = change_columns(changes, 12, "yoy_")
    return changes.select(
        member,
        F.col("latest_period").alias("latest_month"),
        mom[0].alias("value"),
        mom[1].alias("mom_previous"),
        mom[2].alias("mom_pct"),
        yoy[1].alias("yoy_previous"),
        yoy[2].alias("yoy_pct"),
    )


def store_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: latest month against 1 and 12 observed months earlier."""
    return _member_scorecards(spark, folder, "store")


def category_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: latest month against 1 and 12 observed months earlier."""
    return _member_scorecards(spark, folder, "category")


def calendar_year_over_year_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store month sums against the same calendar month a year earlier (aligned by calendar)."""
    monthly = period_totals(sales(spark, folder, ["amount"]), "month", by=["store"]).select("store", "period", "total")
    prior = monthly.select(
        "store", shift_months("period", 12).alias("period"), F.col("total").alias("previous")
    )
    return monthly.join(prior, ["store", "period"], "left").select(
        "store", "period", "total", "previous",
        F.when(F.col("previous").isNull(), F.lit(None).cast("double"))
        .otherwise(percent_change("total", "previous")).alias("pct"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

SALES_DATE_CLEANUP_SQL = f"WITH {CLEAN_SALES_SQL} SELECT record_id, sale_day FROM sales"

SALES_DATE_BOUNDS_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT min(sale_day) AS min_date, max(sale_day) AS max_date, count(*) FILTER (WHERE sale_day IS NULL) AS n_undated
FROM sales"""

SALES_TREND_BY_GRAIN_SQL = f"""WITH {CLEAN_SALES_SQL},
g AS (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain)
SELECT grain, CAST(CASE WHEN grain = 'day' THEN sale_day ELSE date_trunc(grain, sale_day) END AS DATE) AS period,
       coalesce(sum(amount), 0) AS total, count(*) AS n_rows
FROM sales, g WHERE sale_day IS NOT NULL GROUP BY ALL"""

MONTHLY_SALES_BY_STORE_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT CAST(date_trunc('month', sale_day) AS DATE) AS period, store, coalesce(sum(amount), 0) AS total, count(*) AS n_rows
FROM sales WHERE sale_day IS NOT NULL AND store IS NOT NULL GROUP BY ALL"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT CAST(date_trunc('month', sale_day) AS DATE) AS period, category, coalesce(sum(amount), 0) AS total, count(*) AS n_rows
FROM sales WHERE sale_day IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

CUMULATIVE_SALES_SQL = f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS period, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT period, total, sum(total) OVER (ORDER BY period) AS cumulative FROM m"""

CUMULATIVE_SALES_BY_STORE_SQL = f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT store, CAST(date_trunc('month', sale_day) AS DATE) AS period, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL AND store IS NOT NULL GROUP BY ALL)
SELECT store, period, total, sum(total) OVER (PARTITION BY store ORDER BY period) AS cumulative FROM m"""

STACKED_SALES_BY_STORE_SQL = f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS period, store, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL AND store IS NOT NULL GROUP BY ALL)
SELECT period, store, total,
       coalesce(sum(total) OVER (PARTITION BY period ORDER BY store ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS band_lo,
       sum(total) OVER (PARTITION BY period ORDER BY store ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS band_hi
FROM m"""

STACKED_SALES_BY_CATEGORY_SQL = f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS period, category, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT period, category, total,
       coalesce(sum(total) OVER (PARTITION BY period ORDER BY category COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS band_lo,
       sum(total) OVER (PARTITION BY period ORDER BY category COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS band_hi
FROM m"""

STORE_WEEK_TOTALS_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT store, CAST(date_trunc('week', sale_day) AS DATE) AS week_start, count(*) AS n_rows,
       count(DISTINCT record_id) AS n_records, coalesce(sum(amount), 0) AS total, coalesce(bool_or(is_holiday), false) AS holiday
FROM sales WHERE sale_day IS NOT NULL AND store IS NOT NULL GROUP BY ALL"""

SALES_BY_PRODUCT_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT product, coalesce(sum(amount), 0) AS total, count(*) AS n_rows FROM sales WHERE product IS NOT NULL GROUP BY ALL"""

SALES_BY_STORE_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT store, coalesce(sum(amount), 0) AS total, count(*) AS n_rows FROM sales WHERE store IS NOT NULL GROUP BY ALL"""

SALES_BY_CATEGORY_SQL = f"""WITH {CLEAN_SALES_SQL}
SELECT category, coalesce(sum(amount), 0) AS total, count(*) AS n_rows FROM sales WHERE category IS NOT NULL GROUP BY ALL"""


def _member_scorecards_sql(member: str) -> str:
    return f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT {member}, CAST(date_trunc('month', sale_day) AS DATE) AS period, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL AND {member} IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {member} ORDER BY period DESC) AS rn,
             count(*) OVER (PARTITION BY {member}) AS n FROM m),
c AS (SELECT {member}, max(period) FILTER (WHERE rn = 1) AS latest_month, max(n) AS n,
             max(total) FILTER (WHERE rn = 1) AS cur, max(total) FILTER (WHERE rn = 2) AS p1,
             max(total) FILTER (WHERE rn = 13) AS p12 FROM r GROUP BY ALL)
SELECT {member}, latest_month,
       CASE WHEN n >= 2 THEN cur ELSE 0 END AS value,
       CASE WHEN n >= 2 THEN p1 ELSE 0 END AS mom_previous,
       CASE WHEN n >= 2 AND p1 <> 0 THEN 100.0 * (cur - p1) / p1 ELSE 0 END AS mom_pct,
       CASE WHEN n >= 13 THEN p12 ELSE 0 END AS yoy_previous,
       CASE WHEN n >= 13 AND p12 <> 0 THEN 100.0 * (cur - p12) / p12 ELSE 0 END AS yoy_pct
FROM c"""


STORE_SCORECARDS_SQL = _member_scorecards_sql("store")
CATEGORY_SCORECARDS_SQL = _member_scorecards_sql("category")

CALENDAR_YEAR_OVER_YEAR_BY_STORE_SQL = f"""WITH {CLEAN_SALES_SQL},
m AS (SELECT store, CAST(date_trunc('month', sale_day) AS DATE) AS period, coalesce(sum(amount), 0) AS total
      FROM sales WHERE sale_day IS NOT NULL AND store IS NOT NULL GROUP BY ALL)
SELECT a.store, a.period, a.total, b.total AS previous,
       CASE WHEN b.total IS NULL THEN NULL WHEN b.total = 0 THEN 0 ELSE 100.0 * (a.total - b.total) / b.total END AS pct
FROM m a LEFT JOIN m b ON a.store = b.store AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)"""
