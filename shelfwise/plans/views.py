"""Per saved view jobs: selections, order KPIs, leaders, trends and charts.

Each job applies every view of ``dashboard_views`` to the fact rows in one
broadcast nested-loop join (see :mod:`shelfwise.operators.selection`) and
aggregates per view with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import percent_change, percent_change_defined, period_start_by
from shelfwise.operators import distributions as dist
from shelfwise.operators.aggregates import period_totals, running_total, stack_bands
from shelfwise.operators.kpis import (
    baseline_stats,
    baseline_windows,
    change_columns,
    daily_partials,
    observed_change,
    scorecard_rows,
    view_kpis,
    view_month_partials,
)
from shelfwise.operators.rankings import ranking_with_share, top_k, top_member
from shelfwise.operators.selection import list_allows, select_for_views
from shelfwise.plans.common import (
    CLEAN_SALES_SQL,
    DRILLED_SQL,
    SELECTED_SQL,
    VIEW_DATES_SQL,
    VIEW_DRILL_SQL,
    VIEW_LISTS_SQL,
    row_counts,
    row_counts_sql,
    sales,
    selection,
)
from shelfwise.sources.tables import read_views


# -- selections ---------------------------------------------------------------------------------

def date_range_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by each view's inclusive date range alone."""
    return row_counts(spark, folder, dims=False)


def dimension_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by each view's store, category, product, store type and holiday lists, ignoring dates."""
    return row_counts(spark, folder, dates=False)


def drill_down_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each view's global filters and then its drill-down lists."""
    return row_counts(spark, folder, drill=True)


def selection_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Order count (rows), mean order value and sales total of each view's selection."""
    return order_stats_from(*selection(spark, folder))


def order_stats_from(views: DataFrame, sel: DataFrame) -> DataFrame:
    per = sel.groupBy("view_id").agg(
        F.count("*").alias("orders"), F.avg("amount").alias("order_value"), F.sum("amount").alias("total")
    )
    return views.select("view_id").join(per, "view_id", "left").select(
        "view_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "order_value",
        F.coalesce("total", F.lit(0.0)).alias("total"),
    )


# -- KPI cards ----------------------------------------------------------------------------------

def _kpis(spark: SparkSession, folder: str) -> DataFrame:
    views, sel = selection(spark, folder)
    return view_kpis(views, view_month_partials(sel), daily_partials(sales(spark, folder, ["amount"])))


def dashboard_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The six KPI cards of every saved view (sales, orders, order value; mom and yoy)."""
    return scorecard_rows(_kpis(spark, folder))


def scorecard_from(views: DataFrame, sel: DataFrame, facts: DataFrame) -> DataFrame:
    return scorecard_rows(view_kpis(views, view_month_partials(sel), daily_partials(facts)))


def kpi_baseline_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's anchor date, its prior-month and prior-year windows and their whole-table row counts."""
    views, sel = selection(spark, folder, columns=())
    anchors = views.select("view_id").join(
        sel.groupBy("view_id").agg(F.min("sale_day").alias("anchor")), "view_id", "left"
    )
    stats = baseline_stats(baseline_windows(anchors), daily_partials(sales(spark, folder, ["amount"])))
    return stats.select(
        "view_id", "anchor", "mom_start", "mom_end", "yoy_start", "yoy_end",
        F.coalesce("mom_rows", F.lit(0)).cast("long").alias("mom_rows"),
        F.coalesce("yoy_rows", F.lit(0)).cast("long").alias("yoy_rows"),
    )


def _order_count_change(spark: SparkSession, folder: str, comparison: str) -> DataFrame:
    k = _kpis(spark, folder)
    value = F.col("orders").cast("double")
    previous = F.col(f"{comparison}_rows").cast("double")
    return k.select("view_id", value.alias("value"), previous.alias("previous"),
                    percent_change(value, previous).alias("pct"))


def _order_value_change(spark: SparkSession, folder: str, comparison: str) -> DataFrame:
    k = _kpis(spark, folder)
    value, previous = F.col("order_value"), F.col(f"{comparison}_mean")
    return k.select("view_id", value.alias("value"), previous.alias("previous"),
                    percent_change_defined(value, previous).alias("pct"))


def order_count_change_mom(spark: SparkSession, folder: str) -> DataFrame:
    """View order count against the whole table's count in the month before its anchor."""
    return _order_count_change(spark, folder, "mom")


def order_count_change_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """View order count against the whole table's count in the anchor's month a year earlier."""
    return _order_count_change(spark, folder, "yoy")


def order_value_change_mom(spark: SparkSession, folder: str) -> DataFrame:
    """View mean order value against the whole table's mean in the month before its anchor."""
    return _order_value_change(spark, folder, "mom")


def order_value_change_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """View mean order value against the whole table's mean in the anchor's month a year earlier."""
    return _order_value_change(spark, folder, "yoy")


def _sales_change(spark: SparkSession, folder: str, lag: int) -> DataFrame:
    views, sel = selection(spark, folder, columns=("amount",))
    monthly = period_totals(sel, "month", by=["view_id"])
    changes = observed_change(monthly, ["view_id"])
    cols = change_columns(changes, lag)
    per = changes.select("view_id", *cols)
    return views.select("view_id").join(per, "view_id", "left").select(
        "view_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("value", "previous", "pct")]
    )


def month_over_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's latest month of sales against the previous observed month."""
    return _sales_change(spark, folder, 1)


def year_over_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's latest month of sales against the month twelve observed months earlier."""
    return _sales_change(spark, folder, 12)


# -- leaders ------------------------------------------------------------------------------------

def _member_totals(spark: SparkSession, folder: str, member: str) -> DataFrame:
    return member_totals_from(selection(spark, folder, columns=("amount",))[1], member)


def member_totals_from(sel: DataFrame, member: str) -> DataFrame:
    return sel.where(F.col(member).isNotNull()).groupBy("view_id", member).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total")
    )


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's best-selling product; ties to the smallest name."""
    return top_product_from(_member_totals(spark, folder, "product"))


def top_product_from(product_totals: DataFrame) -> DataFrame:
    return top_member(product_totals, ["view_id"], "product").select("view_id", "product", "total")


def top_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's best-selling store; ties to the smallest store number."""
    return top_store_from(_member_totals(spark, folder, "store"))


def top_store_from(store_totals: DataFrame) -> DataFrame:
    return top_member(store_totals, ["view_id"], "store").select("view_id", "store", "total")


def top_ten_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's ten best-selling stores, ranked from 1."""
    return top_ten_from(_member_totals(spark, folder, "store"))


def top_ten_from(store_totals: DataFrame) -> DataFrame:
    return top_k(store_totals, ["view_id"], "store", 10).select(
        "view_id", F.col("rank").cast("int").alias("rank"), "store", "total"
    )


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's categories ranked by sales with their share of its categorised sales (the treemap)."""
    return category_ranking_from(_member_totals(spark, folder, "category"))


def category_ranking_from(category_totals: DataFrame) -> DataFrame:
    ranked = ranking_with_share(category_totals, ["view_id"], "category")
    return ranked.select("view_id", F.col("position").cast("int").alias("position"), "category", "total", "share")


# -- trend and cumulative charts ----------------------------------------------------------------

def view_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per period of each view's drill-down selection at the view's own grain."""
    _, sel = selection(spark, folder, columns=("amount",), drill=True, keep_view_cols=("grain",))
    return trend_from(sel)


def trend_from(drilled: DataFrame) -> DataFrame:
    return period_totals(drilled, by=["view_id"], grain_col="grain").select("view_id", "period", "total")


def view_cumulative_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's cumulative chart table.

    Without ``stack_by``: running sales over periods (member null, band from 0
    to the running sum).  With ``stack_by`` store or category: members stacked
    within each period in ascending order; nothing accumulates over time.
    """
    _, sel = selection(spark, folder, columns=("amount",), drill=True, keep_view_cols=("grain", "stack_by"))
    return cumulative_from(sel)


def cumulative_from(drilled: DataFrame) -> DataFrame:
    dated = drilled.where(F.col("sale_day").isNotNull()).withColumn("period", period_start_by("sale_day", "grain"))
    member = (
        F.when(F.col("stack_by") == "store", F.col("store").cast("string"))
        .when(F.col("stack_by") == "category", F.col("category"))
    )
    keyed = dated.withColumn("member", member).withColumn("member_num", F.when(F.col("stack_by") == "store", F.col("store")))
    keyed = keyed.where(F.col("stack_by").isNull() | F.col("member").isNotNull())
    totals = keyed.groupBy("view_id", "stack_by", "period", "member", "member_num").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total")
    )
    plain = running_total(totals.where(F.col("stack_by").isNull()), partition=["view_id"], name="band_hi")
    plain = plain.withColumn("band_lo", F.lit(0.0))
    stacked = stack_bands(totals.where(F.col("stack_by").isNotNull()), ["view_id", "period"], ["member_num", "member"])
    cols = ["view_id", "period", "member", "total", "band_lo", "band_hi"]
    return plain.select(*cols).unionByName(stacked.select(*cols))


# -- filter menus -------------------------------------------------------------------------------

_MENUS = (
    # (dimension, the view's list column)
    ("store", "stores"),
    ("category", "categories"),
    ("product", "products"),
    ("store_type", "store_types"),
    ("is_holiday", "holiday"),
)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """The options each view's filter menus offer, each menu narrowed by the menus before it.

    One pass: the date-range selection carries a pass flag per list; each row
    then offers its value to every menu whose earlier lists it passes, and the
    offers are de-duplicated with a map-side partial aggregate.
    """
    views = read_views(spark, folder)
    facts = sales(spark, folder)
    list_cols = [lc for _, lc in _MENUS]
    sel = select_for_views(facts, views, dims=False, keep_view_cols=list_cols)
    passes = [list_allows(F.col(lc), F.col(dim)) for dim, lc in _MENUS]
    offers = []
    for i, (dim, _) in enumerate(_MENUS):
        eligible = F.lit(True)
        for p in passes[:i]:
            eligible = eligible & p
        num = F.col("store") if dim == "store" else F.lit(None).cast("long")
        text = F.col(dim).cast("string") if dim != "store" else F.lit(None).cast("string")
        offers.append(F.struct(
            F.lit(dim).alias("dimension"), eligible.alias("ok"), F.col(dim).isNotNull().alias("present"),
            num.alias("num"), text.alias("text"),
        ))
    exploded = sel.select("view_id", F.inline(F.array(*offers))).where(F.col("ok") & F.col("present"))
    distinct = exploded.select("view_id", "dimension", "num", "text").distinct()
    w = Window.partitionBy("view_id", "dimension").orderBy("num", "text")
    return distinct.select(
        "view_id", "dimension",
        F.coalesce(F.col("num").cast("string"), F.col("text")).alias("value"),
        F.row_number().over(w).cast("int").alias("position"),
    )


# -- distributions, correlations and what-if ranges ----------------------------------------------

# Numeric columns of the correlation heat map and the numeric what-if inputs.
CORRELATION_COLUMNS = ("store", "amount", "temperature", "fuel_price", "cpi", "unemployment", "markdown")
RANGE_FEATURES = ("store", "temperature", "fuel_price", "cpi", "unemployment", "markdown")


def order_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's order values in round-numbered bins (about 30 bins, width 1, 2 or 5 times 10^k)."""
    return dist.round_histogram(selection(spark, folder, columns=("amount",))[1], "amount", ["view_id"])


def sales_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's box-plot figures of its order values: n, quartiles and whiskers."""
    return box_summary_from(selection(spark, folder, columns=("amount",))[1])


def box_summary_from(sel: DataFrame) -> DataFrame:
    return dist.box_summary(sel, "amount", ["view_id"]).select(
        "view_id", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi"
    )


def sales_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each view's selected rows beyond its box-plot whiskers' fences."""
    _, sel = selection(spark, folder, columns=("record_id", "amount"))
    return dist.box_outliers(sel, "amount", ["view_id"], ["record_id", "amount"]).select("view_id", "record_id", "amount")


def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns per view (49 rows per view, null where undefined)."""
    return correlations_from(*selection(spark, folder, columns=CORRELATION_COLUMNS))


def correlations_from(views: DataFrame, sel: DataFrame) -> DataFrame:
    corr = dist.pairwise_correlations(sel, CORRELATION_COLUMNS, ["view_id"])
    grid = [F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"))
            for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS]
    cells = views.select("view_id", F.inline(F.array(*grid)))
    return cells.join(corr, ["view_id", "col_x", "col_y"], "left").select("view_id", "col_x", "col_y", "r")


def feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max and mean of each numeric what-if input over each view's selection."""
    return ranges_from(*selection(spark, folder, columns=RANGE_FEATURES))


def ranges_from(views: DataFrame, sel: DataFrame) -> DataFrame:
    ranges = dist.value_ranges(sel, RANGE_FEATURES, ["view_id"])
    empty = views.select("view_id").join(sel.select("view_id").distinct(), "view_id", "left_anti")
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("min"),
                     F.lit(None).cast("double").alias("max"), F.lit(None).cast("double").alias("mean"))
            for c in RANGE_FEATURES]
    return ranges.unionByName(empty.select("view_id", F.inline(F.array(*rows))))


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

DATE_RANGE_SELECTION_SQL = row_counts_sql(VIEW_DATES_SQL)
DIMENSION_SELECTION_SQL = row_counts_sql(VIEW_LISTS_SQL)
DRILL_DOWN_SELECTION_SQL = row_counts_sql(f"{VIEW_DATES_SQL} AND {VIEW_LISTS_SQL} AND {VIEW_DRILL_SQL}")

SELECTION_ORDER_STATS_SQL = f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL}
SELECT v.view_id, count(sel.view_id) AS orders, avg(sel.amount) AS order_value, coalesce(sum(sel.amount), 0) AS total
FROM dashboard_views v LEFT JOIN sel ON sel.view_id = v.view_id GROUP BY v.view_id"""

_KPI_SQL = f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
pv AS (SELECT v.view_id, count(sel.view_id) AS orders, avg(sel.amount) AS order_value, min(sel.sale_day) AS anchor
       FROM dashboard_views v LEFT JOIN sel ON sel.view_id = v.view_id GROUP BY v.view_id),
w AS (SELECT *, CAST(anchor - INTERVAL 1 MONTH AS DATE) AS mom_start, anchor AS mom_end,
             CAST(anchor - INTERVAL 12 MONTH AS DATE) AS yoy_start,
             CAST(CAST(anchor - INTERVAL 12 MONTH AS DATE) + INTERVAL 1 MONTH AS DATE) AS yoy_end FROM pv),
b AS (SELECT w.view_id,
        (SELECT count(*) FROM sales s WHERE s.sale_day >= w.mom_start AND s.sale_day < w.mom_end) AS mom_rows,
        (SELECT avg(amount) FROM sales s WHERE s.sale_day >= w.mom_start AND s.sale_day < w.mom_end) AS mom_mean,
        (SELECT count(*) FROM sales s WHERE s.sale_day >= w.yoy_start AND s.sale_day < w.yoy_end) AS yoy_rows,
        (SELECT avg(amount) FROM sales s WHERE s.sale_day >= w.yoy_start AND s.sale_day < w.yoy_end) AS yoy_mean
      FROM w),
m AS (SELECT view_id, CAST(date_trunc('month', sale_day) AS DATE) AS period, coalesce(sum(amount), 0) AS total
      FROM sel WHERE sale_day IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY period DESC) AS rn,
             count(*) OVER (PARTITION BY view_id) AS n FROM m),
c AS (SELECT view_id, max(n) AS n, max(total) FILTER (WHERE rn = 1) AS cur,
             max(total) FILTER (WHERE rn = 2) AS p1, max(total) FILTER (WHERE rn = 13) AS p12 FROM r GROUP BY ALL),
k AS (SELECT w.*, b.mom_rows, b.mom_mean, b.yoy_rows, b.yoy_mean, coalesce(c.n, 0) AS n, c.cur, c.p1, c.p12
      FROM w JOIN b USING (view_id) LEFT JOIN c USING (view_id))"""


def _pct_sql(value: str, previous: str) -> str:
    return f"CASE WHEN coalesce({previous}, 0) = 0 THEN 0.0 ELSE 100.0 * ({value} - {previous}) / {previous} END"


def _pct_defined_sql(value: str, previous: str) -> str:
    return (f"CASE WHEN {value} IS NULL OR {previous} IS NULL THEN NULL WHEN {previous} = 0 THEN 0.0 "
            f"ELSE 100.0 * ({value} - {previous}) / {previous} END")


DASHBOARD_SCORECARD_SQL = f"""{_KPI_SQL}
SELECT view_id, 'sales' AS metric, 'mom' AS comparison,
       CASE WHEN n >= 2 THEN cur ELSE 0 END AS value, CASE WHEN n >= 2 THEN p1 ELSE 0 END AS previous,
       CASE WHEN n >= 2 THEN {_pct_sql('cur', 'p1')} ELSE 0 END AS pct FROM k
UNION ALL
SELECT view_id, 'sales', 'yoy', CASE WHEN n >= 2 THEN cur ELSE 0 END, CASE WHEN n >= 13 THEN p12 ELSE 0 END,
       CASE WHEN n >= 13 THEN {_pct_sql('cur', 'p12')} ELSE 0 END FROM k
UNION ALL
SELECT view_id, 'orders', 'mom', orders, mom_rows, {_pct_sql('orders', 'mom_rows')} FROM k
UNION ALL
SELECT view_id, 'orders', 'yoy', orders, yoy_rows, {_pct_sql('orders', 'yoy_rows')} FROM k
UNION ALL
SELECT view_id, 'order_value', 'mom', order_value, mom_mean, {_pct_defined_sql('order_value', 'mom_mean')} FROM k
UNION ALL
SELECT view_id, 'order_value', 'yoy', order_value, yoy_mean, {_pct_defined_sql('order_value', 'yoy_mean')} FROM k"""

KPI_BASELINE_WINDOWS_SQL = f"""{_KPI_SQL}
SELECT view_id, anchor, mom_start, mom_end, yoy_start, yoy_end, mom_rows, yoy_rows FROM k"""

ORDER_COUNT_CHANGE_MOM_SQL = f"{_KPI_SQL} SELECT view_id, CAST(orders AS DOUBLE) AS value, CAST(mom_rows AS DOUBLE) AS previous, {_pct_sql('orders', 'mom_rows')} AS pct FROM k"
ORDER_COUNT_CHANGE_YOY_SQL = f"{_KPI_SQL} SELECT view_id, CAST(orders AS DOUBLE) AS value, CAST(yoy_rows AS DOUBLE) AS previous, {_pct_sql('orders', 'yoy_rows')} AS pct FROM k"
ORDER_VALUE_CHANGE_MOM_SQL = f"{_KPI_SQL} SELECT view_id, order_value AS value, mom_mean AS previous, {_pct_defined_sql('order_value', 'mom_mean')} AS pct FROM k"
ORDER_VALUE_CHANGE_YOY_SQL = f"{_KPI_SQL} SELECT view_id, order_value AS value, yoy_mean AS previous, {_pct_defined_sql('order_value', 'yoy_mean')} AS pct FROM k"

MONTH_OVER_MONTH_SALES_SQL = f"""{_KPI_SQL}
SELECT view_id, CASE WHEN n >= 2 THEN cur ELSE 0 END AS value, CASE WHEN n >= 2 THEN p1 ELSE 0 END AS previous,
       CASE WHEN n >= 2 THEN {_pct_sql('cur', 'p1')} ELSE 0 END AS pct FROM k"""
YEAR_OVER_YEAR_SALES_SQL = f"""{_KPI_SQL}
SELECT view_id, CASE WHEN n >= 13 THEN cur ELSE 0 END AS value, CASE WHEN n >= 13 THEN p12 ELSE 0 END AS previous,
       CASE WHEN n >= 13 THEN {_pct_sql('cur', 'p12')} ELSE 0 END AS pct FROM k"""


def _member_totals_sql(member: str) -> str:
    return f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
t AS (SELECT view_id, {member}, coalesce(sum(amount), 0) AS total FROM sel WHERE {member} IS NOT NULL GROUP BY ALL)"""


TOP_PRODUCT_SQL = f"""{_member_totals_sql('product')}
SELECT view_id, product, total FROM (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY total DESC, product COLLATE "C") AS rn FROM t) WHERE rn = 1"""
TOP_STORE_SQL = f"""{_member_totals_sql('store')}
SELECT view_id, store, total FROM (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY total DESC, store) AS rn FROM t) WHERE rn = 1"""
TOP_TEN_STORES_SQL = f"""{_member_totals_sql('store')}
SELECT view_id, CAST(rn AS INTEGER) AS rank, store, total FROM (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY total DESC, store) AS rn FROM t) WHERE rn <= 10"""
CATEGORY_RANKING_SQL = f"""{_member_totals_sql('category')}
SELECT view_id, CAST(row_number() OVER (PARTITION BY view_id ORDER BY total DESC, category COLLATE "C") AS INTEGER) AS position,
       category, total,
       CASE WHEN sum(total) OVER (PARTITION BY view_id) = 0 THEN NULL ELSE total / sum(total) OVER (PARTITION BY view_id) END AS share
FROM t"""

_PERIOD_SQL = "CAST(CASE WHEN grain = 'day' THEN sale_day ELSE date_trunc(grain, sale_day) END AS DATE)"

VIEW_SALES_TREND_SQL = f"""WITH {CLEAN_SALES_SQL}, {DRILLED_SQL}
SELECT view_id, {_PERIOD_SQL} AS period, coalesce(sum(amount), 0) AS total
FROM drilled WHERE sale_day IS NOT NULL GROUP BY ALL"""

VIEW_CUMULATIVE_CHART_SQL = f"""WITH {CLEAN_SALES_SQL}, {DRILLED_SQL},
p AS (SELECT view_id, {_PERIOD_SQL} AS period, coalesce(sum(amount), 0) AS total
      FROM drilled WHERE sale_day IS NOT NULL AND stack_by IS NULL GROUP BY ALL),
s AS (SELECT view_id, {_PERIOD_SQL} AS period, CAST(store AS VARCHAR) AS member, store AS num,
             coalesce(sum(amount), 0) AS total
      FROM drilled WHERE sale_day IS NOT NULL AND stack_by = 'store' AND store IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT view_id, {_PERIOD_SQL}, category, NULL, coalesce(sum(amount), 0)
      FROM drilled WHERE sale_day IS NOT NULL AND stack_by = 'category' AND category IS NOT NULL GROUP BY ALL)
SELECT view_id, period, NULL AS member, total, 0.0 AS band_lo,
       sum(total) OVER (PARTITION BY view_id ORDER BY period) AS band_hi FROM p
UNION ALL
SELECT view_id, period, member, total,
       coalesce(sum(total) OVER (PARTITION BY view_id, period ORDER BY num, member COLLATE "C"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
       sum(total) OVER (PARTITION BY view_id, period ORDER BY num, member COLLATE "C"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM s"""

FILTER_OPTIONS_SQL = f"""WITH {CLEAN_SALES_SQL},
d AS (SELECT v.*, s.store AS r_store, s.category AS r_category, s.product AS r_product, s.store_type AS r_store_type,
             s.is_holiday AS r_is_holiday
      FROM sales s JOIN dashboard_views v ON {VIEW_DATES_SQL}),
ok AS (SELECT *,
  (stores IS NULL OR len(stores) = 0 OR coalesce(list_contains(stores, r_store), false)) AS p1,
  (categories IS NULL OR len(categories) = 0 OR coalesce(list_contains(categories, r_category), false)) AS p2,
  (products IS NULL OR len(products) = 0 OR coalesce(list_contains(products, r_product), false)) AS p3,
  (store_types IS NULL OR len(store_types) = 0 OR coalesce(list_contains(store_types, r_store_type), false)) AS p4
  FROM d),
o AS (
  SELECT DISTINCT view_id, 'store' AS dimension, r_store AS num, NULL::VARCHAR AS text FROM ok WHERE r_store IS NOT NULL
  UNION SELECT DISTINCT view_id, 'category', NULL, r_category FROM ok WHERE p1 AND r_category IS NOT NULL
  UNION SELECT DISTINCT view_id, 'product', NULL, r_product FROM ok WHERE p1 AND p2 AND r_product IS NOT NULL
  UNION SELECT DISTINCT view_id, 'store_type', NULL, r_store_type FROM ok WHERE p1 AND p2 AND p3 AND r_store_type IS NOT NULL
  UNION SELECT DISTINCT view_id, 'is_holiday', NULL, CAST(r_is_holiday AS VARCHAR) FROM ok
        WHERE p1 AND p2 AND p3 AND p4 AND r_is_holiday IS NOT NULL)
SELECT view_id, dimension, coalesce(CAST(num AS VARCHAR), text) AS value,
       CAST(row_number() OVER (PARTITION BY view_id, dimension ORDER BY num, text COLLATE "C") AS INTEGER) AS position
FROM o"""

ORDER_VALUE_DISTRIBUTION_SQL = f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
vals AS (SELECT view_id, amount AS x FROM sel WHERE amount IS NOT NULL),
mm AS (SELECT view_id, min(x) AS vmin, max(x) AS vmax, (max(x) - min(x)) / 30 AS raw FROM vals GROUP BY view_id),
c AS (SELECT view_id, vmin, vmax, raw, step * pow(10.0, floor(log10(raw)) + j) AS cand
      FROM mm, (VALUES (1.0), (2.0), (5.0)) s(step), (VALUES (-1), (0), (1), (2)) e(j) WHERE vmax > vmin),
w AS (SELECT view_id, min(cand) AS w FROM c WHERE cand >= raw GROUP BY view_id
      UNION ALL SELECT view_id, 1.0 FROM mm WHERE vmax = vmin),
b AS (SELECT vals.view_id, w.w * floor(x / w.w) AS lo, w.w AS w FROM vals JOIN w USING (view_id))
SELECT view_id, lo, lo + any_value(w) AS hi, count(*) AS n FROM b GROUP BY view_id, lo"""


def _box_sql(body: str) -> str:
    return f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
vals AS (SELECT view_id, record_id, amount FROM sel WHERE amount IS NOT NULL),
r AS (SELECT view_id, amount AS x, row_number() OVER (PARTITION BY view_id ORDER BY amount) AS rk,
             count(*) OVER (PARTITION BY view_id) AS n FROM vals),
h AS (SELECT DISTINCT view_id, n, p, least(greatest(p * n + 0.5, 1), n) AS h FROM r,
      (VALUES (0.25), (0.5), (0.75)) t(p)),
q AS (SELECT h.view_id, h.n, h.p, lo.x + (h.h - floor(h.h)) * (hi.x - lo.x) AS qv FROM h
      JOIN r lo ON lo.view_id = h.view_id AND lo.rk = CAST(floor(h.h) AS BIGINT)
      JOIN r hi ON hi.view_id = h.view_id AND hi.rk = CAST(ceil(h.h) AS BIGINT)),
qq AS (SELECT view_id, max(n) AS n, max(qv) FILTER (WHERE p = 0.25) AS q1, max(qv) FILTER (WHERE p = 0.5) AS median,
              max(qv) FILTER (WHERE p = 0.75) AS q3 FROM q GROUP BY view_id)
{body}"""


SALES_BOX_SUMMARY_SQL = _box_sql("""SELECT qq.view_id, qq.n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
FROM qq JOIN r USING (view_id) GROUP BY qq.view_id, qq.n, q1, median, q3""")

SALES_BOX_OUTLIERS_SQL = _box_sql("""SELECT v.view_id, v.record_id, v.amount FROM vals v JOIN qq USING (view_id)
WHERE v.amount < q1 - 1.5 * (q3 - q1) OR v.amount > q3 + 1.5 * (q3 - q1)""")

_CORR_COLS = ("store", "amount", "temperature", "fuel_price", "cpi", "unemployment", "markdown")
NUMERIC_CORRELATIONS_SQL = f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
pairs AS (SELECT x.c AS col_x, y.c AS col_y FROM (SELECT unnest({list(_CORR_COLS)}) AS c) x, (SELECT unnest({list(_CORR_COLS)}) AS c) y),
long AS (SELECT view_id, unnest({list(_CORR_COLS)}) AS c,
                unnest([CAST(store AS DOUBLE), amount, temperature, fuel_price, cpi, unemployment, markdown]) AS v,
                row_number() OVER () AS rid FROM sel),
j AS (SELECT a.view_id, a.c AS col_x, b.c AS col_y, a.v AS xv, b.v AS yv FROM long a JOIN long b ON a.rid = b.rid),
r AS (SELECT view_id, col_x, col_y,
             CASE WHEN min(xv) < max(xv) AND min(yv) < max(yv)
                  THEN regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END AS r
      FROM j WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY ALL)
SELECT v.view_id, p.col_x, p.col_y, r.r FROM dashboard_views v CROSS JOIN pairs p
LEFT JOIN r ON r.view_id = v.view_id AND r.col_x = p.col_x AND r.col_y = p.col_y"""

FEATURE_RANGES_SQL = f"""WITH {CLEAN_SALES_SQL}, {SELECTED_SQL},
f AS (SELECT unnest(['store', 'temperature', 'fuel_price', 'cpi', 'unemployment', 'markdown']) AS feature),
long AS (SELECT view_id, unnest(['store', 'temperature', 'fuel_price', 'cpi', 'unemployment', 'markdown']) AS feature,
                unnest([CAST(store AS DOUBLE), temperature, fuel_price, cpi, unemployment, markdown]) AS x FROM sel),
a AS (SELECT view_id, feature, min(x) AS min, max(x) AS max, avg(x) AS mean FROM long GROUP BY ALL)
SELECT v.view_id, f.feature, a.min, a.max, a.mean FROM dashboard_views v CROSS JOIN f
LEFT JOIN a ON a.view_id = v.view_id AND a.feature = f.feature"""
