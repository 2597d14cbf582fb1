"""Applying saved dashboard views to fact rows.

A view is a filter state: an inclusive date range and IN-lists on store,
category, product, store type and holiday, plus a second (drill-down) stage
on store, category and product.  A null or empty list is no filter; a null
row value fails a non-empty list; text matches exactly.

Views are a small, human-made table, so the views are broadcast and every
fact partition is filtered where it lies, never shuffled.  Views with a
bounded date range are matched through month keys (a broadcast hash join),
the rest through an "any month" key of the same join; without the date
filter the views are broadcast to a nested-loop join.  The number of views is
checked before broadcasting; beyond :data:`MAX_BROADCAST_VIEWS` the views
are split into hash chunks of that size and each chunk is broadcast on its
own (one extra scan of the facts per chunk) rather than falling back to a
cartesian product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Views broadcast in one piece.  A view row is a few hundred bytes, so a
# chunk stays well under a megabyte.
MAX_BROADCAST_VIEWS = 2000
# Longest date range (in calendar months) matched through month keys; a chunk's
# keys stay under MAX_BROADCAST_VIEWS x 241 rows of (view id, month).
MAX_BUCKET_MONTHS = 240
# Join key standing for "any month", held by every fact row and by views without a usable range.
_ANY_MONTH = "0001-01-01"
# Join key of rows from a source without dates, held by every view.
_NO_DATES = "0001-02-01"

GLOBAL_LISTS = (
    ("stores", "store"),
    ("categories", "category"),
    ("products", "product"),
    ("store_types", "store_type"),
    ("holiday", "is_holiday"),
)
DRILL_LISTS = (
    ("drill_stores", "store"),
    ("drill_categories", "category"),
    ("drill_products", "product"),
)


def list_allows(values: Column, value: Column) -> Column:
    """True when ``values`` is null or empty, or holds ``value`` (a null value fails)."""
    return values.isNull() | (F.size(values) == 0) | F.coalesce(F.array_contains(values, value), F.lit(False))


def date_allows(day: Column, start: Column, end: Column) -> Column:
    """Inclusive range test; off (true) unless both ends are set.  Undated rows fail an active range."""
    active = start.isNotNull() & end.isNotNull()
    return ~active | F.coalesce(day.between(start, end), F.lit(False))


def view_condition(
    facts_day: Column,
    facts: dict[str, Column],
    views: dict[str, Column],
    *,
    dates: bool = True,
    dims: bool = True,
    drill: bool = False,
    lists: Sequence[tuple[str, str]] | None = None,
    held: dict[str, Column] | None = None,
) -> Column:
    """The join condition selecting a fact row for a view; filters on columns that ``facts`` lacks are skipped."""
    held = held or {}
    cond = F.lit(True)
    if dates:
        cond = cond & (~held.get("sale_day", F.lit(True)) | date_allows(facts_day, views["start_date"], views["end_date"]))
    chosen = list(lists) if lists is not None else (list(GLOBAL_LISTS) if dims else [])
    if drill:
        chosen += list(DRILL_LISTS)
    for list_col, row_col in chosen:
        if row_col in facts:
            cond = cond & (~held.get(row_col, F.lit(True)) | list_allows(views[list_col], facts[row_col]))
    return cond


def _prefixed(views: DataFrame) -> DataFrame:
    return views.select([F.col(c).alias(f"v__{c}") for c in views.columns])


def select_for_views(
    facts: DataFrame,
    views: DataFrame,
    *,
    dates: bool = True,
    dims: bool = True,
    drill: bool = False,
    keep_view_cols: Sequence[str] = (),
    lists: Sequence[tuple[str, str]] | None = None,
    view_count: int | None = None,
    held: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per (view, selected fact row), repeats kept: ``view_id`` plus the fact columns.

    ``dates``/``dims`` switch the date range and the global lists; ``drill``
    adds the drill-down lists.  ``keep_view_cols`` carries view columns (for
    example ``grain``) into the output.  ``lists`` overrides which
    (list column, fact column) pairs apply.

    A filter on a column that the facts lack is skipped.  Where rows of several
    sources lie in one table, ``held`` says for a fact column (``sale_day`` for
    the date range) whether a row's own source has it: a filter is skipped for
    rows whose source lacks the column, while a null in a column it has fails.

    With the date filter on, the views are matched in one broadcast hash
    join on month keys: a view whose range covers at most
    :data:`MAX_BUCKET_MONTHS` calendar months holds one key per month it
    covers, other views hold an "any month" key, and each fact row holds its
    own month and the "any month" key.  A row is then tested only against
    views whose range can hold it, in a single pass over the facts.
    """
    fact_cols = facts.columns
    dates = dates and "sale_day" in fact_cols
    v = _prefixed(views)
    vcols = {c: F.col(f"v__{c}") for c in views.columns}
    fcols = {c: facts[c] for c in fact_cols}
    day = facts["sale_day"] if "sale_day" in fact_cols else F.lit(None).cast("date")
    cond = view_condition(day, fcols, vcols, dates=dates, dims=dims, drill=drill, lists=lists, held=held)
    out_cols = [F.col("v__view_id").alias("view_id")]
    out_cols += [F.col(f"v__{c}").alias(c) for c in keep_view_cols]
    out_cols += [facts[c] for c in fact_cols]

    n = view_count if view_count is not None else views.count()
    chunks = max(1, math.ceil(n / MAX_BROADCAST_VIEWS))
    parts = []
    for i in range(chunks):
        chunk = v if chunks == 1 else v.where(F.pmod(F.xxhash64("v__view_id"), F.lit(chunks)) == i)
        if not dates:
            parts.append(facts.join(F.broadcast(chunk), cond, "inner").select(out_cols))
            continue
        start, end = F.col("v__start_date"), F.col("v__end_date")
        first, last = F.trunc(start, "month"), F.trunc(end, "month")
        span = F.months_between(last, first)
        bounded = start.isNotNull() & end.isNotNull()
        bucketed = bounded & (span >= 0) & (span <= MAX_BUCKET_MONTHS)
        # Every view gets join keys: the months its range covers, or the "any month"
        # key when it has no range or one too long to list.  Only a range with start
        # after end gets no key and selects nothing.
        any_month = F.lit(_ANY_MONTH).cast("date")
        months = F.when(bucketed, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).when(~bounded | (start <= end), F.array(any_month))
        dated = held.get("sale_day") if held else None
        if dated is not None:
            months = F.concat(F.coalesce(months, F.array().cast("array<date>")), F.array(F.lit(_NO_DATES).cast("date")))
        keys = chunk.select(F.col("v__view_id").alias("_kv"), F.explode(months).alias("_month"))
        # array_distinct: a row dated in the sentinel month itself must not be matched twice.
        own = F.array_distinct(F.array(F.trunc("sale_day", "month"), any_month))
        if dated is not None:
            own = F.when(dated, own).otherwise(F.array(F.lit(_NO_DATES).cast("date")))
        keyed = facts.withColumn("_month", F.explode(own))
        candidates = keyed.join(F.broadcast(keys), "_month", "inner")
        matched = candidates.join(F.broadcast(chunk), F.col("_kv") == F.col("v__view_id"), "inner").where(cond)
        parts.append(matched.select(out_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_view(views: DataFrame, per_view_rows: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Left-join per-view results onto every view, filling views that selected nothing."""
    out = views.select("view_id").join(per_view_rows, "view_id", "left")
    for c, d in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(d)))
    return out
