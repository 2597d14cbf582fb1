"""Distributed row numbering and exact quantiles.

``row_number()`` over a window puts a whole partition group into one task,
and an ungrouped window puts the whole table there.  A saved view or a
store may hold a third of all rows, so positions are computed the way a
distributed sort does it instead:

1. range-partition on (group, order keys) and sort within partitions;
2. tag each row with ``monotonically_increasing_id`` (partition index in the
   high bits, row index within the partition in the low bits) and make the
   tagging durable with ``checkpoint()`` in the shared checkpoint folder;
3. count rows per (partition, group) - a table of at most
   partitions + groups rows - and prefix-sum those counts;
4. position = rows of the group in earlier partitions + index within the
   partition's run of the group + 1.

Only the small count table is windowed; fact rows are never gathered.
Where a row belongs to several groups, as to the saved views that select it, the
rows are put in order once, before they are repeated (``number_in_place``).
Exact quantiles need no numbering: they narrow down the wanted ranks by counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def in_order(df: DataFrame, keys: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``keys`` across its partitions, each row tagged with its place (``_rowtag``), made durable."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n_parts, *_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn("_rowtag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def number_in_place(df: DataFrame, group: str, name: str = "position") -> DataFrame:
    """Number each group's rows from 1 in the order of :func:`in_order`, without moving any row.

    ``df`` comes from such a table through steps that leave rows in their partitions,
    like filters and broadcast joins; a row may occur once in each of several groups.
    The result is sorted by group and position within each partition, and a
    group's rows rise from partition to partition.
    """
    part = F.shiftright(F.col("_rowtag"), 33)
    counts = df.groupBy(part.alias("_part"), group).agg(F.count("*").alias("_n"))
    before = lambda within, order: F.coalesce(
        F.sum("_n").over(Window.partitionBy(within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    # A position is the row's index in its sorted partition, less the groups ahead of it there, plus its group's rows in earlier ones.
    shifts = counts.select("_part", group, (before(group, "_part") - before("_part", group)).alias("_shift")).checkpoint()
    placed = df.withColumn("_part", part).join(F.broadcast(shifts), ["_part", group]).sortWithinPartitions(group, "_rowtag")
    index = F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    return placed.withColumn(name, index + F.col("_shift") + 1).drop("_part", "_shift", "_rowtag")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows within each group by ``order_by``.

    ``order_by`` may hold sort expressions (``F.asc_nulls_last("day")``).  Rows
    that tie on every key get consecutive positions in an unspecified order,
    so ties should be interchangeable rows or the keys should end with a
    unique column.
    """
    tagged = in_order(df, [*group_by, *order_by], partitions)
    part = F.shiftright(F.col("_rowtag"), 33).alias("_part")
    local = F.col("_rowtag").bitwiseAND(F.lit(_LOW_BITS))
    runs = tagged.select(*group_by, part, local.alias("_local"))
    counts = runs.groupBy("_part", *group_by).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = (
        tagged.withColumn("_part", F.shiftright(F.col("_rowtag"), 33))
        .withColumn("_local", local)
        .join(offsets, ["_part", *group_by], "inner")
        .withColumn(name, F.col("_before") + F.col("_local") - F.col("_first") + 1)
        .drop("_part", "_local", "_first", "_before", "_rowtag")
    )
    return numbered


#: Values of one sign are first counted in so many cells for each doubling.
CELLS_A_DOUBLING = 64
#: A cell that holds too many values is cut into so many of equal width.
CUTS = 1 << 14
#: Cells of at most so many values are sorted, each in one array.
SORTED_VALUES = 50_000
#: Tables of at most so many rows, one or a few for each group, are broadcast.
BROADCAST_GROUPS = 100_000


def per_group(df: DataFrame) -> DataFrame:
    """A table with a few rows for each group, marked for broadcasting if it is small.

    Rows then stay where they are, however many of them one group has.
    """
    return F.broadcast(df) if df.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS else df


def _rank(p: float, method: str, n: Column) -> Column:
    if method == "linear":
        return F.lit(1.0) + F.lit(p) * (n - 1)
    if method == "midpoint":
        return F.least(F.greatest(F.lit(p) * n + 0.5, F.lit(1.0)), n.cast("double"))
    raise ValueError(f"unknown quantile method {method!r}")


def _cell(x: Column) -> Column:
    """The cell of a value: a number that never falls as values rise.  NaN comes last."""
    size = F.floor(F.least(F.log2(F.abs(x)), F.lit(1100.0)) * CELLS_A_DOUBLING) + 1100 * CELLS_A_DOUBLING
    return F.when(F.isnan(x), F.lit(1 << 40)).when(x > 0, size).when(x < 0, -size).otherwise(F.lit(0))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_by: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per entry of ``probs``.

    Null values are ignored; NaN is above all others.  ``method`` picks the
    1-based rank of the p-quantile among the n sorted values:

    * ``"linear"``   - 1 + p(n - 1) (the usual sample quantile, NumPy's default);
    * ``"midpoint"`` - p·n + 0.5 clamped to [1, n] (Hyndman and Fan type 5,
      what box plots use).

    Fractional ranks interpolate linearly between the two neighbours.  The
    result has the group columns, ``n`` and one column per quantile; groups
    without values are absent.

    Nothing is sorted as a whole.  Values are counted by cells of a fixed
    logarithmic scale, combined where the rows lie; the counts tell which cell
    holds a wanted rank.  Only that cell's values are read again, cut into
    finer cells while they are many, and sorted once they are few.  ``df`` is
    computed once for the counts and once for each further step, of which
    there is one up to some ten million values in a group, and two up to
    some hundred billion.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(group_by)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    x, lo, hi, rank, below = (F.col(c) for c in ("_x", "_lo", "_hi", "_rank", "_below"))
    size = [F.count("*").alias("_size"), F.min(x).alias("_lo"), F.max(x).alias("_hi")]

    def lower(*within: str) -> Column:
        earlier = Window.partitionBy(*within).orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_size").over(earlier), F.lit(0))

    wanted = [f(_rank(p, method, F.col("n"))) for p in probs.values() for f in (F.floor, F.ceil)]
    held = F.filter(F.array_distinct(F.array(*wanted)), lambda r: (r > below) & (r <= below + F.col("_size")))
    cells = vals.groupBy(*keys, _cell(x).alias("_cell")).agg(*size)
    cells = cells.withColumn("_below", lower(*keys)).withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
    columns = [*keys, "n", "_rank", "_below", "_size", "_lo", "_hi"]
    found = cells.withColumn("_rank", F.explode(held)).select(*columns).checkpoint()

    while most := found.agg(F.max(F.when(lo < hi, F.col("_size")))).first()[0]:
        open_cells = per_group(found.where(lo < hi).drop("_size"))
        inside = vals.withColumnsRenamed({k: f"_of_{k}" for k in keys})
        same = [F.col(f"_of_{k}").eqNullSafe(F.col(k)) for k in keys]
        inside = inside.join(open_cells, reduce(and_, same, x.between(lo, hi)))
        if most <= SORTED_VALUES:
            picked = inside.groupBy(*keys, "n", "_rank", "_below").agg(F.sort_array(F.collect_list(x)).alias("_all"))
            picked = picked.withColumn("_lo", F.get("_all", (rank - below - 1).cast("int")))
            finer = picked.withColumns({"_hi": lo, "_size": F.lit(1)})
        else:
            cut = F.floor((x - lo) / (hi - lo) * CUTS).alias("_cut")
            finer = inside.groupBy(*keys, "n", "_rank", "_below", cut).agg(*size)
            finer = finer.withColumn("_below", below + lower(*keys, "_rank"))
            finer = finer.where((rank > below) & (rank <= below + F.col("_size")))
        found = found.where(~(lo < hi)).select(*columns).unionByName(finer.select(*columns)).checkpoint()

    at = found.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_lo"))).alias("_at"))

    def quantile(p: float) -> Column:
        r = _rank(p, method, F.col("n"))
        left, right = F.col("_at")[F.floor(r)], F.col("_at")[F.ceil(r)]
        return F.when(left == right, left).otherwise(left + (r - F.floor(r)) * (right - left))

    return at.select(*keys, "n", *[quantile(p).alias(label) for label, p in probs.items()])
