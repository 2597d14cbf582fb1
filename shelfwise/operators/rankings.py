"""Leaders and rankings: top member, top-k members and full rankings with shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_member(totals: DataFrame, group_by: Sequence[str], member: str, value: str = "total") -> DataFrame:
    """The member with the largest ``value`` per group; ties go to the smallest member.

    One aggregate over (descending value, member) pairs, combined on the map
    side, so no group is gathered in one task and each total is summed once.
    Null values count as the smallest; a null member is taken only when alone.
    """
    order = F.struct(
        F.col(value).isNull().alias("missing"), (-F.col(value)).alias("negated"),
        F.col(member).isNull().alias("unnamed"), F.col(member).alias("member"), F.col(value).alias("value"),
    )
    best = totals.groupBy(*group_by).agg(F.min(order).alias("_best"))
    return best.select(*group_by, F.col("_best.member").alias(member), F.col("_best.value").alias(value))


def top_k(totals: DataFrame, group_by: Sequence[str], member: str, k: int, value: str = "total",
          rank: str = "rank") -> DataFrame:
    """The ``k`` members with the largest ``value`` per group, ranked from 1; ties by smaller member.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so only k rows per group and partition move.
    """
    w = Window.partitionBy(*group_by).orderBy(F.desc(value), F.asc(member))
    return totals.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def ranking_with_share(totals: DataFrame, group_by: Sequence[str], member: str, value: str = "total",
                       position: str = "position", share: str = "share") -> DataFrame:
    """Rank every member by ``value`` (descending, ties by member) with its share of the group's sum.

    For per-view category totals: one row per category, a bounded count.
    """
    w = Window.partitionBy(*group_by).orderBy(F.desc(value), F.asc(member))
    whole = Window.partitionBy(*group_by)
    denom = F.sum(value).over(whole)
    return totals.withColumn(position, F.row_number().over(w)).withColumn(
        share, F.when(denom == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.col(value), denom))
    )
