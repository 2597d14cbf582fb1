"""Connected components of a link table, by alternating star contractions.

Large stars hang every larger neighbour of a node on the node's smallest
neighbour; small stars do the same for the smaller ones.  A few rounds turn
each component into one star around its smallest node.  Links and labels stay
distributed; each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction of ``links`` (a > b)."""
    near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        near = near.union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    met = near.join(least, "u")
    if large:
        out = met.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns a, b); the root is the smallest node."""
    ensure_checkpoint_dir(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = now.checkpoint(), None
    while True:
        # Longs wrap in a sum of hashes, so it is taken modulo a prime first.
        state = now.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2_147_483_647)))).first()
        if state == before or not state[0]:
            break
        before, now = state, _star(_star(now, large=True), large=False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
