"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed for each cell (source, language, topic).  Raking scales the
cells until their sums meet the targets of all three marginals at once, which
keeps the cells as close to the observed mixture as the targets allow.  A
document is then kept with a probability in proportion to its cell's scale, so
the expected tokens of the sample have the target marginals.  The sample's size
is a fixed share of the corpus: a cell too small for its part of it is kept
whole, and the others make up for what it lacks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.documents import read_documents
from shelfwise.session import ensure_checkpoint_dir

MARGINALS = ("source", "lang", "topic")
#: Without given targets, a value's share is in proportion to this power of its tokens: large sources give way to small ones.
TEMPER = 0.9
#: Largest difference between a value's share and its target at which raking ends, and the rounds it may take.
TOLERANCE = 1e-3
MAX_ROUNDS = 40
CHARS_PER_TOKEN = 4
#: Tokens of the sample, as a share of those in cells that the targets allow.
SAMPLE_SHARE = 0.6
#: Cells up to this number are broadcast to the documents (under 100 bytes each); more are joined by shuffling.
MAX_BROADCAST_CELLS = 100_000
SEED = 17

#: Topics by what a text contains, the first that fits; all others are prose.
TOPICS = {
    "licensing": r"(?i)\blicen[cs]ed?\b|\bcopyright\b|\ball rights reserved\b",
    "technical": r"(?i)https?://|\b(?:token|key|password)\s*=|\b(?:function|def|class)\s+\w+\s*\(",
    "tabular": r" \| [^|\n]+ \| ",
}


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text; ``prose`` if none does."""
    found = reduce(lambda c, t: c.when(text.rlike(t[1]), t[0]), topics.items(), F.when(text.isNull(), "prose"))
    return found.otherwise("prose")


def tempered(cells: DataFrame, name: str, power: float = TEMPER) -> DataFrame:
    """Targets ``value, share`` for one marginal from the observed tokens."""
    sums = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("part").alias("all")))).select("value", (F.col("part") / F.col("all")).alias("share"))


def _lift(cells: DataFrame, name: str, most: float) -> float:
    """What to multiply a marginal's shares by, so that they still make up the whole where values can't reach theirs."""
    values = cells.groupBy(name).agg((most * F.sum("tokens") / F.first("_total")).alias("limit"), F.first(f"_{name}").alias("share")).where("share > 0").checkpoint()
    lift = 1.0
    for _ in range(MAX_ROUNDS):
        full = F.col("limit") <= lift * F.col("share")
        held, free = values.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("share")))).first()
        if not free or (1 - held) / free <= lift * (1 + 1e-9):
            break
        lift = (1 - held) / free
    return lift


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS, most: float = math.inf) -> DataFrame:
    """``cells`` (one column for each marginal, and tokens) with the ``scale`` that brings their sums to the targets.

    A target table has ``value`` and ``share``; a value that it lacks gets
    nothing, and shares are of the tokens in all other cells.  No scale exceeds
    ``most``; a value whose target would need more gets that, and the others the
    rest.  Targets that no mixture of the cells can meet are approached until
    ``max_rounds``.  Cells stay distributed; a round's largest deviation, taken
    as each marginal is fitted, is all that reaches the driver.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    now = cells.withColumn("scale", F.lit(1.0))
    for name, shares in targets.items():
        wanted = shares.select(F.col("value").alias("_value"), F.col("share").alias(f"_{name}"))
        now = now.join(wanted, now[name].eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{name}"])
    now = now.checkpoint()
    allowed = F.least(F.lit(1.0), *[F.col(f"_{name}") for name in targets]) > 0
    now = now.crossJoin(F.broadcast(now.where(allowed).agg(F.sum("tokens").cast("double").alias("_total"))))
    if most < math.inf:
        now = now.withColumn("tokens_", F.when(allowed, F.col("tokens")).otherwise(0))
        for name in targets:
            limit = most * F.sum("tokens_").over(Window.partitionBy(name)) / F.col("_total")
            lift = _lift(now.where(allowed), name, most)
            now = now.withColumn(f"_{name}", F.least(lift * F.col(f"_{name}"), limit))
        now = now.drop("tokens_").checkpoint()
    kept = now.columns
    bounded = F.least("scale", F.lit(most))
    for _ in range(max_rounds):
        for name in targets:
            share = F.sum(F.col("tokens") * bounded).over(Window.partitionBy(name)) / F.col("_total")
            now = now.withColumn("_share", share).withColumn(f"_off_{name}", F.abs(F.col("_share") - F.col(f"_{name}")))
            now = now.withColumn("scale", F.coalesce(F.col("scale") * F.col(f"_{name}") / F.nullif("_share", F.lit(0.0)), F.lit(0.0)))
        now = now.checkpoint()
        off = now.agg(*[F.max(f"_off_{name}") for name in targets]).first()
        now = now.select(*kept)
        if max(value or 0.0 for value in off) <= tolerance:
            break
    return now.withColumn("scale", bounded).drop("_total", *[f"_{name}" for name in targets])


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every row of ``docs`` (column ``doc``) with its cell, ``scale``, ``probability`` and whether it is ``sampled``.

    ``docs`` needs doc_id, text, source and lang.  Tokens are estimated from
    the characters; an empty or null text counts as one.  A null source or
    language is a value of its own.  The draw depends on the doc_id alone (on
    the text where it is null), so repeated rows are kept or left out together.
    """
    tokens = F.greatest(F.ceil(F.coalesce(F.length("text"), F.lit(0)) / CHARS_PER_TOKEN), F.lit(1))
    rows = docs.select(F.struct("*").alias("doc"), "source", "lang", topic(F.col("text")).alias("topic"), tokens.alias("tokens"))
    cells = rows.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens"))
    ensure_checkpoint_dir(docs.sparkSession)
    cells = cells.checkpoint()
    raked = rake(cells, targets or {name: tempered(cells, name) for name in MARGINALS}, most=1 / SAMPLE_SHARE)
    scales = raked.select(*[F.col(name).alias(f"_{name}") for name in MARGINALS], "scale")
    scales = F.broadcast(scales) if raked.count() <= MAX_BROADCAST_CELLS else scales
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in MARGINALS])
    chance = F.pmod(F.xxhash64(F.coalesce(F.col("doc.doc_id"), F.xxhash64("doc.text")), F.lit(SEED)), F.lit(1 << 40)) / float(1 << 40)
    probability = F.least(F.col("scale") * SAMPLE_SHARE, F.lit(1.0))
    return rows.join(scales, same).select("doc", *MARGINALS, "tokens", "scale", probability.alias("probability"), (chance < probability).alias("sampled"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's sampling probability under the tempered mixture of sources, languages and topics."""
    return mix(read_documents(spark, folder)).select("doc.doc_id", *MARGINALS, "tokens", "scale", "probability", "sampled")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, their columns unchanged."""
    return mix(docs).where("sampled").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
