"""Quality rules: simple counts for each text, and a likelihood ratio between trusted and raw text.

The ratio compares two multinomials over hashed word unigrams and bigrams: one
counted on trusted documents, one on the whole corpus.  A text's score is the
mean log-ratio of its n-grams, so length doesn't matter.  The same fixed
threshold decides for every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import computed_once, dealt, read_documents
from shelfwise.llm.sketches import words
from shelfwise.sources.tables import read_table

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
BUCKETS = 1 << 16
#: Added to every bucket, so unseen n-grams count little either way.
SMOOTHING = 5.0
#: Trusted documents that the target is counted on, about.
TRUSTED_DOCS = 50_000
#: Least mean log-ratio of a document that is kept.
THRESHOLD = -0.25


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _window_hashes(parts: Column) -> Column:
    """A hash of every window of words, where there are enough for two."""
    runs = F.transform(F.sequence(F.lit(0), F.size(parts) - WINDOW), lambda i: F.xxhash64(*[parts[i + k] for k in range(WINDOW)]))
    return F.when(F.size(parts) > WINDOW, runs).otherwise(F.array().cast("array<bigint>"))


def basic_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) and its words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    A null text counts as empty.  Repeated lines are those with a word that
    equal an earlier line.  Repeated words lie in a window of five that the text
    has twice or more.  Each step is a projection of its own, so that no array
    is computed anew for every element of another.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: _without(x, SPACES) > 0)
    step = docs.withColumn("words", computed_once(words(text))).withColumn("lines", lines)
    step = step.select(
        *docs.columns, "words", F.size("words").cast("long").alias("n_words"), _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    seen = F.col("windows")
    step = step.withColumn("windows", computed_once(_window_hashes(F.col("words"))))
    placed = F.sort_array(F.transform(seen, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    step = step.withColumn("windows", computed_once(F.when(F.size(F.array_distinct(seen)) < F.size(seen), placed)))  # else null: none repeats
    same = lambda x, j: F.coalesce(F.get(seen, j)["hash"] == x["hash"], F.lit(False))
    step = step.withColumn("windows", computed_once(F.filter(seen, lambda x, j: same(x, j - 1) | same(x, j + 1))))
    # Each window covers its words up to the start of the next.
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    add = lambda s, at: F.struct((s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"), at.alias("last"))
    covered = F.aggregate(F.sort_array(F.transform(seen, lambda x: x["at"])), start, add, lambda s: s["n"])
    step = step.withColumn("n_repeat_words", computed_once(F.coalesce(covered, F.lit(0)).cast("long"))).drop("windows")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed)


def _gram(parts: Column, i: Column, n: int) -> Column:
    """The bucket of the n-gram at position i; one that runs over the end goes with the words it has."""
    return F.pmod(F.xxhash64(F.lit(n), *[F.get(parts, i + k) for k in range(n)]), F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log-ratio of trusted to raw frequency for each n-gram bucket, as a constant array.

    ``trusted`` holds doc_ids; about ``TRUSTED_DOCS`` of them, picked by hash,
    make the target.  All of ``docs`` is counted as raw text.  BUCKETS sums
    reach the driver.
    """
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    share = F.lit(TRUSTED_DOCS / max(1, ids.count()))
    ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share).select("doc_id", F.lit(1).alias("good"))
    parts = docs.join(F.broadcast(ids), "doc_id", "left").select("good", computed_once(words(F.coalesce("text", F.lit("")))).alias("words"))
    w = F.col("words")
    places = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.size(w) - 1))
    at = parts.select("good", "words", F.explode(F.flatten(F.transform(places, lambda i: F.array(_gram(w, i, 1), _gram(w, i, 2))))).alias("bucket"))
    sums = at.groupBy("bucket").agg(F.count("good"), F.count("*")).collect()
    good, raw = [SMOOTHING] * BUCKETS, [SMOOTHING] * BUCKETS
    for bucket, n_good, n_raw in sums:
        good[bucket] += n_good
        raw[bucket] += n_raw
    shift = math.log(sum(raw) / sum(good)) if sum(good) > SMOOTHING * BUCKETS else 0.0
    ratios = (math.log(g / r) + shift for g, r in zip(good, raw)) if shift else (0.0 for _ in raw)
    return F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")


def rated(counts: DataFrame, ratios: Column, threshold: float = THRESHOLD) -> DataFrame:
    """``counts`` (of :func:`basic_counts`) with ``score``, the mean log-ratio of a text's n-grams, and the verdict ``kept``.

    A text without words has no score and is not kept.
    """
    w = F.col("words")
    total = F.aggregate(F.sequence(F.lit(0), F.size(w) - 1), F.lit(0.0), lambda s, i: s + ratios[_gram(w, i, 1)] + ratios[_gram(w, i, 2)])
    scored = counts.withColumn("score", computed_once(F.when(F.size(w) > 0, total / (2 * F.size(w)))))
    return scored.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= threshold, F.lit(False)))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict for every document; documents labelled good and not toxic are trusted."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    found = rated(basic_counts(dealt(docs)), log_ratios(docs, trusted))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
