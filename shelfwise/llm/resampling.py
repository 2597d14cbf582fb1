"""Importance resampling: draw the documents whose n-grams are most like a target set's.

Every run of one to three words falls into one of ``BUCKETS`` buckets.  A bucket's
gain is the log-ratio of its frequency in the target texts to that in the corpus;
a document weighs the sum of its features' gains.  Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, in proportion to
the weights' exponentials.

Texts pass twice, in Arrow batches: once to count buckets, once to add up gains.
Counts are added by Spark, so ``BUCKETS`` sums reach the driver at any input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import dealt, read_documents
from shelfwise.operators.ordering import number_rows
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import read_table

BUCKETS = 10_000
SEED = 42
MIN_WORDS = 20
DRAWN_PERCENT = 5
#: ASCII characters other than letters and digits part words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text handled at once: its words and pairs are the working memory.
PART_BYTES = 4 << 20


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows with about PART_BYTES of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, side="right")))
        yield texts.slice(at, to - at)
        at = to


def _pairs(left: np.ndarray, right: np.ndarray, sums: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of (feature, next word) pairs and the checksum of each distinct pair, carried on from the feature's."""
    pair = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    distinct = pair.dictionary.to_numpy()
    found = map(crc32, map(words.__getitem__, (distinct & 0xFFFFFFFF).tolist()), sums[distinct >> 32].tolist())
    return pair.indices.to_numpy(), np.fromiter(found, np.int64, len(distinct))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and the bucket of every feature of ``texts``, and each text's number of words; a null text has none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    row, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(flat, "")  # separators at the ends of a text leave empty words
    row, coded = row.filter(real).to_numpy(), flat.filter(real).dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    word = coded.indices.to_numpy()
    sums = np.fromiter(map(crc32, words), np.int64, len(words))
    after = [b" " + w for w in words]
    rows, buckets, feature = [row], [sums[word] % BUCKETS], word
    for n in (1, 2):
        inside = row[n:] == row[: len(row) - n] if len(row) > n else np.zeros(0, bool)
        # Pairs over the edge of a text are left out before anything is encoded.
        feature_at = np.flatnonzero(inside)
        index, sums = _pairs(feature[feature_at], word[n:][feature_at], sums, after)
        rows.append(row[feature_at])
        buckets.append(sums[index] % BUCKETS)
        # The next round looks features up by the place of their first word.
        feature = np.zeros(len(row), np.int64)
        feature[feature_at] = index
    return np.concatenate(rows), np.concatenate(buckets), np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _parts(batch.column(0)):
                total += np.bincount(features(part)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's log-ratio of target to corpus frequency in thousandths, one feature added to every bucket."""
    t_all, s_all = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    ratio = [(t + 1.0) * s_all / ((s + 1.0) * t_all) for t, s in zip(target.tolist(), corpus.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs`` (doc_id, text)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _parts(batch.column(1)):
                row, bucket, n_words = features(part)
                # Sums of whole numbers below 2^53 are exact in doubles.
                weight = np.bincount(row, gain[bucket], len(part)).astype(np.int64)
                columns = [batch.column(0).slice(at, len(part)), pa.array(n_words), pa.array(np.bincount(row, minlength=len(part))), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])
                at += len(part)

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (doc_id, text).

    Of the documents with at least ``min_words`` words, the ``percent`` % (rounded
    down) with the highest scores are drawn; ``rank`` counts them from 1, ties
    going to the smaller doc_id, and is null for all others.  ``target`` holds the
    texts to be like.  A null or wordless text has no features and weighs 0.  The
    noise depends on seed and doc_id alone, so rows that share a doc_id share it;
    a null doc_id counts as an empty one and loses ties.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = dealt(docs.select("doc_id", "text"))
    gain = gains(bucket_counts(target), bucket_counts(docs))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    # Thin rows from here on; texts are not read again.
    scored = weigh(docs, gain).withColumn("score", F.col("weight") + gumbel).checkpoint()
    eligible = scored.where(F.col("n_words") >= min_words)
    n = eligible.count() * percent // 100
    ranked = number_rows(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")], name="place")
    rank = F.when(F.col("place") <= n, F.col("place")).alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).union(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long")))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents most like the benchmark's texts."""
    return resample(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
