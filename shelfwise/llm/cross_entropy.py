"""Scoring text by cross-entropy difference: is it more like a target than like the whole corpus?

Two bigram models of words are alike in all but what they are counted on: the
target's documents, and every document.  They share one vocabulary, all words of
the corpus, and one size: counts of the corpus are scaled down to as many words as
the target has, so neither trusts its pairs more.  A document's own words are taken
out of both models before it is scored, so that membership earns nothing.  Its score
is its mean loss a token under the target model less that under the background
model; the lower, the closer to the target.

Vocabulary and pairs grow with the corpus, so no task holds all counts.
Documents are dealt into blocks.  Each block sends the distinct keys of its words
and pairs, with their counts in it, to the slices that the key range is cut into.
A slice adds up what all blocks have sent and answers each with the sums, in the
order of its keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import read_documents
from shelfwise.llm.sketches import words
from shelfwise.sources.tables import read_table

#: Text in a block, about: a task holds one with all its keys.  A slice has the keys of twice as much text.
BLOCK_BYTES = 1 << 22
SLICE_BLOCKS = 2
#: A word's own frequency counts as this many words after each other word.
PAIR_PRIOR = 1.0
SMOOTHING = 0.5
#: What a document's first word follows.  Keys of words are even, all others odd.
START = np.uint64(1)


def word_keys(text: Column) -> Column:
    """A 64-bit key for each of a text's words, in lower case."""
    return F.transform(words(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each word in a block, all distinct keys in order, and where in them each word, the one before it and their pair are."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    word = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) & ~START
    row = np.repeat(np.arange(len(size)), size)
    first = np.diff(row, prepend=-1) != 0
    before = np.where(first, START, np.roll(word, 1))
    pair = (before * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xD6E8FEB86659FD93) | START
    keys, at = np.unique(np.concatenate([[START], word, pair]), return_inverse=True)
    _, word_at, pair_at = np.split(at, [1, 1 + len(word)])
    return row, keys, np.stack([word_at, np.where(first, at[0], np.roll(word_at, 1)), pair_at])


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, all lowest bytes first: most counts are small, and so the rest compresses to nothing."""
    return np.ascontiguousarray(counts, np.int64).reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64)


def _sent(keys: np.ndarray) -> bytes:
    """Keys in order, as the steps between them: these leave the highest bytes empty."""
    return _packed(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def _received(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).ravel().view(np.uint64), dtype=np.uint64)


def _labelled(texts: pa.Table, ids: pa.Table, column: str) -> np.ndarray:
    """Which documents of a block are in the target."""
    chosen = ids[column].combine_chunks() if ids.num_rows else pa.array([], pa.int64())
    return pc.is_in(texts["doc_id"], value_set=chosen).to_numpy()


def _counted(texts: pa.Table, target: pa.Table, slices: int) -> pa.Table:
    """A block's keys and their counts, a row for each slice that has any.  A side without rows comes without columns."""
    kind = pa.schema({"block": pa.int64(), "slice": pa.int64(), "keys": pa.binary(), "n": pa.binary()})
    if not texts.num_rows or not pc.any(pc.greater(pc.list_value_length(texts["keys"]), 0)).as_py():
        return kind.empty_table()
    row, keys, (word, before, pair) = _tokens(texts["keys"])
    good = _labelled(texts, target, "good")
    starts = before[np.diff(row, prepend=-1) != 0]
    used, good = np.concatenate([word, pair, starts]), np.concatenate([good[row], good[row], good[np.unique(row)]])
    counts = np.stack([np.bincount(used[good], minlength=len(keys)), np.bincount(used, minlength=len(keys))])
    owner = (keys >> np.uint64(32)).astype(np.int64) * slices >> 32
    there, cuts = np.unique(owner, return_index=True)
    parts = zip(there.tolist(), np.split(keys, cuts[1:]), np.split(counts, cuts[1:], axis=1))
    block = texts["block"][0].as_py()
    return pa.Table.from_pylist([{"block": block, "slice": at, "keys": _sent(k), "n": _packed(n)} for at, k, n in parts], kind)


def _added(sent: pa.Table) -> pa.Table:
    """Answers to all blocks that sent keys to a slice; the first also has the slice's number of words and their counts."""
    held = [_received(k.as_buffer()) for k in sent["keys"]]
    keys, at = np.unique(np.concatenate(held), return_inverse=True)
    sums = np.zeros((2, len(keys)), np.int64)
    parts = np.split(at, np.cumsum([len(k) for k in held])[:-1])
    for part, n in zip(parts, sent["n"]):
        sums[:, part] += _unpacked(n.as_buffer()).reshape(2, -1)  # a block sends each key once
    word = keys & START == 0
    whole = np.zeros((3, len(parts)), np.int64)
    whole[:, 0] = word.sum(), *sums[:, word].sum(axis=1)
    return pa.table({"block": sent["block"], "slice": sent["slice"], "n": pa.array([_packed(sums[:, p]) for p in parts], pa.binary()), **dict(zip(("words", "in_target", "in_all"), map(pa.array, whole)))})


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: np.ndarray, vocabulary: int, scale: float) -> np.ndarray:
    """Each token's loss in nats, from the model's counts of the word, of the one before it and of the two as a pair.

    ``tokens`` counts all words of the model; all counts are multiplied by ``scale``.
    """
    alone = (scale * word + SMOOTHING) / (scale * tokens + SMOOTHING * vocabulary)
    return -np.log((scale * pair + PAIR_PRIOR * alone) / (scale * before + PAIR_PRIOR))


def _own_counts(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each token's word, the one before it and their pair occur in its own document."""

    def counted(keys: np.ndarray) -> np.ndarray:
        _, index, n = np.unique(row << 32 | keys, return_inverse=True, return_counts=True)
        return n[index]

    word = counted(at[0])
    return np.stack([word, np.where(np.diff(row, prepend=-1) != 0, 1, np.roll(word, 1)), counted(at[2])])


def _rated(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The scores of a block's documents.  Answers without a slice are the ids of its documents in the target."""
    row, _, at = _tokens(texts["keys"])
    n = np.bincount(row, minlength=texts.num_rows)
    mean = np.zeros((2, texts.num_rows))
    if len(row):
        unsliced = pc.less(answers["slice"], 0)
        good = _labelled(texts, answers.filter(unsliced), "words")
        answers = answers.filter(pc.invert(unsliced)).sort_by("slice")
        counts = np.concatenate([_unpacked(a.as_buffer()).reshape(2, -1) for a in answers["n"]], axis=1)
        vocabulary, *tokens = (answers[c][0].as_py() for c in ("words", "in_target", "in_all"))
        own = _own_counts(row, at)
        for k, scale in enumerate((1.0, tokens[0] / max(tokens[1], 1))):
            member = good[row] if k == 0 else True
            loss = losses(*(counts[k][at] - own * member), tokens[k] - n[row] * member, vocabulary, scale)
            mean[k] = np.bincount(row, loss, texts.num_rows) / np.maximum(n, 1)
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": n, "target_loss": mean[0], "background_loss": mean[1], "score": mean[0] - mean[1]})


def score(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` for every row of ``docs`` (doc_id, text).

    ``target`` holds the doc_ids of the documents to be like.  Means are taken
    over the tokens; a null text or one without words has none and scores 0.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    block = lambda value: F.pmod(F.xxhash64(value), F.lit(blocks)).alias("block")
    texts = docs.select(block(F.coalesce(F.col("doc_id"), F.xxhash64("text"))), "doc_id", "text").repartition("block")  # moved once, read twice
    texts = texts.select("block", "doc_id", word_keys(F.col("text")).alias("keys")).groupBy("block")
    good = target.where(F.col("doc_id").isNotNull()).select(block(F.col("doc_id")), F.col("doc_id").cast("long").alias("good"))

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        return _counted(left, right, -(-blocks // SLICE_BLOCKS))

    sent = texts.cogroup(good.groupBy("block")).applyInArrow(count, "block long, slice long, keys binary, n binary")
    answers = sent.groupBy("slice").applyInArrow(_added, "block long, slice long, n binary, words long, in_target long, in_all long")
    whole = answers.agg(*[F.sum(c).alias(c) for c in ("words", "in_target", "in_all")])
    answers = answers.select("block", "slice", "n").crossJoin(F.broadcast(whole))
    none = F.lit(None)
    members = good.select(F.col("block").cast("long"), F.lit(-1).cast("long"), none.cast("binary"), "good", none.cast("long"), none.cast("long"))
    return texts.cogroup(answers.union(members).groupBy("block")).applyInArrow(_rated, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def likeness_to_trusted(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like those labelled good and not toxic than like the corpus."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return score(read_documents(spark, folder), trusted)
