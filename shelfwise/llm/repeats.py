"""Removing byte strings that an earlier document already holds, by refined buckets.

Every 50-byte string of the corpus has to meet its equals, as neighbours in a
suffix array do.  Offsets start in the bucket of their q-gram (24 bytes).  Buckets
with several members are refined by the buckets at later offsets: those 24 and 26
bytes on make the q-gram's bucket one of the whole 50-byte string.

* Buckets are numbered by a hash of their bytes, itself made by doubling, so all
  tasks give a bucket the same number without sharing one array of positions.
* Only buckets with more than one member are exchanged and refined.  A 50-byte string
  first goes with one of its q-grams, the smallest.  Neighbouring strings share it,
  so a fourteenth of the offsets is exchanged.
* A stretch of strings with one q-gram is compared whole first.  Single 50-byte
  strings are exchanged only where a q-gram occurs in different stretches.

Documents lie in blocks of consecutive ids, so "in a smaller document" is
"earlier in this block, or in an earlier block", and blocks exchange sorted
numbers without ids.  A number occurs once in a block however often it repeats, so
no bucket gets more than one entry from each block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.documents import block_of, block_starts, read_documents

LENGTH = 50
ANCHOR = 24
#: Text of a block, and of the blocks whose names one exchange task sorts.  Blocks should grow with the square root
#: of the corpus: 4 MB suit up to about a terabyte, 64 MB suit 100 TB and executors with 2 GB for each Python worker.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20
CLEAR, COVERED, OPEN = 0, 1, 2

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_BYTE_NAMES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_PIECE = 1 << 17
_NAMES = "block int, shard int, a binary, b binary"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    out = left * _M1
    out += right
    out ^= out >> np.uint64(29)
    out *= _M2
    out += right * _M3
    out ^= out >> np.uint64(32)
    return out


def _longer(names: np.ndarray, offset: int) -> np.ndarray:
    """Refine each offset's bucket by the bucket ``offset`` later."""
    return _join(names[: len(names) - offset], names[offset:])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def _buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the q-gram at every offset of ``data``, and the smallest in the 50-byte string there."""
    n = len(data)
    gram, least = np.empty(max(0, n - ANCHOR + 1), np.uint64), np.empty(max(0, n - LENGTH + 1), np.uint64)
    for at in range(0, len(gram), _PIECE):  # pieces that stay in the processor's cache
        names = _BYTE_NAMES[data[at : at + _PIECE + LENGTH - 1]]
        for step in (1, 2, 4, 8, ANCHOR - 16):
            names = _longer(names, step)
        gram[at : at + _PIECE] = names[:_PIECE]
        low = _sliding_min(names, LENGTH - ANCHOR + 1)[:_PIECE]
        least[at : at + _PIECE] = low[: max(0, len(least) - at)]
    return gram, least


class _Block:
    """The documents of a block in order of doc_id, and the stretches of their 50-byte strings.

    A string is known by the offset of its first byte.  Some 20 bytes are held for each byte of text.
    """

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by([("doc_id", "ascending")])
        texts = table.column("text").combine_chunks().cast(pa.large_string()).fill_null("")
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        self.data = np.frombuffer(raw, np.uint8, offsets[-1] - offsets[0], offsets[0]) if raw and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.starts = offsets - offsets[0]
        #: Equal ids count as one document.
        self.rank = np.cumsum(np.r_[False, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
        self.gram, least = _buckets(self.data)
        size = np.diff(self.starts)
        held = np.maximum(size - LENGTH + 1, 0)
        opens = np.zeros(len(least) + 1, bool)
        opens[1:-1] = least[1:] != least[:-1]
        opens[self.starts[:-1][held > 0]] = True
        opens[:-1] &= np.repeat(np.tile([True, False], len(size)), np.column_stack([held, size - held]).ravel())[: len(least)]
        first = np.flatnonzero(opens[:-1])
        end = (self.starts[:-1] + held)[self._row(first)]  # where the last string of the document ends
        run = np.minimum(np.r_[first[1:], len(self.data)][: len(first)], end) - first
        # Two overlapping strings at its ends name a stretch whole, if it has at most 50 strings.
        cuts = -(-run // LENGTH)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        self.first = np.repeat(first, cuts) + LENGTH * nth
        self.run = np.minimum(np.repeat(run, cuts) - LENGTH * nth, LENGTH)
        self.q = least[self.first]
        ends = self.refined(self.first), self.refined(self.first + self.run - 1)
        self.stretch = _join(_join(*ends), self.run.astype(np.uint64))

    def _row(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, side="right") - 1

    def document(self, at: np.ndarray) -> np.ndarray:
        """The place of the document that holds each offset."""
        return self.rank[self._row(at)]

    def refined(self, at: np.ndarray) -> np.ndarray:
        """The buckets of the 50-byte strings at offsets ``at``: their q-gram's, refined by those of later offsets."""
        return _join(_join(self.gram[at], self.gram[at + ANCHOR]), self.gram[at + LENGTH - ANCHOR])

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Offsets of all strings in the chosen stretches."""
        run = self.run[chosen]
        return np.repeat(self.first[chosen], run) + np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)


def _shards(key: np.ndarray, n: int) -> np.ndarray:
    return (key % np.uint64(n)).astype(np.int64)


def _sent(block: int, n: int, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Names dealt to the exchange tasks by ``a``; each shard's are in the order (a, b), without repeats."""
    order = np.lexsort((b, a, _shards(a, n)))
    a, b = a[order], b[order]
    new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)]
    a, b = a[new], b[new]
    shard = _shards(a, n)
    cut = np.searchsorted(shard, np.arange(n + 1))
    used = np.flatnonzero(np.diff(cut))
    return pa.table({
        "block": pa.array(np.full(len(used), block), pa.int32()), "shard": pa.array(used, pa.int32()),
        # Of the q-gram's name 32 bits go along: a chance repeat only costs a closer look.
        "a": pa.array([(a[cut[s] : cut[s + 1]] >> np.uint64(32)).astype(np.uint32).tobytes() for s in used], pa.binary()),
        "b": pa.array([b[cut[s] : cut[s + 1]].tobytes() for s in used], pa.binary()),
    })


def _answered(n: int, a: np.ndarray, b: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The exchange's answer for each (a, b), in the order given."""
    order = np.lexsort((b, a, _shards(a, n)))
    x, y = a[order], b[order]
    entry = np.cumsum(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])][: len(x)]) - 1
    new = np.flatnonzero(np.diff(np.r_[-1, entry]))
    cut = np.searchsorted(_shards(x[new], n), np.arange(n + 1))
    found = np.zeros(len(new), np.uint8)
    for shard, codes in zip(answers.column("shard").to_pylist(), answers.column("a").to_pylist()):
        found[cut[shard] : cut[shard + 1]] = np.frombuffer(codes, np.uint8)
    out = np.empty(len(a), np.uint8)
    out[order] = found[entry]
    return out


def _ranked(table: pa.Table) -> pa.Table:
    """Of each name that blocks sent to one shard: does an earlier block have it (COVERED), or else its q-gram other stretches (OPEN)?"""
    table = table.sort_by([("block", "ascending")])
    a = [np.frombuffer(x, np.uint32) for x in table.column("a").to_pylist()]
    size = np.array([len(x) for x in a])
    a, b = np.concatenate(a), np.frombuffer(b"".join(table.column("b").to_pylist()), np.uint64)
    order = np.argsort(b, kind="stable")  # blocks stay in order, so the first of equals is the earliest
    new = np.r_[True, np.diff(b[order]) != 0]
    code = np.empty(len(b), np.uint8)
    code[order] = np.where(new, CLEAR, COVERED)
    firsts = order[new]
    q, count = np.unique(a[firsts], return_counts=True)
    several = count[np.searchsorted(q, a[firsts])] > 1
    code[firsts[several]] = OPEN
    cut = np.r_[0, np.cumsum(size)]
    keep = np.array([i for i in range(len(size)) if code[cut[i] : cut[i + 1]].any()], np.int64)
    return pa.table({
        "block": table.column("block").take(keep), "shard": table.column("shard").take(keep),
        "a": pa.array([code[cut[i] : cut[i + 1]].tobytes() for i in keep], pa.binary()), "b": pa.nulls(len(keep), pa.binary()),
    })


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return edge[::2], edge[1::2]


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id, text and any other columns.  Returns one row for each:
    ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes, joined), ``spans``
    (the removed runs as start and end), and ``rest``, a struct of the other
    columns.  Strings are judged on the input, never across documents.  A null
    text counts as empty, a null doc_id as the smallest, and rows that share a
    doc_id as one document: they do not remove each other's text.
    """
    spark = docs.sparkSession
    starts = block_starts(docs, block_bytes)
    n = max(1, math.ceil((len(starts) or 1) * block_bytes / SHARD_BYTES))
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("boolean").alias("none"))
    blocks = docs.select(block_of(F.col("doc_id"), starts).alias("block"), "doc_id", "text", rest.alias("rest"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(parts, "block")
    of_block = blocks.groupBy("block")

    def number(table: pa.Table) -> int:
        return table.column("block")[0].as_py()

    def first_names(table: pa.Table) -> pa.Table:
        block = _Block(table)
        return _sent(number(table), n, block.q, block.stretch)

    def open_names(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        code = _answered(n, block.q, block.stretch, answers)
        own = block.refined(block.strings(np.flatnonzero(code == OPEN)))
        return _sent(number(table), n, own, own)

    def cut_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        late = pc.greater_equal(answers.column("shard"), n)
        early = answers.filter(pc.invert(late))
        code = _answered(n, block.q, block.stretch, early)
        hit = np.zeros(len(block.data), bool)  # is the string that starts here to be removed?
        hit[block.strings(np.flatnonzero(code == COVERED))] = True
        single = block.strings(np.flatnonzero(code == OPEN))
        own = block.refined(single)
        later = answers.filter(late)
        later = later.set_column(1, "shard", pc.subtract(later.column("shard"), pa.scalar(n, pa.int32())))
        hit[single[_answered(n, own, own, later) == COVERED]] = True
        # Within the block: buckets of one q-gram in several stretches, refined to whole strings.
        _, entry, count = np.unique(block.q, return_inverse=True, return_counts=True)
        near = block.strings(np.flatnonzero(count[entry] > 1))
        own = block.refined(near)
        order = np.argsort(own, kind="stable")
        new = np.r_[True, np.diff(own[order]) != 0][: len(own)]
        doc = block.document(near[order])
        hit[near[order[doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]]]] = True
        begun = np.cumsum(hit, dtype=np.int32)
        begun[LENGTH:] -= begun[:-LENGTH].copy()  # such strings that start at most 49 bytes before
        gone = begun > 0
        kept, spans = [], []
        for lo, hi in zip(block.starts, block.starts[1:]):
            mask = gone[lo:hi]
            kept.append(block.data[lo:hi][~mask].tobytes())
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(*_runs(mask))])
        return pa.table({
            "doc_id": block.table.column("doc_id"), "n_bytes": pa.array(np.diff(block.starts), pa.int64()), "kept": pa.array(kept, pa.binary()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "rest": block.table.column("rest"),
        })

    def ranked(names: DataFrame) -> DataFrame:
        return names.groupBy("shard").applyInArrow(_ranked, _NAMES)

    first = ranked(of_block.applyInArrow(first_names, _NAMES))
    second = ranked(of_block.cogroup(first.groupBy("block")).applyInArrow(open_names, _NAMES))
    answers = first.unionByName(second.withColumn("shard", F.col("shard") + n))
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()),
        T.StructField("spans", span), T.StructField("rest", blocks.schema["rest"].dataType),
    ])
    return of_block.cogroup(answers.groupBy("block")).applyInArrow(cut_out, schema)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from each document, and a digest of what stays."""
    found = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from their texts; documents of which nothing stays are dropped.

    Half a character at the edge of a cut goes with it, as do replacement characters of a text that is cut.
    """
    found = remove_repeats(docs).where((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    kept = F.col("kept").cast("string")
    text = F.when(F.size("spans") == 0, kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return found.select(*[
        text.alias(c) if c == "text" else F.col("doc_id") if c == "doc_id" else F.col("rest").getField(c).alias(c) for c in docs.columns
    ])
