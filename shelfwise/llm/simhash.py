"""SimHash near-duplicates: documents whose fingerprints differ in at most a few bits.

A document's fingerprint has a bit set where over half of its shingle hashes
have it.  Equal fingerprints are merged before any comparison.  The distinct
ones meet in bands: of ``radius + 2`` bit bands any two fingerprints within the
radius share at least two, so fingerprints are compared only where a pair of
bands is equal.  Each such group is compared bit-sliced: 64 fingerprints lie
in one word per bit plane, carry-save counters add up all their distances at
once, and words in which every distance has passed the radius are given up.
A group returns a spanning forest of its links, never all pairs; components
over all groups follow in :mod:`shelfwise.llm.components`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.documents import dealt, read_documents
from shelfwise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
ONES = np.uint64(2**64 - 1)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; a shorter text is one shingle, an empty one none."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return []
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(run), HASH_SEED) for run in runs]


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed 64-bit number."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(words: int = SHINGLE_WORDS):
    """A column function from texts to fingerprints (bigint); a text without words gets 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(np.array(shingle_hashes(t, words), np.uint64)) for t in texts], dtype="int64")

    return simhash


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of up to 64 n fingerprints: ``planes[b, w]`` holds bit b of fingerprints 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _near(planes: np.ndarray, word: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """For each (word, query) pair the mask of the word's fingerprints within ``radius`` bits of the query."""
    out = np.zeros(len(word), np.uint64)
    live = np.arange(len(word))
    width = (radius + 1).bit_length()
    # Counters start so that the distance radius + 1 carries out of the top digit.
    start = (1 << width) - radius - 1
    digits = [np.full(len(word), ONES if start >> d & 1 else np.uint64(0)) for d in range(width)]
    over = np.zeros(len(word), np.uint64)
    for bit in range(64):
        carry = planes[bit, word] ^ (np.uint64(0) - (query >> np.uint64(bit) & np.uint64(1)))
        for d in digits:
            both = d & carry
            d ^= carry
            carry = both
        over |= carry
        if bit % 8 == 7:
            keep = over != ONES
            if not keep.all():
                live, word, query, over = live[keep], word[keep], query[keep], over[keep]
                digits = [d[keep] for d in digits]
            if not len(live):
                break
    out[live] = ~over
    return out


def _small_groups(values: np.ndarray, first: np.ndarray, size: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest links inside many groups of 2 to 64 fingerprints, each group in a word of its own."""
    n = len(first)
    group = np.repeat(np.arange(n), size)
    slot = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    taken = values[np.repeat(first, size) + slot]
    table = np.zeros(n * 64, np.uint64)
    table[group * 64 + slot] = taken
    used = np.uint64(1) << slot.astype(np.uint64)
    full = np.bitwise_or.reduceat(used, np.cumsum(size) - size)
    reach = np.zeros((n, 64), np.uint64)
    reach[group, slot] = _near(_planes(table), group, taken, radius) & full[group] | used
    for k in range(int(size.max())):  # closure: who reaches k reaches what k reaches
        through = np.uint64(0) - (reach >> np.uint64(k) & np.uint64(1))
        reach |= through & reach[:, k : k + 1]
    mine = reach[group, slot]
    low = np.bitwise_count((mine & (np.uint64(0) - mine)) - np.uint64(1)).astype(np.int64)
    linked = low != slot
    return taken[linked], table[group * 64 + low][linked]


def _large_group(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest links inside one group of any size, searched 64 fingerprints at a time.

    A component is followed to its end before the next begins, and what it has
    reached is never compared again, so dense groups shrink quickly.
    """

    def seen_by(block: np.ndarray, others: np.ndarray) -> np.ndarray:
        full = ONES >> np.uint64(64 - len(block))
        return _near(_planes(block), np.zeros(len(others), np.int64), others, radius) & full

    a, b, rest = [], [], values
    while len(rest):
        block = rest[:64]
        masks = seen_by(block, rest)
        masks[: len(block)] &= ~(np.uint64(1) << np.arange(len(block), dtype=np.uint64))
        linked = np.bitwise_or.reduce(masks) >> np.arange(len(block), dtype=np.uint64) & np.uint64(1) == 1
        if not linked.any():
            rest = rest[len(block) :]
            continue
        seed = int(np.flatnonzero(linked)[0])
        root, hit = block[seed], masks >> np.uint64(seed) & np.uint64(1) == 1
        gone = hit.copy()
        gone[: len(block)] |= ~linked
        gone[seed] = True
        front, rest = rest[hit], rest[~gone]
        a.append(front)
        while len(front) and len(rest):
            hit = seen_by(front[:64], rest) != 0
            a.append(rest[hit])
            front, rest = np.concatenate([front[64:], rest[hit]]), rest[~hit]
        b.append(np.full(sum(map(len, a)) - sum(map(len, b)), root))
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(a or empty), np.concatenate(b or empty)


def link_groups(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest links of all groups in ``values``, where equal ``keys`` lie together."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    small = (size > 1) & (size <= 64)
    found = []
    where = np.flatnonzero(small)
    for at in range(0, len(where), 4096):
        part = where[at : at + 4096]
        found.append(_small_groups(values, first[part], size[part], radius))
    for i in np.flatnonzero(size > 64):
        found.append(_large_group(values[first[i] : first[i] + size[i]], radius))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *(x for x, _ in found)]), np.concatenate([none, *(x for _, x in found)])


def band_masks(radius: int) -> list[int]:
    """Bit masks of every pair of ``radius + 2`` bands: two fingerprints within the radius agree on one of them."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(bands, 2)]


def near_links(classes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) that span all pairs within ``radius`` bits."""
    masks = [m - (1 << 64) if m >> 63 else m for m in band_masks(radius)]
    keyed = classes.select(
        "fp", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key")
    )
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

        def linked() -> pa.RecordBatch:
            a, b = link_groups(np.concatenate(key), np.concatenate(fp), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys, fps = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                key.append(keys[:cut])
                fp.append(fps[:cut].view(np.uint64))
                yield linked()
                key, fp = [], []
            key.append(keys[cut:])
            fp.append(fps[cut:].view(np.uint64))
        if sum(map(len, key)):
            yield linked()

    return keyed.repartition(n, "key").sortWithinPartitions("key", "fp").select("key", "fp").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, radius: int = MAX_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (doc_id, text).

    The component is the smallest doc_id reachable over links of at most
    ``radius`` differing bits.  A null or wordless text has fingerprint 0 and is
    linked like any other; rows that share a doc_id each get a row; a null
    doc_id never names a component unless all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = dealt(docs.select("doc_id", "text")).select("doc_id", fingerprint(words)("text").alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(classes, radius))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates, its columns unchanged.

    Rows that repeat a kept doc_id are dropped too.  Rows without a doc_id cannot
    be named; of those, only exact repeats of a text are dropped.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    first = near_duplicates(named).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"])).select(*docs.columns)
