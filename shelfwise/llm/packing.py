"""Packing tokenised documents into training sequences of balanced cost.

A piece of n tokens costs a linear part (projections) and a quadratic part
(attention within the piece).  Documents are cut into full sequences; what is
left of each is placed in descending order in the cheapest sequence that has
room for it.  Pieces that fit nowhere whole are cut to fill the gaps.  The last
sequences of a window have powers of two as lengths, so nothing is padded.

Each task packs its own documents a window at a time: no shuffle but the
dealing out of texts, and memory for one window.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import dealt, read_documents

CAPACITY = 2048
#: Attention cost of a pair of tokens against the other cost of a token, for a model 4,096 wide: 1 / (6 x width).
PAIR_COST = 1 / (6 * 4096)
WINDOW_TOKENS = 2_000_000
END_ID = 1
#: How byte-level tokenizers cut a text before merging bytes: endings, words, numbers, signs and white space.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_level_encoding(model: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a tokenizers JSON file, as an encoding that gives the same ids faster.

    Such files write each byte as a printable character; ids follow the order of merges.
    """
    parts = json.loads(model)
    added = {t["content"]: t["id"] for t in parts["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)


@cache
def _encoding(model: str) -> tiktoken.Encoding:
    """One for each Python worker, which keeps it from task to task."""
    return byte_level_encoding(model)


def encode(encoding: tiktoken.Encoding, text: str, control_tokens: bool = True) -> bytes:
    """Token ids as little-endian 32-bit numbers; without ``control_tokens`` their names in a text are ordinary text."""
    allowed = encoding.special_tokens_set if control_tokens else set()
    return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4").tobytes()


def pack(sizes: np.ndarray, capacity: int = CAPACITY, pair_cost: float = PAIR_COST) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token of documents with ``sizes`` tokens."""
    whole = sizes // capacity
    doc = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    full = np.column_stack([doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), int)])
    left = sizes % capacity
    total = int(left.sum())
    room = np.array([capacity] * (total // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1], int)
    if not total:
        return full
    size, cost, rows, late = room.copy(), np.zeros(len(room)), [], []

    def place(d: int, at: int, n: int, s: int) -> None:
        rows.append((d, at, n, len(doc) + s, size[s] - room[s]))
        room[s] -= n
        cost[s] += n + pair_cost * n * n

    for d in np.argsort(-left, kind="stable"):
        if n := int(left[d]):
            open_cost = np.where(room >= n, cost, np.inf)
            s = int(open_cost.argmin())
            if open_cost[s] < np.inf:
                place(d, int(whole[d]) * capacity, n, s)
            else:
                late.append((d, int(whole[d]) * capacity, n))
    gaps = iter(sorted(np.flatnonzero(room), key=lambda s: cost[s]))
    s = next(gaps, None)
    for d, at, n in late:
        while n:
            if not room[s]:
                s = next(gaps)
            part = min(n, int(room[s]))
            place(d, at, part, s)
            at, n = at + part, n - part
    return np.concatenate([full, np.array(rows, int).reshape(-1, 5)])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, pair_cost: float = PAIR_COST,
                   end_id: int = END_ID, control_tokens: bool = True) -> DataFrame:
    """One row for each piece of a document (doc_id, text) with its place in a sequence of at most ``capacity`` tokens.

    ``start`` counts the document's ids before the piece, ``ids`` holds the
    piece as little-endian 32-bit numbers, ``doc_tokens`` the document's length
    with the closing ``end_id``.  A null text counts as empty and is packed as
    that id alone; repeated rows are each packed.  ``capacity`` is a power of two.
    ``tokenizer_file`` is a byte-level BPE tokenizer in the tokenizers library's
    format.  Names of control tokens in a text become those tokens, as by that
    library, unless ``control_tokens`` is off.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(model), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        ids, tokens, held = [], [], 0

        def window() -> pa.RecordBatch:
            nonlocal sequence, ids, tokens, held
            sizes = np.array([len(t) // 4 for t in tokens], int)
            doc, start, length, seq, offset = pack(sizes, capacity, pair_cost).T
            pieces = [tokens[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()), pa.array(sizes[doc]), pa.array(seq + sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(seq.max()) + 1
            ids, tokens, held = [], [], 0
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [encode(encoding, t or "", control_tokens) for t in part.column(1).to_pylist()]
                ids += part.column(0).to_pylist()
                tokens += [t + end for t in found]
                held += sum(map(len, found)) // 4
                if held >= WINDOW_TOKENS:
                    yield window()
        if tokens:
            yield window()

    # In a fixed order, so that a task that runs again packs the same sequences.
    rows = dealt(docs.select("doc_id", "text")).sortWithinPartitions("doc_id", F.length("text"))
    return rows.mapInArrow(packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    found = pack_documents(read_documents(spark, folder), tokenizer_path())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
