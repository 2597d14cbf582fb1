"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

A model that reads prefix and suffix first learns to write what lies between.
Cuts fall between units (characters, words or lines) at places that depend only
on the document's id, so a task that runs again gives the same texts.

Each Arrow batch is a chain of array steps: texts become lists of units, the
flattened units are told apart by their ordinal in the text, and those of one
role are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many are rearranged, and of 100 of those so many begin with the suffix.
MOVED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1
UNITS = ("character", "word", "line")
#: Text handled at once: every unit takes some 40 bytes beside it.
PART_BYTES = 1 << 20


def _unit_lists(texts: pa.LargeStringArray, unit: str) -> pa.LargeListArray:
    """Each text as the list of its units, over the same bytes; a word keeps the spaces before it, a line its end."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[: offsets[-1]] if raw else np.zeros(0, np.uint8)
    opens = np.zeros(offsets[-1] + 1, bool)
    if unit == "character":
        opens[:-1] = data & 0xC0 != 0x80
    elif unit == "line":
        opens[1:] = data == 10
    else:
        space = (data == 32) | (data >= 9) & (data <= 13)
        opens[1:-1] = space[1:] & ~space[:-1]
    opens[offsets] = True
    opens[: offsets[0]] = False
    start = np.flatnonzero(opens)  # the last one ends the last unit
    units = pa.LargeStringArray.from_buffers(len(start) - 1, pa.py_buffer(start.astype(np.int64)), raw or pa.py_buffer(b""))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(start, offsets)), units)


def _joined(units: pa.Array, parent: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """The chosen units of each text as one string again."""
    ends = np.r_[0, np.cumsum(np.bincount(parent[chosen], minlength=rows))]
    lists = pa.LargeListArray.from_arrays(pa.array(ends), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar("", pa.large_string()))


def rearranged(texts: pa.Array, draws: np.ndarray, unit: str = "character") -> pa.Table:
    """``n, form, prefix_units, middle_units, output`` for each text, by its four drawn numbers."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = _unit_lists(texts, unit)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ordinal = np.arange(len(parent)) - np.repeat(np.cumsum(n) - n, n)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain = (pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0) | marked | (draws[:, 2] % 100 >= MOVED_PERCENT)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))
    role = (ordinal >= cuts[parent, 0]).astype(np.int8) + (ordinal >= cuts[parent, 1])
    prefix, middle, suffix = (_joined(units, parent, role == r, len(texts)) for r in range(3))
    p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    moved = pa.array(~plain)
    return pa.table({
        "n": n, "form": form.tolist(), "prefix_units": pc.if_else(moved, pa.array(cuts[:, 0]), None),
        "middle_units": pc.if_else(moved, pa.array(cuts[:, 1] - cuts[:, 0]), None),
        "output": pc.if_else(moved, pc.if_else(pa.array(form == "spm"), spm, psm), texts),
    })


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = SEED) -> DataFrame:
    """``doc_id, n, form, prefix_units, middle_units, output`` for every row of ``docs`` (doc_id, text).

    ``form`` says how ``output`` is built: ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` (unchanged).  Empty texts and texts that
    hold a marker themselves stay plain.  A null text counts as empty, a null
    doc_id as an empty one; rows that share a doc_id share their draws.
    """
    if unit not in UNITS:
        raise ValueError(f"unit {unit!r} is none of {', '.join(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, side="right")))
                part = batch.slice(at, to - at)
                draws = np.array([[int(d[i : i + 8], 16) for i in (0, 8, 16, 24)] for d in part.column("digest").to_pylist()], np.int64)
                out = rearranged(part.column("text"), draws, unit)
                out = out.add_column(0, "doc_id", part.column("doc_id"))
                yield from out.set_column(5, "output", out["output"].cast(pa.string())).to_batches()
                at = to

    rows = docs.select("doc_id", "text", digest.alias("digest"))
    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_units long, middle_units long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from what :func:`fill_in_middle` made of it.

    The text of a rearranged output holds no marker, so the first of each kind is the one put in.
    """
    body = F.substring(output, len(PREFIX) + 1, 1 << 30)

    def parts(mark: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(body, mark, -1)
        return F.substring_index(body, mark, 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    (prefix, suffix, middle), (late, early, between) = parts(SUFFIX), parts(PREFIX)
    moved = F.when(form == "psm", F.concat(prefix, middle, suffix)).otherwise(F.concat(early, between, late))
    return F.when(form == "plain", output).otherwise(moved)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text restored from it."""
    made = fill_in_middle(read_documents(spark, folder))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
