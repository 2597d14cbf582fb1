"""Formatting conversations for training, with the text that the model learns to write marked.

A conversation's turns are written one after another with a compiled template
(:mod:`shelfwise.llm.templates`).  Control characters inside texts are escaped, so
no text can pass for a turn's mark, and reading gives every text back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.templates import compile_template
from shelfwise.sources.tables import read_table

TEMPLATE = (
    "{% for m in messages %}<turn:{{ m.role | escape }}>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "</turn>{{ '\\n' }}{% endfor %}"
)
#: A formatted conversation is cut after the turn with which a part reaches so many characters.
PART_CHARS = 1 << 22
_CODES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_PLAIN = {v: k for k, v in _CODES.items()}
_TURN = re.compile(r"<turn:([^<>]*)>([^<>]*)</turn>\n")
_FORMATTED = "conv_id long, part int, text string, trained array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """The text without angle brackets."""
    return re.sub(r"[\\<>]", lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _PLAIN[m[0]], text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, chars: int = PART_CHARS) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 1,000, and of about ``chars`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if size >= chars or len(held) == 1000:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, part, text, trained`` for each conversation of ``turns`` (conv_id, turn, role, text).

    ``trained`` holds the spans of ``text`` under the loss mask.  Turns are
    ordered by ``turn``, nulls first, repeated rows as often as they come; a null
    role or text counts as empty; rows without a conv_id form one conversation.
    Only conversations beyond four million characters have more than one part;
    parts lie together in order, and only one is in memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("trained", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape})
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            part = size = turn = 0
            text, spans = [], []
            ended = False

            def messages() -> Iterator[dict]:
                nonlocal turn
                for _, role, said in rows:
                    turn += 1
                    yield {"role": role, "text": said}

            seen = 1
            for piece, trained in render(messages=messages()):
                if turn > seen:
                    seen, ended = turn, size >= PART_CHARS
                if ended:
                    yield conv, part, "".join(text), spans
                    part, size, text, spans, ended = part + 1, 0, [], [], False
                if trained:
                    spans.append({"start": size, "end": size + len(piece)})
                text.append(piece)
                size += len(piece)
            yield conv, part, "".join(text), spans

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select("conv_id", "turn", "role", "text").repartition(n, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(lambda b: _batched(parts(b), schema), _FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read from their text and loss mask alone.

    ``turns_sha256`` covers each turn's role and text, each followed by a line
    end; ``loss_sha256`` all text under the mask.  Expects the order that
    :func:`format_conversations` gives.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss, n, chars, size = sha256(), sha256(), 0, 0, 0
            for _, _, text, spans in rows:
                size += len(text)
                for role, said in _TURN.findall(text):
                    n += 1
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    chars += len(said)
                    loss.update(said.encode())
            yield conv, n, turns.hexdigest(), chars, loss.hexdigest(), size

    return formatted.mapInArrow(lambda b: _batched(digests(b), schema), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table: conv_id, turn, role, text."""
    return read_table(spark, folder, "conversations").select("conv_id", F.col("turn").cast("long"), "role", "text")
