"""Finding personal data in texts: fixed rules, and a learned tagger for what they miss.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual forms.  Keys and passwords, numbers that fail the checks of the rules
and addresses written in other ways are left to a character tagger
(:mod:`shelfwise.llm.tagger`).  It learns from labelled spans: made-up personal
data of every kind, in many forms, put into snippets of the corpus itself.  What it
finds is added where no rule has found anything; spans of the rules always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tagger
from shelfwise.llm.documents import dealt, read_documents

RULE_KINDS = ("email", "ip", "card", "phone")
#: Kinds in the order of their names in a span list; the tagger's tag is the place here, from 1.
KINDS = (*RULE_KINDS, "secret")
#: Corpus snippets that the tagger's training texts are made from, their length, and the training's steps and batch.
SNIPPETS = 2000
SNIPPET_CHARS = 80
STEPS = 260
BATCH = 64
#: Shortest span that the tagger may add.
MIN_LEARNED = 7
#: Characters of text whose tags are worked out together.
GROUP_CHARS = 2_000_000

# Possessive repeats: every start is tried once, whatever the length of a run.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = str.maketrans("", "", " -().+")
_DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]  # start, end, place in KINDS


def luhn(digits: str) -> bool:
    """Does the last digit check the others?"""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, in order of start and kind; spans of different kinds may overlap."""
    found = [(*span, 0) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = m.group().translate(_NO_DIGITS) if m.end() - m.start() >= least else ""
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def made_up(kind: int, rng: np.random.Generator) -> str:
    """Invented personal data of a kind, in one of many forms."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: str(rng.choice(options))
    letters = lambda n, of="abcdefghijklmnopqrstuvwxyz": "".join(rng.choice(list(of), n))
    name = lambda: letters(rng.integers(2, 9))
    if kind == 0:
        at, dot = pick("@", "@", " [at] ", " (at) ", "[at]"), pick(".", ".", " [dot] ", " (dot) ")
        at, dot = (at, ".") if at == "@" else (at, dot)
        return name() + pick("", ".", "_", ".") + pick(name(), digits(2)) + at + name() + pick("", digits(1)) + dot + pick("com", "org", "net", "example.com")
    if kind == 1:
        if rng.random() < 0.4:
            return ":".join(letters(rng.integers(2, 5), "0123456789abcdef") for _ in range(8))
        return ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 2:
        between = pick("", "", "", " ", "-", ".")
        return between.join([digits(4), digits(4), digits(4), digits(rng.integers(1, 5)) if not between else digits(4)])
    if kind == 3:
        area, first, last = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({area}) {first}-{last}", f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"00{digits(2)} {area} {first}{last}", f"+{digits(2)} {area} {first} {last}")
    if rng.random() < 0.7:
        return letters(int(rng.choice([32, 40, 40, 56])), "0123456789abcdef")
    return pick("AKIA", "sk-", "ghp_", "key-") + letters(int(rng.integers(16, 37)), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")


def harmless(rng: np.random.Generator) -> str:
    """Invented numbers that are nobody's data: dates, prices, versions, counts."""
    a, b, c = (int(x) for x in rng.integers(0, 100, 3))
    options = (f"{1900 + a}", f"{a}.{b}", f"{a}.{b}.{c}", f"{1950 + a}-{b % 12 + 1:02}-{c % 28 + 1:02}", f"${a},{b:03}.{c:02}", f"{a}:{b:02}", f"{a} x {b}", f"[{a}]", f"{a}%", f"{a}{b}{c}", f"v{a}.{b}", f"{a}/{b}/{1950 + c}")
    return str(rng.choice(options))


def labelled(snippets: list[str], n: int, rng: np.random.Generator, size: int = SNIPPET_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """``n`` windows of text (as character classes) with invented data put into snippets, and each character's tag."""
    codes, tags = np.zeros((n, size), np.uint8), np.zeros((n, size), np.uint8)
    for row in range(n):
        text = snippets[rng.integers(len(snippets))] if snippets else ""
        cut = int(rng.integers(0, len(text) + 1))
        kind = int(rng.integers(-2, len(KINDS)))  # a third without any data
        inner = made_up(kind, rng) if kind >= 0 else harmless(rng)
        if rng.random() < 0.15:
            inner = inner.upper()
        # Most data stands between spaces, some between marks, as a key after its name does.
        lead, tail = [(" ", " "), (" ", ". "), ('"', '"'), (' key = "', '" '), (": ", "\n"), ("(", ")"), (" | ", " | ")][min(6, int(rng.exponential(2)))]
        before = text[:cut] + lead
        whole = before + inner + tail + text[cut:]
        start = max(0, len(before) - int(rng.integers(0, size)))
        found = tagger.classes(whole)[start : start + size]
        codes[row, : len(found)] = found
        if kind >= 0:
            tags[row, max(0, len(before) - start) : max(0, len(before) + len(inner) - start)] = kind + 1
    return codes, tags


def _usable(text: str) -> bool:
    """Snippets with long numbers or keys of their own would be labelled wrongly."""
    return not re.search(r"[0-9a-fA-F]{12}|[0-9][0-9 .()-]{6}|@", text)


def learn(docs: DataFrame, snippets: int = SNIPPETS, steps: int = STEPS, seed: int = 11) -> tagger.Tagger:
    """A tagger trained on invented data within ``snippets`` pieces of texts, picked by the hash of their text."""
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.greatest(F.length("text"), F.lit(1))).cast("int")
    order = F.xxhash64("text")
    # A range of hashes with several times as many texts as are wanted: no task sends more than its share of it.
    range_size = min(1.0, 4 * snippets / max(1, docs.count())) * (1 << 32)
    rows = docs.where((F.length("text") > 0) & (F.pmod(order, F.lit(1 << 32)) < range_size))
    rows = rows.select(order.alias("order"), F.substring("text", place + 1, F.lit(SNIPPET_CHARS)).alias("piece")).distinct()
    pieces = [r["piece"] for r in rows.orderBy("order", "piece").limit(snippets).collect()]
    pieces = [p for p in pieces if _usable(p)]
    rng = np.random.default_rng(seed)
    return tagger.train((labelled(pieces, BATCH, rng) for _ in range(steps)), len(KINDS) + 1, steps=steps)


def learned_spans(text: str, tags: np.ndarray, rules: list[Span]) -> list[Span]:
    """Spans of equal tags, widened to whole words; mere words and what touches a rule's span are left out."""
    inside = np.flatnonzero(np.diff(np.r_[0, tags, 0]))
    out, last = [], 0
    for start, end in zip(inside.tolist(), inside[1:].tolist()):
        if not tags[start] or start < last:
            continue
        while start > last and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum():
            end += 1
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        if end - start >= MIN_LEARNED and not text[start:end].isalpha() and all(end <= a or b <= start for a, b, _ in rules):
            out.append((start, end, int(tags[start]) - 1))
            last = end
    return out


def find(docs: DataFrame, model: tagger.Tagger) -> DataFrame:
    """``doc_id``, the rules' spans and all spans (``rule_spans``, ``spans``) for every row of ``docs`` (doc_id, text).

    Spans are written ``kind:start:end``, in characters, in order of start and
    kind.  A null text counts as empty and has none; repeated rows are each read.
    """

    @F.pandas_udf("struct<rule_spans: string, spans: string, n: array<bigint>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        rows, ends, at = [], np.cumsum([len(t) for t in texts]), 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GROUP_CHARS, side="right")))
            part = texts[at:to]
            for text, tags in zip(part, tagger.tag(model, [tagger.classes(t) for t in part])):
                rules = rule_spans(text)
                every = sorted(rules + learned_spans(text, tags, rules), key=lambda s: (s[0], s[2]))
                rows.append((written(rules), written(every), np.bincount([k for _, _, k in rules], minlength=len(RULE_KINDS))))
            at = to
        return pd.DataFrame(rows, columns=["rule_spans", "spans", "n"])

    return dealt(docs.select("doc_id", "text")).select("doc_id", spans("text").alias("found")).select("doc_id", "found.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers of rule matches by kind, their digest, and all spans."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find(docs, learn(docs))
    counts = [F.col("n")[i].alias(f"n_{kind}") for i, kind in enumerate(RULE_KINDS)]
    return found.select("doc_id", *counts, F.sha2("rule_spans", 256).alias("base_sha256"), "spans")
