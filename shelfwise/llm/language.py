"""Language identification that allows for documents in several languages.

Each language has a multinomial over letter trigrams.  A document is taken as
a mixture: expectation-maximisation splits its words between the languages
until the proportions settle.  Which languages take part is then decided by
penalised likelihood, so a few names or quotes don't add a language.  The
prediction is the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import dealt, read_documents

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Labelled documents of a language that its model is counted on, at most about so many, picked by hash.
TRAINING_DOCS = 5000
#: Log-likelihood that another language must add, and the same for each log of the number of words.
PENALTY = (6.0, 2.0)
#: A word counts as at least this likely beside its best language, so one odd word decides nothing.
LEAST_LIKELY = 1e-4
ROUNDS = 12
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which code points below 65,536 are letters."""
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def word_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, in lower case, with the start of each word in them and the text of each word."""
    lower = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in lower])
    codes = np.frombuffer("".join(f"{t}\n" for t in lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(codes, 65535)]
    for i in np.flatnonzero(codes > 65535):
        letter[i] = chr(codes[i]).isalpha()
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(letter, codes, 0)
    at = np.flatnonzero(letter)
    mixed = (padded[at] * np.uint32(0x9E3779B1) + padded[at + 1]) * np.uint32(0x85EBCA77) + padded[at + 2]
    mixed ^= mixed >> np.uint32(15)
    grams = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return grams, starts, np.searchsorted(ends, at[starts], side="right")


def _pieces(texts: list[str]) -> Iterator[slice]:
    """Slices of about a million characters."""
    at = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= _PIECE:
            yield slice(at, i + 1)
            at, size = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (doc_id, text, lang), and for each the log-probability of every trigram bucket.

    Rows without a text or a language are passed over.  At most BUCKETS sums a
    language reach the driver.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(training_docs)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.join(F.broadcast(share), "lang").where(chance < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang")["text"]:
                sums = np.zeros(BUCKETS, np.int64)
                texts = rows.tolist()
                for piece in _pieces(texts):
                    sums += np.bincount(word_grams(texts[piece])[0], minlength=BUCKETS)
                used = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(sums[used])], ["lang", "gram", "n"])

    sums = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[sums["gram"], np.searchsorted(langs, sums["lang"]) if langs else []] += sums["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(likely: np.ndarray, doc: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after expectation-maximisation from ``share``, and each document's log-likelihood."""
    words = np.diff(np.r_[first, len(doc)])[:, None]
    for _ in range(ROUNDS):
        part = likely * share[doc]
        total = part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part / total, first, axis=0) / words
    return share, np.add.reduceat(np.log(total[:, 0]), first)


def language_shares(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Each text's proportions of the chosen languages; a text without letters has none."""
    out = np.zeros((len(texts), table.shape[1]))
    grams, starts, text = word_grams(texts)
    if not len(starts) or not table.shape[1]:
        return out
    score = np.add.reduceat(table[grams], starts, axis=0).astype(np.float64)
    likely = np.maximum(np.exp(score - score.max(axis=1, keepdims=True)), LEAST_LIKELY)
    there, first, doc = np.unique(text, return_index=True, return_inverse=True)
    alone = np.add.reduceat(np.log(likely), first, axis=0)
    best = np.eye(table.shape[1])[alone.argmax(axis=1)]
    value = alone.max(axis=1)
    cost = PENALTY[0] + PENALTY[1] * np.log(np.diff(np.r_[first, len(doc)]))
    every, _ = _mixture(likely, doc, first, np.full_like(best, 1 / table.shape[1]))
    rank = (-every).argsort(axis=1, kind="stable").argsort(axis=1)
    for k in range(2, table.shape[1] + 1):
        share, fit = _mixture(likely, doc, first, (rank < k) / k)
        better = fit - (k - 1) * cost > value
        best[better], value[better] = share[better], (fit - (k - 1) * cost)[better]
    out[there] = best
    return out


def predicted(langs: list[str], table: np.ndarray):
    """A column function from texts to ``lang_pred``, ``score`` (its share) and all ``languages`` found, largest first.

    A null text, one without letters, and every text where no language was
    learned gets ``und``, 0 and none.
    """
    names = np.array([*langs, UNKNOWN], dtype=object)

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        share = np.concatenate([np.zeros((0, len(langs))), *(language_shares(texts[p], table) for p in _pieces(texts))])
        score = share.max(axis=1, initial=0)
        lang = np.where(score > 0, share.argmax(axis=1) if langs else 0, len(langs))
        found = [names[:-1][order[: int((row > 0).sum())]].tolist() for row, order in zip(share, (-share).argsort(axis=1, kind="stable"))]
        return pd.DataFrame({"lang_pred": names[lang], "score": np.minimum(score, 1.0), "languages": found})

    return predict.asNondeterministic()  # so that a filter on its result doesn't run it again


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, a quarter of all, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned on three quarters of those with a language label."""
    docs = read_documents(spark, folder)
    predict = predicted(*train(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))))
    found = dealt(docs.select("doc_id", "text")).select("doc_id", predict("text").alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are in no language; a missing ``lang`` is filled with the prediction.

    Where no row has a language to learn from, only texts without a letter go.
    """
    langs, table = train(docs)
    if not langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    packed = dealt(docs).select(F.struct("*").alias("doc"), predicted(langs, table)("text").alias("found"))
    lang = F.coalesce("doc.lang", "found.lang_pred")
    return packed.where(F.col("found.lang_pred") != UNKNOWN).select(
        *[lang.alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns]
    )
