"""Removing sentences that repeat an earlier passage.

Every run of three consecutive sentences is hashed, and every run of two that is
long enough to be no mere phrase: the first and last sentence of a passage often
merge with the text around it.  A text with fewer sentences is a run of its own.
The hashes are joined over the whole corpus.  Sentences in a run that occurred before, in a smaller
doc_id or earlier in the document, are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.documents import computed_once, read_documents

SPAN = 3
#: Characters from which two sentences are a passage.
PAIR_CHARS = 60
#: A sentence ends with a stop and white space, or with its line.  It keeps the white space after it.
_BREAK = r"(?<=\s)(?=\S)(?<=[.!?]\s{1,8}|\n\s{0,8})"


def sentences(text: Column) -> Column:
    """The sentences of a text; joined they give the text."""
    return F.split(F.coalesce(text, F.lit("")), _BREAK)


def _normal(sentence: Column) -> Column:
    """Case and white space at the ends don't make a sentence another."""
    return F.lower(F.trim(F.translate(sentence, "\n\r\t", "   ")))


def _runs(s: Column, span: int) -> Column:
    """The runs of a text, as structs ``at, size, hash``, from its sentences (hash, chars)."""
    run = lambda i, size: F.struct(i.alias("at"), F.lit(size).alias("size"), F.xxhash64(*[s[i + k]["hash"] for k in range(size)]).alias("hash"))
    is_long = lambda i: s[i]["chars"] + s[i + 1]["chars"] >= PAIR_CHARS
    pairs = F.filter(F.sequence(F.lit(0), F.size(s) - 2), is_long)
    # Where all pairs of a run are passages, they find whatever the run would.
    spans = F.filter(F.sequence(F.lit(0), F.size(s) - span), lambda i: ~reduce(Column.__and__, [is_long(i + k) for k in range(span - 1)]))
    found = F.when(F.size(s) >= span, F.concat(F.transform(spans, lambda i: run(i, span)), F.transform(pairs, lambda i: run(i, 2))))
    for size in range(1, span):
        found = found.when(F.size(s) == size, F.array(run(F.lit(0), size)))
    return found


def remove_repeated_sentences(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id, n_sentences, n_removed, text`` for every row of ``docs`` (doc_id, text).

    Runs are judged on the input.  Rows that agree in doc_id and text count as
    one document.  A text with fewer than ``span`` sentences goes if all of it
    occurred before; a null text gives null, a null doc_id comes before all others.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    hashed = F.transform(sentences(F.col("text")), lambda s: F.struct(F.xxhash64(_normal(s)).alias("hash"), F.length(s).alias("chars")))
    parts = rows.where(F.col("text").rlike(r"\S")).select("doc_id", "row", computed_once(hashed).alias("s"))
    runs = parts.select("doc_id", "row", F.explode(_runs(F.col("s"), span)).alias("run")).select("doc_id", "row", "run.*")
    here = F.struct("doc_id", "row", "at")
    first = runs.groupBy("hash").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first != last").select("hash", "first")
    late = runs.join(first, "hash").where(here != F.col("first")).groupBy("row").agg(F.collect_set(F.struct("at", "size")).alias("late"))
    each = F.flatten(F.transform("late", lambda run: F.sequence(run["at"], run["at"] + run["size"] - 1)))
    late = late.select("row", computed_once(F.sort_array(F.array_distinct(each))).alias("late"))
    split = rows.join(late, "row", "left").select("doc_id", "text", "late", computed_once(sentences(F.col("text"))).alias("s"))
    s = F.col("s")
    # What stays lies between one late sentence and the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("late", lambda at: at + 1))
    starts = F.concat("late", F.array(F.size(s)))
    kept = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice(s, end + 1, F.greatest(start - end, F.lit(0)))))
    cut = split.select("doc_id", "text", F.size(s).alias("n_sentences"), computed_once(kept).alias("kept"))
    return cut.select(
        "doc_id", "n_sentences", F.coalesce(F.col("n_sentences") - F.size("kept"), F.lit(0)).alias("n_removed"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "")).alias("text"),
    )


def deduplicated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences of passages that occurred before."""
    return remove_repeated_sentences(read_documents(spark, folder))
