"""From raw documents to training sequences: identify languages, drop copies and repeats, mix, pack.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import language, mixing, packing, repeats, simhash
from shelfwise.llm.documents import read_documents
from shelfwise.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts in no language."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return repeats.drop_repeats(docs)


def sample_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 2,048."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing to target weights", sample_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared folder and read again."""
    docs, out = read_documents(spark, folder), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
