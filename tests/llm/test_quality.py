import os
import re
from collections import Counter

from shelfwise.llm import quality
from tests.llm.rows import documents


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_all_texts(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("text")
    for docs in (stored, documents(spark).select("text")):
        for r in quality.basic_counts(docs).collect():
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _counts(r["text"])


def test_trusted_text_scores_higher(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = quality.rate_documents(spark, mid_dir).where("NOT base_failed").join(labels, "doc_id").where("toxic = 0")
    mean = {r["quality"]: r["avg(score)"] for r in found.groupBy("quality").avg("score").collect()}
    assert mean[1] - mean[0] > 0.5
    good = found.where("quality = 1")
    assert good.where("kept").count() >= 0.99 * good.count()


def test_no_trusted_documents(spark):
    docs = documents(spark)
    ratios = quality.log_ratios(docs.select("doc_id", "text"), docs.where("false"))
    out = quality.rated(quality.basic_counts(docs.select("doc_id", "text")), ratios).collect()
    assert {r["score"] for r in out} == {0.0, None} and all(r["kept"] != r["base_failed"] for r in out)
