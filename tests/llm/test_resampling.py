import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import pytest

from shelfwise.llm import resampling
from shelfwise.llm.documents import read_documents
from tests.llm.rows import documents


def _features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10_000 for r in runs)


def _expected(docs, target):
    """doc_id -> n_features, weight, score, rank; counted word by word."""
    found = {i: _features(t) for i, t in docs}
    s, t = sum((f for _, f in found.values()), Counter()), sum((_features(x)[1] for x in target), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out, long = {}, []
    for i, (n_words, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in f.items())
        out[i] = [f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        long += [i] * (n_words >= 20)
    for rank, i in enumerate(sorted(long, key=lambda i: (-out[i][2], i))[: 5 * len(long) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_draw_as_by_plain_counting(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(resampling, "PART_BYTES", 20_000)
    path = os.path.join(data_root, folder)
    docs = [tuple(r) for r in read_documents(spark, path).select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{path}/benchmark.parquet").select("text").collect()]
    found = {r["doc_id"]: list(r)[1:] for r in resampling.draw_like_benchmark(spark, path).collect()}
    assert found == _expected(docs, target)
    assert any(r[3] for r in found.values())


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    out = resampling.resample(docs, docs.where("doc_id = 3"), percent=50).collect()
    assert len(out) == docs.count() and sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3]
    assert {(r["n_features"], r["weight"]) for r in out if r["doc_id"] in (4, 5, 6)} == {(0, 0)}
    assert resampling.resample(docs.where("false"), docs).collect() == []
    assert all(r["rank"] is None for r in resampling.resample(docs, docs.where("false"), percent=0).collect())
