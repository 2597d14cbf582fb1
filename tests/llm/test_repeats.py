import os

import pytest

from shelfwise.llm import repeats
from shelfwise.llm.documents import read_documents


def _kept(rows, length=repeats.LENGTH):
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p : p + length], i)
    out = {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < i:
                gone.update(range(p, p + length))
        out[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return out


@pytest.mark.parametrize("folder, block_bytes", [("sf0.001", 4 << 20), ("sf0.001", 20_000), ("odd", 300_000)])
def test_same_bytes_as_by_brute_force(spark, data_root, folder, block_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4 * block_bytes)
    docs = read_documents(spark, os.path.join(data_root, folder)).select("doc_id", "text")
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, block_bytes).collect()}
    assert found == _kept([tuple(r) for r in docs.collect()])


def test_periodic_texts_and_shared_ids(spark):
    rows = [(1, "ab" * 80), (2, "b" + "ab" * 60 + "!"), (3, "a" * 49), (4, "a" * 49), (5, "x" * 400), (6, "y" + "x" * 50)]
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == _kept(rows)
    twice = spark.createDataFrame([(1, "z" * 99), (1, "z" * 99)], "doc_id long, text string")
    assert [len(r["kept"]) for r in repeats.remove_repeats(twice).collect()] == [99, 99]
