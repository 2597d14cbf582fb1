import hashlib
import os

import pytest

from shelfwise.llm import infilling
from shelfwise.llm.documents import read_documents
from tests.llm.rows import documents


def _expected(doc_id, text, units):
    """The rearranged text, by plain slicing."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    return "spm" if spm else "psm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_texts_as_by_slicing(spark, data_root, folder):
    docs = read_documents(spark, os.path.join(data_root, folder))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in infilling.fill_in_middle(docs).collect():
        text = texts[r["doc_id"]]
        assert (r["form"], r["prefix_units"], r["middle_units"], r["output"]) == _expected(r["doc_id"], text, text)
        assert r["n"] == len(text)
    sha = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert {r["doc_id"]: r["restored_sha256"] for r in infilling.infilling_texts(spark, os.path.join(data_root, folder)).collect()} == sha


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_odd_rows_come_back(spark, unit):
    # Made-up texts with marks, halves of marks at every place a cut can fall, and long runs.
    tricky = ["<P>", "a<S>b", "<M", "<", "<P<S<M<" * 9, "S>P>M>" * 9, "\n\n", "a\n\nb\r\n c ", "é" * 5000, " x  y\tz "]
    docs = documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(tricky * 20)], "doc_id long, text string"))
    made = infilling.fill_in_middle(docs, unit)
    out = made.select("doc_id", "form", "output", infilling.restored(made["output"], made["form"]).alias("text"), "n").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in out) == sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.where("false"), unit).collect() == []


def test_units_are_not_cut(spark):
    docs = spark.createDataFrame([(i, "one two\n three  four\nfive") for i in range(200)], "doc_id long, text string")
    words = [r for r in infilling.fill_in_middle(docs, "word").collect() if r["form"] == "psm"]
    assert {r["n"] for r in words} == {5}
    assert {r["output"][3:].split("<S>")[0] for r in words} == {"", "one", "one two", "one two\n three", "one two\n three  four", "one two\n three  four\nfive"}
    assert {r["n"] for r in infilling.fill_in_middle(docs, "line").collect()} == {3}
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs, "page")
