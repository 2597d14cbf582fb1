import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import packing
from shelfwise.llm.documents import read_documents
from tests.llm.rows import documents


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 200), max_size=40))
def test_every_token_has_one_place(sizes):
    rows = packing.pack(np.array(sizes, int), capacity=64)
    tokens = sorted((d, t) for d, start, n, _, _ in rows for t in range(start, start + n))
    assert tokens == [(d, t) for d, n in enumerate(sizes) for t in range(n)]
    places = sorted((s, p) for _, _, n, s, at in rows for p in range(at, at + n))
    used = np.bincount([s for s, _ in places], minlength=1)
    assert places == [(s, p) for s, n in enumerate(used) for p in range(n)]
    assert all(n & (n - 1) == 0 and n <= 64 for n in used)  # no sequence needs padding


def test_costs_are_balanced():
    rng = np.random.default_rng(3)
    rows = packing.pack(rng.integers(1, 1024, 4000), pair_cost=1e-2)
    cost = np.bincount(rows[:, 3], rows[:, 2] + 1e-2 * rows[:, 2] ** 2)[:-11]
    assert cost.std() / cost.mean() < 0.1


def test_ids_are_those_of_the_tokenizers_library(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, literal = Tokenizer.from_file(path), Tokenizer.from_file(path)
    literal.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        encoding = packing.byte_level_encoding(f.read())
    ids = lambda tokenizer, text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    # Made-up texts with white space and marks that tokenizers treat specially.
    texts = ["", " ", "  a", "a  b   c", " \n x", "a \n", "x\ny", "é  b", "it's 'll <|endoftext|> a<|endoftext|>b", "a \0b c Ġ Ġx", "日本 語𠀀", "a  b\r\n\r\n", "I'VE 12345 ½²", "\u3000a\u00a0 b\x1c\x85", "#" * 5000 + "a" * 5000]
    texts += [r["text"] for r in read_documents(spark, os.path.join(data_root, "sf0.001")).where("text IS NOT NULL").collect()]
    for text in texts:
        assert packing.encode(encoding, text) == ids(plain, text)
        assert packing.encode(encoding, text, control_tokens=False) == ids(literal, text)
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame([(11, "a <|endoftext|> b")], "doc_id long, text string"))
    docs, whole = docs.where("doc_id IS NOT NULL"), {}
    for r in sorted(packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect(), key=lambda r: r["start"]):
        assert len(r["ids"]) == 4 * r["length"] and len(whole.get(r["doc_id"], b"")) == 4 * r["start"]
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
    end = np.array([packing.END_ID], "<u4").tobytes()
    assert whole == {r["doc_id"]: ids(plain, r["text"] or "") + end for r in docs.collect()}
    assert len(whole[11]) == 4 * 5
