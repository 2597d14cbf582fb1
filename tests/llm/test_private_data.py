import os
import re
import time

import numpy as np
import pytest

from shelfwise.llm import private_data, tagger
from shelfwise.llm.documents import read_documents
from tests.llm.rows import ENGLISH, GERMAN, documents


def _plain_rules(text):
    """The rules as single regular expressions, which take long for long runs."""
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if least <= len(digits) <= most and (kind == 3 or sum(d // 10 + d % 10 for d in doubled) % 10 == 0):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_rules_on_random_texts_and_documents(spark, data_root):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("a1@.+- (9é0"), rng.integers(0, 60))) for _ in range(20_000)]
    texts += [" ".join(private_data.made_up(int(k), rng) for k in rng.integers(0, 5, 4)) for _ in range(2000)]
    texts += [r["text"] or "" for r in read_documents(spark, os.path.join(data_root, "sf0.01")).collect()]
    for text in texts:
        assert private_data.rule_spans(text) == _plain_rules(text)
    assert {k for t in texts for _, _, k in private_data.rule_spans(t)} == {0, 1, 2, 3}


def test_long_runs_take_no_longer(spark):
    start = time.monotonic()
    for text in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "a@" * 250_000, "1 " * 250_000, "+1" * 250_000):
        private_data.rule_spans(text)
    assert time.monotonic() - start < 20


def test_gradients_by_differences():
    rng = np.random.default_rng(2)
    codes, tags = private_data.labelled([ENGLISH[:80], GERMAN[:80]], 5, rng, 30)
    model = tagger.Tagger(*[a.astype(np.float64) for a in tagger.untrained(6, 3).arrays()])
    _, found = tagger.gradients(model, codes.T, tags.T)
    for weight, g in zip(model.arrays(), found):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        weight[at] += 1e-2
        up, _ = tagger.gradients(model, codes.T, tags.T)
        weight[at] -= 2e-2
        down, _ = tagger.gradients(model, codes.T, tags.T)
        weight[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(g[at], rel=0.02)


def test_window_edges_and_neighbours_do_not_matter():
    """The best path through one window equals trying all paths; a text's tags are the same in any company."""
    model = tagger.untrained(3, 5)
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, tagger.N_CLASSES, n).astype(np.uint8) for n in (0, 1, 5, 63, 64, 65, 447, 448, 449, 512, 513, 2000)]
    together = tagger.tag(model, texts)
    for text, tags in zip(texts, together):
        assert len(tags) == len(text) and (tagger.tag(model, [text])[0] == tags).all()
    paths = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
    loss = [tagger.gradients(model, texts[2][:, None], p[:, None])[0] for p in paths]
    assert (paths[np.argmin(loss)] == together[2]).all()


@pytest.fixture(scope="module")
def model(spark, data_root):
    return private_data.learn(read_documents(spark, os.path.join(data_root, "sf0.01")))


def test_finds_held_out_data(model, spark, data_root):
    """Data and snippets that training has not seen, every kind of it."""
    snippets = [r["text"][-80:] for r in read_documents(spark, os.path.join(data_root, "sf0.001")).where("length(text) > 80").collect()]
    codes, tags = private_data.labelled([s for s in snippets if private_data._usable(s)], 3000, np.random.default_rng(99))
    found = np.array(tagger.tag(model, list(codes)))
    for kind in range(len(private_data.KINDS) + 1):
        assert ((found == kind) & (tags == kind)).sum() > 0.93 * (tags == kind).sum()
        assert ((found == kind) & (tags == kind)).sum() > 0.93 * (found == kind).sum()


def test_adds_to_the_rules_and_leaves_clean_text_alone(model, spark):
    # Invented keys, numbers and addresses.
    key, card = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "4929 3483 8514 6307"
    texts = [ENGLISH * 40, f'{ENGLISH}api_key = "{key}" {GERMAN}', f"{ENGLISH}{card} and jo.doe@mail.example.com {GERMAN}", None, "", "1", ENGLISH * 30 + f"key {key} " + GERMAN * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in private_data.find(docs, model).collect()}
    assert [out[i]["spans"] for i in (0, 3, 4, 5)] == [""] * 4
    for i in (1, 6):
        at = texts[i].index(key)
        assert out[i]["spans"] == f"secret:{at}:{at + 40}" and out[i]["rule_spans"] == ""
    assert out[2]["rule_spans"].startswith("email") and {s.split(":")[0] for s in out[2]["spans"].split(",")} == {"email", "card"}
    odd = documents(spark)
    assert private_data.find(odd, model).count() == odd.count()
    assert private_data.find(odd.where("false"), model).collect() == []


def test_learns_from_an_empty_table(spark):
    assert private_data.learn(documents(spark, []), steps=2).bias.shape == (6,)
