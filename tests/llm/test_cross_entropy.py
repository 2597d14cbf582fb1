import math
import random
from collections import Counter

import pytest

from shelfwise.llm import cross_entropy
from tests.llm.rows import documents


def _scores(texts, target):
    """Both losses of every text, by plain counting without the text itself."""
    vocabulary = len({w for t in texts.values() for w in t.split()})

    def counts(ids):
        single, pairs = Counter(), Counter()
        for i in ids:
            found = texts[i].split()
            single.update([None, *found] if found else [])
            pairs.update(zip([None, *found], found))
        return single, pairs

    models = [counts(target), counts(texts)]
    sizes = [s.total() - s[None] for s, _ in models]

    def of(i):
        found, out = texts[i].split(), []
        own, own_pairs = counts([i])
        for k, (single, pairs) in enumerate(models):
            inside, scale, loss = k == 1 or i in target, 1.0 if k == 0 else sizes[0] / sizes[1], 0.0
            for before, word in zip([None, *found], found):
                alone = (scale * (single[word] - inside * own[word]) + 0.5) / (scale * (sizes[k] - inside * len(found)) + 0.5 * vocabulary)
                loss -= math.log((scale * (pairs[before, word] - inside * own_pairs[before, word]) + alone) / (scale * (single[before] - inside * own[before]) + 1))
            out.append(loss / max(1, len(found)))
        return out

    return of


def test_losses_by_hand(spark):
    texts = {1: "a b a b", 2: "c", 3: "", 4: "a b c", 5: "b a b a d"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r["doc_id"]: r for r in cross_entropy.score(docs, docs.where("doc_id IN (1, 4)")).collect()}
    of = _scores(texts, {1, 4})
    for i, text in texts.items():
        assert [out[i]["target_loss"], out[i]["background_loss"]] == pytest.approx(of(i)) and out[i]["n_tokens"] == len(text.split())
    assert out[3]["score"] == 0


def test_membership_earns_nothing_but_likeness_does(spark):
    """Documents about the target's subject score alike, in the target or not, and below others.  All words are made up."""
    rng = random.Random(4)
    own, other, common = ([f"{kind}{i}" for i in range(300)] for kind in "xyz")
    text = lambda words: " ".join(rng.choice(words if rng.random() < 0.3 else common) for _ in range(120))
    docs = spark.createDataFrame([(i, text(own if i % 2 else other)) for i in range(1200)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in cross_entropy.score(docs, docs.where("doc_id % 4 = 1")).collect()}
    mean = lambda left: sum(s for i, s in scores.items() if i % 4 in left) / sum(i % 4 in left for i in scores)
    assert abs(mean({1}) - mean({3})) < 0.05 < 0.3 < mean({0, 2}) - mean({1, 3})


def test_odd_rows(spark):
    docs = documents(spark)
    assert cross_entropy.score(docs, docs).count() == docs.count()
    assert cross_entropy.score(docs.where("false"), docs).collect() == []


def test_every_word_and_pair_has_its_own_count(spark, monkeypatch):
    """Against plain counting, with more words and pairs than a table of 2^18 and 2^20 slots could tell apart."""
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 1 << 20)
    texts = {i: " ".join(f"w{(i * 7919 + j * j) % 600_000}" for j in range(1500)) for i in range(1000)}  # made up for the test
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    out = {r["doc_id"]: r for r in cross_entropy.score(docs, docs.where("doc_id % 3 = 0")).collect()}
    assert len(out) == len(texts) and len({w for t in texts.values() for w in t.split()}) > 1 << 18
    of = _scores(texts, {i for i in texts if i % 3 == 0})
    for i in (0, 1, 500, 999):
        assert [out[i]["target_loss"], out[i]["background_loss"]] == pytest.approx(of(i))
