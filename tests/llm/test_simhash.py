import numpy as np

from shelfwise.llm import simhash


def _groups(values, links):
    root = {int(v): int(v) for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(int(a))] = find(int(b))
    return {frozenset(v for v in root if find(v) == r) for r in map(find, root)}


def test_links_span_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(1)
    for n in (2, 5, 40, 64, 65, 300):
        centres = rng.integers(0, 2**64, max(1, n // 6), dtype=np.uint64)
        flips = [np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 6))))) for _ in range(n)]
        values = np.unique(rng.choice(centres, n) ^ np.array(flips, np.uint64))
        for radius in (1, 3, 5):
            near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= radius)
            found = zip(*simhash.link_groups(np.zeros(len(values), int), values, radius))
            assert _groups(values, found) == _groups(values, values[near])


def test_near_fingerprints_share_a_pair_of_bands():
    rng = np.random.default_rng(2)
    masks = simhash.band_masks(3)
    for _ in range(500):
        changed = sum(1 << int(b) for b in set(rng.integers(0, 64, 3)))
        assert any(not changed & m for m in masks)


def test_components_are_the_same_as_by_brute_force(spark, mid_dir):
    found = simhash.simhash_components(spark, mid_dir).collect()
    by_print = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    ids, values = np.array(list(by_print)), np.array(list(by_print.values()), np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    want = {i: min(g) for g in _groups(ids, ids[near]) for i in g}
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_fingerprint_of_words():
    assert simhash.shingle_hashes("A b\tC\nd") == simhash.shingle_hashes("a B c d") != simhash.shingle_hashes("a b c")
    assert len(simhash.shingle_hashes("é É")) == 1 and simhash.shingle_hashes(" \n") == simhash.shingle_hashes(None) == []
    assert simhash.majority_bits(np.array([0b11, 0b01], np.uint64)) == 0b01  # half is not over half
    assert simhash.majority_bits(np.array([], np.uint64)) == 0
