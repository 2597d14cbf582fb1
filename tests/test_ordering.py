import random

import numpy as np
import pytest

from shelfwise.operators import ordering
from shelfwise.operators.ordering import exact_quantiles, number_rows


def test_number_rows_matches_sorting_with_groups_and_ties(spark):
    rng = random.Random(7)
    # Made-up rows: a hot group holding most rows, ties on the order key, nulls ordered last.
    rows = [(("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}"), rng.choice([None, *range(20)]), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, id int")
    from pyspark.sql import functions as F

    got = number_rows(df, [F.asc_nulls_last("k"), F.asc("id")], ["g"], partitions=7).collect()
    want = {}
    by_group = {}
    for g, k, i in rows:
        by_group.setdefault(g, []).append((k is None, k if k is not None else 0, i))
    for g, items in by_group.items():
        for pos, (_, _, i) in enumerate(sorted(items), start=1):
            want[i] = pos
    assert len(got) == len(rows)
    assert all(r["position"] == want[r["id"]] for r in got)


def test_global_numbering_is_dense(spark):
    df = spark.range(0, 5000).selectExpr("id % 13 AS k", "id")
    got = sorted(r["position"] for r in number_rows(df, ["k", "id"], partitions=5).collect())
    assert got == list(range(1, 5001))


def _type5(values, p):
    v = sorted(values)
    n = len(v)
    h = min(max(p * n + 0.5, 1.0), float(n))
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 4.0], [5.0], [2.0, 1.0], [3.0, 3.0, 3.0], list(range(101))])
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    lin = exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    mid = exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}, method="midpoint").first()
    for label, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
        assert lin[label] == pytest.approx(np.quantile(values, p))
        assert mid[label] == pytest.approx(_type5(values, p))
    assert lin["n"] == len(values)


def test_box_quartiles_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = exact_quantiles(df, "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}, method="midpoint").first()
    assert (r["q1"], r["m"], r["q3"]) == (1.5, 2.5, 3.5)
    r = exact_quantiles(df, "x", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert (r["q1"], r["m"], r["q3"]) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize("method", ["linear", "midpoint"])
@pytest.mark.parametrize("sorted_values", [5, 50_000])
def test_exact_quantiles_of_hot_and_small_groups(spark, monkeypatch, method, sorted_values):
    monkeypatch.setattr(ordering, "SORTED_VALUES", sorted_values)  # 5: cells are cut until they hold hardly any values
    monkeypatch.setattr(ordering, "CUTS", 8)
    rng = random.Random(11)
    # Made-up values: many ties, both signs, a far outlier, values that differ in their last bits only, a null group.
    rows = [("hot", float(rng.randint(-30, 300))) for _ in range(6000)] + [("hot", 1e300)]
    rows += [(f"g{k}", rng.gauss(0, 1)) for k in range(4) for _ in range(50)]
    rows += [("close", 1 + k * 2.0**-52) for k in range(40)] + [(None, 3.0), (None, -4.0), ("tiny", 5e-324), ("tiny", 0.0)]
    df = spark.createDataFrame(rows + [("hot", None), ("none", None)], "g string, x double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, ["g"], method=method).collect()}
    assert got.keys() == {r[0] for r in rows}
    for g in got:
        values = [x for gg, x in rows if gg == g]
        assert got[g]["n"] == len(values)
        for label, p in probs.items():
            want = np.quantile(values, p) if method == "linear" else _type5(values, p)
            assert got[g][label] == pytest.approx(want, rel=1e-15, abs=1e-15), (g, label)


def test_quantiles_put_nan_last_and_keep_infinities(spark):
    df = spark.createDataFrame([(float(v),) for v in ("-inf", "inf", "nan", "1", "2")], "x double")
    r = exact_quantiles(df, "x", {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.75, "e": 1.0}).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (-np.inf, 1.0, 2.0, np.inf) and np.isnan(r["e"])
    assert exact_quantiles(df.where("x = 7"), "x", {"a": 0.5}).count() == 0
