import pytest
from pyspark.sql import functions as F

from shelfwise.llm import mixing
from tests.llm.rows import documents, row


def test_raked_sums_meet_all_targets(spark):
    cells = [(s, g, t, float(1 + 7 * i + 3 * j * j + k * i)) for i, s in enumerate(["a", "b", None]) for j, g in enumerate("xy") for k, t in enumerate("pq")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    shares = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.1, "q": 0.9}}
    targets = {n: spark.createDataFrame(list(s.items()), "value string, share double") for n, s in shares.items()}
    out = mixing.rake(cells, targets, tolerance=1e-4)
    total = cells.agg(F.sum("tokens")).first()[0]
    for name, want in shares.items():
        got = {r[0]: r[1] / total for r in out.groupBy(name).agg(F.sum(F.col("tokens") * F.col("scale"))).collect()}
        assert got == pytest.approx(want, abs=1e-3)


def test_values_without_a_target_get_nothing(spark):
    targets = {"source": spark.createDataFrame([("web", 1.0)], "value string, share double")}
    out = mixing.mix(documents(spark), targets).collect()
    assert len(out) == documents(spark).count()
    assert all((r["probability"] == 0) == (r["source"] != "web") and r["sampled"] <= (r["source"] == "web") for r in out)


def test_sample_has_the_expected_share(spark, mid_dir):
    out = mixing.mixture_sample(spark, mid_dir).agg(F.sum("probability"), F.sum(F.col("sampled").cast("int"))).first()
    assert abs(out[0] - out[1]) < 4 * out[0] ** 0.5


def test_a_tiny_cell_does_not_shrink_the_sample(spark):
    """Made-up texts: one more document, of a new source and language, leaves the others' chances as they are."""
    rows = [row(i, "some words " * (5 + i % 7), "en" if i % 3 else "de", "web" if i % 5 else "books") for i in range(2000)]
    kept = []
    for more in ([], [row(9999, "one", "xx", "new")]):
        out = {r["doc"]["doc_id"]: r for r in mixing.mix(documents(spark, rows + more)).collect()}
        tokens = sum(out[i]["tokens"] for i in range(2000))
        kept.append(sum(out[i]["tokens"] * out[i]["probability"] for i in range(2000)) / tokens)
    assert kept == pytest.approx([mixing.SAMPLE_SHARE] * 2, abs=0.01)
    assert out[9999]["probability"] == pytest.approx(1.0, abs=0.01)
