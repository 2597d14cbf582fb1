"""Full-depth trees on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shelfwise.ml import growing, trees


def _fit(rows, table, bootstrap=False, numbers=(0,), classes=False):
    points = trees.tree_points(rows, "label")
    trees.grow_trees(points, numbers, table, bootstrap=bootstrap, tried=2, leaf_rows=1, bins=16, seed=1)
    return trees.Trees()._set(table=table, classes=classes)


def _rows(spark, n, label):
    rows = spark.range(n, numPartitions=4).withColumn("label", label)
    return rows.withColumn("features", array_to_vector(F.array(F.col("id").cast("double"), (F.col("id") % 7).cast("double"))))


def test_trees_have_no_depth_limit(spark, tmp_path):
    # Each label is four times the one before, so every split cuts off the last row.
    rows = _rows(spark, 60, F.pow(F.lit(4.0), F.col("id")))
    scored = _fit(rows, str(tmp_path / "chain")).transform(rows)
    assert scored.where("prediction != label").count() == 0


@pytest.mark.parametrize("classes", [False, True])
def test_large_nodes_are_split_over_all_partitions(spark, tmp_path, monkeypatch, classes):
    monkeypatch.setattr(trees, "ROWS_IN_TASK", 100)
    rows = _rows(spark, 2000, (F.xxhash64("id") % 2 == 0).cast("double"))
    rows = rows.unionAll(rows.where("id < 50"))
    model = _fit(rows, str(tmp_path / "tree"), classes=classes)
    scored = model.transform(rows)
    assert scored.count() == 2050 and scored.where("prediction != label").count() == 0
    parts = spark.read.parquet(str(tmp_path / "tree")).where("part >= 0")
    assert parts.count() >= 20 and parts.agg(F.max(F.size("value"))).first()[0] < 200


def test_forest_over_large_nodes_is_close_and_repeatable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_IN_TASK", 300)
    rows = _rows(spark, 1500, F.floor(F.col("id") / 100).cast("double"))
    first, second = (
        np.array([r[0] for r in _fit(rows, str(tmp_path / name), True, range(8)).transform(rows).orderBy("id").select("prediction").collect()])
        for name in ("a", "b")
    )
    assert (first == second).all()
    assert np.abs(first - np.arange(1500) // 100).mean() < 0.05


def test_rows_are_scored_alike_in_chunks_of_any_size(spark, tmp_path, monkeypatch):
    rows = _rows(spark, 900, (F.col("id") * 7 % 31).cast("double"))
    rows = rows.unionAll(rows.where("id < 40"))
    model = _fit(rows, str(tmp_path / "forest"), True, range(5))
    found = []
    for size in (50, 10**6):
        monkeypatch.setattr(trees, "SCORED_IN_CHUNK", size)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(size, 10_000))
        found.append([tuple(r) for r in model.transform(rows).orderBy("id").select("id", "prediction").collect()])
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0] == found[1] and len(found[0]) == 940


def test_forests_grow_larger_nodes_in_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_IN_TASK", 100)
    points = trees.tree_points(_rows(spark, 1000, (F.col("id") * 7 % 31).cast("double")), "label")
    trees.grow_trees(points, range(3), str(tmp_path / "forest"), bootstrap=True, tried=1, leaf_rows=1, bins=16, seed=1, rows_in_task=2000)
    assert spark.read.parquet(str(tmp_path / "forest")).where("part >= 0").count() == 3


@pytest.mark.parametrize("tried", [1, 3])
def test_counted_and_sorted_codes_give_the_same_nodes(monkeypatch, tried):
    luck = np.random.default_rng(5)
    x = np.column_stack([luck.integers(0, 4, 800), luck.integers(0, 300, 800), luck.random(800)]).astype(np.float32)
    y, drawn = luck.integers(0, 50, 800).astype(float), luck.integers(1, 4, 800).astype(float)
    found = []
    for codes in (0, 10**6):
        monkeypatch.setattr(growing, "CODES_PER_ROW", codes)
        feature, threshold, child, value = growing.grow(x, y, drawn, tried, 1, np.random.default_rng(2))
        assert (value[growing.descend(feature, threshold, child, x)] == y).all()
        found.append((feature, threshold))
    # Sums may differ in their last digits and so decide between equal cuts; the first splits have none.
    assert (found[0][0][:7] == found[1][0][:7]).all() and (found[0][1][:7] == found[1][1][:7]).all()
