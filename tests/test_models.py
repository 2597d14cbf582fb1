"""Model checks on planted signals: rows built by the test on a regular grid."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfwise.ml import models
from shelfwise.ml.evaluation import r_squared
from shelfwise.ml.features import is_test, with_label
from shelfwise.plans import training

GRID = 40


def _rows(spark, signal):
    # Made-up sales rows on a grid over [-1, 1]^2 with a planted log-sales signal.
    pts = []
    rid = 0
    for i in range(GRID):
        for j in range(GRID):
            x1, x2 = -1 + 2 * i / (GRID - 1), -1 + 2 * j / (GRID - 1)
            rid += 1
            pts.append((rid, "08-01-2021", 1 + rid % 5, ["Bakery", "Dairy"][rid % 2], f"p{rid % 7}", "A", rid % 3 == 0,
                        x1, x2, 200.0, 7.0, 100.0, signal(x1, x2)))
    df = spark.createDataFrame(pts, "record_id long, sale_date string, store long, category string, product string, "
                                    "store_type string, is_holiday boolean, temperature double, fuel_price double, "
                                    "cpi double, unemployment double, markdown double, log_amount double")
    return with_label(df).withColumn("is_test", is_test())


def _fit_score(rows, name):
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    model = models.fit(name, train, models.encoder_stages(rows), train.count())
    label = "log_amount" if models.task_of(name) == "regression" else "high_sales"
    scored = model.transform(test).select(F.col(label).alias("label"), "prediction")
    return model, r_squared(scored).first()["r2"]


def test_linear_model_recovers_coefficients(spark):
    rows = _rows(spark, lambda a, b: 10 + 2 * a - b)
    model, r2 = _fit_score(rows, "Linear Regression")
    lr = model.stages[-1]
    coef = dict(zip(models.INPUT_COLUMNS, lr.coefficients.toArray()))
    assert r2 > 0.999
    assert coef["f_temperature"] == pytest.approx(2.0, abs=1e-6) and coef["f_fuel_price"] == pytest.approx(-1.0, abs=1e-6)
    assert lr.intercept == pytest.approx(10.0, abs=1e-6)


def test_nonlinear_signal_needs_trees_or_kernels(spark):
    rows = _rows(spark, lambda a, b: 10 + a * a + b * b).persist()
    _, linear = _fit_score(rows, "Linear Regression")
    _, tree = _fit_score(rows, "Decision Tree")
    _, kernel = _fit_score(rows, "Support Vector Regressor")
    assert linear < 0.2 and tree > 0.9 and kernel > 0.8


def test_forest_finds_planted_signal_and_reloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "TREES", 9)
    monkeypatch.setattr(models, "FOREST_PARTS", 3)
    rows = _rows(spark, lambda a, b: 10 + a * a + b * b).persist()
    model, r2 = _fit_score(rows, "Random Forest")
    assert r2 > 0.9
    model.save(str(tmp_path / "forest"))
    again = PipelineModel.load(str(tmp_path / "forest"))
    before, after = (sorted(m.transform(rows).select("record_id", "prediction").collect()) for m in (model, again))
    assert before == after


def test_classifiers_find_a_ring(spark, monkeypatch):
    """Rows above the median lie outside a circle, which no linear model can tell."""
    monkeypatch.setattr(models, "TREES", 10)
    monkeypatch.setattr(models, "ROUNDS", 15)
    rows = _rows(spark, lambda a, b: 10 + a * a + b * b).persist()
    r2 = {name: _fit_score(rows, name)[1] for name in models.CLASSIFIERS}
    assert r2.pop("Logistic Regression") < 0.2
    assert r2.pop("Random Forest Classifier") > 0.5  # each split of its trees sees three of eleven inputs
    assert min(r2.values()) > 0.7 and r2["Support Vector Classifier"] > 0.8, r2


def test_logistic_model_finds_a_line_and_boosting_a_curve(spark, monkeypatch):
    monkeypatch.setattr(models, "ROUNDS", 40)
    assert _fit_score(_rows(spark, lambda a, b: 10 + 2 * a - b), "Logistic Regression")[1] > 0.9
    assert _fit_score(_rows(spark, lambda a, b: 10 + a * a + b * b), "Gradient Boosting")[1] > 0.9


@pytest.mark.parametrize("name,rounds", [("Decision Tree", 2), ("Random Forest", 5)])
def test_trees_tell_single_products_apart(spark, monkeypatch, name, rounds):
    # Made-up rows: 300 products, three of which, far apart in order, sell more.  A product has five rows
    # in each round; the forest, with leaves of five rows or more, needs some more of them than a single tree.
    monkeypatch.setattr(models, "TREES", 6)
    monkeypatch.setattr(models, "FOREST_PARTS", 2)
    number = F.pmod("record_id", F.lit(300))
    rows = _rows(spark, lambda a, b: 10.0).withColumn("product", F.format_string("p%03d", number))
    again = F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))
    rows = rows.withColumn("again", again).withColumn("record_id", F.col("record_id") + 3000 * F.col("again")).withColumn("is_test", is_test())
    rows = rows.withColumn("log_amount", F.when(number % 100 == 17, 12.0).otherwise(10.0))
    assert _fit_score(rows, name)[1] > 0.9


def test_digits_of_codes(spark):
    rows = _rows(spark, lambda a, b: 10.0).withColumn("product", F.format_string("p%04d", "record_id"))
    encoders = models.encoder_stages(rows)
    coded = PipelineModel(stages=[*encoders, *models.digit_stages(encoders)]).transform(rows)
    assert coded.where("f_product != f_product_0 + 32 * f_product_1 + 1024 * f_product_2").count() == 0
    # Ten inputs of at most 32 codes or plain numbers, and three digits of the product.
    assert len(coded.first()["features"]) == 13


def test_partitions_of_model_rows_stay_small(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", 100)
    rows = training.prepared_rows(spark, small_dir, str(tmp_path))
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 1000 and max(sizes) < 150
    rows.unpersist()


def test_saved_pair_scores_as_before(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "SAVED_REGRESSOR", "Linear Regression")
    monkeypatch.setattr(training, "SAVED_CLASSIFIER", "Logistic Regression")
    training.train_saved_pair(spark, small_dir, str(tmp_path))
    rows = training.saved_model_reload(spark, small_dir, str(tmp_path)).collect()
    assert rows and all(r["reg_before"] == r["reg_after"] and r["clf_before"] == r["clf_after"] for r in rows)


def test_r_squared_binary_and_constant(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert r_squared(df).first()["r2"] == pytest.approx(0.0)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert r_squared(const).first()["r2"] == 1.0


def test_split_is_record_level_and_about_a_fifth(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("record_id"))
    twice = df.unionByName(df).repartition(7)
    flags = twice.groupBy("record_id").agg(F.countDistinct(is_test()).alias("sides"), F.max(is_test().cast("int")).alias("t"))
    assert flags.where("sides > 1").count() == 0
    share = flags.agg(F.avg("t")).first()[0]
    assert abs(share - 0.2) < 0.01
