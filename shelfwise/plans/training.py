"""Training jobs: fit and score each model, compare them, save and reload the chosen pair.

All jobs share one input: the kept rows of ``weekly_sales`` with raw model
inputs, the log target, the above-median label and the seeded record-level
split.  The training job writes that table once to the shared checkpoint
folder and reads it back, so the ten fits reuse it without recomputing the
median ranking, and a lost executor re-reads files instead of replaying
the lineage.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import log_target
from shelfwise.ml import bundle as bundles
from shelfwise.ml import models
from shelfwise.ml.evaluation import r_squared
from shelfwise.ml.features import LABEL, TARGET, model_rows
from shelfwise.operators import distributions as dist
from shelfwise.operators import profiling as prof
from shelfwise.operators.parallelism import spread
from shelfwise.plans import profiles
from shelfwise.plans.profiles import SUMMARY_COLUMNS
from shelfwise.session import run_dir
from shelfwise.sources.tables import SALES, read_table

# Models fitted at the same time by the comparison and training jobs.
FIT_PARALLELISM = 5
# Most rows of a partition, on average.  Fits keep them in memory in a much larger form than the files'.
ROWS_PER_PARTITION = 500_000
# The pair the dashboard scores with.
SAVED_REGRESSOR = "Random Forest"
SAVED_CLASSIFIER = "Gradient Boosting Classifier"


def prepared_rows(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Kept rows with target, label and split, materialised in the shared folder."""
    path = f"{work_dir or run_dir(spark, 'model_rows')}/model_rows"
    model_rows(read_table(spark, folder, SALES)).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    return spread(rows, max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_PARTITION))).persist()


def score(model, test: DataFrame, name: str) -> DataFrame:
    """``record_id, label, prediction`` of the test rows for the named model."""
    label = TARGET if models.task_of(name) == "regression" else LABEL
    return model.transform(test).select(
        "record_id", F.col(label).cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    )


def fit_and_score(rows: DataFrame, name: str, encoders: list | None = None):
    """Fit one model on the training rows; return (model, scored test rows)."""
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    n_train = train.count()
    model = models.fit(name, train, encoders if encoders is not None else models.encoder_stages(rows), n_train)
    return model, score(model, test, name)


def held_out_predictions(spark: SparkSession, folder: str, name: str, out: str | None = None) -> DataFrame:
    """Held-out predictions of one model with the test R^2 on every row.

    The fitted pipeline, encoders included, is saved as ``model`` in ``out``, by
    default a fresh folder under the shared checkpoint folder, and the scores beside it.
    """
    out = out or run_dir(spark, "fitted_model")
    rows = prepared_rows(spark, folder, out)
    model, scored = fit_and_score(rows, name)
    model.write().overwrite().save(f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    rows.unpersist()
    scored = spark.read.parquet(f"{out}/scores")
    r2 = r_squared(scored).select("r2")
    return scored.crossJoin(F.broadcast(r2)).select("record_id", "label", "prediction", "r2")


def linear_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Linear Regression")


def tree_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Decision Tree")


def forest_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Random Forest")


def boosted_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Gradient Boosting")


def kernel_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Support Vector Regressor")


def logistic_high_sales(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Logistic Regression")


def tree_high_sales(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Decision Tree Classifier")


def forest_high_sales(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Random Forest Classifier")


def boosted_high_sales(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Gradient Boosting Classifier")


def kernel_high_sales(spark: SparkSession, folder: str) -> DataFrame:
    return held_out_predictions(spark, folder, "Support Vector Classifier")


def _compare(spark: SparkSession, rows: DataFrame, names, parallelism: int = FIT_PARALLELISM) -> tuple[DataFrame, dict]:
    """Fit and score each named model; independent fits run as concurrent Spark jobs.

    Most of a small fit is per-iteration job overhead, so running the fits
    side by side (as ``CrossValidator(parallelism=...)`` does) keeps the
    cluster busy.  Each thread gets its own copies of the encoder stages.
    """
    encoders = models.encoder_stages(rows)

    def one(name):
        model, scored = fit_and_score(rows, name, [e.copy() for e in encoders])
        r = r_squared(scored).first()
        return name, model, scored, r

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(one, names))
    fitted = {name: (model, scored) for name, model, scored, _ in done}
    results = [(name, r["r2"], r["n_test"]) for name, _, _, r in done]
    table = spark.createDataFrame(results, "model string, r2 double, n_test bigint")
    return table, fitted


def regressor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R^2 of the five regressors on one split."""
    table, _ = _compare(spark, prepared_rows(spark, folder), models.REGRESSORS)
    return table


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R^2 of the five classifiers' 0/1 predictions on one split."""
    table, _ = _compare(spark, prepared_rows(spark, folder), models.CLASSIFIERS)
    return table


def write_profile(spark: SparkSession, folder: str, out: str) -> None:
    """The training job's look at the data: profile, numeric summary and both histograms."""
    raw = read_table(spark, folder, SALES)
    prof.table_profile(raw).write.mode("overwrite").parquet(f"{out}/profile")
    prof.numeric_summary(raw, SUMMARY_COLUMNS).write.mode("overwrite").parquet(f"{out}/numeric_summary")
    amounts = raw.select(F.nanvl("amount", F.lit(None).cast("double")).alias("amount"))
    dist.equal_width_histogram(amounts, "amount", 50).write.mode("overwrite").parquet(f"{out}/amount_histogram")
    logs = raw.select(log_target("amount").alias("log_amount"))
    dist.equal_width_histogram(logs, "log_amount", 50).write.mode("overwrite").parquet(f"{out}/log_amount_histogram")


def model_training_report(spark: SparkSession, folder: str) -> DataFrame:
    """The training job's look at the data as one table: ``section, item, measure, value, text_value``.

    Items are column names, or the numbers of histogram bins from the lowest.
    """
    def long(section: str, table: DataFrame, item, texts: tuple = ()) -> DataFrame:
        measures = [c for c in table.columns if c != "column_name"]
        cells = F.array(*[
            F.struct(F.lit(c).alias("measure"), F.lit(None).cast("double").alias("value") if c in texts else F.col(c).cast("double").alias("value"),
                     F.col(c).alias("text_value") if c in texts else F.lit(None).cast("string").alias("text_value"))
            for c in measures
        ])
        return table.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(cells))

    name = F.col("column_name")
    parts = [
        long("table_profile", profiles.table_profile(spark, folder), name, ("dtype",)),
        long("numeric_summary", profiles.numeric_summary(spark, folder), name),
        long("sales_histogram", profiles.sales_histogram(spark, folder), F.col("bin")).where("measure != 'bin'"),
        long("log_sales_histogram", profiles.log_sales_histogram(spark, folder), F.col("bin")).where("measure != 'bin'"),
    ]
    return reduce(DataFrame.unionByName, parts)


def model_training(spark: SparkSession, folder: str, bundle_dir: str | None = None) -> DataFrame:
    """Profile, fit all ten models on one split, report the leaderboard and save the chosen pair.

    Returns ``model, regression_r2, classification_r2`` (ten rows, the other
    score null).  The bundle (Random Forest regressor and Gradient Boosting
    classifier with their encoders, plus their held-out scores) goes to
    ``bundle_dir``, by default a fresh folder under the shared checkpoint folder.
    """
    out = bundle_dir or run_dir(spark, "model_training")
    write_profile(spark, folder, f"{out}/report")
    rows = prepared_rows(spark, folder, out)
    both, fitted = _compare(spark, rows, models.REGRESSORS + models.CLASSIFIERS)
    reg = both.where(F.col("model").isin(*models.REGRESSORS))
    clf = both.where(F.col("model").isin(*models.CLASSIFIERS))
    save_pair(out, rows, fitted)
    board = reg.select("model", F.col("r2").alias("regression_r2")).join(
        clf.select("model", F.col("r2").alias("classification_r2")), "model", "full_outer"
    )
    board = board.select("model", "regression_r2", "classification_r2")
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def save_pair(out: str, rows: DataFrame, fitted: dict) -> None:
    """Save the dashboard's regressor and classifier with their scores of the held-out rows."""
    regressor, classifier = fitted[SAVED_REGRESSOR][0], fitted[SAVED_CLASSIFIER][0]
    bundles.save_bundle(out, regressor, classifier)
    test = rows.where(F.col("is_test")).dropDuplicates(["record_id"])
    bundles.save_holdout(out, both_scores(test, regressor, classifier, "before"))


def train_saved_pair(spark: SparkSession, folder: str, bundle_dir: str) -> None:
    """Fit and save only the two models that the dashboard scores with."""
    rows = prepared_rows(spark, folder, bundle_dir)
    # One after the other: the many short jobs of boosting would queue behind the forest's long ones.
    _, fitted = _compare(spark, rows, (SAVED_CLASSIFIER, SAVED_REGRESSOR), parallelism=1)
    save_pair(bundle_dir, rows, fitted)
    rows.unpersist()


def train_saved_regressor(spark: SparkSession, folder: str, bundle_dir: str) -> None:
    """Fit and save only the regressor, all that a forecast needs."""
    rows = prepared_rows(spark, folder, bundle_dir)
    model, _ = fit_and_score(rows, SAVED_REGRESSOR)
    bundles.save_role(bundle_dir, "regressor", model)
    rows.unpersist()


def both_scores(rows: DataFrame, regressor, classifier, when: str) -> DataFrame:
    """``record_id, reg_<when>, clf_<when>``: the classifier runs on the rows that the regressor has scored."""
    scored = regressor.transform(rows).select(*rows.columns, F.col("prediction").alias(f"reg_{when}"))
    return classifier.transform(scored).select("record_id", f"reg_{when}", F.col("prediction").alias(f"clf_{when}"))


def saved_model_reload(spark: SparkSession, folder: str, bundle_dir: str) -> DataFrame:
    """Reload each role of the bundle and score the held-out rows again, beside the saved scores.

    One row per test row (copies kept): record_id, reg_before, reg_after,
    clf_before, clf_after.  A missing bundle or role raises
    :class:`~shelfwise.ml.bundle.ModelNotFoundError`.
    """
    regressor = bundles.load_role(spark, bundle_dir, "regressor")
    classifier = bundles.load_role(spark, bundle_dir, "classifier")
    before = bundles.load_holdout(spark, bundle_dir)
    test = model_rows(read_table(spark, folder, SALES)).where(F.col("is_test"))
    after = both_scores(test, regressor, classifier, "after")
    return after.join(before, "record_id", "left").select("record_id", "reg_before", "reg_after", "clf_before", "clf_after")
