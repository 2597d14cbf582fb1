"""The five regressors and five classifiers of the training job, as Spark ML pipelines.

Every pipeline starts with the same fitted encoders - sorted-order codes of
the raw text inputs (unseen values get the next code) and the numeric
inputs cast to double - so a saved pipeline scores raw rows.  Settings
follow the usual library defaults of these estimators: full-depth trees
(see :mod:`shelfwise.ml.trees`), 100 trees or boosting rounds, depth-3 boosting
trees with rate 0.1, an L2 logistic model with C = 1 and up to 1000
iterations, and RBF-kernel SVMs with C = 1 (epsilon 0.1 for regression)
approximated with landmarks.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame

from shelfwise.ml import kernels, trees
from shelfwise.ml.features import LABEL, TARGET, TEXT_FEATURES, sorted_codes
from shelfwise.session import run_dir

REGRESSORS = ("Linear Regression", "Decision Tree", "Random Forest", "Gradient Boosting", "Support Vector Regressor")
CLASSIFIERS = (
    "Logistic Regression",
    "Decision Tree Classifier",
    "Random Forest Classifier",
    "Gradient Boosting Classifier",
    "Support Vector Classifier",
)
# Numeric model inputs in table order, after encoding.
INPUT_COLUMNS = (
    "f_sale_date", "f_store", "f_category", "f_product", "f_store_type", "f_is_holiday",
    "f_temperature", "f_fuel_price", "f_cpi", "f_unemployment", "f_markdown",
)
# Grown without a depth limit.
FULL_DEPTH = ("Decision Tree", "Random Forest", "Decision Tree Classifier", "Random Forest Classifier")
SEED = 42
TREES = 100
# Boosting rounds.
ROUNDS = 100
# Bins that boosting sorts each input into, and trees while a node has many rows; single trees can afford more than forests.
BINS = 32
TREE_BINS = 256
# Fewest training rows in a leaf of the regression forest.  Sales are noisy: single-row leaves take longer to grow and score no better.
LEAF_ROWS = 5
# Forests are grown in this many parts side by side.
FOREST_PARTS = 10
# Tree fits merge one table of split statistics per node and partition, so small partitions cost more than they gain.
TREE_ROWS_PER_PARTITION = 50_000


def encoder_stages(rows: DataFrame) -> list:
    """Fitted encoders from the kept rows: sorted codes per text column, then numeric inputs.

    Only each column's vocabulary reaches the driver (as ``StringIndexer``
    does); the rows stay distributed.  ``+ 0.0`` drops the nominal metadata so
    trees treat codes as ordered numbers, like the codes of the training table.
    """
    codes = sorted_codes(rows).orderBy("column_name", "code").collect()
    labels = {c: [r["value"] for r in codes if r["column_name"] == c] for c in TEXT_FEATURES}
    indexers = [
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in TEXT_FEATURES
    ]
    numeric = SQLTransformer(statement=(
        "SELECT *, sale_date_idx + 0.0 AS f_sale_date, CAST(store AS DOUBLE) AS f_store, "
        "category_idx + 0.0 AS f_category, product_idx + 0.0 AS f_product, store_type_idx + 0.0 AS f_store_type, "
        "CAST(CAST(is_holiday AS INT) AS DOUBLE) AS f_is_holiday, CAST(temperature AS DOUBLE) AS f_temperature, "
        "CAST(fuel_price AS DOUBLE) AS f_fuel_price, CAST(cpi AS DOUBLE) AS f_cpi, "
        "CAST(unemployment AS DOUBLE) AS f_unemployment, CAST(markdown AS DOUBLE) AS f_markdown FROM __THIS__"
    ))
    return [*indexers, numeric]


def _assembler(columns=INPUT_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def digit_stages(encoders: list) -> list:
    """Inputs for trees: each long list of codes as digits to the base ``BINS``, the others as they are.

    A tree splits an input at ``BINS`` - 1 places at most, so among thousands of
    codes it can only tell large ranges apart.  A digit has ``BINS`` values,
    and a few splits on the digits reach any single code.
    """
    digits, columns = [], list(INPUT_COLUMNS)
    for indexer in encoders:
        if not isinstance(indexer, StringIndexerModel):
            continue
        code, last = f"f_{indexer.getInputCol()}", len(indexer.labels)  # the last code is for unseen values
        names = []
        while BINS ** len(names) <= last:
            names.append(f"{code}_{len(names)}")
            digits.append(f"CAST(FLOOR({code} / {BINS ** (len(names) - 1)}) % {BINS} AS DOUBLE) AS {names[-1]}")
        if len(names) > 1:
            at = columns.index(code)
            columns[at : at + 1] = reversed(names)
    return [SQLTransformer(statement=f"SELECT *, {', '.join(digits)} FROM __THIS__"), _assembler(columns)]


def regressor(name: str, n_train: int):
    if name == "Linear Regression":
        return LinearRegression(labelCol=TARGET, solver="normal", regParam=0.0, elasticNetParam=0.0)
    if name == "Gradient Boosting":
        return GBTRegressor(labelCol=TARGET, maxIter=ROUNDS, maxDepth=3, stepSize=0.1, lossType="squared",
                            maxBins=BINS, seed=SEED, cacheNodeIds=True)
    raise ValueError(f"unknown regressor {name!r}")


def classifier(name: str, n_train: int):
    if name == "Logistic Regression":
        return LogisticRegression(labelCol=LABEL, maxIter=1000, regParam=1.0 / n_train, elasticNetParam=0.0,
                                  standardization=False)
    if name == "Gradient Boosting Classifier":
        return GBTClassifier(labelCol=LABEL, maxIter=ROUNDS, maxDepth=3, stepSize=0.1, lossType="logistic",
                             maxBins=BINS, seed=SEED, cacheNodeIds=True)
    raise ValueError(f"unknown classifier {name!r}")


def fit_trees(name: str, train: DataFrame, prep: list) -> PipelineModel:
    """A single full-depth tree or a forest of ``TREES``, grown over all training rows; each part of a forest is a job of its own."""
    forest, classes = name.startswith("Random Forest"), name in CLASSIFIERS
    prep_model = PipelineModel(stages=prep)
    points = trees.tree_points(prep_model.transform(train), LABEL if classes else TARGET)
    inputs = len(prep[-1].getInputCols())
    settings = {
        "bootstrap": forest, "tried": math.isqrt(inputs) if forest and classes else inputs,
        "leaf_rows": LEAF_ROWS if forest and not classes else 1, "bins": BINS if forest else TREE_BINS, "seed": SEED,
        "rows_in_task": trees.FOREST_ROWS_IN_TASK if forest else trees.ROWS_IN_TASK,
    }
    settings["edges"] = trees.bin_edges(points, settings["bins"], settings["rows_in_task"])
    table = f"{run_dir(train.sparkSession, 'trees')}/trees"
    parts = [range(part, TREES, FOREST_PARTS) for part in range(min(TREES, FOREST_PARTS))] if forest else [range(1)]
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        list(pool.map(lambda part: trees.grow_trees(points, part, f"{table}/group={part[0]}", **settings), parts))
    return PipelineModel(stages=[*prep, trees.Trees()._set(table=table, classes=classes)])


def fit(name: str, train: DataFrame, encoders: list, n_train: int) -> PipelineModel:
    """Fit the named model on ``train`` (kept rows with raw inputs) behind the shared encoders."""
    prep = [*encoders, _assembler()]
    if name == "Support Vector Regressor":
        base = PipelineModel(stages=prep).transform(train)
        prep_model = PipelineModel(stages=[*prep, *kernels.kernel_map(base, INPUT_COLUMNS)])
        return kernels.fit_kernel_regressor(train, prep_model, TARGET, n_train)
    if name == "Support Vector Classifier":
        base = PipelineModel(stages=prep).transform(train)
        prep_model = PipelineModel(stages=[*prep, *kernels.kernel_map(base, INPUT_COLUMNS)])
        return kernels.fit_kernel_classifier(train, prep_model, LABEL, n_train)
    if name not in ("Linear Regression", "Logistic Regression"):
        prep = [*encoders, *digit_stages(encoders)]
        if name in FULL_DEPTH:
            return fit_trees(name, train, prep)
        train = train.coalesce(math.ceil(n_train / TREE_ROWS_PER_PARTITION) or 1)
    est = regressor(name, n_train) if name in REGRESSORS else classifier(name, n_train)
    return Pipeline(stages=[*prep, est]).fit(train)


def task_of(name: str) -> str:
    if name in REGRESSORS:
        return "regression"
    if name in CLASSIFIERS:
        return "classification"
    raise ValueError(f"unknown model {name!r}")
