"""Gaussian-kernel models on landmarks (the Nyström method).

An RBF kernel k(x, y) = exp(-gamma ||x - y||^2) is approximated by the inner
product of z(x) = A k(x, L), where L are landmarks taken from the training rows
and A holds the leading eigenvectors of k(L, L), each divided by the root of its
eigenvalue.  Inputs are standardised first and gamma = 1/d, the kernel scale
for unit-variance inputs.  The map is two matrix products for each batch of
rows, in a stage that is saved and loaded with the rest of the pipeline.

On top of z(x):

* regression minimises the epsilon-insensitive loss with iteratively
  reweighted ridge fits (each a distributed normal-equation solve);
* classification is a linear SVM (hinge loss) on z(x).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDMARKS = 128
COMPONENTS = 64
EPSILON = 0.1
REWEIGHTS = 5
DELTA = 1e-3


class KernelMap(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Maps ``inputs`` to a vector whose inner products are near the kernel's values; saved and loaded like any stage."""

    inputs = Param(Params._dummy(), "inputs", "input columns", TypeConverters.toListString)
    output = Param(Params._dummy(), "output", "output column", TypeConverters.toString)
    mean = Param(Params._dummy(), "mean", "mean of each input", TypeConverters.toListFloat)
    width = Param(Params._dummy(), "width", "standard deviation of each input", TypeConverters.toListFloat)
    landmarks = Param(Params._dummy(), "landmarks", "standardised landmarks, one after the other", TypeConverters.toListFloat)
    weights = Param(Params._dummy(), "weights", "weight of each landmark in each feature, by landmark", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getOrDefault(self.inputs)
        mean, width = (np.array(self.getOrDefault(p)) for p in (self.mean, self.width))
        marks = np.array(self.getOrDefault(self.landmarks)).reshape(-1, len(columns))
        weights = np.array(self.getOrDefault(self.weights)).reshape(len(marks), -1)
        norms, gamma = (marks**2).sum(axis=1), 1.0 / len(columns)

        @F.pandas_udf("array<double>")
        def features(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=object)
            x = (np.stack(rows.to_list()) - mean) / width
            distances = (x**2).sum(axis=1)[:, None] + norms - 2 * x @ marks.T
            return pd.Series(list(np.exp(-gamma * distances) @ weights))

        return dataset.withColumn(self.getOrDefault(self.output), array_to_vector(features(F.array(*columns))))


def kernel_map(df: DataFrame, columns: Sequence[str], out_col: str = "kernel_features") -> list:
    """Fitted stages mapping ``columns`` to features in ``out_col`` whose inner products are near the kernel's values.

    Means and standard deviations come from one aggregate over ``df`` (the
    training rows), the landmarks are ``LANDMARKS`` of its rows picked by hash.
    """
    stats = df.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    d = len(columns)
    mean = np.array([m or 0.0 for m in stats[:d]])
    width = np.array([s or 1.0 for s in stats[d:]])
    picked = df.select(*columns).distinct().orderBy(F.xxhash64(*columns), *columns).limit(LANDMARKS).collect()
    marks = (np.array([list(r) for r in picked], float).reshape(-1, d) - mean) / width
    norms = (marks**2).sum(axis=1)
    values, vectors = np.linalg.eigh(np.exp(-(norms[:, None] + norms - 2 * marks @ marks.T) / d))
    kept = [k for k in np.argsort(-values)[:COMPONENTS] if values[k] > 1e-9 * values.max()]
    stage, weights = KernelMap(), vectors[:, kept] / np.sqrt(values[kept])
    fitted = {"mean": mean, "width": width, "landmarks": marks.ravel(), "weights": weights.ravel()}
    return [stage._set(inputs=list(columns), output=out_col, **{name: v.tolist() for name, v in fitted.items()})]


def fit_kernel_regressor(train: DataFrame, prep: PipelineModel, label: str, n_train: int,
                         c: float = 1.0, epsilon: float = EPSILON, rounds: int = REWEIGHTS) -> PipelineModel:
    """Epsilon-insensitive regression on kernel features by reweighted ridge fits.

    Each round majorises |e - eps| and |e + eps| by quadratics at the
    current residuals, which gives a weighted least-squares problem with
    weight (a + c)/2 and a shifted target; the ridge penalty 1/(C * sum of
    weights) matches the SVR objective's C.
    """
    data = prep.transform(train).select("kernel_features", F.col(label).cast("double").alias("_y"))
    data = data.withColumn("_w", F.lit(1.0)).withColumn("_t", F.col("_y")).persist()
    total_w = float(n_train)
    lr = LinearRegression(featuresCol="kernel_features", labelCol="_t", weightCol="_w", solver="normal",
                          elasticNetParam=0.0, standardization=False, regParam=1.0 / (c * total_w))
    model = lr.fit(data)
    for _ in range(rounds):
        scored = model.transform(data).withColumn("_e", F.col("_y") - F.col("prediction"))
        a = 1.0 / F.greatest(F.abs(F.col("_e") - epsilon), F.lit(DELTA))
        cc = 1.0 / F.greatest(F.abs(F.col("_e") + epsilon), F.lit(DELTA))
        nxt = scored.select(
            "kernel_features", "_y",
            ((a + cc) / 2).alias("_w"),
            (F.col("_y") - epsilon * (a - cc) / (a + cc)).alias("_t"),
        ).persist()
        total_w = nxt.agg(F.sum("_w")).first()[0]
        lr.setRegParam(1.0 / (c * total_w))
        model = lr.fit(nxt)
        data.unpersist()
        data = nxt
    data.unpersist()
    model.setPredictionCol("prediction")
    return PipelineModel(stages=[*prep.stages, model])


def fit_kernel_classifier(train: DataFrame, prep: PipelineModel, label: str, n_train: int,
                          c: float = 1.0) -> PipelineModel:
    """Linear SVM (hinge loss, L2 penalty 1/(C n)) on kernel features."""
    svc = LinearSVC(featuresCol="kernel_features", labelCol=label, regParam=1.0 / (c * n_train),
                    standardization=False, maxIter=100, tol=1e-4)
    data = prep.transform(train).select("kernel_features", F.col(label).cast("double").alias(label)).persist()
    model = svc.fit(data)
    data.unpersist()
    return PipelineModel(stages=[*prep.stages, model])
