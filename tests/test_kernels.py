import numpy as np
from pyspark.ml import PipelineModel

from shelfwise.ml.kernels import KernelMap, kernel_map


def test_saved_map_gives_the_kernel_in_one_stage(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(100, 2))
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in points], "a double, b double")
    stages = kernel_map(rows, ["a", "b"])
    assert [type(s) for s in stages] == [KernelMap]
    PipelineModel(stages=stages).write().save(f"{tmp_path}/map")
    found = PipelineModel.load(f"{tmp_path}/map").transform(rows).collect()
    z = np.array([r["kernel_features"].toArray() for r in found])
    x = np.array([[r["a"], r["b"]] for r in found])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    kernel = np.exp(-((x[:, None] - x[None]) ** 2).sum(axis=2) / 2)
    assert np.abs(z @ z.T - kernel).max() < 1e-3
