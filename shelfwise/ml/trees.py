"""Trees of any depth, grown and kept where the rows lie.

Nodes of many rows are split by histograms that every partition adds up. Once a
node has few rows, these go to one task, which grows the rest of the tree below it.
A fitted tree is a table with a row for each such part, so neither a task nor the
driver ever holds a large tree. Rows are scored by meeting the parts they fall in.

Rows travel to the parts of the many trees in packs: one for all rows of a chunk that fall in a part.

Splits minimise the squared error. For 0/1 labels that is half the Gini impurity, so
the same trees classify.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ml.growing import best_feature, chunks, descend, draws, grow, matrix, pack, parts_table, sorted_parts, unpack
from shelfwise.session import ensure_checkpoint_dir

# Nodes with more rows are split by histograms, over all partitions.  The many trees of a forest keep all cores busy with
# larger nodes, which saves them most passes over all rows.
ROWS_IN_TASK = 100_000
FOREST_ROWS_IN_TASK = 2_000_000
# The part number of a tree's upper nodes; other parts have the number of the upper node that they continue.
UPPER = -1
# Rows that a task reads before it sends them to the parts of trees: many make few packs, few take little memory.
ROWS_IN_CHUNK = 200_000
SCORED_IN_CHUNK = 50_000
PARTS = "tree int, part int, feature array<int>, threshold array<float>, child array<int>, value array<double>"


def bin_edges(points: DataFrame, bins: int, rows_in_task: int) -> list[np.ndarray]:
    """Where histograms cut each feature; nothing if there are too few rows to need any."""
    if points.count() <= rows_in_task:
        return []
    width = len(points.first()["features"])
    columns = [F.col("features")[f].cast("double").alias(f"f{f}") for f in range(width)]
    shares = [b / bins for b in range(1, bins)]
    found = points.select(*columns).approxQuantile([f"f{f}" for f in range(width)], shares, 0.25 / bins)
    return [np.unique(np.array(e, np.float32)) for e in found]


def upper_nodes(points: DataFrame, trees: Sequence[int], edges: list, bootstrap: bool, tried: int, leaf_rows: int, bins: int, seed: int,
                rows_in_task: int) -> dict:
    """``feature, threshold, child`` of each tree's nodes down to those with at most ``rows_in_task`` rows."""
    uppers = {tree: (np.array([-1]), np.zeros(1, np.float32), np.array([-1])) for tree in trees}
    if not edges:
        return uppers
    width = len(edges)
    large = {tree: [0] for tree in trees}  # nodes to split

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {tree: np.zeros((2, len(nodes), width, bins)) for tree, nodes in large.items()}
        for chunk in chunks(batches, ROWS_IN_CHUNK):
            x, y, rows = matrix(chunk["features"]), np.asarray(chunk["label"]), np.asarray(chunk["row"])
            cells = [np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]
            for tree, nodes in large.items():
                place = np.full(len(uppers[tree][0]), -1)
                place[nodes] = np.arange(len(nodes))
                drawn, at = draws(tree, rows, bootstrap, seed), place[descend(*uppers[tree], x)]
                held = np.flatnonzero((at >= 0) & (drawn > 0))
                start, weights = at[held] * bins, (drawn[held].astype(float), (drawn * y)[held])
                for f, column in enumerate(cells):
                    cell = start + column.take(held)
                    for k, weight in enumerate(weights):
                        sums[tree][k, :, f] += np.bincount(cell, weight, len(nodes) * bins).reshape(len(nodes), bins)
        for tree, nodes in large.items():
            cells = [sums[tree][:, k].ravel() for k in range(len(nodes))]
            yield pa.RecordBatch.from_arrays([pa.array([tree] * len(nodes), pa.int32()), pa.array(nodes, pa.int32()), pa.array(cells, pa.list_(pa.float64()))],
                                             ["tree", "node", "sums"])

    def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        weight, total = np.sum(np.stack(parts["sums"].to_list()), axis=0).reshape(2, width, bins).cumsum(axis=2)
        left, right = weight, weight[:, -1:] - weight
        enough = (left >= leaf_rows) & (right >= leaf_rows)
        gain = np.where(enough, total**2 / np.maximum(left, 1) + (total[:, -1:] - total) ** 2 / np.maximum(right, 1), -np.inf)
        feature = int(best_feature(gain.max(axis=1)[:, None], tried, np.random.default_rng([seed, *map(int, key)]))[0])
        cut = int(gain[feature].argmax())
        threshold = float(edges[feature][cut]) if feature >= 0 else 0.0
        return pd.DataFrame([(*key, feature, threshold, left[feature, cut], right[feature, cut])])

    while large:
        sums = points.mapInArrow(histograms, "tree int, node int, sums array<double>")
        splits = sums.groupBy("tree", "node").applyInPandas(choose, "tree int, node int, feature int, threshold float, first double, second double")
        following = {}
        for tree, node, feature, threshold, first, second in sorted(splits.where("feature >= 0").collect()):
            features, thresholds, children = uppers[tree]
            features[node], thresholds[node], children[node] = feature, threshold, len(features)
            uppers[tree] = (np.append(features, [-1, -1]), np.append(thresholds, np.zeros(2, np.float32)), np.append(children, [-1, -1]))
            for k, rows in enumerate((first, second)):
                if rows > rows_in_task:
                    following.setdefault(tree, []).append(len(features) + k)
        large = following
    return uppers


def grow_trees(points: DataFrame, trees: Sequence[int], table: str, *, bootstrap: bool, tried: int, leaf_rows: int, bins: int, seed: int,
               edges: list | None = None, rows_in_task: int | None = None) -> None:
    """Grow the numbered ``trees`` over ``points`` (``row, features, label``) and add their parts to ``table``.

    ``edges`` are those of ``bin_edges``, for callers that grow several groups of trees over the same points.
    """
    rows_in_task = rows_in_task or ROWS_IN_TASK
    edges = bin_edges(points, bins, rows_in_task) if edges is None else edges
    uppers = upper_nodes(points, trees, edges, bootstrap, tried, leaf_rows, bins, seed, rows_in_task)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, ROWS_IN_CHUNK):
            x, y, rows = matrix(chunk["features"]), np.asarray(chunk["label"]), np.asarray(chunk["row"])
            for tree, upper in uppers.items():
                drawn = draws(tree, rows, bootstrap, seed)
                held = np.flatnonzero(drawn)
                found = [(tree, part, int(rows[0]), pack(x[at]), pack(y[at]), pack(drawn[at].astype(np.int32)))
                         for part, at in sorted_parts(descend(*upper, x[held]), held)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names) if found else none

    def finish(key: tuple, packs: pa.Table) -> pa.Table:
        packs = packs.sort_by("chunk")
        tree, part = (k.as_py() for k in key)
        y, drawn = unpack(packs["label"], np.float64), unpack(packs["drawn"], np.int32)
        nodes = grow(unpack(packs["features"], np.float32, width).reshape(len(y), -1), y, drawn.astype(float), tried, leaf_rows, np.random.default_rng([seed, tree, part]))
        return parts_table([(tree, part, *nodes)])

    names = ["tree", "part", "chunk", "features", "label", "drawn"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    none = pa.RecordBatch.from_arrays([pa.array([], kind) for kind in kinds], names)
    first = points.first()
    width = len(first["features"]) if first else 0
    dealt = points.mapInArrow(deal, "tree int, part int, chunk long, features binary, label binary, drawn binary")
    # Growing a part takes far longer than its few bytes suggest, so parts are spread by their number.
    lowest = sum(int((upper[0] < 0).sum()) for upper in uppers.values())
    # Several partitions for each, so that few tasks get more than one.
    dealt = dealt.repartition(4 * lowest, "tree", "part")
    dealt.groupBy("tree", "part").applyInArrow(finish, PARTS).write.mode("append").parquet(table)
    tops = [(tree, UPPER, *[column.tolist() for column in upper], []) for tree, upper in uppers.items()]
    points.sparkSession.createDataFrame(tops, PARTS).coalesce(1).write.mode("append").parquet(table)


def tree_points(rows: DataFrame, label: str) -> DataFrame:
    """``row, features, label`` of prepared ``rows``, kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    features = vector_to_array("features", "float32").alias("features")
    return rows.select(F.monotonically_increasing_id().alias("row"), features, F.col(label).cast("double").alias("label")).checkpoint()


class TreesWriter(DefaultParamsWriter):
    """Saves the trees beside the settings."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.sparkSession.read.schema(PARTS).parquet(self.instance.getOrDefault("table")).write.parquet(f"{path}/trees")


class TreesReader(DefaultParamsReader):
    def load(self, path: str) -> Trees:
        return super().load(path)._set(table=f"{path}/trees")


class Trees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``: the mean of all trees for the row's ``features``, or for classes whether that is above a half."""

    table = Param(Params._dummy(), "table", "where the parts of the trees are", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "whether to predict 0 or 1", TypeConverters.toBoolean)

    def write(self) -> TreesWriter:
        return TreesWriter(self)

    @classmethod
    def read(cls) -> TreesReader:
        return TreesReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts = SparkSession.active().read.schema(PARTS).parquet(self.getOrDefault("table"))
        uppers = {r["tree"]: (np.array(r["feature"]), np.array(r["threshold"], np.float32), np.array(r["child"]))
                  for r in parts.where(F.col("part") == UPPER).collect()}

        names = ["tree", "part", "chunk", "place", "point"]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, SCORED_IN_CHUNK):
                x, number = matrix(chunk["point"]), chunk["number"][0].as_py()
                for tree, upper in uppers.items():
                    found = [(tree, part, number, pack(at.astype(np.int32)), pack(x[at]))
                             for part, at in sorted_parts(descend(*upper, x), np.arange(len(x)))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

        first = min(uppers, default=0)

        def width_of(packs: pa.Table) -> int:
            return packs["point"][0].as_buffer().size // packs["place"][0].as_buffer().size

        def score(packs: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(packs) or not len(nodes):
                return pa.table({name: pa.array([], kind) for name, kind in zip(("tree", "chunk", "place", "value", "point"), (pa.int32(), pa.int64(), *[pa.binary()] * 3))})
            feature, threshold, child, value = (np.asarray(pc.list_flatten(nodes[c])) for c in ("feature", "threshold", "child", "value"))
            sizes, width = [place.as_buffer().size // 4 for place in packs["place"]], width_of(packs)
            x = unpack(packs["point"], np.float32, width).reshape(sum(sizes), -1)
            found = np.split(value[descend(feature, threshold, child, x)], np.cumsum(sizes)[:-1])
            # The points themselves come back from one tree only.
            back = packs["point"] if packs["tree"][0].as_py() == first else pa.array([b""] * len(packs), pa.binary())
            return pa.table({"tree": packs["tree"], "chunk": packs["chunk"], "place": packs["place"], "value": pa.array([pack(v) for v in found], pa.binary()), "point": back})

        def mean(packs: pa.Table) -> pa.Table:
            # Added up in the order of the trees, so that equal rows always get equal predictions.
            packs = packs.sort_by("tree")
            places = [unpack([place], np.int32) for place in packs["place"]]
            total, width = np.zeros(1 + max(int(at.max()) for at in places)), width_of(packs)
            x = np.zeros((len(total), width), np.float32)
            for at, tree, value, point in zip(places, packs["tree"], packs["value"], packs["point"]):
                total[at] += unpack([value], np.float64)
                if tree.as_py() == first:
                    x[at] = unpack([point], np.float32, width).reshape(len(at), -1)
            points = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * width, x.ravel())
            return pa.table({"point": points, "prediction": total / len(uppers)})

        rows = dataset.withColumn("point", vector_to_array("features", "float32"))
        # In a fixed order, so that a task that runs again numbers its points as before.
        points = rows.select("point").distinct().sortWithinPartitions("point").withColumn("number", F.monotonically_increasing_id())
        dealt = points.mapInArrow(deal, "tree int, part int, chunk long, place binary, point binary")
        values = dealt.groupBy("tree", "part").cogroup(parts.where(F.col("part") != UPPER).groupBy("tree", "part")).applyInArrow(
            score, "tree int, chunk long, place binary, value binary, point binary")
        means = values.groupBy("chunk").applyInArrow(mean, "point array<float>, prediction double")
        if self.getOrDefault("classes"):
            means = means.withColumn("prediction", (F.col("prediction") > 0.5).cast("double"))
        return rows.join(means, "point", "left").select(*dataset.columns, "prediction")
