"""Boosted trees for several models at once.

Boosting is a long chain of short steps: each tree needs the scores of those before
it, and each level of a tree the splits above. What a step costs is mostly the start of
a Spark job, so all models take the same steps together: one job per level sums the
rows of every model by node and bin, and finds the splits from these sums. Where no
model's rows are spread over tasks, nothing needs to be added up between the levels,
and one job grows the next few trees of every model.

The trees are those of Spark's ``GBTClassifier``: variance as impurity, logistic loss,
every feature open to every split. They are stored in its format and read back as its model.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from paysift.session import checkpoint_root, work_dir

# Rows of one model that a task reads. Smaller models take one task and need no shuffle.
BLOCK_ROWS = 500_000

# Rounds after which the scores so far are stored, so that plans stay short and lost ones are made again from there.
STORE_ROUNDS = 20

# Models whose trees are stored at the same time.
STORED_TOGETHER = 4

# A gain this small beside the square of a node's mean is rounding.
NO_GAIN = 1e-14

BLOCK = "model int, bins binary, side binary, weight binary, n binary"
NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
         "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
         "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass
class Boosting:
    """A model to fit: rows of whole-numbered bins with label (0 or 1), weight and number, and its settings."""

    rows: DataFrame
    bins: list[str]
    n_bins: int
    label: str
    weight: str
    number: str
    settings: GBTClassifier


@dataclass
class Tree:
    """Nodes in heap order from 1: node i has children 2i and 2i + 1. Rows up to ``cut`` go left."""

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)
    # Gain, weight, sum, sum of squares and number of rows of each node; the last level has no squares or numbers.
    stats: np.ndarray = field(init=False)

    def __post_init__(self):
        size = 2 << self.depth
        self.feature, self.cut = np.full(size, -1, np.intp), np.zeros(size, np.int16)
        self.value, self.stats = np.zeros(size), np.zeros((size, 5))

    def nodes_of(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row (a column of ``bins``) reaches within so many levels."""
        at = np.ones(bins.shape[1], np.intp)
        for _ in range(levels):
            at = self.below(at, bins)
        return at

    def below(self, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The node that each row reaches from node ``at`` one level further down; rows in leaves stay."""
        feature = self.feature[at]
        # The bin of each row's own feature; what is read for a leaf does not count.
        own = bins.ravel().take(feature * len(at) + np.arange(len(at)))
        return np.where(feature >= 0, 2 * at + (own > self.cut[at]), at)

    def grow(self, level: int, splits: np.ndarray) -> bool:
        """Apply the best split of each node of a level; false if there was none."""
        first, grown = 1 << level, False
        for i, (gain, feature, cut, left_w, left_s, right_w, right_s, squares, n) in enumerate(splits, first):
            weight, total = left_w + right_w, left_s + right_s
            if weight <= 0:
                continue
            self.stats[i] = gain, weight, total, squares, n
            self.value[i] = total / weight
            if left_w > 0 and right_w > 0 and gain > NO_GAIN * self.value[i] ** 2:
                self.feature[i], self.cut[i], grown = feature, cut, True
                for child, w, s in ((2 * i, left_w, left_s), (2 * i + 1, right_w, right_s)):
                    self.value[child], self.stats[child, 1:3] = s / w, (w, s)
        return grown

    def stored(self) -> list[tuple]:
        """The nodes as Spark stores them: numbered from the root, left branch first."""
        rows = []

        def add(i: int) -> int:
            place = len(rows)
            rows.append(None)
            gain, weight, total, squares, n = self.stats[i].tolist()
            spread = max(squares / weight - (total / weight) ** 2, 0.0) if squares else 0.0
            inner = self.feature[i] >= 0
            left, right = (add(2 * i), add(2 * i + 1)) if inner else (-1, -1)
            split = (int(self.feature[i]), [float(self.cut[i]) + 0.5], -1) if inner else (-1, [], -1)
            rows[place] = (place, float(self.value[i]), spread, [weight, total, squares], int(n), gain if inner else -1.0,
                           left, right, split)
            return place

        add(1)
        return rows


def _blocks(batches, model: int, bins: list[str], label: str, weight: str, number: str):
    """The rows of a partition as arrays."""
    table = pa.Table.from_batches(list(batches))
    if table.num_rows:
        binned = np.stack([table[c].to_numpy() for c in bins]).astype(np.int16)
        columns = [binned, np.where(table[label].to_numpy() == 1, 1.0, -1.0), table[weight].to_numpy().astype(np.float64),
                   table[number].to_numpy().astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                                         names=["model", "bins", "side", "weight", "n"])


def _start(block) -> tuple:
    """A block with its margins, which are 0 before the first tree, and targets, which are the labels themselves."""
    side, weight, n = (np.frombuffer(part) for part in (block.side, block.weight, block.n))
    bins = np.frombuffer(block.bins, np.int16).reshape(-1, len(side))
    return block.model, bins.astype(np.uint8) if bins.max() < 256 else bins, side, weight, n, np.zeros(len(side)), side


def _add_tree(block: tuple, trees: dict[int, Tree], rates: dict[int, float]) -> tuple:
    """A block after a round: margins with the new tree's values, and the targets of the next one."""
    model, bins = block[:2]
    if model not in trees:
        return block
    tree = trees[model]
    return _with_margin(block, rates[model] * tree.value[tree.nodes_of(bins, tree.depth)])


def _with_margin(block: tuple, more: np.ndarray) -> tuple:
    model, bins, side, weight, n, margin, _ = block
    margin = margin + more
    return model, bins, side, weight, n, margin, 4 * side / (1 + np.exp(2 * side * margin))


def _sums(blocks, trees: dict[int, Tree], level: int, n_bins: dict[int, int]):
    """By model: weight and target by node, feature and bin, and squares and number of rows by node."""
    found = {}
    for block in blocks:
        model, bins = block[:2]
        if model not in trees:
            continue
        sums = _block_sums(block, trees[model].nodes_of(bins, level), level, n_bins[model])
        found[model] = _added(found[model], sums) if model in found else sums
    return found.items()


def _block_sums(block: tuple, at: np.ndarray, level: int, width: int) -> tuple:
    """The sums of one block, whose rows are in nodes ``at``."""
    _, bins, _, weight, n, _, target = block
    nodes = 1 << level
    at = at - nodes
    if (at < 0).any():
        here = np.flatnonzero(at >= 0)
        at, bins, weight, n, target = at[here], bins.take(here, 1), weight[here], n[here], target[here]
    weighted, start = weight * target, at * width
    by_bin = np.empty((2, nodes, len(bins), width))
    for f, column in enumerate(bins):
        place = start + column
        for i, values in enumerate((weight, weighted)):
            by_bin[i, :, f] = np.bincount(place, values, nodes * width).reshape(nodes, width)
    return by_bin, np.stack([np.bincount(at, values, nodes) for values in (weighted * target, n)])


def _added(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def _splits(sums: tuple) -> np.ndarray:
    """Best split of each node: gain, feature, cut, weight and sum on the left and right, squares and number of rows."""
    (weight, total), by_node = sums
    left_w, left_s = weight.cumsum(-1)[..., :-1], total.cumsum(-1)[..., :-1]
    # Summed from the other end, so that an empty side weighs exactly 0.
    right_w, right_s = (x[..., ::-1].cumsum(-1)[..., ::-1][..., 1:] for x in (weight, total))
    with np.errstate(divide="ignore", invalid="ignore"):
        all_w, all_s = left_w + right_w, left_s + right_s
        gain = (left_s ** 2 / left_w + right_s ** 2 / right_w - all_s ** 2 / all_w) / all_w
    gain = np.where((left_w > 0) & (right_w > 0), gain, -1.0).reshape(len(weight), -1)
    best, node = gain.argmax(1), np.arange(len(weight))
    sides = [x.reshape(len(weight), -1)[node, best] for x in (left_w, left_s, right_w, right_s)]
    return np.stack([gain[node, best], *np.divmod(best, weight.shape[-1] - 1), *sides, *by_node], 1)


def _find_splits(blocks: RDD, shuffled: bool, trees: dict[int, Tree], level: int, n_bins: dict[int, int]) -> dict[int, np.ndarray]:
    sums = blocks.mapPartitions(partial(_sums, trees=trees, level=level, n_bins=n_bins))
    if shuffled:
        sums = sums.reduceByKey(_added, len(trees))
    return dict(sums.mapValues(_splits).collect())


def _grow_trees(grown: tuple, rounds: range, settings: list[tuple]) -> tuple:
    """A block with all rows of its model after these rounds, and the model's number with the trees of the rounds."""
    block = grown[0]
    model, bins = block[:2]
    most, depth, rate, n_bins = settings[model]
    trees = []
    for number in rounds[:max(most - rounds.start, 0)]:
        tree = Tree(depth)
        at = tree.nodes_of(bins, 0)
        for level in range(depth):
            if not tree.grow(level, _splits(_block_sums(block, at, level, n_bins))):
                break
            at = tree.below(at, bins)
        block = _with_margin(block, (rate if number else 1.0) * tree.value[at])
        trees.append(tree)
    return block, (model, trees)


def _grow_in_blocks(blocks: RDD, models: list[Boosting]) -> list[list[Tree]]:
    """The trees of models that lie in one block each."""
    settings = [(m.settings.getMaxIter(), m.settings.getMaxDepth(), m.settings.getStepSize(), m.n_bins) for m in models]
    grown, state = [[] for _ in models], blocks.map(lambda block: (block, None))
    last = max(most for most, *_ in settings)
    for start in range(0, last, STORE_ROUNDS):
        rounds = range(start, min(start + STORE_ROUNDS, last))
        before, state = state, state.map(partial(_grow_trees, rounds=rounds, settings=settings)).persist(StorageLevel.MEMORY_AND_DISK)
        for model, trees in state.map(lambda grown: grown[1]).collect():
            grown[model] += trees
        before.unpersist()
    state.unpersist()
    blocks.unpersist()
    return grown


def grow(models: list[Boosting]) -> list[list[Tree]]:
    """The trees of each model, one per round."""
    spark = models[0].rows.sparkSession
    checkpoint_root(spark)
    packed, shuffled = [], False
    for i, m in enumerate(models):
        parts = max(-(-m.rows.count() // BLOCK_ROWS), 1)
        shuffled |= parts > 1
        # In a fixed order, so that equal rows give equal sums.
        laid_out = m.rows.repartition(parts, *m.bins).sortWithinPartitions(*m.bins, m.label)
        blocks = laid_out.mapInArrow(partial(_blocks, model=i, bins=m.bins, label=m.label, weight=m.weight, number=m.number), BLOCK)
        packed.append(blocks.rdd)
    # A union of tables could put the only partitions of several models into one task.
    state = spark.sparkContext.union(packed).map(_start).persist(StorageLevel.MEMORY_AND_DISK)
    if not shuffled:
        return _grow_in_blocks(state, models)
    rounds = [m.settings.getMaxIter() for m in models]
    n_bins = {i: m.n_bins for i, m in enumerate(models)}
    grown, before = [[] for _ in models], None
    for number in range(max(rounds)):
        trees = {i: Tree(m.settings.getMaxDepth()) for i, m in enumerate(models) if number < rounds[i]}
        growing = trees
        if number and number % STORE_ROUNDS == 0:
            state.checkpoint()
        for level in range(max(tree.depth for tree in trees.values())):
            found = _find_splits(state, shuffled, growing, level, n_bins)
            if before:
                before.unpersist()
                before = None
            growing = {i: growing[i] for i, splits in found.items() if growing[i].grow(level, splits) and level + 1 < growing[i].depth}
            if not growing:
                break
        for i, tree in trees.items():
            grown[i].append(tree)
        # The first tree counts in full, as in Spark's model.
        rates = {i: models[i].settings.getStepSize() if number else 1.0 for i in trees}
        before, state = state, state.map(partial(_add_tree, trees=trees, rates=rates)).persist(StorageLevel.MEMORY_AND_DISK)
    if before:
        before.unpersist()
    return grown


def _metadata(spark: SparkSession, kind: str, uid: str, params: dict, **more) -> str:
    return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                       "uid": uid, "paramMap": params, "defaultParamMap": {}, **more})


def as_spark_model(spark: SparkSession, trees: list[Tree], settings: GBTClassifier, n_features: int) -> GBTClassificationModel:
    """The trees as Spark's own model, by way of its stored form."""
    path = work_dir(spark, "boosted")
    params = {p.name: settings.getOrDefault(p) for p in settings.params if settings.isDefined(p)}
    about = _metadata(spark, "classification.GBTClassificationModel", settings.uid, params, numFeatures=n_features, numTrees=len(trees))
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    weights = [(i, _metadata(spark, "regression.DecisionTreeRegressionModel", f"{settings.uid}_{i}", {}),
                settings.getStepSize() if i else 1.0) for i in range(len(trees))]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [(i, node) for i, tree in enumerate(trees) for node in tree.stored()]
    spark.createDataFrame(nodes, NODES, verifySchema=False).coalesce(1).write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def fit(models: list[Boosting]) -> list[GBTClassificationModel]:
    """Fit all models together."""
    def spark_model(m: Boosting, trees: list[Tree]) -> GBTClassificationModel:
        return as_spark_model(m.rows.sparkSession, trees, m.settings, len(m.bins))

    with ThreadPoolExecutor(max_workers=STORED_TOGETHER) as pool:
        return list(pool.map(spark_model, models, grow(models)))
