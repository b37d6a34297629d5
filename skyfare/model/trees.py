"""A random forest over numbers and categories that tries every feature at every split.

A category stands for as many yes-or-no features as it has values, thousands for
routes.  They are never laid out: within a node, rows sorted by category give the
sums of each value, and what is left of the node's total is the rows without it.
So the work of a split follows the rows, not the number of routes.

Trees grow independently of each other.  Spark deals them out in groups; each
group gets its own random sample of the training rows, all of them up to
``sampleRows``, and each tree draws its bootstrap sample from that.  So a task's
memory is bounded however long the table is, and the whole forest still sees up
to that many rows per group.  As long as all rows fit in a sample, the trees
depend on the rows and the seed alone, not on the cluster.

Since a tree splits from the root down, the first trees of a forest, cut at some
depth, are a smaller forest.  One growth therefore scores a whole grid of tree
counts and depths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most trees of a group, and rows that a group's sample has at most by default.
GROUP_TREES, SAMPLE_ROWS = 16, 200_000
TREE_SCHEMA = "tree int, depth int, feature array<int>, threshold array<double>, left array<int>, value array<double>"


class Nodes(NamedTuple):
    """Nodes of one or more trees, level by level.

    A row goes to ``left`` when its feature is at most the threshold, or equals
    it for a category, else to the node after ``left``.  A leaf leads to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray  #: mean label of the node's rows


class Coded(NamedTuple):
    """Columns as positions in one list of their distinct values: column by column, each in ascending order."""

    codes: np.ndarray  #: columns x rows
    values: np.ndarray
    column: np.ndarray  #: the column that each value belongs to

    @property
    def bits(self) -> int:
        """Bits that hold any position in the list."""
        return len(self.values).bit_length()


def coded(x: np.ndarray) -> Coded:
    """Number the distinct values of all columns."""
    values, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
    sizes = np.array([len(found) for found in values])
    codes = np.stack(codes) + (np.cumsum(sizes) - sizes)[:, None]
    return Coded(codes.astype(np.int32), np.concatenate(values), np.repeat(np.arange(len(sizes)), sizes))


class Sums(NamedTuple):
    """Weight and label of the rows of each node and value, by node, then value."""

    key: np.ndarray  #: node, and in the low bits the position of the value
    both: np.ndarray  #: weight as the real part and label as the imaginary one, so that one pass adds up both


def _summed(key: np.ndarray, bins: int, both: np.ndarray) -> Sums:
    """Sums of these rows x columns of keys below ``bins``; ``both`` has weight and label of the rows."""
    rows, width = key.shape
    if bins <= key.size:
        total, weight, label = np.zeros(bins, complex), both.real.copy(), both.imag.copy()
        for column in key.T.astype(np.int64, copy=False):
            total.real += np.bincount(column, weight, bins)
            total.imag += np.bincount(column, label, bins)
        found = np.flatnonzero(total.real)
        return Sums(found, total[found])
    # The row in the low bits keeps equal keys in a fixed order, and so the last digits of their sums.
    bits = rows.bit_length()
    packed = (key.T << bits | np.arange(rows)).ravel()
    packed.sort()
    key, row = packed >> bits, packed & ((1 << bits) - 1)
    first = np.flatnonzero(np.append(rows > 0, key[1:] != key[:-1]))
    if not len(first):
        return Sums(key, both)
    return Sums(key[first], np.add.reduceat(both[row], first))


def _best_splits(sums: Sums, size: np.ndarray, columns: Coded, total: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, value and threshold of the best split of each node; ``size`` counts its sums."""
    value, start = sums.key & ((1 << columns.bits) - 1), np.cumsum(size) - size
    # Values of numbers up to one of them are on its side; a category is alone on its side.
    number = np.flatnonzero(value < np.searchsorted(columns.column, numbers))
    column = columns.column[value[number]]
    begins = np.diff(column, prepend=-1) != 0
    if numbers:
        begins[np.searchsorted(number, start)] = True
    first = np.flatnonzero(begins)
    runs = np.diff(first, append=len(number))
    upto, side = np.cumsum(sums.both[number]), sums.both.copy()
    side[number] = upto - np.repeat(np.append(0, upto)[first], runs)
    other = np.repeat(total, size) - side
    whole = other.real <= 0
    other.real[whole] = 1
    score = side.imag**2 / side.real + other.imag**2 / other.real
    score[whole] = -np.inf
    best = np.maximum.reduceat(score, start)
    # Of equally good splits the first counts, whatever the last digits of their sums are.
    hit = np.flatnonzero(score >= np.repeat(best - 1e-12 * np.abs(best), size))
    hit = hit[np.searchsorted(hit, start)]
    at, after = columns.values[value[hit]], columns.values[value[np.minimum(hit + 1, len(value) - 1)]]
    return best, value[hit], np.where(columns.column[value[hit]] < numbers, (at + after) / 2, at)


def _blocks(order: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions that put neighbouring blocks of these sizes in another order."""
    start, size = (np.cumsum(size) - size)[order], size[order]
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def grow_tree(x: np.ndarray | Coded, label: np.ndarray, weight: np.ndarray, numbers: int, max_depth: int, min_rows: int) -> Nodes:
    """Grow one tree, a level at a time.

    The first ``numbers`` columns of ``x`` are numbers, the others categories.
    Nodes with fewer than ``min_rows`` rows are leaves.

    Most splits take few rows out of a large node.  Only the smaller side is
    summed up again; the other side is what remains of the node's sums.  Rows and
    sums are kept node by node, so whole blocks move and nothing is sorted again.
    """
    columns = x if isinstance(x, Coded) else coded(x)
    bits = columns.bits
    row = np.flatnonzero(weight)
    # All positions are valid; "clip" only spares numpy its slower check of them.
    codes, both = columns.codes.take(row, axis=1, mode="clip"), weight[row] * (1 + 1j * label[row])
    row, levels, start = np.arange(len(row)), [], 0
    sums = _summed(codes.T, 1 << bits, both)
    # Rows and sums of each node.  Only nodes that may be split have sums.
    rows, size = np.array([len(row)]), np.array([len(sums.key) if len(row) >= min_rows and max_depth else 0])
    while True:
        count = len(rows)
        total = np.add.reduceat(both[row], np.cumsum(rows) - rows)
        feature, threshold, cut = np.zeros(count, np.int32), np.full(count, np.inf), np.zeros(count, np.int32)
        splits = np.zeros(count, bool)
        if len(owner := np.flatnonzero(size)):
            whole = total[owner]
            score, value, at = _best_splits(sums, size[owner], columns, whole, numbers)
            better = score > whole.imag**2 / whole.real * (1 + 1e-12) + 1e-9
            owner, value = owner[better], value[better]
            feature[owner], threshold[owner], cut[owner], splits[owner] = columns.column[value], at[better], value, True
        parents = np.flatnonzero(splits)
        left = np.arange(start, start + count)
        left[parents] = start + count + 2 * np.arange(len(parents))
        levels.append(Nodes(feature, threshold, left, total.imag / total.real))
        if not len(parents):
            return Nodes(*map(np.concatenate, zip(*levels)))
        start += count

        # Values of a number up to the cut go left, of a category the cut alone.
        if len(parents) < count:
            row = row[np.repeat(splits, rows)]
        rows, feature, cut = rows[parents], feature[parents], cut[parents]
        found = codes.ravel()[np.repeat(feature * codes.shape[1], rows) + row]
        is_left = (found <= np.repeat(cut, rows)) & (found >= np.repeat(np.where(feature < numbers, 0, cut), rows))
        lefts = np.add.reduceat(is_left, np.cumsum(rows) - rows, dtype=np.int64)
        left_is_smaller = 2 * lefts <= rows
        smaller = np.where(left_is_smaller, lefts, rows - lefts)
        moves = is_left == np.repeat(left_is_smaller, rows)
        few, rest = row[np.flatnonzero(moves)], row[np.flatnonzero(~moves)]
        # The larger sides and then the smaller ones, put in the order of the tree.
        pairs = 2 * np.arange(len(parents))
        order = np.argsort(np.append(pairs + left_is_smaller, pairs + ~left_is_smaller))
        rows = np.append(rows - smaller, smaller)
        row, goes_on = np.append(rest, few)[_blocks(order, rows)], (rows >= min_rows) & (len(levels) < max_depth)

        if len(levels) == max_depth:
            few, smaller = few[:0], 0 * smaller
        key = np.repeat(np.arange(len(parents)) << bits, smaller) | codes.take(few, axis=1, mode="clip")
        taken = _summed(key.T, 2 * len(parents) << bits, both[few])
        owner, value = taken.key >> bits, taken.key & ((1 << bits) - 1)
        known = np.repeat(np.arange(count) << bits, size) | sums.key & ((1 << bits) - 1)
        at = np.searchsorted(known, parents[owner] << bits | value)
        sums.both[at] -= taken.both
        larger = np.zeros(count, bool)
        larger[parents] = goes_on[: len(parents)]
        kept = np.flatnonzero(np.repeat(larger, size) & (sums.both.real > 0))
        more = np.flatnonzero(goes_on[len(parents) :][owner])
        ends = np.cumsum(size)[parents]
        left_over = np.searchsorted(kept, ends) - np.searchsorted(kept, ends - size[parents])
        size = np.append(left_over, np.bincount(owner[more], minlength=len(parents)))
        chosen = np.append(kept, len(known) + more)[_blocks(order, size)]
        sums = Sums(*(np.append(*both)[chosen] for both in zip(sums, taken)))
        rows, size = rows[order], size[order]


def depth_of(nodes: Nodes) -> int:
    """Levels below the root."""
    depth, here = 0, np.array([0])
    while len(here := here[nodes.left[here] != here]):
        here = np.concatenate([nodes.left[here], nodes.left[here] + 1])
        depth += 1
    return depth


class Forest(NamedTuple):
    """Trees joined to one table of nodes."""

    nodes: Nodes
    root: np.ndarray
    numbers: int
    depth: int

    def predict(self, x: np.ndarray, tree_counts: Sequence[int], depths: Sequence[int]) -> np.ndarray:
        """Mean value of the first trees, cut at each depth: rows x tree counts x depths."""
        result, total = np.empty((len(x), len(tree_counts), len(depths))), np.zeros((len(depths), len(x)))
        feature, threshold, left, value = self.nodes
        # A row goes left from the lowest to the highest value, which are the same for a category.
        lowest = np.where((feature < self.numbers) | np.isinf(threshold), -np.inf, threshold)
        x, first = np.ascontiguousarray(x), np.arange(len(x)) * x.shape[1]
        # One tree after the other, so that its nodes stay in the processor's cache.
        for tree, root in enumerate(self.root[: max(tree_counts)], 1):
            at = np.full(len(x), root)
            for depth in range(max(depths) + 1):
                if depth in depths:
                    total[list(depths).index(depth)] += value[at]
                if depth < self.depth:
                    found = x.ravel()[first + feature[at]]
                    at = left[at] + ((found > threshold[at]) | (found < lowest[at]))
            if tree in tree_counts:
                result[:, list(tree_counts).index(tree)] = total.T / tree
        return result


class _ForestParams(HasLabelCol, HasPredictionCol, HasSeed):
    numberCols = Param(Params._dummy(), "numberCols", "columns of numbers", typeConverter=TypeConverters.toListString)
    categoryCols = Param(Params._dummy(), "categoryCols", "columns of category positions", typeConverter=TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most levels below the root", typeConverter=TypeConverters.toInt)
    treeDepths = Param(Params._dummy(), "treeDepths", "most levels of each single tree, if they differ", typeConverter=TypeConverters.toListInt)
    minRows = Param(Params._dummy(), "minRows", "fewest rows of a node that is split", typeConverter=TypeConverters.toInt)
    sampleRows = Param(Params._dummy(), "sampleRows", "most rows in the sample of a group of trees", typeConverter=TypeConverters.toInt)

    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def inputs(self) -> list[str]:
        return self.getOrDefault(self.numberCols) + self.getOrDefault(self.categoryCols)


class CategoryForest(Estimator, _ForestParams):
    """Random forest regression on numbers and categories."""

    @keyword_only
    def __init__(self, *, numberCols, categoryCols, labelCol="label", predictionCol="prediction", numTrees=100, maxDepth=16,
                 treeDepths=(), minRows=23, sampleRows=SAMPLE_ROWS, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(predictionCol="prediction", labelCol="label", numTrees=100, maxDepth=16, treeDepths=[], minRows=23, sampleRows=SAMPLE_ROWS, seed=42)

    def _fit(self, dataset: DataFrame) -> "CategoryForestModel":
        numbers, trees, seed = len(self.getOrDefault(self.numberCols)), self.getNumTrees(), self.getSeed()
        min_rows = self.getOrDefault(self.minRows)
        depths = self.getOrDefault(self.treeDepths) or [self.getMaxDepth()] * trees
        columns = [F.col(c).cast("double") for c in [*self.inputs(), self.getLabelCol()]]
        rows = dataset.select(F.array(*columns).alias("row")).where(F.element_at("row", -1).isNotNull())
        total = rows.count()
        if not total:
            raise ValueError("no rows to fit")
        groups = min(trees, max(-(-trees // GROUP_TREES), dataset.sparkSession.sparkContext.defaultParallelism))
        share = min(1.0, self.getOrDefault(self.sampleRows) / total)
        # Sums in another order change the last digits of standardized numbers; they must not change the samples.
        steady = F.transform("row", lambda number: F.round(number, 6))
        placed = rows.select("row", F.xxhash64(steady, F.lit(seed)).alias("place"))
        dealt = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        if share < 1:
            dealt = dealt.where(F.pmod(F.xxhash64("place", "group"), F.lit(1 << 32)) < int(share * (1 << 32)))

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = [batch for batch in batches if len(batch)]
            if not filled:
                return
            part = pa.Table.from_batches(filled)
            group = part.column("group")[0].as_py()
            table = part.sort_by("place").column("row").combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            columns, grown = coded(table[:, :-1]), []
            for tree in range(group, trees, groups):
                weight = np.random.default_rng([seed & 0xFFFFFFFF, tree]).poisson(1.0, len(table))
                weight[0] += not weight.any()
                nodes = grow_tree(columns, table[:, -1], weight, numbers, depths[tree], min_rows)
                grown.append({"tree": tree, "depth": depth_of(nodes), **{k: v.tolist() for k, v in nodes._asdict().items()}})
            yield from pa.Table.from_pylist(grown, part_schema).to_batches()

        ints, doubles = pa.list_(pa.int32()), pa.list_(pa.float64())
        part_schema = pa.schema([("tree", pa.int32()), ("depth", pa.int32()), ("feature", ints), ("threshold", doubles), ("left", ints), ("value", doubles)])
        # Every group is one partition, so that Spark does not grow several of them one after the other.
        grown = dealt.repartitionById(groups, "group").mapInArrow(grow, TREE_SCHEMA)
        return self._copyValues(CategoryForestModel(grown.toArrow().sort_by("tree")))


class CategoryForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """A grown forest; ``trees`` has one row per tree with its nodes."""

    def __init__(self, trees: pa.Table | None = None):
        super().__init__()
        self.trees = trees

    def forest(self) -> Forest:
        """All trees as one table of nodes."""
        lists = [self.trees.column(name).combine_chunks() for name in Nodes._fields]
        sizes = lists[0].value_lengths().to_numpy()
        root = np.cumsum(sizes) - sizes
        nodes = Nodes(*(column.flatten().to_numpy() for column in lists))
        nodes = nodes._replace(left=nodes.left + np.repeat(root, sizes))
        return Forest(nodes, root, len(self.getOrDefault(self.numberCols)), max(self.trees.column("depth").to_pylist()))

    def predictions(self, tree_counts: Sequence[int], depths: Sequence[int], rows: DataFrame):
        """Column with the predictions of smaller forests, depths varying fastest."""
        shared = rows.sparkSession.sparkContext.broadcast(self.forest())

        @F.pandas_udf("array<double>")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = np.stack(batch) if len(batch) else np.empty((0, 1))
                yield pd.Series(list(shared.value.predict(x, tree_counts, depths).reshape(len(x), -1)))

        return predict(F.array(*(F.col(c).cast("double") for c in self.inputs())))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        whole = self.predictions([self.trees.num_rows], [self.getMaxDepth()], dataset)
        return dataset.withColumn(self.getPredictionCol(), whole[0])

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: CategoryForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.createDataFrame(self.model.trees, TREE_SCHEMA).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> CategoryForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = CategoryForestModel(self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").toArrow().sort_by("tree"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
