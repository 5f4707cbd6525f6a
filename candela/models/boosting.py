"""Boosted trees grown from histograms that Spark adds up over all training rows.

Each feature is cut into bins once, so that a training row takes one byte for each
feature. A level of a tree is one Spark job: every partition counts the rows and adds
up the residuals in the bins of its nodes. What partitions return depends on the number
of features and bins, not on that of rows. Of two sibling nodes only the smaller is
counted; the other is their parent less the smaller. Residuals are added as integers,
so a model doesn't depend on how its rows are partitioned.

Several models grow together: a level of all their trees is one job, so folds and
settings that are compared take no more jobs than a single model.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEPTH = 5                # at most 2^5 = 32 leaves per tree
BINS = 255
#: Rows that the bin edges are taken from, as many as MLlib takes; every row is binned and counted.
EDGE_ROWS = BINS * BINS
#: Rows in a block. Row counts and residuals of a block share the 53 exact bits of a double: 16 + 1 and 36.
BLOCK_ROWS = 1 << 16
RESIDUAL_STEPS = 1 << 20
RESIDUAL_LIMIT = 4.0     # residuals of the log loss lie between -4 and 4
COUNT_BITS = 37
ROWS_PER_PARTITION = 50_000
#: Rounds after which scores are computed anew from the binned rows, so that a lost block replays few steps.
REPLAYED_ROUNDS = 25
#: Partitions whose histograms the driver adds up itself; more are first added up in tasks.
DIRECT_PARTITIONS = 32
#: Training sets that are counted and cut into bins at the same time.
PARALLEL_SETS = 8
TREE_SCHEMA = ("tree int, features array<string>, split_features array<int>, bins array<int>, thresholds array<double>, "
               "gains array<double>, leaf_values array<double>")


@dataclass
class Tree:
    """A complete tree in heap order: node i has children 2i + 1 and 2i + 2. A node without a gain sends all rows left."""

    features: np.ndarray      # feature number of each inner node
    bins: np.ndarray          # rows up to this bin go left
    gains: np.ndarray         # by how much the split reduces the squared error
    values: np.ndarray        # of each leaf, from left to right

    def leaves(self, columns: np.ndarray, limits: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """The node of each row at ``depth``, counted from the left; ``columns`` holds one feature in each row."""
        limits = limits.astype(columns.dtype, copy=False)  # bytes are compared with bytes, many at a time

        def under(node: int, levels: int) -> np.ndarray | np.uint8:
            if not levels:
                return np.uint8(0)
            left = under(2 * node + 1, levels - 1)
            if not self.gains[node]:
                return left
            right = under(2 * node + 2, levels - 1) + np.uint8(2 ** (levels - 1))
            # Arithmetic on bytes, which wraps around, is much faster here than a choice for each row.
            return left + (columns[self.features[node]] > limits[node]).view(np.uint8) * (right - left)

        with np.errstate(over="ignore"):
            return np.broadcast_to(under(0, depth), columns.shape[1])


@dataclass
class BoostedTrees:
    """A fitted model: class 1 has the probability 1 / (1 + exp(-2 * sum of leaf values))."""

    features: list[str]
    trees: list[Tree]
    thresholds: list[np.ndarray]     # for each tree, the feature value that each node's bin ends at

    def probability(self) -> Column:
        trees, thresholds = self.trees, self.thresholds

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            values = _checked(np.array([c.to_numpy(np.float64, na_value=np.nan) for c in columns]))
            total = np.zeros(values.shape[1])
            for tree, limits in zip(trees, thresholds):
                total += tree.values[tree.leaves(values, limits)]
            return pd.Series(1 / (1 + np.exp(-2 * total)))

        return probability(*[F.col(f).cast("double") for f in self.features])

    def importances(self) -> np.ndarray:
        """Each feature's share in the reduction of the squared error."""
        total = sum(np.bincount(t.features, t.gains, len(self.features)) for t in self.trees)
        return total / (total.sum() or 1.0)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each tree."""
        rows = [(i, self.features, t.features.tolist(), t.bins.tolist(), limits.tolist(), t.gains.tolist(), t.values.tolist())
                for i, (t, limits) in enumerate(zip(self.trees, self.thresholds))]
        return spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> BoostedTrees:
        rows = table.orderBy("tree").collect()
        trees = [Tree(*(np.array(r[c]) for c in ("split_features", "bins", "gains", "leaf_values"))) for r in rows]
        return cls(rows[0].features, trees, [np.array(r.thresholds) for r in rows])


def _checked(values: np.ndarray) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError("features must not be null or NaN")
    return values


def bin_edges(train: DataFrame, features: Sequence[str], n: int, seed: int) -> list[np.ndarray]:
    """For each feature, the values at which its bins end, from rows that a hash of their columns picks."""
    picked = F.pmod(F.xxhash64(F.lit(seed), *train.columns), F.lit(max(1, n // EDGE_ROWS))) == 0
    sample = train.where(picked).select(*[F.col(f).cast("double") for f in features]).toArrow()
    edges = []
    for column in sample.columns:
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        if len(values) > BINS:
            ends = np.searchsorted(np.cumsum(counts), np.arange(1, BINS) * counts.sum() / BINS)
            values = values[np.unique(np.minimum(ends, len(values) - 2))]
        else:
            values = values[:-1]
        edges.append(values)
    return edges


def _binned(edges: list[np.ndarray]):
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            *columns, label = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            values = _checked(np.array(columns, np.float64))
            part = np.array([*(np.searchsorted(e, v) for e, v in zip(edges, values)), label], np.uint8)
            for piece in np.split(part, range(BLOCK_ROWS, part.shape[1], BLOCK_ROWS), axis=1):
                if rows + piece.shape[1] > BLOCK_ROWS:
                    yield _block(waiting)
                    waiting, rows = [], 0
                waiting.append(piece)
                rows += piece.shape[1]
        if rows:
            yield _block(waiting)
    return binned


def _block(parts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": pa.array([np.concatenate(parts, axis=1).tobytes()], pa.binary())})


def _residuals(label: np.ndarray, score: np.ndarray | None) -> np.ndarray:
    """What the next tree learns: the labels as -1 and 1, then the log loss's negative gradient."""
    sign = 2.0 * label - 1
    return sign if score is None else 4 * sign / (1 + np.exp(2 * sign * score))


def _histograms(tree: Tree, depth: int, slots: np.ndarray):
    """Row counts and residual steps by feature, slot and bin; ``slots`` gives each node's slot, -1 for none."""
    used = int(slots.max()) + 1

    def histograms(blocks: Iterator[tuple[np.ndarray, np.ndarray | None]]) -> Iterator[np.ndarray]:
        total = None
        for rows, score in blocks:
            bins, label = rows[:-1], rows[-1]
            if total is None:
                total = np.zeros((2, len(bins), used * 256), np.int64)
            slot = slots[tree.leaves(bins, tree.bins, depth)]
            if depth:
                at = np.flatnonzero(slot >= 0)
                bins, label, slot = [column[at] for column in bins], label[at], slot[at]
                score = None if score is None else score[at]
            steps = np.rint((_residuals(label, score) + RESIDUAL_LIMIT) * (RESIDUAL_STEPS / (2 * RESIDUAL_LIMIT)))
            steps += 1 << COUNT_BITS
            first = slot * 256
            for f, column in enumerate(bins):
                both = np.bincount(first + column, steps, used * 256).astype(np.int64)
                total[0, f] += both >> COUNT_BITS
                total[1, f] += both & ((1 << COUNT_BITS) - 1)
        if total is not None:
            yield total
    return histograms


def _summed(state: RDD, tree: Tree, depth: int, slots: np.ndarray) -> np.ndarray:
    """Histograms over all rows: (count or residual steps, node, feature, bin)."""
    return _by_node(_reduced(state.mapPartitions(_histograms(tree, depth, slots)), np.add))


def _reduced(parts: RDD, add: Callable):
    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= DIRECT_PARTITIONS else 2)


def _by_node(total: np.ndarray) -> np.ndarray:
    return total.reshape(2, total.shape[1], -1, 256).transpose(0, 2, 1, 3)


def _summed_together(state: RDD, wanted: dict[int, tuple[Tree, int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each model in ``wanted``, the histograms over its rows; blocks of ``state`` end with their model's number."""
    def merged(one: dict[int, np.ndarray], two: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return one | {m: one[m] + total if m in one else total for m, total in two.items()}

    def histograms(blocks: Iterator[tuple[np.ndarray, np.ndarray | None, int]]) -> Iterator[dict[int, np.ndarray]]:
        total: dict[int, np.ndarray] = {}
        for rows, score, model in blocks:
            if model in wanted:
                for found in _histograms(*wanted[model])([(rows, score)]):
                    total = merged(total, {model: found})
        yield total

    return {m: _by_node(total) for m, total in _reduced(state.mapPartitions(histograms), merged).items()}


def grow_tree(state: RDD, min_leaf: int) -> Tree:
    """One tree on the residuals of all rows, a level at a time."""
    levels = _levels(min_leaf)
    wanted = next(levels)
    while True:
        try:
            wanted = levels.send(_summed(state, *wanted))
        except StopIteration as grown:
            return grown.value


def grow_trees(state: RDD, min_leaves: Sequence[int]) -> list[Tree]:
    """One tree for each model, as :func:`grow_tree` grows it."""
    levels = [_levels(min_leaf) for min_leaf in min_leaves]
    wanted, trees = {m: next(steps) for m, steps in enumerate(levels)}, {}
    while wanted:
        for m, found in _summed_together(state, wanted).items():
            try:
                wanted[m] = levels[m].send(found)
            except StopIteration as grown:
                trees[m] = grown.value
                del wanted[m]
    return [trees[m] for m in range(len(levels))]


def _levels(min_leaf: int) -> Generator[tuple[Tree, int, np.ndarray], np.ndarray, Tree]:
    """Grows a tree: yields what :func:`_summed` takes for each level and is sent the histograms."""
    inner = 2 ** DEPTH - 1
    tree = Tree(np.zeros(inner, np.int64), np.full(inner, 255), np.zeros(inner), np.zeros(1))
    found = yield tree, 0, np.zeros(1, np.int64)
    for depth in range(DEPTH):
        nodes = np.arange(2 ** depth)
        rows = found[0].cumsum(-1)
        sums = found[1].cumsum(-1) * (2 * RESIDUAL_LIMIT / RESIDUAL_STEPS) - RESIDUAL_LIMIT * rows
        n, total = rows[:, :1, -1:], sums[:, :1, -1:]
        allowed = (rows >= max(1, min_leaf)) & (n - rows >= max(1, min_leaf))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, sums ** 2 / rows + (total - sums) ** 2 / (n - rows) - total ** 2 / n, 0.0)
        best = gain.reshape(len(nodes), -1).argmax(1)
        feature, end = best // 256, best % 256
        gain, left, left_sum = (a[nodes, feature, end] for a in (gain, rows, sums))
        n, total = n.ravel(), total.ravel()
        split = gain > 1e-9 * n
        at = 2 ** depth - 1 + nodes[split]
        tree.features[at], tree.bins[at], tree.gains[at] = feature[split], end[split], gain[split]
        if not depth:
            tree.values = total / n
        values = np.repeat(tree.values, 2)
        values[::2][split] = left_sum[split] / left[split]
        values[1::2][split] = (total - left_sum)[split] / (n - left)[split]
        tree.values = values
        if depth + 1 < DEPTH:
            parents = nodes[split]
            smaller = 2 * parents + (2 * left > n)[split]
            children = np.zeros((2, 2 * len(nodes), *found.shape[2:]), np.int64)
            if len(parents):
                slots = np.full(2 * len(nodes), -1)
                slots[smaller] = np.arange(len(parents))
                children[:, smaller] = yield tree, depth + 1, slots
                children[:, smaller ^ 1] = found[:, parents] - children[:, smaller]
            found = children
    return tree


def _added(trees: list[list[Tree]]):
    """Adds the trees' values to the scores; ``trees`` has a list for each round, with one tree for each model."""
    def added(block: tuple) -> tuple:
        rows, score, *model = block
        score = np.zeros(rows.shape[1]) if score is None else score
        for grown in trees:
            tree = grown[model[0] if model else 0]
            score = score + tree.values[tree.leaves(rows[:-1], tree.bins)]
        return rows, score, *model
    return added


def _boosted(binned: RDD, grow: Callable[[RDD], list[Tree]], rounds: int, learning_rate: float) -> list[list[Tree]]:
    """For each round, the tree that every model adds."""
    binned.persist(StorageLevel.DISK_ONLY)
    state, before, trees = binned, None, []
    try:
        for i in range(rounds):
            grown = grow(state)
            if before:
                before.unpersist()
            if i:
                for tree in grown:
                    tree.values = tree.values * learning_rate
            trees.append(grown)
            anew = not i % REPLAYED_ROUNDS
            # Computed and kept by the next tree's first job.
            later = (binned if anew else state).map(_added(list(trees) if anew else [grown]))
            before, state = (state if i else None), later.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in (before, state, binned):
            if kept:
                kept.unpersist()
    return trees


@dataclass
class TrainingSet:
    """What one model learns from."""

    rows: DataFrame
    features: Sequence[str]
    min_leaf: int
    seed: int = 0

    def cut(self, label: str) -> tuple[int, list[np.ndarray], DataFrame]:
        """The number of rows, the bin edges and the rows in blocks of bin numbers."""
        n = self.rows.count()
        if not n:
            raise ValueError("the training split is empty")
        edges = bin_edges(self.rows, self.features, n, self.seed)
        columns = self.rows.select(*[F.col(f).cast("double") for f in self.features], F.col(label).cast("int"))
        return n, edges, columns.mapInArrow(_binned(edges), "block binary")


def _partitions(n: int, spark: SparkSession) -> int:
    return min(-(-n // ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism)


def _places(sizes: Sequence[int], parts: int) -> list[Column]:
    """For each model, the partition of a block.

    Models lie one behind the other over partitions of equal size. So most partitions hold rows of one or two
    models, and send the histograms of these only.
    """
    ends = np.cumsum(sizes) * (parts / sum(sizes))
    within = F.crc32("block") / F.lit(float(1 << 32))
    return [F.least(F.floor(F.lit(float(end - n)) + within * F.lit(float(n))), F.lit(parts - 1)).cast("int")
            for end, n in zip(ends, np.diff(ends, prepend=0.0))]


def _model(features: Sequence[str], edges: list[np.ndarray], trees: list[Tree]) -> BoostedTrees:
    ends = [np.append(e, np.full(256 - len(e), np.inf)) for e in edges]
    return BoostedTrees(list(features), trees,
                        [np.array([ends[f][b] for f, b in zip(t.features, t.bins)]) for t in trees])


def fit_boosted_trees(train: DataFrame, features: Sequence[str], label: str, min_leaf: int, rounds: int,
                      learning_rate: float, seed: int = 0) -> BoostedTrees:
    """Fit ``rounds`` trees on all rows of ``train``; raises ValueError when it is empty."""
    n, edges, blocks = TrainingSet(train, features, min_leaf, seed).cut(label)
    width = len(features) + 1
    binned = (blocks.repartition(_partitions(n, train.sparkSession)).rdd
              .map(lambda r: (np.frombuffer(r.block, np.uint8).reshape(width, -1), None)))
    trees = _boosted(binned, lambda state: [grow_tree(state, min_leaf)], rounds, learning_rate)
    return _model(features, edges, [grown[0] for grown in trees])


def fit_together(sets: Sequence[TrainingSet], label: str, rounds: int, learning_rate: float) -> list[BoostedTrees]:
    """The models that :func:`fit_boosted_trees` fits on each of ``sets``, grown in the same jobs."""
    if not sets:
        return []
    with ThreadPoolExecutor(PARALLEL_SETS) as pool:
        sizes, edges, blocks = zip(*pool.map(lambda s: s.cut(label), sets))
    parts = _partitions(sum(sizes), blocks[0].sparkSession)
    every = reduce(DataFrame.union, [b.select("block", F.lit(m).alias("model"), place.alias("part"))
                                     for m, (b, place) in enumerate(zip(blocks, _places(sizes, parts)))])
    widths = [len(s.features) + 1 for s in sets]
    binned = (every.repartitionById(parts, "part").rdd
              .map(lambda r: (np.frombuffer(r.block, np.uint8).reshape(widths[r.model], -1), None, r.model)))
    trees = _boosted(binned, lambda state: grow_trees(state, [s.min_leaf for s in sets]), rounds, learning_rate)
    return [_model(s.features, edges[m], [grown[m] for grown in trees]) for m, s in enumerate(sets)]
