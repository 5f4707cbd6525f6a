"""Hard negatives: rows of another label that score almost as well as an anchor's own kind.

A positive is one of the best-scoring rows of the anchor's label. Its negatives are
the best rows of other labels whose score lies in a window below the positive's.

Rows are dealt to blocks, and each block is searched through a tree of hyperplanes: a
node has several split points, every row belongs to the nearest, and each split
point keeps the range of its distances to the rows of every sibling. A window of
scores is a ring of distances around the anchor. A subtree that some split point's
range keeps out of the ring is never entered. Leaves are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tables import stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of the positive's.
PERCENT = (30, 90)
#: Rows and anchors of one search task.
ROWS = 16384
ANCHORS = 4096
SPLITS = 8
LEAF = 256
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A leaf with its row numbers, or split points with a child each and the ranges of distances to the children's rows."""

    rows: np.ndarray
    points: np.ndarray | None = None
    least: np.ndarray | None = None
    most: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def grown(points: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over `points[rows]`. Rows that no split tells apart stay one leaf."""
    if len(rows) <= LEAF:
        return Node(rows)
    chosen = points[rows[np.linspace(0, len(rows) - 1, SPLITS).astype(int)]]
    away = distances(points[rows], chosen)
    owner = away.argmin(axis=1)
    parts = [np.flatnonzero(owner == i) for i in range(SPLITS)]
    parts = [p for p in parts if len(p)]
    if len(parts) < 2:
        return Node(rows)
    return Node(rows, chosen, np.stack([away[p].min(axis=0) for p in parts], axis=1),
                np.stack([away[p].max(axis=0) for p in parts], axis=1), [grown(points, rows[p]) for p in parts])


class Search:
    """The k best rows of each anchor, by score and then smaller id, among those it wants within its window of scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, k: int):
        self.ids, self.labels, self.weights, self.k = ids, labels, weights, k
        lengths = (weights * weights).sum(axis=1)
        self.longest = lengths.max(initial=0)
        # One more component gives all rows the same length, so that a higher score is a smaller distance.
        self.points = np.c_[weights, np.sqrt(self.longest - lengths)]
        self.root = grown(self.points, np.arange(len(ids)))
        self.scored = 0

    def best(self, own: np.ndarray, labels: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray,
             same: bool) -> tuple[np.ndarray, np.ndarray]:
        """(anchors x k) ids and scores, best first; a score of _NONE where there are fewer."""
        self.own, self.of, self.asked, self.high, self.same = own, labels, weights, high, same
        self.low = low.copy()
        self.centres = np.c_[weights, np.zeros(len(weights))]
        self.reach = (weights * weights).sum(axis=1) + self.longest
        self.found = np.zeros((len(own), self.k), np.int64)
        self.scores = np.full((len(own), self.k), _NONE)
        self._enter(self.root, np.flatnonzero(low <= high))
        return self.found, self.scores

    def _ring(self, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest distance at which a row can still be wanted; the margin covers rounding."""
        near, far = (np.sqrt(np.maximum(self.reach[who] - 2.0 * s[who], 0)) for s in (self.high, self.low))
        margin = 1e-6 * np.sqrt(self.reach[who]) + 1e-3
        return near - margin, far + margin

    def _enter(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.points is None:
            self._score(node.rows, who)
            return
        away = distances(self.centres[who], node.points)[:, :, None]
        # By each split point's range, how near and how far a child's rows can be.
        nearest = np.maximum(node.least - away, away - node.most).max(axis=1)
        farthest = (away + node.most).min(axis=1)
        for child in np.argsort(nearest.mean(axis=0), kind="stable"):
            near, far = self._ring(who)
            self._enter(node.children[child], who[(nearest[:, child] <= far) & (farthest[:, child] >= near)])

    def _score(self, rows: np.ndarray, who: np.ndarray) -> None:
        self.scored += len(rows) * len(who)
        scores = self.asked[who] @ self.weights[rows].T
        wanted = ((self.labels[rows] == self.of[who, None]) == self.same) & (self.ids[rows] != self.own[who, None])
        wanted &= (scores >= self.low[who, None]) & (scores <= self.high[who, None])
        some = np.flatnonzero(wanted.any(axis=1))
        who = who[some]
        scores = np.where(wanted[some], scores[some], _NONE).astype(np.int64)
        scores = np.c_[self.scores[who], scores]
        ids = np.c_[self.found[who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))]
        order = np.lexsort((ids, -scores.astype(float)), axis=1)[:, :self.k]
        self.scores[who] = np.take_along_axis(scores, order, 1)
        self.found[who] = np.take_along_axis(ids, order, 1)
        # With k rows found, a worse score is no longer of use.
        self.low[who] = np.maximum(self.low[who], self.scores[who, -1].astype(float))


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The weights of each table as rows of one width; components that a vector lacks are 0."""
    vectors = [t["weights"].to_pylist() for t in tables]
    width = max(len(v) for t in vectors for v in t)
    out = [np.zeros((len(t), width)) for t in vectors]
    for t, m in zip(vectors, out):
        for i, v in enumerate(t):
            m[i, :len(v)] = v
    return out


def _searched(k: int, same: bool, percent: tuple[int, int]):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = np.zeros((0, 4), np.int64)
        if len(anchors) and len(rows):
            asked, weights = _matrices(anchors, rows)
            search = Search(rows["id"].to_numpy(), rows["label"].to_numpy(), weights, k)
            size = len(anchors)
            low, high = np.full(size, -np.inf), np.full(size, np.inf)
            positive, score = anchors["positive_id"].to_numpy(), anchors["positive_score"].to_numpy()
            if not same:
                low, high = -(-percent[0] * score // 100).astype(float), (percent[1] * score // 100).astype(float)
            own = anchors["id"].to_numpy()
            ids, scores = search.best(own, anchors["label"].to_numpy(), asked, low, high, same)
            who, at = np.nonzero(scores != _NONE)
            found = np.c_[own[who], positive[who], ids[who, at], scores[who, at]]
        return pa.table({c: pa.array(found[:, i]) for i, c in enumerate(["anchor", "positive", "found", "score"])})
    return run


def _best(rows: DataFrame, anchors: DataFrame, k: int, same: bool, percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """(anchor, positive, found, score, rank): for each row of `anchors` the k best of `rows`. Every block of
    anchors meets every block of rows in a task of its own that returns at most k rows an anchor."""
    row_blocks, anchor_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, ROWS), (anchors, ANCHORS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = anchors.withColumn("i", own(anchor_blocks)).withColumn("j", every(row_blocks))
    searched = rows.withColumn("j", own(row_blocks)).withColumn("i", every(anchor_blocks))
    found = (asked.groupBy("i", "j").cogroup(searched.groupBy("i", "j"))
             .applyInArrow(_searched(k, same, percent), "anchor long, positive long, found long, score long"))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor (id) in `vectors`.

    `vectors` holds id, label and weights, arrays of integers; a score is their inner
    product, to which components that one side lacks add nothing, and must stay below 2**53. An anchor's positives are the `positives` best other
    rows of its label; of the other labels' rows whose score is within `percent` of a positive's, the
    `negatives` best are returned. Ties go to the smaller id. Positives with a score
    below 0 have no window and thus no negatives. Rows with a null take no part. Of rows that
    repeat an id only the one with the greatest label and weights counts. An empty table gives an empty one.
    """
    whole = (vectors.select(F.col("id").cast("long"), "label", "weights").dropna().groupBy("id")
             .agg(F.max(F.struct(F.col("label").cast("long").alias("label"), "weights")).alias("_row"))
             .select("id", "_row.label", "_row.weights"))
    rows = stored(whole, "vectors")
    asked = stored(rows.join(anchors.select("id").distinct(), "id", "left_semi"), "anchors")
    none = F.lit(0).cast("long")
    close = stored(_best(rows, asked.withColumns({"positive_id": none, "positive_score": none}), positives, True)
                   .select(F.col("anchor").alias("id"), F.col("found").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")
    found = _best(rows, asked.join(close.filter("positive_score >= 0"), "id"), negatives, False, percent)
    return (found.join(close, (F.col("anchor") == F.col("id")) & (F.col("positive") == F.col("positive_id")))
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
