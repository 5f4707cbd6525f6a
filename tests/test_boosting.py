"""Boosted trees: what partitions send, every row counted, nodes without a split."""

import numpy as np
import pytest

from candela.models import boosting
from candela.models.boosting import Tree


def whole_tree(bins, score, label, min_leaf, depth=boosting.DEPTH):
    """Leaf values found by plain recursion over the rows, from left to right."""
    sign = 2.0 * label - 1
    target = sign if score is None else 4 * sign / (1 + np.exp(2 * sign * score))

    def grow(rows, levels):
        if not levels:
            return [target[rows].mean()]
        best, n, total = None, len(rows), target[rows].sum()
        for column in bins:
            for end in range(255):
                left = column[rows] <= end
                if min(left.sum(), n - left.sum()) >= min_leaf:
                    a = target[rows][left].sum()
                    gain = a * a / left.sum() + (total - a) ** 2 / (n - left.sum()) - total ** 2 / n
                    if gain > (best[0] + 1e-6 if best else 1e-6):
                        best = gain, rows[left], rows[~left]
        if not best:
            return [total / n] * 2 ** levels
        return grow(best[1], levels - 1) + grow(best[2], levels - 1)
    return grow(np.arange(len(label)), depth)


@pytest.mark.parametrize("scored", [False, True])
def test_tree_equals_plain_recursion(spark, scored):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 12, (3, 900)).astype(np.uint8)
    label = (bins[0] + bins[1] + rng.integers(0, 8, 900) > 14).astype(np.uint8)
    score = rng.normal(size=900) if scored else None
    blocks = [(np.vstack([bins, label])[:, part], None if score is None else score[part])
              for part in np.split(np.arange(900), [10, 400])]
    tree = boosting.grow_tree(spark.sparkContext.parallelize(blocks, 3), min_leaf=40)
    assert tree.values == pytest.approx(whole_tree(bins, score, label, 40), abs=1e-5)


def test_partitions_send_no_more_for_more_rows():
    root = Tree(np.zeros(31, np.int64), np.full(31, 255), np.zeros(31), np.zeros(1))
    sent = []
    for n in (100, 60_000):
        rows = np.vstack([np.arange(n) % 200, np.arange(n) % 2]).astype(np.uint8)
        found, = boosting._histograms(root, 0, np.zeros(1, np.int64))([(rows, None), (rows, None)])
        assert found[0].sum() == 2 * n
        sent.append(found.nbytes)
    assert sent[0] == sent[1]


def test_few_partitions_whatever_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 10)
    used = []
    grow = boosting.grow_tree
    monkeypatch.setattr(boosting, "grow_tree", lambda state, leaf: used.append(state.getNumPartitions()) or grow(state, leaf))
    rows = spark.range(3000).selectExpr("double(id % 10) as x", "int(id % 10 > 4) as y")
    model = boosting.fit_boosted_trees(rows, ["x"], "y", 20, 2, 0.1)
    assert max(used) <= spark.sparkContext.defaultParallelism
    assert rows.withColumn("p", model.probability()).where("(p > 0.5) != (y = 1)").isEmpty()


def test_models_fitted_together_equal_single_ones_in_no_more_jobs(spark, monkeypatch):
    jobs = []
    summed = boosting._reduced
    monkeypatch.setattr(boosting, "_reduced", lambda *a: jobs.append(1) or summed(*a))
    rows = spark.range(4000).selectExpr("id", "double(id * 7919 % 101) as a", "double(id * 104729 % 97) as b").selectExpr(
        "id", "a", "b", "int(a + b / 3 + id % 7 > 70) as y").localCheckpoint()
    # The last one has too few rows for any split.
    sets = [boosting.TrainingSet(rows, ["a", "b"], 20), boosting.TrainingSet(rows.where("id < 900"), ["b"], 50),
            boosting.TrainingSet(rows.where("id < 30"), ["a"], 20)]
    together = boosting.fit_together(sets, "y", 3, 0.1)
    assert len(jobs) == 3 * boosting.DEPTH
    for s, model in zip(sets, together):
        alone = boosting.fit_boosted_trees(s.rows, s.features, "y", s.min_leaf, 3, 0.1)
        assert [t.values.tolist() for t in model.trees] == [t.values.tolist() for t in alone.trees]
        assert [t.tolist() for t in model.thresholds] == [t.tolist() for t in alone.thresholds]


def test_models_fitted_together_share_few_partitions(spark):
    sizes = [1000 * (m + 1) for m in range(9)]
    rows = spark.range(20_000).selectExpr("cast(string(id) as binary) as block")
    held = set()
    for m, (n, place) in enumerate(zip(sizes, boosting._places(sizes, 12))):
        held |= {(m, r.part) for r in rows.limit(n).select(place.alias("part")).distinct().collect()}
    assert {part for _, part in held} == set(range(12))
    # Every partition sends histograms of each model it holds: not 9 * 12.
    assert len(held) <= 9 + 12
