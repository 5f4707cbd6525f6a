"""Hard negatives against a plain search over all rows."""

import numpy as np

from candela.llm import hard_negatives as mining


def plain(rows, anchors, positives, negatives, percent):
    out = set()
    for a, label, x in (r for r in rows if r[0] in anchors):
        score = {i: int(np.dot(x, y)) for i, _, y in rows}
        ranked = sorted((r for r in rows if r[0] != a), key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in ranked if r[1] == label][:positives]:
            near = [r[0] for r in ranked if r[1] != label
                    and percent[0] * score[p] <= 100 * score[r[0]] <= percent[1] * score[p]][:negatives]
            out |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near)}
    return out


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    # Small blocks and leaves, so that several trees of several levels are searched.
    monkeypatch.setattr(mining, "ROWS", 150)
    monkeypatch.setattr(mining, "ANCHORS", 20)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-6, 7, 4).tolist()) for i in range(500)]
    df = spark.createDataFrame([*rows, (900, None, [1, 1, 1, 1]), (901, 1, None), (None, 1, [1, 1, 1, 1]), rows[3]],
                               "id long, label int, weights array<long>")
    out = mining.hard_negatives(df, df.filter("id % 10 = 0"), 3, 4)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, set(range(0, 500, 10)), 3, 4, mining.PERCENT)


def test_empty_tables_and_lone_labels(spark):
    schema = "id long, label int, weights array<long>, anchor string"
    none = spark.createDataFrame([], schema)
    assert mining.hard_negatives(none, none).count() == 0
    lone = spark.createDataFrame([(1, 1, [1, 2], "x"), (2, 2, [2, 1], "x"), (3, 3, [], "x")], schema)
    assert mining.hard_negatives(lone, lone).count() == 0
    assert mining.hard_negatives(lone, none).count() == 0


def test_tree_leaves_out_what_cannot_match():
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 300, (40, 8))
    weights = np.floor(centres[rng.integers(0, 40, 8000)] + rng.normal(0, 10, (8000, 8)))
    ids, labels = np.arange(8000), np.zeros(8000, int)
    search = mining.Search(ids, labels, weights, 5)
    asked = np.arange(0, 8000, 100)
    free = np.full(len(asked), np.inf)
    found, scores = search.best(asked, labels[asked], weights[asked], -free, free, True)
    every = weights[asked] @ weights.T
    every[np.arange(len(asked)), asked] = -np.inf
    assert (np.sort(every, axis=1)[:, ::-1][:, :5] == scores).all()
    assert search.scored < 0.3 * every.size


def test_rows_that_no_split_tells_apart_stay_one_leaf():
    weights = np.ones((3000, 4))
    search = mining.Search(np.arange(3000), np.zeros(3000, int), weights, 3)
    found, _ = search.best(np.array([1]), np.array([0]), weights[:1], np.array([-np.inf]), np.array([np.inf]), True)
    assert found.tolist() == [[0, 2, 3]]
