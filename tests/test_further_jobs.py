"""Later indicators, labels and score jobs: reference SQL, a plain recursion, and laws."""

import pytest
from pyspark.sql import functions as F

from candela.models import gbt
from candela.operators import series
from candela.plans import bars, landed, scores, training
from tests.oracle import assert_same, duck

CASES = [
    (bars.five_minute_bars, bars.FIVE_MINUTE_BARS_SQL),
    (bars.five_bar_direction_label, bars.FIVE_BAR_DIRECTION_LABEL_SQL),
    (scores.per_symbol_profit, scores.PER_SYMBOL_PROFIT_SQL),
    (scores.cost_threshold_sweep, scores.COST_THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root), sql)


def made_up_closes(spark, closes):
    rows = [("S", i, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, n int, close double").select(
        "symbol", F.timestamp_seconds(F.lit(1_772_000_000) + F.col("n") * 60).alias("ts"), "close")


def plain_rsi(closes):
    out, before, gains, losses, g, l = [], None, [], [], 0.0, 0.0
    for c in closes:
        c = before if c is None else c
        if c is not None and before is not None:
            gains.append(max(c - before, 0.0))
            losses.append(max(before - c, 0.0))
            if len(gains) == 14:
                g, l = sum(gains) / 14, sum(losses) / 14
            elif len(gains) > 14:
                g, l = (13 * g + gains[-1]) / 14, (13 * l + losses[-1]) / 14
        before = c
        out.append(100 * g / (g + l) if len(gains) >= 14 and g + l > 0 else None)
    return out


def test_label_looks_past_chunk_borders(spark):
    c = made_up_closes(spark, [float(1 + i * i % 7) for i in range(30)])
    build = lambda d, lay: series.add_horizon_label(d, 5, lay)
    small, whole = (series.chunked(c, build, lookback=2, chunk_rows=n, lookahead=5).orderBy("ts").collect()
                    for n in (6, 1000))
    assert small == whole


@pytest.mark.parametrize("loader", ["strict", "lenient"])
def test_landed_bars_come_in_time_order(spark, sf0001, loader):
    times = [r.ts for r in landed.load_bars_in_time_order(spark, sf0001, loader).select("ts").collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and times[:len(known)] == known


def test_only_used_features_have_permutation_importance(spark):
    rows = spark.range(4000).selectExpr("'S' as symbol", "timestamp_seconds(id * 60) as ts", "rand(1) as x",
                                        "0.5D as z").selectExpr("*", "int(x > 0.5) as y")
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    model = gbt.fit(rows, ["x", "z"], min_leaf=20, rounds=3)
    got = {r.feature: r for r in training.feature_permutations(rows, ["x", "z"], model).collect()}
    assert set(got) == {"x", "z"} and all(r.n_test == 4000 and r.baseline_auc > 0.99 for r in got.values())
    assert got["z"].importance == 0 and 0.4 < got["x"].permuted_auc < 0.6


def test_purged_folds_leave_out_rows_that_look_into_the_test_day(spark):
    rows = spark.range(3000).selectExpr("'S' as symbol", "timestamp_seconds(id * 86) as ts", "id % 10 / 10D as x",
                                        "timestamp_seconds((id + 1) * 86) as next_ts", "int(id % 10 > 4) as y")
    folds = training.walkforward(rows, ["x"], threshold=0.5, min_leaf=20, purge=True).orderBy("fold").collect()
    assert [r.n_purged for r in folds] == [1, 1]
    assert [r.n_train for r in folds] == [1004, 2009] and all(r.hit_rate == 1 for r in folds)
