"""Model checks: probabilities, a planted signal, save/load, fold order, job laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.models import gbt
from candela.plans import bars, training


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: y is 1 exactly when x exceeds 0.5; z is noise.
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2, 14, 30)
    rows = []
    for i in range(3000):
        x, z = rng.random(), rng.random()
        rows.append(("S%d" % (i % 3), base + dt.timedelta(days=i // 1000, seconds=(i % 1000) * 30),
                     x, z, int(x > 0.5)))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, x double, z double, y int")


def test_planted_signal_is_learned(planted):
    train, test = planted.where("ts < '2026-03-04'"), planted.where("ts >= '2026-03-04'")
    model = gbt.fit(train, ["x", "z"], min_leaf=20, rounds=10)
    s = gbt.score(model, test)
    acc = s.agg(F.avg(((F.col("proba") >= 0.5).cast("int") == F.col("y")).cast("double"))).first()[0]
    lo, hi = s.agg(F.min("proba"), F.max("proba")).first()
    assert acc > 0.95
    assert 0.0 <= lo <= hi <= 1.0


def test_saved_model_scores_the_same(planted, tmp_path):
    model = gbt.fit(planted, ["x", "z"], min_leaf=20, rounds=5)
    gbt.save(model, str(tmp_path / "m"))
    again = gbt.load(str(tmp_path / "m"))
    a = gbt.score(model, planted).select("ts", "symbol", "proba")
    b = gbt.score(again, planted).select("ts", "symbol", F.col("proba").alias("p2"))
    assert a.join(b, ["ts", "symbol"]).where("proba <> p2").count() == 0


def test_empty_training_split_raises(planted):
    with pytest.raises(ValueError):
        gbt.fit(planted.where("x < 0"), ["x", "z"], min_leaf=20, rounds=2)


def test_walkforward_folds_train_before_test(planted):
    out = training.walkforward(planted, ["x", "z"], horizon=1, threshold=0.5, min_leaf=20,
                               parallel=2)
    rows = sorted(out.collect(), key=lambda r: r.fold)
    assert [r.fold for r in rows] == [0, 1]
    for r in rows:
        assert r.train_last_day < r.test_first_day == r.test_last_day
        assert 0.0 <= r.hit_rate <= 1.0
    assert rows[0].n_train == 1000 and rows[1].n_train == 2000
    assert sum(r.n_test for r in rows) == 2000


def test_lag_training_job_laws(spark, sf0001, tmp_path):
    m = training.lag_training_job(spark, sf0001, out_dir=str(tmp_path / "job")).first()
    assert m.tn + m.fp + m.fn + m.tp == m.n_test
    assert m.n_signals == m.fp + m.tp
    for v in (m.accuracy, m.precision, m.recall, m.f1):
        assert 0.0 <= v <= 1.0
    preds = spark.read.option("header", True).csv(str(tmp_path / "job" / "test_predictions"))
    assert preds.columns[0] == "ts" and preds.count() == m.n_test
    assert (tmp_path / "job" / "model").exists()


def test_model_is_independent_of_partitioning(spark):
    rows = spark.range(70_000).selectExpr("rand(1) as a", "rand(2) as b").selectExpr("a", "b", "int(a + b / 3 > 0.7) as y")
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    probe = rows.limit(200)
    found = [[r.proba for r in gbt.score(gbt.fit(rows.repartition(n), ["a", "b"], 20, rounds=3), probe).collect()]
             for n in (2, 7)]
    assert found[0] == found[1]


def test_training_rows_are_split_without_building_features_again(planted):
    rows = planted.withColumn("n", F.row_number().over(Window.partitionBy("symbol").orderBy("ts")))
    h = training.holdout(rows, ["x", "z", "n"], 1.0)
    assert "Window" not in h.train._jdf.queryExecution().toString()
    assert (h.train.count(), h.test.count()) == (2000, 1000)


def test_lag_holdout_reads_stored_candles_and_keeps_only_what_models_use(spark, sf0001):
    h = training.lag_holdout(spark, sf0001)
    assert h.rows.columns == ["symbol", "ts", *h.features, "fut_ret", "y", "split"]
    want = bars.lag_training_set(spark, sf0001, rth=True).select(*h.rows.columns[:-1])
    assert sorted(map(tuple, h.rows.drop("split").collect())) == sorted(map(tuple, want.collect()))
