"""Hand-computed cases for edges that landed data may not reach."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.functions.clock import is_regular_hours
from candela.operators import metrics, series, splits
from candela.operators.filters import rth_filter

T0 = dt.datetime(2026, 3, 2, 14, 30)


def bars(spark, closes=None, volumes=None, opens=None, highs=None, lows=None, symbol="A"):
    """Made-up one-minute bars for a single symbol."""
    n = len(closes if closes is not None else volumes)
    closes = closes or [10.0] * n
    volumes = volumes or [float(100 + (i * 37) % 11) for i in range(n)]
    opens = opens or closes
    highs = highs or [c + 1 if c is not None else None for c in closes]
    lows = lows or [c - 1 if c is not None else None for c in closes]
    rows = [(symbol, T0 + dt.timedelta(minutes=i), opens[i], highs[i], lows[i], closes[i],
             closes[i], volumes[i]) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, "
                                       "low double, close double, adj_close double, volume double")


def col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


@pytest.mark.parametrize("utc,kept", [
    ("2024-03-08 14:29:00", False), ("2024-03-08 14:30:00", True),
    ("2024-03-08 21:00:59", True), ("2024-03-08 21:01:00", False),
    ("2024-03-09 15:00:00", False), ("2024-03-11 13:30:00", True),
    ("2024-03-11 20:30:00", False), ("2024-01-01 15:00:00", True)])
def test_regular_hours(spark, utc, kept):
    df = spark.createDataFrame([(utc,)], "s string").select(F.to_timestamp("s").alias("ts"))
    assert df.select(is_regular_hours("ts")).first()[0] is kept
    assert rth_filter(df).count() == int(kept)


def test_candle_shape(spark):
    df = bars(spark, closes=[11.0, 11.0, 0.0], opens=[10.0, None, 10.0],
              highs=[12.0, 12.0, 12.0], lows=[9.0, 9.0, 9.0])
    out = series.add_hl_range(series.add_candle_structure(df)).orderBy("ts").collect()
    assert out[0].body == pytest.approx(0.1)
    assert out[0].upper_wick == pytest.approx(1 / 11) and out[0].lower_wick == pytest.approx(1 / 11)
    assert out[0].hl_range == pytest.approx(3 / 11)
    assert (out[1].body, out[1].upper_wick, out[1].lower_wick) == (None, None, None)
    assert (out[2].hl_range, out[2].upper_wick, out[2].lower_wick) == (None, None, None)


def test_forward_return_and_label(spark):
    out = series.add_direction_label(bars(spark, closes=[10.0, 11.0, 11.0, 9.9]))
    assert [round(v, 9) if v is not None else None for v in col(out, "fut_ret")] == [0.1, 0.0, -0.1, None]
    assert col(out, "y") == [1, 0, 0, 0]


def test_carried_close_return(spark):
    df = bars(spark, closes=[10.0, None, 11.0])
    ret = col(series.add_bar_return(df), "ret")
    assert ret[0] is None and ret[1] == 0.0 and ret[2] == pytest.approx(0.1)
    assert col(series.add_direction_label(df), "fut_ret") == [None, None, None]


def test_volume_zscore_and_relative_volume(spark):
    df = bars(spark, volumes=[float(v) for v in range(1, 21)])
    z = col(series.add_volume_zscore(df), "volz")
    assert z[:9] == [None] * 9 and z[9] == pytest.approx(1.486301, abs=1e-6)
    r = col(series.add_relative_volume(df), "rvol20")
    assert r[:19] == [None] * 19 and r[19] == pytest.approx(1.904762, abs=1e-6)


def test_constant_volume_drops_every_row(spark):
    df = bars(spark, closes=[10.0 + i * 0.1 for i in range(30)], volumes=[5.0] * 30)
    assert series.lag_training_set(df).count() == 0


def test_thirty_bars_keep_fifteen_and_ten(spark):
    df = bars(spark, closes=[10.0 + (i % 7) * 0.1 for i in range(30)])
    assert series.lag_training_set(df).count() == 15
    assert series.extended_training_set(df).count() == 10


Y = [1, 0, 1, 0, 1, 0]
P = [0.9, 0.55, 0.55, 0.4, 0.5, 0.1]
R = [0.02, -0.01, 0.01, 0.0, 0.03, -0.02]


@pytest.mark.parametrize("t,cm,acc,prec,rec,f1,n_sig,total", [
    (0.5, (2, 1, 0, 3), 0.833333, 0.75, 1.0, 0.857143, 4, 0.05),
    (0.55, (2, 1, 1, 2), 0.666667, 0.666667, 0.666667, 0.666667, 3, 0.02),
    (0.95, (3, 0, 3, 0), 0.5, 0.0, 0.0, 0.0, 0, None)])
def test_metrics_table(spark, t, cm, acc, prec, rec, f1, n_sig, total):
    df = spark.createDataFrame(list(zip(Y, P, R)), "y int, proba double, fut_ret double")
    df = df.withColumn("pred", metrics.signal(F.col("proba"), t))
    m = metrics.classification_metrics(df).first()
    c = metrics.confusion_matrix(df).first()
    assert (c.tn, c.fp, c.fn, c.tp) == cm
    for got, want in ((m.accuracy, acc), (m.precision, prec), (m.recall, rec), (m.f1, f1)):
        assert got == pytest.approx(want, abs=1e-6)
    p = metrics.trading_proxy(df).first()
    assert p.n_signals == n_sig
    if total is None:
        assert (p.hit_rate, p.mean_fut_ret, p.sum_fut_ret) == (None, None, None)
    else:
        assert p.sum_fut_ret == pytest.approx(total)
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(0.833333, abs=1e-6)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.7)], "y int, proba double")
    assert metrics.roc_auc(df).first().roc_auc is None


def test_cutoff_row_trains(spark):
    df = bars(spark, closes=[10.0] * 3)
    ts = [r.ts for r in df.collect()]
    tagged = splits.tag_split(df, test_days=(ts[2] - ts[1]).total_seconds() / 86400)
    assert col(tagged, "split") == ["train", "train", "test"]


def _calendar(spark, days):
    rows = [(dt.datetime.combine(d, dt.time(15)),) for d in days]
    return splits.day_calendar(spark.createDataFrame(rows, "ts timestamp"))


def test_fold_plans(spark):
    thu, fri, mon, tue = (dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 9),
                          dt.date(2026, 3, 10))
    cal = _calendar(spark, [thu, fri, mon, tue])
    h1 = splits.walkforward_folds(cal, 1)
    tests = sorted((r.fold, r.date) for r in h1.where("role = 'test'").collect())
    assert tests == [(0, fri), (1, mon), (2, tue)]
    h2 = splits.walkforward_folds(cal, 2)
    tests = sorted((r.fold, r.date) for r in h2.where("role = 'test'").collect())
    assert tests == [(0, fri), (0, mon), (1, mon), (1, tue)]
    both = h2.groupBy("fold", "date").count().where("count > 1").count()
    assert both == 0
    assert splits.walkforward_folds(_calendar(spark, [thu]), 1).count() == 0
