"""Bucketed candle tables, the daily run, minute grids, sequences and votes."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from candela.operators import grid, series
from candela.plans import bars, daily, scores
from candela.sources.candle_table import open_candle_table, write_candle_table
from tests.oracle import assert_same, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_jobs_on_a_candle_table_do_not_shuffle(spark, sf0001, tmp_path, monkeypatch):
    candles = bars.candles(spark, sf0001)
    name = f"candles_{uuid.uuid4().hex[:8]}"
    table = write_candle_table(candles, name, str(tmp_path / "t"), buckets=4)
    features = table.transform(series.add_lag_features).select("symbol", "ts", *series.lag_columns())
    assert "Exchange" not in _plan(features)
    assert "Exchange" in _plan(candles.transform(series.add_lag_features))
    assert_same(features, duck(sf0001), bars.LAG_FEATURES_SQL)
    again = open_candle_table(spark, f"{name}_again", str(tmp_path / "t"), table.schema, buckets=4)
    assert "Exchange" not in _plan(again.groupBy("symbol").count())
    assert again.count() == candles.count()


def test_daily_run_scores_the_latest_candle_of_every_symbol(spark, sf0001, tmp_path):
    out = daily.next_minute_signals(spark, sf0001, str(tmp_path / "run"), rounds=2)
    rth = spark.read.parquet(str(tmp_path / "run" / "candles")).transform(lambda d: bars.filters.rth_filter(d))
    last = {r.symbol: (r.t.ts, r.t.close) for r in
            rth.groupBy("symbol").agg(F.max(F.struct("ts", "close")).alias("t")).collect()}
    rows = out.collect()
    assert out.columns == ["symbol", "ts", "close", "proba", "pred"]
    assert {r.symbol: (r.ts, r.close) for r in rows} == last and len(rows) == len(last)
    lags = {r.symbol: None not in r[1:] for r in series.add_lag_features(rth).join(
        out.select("symbol", "ts"), ["symbol", "ts"]).select("symbol", *series.lag_columns()).collect()}
    for r in rows:
        assert (r.proba is not None) == lags[r.symbol]
        assert r.pred == (None if r.proba is None else int(r.proba >= 0.5))
    for part in ("universe/symbols", "lag_model/model", "lag_model/metrics"):
        assert (tmp_path / "run" / part).is_dir()


def test_daily_run_without_candles_is_empty(spark, sf0001, tmp_path):
    none = bars.candles(spark, sf0001).where("false")
    assert daily.signals_after(none, str(tmp_path / "m")).collect() == []


@pytest.mark.parametrize("root", ["sf0001", "odd"])
def test_grid_and_votes_match_reference_sql(spark, request, root):
    folder = request.getfixturevalue(root)
    assert_same(bars.regular_minute_grid(spark, folder), duck(folder), bars.REGULAR_MINUTE_GRID_SQL)
    assert_same(scores.ensemble_vote(spark, folder), duck(folder), scores.ENSEMBLE_VOTE_SQL)


def test_grid_carries_closes_over_gaps_and_days(spark):
    # Made-up candles: 2026-03-02 and 03 are winter days, so sessions start at 14:30 UTC.
    at = lambda day, minute, second=0: dt.datetime(2026, 3, day, 14, minute, second)
    rows = [("A", at(2, 31), 10.0), ("A", at(2, 33, 5), 9.0), ("A", at(2, 33, 40), 11.0), ("A", at(3, 32), None)]
    c = spark.createDataFrame(rows, "symbol string, ts timestamp, close double").selectExpr(
        "symbol", "ts", "1D AS open", "2D AS high", "1D AS low", "close", "7D AS volume")
    got = {(r.ts.day, r.ts.hour * 60 + r.ts.minute - 870): (r.close, r.volume, r.is_filled)
           for r in grid.minute_grid(c).collect()}
    assert len(got) == 2 * 391
    assert [got[2, m] for m in range(5)] == [(None, 0, True), (10, 7, False), (10, 0, True), (11, 7, False), (11, 0, True)]
    assert [got[3, m] for m in (0, 2, 390)] == [(11, 0, True), (None, 7, False), (11, 0, True)]


@pytest.mark.parametrize("chunk_rows", [bars.CHUNK_ROWS, 150])
def test_sequences_match_reference_sql(spark, sf0001, monkeypatch, chunk_rows):
    monkeypatch.setattr(bars, "CHUNK_ROWS", chunk_rows)
    names = ["ret_seq", "range_seq", "vol_seq", "volz_seq"]
    out = bars.sequence_training_set(spark, sf0001)
    steps = out.select("symbol", "ts", "fut_ret", "y", "split", F.posexplode(F.arrays_zip(*names)).alias("i", "s"))
    assert_same(steps.select("symbol", "ts", "fut_ret", "y", "split", "i", "s.*"), duck(sf0001),
                "SELECT symbol, ts, fut_ret, y, split, CAST(i AS INTEGER) AS i, "
                + ", ".join(f"{n}[i + 1] AS {n}" for n in names)
                + f" FROM ({bars.SEQUENCE_TRAINING_SET_SQL}), range(60) r(i)")
