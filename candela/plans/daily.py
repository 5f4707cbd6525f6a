"""The daily run: from raw listings and fetched bars to a call on each symbol's next minute."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.models import gbt
from candela.operators import filters, metrics, series, splits
from candela.plans import universe
from candela.plans.training import LAG_SETTINGS, Holdout, report_lag
from candela.session import job_dir, materialise, use_utc
from candela.sources.candle_table import write_candle_table
from candela.sources.candles import read_bars


def next_minute_signals(spark: SparkSession, root: str, out_dir: str | None = None,
                        rounds: int = gbt.ROUNDS) -> DataFrame:
    """Each symbol's chance of a rise in the minute after its latest regular-hours candle.

    Writes the universe, the trailing candles as a table bucketed by symbol, the model,
    its holdout predictions and its metrics. Rows: symbol, ts, close, proba and pred; the
    last two are NULL where a lag is missing. Without candles the result is empty and no
    model is fitted.
    """
    use_utc(spark)
    out = out_dir or job_dir(spark, "next_minute_signals")
    symbols = universe.build_symbol_universe(spark, root, f"{out}/universe")
    landed = universe.trailing_bars(read_bars(spark, root), symbols, universe.DEFAULT_END)
    candles = write_candle_table(landed, f"candles_{uuid.uuid4().hex[:12]}", f"{out}/candles")
    return signals_after(candles.transform(filters.rth_filter), f"{out}/lag_model", rounds)


def signals_after(candles: DataFrame, out: str, rounds: int = gbt.ROUNDS) -> DataFrame:
    """Fit the lag model on the labelled ``candles`` and score each symbol's latest one, which has no label yet."""
    s = LAG_SETTINGS
    features = series.lag_columns(s["lags"])
    # Whole series: on a table bucketed by symbol these windows start without a shuffle.
    # Written once: the latest candles, the split and the fit all read these rows.
    rows = materialise(candles.transform(series.add_lag_features, s["lags"]).transform(series.add_direction_label)
                       .select("symbol", "ts", "close", *features, "fut_ret", "y"))
    latest = materialise(rows.groupBy("symbol").agg(F.max(F.struct("ts", "close", *features)).alias("_last"))
                         .select("symbol", "_last.*"))
    if latest.isEmpty():
        return latest.select("symbol", "ts", "close", F.lit(None).cast("double").alias("proba"),
                             F.lit(None).cast("int").alias("pred"))
    complete = rows.dropna(subset=[*features, "fut_ret"])
    holdout = Holdout(splits.tag_split(complete, s["test_days"]), features)
    model = gbt.fit(holdout.train, features, s["min_leaf"], rounds)
    report_lag(candles.sparkSession, holdout, model, s["lags"], s["rth"], s["test_days"], s["threshold"], out)
    scored = gbt.score(model, latest.dropna(subset=features)).select("symbol", "proba")
    return latest.join(scored, "symbol", "left").select(
        "symbol", "ts", "close", "proba",
        F.when(F.col("proba").isNotNull(), metrics.signal(F.col("proba"), s["threshold"])).alias("pred"))
