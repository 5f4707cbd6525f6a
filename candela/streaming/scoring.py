"""Live scoring: each arriving bar scored from its symbol's recent bars.

Spark's keyed state holds the bars that the lag features look back on. A micro-batch
that is replayed after a stop starts from the same state and replaces its scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.models import gbt
from candela.operators import metrics, series
from candela.sources.store import replace_parts
from candela.streaming.bars import run_into
from candela.streaming.history import CONTEXT_SCHEMA, FeatureContext, by_symbol, lag_features


def score_stream(stream: DataFrame, model_path: str, out_path: str, checkpoint: str,
                 lags: int = series.DEFAULT_LAGS, threshold: float = 0.5, available_now: bool = True):
    """Score the bars of ``stream`` as they arrive into a table with one part for each micro-batch.

    proba and pred are NULL for bars with too little history behind them.
    """
    model = gbt.load(model_path)
    columns = series.lag_columns(lags)

    def score_batch(context: DataFrame, epoch: int) -> None:
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        fresh = lag_features(context, lags).where("arrived").withColumn("_complete", complete)
        scored = gbt.score(model, fresh.fillna(0.0, columns))
        replace_parts(scored.select(
            "symbol", "ts", F.when(F.col("_complete"), F.col("proba")).alias("proba"),
            F.when(F.col("_complete"), metrics.signal(F.col("proba"), threshold)).alias("pred"),
            F.lit(epoch).cast("long").alias("batch")), out_path, "batch")

    recent = FeatureContext(lags, keep_rows=series.lookback_rows(lags) + 1)
    return run_into(by_symbol(stream, recent, CONTEXT_SCHEMA), score_batch, checkpoint, available_now)
