"""Store and streaming jobs over the bar deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.clock import is_regular_hours
from candela.operators import series
from candela.operators.dedup import latest_per_key
from candela.operators.quantiles import medians_of_counts
from candela.plans.bars import KEY
from candela.session import job_dir, use_utc
from candela.sources.candles import CANDLE_COLUMNS, read_bars
from candela.sources.store import BarStore, path_exists, replace_parts
from candela.sources.tables import table_path
from candela.streaming import history
from candela.streaming.bars import keep_store, read_stream, run_into
from candela.streaming.scoring import score_stream

FEATURE_SCHEMA = "symbol string, ts timestamp, " + ", ".join(f"{c} double" for c in series.lag_columns()) + ", part long"
SCORE_SCHEMA = "symbol string, ts timestamp, proba double, pred int, batch long"


def upsert_bar_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge all fetches into a stored bar table, each as a part that a repeated fetch replaces."""
    use_utc(spark)
    store = BarStore(spark, f"{out_dir or job_dir(spark, 'bar_store')}/store")
    store.merge(read_bars(spark, root))
    return store.read()


def _streamed_store(spark: SparkSession, root: str, name: str, out_dir: str | None,
                    row_filter=None) -> BarStore:
    use_utc(spark)
    base = out_dir or job_dir(spark, name)
    store = BarStore(spark, f"{base}/store", row_filter)
    keep_store(read_stream(spark, table_path(root, "minute_bars")), store, f"{base}/checkpoint")
    return store


def stream_bar_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _streamed_store(spark, root, "stream_bar_store", out_dir).read()


def stream_rth_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    store = _streamed_store(spark, root, "stream_rth_bars", out_dir, is_regular_hours("ts"))
    return store.candles().select(*CANDLE_COLUMNS)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written so far; no rows if none has arrived."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def keep_value_counts(stream: DataFrame, path: str, checkpoint: str):
    """Keep count of every symbol's volumes and closes; a revised bar takes its old values back."""
    def add(changes: DataFrame, epoch: int) -> None:
        replace_parts(changes.withColumn("part", F.lit(epoch)), path)
    return run_into(history.by_symbol(stream, history.ValueChanges(), history.CHANGE_SCHEMA), add, checkpoint)


def counted_medians(spark: SparkSession, path: str) -> DataFrame:
    """Bars, median volume and median close of every symbol from its value counts."""
    changes = _written(spark, path, history.CHANGE_SCHEMA + ", part long")
    counts = changes.groupBy("symbol", "measure", F.col("value").alias("_v")).agg(F.sum("change").alias("_c"))
    bars = counts.where("measure = 'bars'").select("symbol", F.col("_c").alias("n_bars"))
    valued = counts.where("measure != 'bars' AND _c > 0").withColumn("_column", (F.col("measure") == "close").cast("int"))
    return bars.join(medians_of_counts(valued, ["symbol"], ["median_volume", "median_close"]), "symbol", "left")


def stream_symbol_medians(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exact medians per symbol from value counts that each micro-batch only adds its changes to."""
    use_utc(spark)
    base = out_dir or job_dir(spark, "stream_symbol_medians")
    keep_value_counts(read_stream(spark, table_path(root, "minute_bars")), f"{base}/counts", f"{base}/checkpoint")
    return counted_medians(spark, f"{base}/counts")


def keep_lag_features(stream: DataFrame, path: str, checkpoint: str):
    """Write the lag features of arriving bars, and again those of earlier bars that they change."""
    def add(context: DataFrame, epoch: int) -> None:
        reached = history.lag_features(context).where("reached")
        replace_parts(reached.select(*KEY, *series.lag_columns(), F.lit(epoch).alias("part")), path)
    return run_into(history.by_symbol(stream, history.FeatureContext(), history.CONTEXT_SCHEMA), add, checkpoint)


def latest_lag_features(spark: SparkSession, path: str) -> DataFrame:
    """The features written last for every bar."""
    rows = latest_per_key(_written(spark, path, FEATURE_SCHEMA), KEY, ["part"], series.lag_columns())
    return rows.select(*KEY, *series.lag_columns())


def stream_lag_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lag features of every bar, kept right as late and revised bars arrive."""
    use_utc(spark)
    base = out_dir or job_dir(spark, "stream_lag_features")
    keep_lag_features(read_stream(spark, table_path(root, "minute_bars")), f"{base}/features", f"{base}/checkpoint")
    return latest_lag_features(spark, f"{base}/features")


def stream_live_scoring(spark: SparkSession, root: str, model_path: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Score each arriving bar from its last 65 bars with the persisted lag model.

    Without ``model_path`` the lag model is first fitted and persisted.
    """
    use_utc(spark)
    base = out_dir or job_dir(spark, "stream_live_scoring")
    if model_path is None:
        from candela.plans.training import lag_training_job
        lag_training_job(spark, root, out_dir=f"{base}/training")
        model_path = f"{base}/training/model"
    score_stream(read_stream(spark, table_path(root, "minute_bars")), model_path, f"{base}/scores", f"{base}/checkpoint")
    return _written(spark, f"{base}/scores", SCORE_SCHEMA)


# ---------------------------------------------------------------- reference SQL

# The store after every batch: the latest delivery of each keyed bar.
UPSERT_BAR_STORE_SQL = """SELECT symbol, ts, open, high, low, close, adj_close, volume,
  bar_id, fetch_id, fetched_at
FROM minute_bars WHERE symbol IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, bar_id DESC) = 1"""
