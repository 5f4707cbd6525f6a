"""Laws of the series jobs: order and partitioning free, symbols independent,
past-only lag features."""

import pytest
from pyspark.sql import functions as F

from candela.operators import series
from candela.plans import bars


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def candles(spark, sf0001):
    return bars.candles(spark, sf0001).cache()


def test_partitioning_and_order_change_nothing(candles):
    a = series.lag_training_set(candles)
    b = series.lag_training_set(candles.repartition(13).orderBy(F.rand(5)))
    assert rows(a) == rows(b)


def test_chunking_changes_nothing(candles):
    whole = series.lag_training_set(candles)
    chunked = series.chunked(candles, lambda d, lay: series.lag_training_set(d, 5, lay),
                             series.lookback_rows(5), chunk_rows=70)
    assert rows(whole) == rows(chunked)


def test_symbols_are_independent(candles):
    sym = candles.groupBy("symbol").count().orderBy(F.desc("count")).first().symbol
    alone = series.add_lag_features(candles.where(F.col("symbol") == sym))
    together = series.add_lag_features(candles).where(F.col("symbol") == sym)
    assert rows(alone) == rows(together)


def test_later_bar_never_changes_earlier_lags(candles):
    sym = candles.groupBy("symbol").count().orderBy(F.desc("count")).first().symbol
    one = candles.where(F.col("symbol") == sym)
    pivot = one.orderBy("ts").collect()[len(one.collect()) // 2].ts
    changed = one.withColumn("close", F.when(F.col("ts") == pivot, F.col("close") * 3)
                             .otherwise(F.col("close"))) \
                 .withColumn("volume", F.when(F.col("ts") == pivot, F.lit(1e9))
                             .otherwise(F.col("volume")))
    cols = ["ts"] + series.lag_columns()
    before = series.add_lag_features(one).where(F.col("ts") <= pivot).select(*cols)
    after = series.add_lag_features(changed).where(F.col("ts") <= pivot).select(*cols)
    assert rows(before) == rows(after)
