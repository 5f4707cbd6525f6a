"""Approximate aggregates for screening at scale.

Each is a fixed-size sketch per group (quantile summaries, HyperLogLog++),
merged across partitions, so the cost per group is constant however many
rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.clock import utc_date

QUANTILE_ACCURACY = 10_000      # rank error at most 1 / accuracy of the group size
DISTINCT_RSD = 0.01             # relative standard deviation of the distinct count
VOLUME_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_medians(candles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return candles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.percentile_approx("volume", 0.5, accuracy).cast("double").alias("approx_median_volume"),
        F.percentile_approx("close", 0.5, accuracy).cast("double").alias("approx_median_close"))


def approx_volume_quantiles(candles: DataFrame, probs=VOLUME_QUANTILES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    g = candles.groupBy("symbol").agg(
        F.percentile_approx("volume", list(probs), accuracy).alias("_q"))
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return g.select("symbol", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_daily_symbols(candles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return candles.groupBy(utc_date("ts").alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"),
        F.count(F.lit(1)).alias("n_bars"))
