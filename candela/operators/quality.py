"""Data-quality reports over landed bars and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.clock import is_regular_hours, local_date
from candela.operators.series import WHOLE, Layout, series_window
from candela.sources.candles import PRICE_COLUMNS, keyed_bars


def duplicate_keys(bars: DataFrame) -> DataFrame:
    """(symbol, ts) keys delivered more than once, with fetch and version counts.

    A version is a distinct tuple of the price columns with NULLs equal.
    """
    g = keyed_bars(bars).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.count_distinct(F.struct(*PRICE_COLUMNS)).alias("n_versions"),
        F.max("fetched_at").alias("last_fetched_at"))
    return g.where(F.col("n_rows") > 1)


def daily_counts(candles: DataFrame) -> DataFrame:
    """Candles per symbol and New York date, in and out of regular hours."""
    return candles.groupBy("symbol", local_date("ts").alias("ny_date")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(is_regular_hours("ts")).cast("long").alias("n_rth_bars"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def add_next_ts(df: DataFrame, layout: Layout = WHOLE) -> DataFrame:
    return df.withColumn("_next", F.lead("ts").over(series_window(layout)))


def label_gaps(candles: DataFrame) -> DataFrame:
    """How often the next-bar label spans more than a minute, per symbol.

    ``candles`` carries ``_next``, the next candle's time (see
    :func:`add_next_ts`).
    """
    c = candles.select("symbol", "ts", "_next")
    c = c.where(F.col("_next").isNotNull()).withColumn(
        "_gap", F.unix_micros("_next") - F.unix_micros("ts"))
    return c.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_gap") == 60_000_000).cast("long").alias("n_one_minute"),
        F.count_if(local_date("_next") > local_date("ts")).cast("long").alias("n_overnight"),
        F.floor(F.max("_gap") / 60_000_000).cast("long").alias("max_gap_minutes"))
