"""Candles: one row per symbol and bar time from the landed bar deliveries.

A bar can be delivered several times: the same landed row twice, a later
fetch with a revised volume or close, or an index tracker that every fetch
batch delivers again. The candle for a (symbol, ts) key is the delivery with
the latest ``fetched_at``, then the highest ``bar_id``; its values are kept as
delivered, nulls included. Rows without a symbol or a time are not candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.dedup import latest_per_key
from candela.sources.tables import read_table

KEY = ["symbol", "ts"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
CANDLE_COLUMNS = KEY + PRICE_COLUMNS
DELIVERY_COLUMNS = ["bar_id", "fetch_id", "fetched_at"]
DELIVERY_ORDER = ["fetched_at", "bar_id"]


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Deliveries that carry both parts of the candle key."""
    return bars.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())


def latest_deliveries(bars: DataFrame) -> DataFrame:
    """One row per (symbol, ts) with its values and delivery columns."""
    values = [c for c in bars.columns if c not in KEY + DELIVERY_ORDER]
    latest = latest_per_key(keyed_bars(bars), KEY, DELIVERY_ORDER, values)
    extra = [c for c in values if c not in PRICE_COLUMNS + DELIVERY_COLUMNS]
    return latest.select(*CANDLE_COLUMNS, *extra, *DELIVERY_COLUMNS)


def candles_from_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the candle columns of the latest delivery."""
    values = PRICE_COLUMNS
    latest = latest_per_key(keyed_bars(bars), KEY, DELIVERY_ORDER, values)
    return latest.select(*CANDLE_COLUMNS)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_bars")


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    return candles_from_bars(read_bars(spark, root))
