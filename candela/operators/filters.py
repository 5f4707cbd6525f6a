"""Row filters: regular trading hours and symbol liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.clock import is_regular_hours
from candela.operators.quantiles import exact_medians

DEFAULT_MIN_MEDIAN_VOLUME = 50_000
DEFAULT_MIN_PRICE = 2.0


def rth_filter(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Bars inside US regular trading hours, judged in New York wall time.

    A narrow filter with no grouping; applied before the series windows it
    changes which bar is "previous", which is intended.
    """
    return df.where(is_regular_hours(ts))


def symbol_medians(candles: DataFrame) -> DataFrame:
    """Exact median volume and close per symbol (mean of the middle pair).

    Nulls are skipped; a symbol whose values are all NULL gets a NULL median.
    No task holds a whole symbol (see :mod:`candela.operators.quantiles`).
    """
    return exact_medians(candles, ["symbol"], {"volume": "median_volume", "close": "median_close"},
                         extra=[F.count(F.lit(1)).alias("n_bars")])


def liquid_symbols(candles: DataFrame, min_median_volume: float = DEFAULT_MIN_MEDIAN_VOLUME,
                   min_price: float = DEFAULT_MIN_PRICE) -> DataFrame:
    """Symbols whose median volume and median close reach both limits."""
    med = symbol_medians(candles)
    return (med.where((F.col("median_volume") >= min_median_volume)
                      & (F.col("median_close") >= min_price))
               .select("symbol"))


def liquidity_filter(candles: DataFrame, min_median_volume: float = DEFAULT_MIN_MEDIAN_VOLUME,
                     min_price: float = DEFAULT_MIN_PRICE) -> DataFrame:
    """Every candle of every liquid symbol, unchanged.

    A left-semi join on symbol. The symbol list is one row per listed symbol;
    adaptive execution broadcasts it when its measured size is small and
    falls back to a shuffle join otherwise.
    """
    ok = liquid_symbols(candles, min_median_volume, min_price)
    return candles.join(ok, "symbol", "left_semi")
