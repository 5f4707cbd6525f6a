"""Distributed candle ingest from a caller-supplied provider.

The symbol list is spread over tasks; each task asks the provider for every
symbol's bars in ``[start, end)`` and emits them with the symbol attached.
Symbols with no bars add nothing. The provider is any picklable callable
``provider(symbol, start, end) -> pandas.DataFrame`` with the candle price
columns and ``ts``; an HTTP client and a file-backed reader fit the same slot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, "
          "close double, adj_close double, volume double")


def fetch_bars(symbols: DataFrame, provider: Callable[[str, dt.datetime, dt.datetime], pd.DataFrame],
               start: dt.datetime, end: dt.datetime, tasks: int = 8) -> DataFrame:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for sym in batch["symbol"]:
                bars = provider(sym, start, end)
                if bars is None or len(bars) == 0:
                    continue
                out = bars.reindex(columns=["ts", *PRICE_FIELDS])
                out.insert(0, "symbol", sym)
                yield out
    spread = symbols.select("symbol").where(F.col("symbol").isNotNull()).repartition(tasks)
    return spread.mapInPandas(fetch, SCHEMA)
