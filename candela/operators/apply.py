"""Run a caller's pandas table function on each symbol's time-ordered bars.

For logic the built-in window functions cannot express. Groups travel as
Arrow batches to Python workers. A function that says how many rows it looks
back and ahead gets chunks of a series, so no task holds a whole symbol; one
that needs all of it gets the whole series. Rows without a symbol are dropped,
as a group-by would.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.series import DEFAULT_CHUNK_ROWS, Layout, chunked


def per_symbol_apply(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                     key: str = "symbol", order: str = "ts") -> DataFrame:
    """Stack ``fn(group)`` over every symbol; each group arrives sorted by ``order``."""
    def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))
    return df.where(F.col(key).isNotNull()).groupBy(key).applyInPandas(ordered, schema)


def per_chunk_apply(candles: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    lookback: int = 0, lookahead: int = 0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``fn`` over row chunks of every symbol's series, as if over the whole series.

    ``fn`` gets the candle columns in time order and returns one row for each of
    them, in the same order. A returned row may depend on the ``lookback`` rows
    before it and the ``lookahead`` rows after it: each chunk comes with that
    many neighbours, whose results are dropped. Rows without a symbol or a time
    are dropped.
    """
    columns = candles.columns

    def build(rows: DataFrame, layout: Layout) -> DataFrame:
        def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
            out = fn(pdf[columns])
            if len(out) != len(pdf):
                raise ValueError(f"the function returned {len(out)} rows for {len(pdf)}")
            return out.assign(_mine=pdf["_mine"].to_numpy())
        return rows.groupBy(*layout.by).applyInPandas(ordered, f"{schema}, _mine boolean")

    keyed = candles.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    return chunked(keyed, build, lookback, chunk_rows, lookahead=lookahead)


def next_bar_label(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per-symbol pandas next-bar return and up/down label (no carrying forward)."""
    close = pdf["close"].astype("float64")
    nxt = close.shift(-1)
    with np.errstate(divide="ignore", invalid="ignore"):
        fut = nxt / close.where(close != 0) - 1.0
    fut = fut.where(np.isfinite(fut))
    return pd.DataFrame({"symbol": pdf["symbol"], "ts": pdf["ts"], "fut_ret": fut,
                         "y": (fut > 0).astype("int32")})


NEXT_BAR_LABEL_SCHEMA = "symbol string, ts timestamp, fut_ret double, y int"
