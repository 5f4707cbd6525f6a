"""Each symbol's candles as keyed state of a stream, one entry for each UTC day.

A micro-batch loads and rewrites only the days its bars fall in, and the few
days around them that a feature looks at. What it passes on is in proportion to
the bars that arrived, not to the symbol's history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from candela.operators import series
from candela.sources.candles import keyed_bars

DAY_MICROS = 86_400_000_000
VALUES = ["high", "low", "close", "volume"]
ORDER = ["ts", "fetched_at", "bar_id"]
CONTEXT_SCHEMA = ("symbol string, segment long, ts long, high double, low double, close double, volume double, "
                  "filled double, arrived boolean, reached boolean")
CHANGE_SCHEMA = "symbol string, measure string, value double, change long"


class CandleDays(StatefulProcessor):
    """The latest delivery of every bar of a symbol."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day long", "candles binary")

    def close(self) -> None:
        pass

    def load(self, day: int) -> pd.DataFrame | None:
        if not self.days.containsKey((day,)):
            return None
        return pa.ipc.open_stream(self.days.getValue((day,))[0]).read_pandas()

    def merge(self, rows: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame | None, pd.DataFrame, np.ndarray]]:
        """Add deliveries; for each day: its candles before and after, and the times that arrived."""
        arrived = pd.concat(list(rows))[[*ORDER, *VALUES]]
        for day, new in arrived.groupby(arrived["ts"] // DAY_MICROS):
            old = self.load(int(day))
            both = new if old is None else pd.concat([old, new])
            latest = both.sort_values(ORDER).drop_duplicates("ts", keep="last").reset_index(drop=True)
            table = pa.Table.from_pandas(latest, preserve_index=False)
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_table(table)
            self.days.updateValue((int(day),), (out.getvalue().to_pybytes(),))
            yield int(day), old, latest, new["ts"].unique()


class ValueChanges(CandleDays):
    """How often each volume and close occurs, as changes: a revised bar takes its old values back."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for _day, old, latest, _arrived in self.merge(rows):
            parts = [(latest, 1)] if old is None else [(latest, 1), (old, -1)]
            # Every candle counts once under "bars", also without a volume or close.
            counts = pd.concat([pd.DataFrame({"value": d[m], "measure": m, "change": sign})
                                for d, sign in ((part.assign(bars=0.0), sign) for part, sign in parts)
                                for m in ("bars", "volume", "close")]).dropna()
            counts = counts.groupby(["measure", "value"], as_index=False)["change"].sum().query("change != 0")
            yield counts.assign(symbol=key[0])[["symbol", "measure", "value", "change"]]


class FeatureContext(CandleDays):
    """The candles whose lag features arriving bars can change, with all that those features look at.

    A bar reaches the ``lookback`` rows after it, and where closes are missing, the next known
    close and the ``lags`` rows behind it. With ``keep_rows``, days older than the
    latest that many candles are forgotten.
    """

    def __init__(self, lags: int = series.DEFAULT_LAGS, keep_rows: int | None = None):
        self.lags, self.lookback, self.keep_rows = lags, series.lookback_rows(lags), keep_rows

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames, arrived = {}, {}
        for day, _old, latest, times in self.merge(rows):
            frames[day], arrived[day] = latest, times
        known = sorted(k[0] for k in self.days.keys())

        def candles(i: int) -> pd.DataFrame:
            if known[i] not in frames:
                frames[known[i]] = self.load(known[i])
            return frames[known[i]]

        spans: list[list[int]] = []
        for day in sorted(arrived):
            i = known.index(day)
            # Row `lags` back needs the close carried into the row before it.
            first = self._far_enough(candles, range(i - 1, -1, -1), i,
                                     lambda known: len(known) > self.lookback and known[self.lags:].any())
            last = self._far_enough(candles, range(i + 1, len(known)), i,
                                    lambda known: len(known) >= self.lookback and known[:-self.lags].any())
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = max(last, spans[-1][1])
            else:
                spans.append([first, last])
        times = np.concatenate(list(arrived.values()))
        for first, last in spans:
            yield self._context(key[0], first, pd.concat([candles(i) for i in range(first, last + 1)]), times)
        if self.keep_rows:
            self._forget(candles, known)

    def _far_enough(self, candles, days: range, day: int, enough) -> int:
        """The last of ``days`` to load until ``enough`` holds for the rows passed, nearest first: is a close known?"""
        closes = np.array([], dtype=bool)
        for i in days:
            if enough(closes):
                break
            closes = np.append(closes, candles(i)["close"].notna().to_numpy()[::days.step])
            day = i
        return day

    def _context(self, symbol: str, segment: int, d: pd.DataFrame, times: np.ndarray) -> pd.DataFrame:
        d = d.reset_index(drop=True)
        n = len(d)
        at = np.flatnonzero(d["ts"].isin(times))
        closes = np.append(np.flatnonzero(d["close"].notna()), n)
        next_close = closes[np.searchsorted(closes[:-1], at, side="right")]
        end = np.minimum(np.maximum(at + self.lookback, next_close + self.lags), n - 1)
        edges = np.bincount(at, minlength=n + 1) - np.bincount(end + 1, minlength=n + 1)
        return pd.DataFrame({"symbol": symbol, "segment": segment, "ts": d["ts"], **{c: d[c] for c in VALUES},
                             "filled": d["close"].ffill(), "arrived": d["ts"].isin(times),
                             "reached": np.cumsum(edges)[:n] > 0})

    def _forget(self, candles, known: list[int]) -> None:
        rows = 0
        for i in range(len(known) - 1, -1, -1):
            if rows >= self.keep_rows:
                self.days.removeKey((known[i],))
            else:
                rows += len(candles(i))


def by_symbol(stream: DataFrame, processor: CandleDays, schema: str) -> DataFrame:
    """Run ``processor`` on the deliveries of every symbol."""
    bars = keyed_bars(stream).select("symbol", F.unix_micros("ts").alias("ts"), "bar_id",
                                     F.unix_micros("fetched_at").alias("fetched_at"), *VALUES)
    return bars.groupBy("symbol").transformWithStateInPandas(processor, schema, "Append", "None")


def lag_features(context: DataFrame, lags: int = series.DEFAULT_LAGS) -> DataFrame:
    """Lag features of the rows that :class:`FeatureContext` passes on, as the batch jobs compute them."""
    rows = context.withColumn("ts", F.timestamp_micros("ts"))
    return series.add_lag_features(rows, lags, series.Layout(("symbol", "segment"), "filled"))
