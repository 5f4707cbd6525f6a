"""A market-data provider as a Spark data source.

``spark.read.format(name)`` asks a caller's provider for the bars of a list of
symbols between two instants. Each task fetches a few symbols over a part of the
time, so a long history of one symbol is fetched by many tasks, and a lost
task repeats only its own requests.

    spark.dataSource.register(provider_source("bars_api", fetch))
    spark.read.format("bars_api").options(symbols="AAPL,MSFT", start="2026-03-07", end="2026-03-14").load()
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from candela.sources.ingest import PRICE_FIELDS, SCHEMA

Provider = Callable[[str, dt.datetime, dt.datetime], pd.DataFrame]
SYMBOLS_PER_TASK = 20
DAYS_PER_TASK = 7.0
ARROW_SCHEMA = pa.schema([("symbol", pa.string()), ("ts", pa.timestamp("us", "UTC")),
                          *[(c, pa.float64()) for c in PRICE_FIELDS]])


@dataclass
class Request(InputPartition):
    symbols: list[str]
    start: dt.datetime
    end: dt.datetime


def _instant(text: str) -> dt.datetime:
    """An ISO time; UTC unless it says otherwise."""
    t = dt.datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


class ProviderReader(DataSourceReader):
    def __init__(self, provider: Provider, options: dict[str, str]):
        missing = [o for o in ("symbols", "start", "end") if o not in options]
        if missing:
            raise ValueError(f"options missing: {', '.join(missing)}")
        self.provider = provider
        self.symbols = sorted({s.strip() for s in options["symbols"].split(",")} - {""})
        self.start, self.end = _instant(options["start"]), _instant(options["end"])
        self.per_task = int(options.get("symbolsPerTask", SYMBOLS_PER_TASK))
        self.step = dt.timedelta(days=float(options.get("daysPerTask", DAYS_PER_TASK)))
        if self.per_task < 1 or self.step <= dt.timedelta(0):
            raise ValueError("symbolsPerTask and daysPerTask must be positive")

    def partitions(self) -> list[Request]:
        out, start = [], self.start
        while start < self.end:
            end = min(start + self.step, self.end)
            out += [Request(self.symbols[i:i + self.per_task], start, end)
                    for i in range(0, len(self.symbols), self.per_task)]
            start = end
        return out or [Request([], self.start, self.end)]

    def read(self, partition: Request) -> Iterator[pa.RecordBatch]:
        for symbol in partition.symbols:
            bars = self.provider(symbol, partition.start, partition.end)
            if bars is None or len(bars) == 0:
                continue
            rows = bars.reindex(columns=["ts", *PRICE_FIELDS]).assign(symbol=symbol)
            rows["ts"] = pd.to_datetime(rows["ts"], utc=True)
            yield from pa.Table.from_pandas(rows, ARROW_SCHEMA, preserve_index=False).to_batches()


def provider_source(source_name: str, provider: Provider) -> type[DataSource]:
    """A data source called ``source_name`` that serves the bars of ``provider(symbol, start, end)``.

    The provider returns bars in [start, end), or None. Options: symbols (separated by commas), start
    and end (ISO times), symbolsPerTask and daysPerTask.
    """
    class ProviderSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ProviderReader(provider, self.options)

    return ProviderSource
