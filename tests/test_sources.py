"""CSV candle loaders, casting, unions and the provider-based ingest."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candela.sources import csv_candles, ingest


def write_csv(path, header, lines):
    path.write_text(",".join(header) + "\n" + "\n".join(",".join(l) for l in lines) + "\n")
    return str(path)


def test_strict_picks_first_fully_parsing_column(spark, tmp_path):
    # Made-up landed file: Datetime holds one junk value, Date is clean.
    p = write_csv(tmp_path / "a.csv", ["Datetime", "Date", "Open", "High", "Low", "Close", "Volume", "symbol"],
                  [["2024-03-08 09:30:00-05:00", "2024-03-08 14:30:00", "1", "2", "0.5", "1.5", "10", "X"],
                   ["#VALUE!", "2024-03-08 14:31:00", "1", "2", "0.5", "1.5", "10", "X"]])
    raw = csv_candles.read_csv_text(spark, p)
    assert csv_candles.strict_time_column(raw) == "Date"
    strict = csv_candles.load_strict(raw).orderBy("ts").collect()
    assert strict[0].ts == dt.datetime(2024, 3, 8, 14, 30) and strict[0].close == 1.5
    lenient = csv_candles.load_lenient(raw).orderBy("ts").collect()
    assert [r.ts for r in lenient] == [None, dt.datetime(2024, 3, 8, 14, 30)]


def test_strict_fails_without_time_column(spark, tmp_path):
    p = write_csv(tmp_path / "b.csv", ["when", "Close"], [["soon", "1"], ["later", "2"]])
    with pytest.raises(ValueError):
        csv_candles.load_strict(csv_candles.read_csv_text(spark, p))


def test_numbers_are_cast_strictly(spark, tmp_path):
    p = write_csv(tmp_path / "c.csv", ["Datetime", "Close", "Volume"],
                  [["2024-03-08 14:30:00", "abc", "1"]])
    with pytest.raises(Exception):
        csv_candles.load_strict(csv_candles.read_csv_text(spark, p)).collect()


def test_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("X", 1.0)], "symbol string, close double")
    b = spark.createDataFrame([("X", 1.0, 5.0)], "symbol string, close double, volume double")
    out = csv_candles.union_candles(a, b, csv_candles.tag_symbol(a.drop("symbol"), "Y"))
    assert out.count() == 3 and out.where(F.col("volume").isNull()).count() == 2


class FileProvider:
    """Serves bars for one symbol and time range from a landed Parquet table."""

    def __init__(self, path):
        self.path = path

    def __call__(self, symbol, start, end):
        t = pq.read_table(self.path, filters=[("symbol", "=", symbol)]).to_pandas()
        t["ts"] = pd.to_datetime(t["ts"], utc=True)
        t = t[(t["ts"] >= pd.Timestamp(start)) & (t["ts"] < pd.Timestamp(end))]
        return t.sort_values("ts")


def test_ingest_fetches_each_symbol_once(spark, sf0001):
    path = f"{sf0001}/minute_bars.parquet"
    start = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    symbols = spark.createDataFrame([("QXZ",), ("NOPE",), (None,)], "symbol string")
    got = ingest.fetch_bars(symbols, FileProvider(path), start, end, tasks=2)
    want = (spark.read.parquet(path)
            .where((F.col("symbol") == "QXZ") & (F.col("ts") >= start) & (F.col("ts") < end)))
    assert got.count() == want.count() > 0
