"""Bars fetched through a registered data source, from a provider that reads files."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.plans import bars
from candela.sources.provider import ProviderReader, provider_source


def test_source_serves_a_file_backed_provider(spark, sf0001, tmp_path):
    candles = bars.candles(spark, sf0001).where("symbol RLIKE '^[A-Z]+$'")
    names = [r.symbol for r in candles.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").limit(5).collect()]
    some = candles.where(F.col("symbol").isin(names))
    frame = some.toPandas()
    frame["ts"] = frame["ts"].dt.tz_localize("UTC")
    folder = str(tmp_path)
    for name, rows in frame.groupby("symbol"):
        rows.drop(columns="symbol").to_parquet(f"{folder}/{name}.parquet")

    def fetch(symbol, start, end):
        if symbol == "NONE":
            return None
        rows = pd.read_parquet(f"{folder}/{symbol}.parquet")
        return rows[(rows["ts"] >= start) & (rows["ts"] < end)]

    spark.dataSource.register(provider_source("file_bars", fetch))
    lo, hi = frame["ts"].min(), frame["ts"].max() + pd.Timedelta(days=1)
    got = (spark.read.format("file_bars").options(symbols=",".join([*names, "NONE"]), start=lo.isoformat(),
                                                  end=hi.isoformat(), symbolsPerTask=2, daysPerTask=1.5).load())
    steps = -(-(hi - lo) // pd.Timedelta(days=1.5))
    assert got.rdd.getNumPartitions() == 3 * steps
    assert got.columns == some.columns and got.count() == some.count() > 0
    assert got.exceptAll(some).count() == 0


def test_source_without_symbols_is_empty_and_needs_its_options(spark):
    spark.dataSource.register(provider_source("no_bars", lambda symbol, start, end: None))
    got = spark.read.format("no_bars").options(symbols="", start="2026-03-01", end="2026-03-02").load()
    assert got.count() == 0
    with pytest.raises(ValueError, match="start, end"):
        ProviderReader(None, {"symbols": "A"})
