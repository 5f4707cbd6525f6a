"""Pandas functions over chunks give what they give over whole series."""

import pytest

from candela.operators import apply
from candela.plans import bars
from candela.sources import csv_candles


def range_of_closes(pdf):
    """Highest close of this bar, the three before it and the two after it."""
    close = pdf["close"].astype("float64")
    out = pdf[["symbol", "ts"]].copy()
    out["top"] = close[::-1].rolling(3, min_periods=1).max()[::-1].rolling(4, min_periods=1).max()
    return out


def test_chunks_equal_whole_symbols(spark, sf0001):
    schema = "symbol string, ts timestamp, top double"
    c = bars.candles(spark, sf0001)
    rows = lambda df: sorted((r.symbol, r.ts, str(r.top)) for r in df.collect())
    whole = rows(apply.per_symbol_apply(c, range_of_closes, schema))
    for chunk_rows in (6, 50):
        def bounded(pdf):
            if len(pdf) > chunk_rows + 5:
                raise ValueError("a chunk is too large")
            return range_of_closes(pdf)
        assert rows(apply.per_chunk_apply(c, bounded, schema, 3, 2, chunk_rows)) == whole


def test_functions_must_return_a_row_for_each(spark, sf0001):
    with pytest.raises(Exception, match="returned 1 rows"):
        apply.per_chunk_apply(bars.candles(spark, sf0001), lambda pdf: pdf[["symbol"]].head(1), "symbol string").collect()


def test_files_in_two_column_orders_load_together(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("Datetime,Close,symbol\n2024-03-08 14:30:00,1.5,X\n")
    (tmp_path / "b.csv").write_text("symbol,Volume,Datetime,Close\nY,7,2024-03-08 14:31:00,2.5\n")
    got = csv_candles.load_strict(csv_candles.read_csv_text(spark, str(tmp_path))).orderBy("ts").collect()
    assert [(r.symbol, r.close, r.volume) for r in got] == [("X", 1.5, None), ("Y", 2.5, 7.0)]
