"""Candles stored so that series jobs need no shuffle.

The table is bucketed by symbol and sorted by symbol and time. A window over a
symbol's series, an aggregate by symbol or a join on symbol then starts from
the files as they lie; only writing the table shuffles. A bucket holds whole
symbols, and one symbol has at most one candle a minute, so buckets stay even
as long as there are many more symbols than buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKETS = 64


def write_candle_table(candles: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``candles``, one row per symbol and time, as the new table ``table`` with its files under ``path``.

    Rows are dealt to the buckets before they are written, so each bucket is one sorted file.
    """
    (candles.repartition(buckets, "symbol").write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, "symbol").sortBy("symbol", "ts").option("path", path).saveAsTable(table))
    return candles.sparkSession.table(table)


def open_candle_table(spark: SparkSession, table: str, path: str, schema: StructType,
                      buckets: int = BUCKETS) -> DataFrame:
    """Make a table written earlier known to a session whose catalog doesn't hold it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (symbol) SORTED BY (symbol, ts) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)
