"""Sinks: result tables written as Parquet or CSV, then read back.

Writers target a folder the caller names; jobs pass a fresh folder under the
cluster's checkpoint root. Nothing is overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sorted(df: DataFrame, path: str, by: list[str]) -> None:
    """Parquet in ascending ``by`` order across and within files."""
    df.orderBy(*by).write.mode("errorifexists").parquet(path)


def write_csv_time_first(df: DataFrame, path: str, ts: str = "ts") -> bool:
    """CSV with a header and the time column first; nothing is written when empty.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    cols = [ts] + [c for c in df.columns if c != ts]
    (df.select(*cols).write.mode("errorifexists").option("header", True)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return True


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def record_size(spark: SparkSession, df: DataFrame, path: str, name: str = "rows") -> int:
    """Count ``df`` and write the count as a one-row table at ``path``."""
    n = df.count()
    spark.createDataFrame([(n,)], f"{name} long").withColumn(
        "recorded_at", F.current_timestamp()).write.mode("errorifexists").parquet(path)
    return n
