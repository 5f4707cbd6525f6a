"""Symbol listings: landed listing tables and per-listing files.

The listings land as one table of entries (``listing``, ``raw_symbol``...).
Listings fetched as separate files, one symbol per line in the first column,
are read with :func:`read_listing_files` into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import read_table


def read_listing_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_entries")


def read_listing_files(spark: SparkSession, paths: dict[str, str], header: bool = True) -> DataFrame:
    """Union of listing CSV files; the first column of each is the raw symbol."""
    parts = []
    for listing, path in paths.items():
        df = spark.read.option("header", header).csv(path)
        parts.append(df.select(F.lit(listing).alias("listing"),
                               F.col(df.columns[0]).alias("raw_symbol")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
