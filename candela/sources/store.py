"""A bar table that batches of deliveries are merged into.

Each batch is one part of a partitioned Parquet table, and reading keeps the
latest delivery of every bar (latest ``fetched_at``, then highest ``bar_id``).
So batches may come in any order, and repeating one replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.dedup import latest_per_key
from candela.sources.candles import DELIVERY_ORDER, KEY, PRICE_COLUMNS, keyed_bars

STORE_COLUMNS = KEY + PRICE_COLUMNS + ["bar_id", "fetch_id", "fetched_at"]
STORE_SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, close double, "
                "adj_close double, volume double, bar_id long, fetch_id long, fetched_at timestamp, part string")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_parts(rows: DataFrame, path: str, part: str = "part") -> None:
    """Write ``rows`` to the table at ``path``, in place of what the same values of ``part`` held before."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


class BarStore:
    def __init__(self, spark: SparkSession, path: str, row_filter=None):
        self.spark = spark
        self.path = path
        self.row_filter = row_filter

    def merge(self, batch: DataFrame, part: str | None = None) -> None:
        """Add deliveries as the part named ``part``; without a name, each fetch in ``batch`` is a whole part."""
        new = keyed_bars(batch)
        if self.row_filter is not None:
            new = new.where(self.row_filter)
        name = F.col("fetch_id").cast("string") if part is None else F.lit(part)
        rows = new.select(*STORE_COLUMNS, name.alias("part"))
        # Ranges keep small parts in one file each and spread a large one over many tasks.
        replace_parts(rows.repartitionByRange("part", "symbol", "ts"), self.path)

    def read(self) -> DataFrame:
        """The latest delivery of every bar; no rows before the first merge."""
        if path_exists(self.spark, self.path):
            rows = self.spark.read.schema(STORE_SCHEMA).parquet(self.path)
        else:
            rows = self.spark.createDataFrame([], STORE_SCHEMA)
        return latest_per_key(rows, KEY, DELIVERY_ORDER, PRICE_COLUMNS + ["fetch_id"]).select(*STORE_COLUMNS)

    def candles(self) -> DataFrame:
        return self.read().select(*KEY, *PRICE_COLUMNS)
