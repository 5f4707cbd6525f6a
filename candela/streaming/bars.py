"""Bar deliveries read as a stream, and sinks that may see a micro-batch twice.

Every micro-batch writes its own part of a table. A micro-batch that is replayed
after a restart from the checkpoint replaces its part, and late rows are taken
whenever they arrive (no watermark).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candela.sources.store import BarStore, path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema of the batch table."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def run_into(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
             available_now: bool = True):
    """Start ``stream`` into ``sink`` with a checkpoint; with ``available_now``
    process what is there and return when done."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings it starts with; keyed state needs this store.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        q = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        q.awaitTermination()
    return q


def keep_store(stream: DataFrame, store: BarStore, checkpoint: str, available_now: bool = True):
    """Merge every micro-batch of bar deliveries into ``store``."""
    return run_into(stream, lambda df, epoch: store.merge(df, f"batch-{epoch}"), checkpoint, available_now)
