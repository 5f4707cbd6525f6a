"""Session settings the jobs rely on, and where jobs keep their state.

Bar times are UTC instants and every calendar day in the library is a UTC day
unless it says New York, so jobs pin the session time zone to UTC.
Tables that cut lineage (stores, checkpoints, saved models) live under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS...) that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candela-ckpt-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, cutting its lineage.

    Unlike a checkpoint of rows, the table is columnar, so later steps read only the columns they need.
    """
    path = job_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
