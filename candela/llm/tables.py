"""Helpers that several corpus operators share: stored intermediate tables and gapless numbering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.session import job_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor re-reads the files instead of repeating
    the work behind them, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, without: Iterable[str] = ()) -> Column:
    """All columns of `docs` but some as one column, `row`, so that an operator's own names can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in without]).alias("row")


def scaled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """The rows whose `embedding` is whole and finite, with x: its components times `scale`, rounded down."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.filter(finite).withColumn("x", F.transform(x, lambda v: F.floor(scale * v))).drop("embedding")


def spread_buckets(df: DataFrame) -> int:
    """How many buckets split one hot group: a few per shuffle partition."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, group: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... without gaps inside each group, by bucket, then `order`.

    Rows are numbered per (group, bucket) and shifted by the sizes of the
    buckets before, so a group that holds most rows is still dealt over tasks.
    """
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_first", F.coalesce(F.sum("_size").over(before), F.lit(0)))
             .select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_bucket").alias("_of"), "_first"))
    ranked = rows.withColumn("_row", F.row_number().over(within) - 1)
    same = F.col("_bucket").eqNullSafe(F.col("_of"))
    for g in group:
        same = same & (F.col(g) == F.col(f"_{g}"))
    return (ranked.join(sizes, same)
            .withColumn(name, F.col("_first") + F.col("_row"))
            .drop("_bucket", "_of", "_first", "_row", *[f"_{g}" for g in group]))
