"""From raw documents to training shards.

Each stage takes (spark, docs, root), where `root` holds the tables `labels` and
`benchmark`, and returns what it keeps of `docs`. Stages are written as Parquet
between steps, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import contamination, mixing, near_duplicates, quality, sharding
from candela.llm.tables import documents, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality.quality_score(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.filter(score >= quality.ACCEPTED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that benchmark passages make up a twentieth of or more."""
    judged = contamination.contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return judged.filter(~F.col("contaminated")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in mixed order, which is the order of the written files and rows."""
    return mixing.mix_sources(docs).drop(*mixing.COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and a slot in it. Slots follow the order of `docs` if it is read from files."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # rows that come from no file have no order
        return sharding.shard_documents(docs)
    return sharding.shard_documents(docs, bucket=F.col("_metadata.file_name"), order=[F.col("_metadata.row_index")])


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over all documents."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
