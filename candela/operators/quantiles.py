"""Exact medians without holding a group's values in one task.

Values are counted per (group, value) first, which combines before the
shuffle. Each group's range is cut into buckets on a logarithmic scale, bucket
sizes locate the two middle ranks, and only the buckets that hold them are
ranked. Every group goes this way, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEDIAN_BUCKETS = 1024


def exact_medians(df: DataFrame, by: Sequence[str], values: dict[str, str],
                  extra: Sequence = (), buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """Per group: ``extra`` aggregates and the exact median of each column.

    ``values`` maps input columns to output names. A median is the mean of the
    two middle values, NULLs skipped; it is NULL for a group without values.
    ``by`` columns must not be NULL.
    """
    by = list(by)
    group = [*by, "_column"]
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_v"))
        for i, c in enumerate(values)])).alias("_x")).select(*by, "_x.*").where("_v IS NOT NULL")
    counts = long.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    medians = medians_of_counts(counts, by, list(values.values()), buckets)
    groups = df.groupBy(*by).agg(*extra) if extra else df.select(*by).distinct()
    return groups.join(medians, by, "left")


def medians_of_counts(counts: DataFrame, by: Sequence[str], names: Sequence[str],
                      buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """Exact medians of counted values: ``_c`` times the value ``_v`` in column number ``_column`` of each group.

    ``names`` holds the output name of every column number.
    """
    group = [*by, "_column"]
    counts = counts.withColumn("_at", F.signum("_v") * F.log1p(F.abs("_v")))
    spans = counts.groupBy(*group).agg(F.min("_at").alias("_least"), F.max("_at").alias("_most"),
                                       F.sum("_c").alias("_n"))
    width = F.col("_most") - F.col("_least")
    # Not-a-number and infinite values leave a group in one bucket, which is exact too.
    place = F.when(width > 0, F.floor((F.col("_at") - F.col("_least")) / width * (buckets - 1))).otherwise(0)
    placed = counts.join(spans, group).select(*group, "_v", "_c", "_n", place.alias("_bucket"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    middle = (placed.groupBy(*group, "_bucket").agg(F.sum("_c").alias("_size"), F.first("_n").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
              .withColumn("_low", F.expr("(_n + 1) div 2")).withColumn("_high", F.expr("_n div 2 + 1"))
              .where("_before < _high AND _before + _size >= _low")
              .select(*group, "_bucket", "_before", "_low", "_high"))
    run = Window.partitionBy(*group, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (placed.join(middle, [*group, "_bucket"])
              .withColumn("_last", F.col("_before") + F.sum("_c").over(run)))

    def ranked_at(i: int, rank: str):
        holds = (F.col(rank) > F.col("_last") - F.col("_c")) & (F.col(rank) <= F.col("_last"))
        return F.max(F.when((F.col("_column") == i) & holds, F.col("_v")))

    return ranked.groupBy(*by).agg(*[((ranked_at(i, "_low") + ranked_at(i, "_high")) / 2).alias(out)
                                     for i, out in enumerate(names)])
