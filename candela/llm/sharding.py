"""Packing documents into a fixed number of shards of nearly equal size.

Documents with equal text form one indivisible group. Groups are packed by
best fit decreasing: largest first, each into the shard whose remaining
capacity is the tightest that still holds it. The capacity is the smallest for
which the given number of shards is enough.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import documents, numbered, packed, spread_buckets

SHARDS = 16
#: Items per shard that the packing plans with. Groups under a shard's 512th part travel in parcels.
PARCELS_PER_SHARD = 512


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """Bin of each item, or None if `bins` bins of `capacity` are too few.

    `free` holds (remaining capacity, bin) in order, so the tightest bin that
    fits is one binary search away.
    """
    free = [(capacity, b) for b in range(bins)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(free, (sizes[i], -1))
        if at == len(free):
            return None
        left, b = free.pop(at)
        insort(free, (left - sizes[i], b))
        placed[i] = b
    return placed


def pack(sizes: list[int], bins: int) -> list[int]:
    """Best fit decreasing at the smallest capacity, found by bisection, that `bins` bins allow.

    An item larger than an equal share of what is left fills a bin alone, so
    that it doesn't set the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > left:
        placed[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return placed
    small = [sizes[i] for i in rest]
    low = max(small[0], -(-left // (bins - alone)))
    high = low + small[0]
    best = best_fit_decreasing(small, high, bins - alone)
    while low < high:
        middle = (low + high) // 2
        found = best_fit_decreasing(small, middle, bins - alone)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    for i, b in zip(rest, best):
        placed[i] = alone + b
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, bucket: Column | None = None,
                    order: list[Column] | None = None) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... inside the shard) to every row.

    A document's size is its UTF-8 length plus one; a null text counts as
    empty. Equal texts share a shard. Rows keep all their columns; columns
    already called shard or slot are replaced. Slots follow `bucket`, then
    `order`; by default any fixed order. An empty table gives an empty one.

    Only item sizes reach the driver, at most 2 * shards * PARCELS_PER_SHARD
    of them whatever the input: groups larger than a shard's 512th part are
    items of their own, smaller ones are hashed into that many parcels.
    """
    spark = docs.sparkSession
    parcels = shards * PARCELS_PER_SHARD
    text = F.coalesce(F.col("text"), F.lit(""))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(spread_buckets(docs))) if bucket is None else bucket
    rows = docs.select(
        F.xxhash64(text).alias("_a"), F.crc32(text).alias("_b"), (F.octet_length(text).cast("long") + 1).alias("_bytes"),
        bucket.alias("_of"), F.struct(*(order or [F.col("doc_id")])).alias("_order"), packed(docs, ("shard", "slot")))
    groups = rows.groupBy("_a", "_b").agg(F.sum("_bytes").alias("_bytes"))
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    large = F.col("_bytes") > total // parcels
    items = groups.groupBy(
        F.when(large, F.col("_a")).alias("a"), F.when(large, F.col("_b")).alias("b"),
        F.when(~large, F.pmod("_a", F.lit(parcels))).alias("parcel")).agg(F.sum("_bytes").alias("size"))
    found = sorted(items.collect(), key=lambda r: (r["size"], r["a"] or 0, r["b"] or 0, r["parcel"] or 0))
    placed = list(zip(found, pack([r["size"] for r in found], shards)))
    single = spark.createDataFrame([(r["a"], r["b"], s) for r, s in placed if r["parcel"] is None],
                                   "_a long, _b long, _single int")
    mixed = spark.createDataFrame([(r["parcel"], s) for r, s in placed if r["parcel"] is not None],
                                  "_parcel long, _mixed int")
    dealt = (rows.withColumn("_parcel", F.pmod("_a", F.lit(parcels)))
             .join(F.broadcast(single), ["_a", "_b"], "left")
             .join(F.broadcast(mixed), "_parcel", "left")
             .select("row", F.coalesce("_single", "_mixed").alias("shard"), "_of", "_order"))
    return numbered(dealt.withColumnRenamed("_of", "place"), ["shard"], F.col("place"), [F.col("_order")], "slot").select(
        "row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, root).select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
