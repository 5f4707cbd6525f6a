"""Interleaving the sources of a corpus so that every stretch of it has the target proportions.

Each source is cut into blocks. If all sources ran at once, each at the speed of
its weight, a source's block k would run in some span of time. The block may
take a slot from the one in which that span begins to the one in which it ends.
Serving the released block with the earliest deadline first meets every
deadline, so after any number of slots a source is less than one block away
from its share. A source that runs out leaves its speed to the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import documents, numbered, packed, spread_buckets
from candela.session import job_dir

BLOCK_ROWS = 8
#: Weights are whole parts of this many, so that deadlines are exact.
PARTS = 10**12
#: Blocks of a source whose slots are kept in one row.
LISTED = 512
#: Rows of slots that are written at once.
PIECE = 2000
#: A source's weight is its number of rows to this power: small sources gain on large ones.
FLATTENING = 0.7
COLUMNS = ("mix_slot", "mix_row")


def served_sources(blocks: list[int], weights: list[int]) -> Iterator[int]:
    """The source served in each slot: earliest deadline first among released blocks."""
    ends = sorted(range(len(blocks)), key=lambda i: blocks[i] / weights[i])
    # By how many sources have run out: their blocks, and the weight of the others.
    gone = [0, *accumulate(blocks[i] for i in ends)]
    left = [*accumulate((weights[i] for i in reversed(ends)), initial=0)][::-1]
    past, done = [0] * len(blocks), [0] * len(blocks)

    def reached(i: int, block: int) -> tuple[int, int]:
        """When source i has run `block` blocks at the speed of its weight, rounded down and up to slots."""
        p = past[i]
        while ends[p] != i and blocks[ends[p]] * weights[i] <= block * weights[ends[p]]:
            p += 1
        past[i] = p
        slots, rest = divmod(block * left[p], weights[i])
        return gone[p] + slots, gone[p] + slots + (rest > 0)

    following = [reached(i, 1) for i in range(len(blocks))]
    ready = [(following[i][1], i) for i in range(len(blocks))]
    heapq.heapify(ready)
    waiting: list[tuple[int, int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        i = heapq.heappop(ready)[1]
        yield i
        done[i] += 1
        if done[i] < blocks[i]:
            release = following[i][0]
            following[i] = reached(i, done[i] + 1)
            heapq.heappush(waiting, (release, following[i][1], i))


def _listed(names: list[str], blocks: list[int], weights: list[int]) -> Iterator[tuple[str, int, list[int]]]:
    """(source, part, slots): the slots of a source's blocks, LISTED blocks to a part."""
    slots, done = [[] for _ in names], [0] * len(names)
    for slot, i in enumerate(served_sources(blocks, weights)):
        slots[i].append(slot)
        done[i] += 1
        if len(slots[i]) == LISTED or done[i] == blocks[i]:
            yield names[i], (done[i] - 1) // LISTED, slots[i]
            slots[i] = []


def block_slots(spark: SparkSession, sources: list[Row]) -> DataFrame:
    """(_of, _part, _slots) for sources (name, blocks, weight).

    Each slot depends on those before, so one process plans them all from the
    sources' sizes. It writes them in pieces and holds only one.
    """
    path = job_dir(spark, "slots")
    schema = pa.schema([("_of", pa.string()), ("_part", pa.int64()), ("_slots", pa.list_(pa.int64()))])
    lists = _listed(*([x[c] for x in sources] for c in ("name", "blocks", "weight")))
    while True:
        piece = list(islice(lists, PIECE))
        table = pa.table([[x[i] for x in piece] for i in range(3)], schema=schema)
        spark.createDataFrame(table).write.mode("append").parquet(path)
        if len(piece) < PIECE:
            return spark.read.schema("_of string, _part long, _slots array<long>").parquet(path)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of `docs` in mixed order, with `mix_slot` and `mix_row`, the row's place in its block.

    `weights` gives target weights by source; sources it lacks, and all without
    it, weigh their rows to the power FLATTENING. Every row appears exactly
    once: when a source runs out, the others share its slots by their weights.
    Null is a source of its own. An empty table gives an empty one.
    """
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
                       packed(docs, COLUMNS))
    size = F.count(F.lit(1))
    weight = F.pow(F.col("rows"), F.lit(FLATTENING))
    if weights:
        given = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (f"={k}", float(w))])
        weight = F.coalesce(F.element_at(given, F.col("_source")), weight)
    sources = rows.groupBy("_source").agg(size.alias("rows")).withColumn("weight", weight)
    # One row that holds the few figures of every source.
    plan = (sources.agg(F.sort_array(F.collect_list(F.struct("_source", "rows", "weight"))).alias("s"),
                        F.sum("weight").alias("all"))
            .filter(F.size("s") > 0)
            .select(F.expr(f"""transform(s, x -> named_struct('name', x._source,
                'blocks', cast(ceil(x.rows / {block_rows}) as bigint),
                'weight', greatest(1L, cast(round({PARTS} * (x.weight / all)) as bigint))))""").alias("s")))
    planned = plan.head()
    slots = block_slots(docs.sparkSession, planned["s"] if planned else [])
    ranked = numbered(rows, ["_source"], F.pmod(F.xxhash64("doc_id"), F.lit(spread_buckets(docs))),
                      [F.col("doc_id")], "_rank")
    placed = (ranked.withColumn("_block", F.expr(f"_rank div {block_rows}"))
              .join(slots, (F.col("_source") == F.col("_of")) & (F.expr(f"_block div {LISTED}") == F.col("_part")))
              .withColumn("mix_slot", F.expr(f"_slots[cast(_block % {LISTED} as int)]"))
              .withColumn("mix_row", F.expr(f"cast(_rank % {block_rows} as int)"))
              .select("row.*", *COLUMNS))
    return placed.repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in mixed order."""
    return mix_sources(documents(spark, root))
