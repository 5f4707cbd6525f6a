"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every document gets a signature: the smallest of its shingle hashes under each
of a number of hash functions. Documents are posted under (coordinate, value)
pairs. Two documents that agree on at least `needed` coordinates must share a
pair among their rarest ones, so only that prefix is posted, and common pairs
are skipped. What a posting list brings together is compared on signatures and
confirmed on the full shingle sets.

A posting list is not expanded into pairs. Its best-connected document is its
hub, and the others are compared with the hub. Documents meet several hubs, so
most copies are connected by then. Those that are still apart from a hub are
compared with the rest of its group, in blocks spread over tasks, each of which
returns a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import wordhash
from candela.llm.components import connected_components
from candela.llm.tables import documents, packed, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 64
#: Standard deviations below the expected number of agreeing coordinates at the least similarity.
MARGIN = 4.0
#: Counters that rank (coordinate, value) pairs by how common they are: a fixed 4 MB, whatever the corpus.
COUNTERS = 1 << 20
#: Size of the filter for documents whose text is fetched again.
FILTER_BITS = 1 << 25
#: Documents on each side of one comparison task.
BLOCK = 512

_FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def needed_matches(similarity: float) -> int:
    return max(1, int(COORDINATES * similarity - MARGIN * (COORDINATES * similarity * (1 - similarity)) ** 0.5))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Row i: the smallest value of set i (not empty) under each coordinate's hash function."""
    flat = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    return np.stack([np.minimum.reduceat((flat * f) >> np.uint64(32), starts) for f in _FACTORS],
                    axis=1).astype(np.uint32)


def _profiles(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in wordhash.slices(batch["text"]):
                rows = batch.slice(first, len(texts))
                sets = list(wordhash.shingle_sets(texts, shingle_words))
                full = [i for i, s in enumerate(sets) if len(s)]
                signed = dict(zip(full, signatures([sets[i] for i in full]))) if full else {}
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], rows["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([wordhash.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([signed[i].tobytes() if i in signed else None for i in range(len(sets))], pa.binary()),
                ], ["doc_id", "text_key", "n_shingles", "sum_a", "sum_b", "signature"])
    return run


def _pairs(signature: pa.Array) -> np.ndarray:
    """The (coordinate, value) pairs of each signature as hashes."""
    values = np.frombuffer(b"".join(signature.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return wordhash.mix(values.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        if len(batch):
            total += np.bincount((_pairs(batch["signature"]) % np.uint64(COUNTERS)).ravel().astype(np.int64),
                                 minlength=COUNTERS)
    if total.any():
        parts = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         ["part", "counts"])


def _add(part: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in part["counts"])
    return pd.DataFrame({"part": part["part"][:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})


def _postings(common, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(common.value, np.int32)
        for batch in batches:
            if not len(batch):
                continue
            pairs = _pairs(batch["signature"])
            often = counts[(pairs % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((pairs, often), axis=1)[:, :prefix]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.take_along_axis(pairs, order, 1).ravel().view(np.int64)),
                pa.array(np.repeat(batch["node"].to_numpy(), prefix)),
                pa.array(np.repeat(often.sum(axis=1, dtype=np.int64), prefix))], ["pair", "node", "weight"])
    return run


def _agreeing(needed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, COORDINATES)
                            for c in ("hub_signature", "signature"))
                yield pa.RecordBatch.from_arrays([batch["hub"], batch["node"],
                                                  pa.array((one == two).sum(axis=1) >= needed)],
                                                 ["hub", "node", "close"])
    return run


def similar(shared: np.ndarray | int, one: np.ndarray | int, two: np.ndarray | int, percent: int):
    return 100 * shared >= percent * (one + two - shared)


def _confirmed(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in wordhash.slices(batch["text"]):
                rows = batch.slice(first, len(texts))
                linked = [bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
                          for a, b in zip(wordhash.shingle_sets(texts, shingle_words),
                                          wordhash.shingle_sets(rows["hub_text"], shingle_words))]
                yield pa.RecordBatch.from_arrays([rows["hub"], rows["node"], pa.array(linked, pa.bool_())],
                                                 ["hub", "node", "linked"])
    return run


def _partners(needed: int):
    def run(cell: pa.Table) -> pa.Table:
        """The documents of the cell that agree closely with one on its other side."""
        nodes, opened = cell["node"].to_numpy(), cell["open"].to_numpy()
        signed = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        met = np.zeros(len(nodes), bool)
        for i in np.flatnonzero(opened):
            agreeing = ~opened & (nodes != nodes[i]) & ((signed == signed[i]).sum(axis=1) >= needed)
            met |= agreeing
            met[i] = agreeing.any()
        return pa.table({"hub": cell["hub"].filter(pa.array(met)), "node": pa.array(nodes[met], pa.int64())})
    return run


def _cells(group: DataFrame) -> DataFrame:
    """Rows (hub, node, linked, ...) dealt to cells (hub, i, j) in which each document apart from its hub
    (open) meets every other document of the group. Groups without such documents have no cells."""
    blocks = (group.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("n_open"))
              .filter("n > 1 and n_open > 0")
              .select("hub", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("n_open") / BLOCK).alias("opens")))
    rows = (group.join(blocks, "hub").withColumn("i", F.pmod(F.xxhash64("node"), F.col("opens")))
            .withColumn("j", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    return (rows.filter("not linked").withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("open", F.lit(True))
            .union(rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("opens") - 1)))
                   .withColumn("open", F.lit(False))).drop("blocks", "opens"))


def _compare(shingle_words: int, percent: int, needed: int):
    def run(cell: pa.Table) -> pa.Table:
        """Links between the cell's open documents and its others, without those that add no connection."""
        cell = cell.combine_chunks()
        nodes, opened = cell["node"].to_numpy(), cell["open"].to_numpy()
        sets = list(wordhash.shingle_sets(pa.chunked_array(cell["text"]).combine_chunks(), shingle_words))
        signed = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        _, group = np.unique(nodes, return_inverse=True)
        group[np.isin(nodes, nodes[cell["linked"].to_numpy()])] = -1
        found = []
        for i in np.flatnonzero(opened):
            for j in np.flatnonzero(~opened & ((signed == signed[i]).sum(axis=1) >= needed)):
                if group[i] != group[j] and similar(len(np.intersect1d(sets[i], sets[j], assume_unique=True)),
                                                    len(sets[i]), len(sets[j]), percent):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[i]] = group[j]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return run


def maybe_among(ids: DataFrame):
    """A test for a doc_id column that holds for every id in `ids` and for few others.

    Ids are hashed into FILTER_BITS bits, whatever their number, so that most
    texts that no one asks for are left out before a shuffle.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    maps = (ids.groupBy(F.bitmap_bucket_number(bit).alias("n"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in maps:
        bits[r["n"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.tobytes())

    @F.pandas_udf("boolean")
    def among(bit: pd.Series) -> pd.Series:
        at = bit.to_numpy()
        return pd.Series((np.frombuffer(shared.value, np.uint8)[at >> 3] >> (at & 7)) & 1 == 1)

    return among(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each group of near duplicates, in one row.

    Of rows that repeat doc_id and text one stays, and so it does of equal texts without a doc_id.
    """
    found = judged_rows(docs)
    dropped = found.filter(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_dropped")).distinct()
    same = (F.col("key") == F.col("_dropped")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return (docs.select("doc_id", F.xxhash64("text").alias("key"), packed(docs)).join(dropped, same, "left_anti")
            .dropDuplicates(["doc_id", "key"]).select("row.*"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """For every row its (doc_id, n_shingles, component_id, kept), as judged_rows gives them."""
    return judged_rows(docs, shingle_words, similarity).drop("text_key")


def judged_rows(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """For every row its (doc_id, text_key, n_shingles, component_id, kept); text_key is the text's hash.

    Words are separated by white space, A-Z read as a-z. Documents whose sets
    of distinct shingles have at least `similarity` are linked; component_id is
    the smallest doc_id that a document reaches, and that document is kept. A
    text of fewer words is one shingle. Empty and null texts are linked with
    nothing. Rows without a doc_id belong to the component of equal texts, or to none
    (null), and then are kept. Rows that repeat a doc_id count as one document.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    percent, needed = round(100 * similarity), needed_matches(similarity)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = stored(texts.mapInArrow(
        _profiles(shingle_words),
        "doc_id long, text_key long, n_shingles long, sum_a long, sum_b long, signature binary"), "profiles")
    same = ["n_shingles", "sum_a", "sum_b"]
    # Equal sets are one node, named after its smallest doc_id.
    least = profiles.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = stored(profiles.join(least, same).filter("doc_id = node")
                   .select(*same, "node", "text_key", "signature").dropDuplicates([*same, "node"]), "nodes")
    counted = (nodes.select("signature").mapInArrow(_count, "part int, counts binary")
               .groupBy("part").applyInPandas(_add, "part int, counts binary").orderBy("part").collect())
    common = spark.sparkContext.broadcast(b"".join(bytes(r["counts"]) for r in counted))
    posted = stored(nodes.select("node", "signature").mapInArrow(
        _postings(common, COORDINATES - needed + 1), "pair long, node long, weight long"), "postings")
    hubs = (posted.groupBy("pair").agg(F.max_by("node", "weight").alias("hub"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("pair", "hub"))
    met = stored(posted.join(hubs, "pair").filter("node != hub").select("hub", "node").distinct(), "met")
    signed = nodes.select("node", "signature").dropDuplicates(["node"])
    close = stored(met.join(signed, "node")
                   .join(signed.select(F.col("node").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
                   .mapInArrow(_agreeing(needed), "hub long, node long, close boolean"), "close")

    def fetched(ids: DataFrame, name: str) -> DataFrame:
        """Texts of some nodes, read again from the documents."""
        wanted = ids.distinct().join(nodes, "node").select("node", F.col("text_key").alias("key"))
        return stored(texts.filter(maybe_among(wanted))
                      .join(wanted, (F.col("doc_id") == F.col("node")) & (F.col("text_key") == F.col("key")))
                      .select("node", "text"), name)

    pairs = close.filter("close")
    text = fetched(pairs.select("node").union(pairs.select("hub")), "texts")
    checked = (pairs.join(text, "node")
               .join(text.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
               .select("hub", "node", "text", "hub_text")
               .mapInArrow(_confirmed(shingle_words, percent), "hub long, node long, linked boolean"))
    judged = stored(checked.filter("linked").distinct(), "judged")
    # What the hubs have connected, by whatever way, needs no further comparison.
    known = stored(connected_components(judged.select(F.col("hub").alias("a"), F.col("node").alias("b"))), "connected")
    group = stored(
        close.select("hub", "node").join(known, "node", "left")
        .join(known.select(F.col("node").alias("hub"), F.col("component").alias("of_hub")), "hub", "left")
        .select("hub", "node", F.coalesce(F.col("component") == F.col("of_hub"), F.lit(False)).alias("linked")), "groups")
    # Documents apart from their hub meet the others of its group: first by signature, then those that agree by text.
    partners = stored(_cells(group).join(signed, "node").groupBy("hub", "i", "j")
                      .applyInArrow(_partners(needed), "hub long, node long").distinct(), "partners")
    further = (_cells(group.join(partners, ["hub", "node"])).join(signed, "node")
               .join(fetched(partners.select("node"), "texts"), "node")
               .groupBy("hub", "i", "j").applyInArrow(_compare(shingle_words, percent, needed), "a long, b long"))
    links = judged.select(F.col("hub").alias("a"), F.col("node").alias("b")).union(further)
    found = connected_components(links)
    placed = nodes.select(*same, "node").join(found, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return (profiles.select("doc_id", "text_key", *same).join(placed, same, "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups of all documents by shingles of four words."""
    return near_duplicates(documents(spark, root), shingle_words=4)
