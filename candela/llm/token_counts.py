"""Token counts of documents in flat token files that have no index.

The files are consecutive blocks of one stream of fixed-width ids, in which an
end-of-document id closes each document. Tasks search byte ranges of the blocks
for that id. A prefix scan over the ranges' totals then places every range in the
stream and gives a document that crosses ranges or blocks its true start.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import documents
from candela.llm.tokens import piece_encoder, tokenizer_definition
from candela.session import job_dir

#: Closes a document in the files of write_flat_tokens.
FLAT_END = 0
#: Ids searched at once.
SEARCHED = 1 << 20
#: Bytes that are read at once: whole ids of any width.
RANGE = 8 << 20


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _read(path: str, at: int, size: int) -> pa.Buffer:
    store, name = _opened(path)
    with store.open_input_file(name) as file:
        content = file.read_at(size, at)
    if len(content) != size:
        raise OSError(f"{path} ends before byte {at + size}")
    return pa.py_buffer(content)


def _ends(dtype: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, at, size) in enumerate(zip(*(batch[c].to_pylist() for c in ("path", "at", "size")))):
                content = batch["content"][i].as_buffer() if "content" in batch.schema.names else _read(path, at, size)
                ids = np.frombuffer(content, dtype)
                found = [k + 1 + np.flatnonzero(ids[k:k + SEARCHED] == end) for k in range(0, len(ids), SEARCHED)]
                ends = np.concatenate([*found, [len(ids)]]).astype(np.int64)  # the last closes the range, not a document
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), batch["file"][i].as_py())), pa.array(np.full(len(ends), at)),
                    pa.array(np.arange(len(ends))), pa.array(ends), pa.array(np.r_[0, ends[:-1]]),
                    pa.array([None] * (len(ends) - 1) + [path], pa.string()),
                ], ["file", "at", "row", "end", "before", "block"])
    return run


def _ranges(spark: SparkSession, path: str) -> DataFrame:
    """(path, at, size) of all byte ranges, dealt over tasks; with whole files as `content` if only Spark can read them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    some = files.select("path").head()
    try:
        if some:
            _opened(some["path"])
    except (pa.ArrowInvalid, OSError):
        return files.select("path", F.lit(0).cast("long").alias("at"), F.col("length").alias("size"), "content")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(RANGE).cast("long"))
    return (files.select("path", "length", F.explode(starts).alias("at"))
            .select("path", "at", F.least(F.col("length") - F.col("at"), F.lit(RANGE)).alias("size"))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))


def token_counts(spark: SparkSession, path: str, end: int, dtype: str = "<u2") -> DataFrame:
    """(document, block, row, start, n_tokens) of every document, numbered from 0 through the sorted files under `path`.

    `block` and `row` say where the document ends; n_tokens includes the end id. Ids after the
    last end id are a last document without one. Empty files and folders add nothing.
    Files may have any size. Only in stores that pyarrow can't open does one task read
    a whole file, of at most 2 GB, through Spark.
    """
    ends = _ranges(spark, path).withColumn("file", F.xxhash64("path")).mapInArrow(
        _ends(dtype, end), "file long, at long, row long, end long, before long, block string")
    order = Window.orderBy("block", "at")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range: the last one of each, which alone names its file.
    ranges = (ends.filter("block is not null")
              .select("file", "block", "at", F.col("end").alias("size"), F.col("row").alias("documents"), "before")
              .withColumn("first", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .withColumn("number", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
              .withColumn("skipped", F.coalesce(F.sum("documents").over(within), F.lit(0)))
              .withColumn("open", F.when(F.col("documents") > 0, F.col("first") + F.col("before")))
              .withColumn("open", F.coalesce(F.last("open", ignorenulls=True).over(earlier), F.lit(0)))
              .withColumn("final", F.lead("block").over(order).isNull())
              .select("file", "block", "at", "first", "number", "skipped", "open", "final"))
    start = F.when(F.col("row") == 0, F.col("open")).otherwise(F.col("first") + F.col("before"))
    # Either side grows with the files, so neither is sent to all tasks.
    return (ends.withColumn("closes", F.col("block").isNotNull()).drop("block").hint("merge")
            .join(ranges, ["file", "at"]).withColumn("start", start)
            .withColumn("n_tokens", F.col("first") + F.col("end") - F.col("start"))
            .filter("not closes or (final and n_tokens > 0)")
            .select((F.col("number") + F.col("row")).alias("document"), "block",
                    (F.col("skipped") + F.col("row")).alias("row"), "start", "n_tokens"))


def _flat(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, last, first = piece_encoder(definition.value), None, None, 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                files, numbers, firsts = rows["file"].to_numpy(), rows["row"].to_numpy(), []
                for f, n in zip(files.tolist(), numbers.tolist()):
                    if f != file or n != last + 1:
                        first = n
                    file, last = f, n
                    firsts.append(first)
                ids = [(np.frombuffer(i, "<u4") + 1).astype("<u2").tobytes() for i in encoder.encode(rows["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([rows["file"], pa.array(firsts, pa.int64()), rows["row"],
                                                  pa.array(ids, pa.binary())], ["file", "first", "row", "ids"])
    return run


def write_flat_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the token ids of all texts as flat files without an index.

    `docs` holds text and each row's place: file, a number for the file it comes from, and row, its number in it. A flat file
    holds neighbouring rows of one file, in order; its folder says which file, and the first row. Ids are stored one
    higher in two bytes each, and FLAT_END closes each text. `tokenizer` is a byte-level tokenizer's definition
    (JSON) of less than 65,535 ids. Null texts are empty.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    # The text writer copies bytes as they are and ends each row with the separator: two zero bytes.
    (docs.select("file", "row", "text").mapInArrow(_flat(definition), "file long, first long, row long, ids binary")
     .sortWithinPartitions("file", "first", "row").select("file", "first", F.col("ids").cast("string"))
     .write.partitionBy("file", "first").option("lineSep", "\0\0").text(path))


def flat_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, start, n_tokens): write all documents as flat token files and count them there."""
    path = job_dir(spark, "flat-tokens")
    docs = documents(spark, root).withColumns({"file": F.xxhash64("_metadata.file_path"), "row": F.col("_metadata.row_index")})
    write_flat_tokens(docs, tokenizer_definition(), path)
    place = lambda name: F.regexp_extract("block", f"{name}=(-?[0-9]+)/", 1).cast("long")
    counts = token_counts(spark, path, FLAT_END).select(
        place("file").alias("file"), (place("first") + F.col("row")).alias("row"), "start", "n_tokens")
    return counts.join(docs.select("file", "row", "doc_id"), ["file", "row"]).select("doc_id", "start", "n_tokens")
