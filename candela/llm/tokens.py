"""Token ids of a corpus in Parquet files that allow selective reads.

A row holds one document: its id, its place in the corpus and its token ids as
a list column. Rows are in doc_id order. Ids are dictionary-encoded with delta
encoding as the fallback, row groups are small and carry page indexes, so a
reader fetches the columns and pages it needs.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import documents
from candela.session import job_dir

END_OF_DOCUMENT = 2
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 600_000
FILE_OPTIONS = {
    "compression": "zstd", "parquet.block.size": str(16 << 20), "parquet.page.size": str(1 << 20),
    "parquet.dictionary.page.size": str(1 << 20), "parquet.writer.version": "PARQUET_2_0",
}
# White space as Unicode defines it. Byte-level vocabularies never merge a letter or digit with a mark or
# white space after it, so a text can be cut there: white space, marks, then letters and digits make a piece.
_WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{_WHITE}]*(?:[^\\w{_WHITE}]|_)*[^\\W_]+|[{_WHITE}]*(?:[^\\w{_WHITE}]|_)+|[{_WHITE}]+")


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of text once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if t and any(s in t for s in self.special) else PIECES.findall(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({c for pieces in split if pieces for c in pieces if c not in self.known})
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        return [self._whole(t) if pieces is None else b"".join(map(self.known.__getitem__, pieces))
                for t, pieces in zip(texts, split)]

    def _whole(self, text: str) -> bytes:
        """A text that names a special token, which may stand inside a piece."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker: what one task has encoded, later ones know."""
    return PieceEncoder(definition)


def _encoded(definition, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = piece_encoder(definition.value), 0
        stop = np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids = [np.frombuffer(b + stop, "<i4") for b in encoder.encode(rows["text"].to_pylist())]
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], rows["part"], pa.array(before + ends - sizes), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.concatenate(ids))),
                ], ["doc_id", "part", "part_start", "n_tokens", "ids"])
                before += int(ends[-1])
    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode every text, append `end`, and write the ids to `path` in doc_id order.

    `tokenizer` is the definition (JSON) of a byte-level tokenizer. Null texts
    count as empty; rows without doc_id come first; repeated rows are all kept.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(_encoded(definition, end),
                 "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): `start` counts the ids of all documents before."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written part.
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    return rows.join(parts, "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"],
                                          pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files say of each."""
    path = job_dir(spark, "tokens")
    write_tokens(documents(spark, root), tokenizer_definition(tokenizer_path), path)
    return read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer's JSON, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
