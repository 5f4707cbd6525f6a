"""A text-quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Random indexing gives each word a fixed sparse vector and sums, over the whole
corpus, the vectors of the words around each word. A document is the mean of
its words' context vectors. The network's probabilities are calibrated by a
temperature on labelled rows that it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import wordhash
from candela.llm.tables import documents

#: Words share this many context vectors by hash.
WORDS = 1 << 13
DIMENSIONS = 32
NEIGHBOURS = (1, 2)
#: Most labelled documents that the network is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32
ACCEPTED = 0.3

# Words are runs of capitals, of other letters, of digits or of marks.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[list(wordhash.WHITE_SPACE)] = 0
_KINDS[65:91] = 1
_KINDS[97:123] = _KINDS[128:] = 2
_KINDS[48:58] = 3


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, first = wordhash.word_hashes(texts, _KINDS)
    return hashes, (hashes % np.uint64(WORDS)).astype(np.int64), first


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(WORDS * DIMENSIONS)
    for batch in batches:
        for _, texts in wordhash.slices(batch["text"]):
            hashes, words, first = _words(texts)
            row = np.repeat(np.arange(len(texts)), np.diff(first))
            # Each word's own vector has a one and a minus one.
            plus = ((hashes >> np.uint64(20)) % np.uint64(DIMENSIONS)).astype(np.int64)
            minus = ((hashes >> np.uint64(40)) % np.uint64(DIMENSIONS)).astype(np.int64)
            for n in NEIGHBOURS:
                same = row[n:] == row[:-n]
                for word, near in ((slice(n, None), slice(None, -n)), (slice(None, -n), slice(n, None))):
                    at = words[word][same] * DIMENSIONS
                    total += np.bincount(at + plus[near][same], minlength=len(total))
                    total -= np.bincount(at + minus[near][same], minlength=len(total))
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()),
                                          pa.array([p.tobytes() for p in total.reshape(64, -1)])], ["part", "sums"])


def _add(part: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": part["part"][:1], "sums": [sum(map(np.frombuffer, part["sums"])).tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of unit length from all texts: WORDS x DIMENSIONS numbers, whatever the corpus."""
    parts = (docs.select("text").mapInArrow(_contexts, "part int, sums binary")
             .groupBy("part").applyInPandas(_add, "part int, sums binary").orderBy("part").collect())
    if not parts:
        return np.zeros((WORDS, DIMENSIONS), np.float32)
    sums = np.concatenate([np.frombuffer(r["sums"]) for r in parts]).reshape(WORDS, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros without words."""
    out = np.zeros((len(texts), DIMENSIONS))
    for at, part in wordhash.slices(texts):
        _, words, first = _words(part)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        if len(full):
            out[at + full] = np.add.reduceat(vectors[words], first[full], axis=0) / sizes[full, None]
    return out


@dataclass
class Network:
    """Standardised input, a hidden tanh layer, one logit and its temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 3000, rate: float = 0.01, decay: float = 1e-4) -> Network:
    """Fit on four fifths of the rows by Adam, then set the temperature on the rest.

    Without rows, or with one label only, the network answers with the share of label 1 (a half without rows).
    """
    rng = np.random.default_rng(11)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(DIMENSIONS), x.std(axis=0) + 1e-6 if len(x) else np.ones(DIMENSIONS),
                  [rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if len(set(y.tolist())) < 2:
        net.weights[3][:] = 0 if not len(y) else 8 * (2 * y[0] - 1)
        return net
    order = rng.permutation(len(x))
    held, rest = order[:len(x) // 5], order[len(x) // 5:]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        rows = rng.choice(rest, min(512, len(rest)), replace=False)
        inputs = (x[rows] - net.mean) / net.scale
        hidden = np.tanh(inputs @ net.weights[0] + net.weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights[2] + net.weights[3], -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, net.weights[2]) * (1 - hidden ** 2)
        slopes = [inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for w, g, (m, v) in zip(net.weights, slopes, moments):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, sign = net.logits(x[held]), 2 * y[held] - 1
        losses = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 60)}
        net.temperature = min(losses, key=losses.get)
    return net


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Column:
    """Learn from all texts of `docs` and the labels of some; the result scores the column text from 0 to 1.

    Only the text is an input of a score. Null and empty texts get the score of
    a text without words. Null labels are not used. Rows that repeat a doc_id each take
    its label, and count towards training_rows.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs)
    chosen = (labels.select("doc_id", "quality").dropna().filter(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    shared = spark.sparkContext.broadcast(vectors)

    def pool(texts: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for v in pooled(texts, shared.value)], pa.binary())

    # At most training_rows small rows, in one order however the documents are partitioned.
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", F.arrow_udf(pool, "binary")("text").alias("x"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "x").limit(training_rows).collect())
    x = np.array([np.frombuffer(r["x"]) for r in known]).reshape(-1, DIMENSIONS)
    net = fit_network(x, np.array([float(r["quality"]) for r in known]))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.probability(pooled(texts, shared.value)))

    return F.arrow_udf(score, "double")("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    docs = documents(spark, root)
    score = quality_score(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
