"""Exact top-k search over sparse or dense integer vectors by MaxScore.

A vector's components are the weights of its terms. A term's bound is the most
it can add to a query's score within a block of rows. Terms are taken from the
largest bound down. Once the bounds left cannot lift a row to the k-th best score
so far, the terms left are non-essential: they are looked up only for the rows
that are still competitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows and queries of one search task. Each query visits every block of rows.
ROWS = 8192
QUERIES = 1024
#: Terms looked up before rows are dropped again.
STEP = 8


def best_rows(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the k best rows (ties to smaller ids); `columns` has a line per term."""
    bounds = np.maximum(query * columns.max(axis=1), query * columns.min(axis=1))
    terms = np.argsort(-bounds, kind="stable")
    left = np.r_[np.cumsum(bounds[terms][::-1])[::-1], 0]
    first = query @ columns[:, :16 * k]
    first = first[ids[:16 * k] != own]
    least = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    essential = max(1, int(np.searchsorted(-left, -least, "right")))
    rows = np.flatnonzero(ids != own)
    scores = (query[terms[:essential]] @ columns[terms[:essential]])[rows]
    for at in range(essential, len(terms), STEP):
        competitive = scores + left[at] >= least
        rows, scores = rows[competitive], scores[competitive]
        more = terms[at:at + STEP]
        scores = scores + query[more] @ columns[np.ix_(more, rows)]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _search(k: int):
    def matrix(table: pa.Table) -> np.ndarray:
        vectors = table["weights"].to_pylist()
        out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
        for i, v in enumerate(vectors):
            out[i, :len(v)] = v
        return out

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            asked, columns = matrix(queries), np.ascontiguousarray(matrix(rows).T)
            ids = rows["id"].to_numpy()
            width = min(asked.shape[1], len(columns))  # components that one side lacks add nothing
            for own, query in zip(queries["id"].to_pylist(), asked[:, :width]):
                if width:
                    at, scores = best_rows(columns[:width], ids, query, own, k)
                else:
                    at = np.argsort(ids[ids != own])[:k]
                    scores = np.zeros(len(at))
                found.append((np.full(len(at), own), ids[at], scores.astype(np.int64)))
        query, row, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()),
                         "score": pa.array(score, pa.int64())})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k rows of highest inner product, ties to smaller ids.

    Both tables have (id, weights array of integers); scores must stay below 2**53.
    Rows with the query's own id are no candidates. Null ids or weights take no part.
    Blocks of queries meet blocks of rows, each pair of blocks in a task of its
    own that returns at most k rows a query.
    """
    vectors, queries = (t.select("id", "weights").dropna() for t in (vectors, queries.dropDuplicates(["id"])))
    row_blocks, query_blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, ROWS), (queries, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = queries.withColumn("i", own(query_blocks)).withColumn("j", every(row_blocks))
    rows = vectors.withColumn("j", own(row_blocks)).withColumn("i", every(query_blocks))
    found = (asked.groupBy("i", "j").cogroup(rows.groupBy("i", "j"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on components in 64ths."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    whole = vectors.filter(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    weights = whole.select("id", F.transform("x", lambda x: F.floor(64 * x)).alias("weights"))
    return top_k(weights, weights.filter("id % 20 = 0"), 20)
