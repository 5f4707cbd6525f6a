"""The corpus pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_shard_the_rest(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    got = corpus_pipeline.run(spark, root)
    assert got.columns == [*documents.columns, "shard", "slot"]
    rows = got.collect()
    assert 0 < len(rows) < documents.count()
    assert len({r.doc_id for r in rows}) == len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_one_row_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (4, three + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, one), (None, two), (3, three)], key=str)
