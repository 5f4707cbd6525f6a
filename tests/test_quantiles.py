"""Bucketed exact medians against the built-in exact median."""

import random

import pytest
from pyspark.sql import functions as F

from candela.operators.quantiles import exact_medians


@pytest.mark.parametrize("buckets", [2, 4, 1024])
def test_matches_builtin_median(spark, buckets):
    # Made-up groups: one dominant with heavy ties, a single value, all nulls, even and odd sizes, non-finite values.
    rng = random.Random(9)
    rows = [("hot", float(rng.randint(0, 30))) for _ in range(2001)]
    rows += [("even", float(v)) for v in (5, 1, 3, 9)] + [("one", 7.0)]
    rows += [("nulls", None), ("nulls", None)] + [("wide", rng.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [("mixed", None), ("mixed", 2.0), ("mixed", 2.0), ("mixed", 8.0)]
    rows += [("odd", float(v)) for v in ("nan", "inf", "3", "4", "5")] + [("edge", float(v)) for v in ("-inf", "1", "2")]
    df = spark.createDataFrame([(g, x, -x if x else x) for g, x in rows], "g string, x double, y double")
    count = F.count(F.lit(1)).alias("n")
    got = {r.g: r for r in exact_medians(df, ["g"], {"x": "a", "y": "b"}, extra=[count], buckets=buckets).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(count, F.median("x").alias("a"), F.median("y").alias("b")).collect()}
    assert got.keys() == want.keys()
    assert got["nulls"] == want["nulls"]
    for g in want.keys() - {"nulls"}:
        assert got[g][1:] == pytest.approx(want[g][1:], rel=1e-12, abs=1e-12, nan_ok=True)
