"""Bar store merges and streaming jobs: equal to the batch result, order-free,
idempotent, and unchanged by a stop and restart from the checkpoint."""

import random

import pytest
from pyspark.sql import functions as F

from candela.plans import bars, streams
from candela.sources.store import BarStore
from candela.streaming.bars import keep_store, read_stream
from tests.oracle import assert_same, duck

UPSERT_SQL = streams.UPSERT_BAR_STORE_SQL


def test_upsert_matches_latest_delivery(spark, sf0001, tmp_path):
    out = streams.upsert_bar_store(spark, sf0001, str(tmp_path / "u"))
    assert_same(out, duck(sf0001), UPSERT_SQL)


def test_merge_order_and_repeats_do_not_matter(spark, sf0001, tmp_path):
    b = spark.read.parquet(f"{sf0001}/minute_bars.parquet")
    fetches = [r.fetch_id for r in b.select("fetch_id").distinct().collect()]
    random.Random(3).shuffle(fetches)
    store = BarStore(spark, str(tmp_path / "s"))
    for f in fetches[:3] + fetches + fetches[:2]:
        store.merge(b.where(F.col("fetch_id") == f))
    assert_same(store.read(), duck(sf0001), UPSERT_SQL)


def test_stream_restart_gives_same_store(spark, sf0001, tmp_path):
    # Split the deliveries into shuffled chunk files that arrive over two runs.
    b = spark.read.parquet(f"{sf0001}/minute_bars.parquet")
    chunks = b.withColumn("_c", (F.rand(11) * 6).cast("int"))
    src = tmp_path / "src"
    for i in range(6):
        chunks.where(F.col("_c") == i).drop("_c").write.parquet(str(src / f"part{i}"))
    landing = tmp_path / "landing"
    landing.mkdir()
    store = BarStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")

    def land(i):
        for f in (src / f"part{i}").glob("*.parquet"):
            f.rename(landing / f"{i}-{f.name}")

    for i in range(3):
        land(i)
    keep_store(read_stream(spark, str(landing), max_files=1), store, ckpt)
    for i in range(3, 6):
        land(i)
    keep_store(read_stream(spark, str(landing), max_files=2), store, ckpt)
    assert_same(store.read(), duck(sf0001), UPSERT_SQL)


def test_stream_jobs_equal_batch_jobs(spark, sf0001, tmp_path):
    con = duck(sf0001)
    assert_same(streams.stream_bar_store(spark, sf0001, str(tmp_path / "a")), con, UPSERT_SQL)
    assert_same(streams.stream_rth_bars(spark, sf0001, str(tmp_path / "b")), con,
                bars.RTH_FILTER_SQL)
    assert_same(streams.stream_symbol_medians(spark, sf0001, str(tmp_path / "c")), con,
                bars.SYMBOL_MEDIANS_SQL)
    assert_same(streams.stream_lag_features(spark, sf0001, str(tmp_path / "d")), con,
                bars.LAG_FEATURES_SQL)


def test_live_scoring_scores_every_bar(spark, sf0001, tmp_path):
    out = streams.stream_live_scoring(spark, sf0001, out_dir=str(tmp_path / "live"))
    n_candles = bars.candles(spark, sf0001).count()
    assert out.select("symbol", "ts").distinct().count() == n_candles
    lo, hi = out.agg(F.min("proba"), F.max("proba")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert out.where("proba IS NOT NULL AND pred IS NULL").count() == 0


def _land(source, landing, name):
    landing.mkdir(exist_ok=True)
    for f in source.glob("*.parquet"):
        f.rename(landing / f"{name}-{f.name}")


def test_medians_and_features_follow_late_batches(spark, sf0001, tmp_path):
    # Made-up arrival: deliveries land in three shuffled parts, so most bars come late; results equal batch jobs.
    b = spark.read.parquet(f"{sf0001}/minute_bars.parquet")
    b.withColumn("_h", (F.rand(5) * 3).cast("int")).write.partitionBy("_h").parquet(str(tmp_path / "parts"))
    for i in range(3):
        _land(tmp_path / "parts" / f"_h={i}", tmp_path / "landing", i)
        stream = read_stream(spark, str(tmp_path / "landing"))
        streams.keep_value_counts(stream, str(tmp_path / "counts"), str(tmp_path / "c1"))
        streams.keep_lag_features(stream, str(tmp_path / "features"), str(tmp_path / "c2"))
    assert_same(streams.counted_medians(spark, str(tmp_path / "counts")), duck(sf0001), bars.SYMBOL_MEDIANS_SQL)
    assert_same(streams.latest_lag_features(spark, str(tmp_path / "features")), duck(sf0001), bars.LAG_FEATURES_SQL)


def _bars_of(spark, lo, hi, close, fetch):
    # Made-up bars of one symbol, a minute apart.
    return spark.range(lo, hi).selectExpr(
        "'A' AS symbol", "timestamp_seconds(1700000000 + 60 * id) AS ts", "100D AS open", "900D AS high", "1D AS low",
        f"cast({close} AS double) AS close", "100D AS adj_close", "cast(1000 + id % 7 AS double) AS volume",
        f"id + 100000 * {fetch} AS bar_id", f"{fetch}L AS fetch_id", f"timestamp_seconds(1800000000 + {fetch}) AS fetched_at")


def test_late_bar_rewrites_only_what_it_reaches(spark, tmp_path):
    # Made-up series over four days; closes are missing for 200 minutes after the late bar.
    close = "CASE WHEN id BETWEEN 3001 AND 3200 THEN NULL ELSE 100 + id % 5 END"
    every = _bars_of(spark, 0, 5760, close, 1)
    late = every.where("bar_id = 103000")
    for i, rows in enumerate((every.where("bar_id != 103000"), late)):
        rows.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        _land(tmp_path / f"p{i}", tmp_path / "landing", i)
        streams.keep_lag_features(read_stream(spark, str(tmp_path / "landing")), str(tmp_path / "f"), str(tmp_path / "c"))
    written = {r.part: r["count"] for r in spark.read.parquet(str(tmp_path / "f")).groupBy("part").count().collect()}
    assert written == {0: 5759, 1: 207}  # up to the next known close and the five rows behind it
    from candela.operators import series
    want = every.transform(series.add_lag_features).select("symbol", "ts", *series.lag_columns())
    got = streams.latest_lag_features(spark, str(tmp_path / "f"))
    rounded = lambda d: d.select("symbol", "ts", *[F.round(c, 9).alias(c) for c in series.lag_columns()])
    assert rounded(got).exceptAll(rounded(want)).count() == 0 and got.count() == 5760


def test_merge_that_stops_midway_loses_nothing(spark, sf0001, tmp_path):
    b = spark.read.parquet(f"{sf0001}/minute_bars.parquet")
    store = BarStore(spark, str(tmp_path / "s"))
    store.merge(b.where("bar_id % 2 = 0"), "even")
    fails = b.where("bar_id % 2 = 1").withColumn(
        "close", F.when(F.col("bar_id") % 101 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("close")))
    with pytest.raises(Exception, match="stopped"):
        store.merge(fails, "odd")
    assert store.read().count() == b.where("bar_id % 2 = 0 AND symbol IS NOT NULL AND ts IS NOT NULL").select(
        "symbol", "ts").distinct().count()
    store.merge(b.where("bar_id % 2 = 1"), "odd")
    store.merge(b.where("bar_id % 2 = 1"), "odd")
    assert_same(BarStore(spark, str(tmp_path / "s")).read(), duck(sf0001), UPSERT_SQL)


def test_stores_without_rows_are_empty_tables(spark, sf0001, tmp_path):
    none = spark.read.parquet(f"{sf0001}/minute_bars.parquet").where("false")
    none.write.parquet(str(tmp_path / "in" / "minute_bars.parquet"))
    for job in (streams.upsert_bar_store, streams.stream_bar_store, streams.stream_rth_bars,
                streams.stream_symbol_medians, streams.stream_lag_features):
        assert job(spark, str(tmp_path / "in"), str(tmp_path / job.__name__)).count() == 0


def test_live_scores_survive_replays_and_older_deliveries(spark, tmp_path, monkeypatch):
    # Made-up bars and a stand-in model whose score is the close.
    from candela.models import gbt
    from candela.streaming import scoring
    monkeypatch.setattr(gbt, "load", lambda path: None)
    monkeypatch.setattr(gbt, "score", lambda model, df: df.withColumn("proba", F.col("close") / 1000))
    out, landing = str(tmp_path / "out"), tmp_path / "landing"

    def arrive(i, rows):
        rows.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        _land(tmp_path / f"p{i}", landing, i)

    def run():
        scoring.score_stream(read_stream(spark, str(landing)), "", out, str(tmp_path / "checkpoint"))

    def scores(batch):
        return {r.ts: r.proba for r in spark.read.parquet(out).where(f"batch = {batch}").collect()}

    arrive(0, _bars_of(spark, 0, 100, "100 + id % 5", 2))
    run()
    assert sum(p is not None for p in scores(0).values()) == 86  # row 9 has the first volume z-score, row 14 looks back on it
    arrive(1, _bars_of(spark, 100, 110, "100 + id % 5", 3))
    write = scoring.replace_parts

    def stops_after_writing(*args):
        write(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(scoring, "replace_parts", stops_after_writing)
    with pytest.raises(Exception, match="stopped"):
        run()
    first = scores(1)
    assert len(first) == 10 and None not in first.values()
    monkeypatch.setattr(scoring, "replace_parts", write)
    run()
    assert scores(1) == first
    arrive(2, _bars_of(spark, 100, 110, "500", 1))  # fetched before what is known
    run()
    assert scores(2) == first
