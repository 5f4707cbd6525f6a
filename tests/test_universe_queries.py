"""Universe jobs against reference SQL, and hand-built symbol cases."""

import pytest

from candela.operators import universe as uni
from candela.plans import universe
from tests.oracle import assert_same, duck

CASES = [
    (universe.normalize_listing_symbols, universe.NORMALIZE_LISTING_SYMBOLS_SQL),
    (universe.build_symbol_universe, universe.BUILD_SYMBOL_UNIVERSE_SQL),
    (universe.universe_by_listing, universe.UNIVERSE_BY_LISTING_SQL),
    (universe.rejected_listing_symbols, universe.REJECTED_LISTING_SYMBOLS_SQL),
    (universe.universe_coverage, universe.UNIVERSE_COVERAGE_SQL),
    (universe.ingest_trailing_bars, universe.INGEST_TRAILING_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_hand_built_symbols(spark):
    # Made-up raw listing values covering the clean-up rules.
    raw = [" brk.b ", "\tbrk.b\n", "BRK-B", "SNOW", "GOOGL", "NA", "ABCDW", "ABCDR", "ABCDP",
           "ABCDQ", "bac.w", "ABCDEFG", "AB$C", "", None, " gear　", "ＡＢ"]
    df = spark.createDataFrame([(r,) for r in raw], "raw_symbol string")
    got = sorted(r.symbol for r in uni.clean_universe(df).collect())
    assert got == ["BRK-B", "GEAR", "GOOGL", "NA", "SNOW"]


def test_written_universe_is_sorted(spark, sf001, tmp_path):
    out = universe.build_symbol_universe(spark, sf001, str(tmp_path / "u"))
    rows = [r.symbol for r in out.collect()]
    assert rows == sorted(rows)
    assert spark.read.parquet(str(tmp_path / "u" / "size")).first().universe_size == len(rows)


def test_trailing_bars_empty_window_writes_nothing(spark, sf001, tmp_path):
    import datetime as dt
    end = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    out = universe.ingest_trailing_bars(spark, sf001, end=end, out_dir=str(tmp_path / "c"))
    assert out.count() == 0
    assert not (tmp_path / "c").exists()
