"""Landed-line loaders against reference SQL, plus hand-built parsing cases."""

import datetime as dt

import pytest
from candela.plans import landed
from tests.oracle import assert_same, duck

CASES = [
    (landed.bar_text_quarantine, landed.BAR_TEXT_QUARANTINE_SQL),
    (landed.landed_file_time_column, landed.LANDED_FILE_TIME_COLUMN_SQL),
    (landed.load_landed_bars_strict, landed.LOAD_LANDED_BARS_STRICT_SQL),
    (landed.load_landed_bars_lenient, landed.LOAD_LANDED_BARS_LENIENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_strict_fails_without_accepted_file(spark, tmp_path):
    # Made-up landed lines whose only time values are junk.
    rows = [(1, "f.csv", 1, "pending", None, "1", "1", "1", "1", "1", "X")]
    cols = ("line_id long, file_name string, line_no int, datetime string, date string, "
            "open string, high string, low string, close string, volume string, symbol string")
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "bar_text.parquet"))
    with pytest.raises(ValueError):
        landed.load_landed_bars_strict(spark, str(tmp_path), str(tmp_path / "q"))
