"""Per-bar jobs against their reference SQL on the landed sample tables."""

import pytest

from candela.plans import bars
from tests.oracle import assert_same, duck

CASES = [
    (bars.rth_filter, bars.RTH_FILTER_SQL),
    (bars.exchange_clock, bars.EXCHANGE_CLOCK_SQL),
    (bars.intraday_pct, bars.INTRADAY_PCT_SQL),
    (bars.bar_return, bars.BAR_RETURN_SQL),
    (bars.hl_range, bars.HL_RANGE_SQL),
    (bars.candle_structure, bars.CANDLE_STRUCTURE_SQL),
    (bars.rolling_volume_stats, bars.ROLLING_VOLUME_STATS_SQL),
    (bars.volume_zscore, bars.VOLUME_ZSCORE_SQL),
    (bars.lag_features, bars.LAG_FEATURES_SQL),
    (bars.return_bursts, bars.RETURN_BURSTS_SQL),
    (bars.relative_volume, bars.RELATIVE_VOLUME_SQL),
    (bars.direction_label, bars.DIRECTION_LABEL_SQL),
    (bars.lag_training_set, bars.LAG_TRAINING_SET_SQL),
    (bars.symbol_medians, bars.SYMBOL_MEDIANS_SQL),
    (bars.liquidity_filter, bars.LIQUIDITY_FILTER_SQL),
    (bars.liquid_rth_lag_set, bars.LIQUID_RTH_LAG_SET_SQL),
    (bars.extended_features, bars.EXTENDED_FEATURES_SQL),
    (bars.extended_training_set, bars.EXTENDED_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


SERIES_CASES = [c for c in CASES if c[0].__name__ in {
    "bar_return", "rolling_volume_stats", "volume_zscore", "lag_features", "return_bursts",
    "relative_volume", "direction_label", "lag_training_set", "liquid_rth_lag_set",
    "extended_features", "extended_training_set"}]


@pytest.mark.parametrize("job,sql", SERIES_CASES, ids=[c[0].__name__ for c in SERIES_CASES])
def test_small_chunks_match_reference_sql(spark, sf001, job, sql, monkeypatch):
    """100-row chunks put most series across many chunk borders; nothing changes."""
    monkeypatch.setattr(bars, "CHUNK_ROWS", 100)
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_medians_in_few_buckets_match_reference_sql(spark, sf001, monkeypatch):
    from candela.operators import filters, quantiles
    monkeypatch.setattr(filters, "exact_medians",
                        lambda *a, **k: quantiles.exact_medians(*a, **{**k, "buckets": 3}))
    assert_same(bars.symbol_medians(spark, sf001), duck(sf001), bars.SYMBOL_MEDIANS_SQL)
    assert_same(bars.liquidity_filter(spark, sf001), duck(sf001), bars.LIQUIDITY_FILTER_SQL)
