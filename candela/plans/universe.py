"""Symbol-universe jobs: normalise listings, build and save the universe,
report rejects and coverage, and land the universe's trailing bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import universe as uni
from candela.plans.bars import candles
from candela.plans.common_sql import CANDLES_CTE
from candela.session import job_dir, use_utc
from candela.sources import sinks
from candela.sources.candles import CANDLE_COLUMNS, candles_from_bars, read_bars
from candela.sources.listings import read_listing_entries

DEFAULT_END = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
TRAILING_DAYS = 7
CANDLE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("symbol", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close",
                                                 "adj_close", "volume")]])


def normalize_listing_symbols(spark: SparkSession, root: str) -> DataFrame:
    n = uni.normalize_listing(read_listing_entries(spark, root))
    return n.select("entry_id", "listing", "raw_symbol", "symbol", "excluded_suffix",
                    "plain", "kept")


def universe(spark: SparkSession, root: str) -> DataFrame:
    return uni.clean_universe(read_listing_entries(spark, root))


def build_symbol_universe(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the universe sorted by symbol with its size beside it; return it as written."""
    path = out_dir or job_dir(spark, "universe")
    u = universe(spark, root)
    sinks.write_sorted(u, f"{path}/symbols", ["symbol"])
    written = spark.read.parquet(f"{path}/symbols")
    sinks.record_size(spark, written, f"{path}/size", "universe_size")
    return written


def universe_by_listing(spark: SparkSession, root: str) -> DataFrame:
    return uni.universe_by_listing(read_listing_entries(spark, root))


def rejected_listing_symbols(spark: SparkSession, root: str) -> DataFrame:
    return uni.rejected_symbols(read_listing_entries(spark, root))


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    return uni.coverage(universe(spark, root), candles(spark, root))


def trailing_bars(bars: DataFrame, symbols: DataFrame, end: dt.datetime,
                  days: float = TRAILING_DAYS) -> DataFrame:
    """Candles of ``symbols`` with ts in [end - days, end), one per (symbol, ts).

    The time range is a scan filter (pushed to Parquet); the symbol list is a
    left-semi join that adaptive execution broadcasts when it is small.
    """
    start = end - dt.timedelta(days=days)
    window = bars.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    listed = window.join(symbols.select("symbol"), "symbol", "left_semi")
    return candles_from_bars(listed)


def ingest_trailing_bars(spark: SparkSession, root: str, end: dt.datetime = DEFAULT_END,
                         days: float = TRAILING_DAYS, out_dir: str | None = None) -> DataFrame:
    """Land the universe's bars for the trailing window as one CSV candle table.

    Writes nothing when no bar qualifies and then returns an empty table.
    """
    use_utc(spark)
    out = trailing_bars(read_bars(spark, root), universe(spark, root), end, days)
    path = out_dir or job_dir(spark, "candles")
    if not sinks.write_csv_time_first(out, path):
        return spark.createDataFrame([], CANDLE_SCHEMA).select(*CANDLE_COLUMNS)
    return sinks.read_csv(spark, path, CANDLE_SCHEMA).select(*CANDLE_COLUMNS)


# ---------------------------------------------------------------- reference SQL

NORMALIZED_CTE = r"""norm AS (
  SELECT *, CASE WHEN raw_symbol IS NULL THEN NULL ELSE
    replace(upper(regexp_replace(raw_symbol, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')),
            '.', '-') END AS symbol
  FROM listing_entries
),
flags AS (
  SELECT *, coalesce(length(symbol) > 4 AND right(symbol, 1) IN ('W', 'R', 'P', 'Q'), false)
              AS excluded_suffix,
         coalesce(regexp_full_match(symbol, '[A-Z0-9-]{1,6}'), false) AS plain
  FROM norm
),
flagged AS (
  SELECT *, symbol IS NOT NULL AND NOT excluded_suffix AND plain AS kept FROM flags
)"""

NORMALIZE_LISTING_SYMBOLS_SQL = f"""WITH {NORMALIZED_CTE}
SELECT entry_id, listing, raw_symbol, symbol, excluded_suffix, plain, kept FROM flagged"""

BUILD_SYMBOL_UNIVERSE_SQL = f"""WITH {NORMALIZED_CTE}
SELECT DISTINCT symbol FROM flagged WHERE kept"""

UNIVERSE_BY_LISTING_SQL = f"""WITH {NORMALIZED_CTE},
g AS (SELECT symbol, bool_or(listing = 'sp500') AS in_sp500, bool_or(listing = 'nasdaq') AS in_nasdaq,
             bool_or(listing = 'dow') AS in_dow, bool_or(listing = 'other') AS in_other
      FROM flagged WHERE kept GROUP BY symbol)
SELECT symbol, CAST(in_sp500::INT + in_nasdaq::INT + in_dow::INT + in_other::INT AS INTEGER)
       AS n_listings, in_sp500, in_nasdaq, in_dow, in_other FROM g"""

REJECTED_LISTING_SYMBOLS_SQL = f"""WITH {NORMALIZED_CTE}
SELECT symbol, CASE WHEN symbol IS NULL THEN 'null' WHEN excluded_suffix THEN 'suffix'
                    ELSE 'not_plain' END AS reason, count(*) AS n_entries
FROM flagged WHERE NOT kept GROUP BY 1, 2"""

UNIVERSE_COVERAGE_SQL = f"""WITH {NORMALIZED_CTE}, {CANDLES_CTE},
u AS (SELECT DISTINCT symbol FROM flagged WHERE kept),
s AS (SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
      FROM candles GROUP BY symbol)
SELECT coalesce(u.symbol, s.symbol) AS symbol, u.symbol IS NOT NULL AS in_universe,
       CAST(coalesce(s.n_bars, 0) AS BIGINT) AS n_bars, s.first_ts, s.last_ts
FROM u FULL OUTER JOIN s ON u.symbol = s.symbol"""

INGEST_TRAILING_BARS_SQL = f"""WITH {NORMALIZED_CTE},
u AS (SELECT DISTINCT symbol FROM flagged WHERE kept)
SELECT symbol, ts, open, high, low, close, adj_close, volume
FROM minute_bars
WHERE symbol IN (SELECT symbol FROM u)
  AND ts >= TIMESTAMPTZ '2026-03-07 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-14 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, bar_id DESC) = 1"""
