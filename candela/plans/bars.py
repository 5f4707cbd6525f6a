"""Per-bar jobs over candles: clocks, filters, features, labels, training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import clock
from candela.operators import filters, grid, series, splits
from candela.plans.common_sql import (CANDLES_CTE, NY, RTH_PREDICATE, RUNNING, UTC_DATE, W,
                                      lag_features_ctes, lag_names, rolling)
from candela.session import materialise, use_utc
from candela.sources.candles import CANDLE_COLUMNS, read_candles

KEY = ["symbol", "ts"]
# Rows per series chunk: each window task sees at most this many own rows.
CHUNK_ROWS = series.DEFAULT_CHUNK_ROWS


def by_chunks(df: DataFrame, build, lags: int = series.DEFAULT_LAGS,
              day_open: bool = False) -> DataFrame:
    """Per-symbol series features computed over row chunks of each series."""
    return series.chunked(df, build, series.lookback_rows(lags), CHUNK_ROWS, day_open)


def candles(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_candles(spark, root)


def rth_candles(spark: SparkSession, root: str) -> DataFrame:
    """Candles inside regular trading hours."""
    return candles(spark, root).transform(filters.rth_filter)


def lag_rows(c: DataFrame, lags: int = series.DEFAULT_LAGS) -> DataFrame:
    """Complete lag training rows over candles ``c``, computed by series chunks."""
    return by_chunks(c, lambda d, lay: series.lag_training_set(d, lags, lay), lags)


def extended_rows(c: DataFrame, lags: int = series.DEFAULT_LAGS,
                  with_next_ts: bool = False) -> DataFrame:
    """Complete extended training rows over candles ``c``, by series chunks."""
    return by_chunks(c, lambda d, lay: series.extended_training_set(d, lags, with_next_ts, lay),
                     lags, day_open=True)


def exchange_clock(spark: SparkSession, root: str) -> DataFrame:
    """New York wall time, weekday (Monday 0), minute of day and session flag."""
    c = candles(spark, root)
    return c.select(*KEY,
                    clock.local_time("ts").alias("ny_time"),
                    clock.local_weekday("ts").alias("ny_weekday"),
                    clock.local_minute_of_day("ts").alias("ny_minute"),
                    clock.is_regular_hours("ts").alias("is_rth"))


def intraday_pct(spark: SparkSession, root: str) -> DataFrame:
    out = candles(spark, root).transform(series.add_intraday_pct)
    return out.select(*KEY, "date", "day_open", "intraday_pct")


def bar_return(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root), lambda d, lay: series.add_bar_return(d, layout=lay))
    return out.select(*KEY, "ret")


def hl_range(spark: SparkSession, root: str) -> DataFrame:
    return candles(spark, root).transform(series.add_hl_range).select(*KEY, "hl_range")


def candle_structure(spark: SparkSession, root: str) -> DataFrame:
    out = candles(spark, root).transform(series.add_candle_structure)
    return out.select(*KEY, "body", "upper_wick", "lower_wick")


def rolling_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root),
                    lambda d, lay: series.add_rolling_volume(d, layout=lay))
    return out.select(*KEY, "vol_mean", "vol_std")


def volume_zscore(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root), lambda d, lay: series.add_volume_zscore(d, layout=lay))
    return out.select(*KEY, "volz")


def lag_features(spark: SparkSession, root: str, lags: int = series.DEFAULT_LAGS) -> DataFrame:
    out = by_chunks(candles(spark, root),
                    lambda d, lay: series.add_lag_features(d, lags, lay), lags)
    return out.select(*KEY, *series.lag_columns(lags))


def return_bursts(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root), lambda d, lay: series.add_return_bursts(d, layout=lay))
    return out.select(*KEY, "burst3", "burst5")


def relative_volume(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root),
                    lambda d, lay: series.add_relative_volume(d, layout=lay))
    return out.select(*KEY, "rvol20")


def direction_label(spark: SparkSession, root: str) -> DataFrame:
    out = by_chunks(candles(spark, root), lambda d, lay: series.add_direction_label(d, lay))
    return out.select(*KEY, "fut_ret", "y")


def five_bar_direction_label(spark: SparkSession, root: str) -> DataFrame:
    """Direction of the close five bars ahead, less noisy than the next bar's."""
    out = series.chunked(candles(spark, root), lambda d, lay: series.add_horizon_label(d, 5, lay),
                         chunk_rows=CHUNK_ROWS, lookahead=5)
    return out.select(*KEY, "fut_ret5", "y5")


def five_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Candles combined into periods of five minutes; nulls are skipped."""
    def at(pick, column: str):
        return pick(F.when(F.col(column).isNotNull(), F.struct("ts", column)))[column].alias(column)

    period = F.expr("timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 300))")
    return candles(spark, root).groupBy("symbol", period.alias("period_start")).agg(
        at(F.min, "open"), F.max("high").alias("high"), F.min("low").alias("low"), at(F.max, "close"),
        at(F.max, "adj_close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_bars"))


def lag_training_set(spark: SparkSession, root: str, lags: int = series.DEFAULT_LAGS,
                     rth: bool = False) -> DataFrame:
    """Training rows: 4L past lags, fut_ret and y; incomplete rows dropped."""
    base = rth_candles(spark, root) if rth else candles(spark, root)
    return lag_rows(base, lags)


def sequence_training_set(spark: SparkSession, root: str, steps: int = series.SEQUENCE_STEPS,
                          test_days: float = 1.0) -> DataFrame:
    """Regular-hours training rows for sequence models: the bars before each bar as lists, split in time."""
    # The first entry's volume z-score looks back a whole volume frame.
    rows = series.chunked(rth_candles(spark, root), lambda d, lay: series.sequence_training_set(d, steps, lay),
                          steps + series.VOLUME_FRAME, CHUNK_ROWS)
    columns = [*KEY, *[f"{family}_seq" for family in series.LAG_FAMILIES], "fut_ret", "y"]
    return splits.tag_split(materialise(rows.select(*columns)), test_days)


def regular_minute_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's regular sessions without gaps: one row back is one minute back."""
    return grid.minute_grid(rth_candles(spark, root))


def extended_features(spark: SparkSession, root: str, lags: int = series.DEFAULT_LAGS) -> DataFrame:
    return by_chunks(candles(spark, root),
                     lambda d, lay: series.extended_features(d, lags, lay), lags, day_open=True)


def liquid_candles(spark: SparkSession, root: str,
                   min_median_volume: float = filters.DEFAULT_MIN_MEDIAN_VOLUME,
                   min_price: float = filters.DEFAULT_MIN_PRICE) -> DataFrame:
    # Medians, series positions and rows all start from the candles, so these are stored once.
    return filters.liquidity_filter(materialise(candles(spark, root)), min_median_volume, min_price)


def extended_training_set(spark: SparkSession, root: str, lags: int = series.DEFAULT_LAGS,
                          min_median_volume: float = filters.DEFAULT_MIN_MEDIAN_VOLUME,
                          min_price: float = filters.DEFAULT_MIN_PRICE) -> DataFrame:
    """Complete labelled rows of liquid symbols with the full feature set."""
    liquid = liquid_candles(spark, root, min_median_volume, min_price)
    return extended_rows(liquid, lags)


def liquid_rth_lag_set(spark: SparkSession, root: str, lags: int = series.DEFAULT_LAGS,
                       min_median_volume: float = filters.DEFAULT_MIN_MEDIAN_VOLUME,
                       min_price: float = filters.DEFAULT_MIN_PRICE) -> DataFrame:
    """Lag rows from regular-hours bars of liquid symbols (medians over all bars)."""
    liquid = liquid_candles(spark, root, min_median_volume, min_price)
    return lag_rows(filters.rth_filter(liquid), lags)


def symbol_medians(spark: SparkSession, root: str) -> DataFrame:
    return filters.symbol_medians(candles(spark, root))


def liquidity_filter(spark: SparkSession, root: str,
                     min_median_volume: float = filters.DEFAULT_MIN_MEDIAN_VOLUME,
                     min_price: float = filters.DEFAULT_MIN_PRICE) -> DataFrame:
    return liquid_candles(spark, root, min_median_volume, min_price).select(*CANDLE_COLUMNS)


def rth_filter(spark: SparkSession, root: str) -> DataFrame:
    return rth_candles(spark, root).select(*CANDLE_COLUMNS)


# ---------------------------------------------------------------- reference SQL

_CANDLE_SELECT = "symbol, ts, open, high, low, close, adj_close, volume"
_LAGS = ", ".join(lag_names(5))

RTH_FILTER_SQL = f"""WITH {CANDLES_CTE}
SELECT {_CANDLE_SELECT} FROM candles WHERE {RTH_PREDICATE}"""

EXCHANGE_CLOCK_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, ts, {NY} AS ny_time, CAST(isodow({NY}) - 1 AS INTEGER) AS ny_weekday,
       CAST(hour({NY}) * 60 + minute({NY}) AS INTEGER) AS ny_minute, {RTH_PREDICATE} AS is_rth
FROM candles"""

INTRADAY_PCT_SQL = f"""WITH {CANDLES_CTE},
d AS (SELECT *, {UTC_DATE} AS date FROM candles)
SELECT symbol, ts, date, day_open, close / nullif(day_open, 0) - 1 AS intraday_pct
FROM (SELECT *, first_value(open IGNORE NULLS) OVER (PARTITION BY symbol, date ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS day_open FROM d)"""

BAR_RETURN_SQL = f"""WITH {CANDLES_CTE},
f AS (SELECT *, last_value(close IGNORE NULLS) {RUNNING} AS cc FROM candles)
SELECT symbol, ts, cc / nullif(lag(cc) {W}, 0) - 1 AS ret FROM f"""

HL_RANGE_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, ts, (high - low) / nullif(close, 0) AS hl_range FROM candles"""

CANDLE_STRUCTURE_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, ts, (close - open) / nullif(open, 0) AS body,
  CASE WHEN open IS NOT NULL AND high IS NOT NULL AND close IS NOT NULL
       THEN (high - greatest(open, close)) / nullif(close, 0) END AS upper_wick,
  CASE WHEN open IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
       THEN (least(open, close) - low) / nullif(close, 0) END AS lower_wick
FROM candles"""

ROLLING_VOLUME_STATS_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, ts,
  CASE WHEN count(volume) {rolling(60)} >= 10 THEN avg(volume) {rolling(60)} END AS vol_mean,
  CASE WHEN count(volume) {rolling(60)} >= 10 THEN stddev_samp(volume) {rolling(60)} END AS vol_std
FROM candles"""

VOLUME_ZSCORE_SQL = f"""WITH {CANDLES_CTE}, {lag_features_ctes()[1:]}
SELECT symbol, ts, volz FROM base"""

LAG_FEATURES_SQL = f"""WITH {CANDLES_CTE}, {lag_features_ctes()[1:]}
SELECT symbol, ts, {_LAGS} FROM lagged"""

RETURN_BURSTS_SQL = f"""WITH {CANDLES_CTE},
f AS (SELECT *, last_value(close IGNORE NULLS) {RUNNING} AS cc FROM candles)
SELECT symbol, ts, cc / nullif(lag(cc, 3) {W}, 0) - 1 AS burst3,
       cc / nullif(lag(cc, 5) {W}, 0) - 1 AS burst5 FROM f"""

RELATIVE_VOLUME_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, ts,
  CASE WHEN count(volume) {rolling(20)} = 20
       THEN volume / nullif(avg(volume) {rolling(20)}, 0) END AS rvol20
FROM candles"""

DIRECTION_LABEL_SQL = f"""WITH {CANDLES_CTE},
l AS (SELECT symbol, ts, lead(close) {W} / nullif(close, 0) - 1 AS fut_ret FROM candles)
SELECT symbol, ts, fut_ret, CAST(CASE WHEN fut_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y FROM l"""


FIVE_BAR_DIRECTION_LABEL_SQL = f"""WITH {CANDLES_CTE},
l AS (SELECT symbol, ts, lead(close, 5) {W} / nullif(close, 0) - 1 AS fut_ret5 FROM candles)
SELECT symbol, ts, fut_ret5, CAST(CASE WHEN fut_ret5 > 0 THEN 1 ELSE 0 END AS INTEGER) AS y5 FROM l"""

FIVE_MINUTE_BARS_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
  first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY ts) FILTER (WHERE close IS NOT NULL) AS close,
  last(adj_close ORDER BY ts) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
  sum(volume) AS volume, count(*) AS n_bars
FROM candles GROUP BY 1, 2"""


def lag_rows_ctes(source: str = "candles", lags: int = 5) -> str:
    """CTEs ending in ``lag_rows``: complete lag training rows over ``source``."""
    names = lag_names(lags)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in names + ["fut_ret"])
    return f"""{lag_features_ctes(source, lags)[1:]},
lag_rows AS (
  SELECT {_CANDLE_SELECT}, {", ".join(names)}, fut_ret,
         CAST(CASE WHEN fut_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y
  FROM lagged WHERE {complete}
)"""


LAG_TRAINING_SET_SQL = f"""WITH {CANDLES_CTE}, {lag_rows_ctes()}
SELECT * FROM lag_rows"""

SYMBOL_MEDIANS_SQL = f"""WITH {CANDLES_CTE}
SELECT symbol, count(*) AS n_bars, CAST(median(volume) AS DOUBLE) AS median_volume,
       CAST(median(close) AS DOUBLE) AS median_close
FROM candles GROUP BY symbol"""

_LIQUID_CTE = """liquid AS (
  SELECT symbol FROM candles GROUP BY symbol
  HAVING median(volume) >= 50000 AND median(close) >= 2.0
)"""

LIQUIDITY_FILTER_SQL = f"""WITH {CANDLES_CTE}, {_LIQUID_CTE}
SELECT {_CANDLE_SELECT} FROM candles WHERE symbol IN (SELECT symbol FROM liquid)"""

LIQUID_RTH_LAG_SET_SQL = f"""WITH {CANDLES_CTE}, {_LIQUID_CTE},
src AS (SELECT * FROM candles WHERE symbol IN (SELECT symbol FROM liquid) AND {RTH_PREDICATE}),
{lag_rows_ctes("src")}
SELECT * FROM lag_rows"""


def extended_features_sql(source: str = "candles", lags: int = 5) -> str:
    """CTEs ending in ``ext``: candles plus every extended feature."""
    names = ", ".join(lag_names(lags))
    return f"""{lag_features_ctes(source, lags)[1:]},
ext AS (
  SELECT {_CANDLE_SELECT}, {UTC_DATE} AS date,
    first_value(open IGNORE NULLS) OVER (PARTITION BY symbol, {UTC_DATE} ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS day_open,
    close / nullif(first_value(open IGNORE NULLS) OVER (PARTITION BY symbol, {UTC_DATE} ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) - 1 AS intraday_pct,
    {names},
    (close - open) / nullif(open, 0) AS body,
    CASE WHEN open IS NOT NULL AND high IS NOT NULL AND close IS NOT NULL
         THEN (high - greatest(open, close)) / nullif(close, 0) END AS upper_wick,
    CASE WHEN open IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
         THEN (least(open, close) - low) / nullif(close, 0) END AS lower_wick,
    cc / nullif(lag(cc, 3) {W}, 0) - 1 AS burst3,
    cc / nullif(lag(cc, 5) {W}, 0) - 1 AS burst5,
    CASE WHEN count(volume) {rolling(20)} = 20
         THEN volume / nullif(avg(volume) {rolling(20)}, 0) END AS rvol20,
    fut_ret
  FROM lagged
)"""


EXTENDED_FEATURES_SQL = f"""WITH {CANDLES_CTE}, {extended_features_sql()}
SELECT * EXCLUDE (fut_ret) FROM ext"""


def extended_training_set_sql() -> str:
    """CTEs ending in ``ets``: complete labelled rows of liquid symbols."""
    return f"""{CANDLES_CTE}, {_LIQUID_CTE},
src AS (SELECT * FROM candles WHERE symbol IN (SELECT symbol FROM liquid)),
{extended_features_sql("src")},
labelled AS (SELECT *, CAST(CASE WHEN fut_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y FROM ext),
ets AS (SELECT * FROM labelled WHERE COLUMNS(*) IS NOT NULL)"""


EXTENDED_TRAINING_SET_SQL = f"""WITH {extended_training_set_sql()}
SELECT * FROM ets"""

_BEFORE = "OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)"

SEQUENCE_TRAINING_SET_SQL = f"""WITH {CANDLES_CTE}, rth AS (SELECT * FROM candles WHERE {RTH_PREDICATE}),
{lag_features_ctes("rth")[1:]},
seqs AS (
  SELECT symbol, ts, list(ret) {_BEFORE} AS ret_seq, list(hl_range) {_BEFORE} AS range_seq,
         list(volume) {_BEFORE} AS vol_seq, list(volz) {_BEFORE} AS volz_seq, fut_ret,
         count(ret) {_BEFORE} AS n1, count(hl_range) {_BEFORE} AS n2, count(volume) {_BEFORE} AS n3,
         count(volz) {_BEFORE} AS n4
  FROM lagged),
complete AS (SELECT * FROM seqs WHERE least(n1, n2, n3, n4) = 60 AND fut_ret IS NOT NULL)
SELECT symbol, ts, ret_seq, range_seq, vol_seq, volz_seq, fut_ret,
       CAST(CASE WHEN fut_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y,
       CASE WHEN ts <= (SELECT max(ts) FROM complete) - INTERVAL 1 DAY THEN 'train' ELSE 'test' END AS split
FROM complete"""

REGULAR_MINUTE_GRID_SQL = f"""WITH {CANDLES_CTE},
kept AS (
  SELECT *, date_trunc('minute', ts) AS minute, CAST({NY} AS DATE) AS day FROM candles WHERE {RTH_PREDICATE}
  QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('minute', ts) ORDER BY ts DESC) = 1),
grid AS (
  SELECT symbol, (day + INTERVAL 570 MINUTE + i * INTERVAL 1 MINUTE) AT TIME ZONE 'America/New_York' AS minute
  FROM (SELECT DISTINCT symbol, day FROM kept), range(391) r(i)),
filled AS (
  SELECT g.symbol, g.minute, k.ts IS NULL AS is_filled, k.open, k.high, k.low, k.close, k.volume,
         last_value(k.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.minute) AS known
  FROM grid g LEFT JOIN kept k ON g.symbol = k.symbol AND g.minute = k.minute)
SELECT symbol, minute AS ts, CASE WHEN is_filled THEN known ELSE open END AS open,
       CASE WHEN is_filled THEN known ELSE high END AS high, CASE WHEN is_filled THEN known ELSE low END AS low,
       CASE WHEN is_filled THEN known ELSE close END AS close, CASE WHEN is_filled THEN 0 ELSE volume END AS volume,
       is_filled
FROM filled"""
