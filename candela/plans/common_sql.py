"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Candles: latest delivery per (symbol, ts); rows without either are dropped.
CANDLES_CTE = """
candles AS (
  SELECT symbol, ts, open, high, low, close, adj_close, volume
  FROM minute_bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts
                             ORDER BY fetched_at DESC, bar_id DESC) = 1
)"""

# New York wall time of a UTC instant, and the regular-hours test on it.
NY = "(ts AT TIME ZONE 'America/New_York')"
RTH_PREDICATE = (f"(isodow({NY}) <= 5 AND "
                 f"hour({NY}) * 60 + minute({NY}) BETWEEN 570 AND 960)")
UTC_DATE = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

W = "OVER (PARTITION BY symbol ORDER BY ts)"


def rolling(rows: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"


RUNNING = "OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def lag_features_ctes(source: str = "candles", lags: int = 5, prefix: str = "") -> str:
    """CTEs ``{prefix}base`` and ``{prefix}lagged``: the 4L lag features over ``source``."""
    lag_cols = ",\n    ".join(
        [f"lag(ret, {k}) {W} AS ret_lag{k}" for k in range(1, lags + 1)]
        + [f"lag(hl_range, {k}) {W} AS range_lag{k}" for k in range(1, lags + 1)]
        + [f"lag(volume, {k}) {W} AS vol_lag{k}" for k in range(1, lags + 1)]
        + [f"lag(volz, {k}) {W} AS volz_lag{k}" for k in range(1, lags + 1)])
    return f"""
{prefix}filled AS (
  SELECT *, last_value(close IGNORE NULLS) {RUNNING} AS cc,
         CASE WHEN count(volume) {rolling(60)} >= 10 THEN avg(volume) {rolling(60)} END AS vm,
         CASE WHEN count(volume) {rolling(60)} >= 10 THEN stddev_samp(volume) {rolling(60)} END AS vs
  FROM {source}
),
{prefix}base AS (
  SELECT *, cc / nullif(lag(cc) {W}, 0) - 1 AS ret,
         (high - low) / nullif(close, 0) AS hl_range,
         (volume - vm) / nullif(vs, 0) AS volz
  FROM {prefix}filled
),
{prefix}lagged AS (
  SELECT *,
    {lag_cols},
    lead(close) {W} / nullif(close, 0) - 1 AS fut_ret
  FROM {prefix}base
)"""


def lag_names(lags: int = 5) -> list[str]:
    return [f"{fam}_lag{k}" for fam in ("ret", "range", "vol", "volz") for k in range(1, lags + 1)]
