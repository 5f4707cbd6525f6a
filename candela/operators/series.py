"""Per-symbol time-series features and labels.

A symbol's series is its candles in ``ts`` order. Offsets count rows, not
minutes, and run across gaps, nights and weekends. Every feature is a window
over ``partitionBy(symbol).orderBy(ts)`` with a ROWS frame, so a chain of
features plans as one shuffle by symbol and one sort; the window operators
stack on that sort. Base series are computed once and lagged afterwards.

Scale: the input is de-duplicated to one row per symbol and minute first, so
one symbol's series is bounded by the minutes in the queried range (about
527,000 a year) however many copies were delivered. For long histories or a
dominant symbol, :func:`chunked` runs the same features over fixed-size row
chunks of each series, each chunk carrying the rows before it that its
frames reach, so no task holds a whole symbol.

Every feature takes a :class:`Layout`: the window partition keys and,
for chunks, the column that already holds the carried-forward close.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import candle
from candela.functions.clock import utc_date
from candela.functions.numeric import change, ratio

SYMBOL, TS = "symbol", "ts"
DEFAULT_LAGS = 5
VOLUME_FRAME = 60        # rows in the rolling volume statistics
VOLUME_MIN_COUNT = 10    # non-null volumes needed for them
RVOL_FRAME = 20          # rows in the relative-volume mean
BURSTS = (3, 5)          # multi-bar return horizons
SEQUENCE_STEPS = 60      # earlier rows in a training sequence
LAG_FAMILIES = ("ret", "range", "vol", "volz")
DEFAULT_CHUNK_ROWS = 100_000
# Helper columns that :func:`chunked` adds around a build.
CHUNK_COLUMNS = ("_chunk", "_mine", "_filled")


@dataclass(frozen=True)
class Layout:
    """How a series is split into window partitions.

    ``by``: partition keys (a symbol, or a symbol and a row chunk).
    ``filled``: column already holding the close carried forward over the
    whole series; when unset it is computed inside the partition.
    """
    by: tuple[str, ...] = (SYMBOL,)
    filled: str | None = None


WHOLE = Layout()


def series_window(layout: Layout = WHOLE):
    return Window.partitionBy(*layout.by).orderBy(TS)


def trailing(rows: int, layout: Layout = WHOLE):
    """Frame of the current row and the ``rows - 1`` rows before it."""
    return series_window(layout).rowsBetween(-(rows - 1), Window.currentRow)


def running(layout: Layout = WHOLE):
    return series_window(layout).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_columns(lags: int = DEFAULT_LAGS) -> list[str]:
    """The 4L lag feature names, ordered by family: ret, range, vol, volz."""
    return [f"{fam}_lag{k}" for fam in LAG_FAMILIES for k in range(1, lags + 1)]


def carried_close(layout: Layout = WHOLE, close: str = "close") -> Column:
    """Latest non-null close at or before the row; NULL before the first."""
    if layout.filled:
        return F.col(layout.filled)
    return F.last(F.col(close), ignorenulls=True).over(running(layout))


def _drop_temp(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def add_bar_return(df: DataFrame, out: str = "ret", fill_missing: bool = True,
                   layout: Layout = WHOLE) -> DataFrame:
    """Close-to-close return over the previous row, closes carried forward."""
    w = series_window(layout)
    c = "_s_c"
    df = df.withColumn(c, carried_close(layout) if fill_missing else F.col("close"))
    df = df.withColumn(out, change(F.col(c), F.lag(c, 1).over(w)))
    return _drop_temp(df, c)


def add_hl_range(df: DataFrame, out: str = "hl_range") -> DataFrame:
    return df.withColumn(out, candle.hl_range())


def add_candle_structure(df: DataFrame) -> DataFrame:
    return df.withColumns({"body": candle.body(),
                           "upper_wick": candle.upper_wick(),
                           "lower_wick": candle.lower_wick()})


def add_rolling_volume(df: DataFrame, frame: int = VOLUME_FRAME,
                       min_count: int = VOLUME_MIN_COUNT,
                       mean: str = "vol_mean", std: str = "vol_std",
                       layout: Layout = WHOLE) -> DataFrame:
    """Trailing mean and sample deviation of volume, NULL below ``min_count``."""
    w = trailing(frame, layout)
    enough = F.count("volume").over(w) >= min_count
    return df.withColumns({mean: F.when(enough, F.avg("volume").over(w)),
                           std: F.when(enough, F.stddev_samp("volume").over(w))})


def add_volume_zscore(df: DataFrame, out: str = "volz", frame: int = VOLUME_FRAME,
                      min_count: int = VOLUME_MIN_COUNT, layout: Layout = WHOLE) -> DataFrame:
    """(volume - rolling mean) / rolling deviation; NULL for constant volume."""
    df = add_rolling_volume(df, frame, min_count, "_s_vm", "_s_vs", layout)
    df = df.withColumn(out, ratio(F.col("volume") - F.col("_s_vm"), F.col("_s_vs")))
    return _drop_temp(df, "_s_vm", "_s_vs")


def add_lag_features(df: DataFrame, lags: int = DEFAULT_LAGS, layout: Layout = WHOLE) -> DataFrame:
    """ret, range, vol and volz of the 1..L previous rows; no lag 0."""
    w = series_window(layout)
    df = add_bar_return(df, "_s_ret", layout=layout)
    df = add_hl_range(df, "_s_range")
    df = add_volume_zscore(df, "_s_volz", layout=layout)
    base = {"ret": "_s_ret", "range": "_s_range", "vol": "volume", "volz": "_s_volz"}
    df = df.withColumns({f"{fam}_lag{k}": F.lag(base[fam], k).over(w)
                         for fam in LAG_FAMILIES for k in range(1, lags + 1)})
    return _drop_temp(df, "_s_ret", "_s_range", "_s_volz")


def add_direction_label(df: DataFrame, layout: Layout = WHOLE) -> DataFrame:
    """fut_ret: next row's close / close - 1, no carrying; y = fut_ret > 0."""
    w = series_window(layout)
    df = df.withColumn("fut_ret", change(F.lead("close", 1).over(w), F.col("close")))
    return df.withColumn("y", F.when(F.col("fut_ret") > 0, 1).otherwise(0).cast("int"))


def add_horizon_label(df: DataFrame, rows: int = 5, layout: Layout = WHOLE) -> DataFrame:
    """fut_retN: close N rows later / close - 1, no carrying; yN = fut_retN > 0."""
    later = F.lead("close", rows).over(series_window(layout))
    df = df.withColumn(f"fut_ret{rows}", change(later, F.col("close")))
    return df.withColumn(f"y{rows}", F.when(F.col(f"fut_ret{rows}") > 0, 1).otherwise(0).cast("int"))


def add_return_bursts(df: DataFrame, horizons=BURSTS, layout: Layout = WHOLE) -> DataFrame:
    """burstN: carried close over the carried close N rows earlier, minus 1."""
    w = series_window(layout)
    df = df.withColumn("_s_c", carried_close(layout))
    df = df.withColumns({f"burst{n}": change(F.col("_s_c"), F.lag("_s_c", n).over(w))
                         for n in horizons})
    return _drop_temp(df, "_s_c")


def add_relative_volume(df: DataFrame, frame: int = RVOL_FRAME, out: str = "rvol20",
                        layout: Layout = WHOLE) -> DataFrame:
    """volume over the mean of the last ``frame`` volumes, all present."""
    w = trailing(frame, layout)
    full = F.count("volume").over(w) == frame
    return df.withColumn(out, F.when(full, ratio(F.col("volume"), F.avg("volume").over(w))))


def add_day_open(df: DataFrame) -> DataFrame:
    """date (UTC) and day_open, the first non-null open of the symbol's day."""
    df = df.withColumn("date", utc_date(TS))
    day = (Window.partitionBy(SYMBOL, "date").orderBy(TS)
           .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return df.withColumn("day_open", F.first("open", ignorenulls=True).over(day))


def add_intraday_pct(df: DataFrame) -> DataFrame:
    """date (UTC), day_open (first non-null open that day) and close/day_open - 1."""
    if "day_open" not in df.columns:
        df = add_day_open(df)
    return df.withColumn("intraday_pct", change(F.col("close"), F.col("day_open")))


def extended_features(df: DataFrame, lags: int = DEFAULT_LAGS, layout: Layout = WHOLE) -> DataFrame:
    """Candles plus day-open return, lags, candle shape, bursts and relative volume.

    Drops no row. Series windows run before the day window so the plan keeps
    a single shuffle by symbol.
    """
    base = [c for c in df.columns if c not in ("date", "day_open")]
    out = (df.transform(add_lag_features, lags, layout)
             .transform(add_return_bursts, layout=layout)
             .transform(add_relative_volume, layout=layout)
             .transform(add_candle_structure)
             .transform(add_intraday_pct))
    return out.select(*base, "date", "day_open", "intraday_pct", *lag_columns(lags),
                      "body", "upper_wick", "lower_wick", "burst3", "burst5", "rvol20")


def lag_training_set(df: DataFrame, lags: int = DEFAULT_LAGS, layout: Layout = WHOLE) -> DataFrame:
    """Candles, 4L lags, fut_ret and y; rows missing a lag or fut_ret dropped."""
    feats = lag_columns(lags)
    out = df.transform(add_lag_features, lags, layout).transform(add_direction_label, layout)
    return out.dropna(subset=feats + ["fut_ret"])


def extended_training_set(df: DataFrame, lags: int = DEFAULT_LAGS,
                          with_next_ts: bool = False, layout: Layout = WHOLE) -> DataFrame:
    """Extended features and labels with every incomplete row dropped.

    ``with_next_ts`` adds the time of the symbol's next candle. It is NULL only
    on a series' last row, which has no fut_ret and is dropped anyway, so the
    column never changes which rows are kept.
    """
    out = df.transform(extended_features, lags, layout).transform(add_direction_label, layout)
    if with_next_ts:
        out = out.withColumn("next_ts", F.lead(TS).over(series_window(layout)))
    return out.dropna(subset=[c for c in out.columns if c not in CHUNK_COLUMNS])


def sequence_training_set(df: DataFrame, steps: int = SEQUENCE_STEPS, layout: Layout = WHOLE) -> DataFrame:
    """The ``steps`` rows before each candle as ordered lists, oldest first, with fut_ret and y.

    ret_seq, range_seq, vol_seq and volz_seq hold what the lag features take single values of.
    Candles with fewer rows before them, a missing value in a list or no fut_ret are dropped.
    """
    base = {"ret": "_s_ret", "range": "_s_range", "vol": "volume", "volz": "_s_volz"}
    df = (df.transform(add_bar_return, "_s_ret", layout=layout).transform(add_hl_range, "_s_range")
          .transform(add_volume_zscore, "_s_volz", layout=layout).transform(add_direction_label, layout))
    # Lists leave missing values out, so a complete one has as many entries as steps.
    before = series_window(layout).rowsBetween(-steps, -1)
    df = df.withColumns({f"{family}_seq": F.collect_list(column).over(before) for family, column in base.items()})
    complete = F.col("fut_ret").isNotNull()
    for family in base:
        complete &= F.size(f"{family}_seq") == steps
    return _drop_temp(df.where(complete), "_s_ret", "_s_range", "_s_volz")


def lookback_rows(lags: int = DEFAULT_LAGS) -> int:
    """Earlier rows a chunk must see: the volume frame behind the deepest lag."""
    return max(VOLUME_FRAME - 1 + lags, RVOL_FRAME - 1, max(BURSTS), lags + 1)


def series_positions(df: DataFrame) -> DataFrame:
    """Adds ``_day``, ``_pos`` (0-based row number in the symbol's series),
    ``_filled`` (close carried forward over the whole series) and ``_before``
    (that of the previous row).

    A small per-(symbol, UTC day) table holds each day's row count and last
    close; running sums over it give every day its first position and the
    close carried in, and a window per (symbol, day) does the rest, so no
    task sees a whole symbol.
    """
    base = df.withColumn("_day", utc_date(TS))
    last_close = F.max(F.when(F.col("close").isNotNull(), F.struct(TS, "close")))["close"]
    days = base.groupBy(SYMBOL, "_day").agg(F.count(F.lit(1)).alias("_n"),
                                           last_close.alias("_last"))
    before = Window.partitionBy(SYMBOL).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(SYMBOL, "_day",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                       F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    d = base.join(days, [SYMBOL, "_day"], "inner")
    day_rows = Window.partitionBy(SYMBOL, "_day").orderBy(TS)
    so_far = day_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({
        "_pos": F.col("_start") + F.row_number().over(day_rows) - 1,
        "_filled": F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("_carried"))})
    d = d.withColumn("_before", F.coalesce(F.lag("_filled").over(day_rows), F.col("_carried")))
    return d.drop("_start", "_carried")


def chunked(df: DataFrame, build: Callable[[DataFrame, Layout], DataFrame],
            lookback: int = lookback_rows(), chunk_rows: int = DEFAULT_CHUNK_ROWS,
            with_day_open: bool = False, lookahead: int = 1) -> DataFrame:
    """Run ``build(rows, layout)`` over fixed-size row chunks of every series.

    A small per-(symbol, UTC day) table gives each day its first row's
    position in the series (running row counts) and the last close seen on
    earlier days. A window per (symbol, day) then numbers the rows and
    carries the close forward, so every row knows its position and its filled
    close without a whole-symbol task. Rows go to chunk
    ``position // chunk_rows``; a chunk's partition also holds the
    ``lookback`` rows before it and the ``lookahead`` rows after it, so ROWS frames,
    lags and the next-bar lead see exactly what they would over the whole
    series. ``build`` runs with ``Layout(("symbol", "_chunk"), "_filled")``
    and only each chunk's own rows are returned. With ``with_day_open`` the
    day's first non-null open is attached on the way (days may span chunks).
    """
    if max(lookback, lookahead) >= chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back and the look-ahead")
    cols = df.columns
    d = series_positions(df)
    extra = ["_filled"]
    if with_day_open:
        day_rows = Window.partitionBy(SYMBOL, "_day").orderBy(TS)
        whole_day = day_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        d = d.withColumns({"date": F.col("_day"),
                           "day_open": F.first("open", ignorenulls=True).over(whole_day)})
        extra += ["date", "day_open"]
    pos = F.col("_pos")
    own = F.floor(pos / chunk_rows)
    roles = F.array(
        F.struct(own.alias("_chunk"), F.lit(True).alias("_mine")),
        F.when(pos >= (own + 1) * chunk_rows - lookback,
               F.struct((own + 1).alias("_chunk"), F.lit(False).alias("_mine"))),
        F.when((pos < own * chunk_rows + lookahead) & (own > 0),
               F.struct((own - 1).alias("_chunk"), F.lit(False).alias("_mine"))))
    spread = d.select(*cols, *extra, F.explode(roles).alias("_r")).where(F.col("_r").isNotNull())
    spread = spread.select(*cols, *extra, F.col("_r._chunk").cast("long").alias("_chunk"),
                           "_r._mine")
    out = build(spread, Layout((SYMBOL, "_chunk"), "_filled"))
    return out.where("_mine").drop(*CHUNK_COLUMNS)
