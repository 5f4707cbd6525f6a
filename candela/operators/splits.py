"""Time holdouts and walk-forward fold plans.

One cutoff serves all symbols: the latest usable bar time minus the holdout
length. Spark evaluates it as a scalar subquery, so the split stays one lazy
plan and the value travels to the tasks as a literal, never as a join.

Walk-forward folds are built from the day calendar: one row per observed UTC
day, a table that grows with calendar time only. Each day knows which folds
it trains and tests, so fold rows come from exploding small integer ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.clock import utc_date

DAY_SECONDS = 86_400


def holdout_length(test_days: float) -> Column:
    """``test_days`` of elapsed time (fractions allowed) as a day-time interval."""
    return F.make_dt_interval(secs=F.lit(round(float(test_days) * DAY_SECONDS, 6)))


def holdout_cutoff(rows: DataFrame, test_days: float = 1.0) -> DataFrame:
    """One row: max_ts and cutoff = max_ts - test_days; both NULL without rows."""
    return rows.agg(F.max("ts").alias("max_ts")).select(
        "max_ts", (F.col("max_ts") - holdout_length(test_days)).alias("cutoff"))


def cutoff_value(rows: DataFrame, test_days: float = 1.0) -> Column:
    """The cutoff as a scalar-subquery column."""
    return holdout_cutoff(rows, test_days).select("cutoff").scalar()


def tag_split(rows: DataFrame, test_days: float = 1.0, out: str = "split") -> DataFrame:
    """'train' when ts <= cutoff (a row on the cutoff trains), else 'test'."""
    cutoff = cutoff_value(rows, test_days)
    return rows.withColumn(out, F.when(F.col("ts") <= cutoff, "train").otherwise("test"))


def day_calendar(rows: DataFrame) -> DataFrame:
    """date, day_index (0 for the earliest observed day), n_rows per day.

    The row numbering runs over the per-day table, one row per calendar day.
    """
    days = rows.groupBy(utc_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n_rows"))
    idx = F.row_number().over(Window.orderBy("date")) - 1
    return days.select("date", idx.cast("int").alias("day_index"), "n_rows")


def _with_day_count(cal: DataFrame) -> DataFrame:
    return cal.withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy()))


def walkforward_folds(cal: DataFrame, horizon: int = 1) -> DataFrame:
    """(fold, date, role): fold i trains on days 0..i and tests days i+1..i+h.

    Folds run 0..D-h-1; a day j trains folds j..D-h-1 and tests folds
    max(0, j-h)..j-1. No day is both train and test in one fold.
    """
    c = _with_day_count(cal)
    last = F.col("_d") - horizon - 1
    j = F.col("day_index")
    train = F.when(j <= last, F.sequence(j, last))
    first_test, last_test = F.greatest(F.lit(0), j - horizon), F.least(j - 1, last)
    test = F.when((j >= 1) & (first_test <= last_test), F.sequence(first_test, last_test))
    roles = F.array(F.struct(F.lit("train").alias("role"), train.alias("folds")),
                    F.struct(F.lit("test").alias("role"), test.alias("folds")))
    per_role = c.select("date", F.explode(roles).alias("_r"))
    out = per_role.select("date", "_r.role", F.explode_outer("_r.folds").alias("fold"))
    return out.where(F.col("fold").isNotNull()).select(
        F.col("fold").cast("int").alias("fold"), "date", "role")


def fold_sizes(cal: DataFrame) -> DataFrame:
    """Per fold (horizon 1): last training day, test day and both row counts."""
    w = Window.orderBy("day_index")
    c = cal.select("day_index", "date", "n_rows",
                   F.sum("n_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                   F.lead("date").over(w).alias("_next_date"),
                   F.lead("n_rows").over(w).alias("_next_rows"))
    return c.where(F.col("_next_date").isNotNull()).select(
        F.col("day_index").alias("fold"), F.col("date").alias("train_last_day"),
        F.col("_next_date").alias("test_day"), F.col("_cum").cast("long").alias("n_train"),
        F.col("_next_rows").cast("long").alias("n_test"))


def purged_folds(rows: DataFrame, cal: DataFrame, next_ts: str = "next_ts") -> DataFrame:
    """(fold, symbol, ts, role) with horizon 1 and look-ahead training rows purged.

    A training row of fold i is purged when the next candle of its symbol
    starts on or after the first instant of the test day d[i+1].
    """
    c = _with_day_count(cal)
    dated = rows.select("symbol", "ts", next_ts, utc_date("ts").alias("date"))
    dated = dated.join(F.broadcast(c.select("date", "day_index", "_d")), "date", "inner")
    j, last = F.col("day_index"), F.col("_d") - 2
    train = dated.where(j <= last).select(
        "symbol", "ts", next_ts, F.explode(F.sequence(j, last)).alias("fold"))
    test_day = c.select(F.col("day_index").alias("_ti"), F.col("date").alias("_test_day"))
    train = (train.join(F.broadcast(test_day), F.col("fold") + 1 == F.col("_ti"), "inner")
                  .where(F.col(next_ts).isNull()
                         | (F.col(next_ts) < F.col("_test_day").cast("timestamp")))
                  .select("fold", "symbol", "ts", F.lit("train").alias("role")))
    test = dated.where(j >= 1).select((j - 1).alias("fold"), "symbol", "ts",
                                      F.lit("test").alias("role"))
    return train.unionByName(test).select(F.col("fold").cast("int").alias("fold"),
                                          "symbol", "ts", "role")
