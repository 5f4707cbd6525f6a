"""Classification and trading metrics over scored rows, per optional group.

Inputs carry ``y`` (0/1 realised direction), ``pred`` (0/1 signal), ``proba``
(score) and ``fut_ret`` (next-bar return). Every metric is an aggregate, so
Spark computes it partially per partition and merges; a large group costs a
few counters, never a buffer of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import ratio

AUC_BUCKETS = 1024


def signal(proba: Column, threshold) -> Column:
    """1 when proba >= threshold (a probability on the threshold signals), else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(proba >= t, 1).otherwise(0).cast("int")


def long_signals(df: DataFrame, pred: str = "pred") -> DataFrame:
    """Rows with a long signal."""
    return df.where(F.col(pred) == 1)


def _cnt(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def confusion_columns(y: str = "y", pred: str = "pred") -> list[Column]:
    yc, pc = F.col(y), F.col(pred)
    return [_cnt((yc == 0) & (pc == 0)).alias("tn"), _cnt((yc == 0) & (pc == 1)).alias("fp"),
            _cnt((yc == 1) & (pc == 0)).alias("fn"), _cnt((yc == 1) & (pc == 1)).alias("tp")]


def rates_from_confusion() -> dict[str, Column]:
    """accuracy, precision, recall, f1 (class 1); 0 when a denominator is 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    zero = F.lit(0.0)
    return {"accuracy": F.coalesce(ratio((tp + tn).cast("double"), n), zero),
            "precision": F.coalesce(ratio(tp.cast("double"), tp + fp), zero),
            "recall": F.coalesce(ratio(tp.cast("double"), tp + fn), zero),
            "f1": F.coalesce(ratio((2 * tp).cast("double"), 2 * tp + fp + fn), zero)}


def proxy_columns(y: str = "y", pred: str = "pred", fut_ret: str = "fut_ret") -> list[Column]:
    """Long-only proxy over pred = 1: count, hit rate, mean and plain sum of fut_ret.

    With no signal the count is 0 and the other three are NULL, the sum too.
    """
    on = F.col(pred) == 1
    n = _cnt(on)
    return [n.alias("n_signals"),
            F.avg(F.when(on, (F.col(y) == 1).cast("double"))).alias("hit_rate"),
            F.avg(F.when(on, F.col(fut_ret))).alias("mean_fut_ret"),
            F.when(n > 0, F.sum(F.when(on, F.col(fut_ret)))).alias("sum_fut_ret")]


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(*confusion_columns())


def classification_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cm = confusion_matrix(df, by)
    n = (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n")
    return cm.select(*by, n, *[v.alias(k) for k, v in rates_from_confusion().items()])


def trading_proxy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(*proxy_columns())


def hit_rate(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Share of all rows whose signal equals the label (accuracy), with n."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg((F.col("pred") == F.col("y")).cast("double")).alias("hit_rate"))


def roc_auc(df: DataFrame, by: Sequence[str] = (), score: str = "proba", label: str = "y",
            buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group; ties count one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N). Rows first collapse to one per distinct score
    (a partial aggregate). Scores then fall into ``buckets`` equal-width
    ranges of their group's score range: negatives below a bucket come from a
    window over the small (group, bucket) table, negatives below a score
    inside its bucket from a window partitioned by (group, bucket), so no task
    ever holds a whole group. Counts stay integral (decimal) until the final
    division. NULL when a group holds only one class.
    """
    if not by:
        whole = roc_auc(df.withColumn("_all", F.lit(0)), ["_all"], score, label, buckets)
        return whole.drop("_all")
    by = list(by)
    per_score = df.groupBy(*by, score).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("_neg"))
    span = per_score.groupBy(*by).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width > 0, F.least(
        F.floor((F.col(score) - F.col("_lo")) / width * buckets), F.lit(buckets - 1))).otherwise(0)
    scored = per_score.join(span, by, "inner")
    scored = scored.withColumn("_b", bucket.cast("int"))
    per_bucket = scored.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bneg").over(below), F.lit(0)))
    inside = (Window.partitionBy(*by, "_b").orderBy(score)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (scored.join(offsets.select(*by, "_b", "_off"), by + ["_b"], "inner")
              .withColumn("_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0))))
    twice = (F.col("_pos").cast("decimal(38,0)")
             * (2 * (F.col("_off") + F.col("_in")) + F.col("_neg")).cast("decimal(38,0)"))
    totals = ranked.groupBy(*by).agg(F.sum(twice).alias("_num2"),
                                     F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_num2").cast("double") / 2.0
                 / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return totals.select(*by, auc.alias("roc_auc"))


def approx_roc_auc(df: DataFrame, by: Sequence[str] = (), score: str = "proba",
                   label: str = "y", bins: int = 10_000) -> DataFrame:
    """ROC AUC from scores rounded into ``bins`` equal-width bins of [0, 1].

    One aggregate to (group, bin) counts and one small window per group; pairs
    inside one bin count as ties, which bounds the error by the share of pairs
    that share a bin.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins))
    per_bin = df.groupBy(*by, b.cast("int").alias("_b")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("_neg"))
    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    twice = (F.col("_pos").cast("decimal(38,0)")
             * (2 * F.col("_below") + F.col("_neg")).cast("decimal(38,0)"))
    totals = per_bin.groupBy(*by).agg(F.sum(twice).alias("_num2"),
                                      F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_num2").cast("double") / 2.0
                 / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return totals.select(*by, auc.alias("roc_auc"))


def equity_drawdown(df: DataFrame, by: Sequence[str], ts: str = "ts",
                    pnl: str = "pnl") -> DataFrame:
    """Running-sum equity from 0, its total and maximum drawdown per group.

    ``df`` holds one pnl per (group, ts). The curve is split by UTC day so no
    task holds a whole group: a window per (group, day) gives running equity
    and peak inside the day; a small per-(group, day) table carries the
    equity at the start of each day and the peak reached before it.
    """
    by = list(by)
    g = df.withColumn("_day", F.to_date(ts))
    in_day = Window.partitionBy(*by, "_day").orderBy(ts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("_rel", F.sum(pnl).over(in_day))
    g = g.withColumn("_relpeak", F.max("_rel").over(in_day))
    days = g.groupBy(*by, "_day").agg(F.sum(pnl).alias("_dtot"), F.max("_rel").alias("_dmax"))
    before = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_start", F.coalesce(F.sum("_dtot").over(before), F.lit(0.0)))
    days = days.withColumn("_peak_before", F.greatest(
        F.lit(0.0), F.coalesce(F.max(F.col("_start") + F.col("_dmax")).over(before), F.lit(0.0))))
    rows = g.join(days.select(*by, "_day", "_start", "_peak_before"), by + ["_day"], "inner")
    equity = F.col("_start") + F.col("_rel")
    peak = F.greatest(F.col("_peak_before"), F.col("_start") + F.col("_relpeak"))
    rows = rows.withColumn("_dd", peak - equity)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_minutes"),
                                 F.sum(pnl).alias("total"),
                                 F.greatest(F.max("_dd"), F.lit(0.0)).alias("max_drawdown"),
                                 F.avg(pnl).alias("_mean"), F.stddev_samp(pnl).alias("_sd"))
