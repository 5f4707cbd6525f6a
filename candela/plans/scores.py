"""Jobs over logged model scores: signals, labels and per-run evaluation.

A run logs a probability per scored bar. The scored bars of a run are its
latest log rows per (run_id, symbol, ts) -- latest ``scored_at``, then highest
``score_id`` -- joined to the realised next-bar direction of the candle. The
label follows the run's session setting: with ``rth`` the next bar is the next
regular-hours bar. Bars without a candle or a next-bar return are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.clock import is_regular_hours, utc_date
from candela.functions.numeric import ratio
from candela.operators import metrics, series
from candela.operators.dedup import latest_per_key
from candela.operators.filters import rth_filter
from candela.operators.quantiles import exact_medians
from candela.plans.bars import by_chunks, candles, lag_rows
from candela.plans.common_sql import CANDLES_CTE, RTH_PREDICATE, lag_features_ctes, lag_names
from candela.session import job_dir, use_utc
from candela.sources import sinks
from candela.sources.tables import read_table

RUN = ["run_id"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One log row per (run_id, symbol, ts): latest scored_at, then highest score_id."""
    return latest_per_key(scores, ["run_id", "symbol", "ts"], ["scored_at", "score_id"], ["proba"])


def session_labels(c: DataFrame) -> DataFrame:
    """Next-bar labels of every candle in both session settings.

    One row per candle with ``rth = false`` (next row of the full series) and
    one per regular-hours candle with ``rth = true`` (next regular-hours row).
    Both are series of one chunked job, keyed by symbol and setting.
    """
    full, regular = (F.struct("symbol", F.lit(rth).alias("rth")) for rth in (False, True))
    series_keys = F.when(is_regular_hours("ts"), F.array(full, regular)).otherwise(F.array(full))
    out = by_chunks(c.select(F.explode(series_keys).alias("symbol"), "ts", "close"),
                    lambda d, lay: series.add_direction_label(d, lay))
    return out.select("symbol.symbol", "ts", "symbol.rth", "fut_ret", "y")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs")


def scored_bars(spark: SparkSession, root: str) -> DataFrame:
    """run_id, symbol, ts, proba, threshold, rth, fut_ret, y, pred, date."""
    use_utc(spark)
    s = latest_scores(read_table(spark, root, "model_scores"))
    s = s.join(runs(spark, root).select("run_id", "rth", "threshold"), "run_id", "inner")
    # Labels only look forward, so candles before the first score and of other symbols change none.
    logged = read_table(spark, root, "model_scores")
    c = candles(spark, root).where(F.col("ts") >= logged.agg(F.min("ts")).scalar())
    c = c.join(logged.select("symbol").distinct(), "symbol", "left_semi")
    labels = session_labels(c).where(F.col("fut_ret").isNotNull())
    out = s.join(labels, ["symbol", "ts", "rth"], "inner")
    return out.select("run_id", "symbol", "ts", "proba", "threshold", "rth", "fut_ret", "y",
                      metrics.signal(F.col("proba"), F.col("threshold")).alias("pred"),
                      utc_date("ts").alias("date"))


def threshold_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each kept score with its run's long signal (proba >= threshold)."""
    use_utc(spark)
    s = latest_scores(read_table(spark, root, "model_scores"))
    s = s.join(runs(spark, root).select("run_id", "threshold"), "run_id", "inner")
    return s.select("run_id", "symbol", "ts", "proba",
                    metrics.signal(F.col("proba"), F.col("threshold")).alias("pred"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(scored_bars(spark, root), RUN)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(scored_bars(spark, root), RUN)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(scored_bars(spark, root), RUN)


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_roc_auc(scored_bars(spark, root), RUN)


def trading_proxy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.trading_proxy(scored_bars(spark, root), RUN)


def daily_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per run and UTC day: scored bars and the share whose signal was right."""
    return metrics.hit_rate(scored_bars(spark, root), ["run_id", "date"])


def mean_fold_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of each run's daily hit rates."""
    daily = daily_hit_rate(spark, root)
    return daily.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_days"),
                                       F.avg("hit_rate").alias("mean_hit_rate"))


def per_symbol_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    s = scored_bars(spark, root)
    on = F.col("pred") == 1
    n_sig = F.count_if(on).cast("long")
    return s.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("n_scored"), n_sig.alias("n_signals"),
        F.avg(F.when(on, (F.col("y") == 1).cast("double"))).alias("hit_rate"),
        F.when(n_sig > 0, F.sum(F.when(on, F.col("fut_ret")))).alias("sum_fut_ret"))


def ensemble_vote(spark: SparkSession, root: str) -> DataFrame:
    """All runs that scored a bar vote on it, each with its own threshold; more than half of them make a signal.

    fut_ret and y are the direction over all candles, NULL where the bar has none.
    """
    votes = threshold_signal(spark, root).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("pred") == 1).cast("long").alias("n_votes"))
    labels = by_chunks(candles(spark, root), lambda d, lay: series.add_direction_label(d, lay))
    return (votes.withColumn("pred", (2 * F.col("n_votes") > F.col("n_runs")).cast("int"))
            .join(labels.select("symbol", "ts", "fut_ret", "y"), ["symbol", "ts"], "left"))


def per_symbol_profit(spark: SparkSession, root: str) -> DataFrame:
    """Long-signal returns per symbol over all runs, to spot symbols that carry a strategy."""
    on = F.col("pred") == 1
    return scored_bars(spark, root).groupBy("symbol").agg(
        F.count_if(on).cast("long").alias("n_signals"), F.sum(F.when(on, F.col("fut_ret"))).alias("sum_fut_ret"))


def cost_threshold_sweep(spark: SparkSession, root: str, thresholds: Sequence[float] = (0.5, 0.55, 0.6)) -> DataFrame:
    """Returns of long signals after spread costs, per run and signal threshold.

    A symbol's spread is half the median of high - low over its candles.
    """
    c = candles(spark, root)
    spread = exact_medians(c.select("symbol", (F.col("high") - F.col("low")).alias("range")), ["symbol"],
                           {"range": "range"}).select("symbol", (F.col("range") / 2).alias("spread"))
    s = (scored_bars(spark, root).select("run_id", "symbol", "ts", "proba", "fut_ret", "y")
         .join(c.select("symbol", "ts", "close"), ["symbol", "ts"]).join(spread, "symbol", "left")
         .withColumn("cost", F.coalesce("spread", F.lit(0.0)) / F.col("close"))
         .withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds)))))
    on = F.col("proba") >= F.col("threshold")
    return s.groupBy("run_id", "threshold").agg(
        F.count_if(on).cast("long").alias("n_signals"), F.avg(F.when(on, F.col("y").cast("double"))).alias("hit_rate"),
        F.sum(F.when(on, F.col("fut_ret"))).alias("sum_fut_ret"), F.sum(F.when(on, F.col("cost"))).alias("sum_cost"),
    ).withColumn("net_ret", F.col("sum_fut_ret") - F.col("sum_cost"))


def strategy_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Equity of each run's long signals: total, per-minute Sharpe-style ratio, drawdown."""
    s = scored_bars(spark, root).where(F.col("pred") == 1)
    pnl = s.groupBy("run_id", "ts").agg(F.sum("fut_ret").alias("pnl"))
    eq = metrics.equity_drawdown(pnl, RUN)
    sharpe = F.when(F.col("n_minutes") >= 2, ratio(F.col("_mean"), F.col("_sd")))
    return eq.select("run_id", "n_minutes", "total", sharpe.alias("sharpe"), "max_drawdown")


def report(spark: SparkSession, root: str) -> DataFrame:
    """One row per run with scored bars: settings, sizes, confusion, rates, AUC, proxy."""
    s = scored_bars(spark, root)
    agg = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_distinct("symbol").alias("n_test_symbols"),
        *metrics.confusion_columns(), *metrics.proxy_columns())
    agg = agg.withColumns(metrics.rates_from_confusion())
    auc = metrics.roc_auc(s, RUN)
    settings = runs(spark, root).select("run_id", "lags", "rth", "test_days", "threshold")
    out = settings.join(agg, "run_id", "inner").join(auc, "run_id", "left")
    return out.select("run_id", "lags", "rth", "test_days", "threshold", "n_test",
                      "n_test_symbols", "tn", "fp", "fn", "tp", "accuracy", "precision",
                      "recall", "f1", "roc_auc", "n_signals", "hit_rate", "mean_fut_ret",
                      "sum_fut_ret")


def metrics_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-run report table (Parquet) and return it as written."""
    path = out_dir or job_dir(spark, "metrics_report")
    report(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def predictions_export(spark: SparkSession, root: str, run_id: int = 1,
                       out_dir: str | None = None) -> DataFrame:
    """Write one run's scored holdout bars with their lag features (time first).

    The lag features follow the run's settings: L = its lag count, built over
    regular-hours candles when the run is a regular-hours run.
    """
    run = runs(spark, root).where(F.col("run_id") == run_id).select("lags", "rth").first()
    if run is None:
        raise ValueError(f"no stored run {run_id}")
    c = candles(spark, root)
    rows = lag_rows(rth_filter(c) if run.rth else c, run.lags)
    feats = series.lag_columns(run.lags)
    s = scored_bars(spark, root).where(F.col("run_id") == run_id)
    out = s.join(rows.select("symbol", "ts", *feats), ["symbol", "ts"], "inner").select(
        "ts", "symbol", *feats, "y", "pred", "proba", "fut_ret")
    path = out_dir or job_dir(spark, "predictions")
    if not sinks.write_csv_time_first(out, path):
        return out
    schema = out.schema
    return sinks.read_csv(spark, path, schema)


def score_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Bars a run scored more than once, with the spread of logged probabilities."""
    s = read_table(spark, root, "model_scores")
    g = s.groupBy("run_id", "symbol", "ts").agg(
        F.count_distinct("score_id").alias("n_scores"),
        F.min("proba").alias("min_proba"), F.max("proba").alias("max_proba"),
        F.max(F.struct("scored_at", "score_id", "proba")).alias("_l"))
    return (g.where(F.col("n_scores") > 1)
             .select("run_id", "symbol", "ts", "n_scores", "min_proba", "max_proba",
                     F.col("_l.proba").alias("latest_proba")))


# ---------------------------------------------------------------- reference SQL

SCORED_CTE = f"""{CANDLES_CTE},
scores AS (
  SELECT run_id, symbol, ts, proba FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY run_id, symbol, ts
                             ORDER BY scored_at DESC, score_id DESC) = 1
),
lab_all AS (
  SELECT symbol, ts, false AS rth,
         lead(close) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS fut_ret
  FROM candles
),
lab_rth AS (
  SELECT symbol, ts, true AS rth,
         lead(close) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS fut_ret
  FROM candles WHERE {RTH_PREDICATE}
),
labels AS (SELECT * FROM lab_all UNION ALL SELECT * FROM lab_rth),
scored AS (
  SELECT s.run_id, s.symbol, s.ts, s.proba, r.threshold, l.fut_ret,
         CASE WHEN l.fut_ret > 0 THEN 1 ELSE 0 END AS y,
         CASE WHEN s.proba >= r.threshold THEN 1 ELSE 0 END AS pred,
         CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS date
  FROM scores s JOIN model_runs r USING (run_id)
  JOIN labels l ON l.symbol = s.symbol AND l.ts = s.ts AND l.rth = r.rth
  WHERE l.fut_ret IS NOT NULL
)"""

THRESHOLD_SIGNAL_SQL = """WITH scores AS (
  SELECT run_id, symbol, ts, proba FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY run_id, symbol, ts
                             ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT s.run_id, s.symbol, s.ts, s.proba,
       CAST(CASE WHEN s.proba >= r.threshold THEN 1 ELSE 0 END AS INTEGER) AS pred
FROM scores s JOIN model_runs r USING (run_id)"""

_CM = """CAST(count(*) FILTER (WHERE y = 0 AND pred = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE y = 0 AND pred = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE y = 1 AND pred = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE y = 1 AND pred = 1) AS BIGINT) AS tp"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, {_CM} FROM scored GROUP BY run_id"""

_RATES = """coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CLASSIFICATION_METRICS_SQL = f"""WITH {SCORED_CTE},
cm AS (SELECT run_id, {_CM} FROM scored GROUP BY run_id)
SELECT run_id, CAST(tn + fp + fn + tp AS BIGINT) AS n,
  CAST((tp + tn) AS DOUBLE) / nullif(tn + fp + fn + tp, 0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
  coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cm"""

# Brute force over all (positive, negative) pairs of a run.
ROC_AUC_SQL = f"""WITH {SCORED_CTE},
pos AS (SELECT run_id, proba FROM scored WHERE y = 1),
neg AS (SELECT run_id, proba FROM scored WHERE y = 0),
runs AS (SELECT DISTINCT run_id FROM scored),
pairs AS (
  SELECT p.run_id, sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5
                            ELSE 0.0 END) AS wins, count(*) AS n_pairs
  FROM pos p JOIN neg n ON p.run_id = n.run_id GROUP BY p.run_id
)
SELECT r.run_id, CAST(wins / n_pairs AS DOUBLE) AS roc_auc
FROM runs r LEFT JOIN pairs USING (run_id)"""

TRADING_PROXY_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, CAST(count(*) FILTER (WHERE pred = 1) AS BIGINT) AS n_signals,
  avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pred = 1) AS hit_rate,
  avg(fut_ret) FILTER (WHERE pred = 1) AS mean_fut_ret,
  sum(fut_ret) FILTER (WHERE pred = 1) AS sum_fut_ret
FROM scored GROUP BY run_id"""

DAILY_HIT_RATE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, date, count(*) AS n, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM scored GROUP BY run_id, date"""

MEAN_FOLD_HIT_RATE_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT run_id, date, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS hr
      FROM scored GROUP BY run_id, date)
SELECT run_id, count(*) AS n_days, avg(hr) AS mean_hit_rate FROM d GROUP BY run_id"""

PER_SYMBOL_SIGNAL_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, symbol, count(*) AS n_scored,
  CAST(count(*) FILTER (WHERE pred = 1) AS BIGINT) AS n_signals,
  avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pred = 1) AS hit_rate,
  sum(fut_ret) FILTER (WHERE pred = 1) AS sum_fut_ret
FROM scored GROUP BY run_id, symbol"""

PER_SYMBOL_PROFIT_SQL = f"""WITH {SCORED_CTE}
SELECT symbol, CAST(count(*) FILTER (WHERE pred = 1) AS BIGINT) AS n_signals,
  sum(fut_ret) FILTER (WHERE pred = 1) AS sum_fut_ret
FROM scored GROUP BY symbol"""

COST_THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_CTE},
spreads AS (SELECT symbol, median(high - low) / 2 AS spread FROM candles GROUP BY symbol),
c AS (SELECT s.*, coalesce(spread, 0) / c.close AS cost, t.threshold AS level
      FROM scored s JOIN candles c USING (symbol, ts) JOIN spreads USING (symbol)
      CROSS JOIN (VALUES (0.5::DOUBLE), (0.55::DOUBLE), (0.6::DOUBLE)) t(threshold))
SELECT run_id, level AS threshold, CAST(count(*) FILTER (WHERE proba >= level) AS BIGINT) AS n_signals,
  CAST(avg(y) FILTER (WHERE proba >= level) AS DOUBLE) AS hit_rate,
  sum(fut_ret) FILTER (WHERE proba >= level) AS sum_fut_ret,
  sum(cost) FILTER (WHERE proba >= level) AS sum_cost,
  sum(fut_ret) FILTER (WHERE proba >= level) - sum(cost) FILTER (WHERE proba >= level) AS net_ret
FROM c GROUP BY run_id, level"""

STRATEGY_DRAWDOWN_SQL = f"""WITH {SCORED_CTE},
pnl AS (SELECT run_id, ts, sum(fut_ret) AS pnl FROM scored WHERE pred = 1 GROUP BY run_id, ts),
eq AS (SELECT *, sum(pnl) OVER (PARTITION BY run_id ORDER BY ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM pnl),
pk AS (SELECT *, greatest(0, max(equity) OVER (PARTITION BY run_id ORDER BY ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak FROM eq)
SELECT run_id, count(*) AS n_minutes, sum(pnl) AS total,
  CASE WHEN count(*) >= 2 THEN avg(pnl) / nullif(stddev_samp(pnl), 0) END AS sharpe,
  greatest(max(peak - equity), 0) AS max_drawdown
FROM pk GROUP BY run_id"""

METRICS_REPORT_SQL = f"""WITH {SCORED_CTE},
agg AS (
  SELECT run_id, count(*) AS n_test, count(DISTINCT symbol) AS n_test_symbols, {_CM},
    CAST(count(*) FILTER (WHERE pred = 1) AS BIGINT) AS n_signals,
    avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pred = 1) AS hit_rate,
    avg(fut_ret) FILTER (WHERE pred = 1) AS mean_fut_ret,
    sum(fut_ret) FILTER (WHERE pred = 1) AS sum_fut_ret
  FROM scored GROUP BY run_id
),
pairs AS (
  SELECT p.run_id, sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5
                            ELSE 0.0 END) / count(*) AS roc_auc
  FROM (SELECT run_id, proba FROM scored WHERE y = 1) p
  JOIN (SELECT run_id, proba FROM scored WHERE y = 0) n ON p.run_id = n.run_id
  GROUP BY p.run_id
)
SELECT r.run_id, r.lags, r.rth, r.test_days, r.threshold, a.n_test, a.n_test_symbols,
  a.tn, a.fp, a.fn, a.tp,
  CAST(a.tp + a.tn AS DOUBLE) / (a.tn + a.fp + a.fn + a.tp) AS accuracy,
  coalesce(CAST(a.tp AS DOUBLE) / nullif(a.tp + a.fp, 0), 0) AS precision,
  coalesce(CAST(a.tp AS DOUBLE) / nullif(a.tp + a.fn, 0), 0) AS recall,
  coalesce(CAST(2 * a.tp AS DOUBLE) / nullif(2 * a.tp + a.fp + a.fn, 0), 0) AS f1,
  CAST(p.roc_auc AS DOUBLE) AS roc_auc, a.n_signals, a.hit_rate, a.mean_fut_ret, a.sum_fut_ret
FROM model_runs r JOIN agg a USING (run_id) LEFT JOIN pairs p USING (run_id)"""

SCORE_LOG_DUPLICATES_SQL = """SELECT run_id, symbol, ts, count(DISTINCT score_id) AS n_scores,
  min(proba) AS min_proba, max(proba) AS max_proba,
  arg_max(proba, (scored_at, score_id)) AS latest_proba
FROM model_scores GROUP BY run_id, symbol, ts HAVING count(DISTINCT score_id) > 1"""

PREDICTIONS_EXPORT_SQL = f"""WITH {SCORED_CTE}, {lag_features_ctes("candles")[1:]},
lag_all AS (SELECT *, false AS rth FROM lagged),
rth_src AS (SELECT * FROM candles WHERE {RTH_PREDICATE}),
{lag_features_ctes("rth_src", prefix="r")[1:]},
lag_rth AS (SELECT *, true AS rth FROM rlagged),
lag_rows AS (
  SELECT * FROM (SELECT * FROM lag_all UNION ALL BY NAME SELECT * FROM lag_rth)
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in lag_names(5) + ["fut_ret"])}
)
SELECT s.ts, s.symbol, {", ".join("l." + c for c in lag_names(5))},
  CAST(s.y AS INTEGER) AS y, CAST(s.pred AS INTEGER) AS pred, s.proba, s.fut_ret
FROM scored s JOIN model_runs r ON r.run_id = s.run_id
JOIN lag_rows l ON l.symbol = s.symbol AND l.ts = s.ts AND l.rth = r.rth
WHERE s.run_id = 1"""

ENSEMBLE_VOTE_SQL = f"""WITH {CANDLES_CTE},
labels AS (SELECT symbol, ts, lead(close) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS fut_ret
           FROM candles),
latest AS (SELECT * FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY run_id, symbol, ts ORDER BY scored_at DESC, score_id DESC) = 1),
votes AS (SELECT symbol, ts, count(*) AS n_runs, count(*) FILTER (proba >= threshold) AS n_votes
          FROM latest JOIN model_runs USING (run_id) GROUP BY symbol, ts)
SELECT v.symbol, v.ts, n_runs, n_votes, CAST(2 * n_votes > n_runs AS INTEGER) AS pred, fut_ret,
       CAST(CASE WHEN l.symbol IS NULL THEN NULL WHEN fut_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y
FROM votes v LEFT JOIN labels l ON v.symbol = l.symbol AND v.ts = l.ts"""
