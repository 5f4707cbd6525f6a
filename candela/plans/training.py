"""Model jobs: fit boosted trees on the training sets, score holdouts, save
models and reports, walk forward through the days, compare run settings.

Training rows are written once into the cluster's checkpoint folder, so
the fit, the scoring and the reports read the same materialised rows and a
lost executor never replays the feature windows. Models that are compared
(folds, settings) grow in the same Spark jobs. Only fold boundaries, counts and
histograms of a fixed size reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.models import gbt
from candela.operators import filters, indicators, metrics, series, splits
from candela.operators.dedup import latest_per_key
from candela.plans import bars, landed
from candela.plans.folds import features_up_to, run_settings
from candela.session import job_dir, materialise
from candela.sources import sinks
from candela.sources.candles import read_bars
from candela.sources.validate import require_columns, require_time_column

LAG_SETTINGS = dict(lags=5, rth=True, test_days=1.0, threshold=0.5, min_leaf=100)
EXTENDED_SETTINGS = dict(lags=5, test_days=1.0, threshold=0.55, min_leaf=200)
PARALLEL_FITS = 8
NON_FEATURES = {"symbol", "ts", "date", "y", "fut_ret", "next_ts", "split"}


def extended_feature_columns(rows: DataFrame) -> list[str]:
    """Every column except the keys, the day and the labels (34 at L = 5)."""
    return [c for c in rows.columns if c not in NON_FEATURES]


@dataclass
class Holdout:
    rows: DataFrame          # every row with its split
    features: list[str]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def holdout(rows: DataFrame, features: list[str], test_days: float) -> Holdout:
    """Write ``rows`` once, then split them in time: the cutoff is read from the written rows, not from features built again."""
    return Holdout(splits.tag_split(materialise(rows), test_days), features)


def lag_holdout(spark: SparkSession, root: str, lags: int = 5, rth: bool = True,
                test_days: float = 1.0) -> Holdout:
    require_columns(read_bars(spark, root))
    return candle_holdout(bars.candles(spark, root), lags, rth, test_days)


def candle_holdout(c: DataFrame, lags: int, rth: bool, test_days: float) -> Holdout:
    """Lag training rows over candles ``c``, split in time.

    Positions in a series and its features both start from the candles, so these are
    stored once, with the columns that the features need.
    """
    base = filters.rth_filter(c) if rth else c
    stored = materialise(base.select("symbol", "ts", "high", "low", "close", "volume"))
    features = series.lag_columns(lags)
    rows = bars.lag_rows(stored, lags).select("symbol", "ts", *features, "fut_ret", "y")
    return holdout(rows, features, test_days)


def extended_holdout(spark: SparkSession, root: str, lags: int = 5,
                     test_days: float = 1.0) -> Holdout:
    require_time_column(read_bars(spark, root))
    rows = bars.extended_training_set(spark, root, lags)
    return holdout(rows, extended_feature_columns(rows), test_days)


def scored_holdout(h: Holdout, model, threshold: float) -> DataFrame:
    s = gbt.score(model, h.test)
    return s.withColumn("pred", metrics.signal(F.col("proba"), threshold))


def holdout_metrics(h: Holdout, scored: DataFrame) -> DataFrame:
    """One row: sizes, confusion counts, rates, ROC AUC and the trading proxy."""
    agg = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     F.count_distinct("symbol").alias("n_test_symbols"),
                     *metrics.confusion_columns(), *metrics.proxy_columns())
    agg = agg.withColumns(metrics.rates_from_confusion())
    n_train = h.train.agg(F.count(F.lit(1))).scalar()
    auc = metrics.roc_auc(scored).select("roc_auc").scalar()
    return agg.withColumns({"n_train": n_train, "roc_auc": auc})


def _fit_lag(spark, root, lags, rth, test_days, min_leaf):
    h = lag_holdout(spark, root, lags, rth, test_days)
    return h, gbt.fit(h.train, h.features, min_leaf)


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Fit the lag model on the training split; report its feature importances."""
    s = LAG_SETTINGS
    h, model = _fit_lag(spark, root, s["lags"], s["rth"], s["test_days"], s["min_leaf"])
    imp = gbt.feature_importances(model, h.features)
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(imp)],
                                 "feature string, importance double, position int")


def predict_proba(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probability of every holdout row of the regular-hours lag set."""
    s = LAG_SETTINGS
    h, model = _fit_lag(spark, root, s["lags"], s["rth"], s["test_days"], s["min_leaf"])
    return gbt.score(model, h.test).select("symbol", "ts", "y", "proba")


def lag_training_job(spark: SparkSession, root: str, lags: int = 5, rth: bool = True,
                     test_days: float = 1.0, threshold: float = 0.5, min_leaf: int = 100,
                     out_dir: str | None = None) -> DataFrame:
    """Fit, score and report the lag model; writes predictions, model and metrics."""
    h, model = _fit_lag(spark, root, lags, rth, test_days, min_leaf)
    return report_lag(spark, h, model, lags, rth, test_days, threshold,
                       out_dir or job_dir(spark, "lag_training_job"))


def landed_bars_training_job(spark: SparkSession, root: str, loader: str = "lenient",
                             out_dir: str | None = None) -> DataFrame:
    """The lag training job straight from landed CSV lines.

    Repeated lines of a bar, as retry files bring them, count once: the last
    landed line wins. Bad lines and rejected files go to quarantine tables.
    """
    out = out_dir or job_dir(spark, "landed_bars_training_job")
    s = LAG_SETTINGS
    lines = require_columns(landed.LOADERS[loader](spark, root, f"{out}/quarantine"))
    c = latest_per_key(lines.where("symbol is not null and ts is not null"), ["symbol", "ts"], ["line_id"],
                       ["open", "high", "low", "close", "volume"])
    h = candle_holdout(c, s["lags"], s["rth"], s["test_days"])
    model = gbt.fit(h.train, h.features, s["min_leaf"])
    return report_lag(spark, h, model, s["lags"], s["rth"], s["test_days"], s["threshold"], out)


def report_lag(spark: SparkSession, h: Holdout, model, lags: int, rth: bool, test_days: float,
                threshold: float, out: str) -> DataFrame:
    scored = materialise(scored_holdout(h, model, threshold))
    preds = scored.select("ts", "symbol", *h.features, "y", "pred", "proba", "fut_ret")
    sinks.write_csv_time_first(preds, f"{out}/test_predictions")
    gbt.save(model, f"{out}/model")
    m = holdout_metrics(h, scored).select(
        F.lit(lags).alias("lags"), F.lit(rth).alias("rth"),
        F.lit(float(test_days)).alias("test_days"), F.lit(float(threshold)).alias("threshold"),
        "n_train", "n_test", "n_test_symbols", "tn", "fp", "fn", "tp", "accuracy",
        "precision", "recall", "f1", "roc_auc", "n_signals", "hit_rate", "mean_fut_ret",
        "sum_fut_ret")
    m.write.mode("errorifexists").json(f"{out}/metrics")
    return spark.read.schema(m.schema).json(f"{out}/metrics")


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """Loss of holdout ROC AUC when one lag feature's values are dealt to other rows."""
    s = LAG_SETTINGS
    h, model = _fit_lag(spark, root, s["lags"], s["rth"], s["test_days"], s["min_leaf"])
    return feature_permutations(h.test, h.features, model)


def feature_permutations(test: DataFrame, features: list[str], model, buckets: int = 64) -> DataFrame:
    """feature, n_test, baseline_auc, permuted_auc and importance.

    Rows fall into random buckets, and each takes its values from the next row
    of its bucket in random order, the last from the first: a permutation of
    all rows that no single task has to hold.
    """
    shuffled = Window.partitionBy("_bucket").orderBy(F.xxhash64("ts", "symbol"), "ts", "symbol")
    values = F.struct(*features)
    dealt = (test.withColumn("_bucket", F.pmod(F.xxhash64("symbol", "ts"), F.lit(buckets)))
             .withColumn("_other", F.coalesce(F.lead(values).over(shuffled), F.first(values).over(shuffled)))
             .withColumn("feature", F.explode(F.array(F.lit(""), *map(F.lit, features)))))
    dealt = dealt.withColumns({f: F.when(F.col("feature") == f, F.col(f"_other.{f}")).otherwise(F.col(f))
                               for f in features})
    scored = materialise(gbt.score(model, dealt.select("feature", "y", *features)).select("feature", "y", "proba"))
    auc = metrics.roc_auc(scored, ["feature"])
    sizes = scored.groupBy("feature").agg(F.count(F.lit(1)).alias("n_test"))
    baseline = auc.where("feature = ''").select("roc_auc").scalar()
    return (auc.join(sizes, "feature").where("feature != ''").withColumn("baseline_auc", baseline)
            .select("feature", "n_test", "baseline_auc", F.col("roc_auc").alias("permuted_auc"),
                    (F.col("baseline_auc") - F.col("roc_auc")).alias("importance")))


def baseline_forest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """A random forest on recent returns, volumes and RSI; predicts the direction five bars ahead."""
    c = bars.rth_candles(spark, root)
    features = [f for f in series.lag_columns() if f.startswith(("ret_", "vol_"))] + ["rsi14"]
    rows = series.chunked(c, lambda d, lay: series.add_horizon_label(series.add_lag_features(d, layout=lay), 5, lay),
                          lookahead=5).join(indicators.rsi(c), ["symbol", "ts"])
    rows = rows.select("symbol", "ts", *features, F.col("fut_ret5").alias("fut_ret"), F.col("y5").alias("y")).dropna()
    h = holdout(rows, features, 1.0)
    model = gbt.fit_forest(h.train, features)
    gbt.save(model, f"{out_dir or job_dir(spark, 'baseline_forest_job')}/model")
    scored = materialise(scored_holdout(h, model, 0.5))
    return holdout_metrics(h, scored).withColumn("up_share", scored.agg(F.avg("y")).scalar()).select(
        "n_train", "n_test", "up_share", "accuracy", "precision", "recall", "f1", "roc_auc")


def model_persist_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the lag model, load it back, score the holdout with both."""
    s = LAG_SETTINGS
    h, model = _fit_lag(spark, root, s["lags"], s["rth"], s["test_days"], s["min_leaf"])
    path = f"{out_dir or job_dir(spark, 'lag_model')}/model"
    gbt.save(model, path)
    reloaded = gbt.load(path)
    first = gbt.score(model, h.test.select("symbol", "ts", *h.features))
    both = gbt.score(reloaded, first, out="proba_reloaded")
    return both.select("symbol", "ts", "proba", "proba_reloaded")


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Holdout metrics of the extended model at threshold 0.55."""
    s = EXTENDED_SETTINGS
    h = extended_holdout(spark, root, s["lags"], s["test_days"])
    model = gbt.fit(h.train, h.features, s["min_leaf"])
    scored = scored_holdout(h, model, s["threshold"])
    return holdout_metrics(h, scored).select("n_test", "accuracy", "precision", "recall",
                                             "f1", "roc_auc")


def _fold_plan(rows: DataFrame, horizon: int) -> list[tuple[int, object, object, object]]:
    """(fold, train_last_day, test_first_day, test_last_day) from the day calendar."""
    days = [r.date for r in splits.day_calendar(rows).orderBy("date").select("date").collect()]
    return [(i, days[i], days[i + 1], days[i + horizon]) for i in range(len(days) - horizon)]


def walkforward(rows: DataFrame, features: list[str], horizon: int = 1, threshold: float = 0.55,
                min_leaf: int = 200, seed: int | None = None,
                parallel: int = PARALLEL_FITS, purge: bool = False) -> DataFrame:
    """One fresh model per expanding-window fold; hit rate on the following days.

    With ``purge``, training rows whose next candle (``next_ts``) lies in the test
    days are left out and counted as n_purged; without any training row left,
    hit_rate is NULL.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("_date", F.to_date("ts"))
    plan = _fold_plan(rows, horizon)

    def dealt(fold):
        _, last_train, first_test, last_test = fold
        train = dated.where(F.col("_date") <= F.lit(last_train))
        test = dated.where(F.col("_date").between(F.lit(first_test), F.lit(last_test)))
        n_dated = n_train = train.count()
        if purge:
            train = train.where(F.col("next_ts") < F.lit(first_test).cast("timestamp"))
            n_train = train.count()
        return train, test, n_train, n_dated - n_train

    def scored(test, model):
        if not model:
            return test.count(), None
        s = gbt.score(model, test).withColumn("pred", metrics.signal(F.col("proba"), threshold))
        r = s.agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col("pred") == F.col("y")).cast("double")).alias("h")).first()
        return r.n, r.h

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        trains, tests, n_train, n_purged = zip(*pool.map(dealt, plan)) if plan else ((),) * 4
        fitted = iter(gbt.fit_each([(t, features, min_leaf) for t, n in zip(trains, n_train) if n or not purge],
                                   seed=seed))
        models = [next(fitted) if n else None for n in n_train]
        results = [(*fold, n, gone, *hits) for fold, n, gone, hits
                   in zip(plan, n_train, n_purged, pool.map(scored, tests, models))]
    schema = ("fold int, train_last_day date, test_first_day date, test_last_day date, "
              "n_train bigint, n_purged bigint, n_test bigint, hit_rate double")
    folds = spark.createDataFrame(results, schema)
    return folds if purge else folds.drop("n_purged")


def walkforward_cv(spark: SparkSession, root: str, horizon: int = 1) -> DataFrame:
    s = EXTENDED_SETTINGS
    rows = materialise(bars.extended_training_set(spark, root, s["lags"]))
    return walkforward(rows, extended_feature_columns(rows), horizon, s["threshold"],
                       s["min_leaf"])


def purged_walkforward_cv(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward validation without training rows whose label looks into the test day."""
    s = EXTENDED_SETTINGS
    rows = materialise(bars.extended_rows(bars.liquid_candles(spark, root), s["lags"], with_next_ts=True))
    folds = walkforward(rows, extended_feature_columns(rows), 1, s["threshold"], s["min_leaf"], purge=True)
    return folds.withColumnRenamed("test_first_day", "test_day").drop("test_last_day")


def extended_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Holdout metrics of the extended model plus the walk-forward mean hit rate."""
    s = EXTENDED_SETTINGS
    h = extended_holdout(spark, root, s["lags"], s["test_days"])
    with ThreadPoolExecutor(max_workers=1) as pool:
        holdout_fit = pool.submit(gbt.fit, h.train, h.features, s["min_leaf"])
        wf = walkforward(h.rows.drop("split"), h.features, 1, s["threshold"], s["min_leaf"])
        model = holdout_fit.result()
    scored = scored_holdout(h, model, s["threshold"])
    m = holdout_metrics(h, scored)
    wf = materialise(wf)
    n_folds = wf.agg(F.count(F.lit(1))).scalar()
    mean_hit = wf.agg(F.avg("hit_rate")).scalar()
    return m.withColumns({"n_folds": n_folds, "wf_mean_hit_rate": mean_hit}).select(
        "n_train", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc",
        "n_folds", "wf_mean_hit_rate")


def lag_grid_search(spark: SparkSession, root: str, parallel: int = PARALLEL_FITS) -> DataFrame:
    """Fit and evaluate one lag model per stored run setting.

    Runs of one session setting share a table of features, built with their largest lag count.
    """
    c = materialise(bars.candles(spark, root))
    settings = [r for r in run_settings(spark, root) if r.flavor == "lag"]
    most = {rth: max(r.lags for r in settings if bool(r.rth) == rth) for rth in {bool(r.rth) for r in settings}}

    def run_holdout(r, rows):
        features = series.lag_columns(r.lags)
        complete = rows.select("symbol", "ts", *features, "fut_ret", "y").dropna(subset=[*features, "fut_ret"])
        return holdout(complete, features, r.test_days)

    def evaluated(r, h, model):
        scored = materialise(scored_holdout(h, model, r.threshold))
        m = holdout_metrics(h, scored).select("n_train", "n_test", "accuracy", "roc_auc").first()
        return (r.run_id, m.n_train, m.n_test, m.accuracy, m.roc_auc)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        shared = dict(zip(most, pool.map(lambda rth: materialise(features_up_to(c, "lag", most[rth], rth)), most)))
        holdouts = list(pool.map(lambda r: run_holdout(r, shared[bool(r.rth)]), settings))
        models = gbt.fit_each([(h.train, h.features, r.min_leaf) for r, h in zip(settings, holdouts)])
        results = list(pool.map(evaluated, settings, holdouts, models))
    return spark.createDataFrame(results, "run_id bigint, n_train bigint, n_test bigint, "
                                          "accuracy double, roc_auc double")
