"""Direction classifiers: fit, score, save and load.

One model is pooled over all symbols. Boosted trees have at most 32 leaves (depth 5),
255 bins for each feature and a minimum number of rows per leaf. Scores are the
class-1 probability; signals come from a threshold on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.models.boosting import BoostedTrees, TrainingSet, fit_boosted_trees, fit_together

LEARNING_RATE = 0.1
ROUNDS = 100
SEED = 42


def fit(train: DataFrame, features: Sequence[str], min_leaf: int, rounds: int = ROUNDS,
        seed: int | None = SEED, label: str = "y") -> BoostedTrees:
    """Fit boosted trees on every row of ``train``; raises ValueError when it is empty."""
    return fit_boosted_trees(train, features, label, min_leaf, rounds, LEARNING_RATE, seed or 0)


def fit_each(sets: Sequence[tuple[DataFrame, Sequence[str], int]], rounds: int = ROUNDS,
             seed: int | None = SEED, label: str = "y") -> list[BoostedTrees]:
    """One model as :func:`fit` gives it for each (train, features, min_leaf), all fitted in the same jobs."""
    return fit_together([TrainingSet(train, features, min_leaf, seed or 0) for train, features, min_leaf in sets],
                        label, rounds, LEARNING_RATE)


def fit_forest(train: DataFrame, features: Sequence[str], trees: int = 100, label: str = "y") -> PipelineModel:
    """A random forest on ``train``, for comparison with the boosted trees."""
    forest = RandomForestClassifier(labelCol=label, featuresCol="_features", numTrees=trees, maxDepth=8, seed=SEED,
                                    predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    return Pipeline(stages=[assembler, forest]).fit(train)


def score(model: BoostedTrees | PipelineModel, rows: DataFrame, out: str = "proba") -> DataFrame:
    """Adds the class-1 probability as ``out``; a narrow map over ``rows``."""
    if isinstance(model, BoostedTrees):
        return rows.withColumn(out, model.probability())
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array(F.col("_probability"))[1]).drop(
        "_features", "_raw", "_probability", "_prediction")


def feature_importances(model: BoostedTrees, features: Sequence[str]) -> list[tuple[str, float]]:
    return [(f, float(v)) for f, v in zip(features, model.importances())]


def save(model: BoostedTrees | PipelineModel, path: str) -> None:
    """Write the model to a new folder: boosted trees as a table with one row for each tree."""
    if isinstance(model, BoostedTrees):
        model.table(SparkSession.active()).write.parquet(path)
    else:
        model.write().save(path)


def load(path: str) -> BoostedTrees:
    """Boosted trees that :func:`save` wrote."""
    return BoostedTrees.from_table(SparkSession.active().read.parquet(path))
