"""Classifier presets and scoring.

Boosted models are grown by ``boosting``, the linear model by ``logistic``; the forest is MLlib's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.operators.features import ID
from casefile.operators.trees import Growth

SEED = 42

# Names of the compared classifiers, as shown on the leaderboard.
LOGREG, FOREST, BOOSTED, BOOSTED_DEEP, BOOSTED_COMPACT = (
    "LogReg", "RandomForest", "GradBoost", "XGBoost", "LightGBM")
MODEL_NAMES = (LOGREG, FOREST, BOOSTED, BOOSTED_DEEP, BOOSTED_COMPACT)

# Depth of the forest's trees; MLlib trees cannot be unbounded (at most 30).
FOREST_DEPTH = 12

# Rows scoring above this are predicted positive.
THRESHOLD = 0.5


# Without a penalty on leaf values, this much curvature keeps them finite.
FREE = dict(l2=0.0, least_curvature=1e-3)

GROWTH = {
    BOOSTED: Growth(trees=100, depth=3, rate=0.1, **FREE),
    BOOSTED_DEEP: Growth(trees=100, depth=6, rate=0.3),
    BOOSTED_COMPACT: Growth(trees=100, depth=None, leaves=31, least_rows=20, rate=0.1, **FREE),
}


def forest(seed: int = SEED, depth: int = FOREST_DEPTH, features: str = "features",
           label: str = "label") -> RandomForestClassifier:
    """Unfitted random forest."""
    return RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", impurity="gini",
                                  bootstrap=True, maxDepth=depth, maxBins=32, seed=seed,
                                  featuresCol=features, labelCol=label)


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of the weighted boosting model that the search tunes."""

    n_estimators: int = 100
    max_depth: int = 6
    gamma: float = 0.0
    subsample: float = 1.0
    learning_rate: float = 0.3

    def as_params(self) -> dict:
        """Settings in the logged parameter format: tree counts and depths
        are integers, and whole gamma values print as integers (0, 1) while
        subsample and learning_rate stay decimals (1.0)."""
        gamma = int(self.gamma) if float(self.gamma).is_integer() else float(self.gamma)
        return {"gamma": gamma, "learning_rate": float(self.learning_rate),
                "max_depth": int(self.max_depth), "n_estimators": int(self.n_estimators),
                "subsample": float(self.subsample)}

    def growth(self) -> Growth:
        return Growth(int(self.n_estimators), int(self.max_depth), float(self.learning_rate),
                      float(self.gamma), float(self.subsample))


def scores(model, df: DataFrame, keep: tuple[str, ...] = (ID, "label"),
           probability: str = "probability") -> DataFrame:
    """One scoring pass: positive-class probability and the predicted class
    derived from it (score > 0.5)."""
    out = model.transform(df)
    score = vector_to_array(F.col(probability))[1]
    return out.select(*keep, score.alias("score")).select(
        *keep, (F.col("score") > F.lit(THRESHOLD)).cast("int").alias("prediction"), "score")
