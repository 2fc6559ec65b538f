"""Feature encoding fitted on training rows only.

* Categories: one slot per distinct training value of each category column,
  sorted by code point, none dropped; a value never seen in training encodes
  as all zeros (MLlib ``StringIndexer`` with an "unknown" index that the
  one-hot encoder drops).
* Numeric features: centred on the training mean and divided by the
  population standard deviation (1 when it is 0). MLlib's scaler uses the
  sample deviation, so this module has its own small Estimator; it works on
  columns before assembly, so the one-hot block stays sparse.
* Assembly: one-hot block, then the numeric block, as one vector.

The vocabulary and the means are model parameters bounded by the number of
distinct categories and features, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.operators.features import ID, NUMERIC_FEATURES
from casefile.sources.schemas import CATEGORY_COLUMNS


class PopulationScalerModel(Model, HasInputCols, HasOutputCols):
    """Applies (x - mean) / population deviation learned by PopulationScaler."""

    def __init__(self, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(inputCols=list(inputCols or []), outputCols=list(outputCols or []))
        self.means = list(means or [])
        self.scales = list(scales or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {
            out: (F.col(src).cast("double") - F.lit(mean)) / F.lit(scale)
            for src, out, mean, scale in zip(self.getInputCols(), self.getOutputCols(),
                                             self.means, self.scales)
        }
        return dataset.withColumns(columns)


class PopulationScaler(Estimator, HasInputCols, HasOutputCols):
    """Learns per-column mean and population standard deviation in one
    aggregation; a zero deviation is replaced by 1."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        stats = dataset.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}")
                              for i, c in enumerate(cols)],
                            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                              for i, c in enumerate(cols)]).first()
        means = [stats[f"m{i}"] for i in range(len(cols))]
        scales = [stats[f"s{i}"] or 1.0 for i in range(len(cols))]
        return PopulationScalerModel(cols, self.getOutputCols(), means, scales)


def _index_cols(categories: Sequence[str]) -> list[str]:
    return [f"{c}__idx" for c in categories]


def category_indexer(categories: Sequence[str] = CATEGORY_COLUMNS) -> StringIndexer:
    """Code-point ordered vocabulary per category; unseen values get the last index."""
    return StringIndexer(inputCols=list(categories), outputCols=_index_cols(categories),
                         handleInvalid="keep", stringOrderType="alphabetAsc")


def design_pipeline(scaled: bool, categories: Sequence[str] = CATEGORY_COLUMNS,
                    numeric: Sequence[str] = NUMERIC_FEATURES,
                    output: str = "features") -> Pipeline:
    """Encoder pipeline: one-hot block, then numeric block (standardised when
    ``scaled``), assembled into ``output``."""
    idx = _index_cols(categories)
    onehot = [f"{c}__vec" for c in categories]
    stages = [category_indexer(categories),
              OneHotEncoder(inputCols=idx, outputCols=onehot, dropLast=True,
                            handleInvalid="error")]
    nums = list(numeric)
    if scaled:
        scaled_cols = [f"{c}__z" for c in numeric]
        stages.append(PopulationScaler(inputCols=nums, outputCols=scaled_cols))
        nums = scaled_cols
    stages.append(VectorAssembler(inputCols=onehot + nums, outputCol=output,
                                  handleInvalid="error"))
    return Pipeline(stages=stages)


def one_hot_entries(frame: DataFrame, train: DataFrame,
                    categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Sparse one-hot entries (app_id, slot, 1.0) with a vocabulary learned on
    ``train``; values outside the vocabulary give no entry."""
    model = category_indexer(categories).fit(train)
    sizes = [len(labels) for labels in model.labelsArray]
    indexed = model.transform(frame)
    return _sparse_one_hot(indexed, categories, sizes)


def _sparse_one_hot(indexed: DataFrame, categories: Sequence[str],
                    sizes: Sequence[int]) -> DataFrame:
    entries, offset = [], 0
    for idx, size in zip(_index_cols(categories), sizes):
        entries.append(F.when(F.col(idx) < size, F.struct(
            (F.col(idx).cast("int") + F.lit(offset)).alias("slot"),
            F.lit(1.0).alias("value"))))
        offset += size
    exploded = indexed.select(ID, F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e").isNotNull()).select(ID, "e.slot", "e.value")


def standard_scale(frame: DataFrame, train: DataFrame,
                   numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Each numeric feature standardised with training mean and population deviation."""
    model = PopulationScaler(inputCols=list(numeric), outputCols=list(numeric)).fit(train)
    return model.transform(frame).select(ID, *numeric)


def design_entries(frame: DataFrame, train: DataFrame, scaled: bool,
                   categories: Sequence[str] = CATEGORY_COLUMNS,
                   numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Non-zero design-matrix entries (app_id, slot, value): one-hot slots
    0..K-1, then the numeric features at K..K+len(numeric)-1."""
    model = category_indexer(categories).fit(train)
    sizes = [len(labels) for labels in model.labelsArray]
    indexed = model.transform(frame)
    if scaled:
        scaler = PopulationScaler(inputCols=list(numeric), outputCols=list(numeric)).fit(train)
        indexed = scaler.transform(indexed)
    k = sum(sizes)
    hot = _sparse_one_hot(indexed, categories, sizes)
    nums = indexed.select(ID, F.inline(F.array(*[
        F.struct(F.lit(k + i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(numeric)])))
    return hot.unionByName(nums.where(F.col("value") != 0))
