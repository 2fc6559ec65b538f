"""Probabilities from model scores by isotonic regression, for many models at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casefile.operators import metrics
from casefile.session import stored


def pool(steps: pd.DataFrame, within: Sequence[str] = ()) -> pd.DataFrame:
    """Merges neighbours (``n`` rows, ``positives`` among them, by ascending score) until the
    positive share rises from each to the next. A merged step keeps the lowest score. Steps that
    differ in a column of ``within`` stay apart."""
    part = steps.groupby(list(within), sort=False).ngroup() if within else pd.Series(0, steps.index)
    kept: list[tuple[int, int, int, int]] = []
    for row, (key, n, positives) in enumerate(zip(
            part.tolist(), steps["n"].tolist(), steps["positives"].tolist())):
        while kept and kept[-1][0] == key and kept[-1][3] * n >= positives * kept[-1][2]:
            _, row, more, hits = kept.pop()
            n, positives = n + more, positives + hits
        kept.append((key, row, n, positives))
    return steps.iloc[[k[1] for k in kept]].assign(n=[k[2] for k in kept],
                                                   positives=[k[3] for k in kept])


def calibration_map(predictions: DataFrame, group: Sequence[str],
                    buckets: int = metrics.DEFAULT_BUCKETS) -> DataFrame:
    """One row per group and distinct score of its validation and test rows: ``probability``, and
    rows and positives of either split.

    Probability is the function that never falls as the score rises and has the least squared
    error on the validation rows. Buckets of scores are pooled first, in many tasks, then the steps
    left over are pooled per group. They are few: n rows leave about n^(2/3) steps at most, as
    their slopes are distinct fractions whose denominators add up to n.
    """
    group = list(group)

    def rows_of(split: str, name: str) -> list:
        chosen = F.col("split") == split
        return [F.count_if(chosen).alias(f"n_{name}"),
                F.count_if(chosen & (F.col("label") == 1)).alias(f"positives_{name}")]

    scored = predictions.filter("score is not null and not isnan(score)").filter(
        F.col("split").isin("validation", "test"))
    counts = scored.groupBy(*group, "score").agg(
        *rows_of("validation", "validation"), *rows_of("test", "test"))
    placed = stored(metrics.in_buckets(counts, group, buckets), "score-counts")

    steps = placed.filter("n_validation > 0").select(
        *group, "bucket", "score", F.col("n_validation").alias("n"),
        F.col("positives_validation").alias("positives"))

    def by_bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pool(frame, [*group, "bucket"]) for frame in frames)

    def whole(found: pd.DataFrame) -> pd.DataFrame:
        # Besides the steps, one row without a score per bucket: what holds where it begins.
        merged = pool(found.sort_values("score"))
        share = (merged["positives"] / merged["n"]).to_numpy()
        entered = np.searchsorted(merged["bucket"], np.arange(buckets)) - 1
        begins = pd.DataFrame({c: found[c].iloc[0] for c in group} | {
            "bucket": np.arange(buckets), "score": None, "probability": share[entered.clip(0)]})
        return pd.concat([merged.assign(probability=share)[begins.columns],
                          begins.astype({"score": "float64"})])

    keys = steps.select(*group, "bucket", "score").schema
    pooled = steps.repartition(*group, "bucket").sortWithinPartitions(
        *group, "bucket", "score").mapInPandas(by_bucket, steps.schema)
    known = pooled.groupBy(*group).applyInPandas(whole, keys.add("probability", "double"))
    so_far = Window.partitionBy(*group, "bucket").orderBy(
        F.asc_nulls_first("score"), F.desc_nulls_last("probability")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.unionByName(known, allowMissingColumns=True).withColumn(
        "filled", F.last("probability", ignorenulls=True).over(so_far)).filter(
        "n_validation is not null and filled is not null").select(
        *group, "score", F.col("filled").alias("probability"), "n_validation",
        "positives_validation", "n_test", "positives_test")
