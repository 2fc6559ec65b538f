"""Summaries of logged fold scores from model comparison and parameter search.

A log table has one row per (run, model or candidate, fold, side, metric).
Exact repeated rows are repeated log lines and count once. A null score is a
failed fit: any mean or deviation over folds that includes one is null.
Rankings are per run, over a bounded number of models or candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casefile.functions.columns import strict_mean, strict_stddev_pop
from casefile.operators.joins import null_safe_join

# Metrics scored for every search candidate, in report order.
SEARCH_METRICS = ("roc_auc", "pr_auc", "accuracy", "recall", "f1")
SIDES = ("test", "train")


def unique_lines(log: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once."""
    return log.distinct()


def comparison_summary(log: DataFrame) -> DataFrame:
    """Per comparison run and model: fold count, mean and population deviation
    of held-out ROC AUC, seconds spent and rows used."""
    rows = unique_lines(log).where((F.col("stage") == "compare") & (F.col("side") == "test")
                                   & (F.col("metric") == "roc_auc"))
    seconds = F.sum(F.col("fit_seconds") + F.col("score_seconds"))
    return rows.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_folds"),
        strict_mean(F.col("score")).alias("cv_auc_mean"),
        strict_stddev_pop(F.col("score")).alias("cv_auc_std"),
        seconds.alias("seconds"),
        (seconds / 60.0).alias("minutes"),
        F.max("n_rows").alias("n_rows"),
    )


def rank_within_run(df: DataFrame, score: str, tie: str) -> DataFrame:
    """Adds ``rank`` = position within the run by ``score`` descending (nulls
    last), ties by ``tie`` ascending (nulls last)."""
    order = Window.partitionBy("run_id").orderBy(F.col(score).desc_nulls_last(),
                                                 F.col(tie).asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(order))


def leaderboard(summary: DataFrame, k: int = 5) -> DataFrame:
    """Models of each comparison run ranked by mean ROC AUC, best first; top k."""
    ranked = rank_within_run(summary, "cv_auc_mean", "model").where(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "model", "cv_auc_mean", "cv_auc_std")


def _metric_stats(rows: DataFrame, sides: Sequence[str],
                  with_std: bool) -> list:
    stats = []
    for metric in SEARCH_METRICS:
        for side in sides:
            hit = (F.col("metric") == metric) & (F.col("side") == side)
            score = F.when(hit, F.col("score"))
            complete = F.count_if(hit) == F.count(score)
            stats.append(F.when(complete, F.avg(score)).alias(f"mean_{side}_{metric}"))
            if with_std:
                stats.append(F.when(complete, F.stddev_pop(score)).alias(f"std_{side}_{metric}"))
    return stats


def _fold_timings(rows: DataFrame) -> DataFrame:
    per_fold = rows.groupBy("run_id", "candidate", "fold").agg(
        F.max("fit_seconds").alias("fit"), F.max("score_seconds").alias("score_time"))
    return per_fold.groupBy("run_id", "candidate").agg(
        F.avg("fit").alias("mean_fit_time"), F.stddev_pop("fit").alias("std_fit_time"),
        F.avg("score_time").alias("mean_score_time"),
        F.stddev_pop("score_time").alias("std_score_time"))


def search_rows(log: DataFrame) -> DataFrame:
    """Unique search-stage log lines."""
    return unique_lines(log).where(F.col("stage") == "search")


def candidate_means(log: DataFrame) -> DataFrame:
    """Per search run and candidate: params, held-out mean of each metric and
    mean fit time per fold."""
    rows = search_rows(log)
    means = (rows.where(F.col("side") == "test").groupBy("run_id", "candidate")
             .agg(F.max("params").alias("params"), *_metric_stats(rows, ["test"], False)))
    timings = _fold_timings(rows.where(F.col("side") == "test"))
    return null_safe_join(means, timings.select("run_id", "candidate", "mean_fit_time"),
                          ["run_id", "candidate"], "left")


def top_candidates(log: DataFrame, k: int = 50) -> DataFrame:
    """Best k candidates of each search run by mean held-out ROC AUC."""
    ranked = rank_within_run(candidate_means(log), "mean_test_roc_auc", "candidate")
    return ranked.where(F.col("rank") <= k).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "candidate", "params",
        *[f"mean_test_{m}" for m in SEARCH_METRICS], "mean_fit_time")


def best_candidate(log: DataFrame) -> DataFrame:
    """The winning candidate of each search run."""
    return top_candidates(log, k=1).select("run_id", "candidate", "params", "mean_test_roc_auc")


def search_summary(log: DataFrame) -> DataFrame:
    """Per search run and candidate: mean, deviation and rank of every metric
    on held-out and training folds, plus fit and score timings."""
    rows = search_rows(log)
    stats = rows.groupBy("run_id", "candidate").agg(
        F.max("params").alias("params"), *_metric_stats(rows, SIDES, True))
    by_run = Window.partitionBy("run_id")
    for metric in SEARCH_METRICS:
        stats = stats.withColumn(
            f"rank_test_{metric}",
            F.rank().over(by_run.orderBy(F.col(f"mean_test_{metric}").desc_nulls_last()))
            .cast("int"))
    table = null_safe_join(stats, _fold_timings(rows), ["run_id", "candidate"], "left")
    ordered = ["run_id", "candidate", "params"]
    for metric in SEARCH_METRICS:
        ordered += [f"mean_test_{metric}", f"std_test_{metric}", f"rank_test_{metric}",
                    f"mean_train_{metric}", f"std_train_{metric}"]
    ordered += ["mean_fit_time", "std_fit_time", "mean_score_time", "std_score_time"]
    return table.select(*ordered)
