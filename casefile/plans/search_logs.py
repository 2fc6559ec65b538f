"""Jobs over logged fold scores (fold_scores): leaderboards and search
summaries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefile.operators import search_logs
from casefile.sources import readers


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison run and model: CV ROC AUC mean and deviation, time, rows."""
    return search_logs.comparison_summary(readers.load_fold_scores(spark, data_dir))


def rank_models(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Leaderboard order of each comparison run, best first, top k."""
    return search_logs.leaderboard(fold_score_summary(spark, data_dir), k)


def top_candidates(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Best k candidates of each search run by mean held-out ROC AUC."""
    return search_logs.top_candidates(readers.load_fold_scores(spark, data_dir), k)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate of each search run."""
    return search_logs.best_candidate(readers.load_fold_scores(spark, data_dir))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full per-candidate summary of each search run."""
    return search_logs.search_summary(readers.load_fold_scores(spark, data_dir))
