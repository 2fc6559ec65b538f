"""Jobs over logged predictions: per (run, model, split, fold) evaluation
tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casefile.functions.columns import strict_mean, strict_stddev_pop
from casefile.operators import calibration, metrics
from casefile.operators.joins import broadcast_if_small
from casefile.session import scratch_path, stored
from casefile.sources import readers
from casefile.sources.writers import write_json_records, write_table

GROUP = list(metrics.PREDICTION_GROUP)
FOLD_GROUP = ["run_id", "model", "fold"]

# Display names of the held-out metrics, in charting order.
DISPLAY_NAMES = (("accuracy", "Accuracy"), ("roc_auc", "ROC AUC"), ("precision", "Precision"),
                 ("recall", "Recall"), ("f1", "F1"))

REPORT_SCHEMA = ("run_id bigint, model string, split string, fold int, n bigint, "
                 "accuracy double, roc_auc double, precision double, recall double, f1 double")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_rows(readers.load_predictions(spark, data_dir))


def _threshold_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    totals = metrics.confusion_totals(_scored(spark, data_dir), GROUP)
    return totals.select(*GROUP, metrics.threshold_metrics()[name])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose predicted class equals the label, per group."""
    return _threshold_metric(spark, data_dir, "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision for class 1 per group; 0 when nothing is predicted positive."""
    return _threshold_metric(spark, data_dir, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall for class 1 per group; 0 when no row is positive."""
    return _threshold_metric(spark, data_dir, "recall")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four (label, predicted) counts per group."""
    return metrics.confusion_matrix(_scored(spark, data_dir), GROUP)


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    return metrics.ranking_metrics(metrics.score_ladder(scored, GROUP), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per group, ties counting half."""
    return _ranking(spark, data_dir).select(*GROUP, "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step-wise area under the PR curve) per group."""
    return _ranking(spark, data_dir).select(*GROUP, "average_precision")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per group, thinned to the corners."""
    return metrics.roc_curve(metrics.score_ladder(_scored(spark, data_dir), GROUP), GROUP)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per group behind the average precision."""
    ladder = metrics.score_ladder(_scored(spark, data_dir), GROUP)
    return metrics.precision_recall_curve(ladder, GROUP)


def curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each group's ROC points."""
    return metrics.curve_area(roc_curve(spark, data_dir), GROUP)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from at most 1,000 score bins per group."""
    return metrics.binned_auc(_scored(spark, data_dir), GROUP)


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics per group (lazy, not written)."""
    table = metrics.evaluation_table(_scored(spark, data_dir), GROUP)
    return table.select(*GROUP, "n", "accuracy", "roc_auc", "precision", "recall", "f1")


def evaluation_report(spark: SparkSession, data_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """Held-out metrics per group, written as one JSON object per group."""
    path = output_path or scratch_path(spark, "evaluation_report")
    write_json_records(evaluation_table(spark, data_dir), path)
    return spark.read.schema(REPORT_SCHEMA).json(path)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation metrics per (run, model, fold) of validation rows."""
    scored = _scored(spark, data_dir).where(F.col("split") == "validation")
    table = metrics.evaluation_table(scored, FOLD_GROUP)
    return table.select(*FOLD_GROUP, "n", "roc_auc",
                        F.col("average_precision").alias("pr_auc"),
                        "accuracy", "recall", "f1")


def leaderboard_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, model): fold count, mean and population deviation of fold
    ROC AUC, rows used, and rank within the run (best first)."""
    folds = fold_metrics(spark, data_dir)
    board = folds.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_folds"),
        strict_mean(F.col("roc_auc")).alias("cv_auc_mean"),
        strict_stddev_pop(F.col("roc_auc")).alias("cv_auc_std"),
        F.sum("n").alias("n_rows"))
    order = Window.partitionBy("run_id").orderBy(F.col("cv_auc_mean").desc_nulls_last(),
                                                 F.col("model").asc())
    return board.withColumn("rank", F.row_number().over(order))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test metrics in long form: (run_id, Model, Metric, Score)."""
    held_out = _scored(spark, data_dir).where(F.col("split") == "test")
    report = metrics.evaluation_table(held_out, GROUP)
    wide = report.select("run_id", F.col("model").alias("Model"),
                         *[F.col(src).alias(shown) for src, shown in DISPLAY_NAMES])
    return wide.unpivot(["run_id", "Model"], [shown for _, shown in DISPLAY_NAMES],
                        "Metric", "Score")


def decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, model), the threshold with the best F1 on validation rows, all folds together,
    and the held-out metrics it gives (null without held-out rows)."""
    group = ["run_id", "model"]
    scored = _scored(spark, data_dir).where(~F.isnan("score"))
    chosen = metrics.best_thresholds(
        metrics.score_ladder(scored.where("split = 'validation'"), group), group)
    decided = scored.where("split = 'test'").join(chosen, group).withColumn(
        "prediction", (F.col("score") >= F.col("threshold")).cast("int"))
    held_out = metrics.confusion_totals(decided, group).select(
        *group, F.col("n").alias("n_test"),
        *[value.alias(f"test_{name}") for name, value in metrics.threshold_metrics().items()])
    return chosen.join(held_out, group, "left").select(
        *group, "threshold", F.col("f1").alias("validation_f1"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "test_accuracy", "test_precision", "test_recall", "test_f1")


def calibrated_scores(spark: SparkSession, data_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """Allowance probability of every score, learned on each model's validation rows. The test rows
    are written with their probability beside the score, null where they have no score."""
    predictions = readers.load_predictions(spark, data_dir)
    key = ["run_id", "model", "score"]
    found = stored(calibration.calibration_map(predictions, key[:2]), "calibration")
    write_table(predictions.filter("split = 'test'").join(
        broadcast_if_small(found.select(*key, "probability"), 64), key, "left"),
        output_path or scratch_path(spark, "calibrated_test_rows"))
    return found
