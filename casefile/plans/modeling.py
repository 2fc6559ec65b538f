"""Jobs that prepare model input: the feature/label frame, the exact
stratified split with training folds (the model-ready table), subsamples and
class statistics. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.operators import features, sampling
from casefile.plans import artifacts
from casefile.plans.prosecution import build_application_table
from casefile.sources.writers import write_table

# Rows of the model comparison subsample.
COMPARISON_ROWS = 200_000


def feature_label_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible applications as id, text categories, 21 numeric features and
    label; fails when labels are null, not binary or of one class."""
    return features.require_two_classes(model_input(spark, data_dir))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature/label frame as a lazy plan (label values checked per row)."""
    return features.feature_label_frame(build_application_table(spark, data_dir))


def split_frame(spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED,
                test_share: float = sampling.DEFAULT_TEST_SHARE,
                folds: int = sampling.DEFAULT_FOLDS) -> DataFrame:
    """The model-ready table as a lazy plan: features, label, split and fold."""
    return sampling.split_and_fold(model_input(spark, data_dir), seed, test_share, folds)


def model_ready_split(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      seed: int = sampling.DEFAULT_SEED,
                      test_share: float = sampling.DEFAULT_TEST_SHARE,
                      folds: int = sampling.DEFAULT_FOLDS) -> DataFrame:
    """Write the model-ready table (every model job reads it) and return it.

    Without ``output_path`` the table is kept in the shared store, keyed by
    the inputs and settings, and an existing complete copy is reused.
    """
    table = split_frame(spark, data_dir, seed, test_share, folds)
    if output_path:
        write_table(table, output_path)
        return spark.read.parquet(output_path)
    entry = artifacts.entry_path(
        spark, "model_ready", data_dir, ("office_actions", "rejections", "citations"),
        {"seed": seed, "test_share": test_share, "folds": folds,
         "schema": table.schema.simpleString()})
    stored = artifacts.load_table(spark, entry)
    return stored if stored is not None else artifacts.save_table(spark, entry, table)


def stratified_split(spark: SparkSession, data_dir: str,
                     seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Exact seeded 80/20 split of the eligible applications."""
    return split_frame(spark, data_dir, seed, folds=0).select("app_id", "label", "split")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the model-ready split (lazy)."""
    return split_frame(spark, data_dir).where(F.col("split") == "train")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications with their stratified fold 0..4."""
    return training_rows(spark, data_dir).select("app_id", "label", "fold")


def stratified_subsample(spark: SparkSession, data_dir: str, n: int | None = COMPARISON_ROWS,
                         seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Exactly n training applications in class proportion (all if fewer)."""
    train = training_rows(spark, data_dir).select("app_id", "label")
    return sampling.stratified_subsample(train, n, seed).select("app_id", "label")


def approx_stratified_split(spark: SparkSession, data_dir: str,
                            seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Independent per-application 80/20 draw; proportions only approximate."""
    frame = model_input(spark, data_dir).select("app_id", "label")
    return sampling.approx_split(frame, seed)


def class_balance(spark: SparkSession, data_dir: str,
                  n: int | None = COMPARISON_ROWS) -> DataFrame:
    """Size and positive rate of the train split, test split and comparison subsample."""
    table = split_frame(spark, data_dir).select("app_id", "label", "split")
    sub = sampling.stratified_subsample(table.where(F.col("split") == "train"), n) \
        .withColumn("split", F.lit("subsample"))
    both = table.unionByName(sub.select("app_id", "label", "split"))
    return both.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg(F.col("label").cast("double")).alias("positive_rate"))


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives / positives among all training rows (computed once, not per fold)."""
    return sampling.positive_weight(training_rows(spark, data_dir))
