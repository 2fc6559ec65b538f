"""Table readers. Each reads one Parquet table with its declared schema, so
Catalyst can prune columns and push filters into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefile.functions.columns import parse_timestamp_strict
from casefile.session import table_path
from casefile.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema, unchanged."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def prepare_actions(raw: DataFrame) -> DataFrame:
    """Parse mail_dt to timestamp_ntz (non-date text fails the job) and drop
    the extraction-diagnostic columns when present."""
    out = raw.withColumn("mail_dt", parse_timestamp_strict(raw["mail_dt"]))
    return out.drop(*schemas.DIAGNOSTIC_COLUMNS)


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office actions (examiner letters), one row per stored row."""
    return prepare_actions(read_table(spark, data_dir, "office_actions"))


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection grounds, unchanged."""
    return read_table(spark, data_dir, "rejections")


def load_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations, unchanged."""
    return read_table(spark, data_dir, "citations")


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored applications logged by model runs."""
    return read_table(spark, data_dir, "predictions")


def load_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold scores logged by comparison and search runs."""
    return read_table(spark, data_dir, "fold_scores")


def load_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed values of each searched boosting parameter."""
    return read_table(spark, data_dir, "search_space")
