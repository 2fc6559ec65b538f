"""Readers of the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefile.session import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table of ``data_dir``: documents, pages, benchmark, labels or conversations."""
    return spark.read.parquet(table_path(data_dir, name))
