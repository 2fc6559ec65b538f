"""Writers for reports and intermediate tables.

Reports (leaderboards, search results, metrics) are small by construction and
are written as one file; tables that grow with the data are written in
parallel, one file per partition. Writers never replace existing data: a
path that already exists fails the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file with a header row."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_json_records(df: DataFrame, path: str) -> str:
    """Write each row as one JSON object (JSON Lines), in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet, in parallel."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
