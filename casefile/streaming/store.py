"""A keyed table kept as a log of batch partitions.

Each merged batch appends the full current rows of the keys it changed,
tagged with its batch number, into partition ``batch=<n>``. Nothing is ever
deleted: replaying a batch appends the same rows again, which is harmless,
because the current table is the row of each key from its highest batch
(latest write on ties), found with one aggregation (no window over the whole
table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"

WRITTEN = "written_at"


def deliveries(data_dir: str, name: str) -> str:
    """Path pattern under which a stream finds one input table, be it a single
    file or a folder of part files."""
    return f"{data_dir}/{{{name}.parquet}}"


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Append the changed rows of one batch."""
    write_batches(rows.withColumn(BATCH, F.lit(int(batch)).cast("bigint")), path)


def write_batches(rows: DataFrame, path: str) -> None:
    """Append rows that carry their own ``batch`` column."""
    rows.withColumn(WRITTEN, F.current_timestamp()).write.mode("append") \
        .partitionBy(BATCH).parquet(path)


def current_rows(spark: SparkSession, path: str, key: str | list[str],
                 columns: list[str]) -> DataFrame:
    """Latest row of each key across all batches."""
    keys = [key] if isinstance(key, str) else list(key)
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(BATCH, WRITTEN)).alias("row"))
    return latest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values]).select(*columns)
