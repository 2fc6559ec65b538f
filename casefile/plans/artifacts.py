"""Stored results of expensive steps (the model-ready table, a search with its
refitted model), reused by later jobs on the same inputs.

Entries live under the session's shared checkpoint folder, in a folder named
by a digest of the inputs' paths, sizes and modification times and of the
settings; changed inputs or settings give a new entry. Each save goes to a
new attempt folder and is marked complete last, so a save cut short by a
failure is never read and nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from casefile.operators.boosting import BoostedModel
from casefile.session import ensure_checkpoint_dir, table_path

COMPLETE = "_COMPLETE"

# Part of every entry key; raised whenever a stored format changes, so
# entries written in an older format are never read.
FORMAT_VERSION = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    summary = fs.getContentSummary(hpath)
    return int(summary.getLength()), int(fs.getFileStatus(hpath).getModificationTime())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    return _status(spark, path) is not None


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def entry_path(spark: SparkSession, kind: str, data_dir: str, tables: tuple[str, ...],
               settings: dict, growing: str | None = None) -> str:
    """Folder of the stored entry for these inputs and settings. The table ``growing`` may gain
    part files without changing the entry, if it is a folder of them."""
    stamp = {name: _status(spark, table_path(data_dir, name)) for name in tables}
    if growing:
        fs, hpath = _fs(spark, table_path(data_dir, growing))
        if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
            stamp[growing] = "deliveries"
    digest = hashlib.sha1(json.dumps(
        {"data_dir": data_dir, "inputs": stamp, "settings": settings, "kind": kind,
         "format": FORMAT_VERSION},
        sort_keys=True, default=str).encode()).hexdigest()[:20]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/casefile/store/{kind}-{digest}"


def complete_attempt(spark: SparkSession, entry: str) -> str | None:
    """A completed attempt folder of the entry, if any."""
    fs, hpath = _fs(spark, entry)
    if not fs.exists(hpath):
        return None
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        child = status.getPath().toString()
        if status.isDirectory() and exists(spark, f"{child}/{COMPLETE}"):
            return child
    return None


def new_attempt(entry: str) -> str:
    """A fresh attempt folder of the entry."""
    return f"{entry}/{uuid.uuid4().hex}"


def load_table(spark: SparkSession, entry: str) -> DataFrame | None:
    """The stored table of a complete entry, else None."""
    attempt = complete_attempt(spark, entry)
    return None if attempt is None else spark.read.parquet(f"{attempt}/table")


def save_table(spark: SparkSession, entry: str, table: DataFrame) -> DataFrame:
    """Store a table in a new attempt and mark it complete."""
    attempt = new_attempt(entry)
    table.write.mode("errorifexists").parquet(f"{attempt}/table")
    mark(spark, f"{attempt}/{COMPLETE}")
    return spark.read.parquet(f"{attempt}/table")


def load(spark: SparkSession, entry: str) -> tuple[DataFrame, BoostedModel] | None:
    """The stored (table, model) of a complete entry, else None."""
    attempt = complete_attempt(spark, entry)
    if attempt is None:
        return None
    return spark.read.parquet(f"{attempt}/table"), BoostedModel.load(
        spark, f"{attempt}/model")


def save(spark: SparkSession, entry: str, table: DataFrame,
         model: BoostedModel) -> tuple[DataFrame, BoostedModel]:
    """Store a table and a fitted model in a new attempt, then mark it complete."""
    attempt = new_attempt(entry)
    table.write.mode("errorifexists").parquet(f"{attempt}/table")
    model.save(spark, f"{attempt}/model")
    mark(spark, f"{attempt}/{COMPLETE}")
    return spark.read.parquet(f"{attempt}/table"), model
