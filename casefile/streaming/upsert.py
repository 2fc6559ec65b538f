"""Merge delivery batches into the stored application table by app_id.

Office actions are taken in delivery batches, the calendar months of
``ingest_ts``, oldest first. For each batch, every application with a letter
in it is recomputed from all letters delivered so far (late letters included)
and written as that batch's partition of the stored table; other
applications are untouched. A marker records each merged batch, so a
stopped run resumes at the first unmerged batch, and replaying a merged
batch rewrites identical rows.

Rejections and citations are static; their per-letter rollup and
per-application counts are computed once and reused by every batch.

Pending batches are merged in chunks of consecutive months by one job each:
letters are aggregated per (application, month), and a running aggregate
over months per application gives, for every month of a chunk, exactly the
row that merging that month alone would write. Markers are written after
each chunk, so a stop loses at most the chunk in progress.

Letters may also reach a month that was merged before. The store therefore keeps
a count and a checksum of the letters behind every application's row. At the
next run, the applications whose letters no longer match are recomputed, and no
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.operators import history
from casefile.plans import artifacts
from casefile.sources import readers
from casefile.streaming import store

INPUTS = ("office_actions", "rejections", "citations")
SEEN = ["app_id", "letters", "checksum"]


def delivery_month(ts: str = "ingest_ts"):
    """Delivery batch of a letter: its ingest month as yyyymm."""
    return (F.year(ts) * 100 + F.month(ts)).cast("bigint")


def merge_months(letters: DataFrame, first: int, last: int, rollup: DataFrame,
                 counts: DataFrame, table_path: str) -> None:
    """Merge the consecutive delivery months ``first``..``last`` in one job."""
    delivered = letters.where(F.col("_month") <= last)
    enriched = history.attach_rollup(history.known_letters(delivered), rollup)
    monthly = enriched.groupBy("app_id", "_month").agg(*history.letter_aggregates())
    running = history.running_letter_aggregates(monthly, "_month")
    chunk = running.where(F.col("_month") >= first)
    rows = history.finish_application_table(chunk, counts, keep=("_month",))
    store.write_batches(rows.withColumnRenamed("_month", store.BATCH), table_path)


def merge_applications(letters: DataFrame, touched: DataFrame, month: int, rollup: DataFrame,
                       counts: DataFrame, table_path: str) -> None:
    """Recompute the applications ``touched`` from the letters delivered up to ``month``, and store
    them with that month's batch."""
    delivered = letters.where(F.col("_month") <= month).join(
        touched.where(F.col("app_id").isNotNull()).select("app_id").distinct(), "app_id",
        "left_semi")
    enriched = history.attach_rollup(history.known_letters(delivered.drop("_month")), rollup)
    rolled = enriched.groupBy("app_id").agg(*history.letter_aggregates())
    store.write_batch(history.finish_application_table(rolled, counts), table_path, month)


def merge_batch(letters: DataFrame, month: int, rollup: DataFrame, counts: DataFrame,
                table_path: str) -> None:
    """Recompute and store the applications that have a letter in ``month``."""
    merge_applications(letters, letters.where(F.col("_month") == month), month, rollup, counts,
                       table_path)


def letters_seen(letters: DataFrame, month: int) -> DataFrame:
    """Per application, number and checksum of its letters delivered up to ``month``."""
    own = [c for c in letters.columns if c != "_month"]
    return letters.where((F.col("_month") <= month) & F.col("app_id").isNotNull()).groupBy(
        "app_id").agg(F.count(F.lit(1)).alias("letters"), F.sum(
            F.xxhash64(*own).cast("decimal(38,0)")).alias("checksum"))


def run_upsert(spark: SparkSession, actions: DataFrame, rejections: DataFrame,
               citations: DataFrame, base: str, stop_after: int | None = None,
               chunk_months: int = 24) -> DataFrame:
    """Merge every unmerged month in order (at most ``stop_after`` of them,
    ``chunk_months`` per job), then return the stored table."""
    table_path, seen_path, commits = f"{base}/table", f"{base}/seen", f"{base}/merged"
    letters = actions.withColumn("_month", delivery_month()).cache()
    rollup = history.rejection_rollup(rejections).cache()
    counts = history.citation_counts(citations).cache()
    try:
        # One value per calendar month: bounded by the time span, not the rows.
        months = [r["_month"] for r in letters.select("_month").distinct()
                  .orderBy("_month").collect() if r["_month"] is not None]
        merged = [m for m in months if artifacts.exists(spark, f"{commits}/{m}")]
        if merged:
            seen = store.current_rows(spark, seen_path, "app_id", SEEN)
            late = letters_seen(letters, merged[-1]).join(seen, SEEN, "left_anti").cache()
            if not late.isEmpty():
                merge_applications(letters, late, merged[-1], rollup, counts, table_path)
                store.write_batch(late, seen_path, merged[-1])
            late.unpersist()
        pending = [m for m in months if not merged or m > merged[-1]]
        if stop_after is not None:
            pending = pending[:stop_after]
        # Merge in chunks of consecutive pending months, oldest first.
        for start in range(0, len(pending), chunk_months):
            chunk = pending[start:start + chunk_months]
            merge_months(letters, chunk[0], chunk[-1], rollup, counts, table_path)
            touched = letters.where(F.col("_month").between(chunk[0], chunk[-1]))
            store.write_batch(letters_seen(letters, chunk[-1]).join(
                touched.select("app_id"), "app_id", "left_semi"), seen_path, chunk[-1])
            for month in chunk:
                artifacts.mark(spark, f"{commits}/{month}")
    finally:
        letters.unpersist()
        rollup.unpersist()
        counts.unpersist()
    return store.current_rows(spark, table_path, "app_id", history.application_columns())


def application_table_upsert(spark: SparkSession, data_dir: str,
                             output_path: str | None = None,
                             stop_after: int | None = None,
                             chunk_months: int = 24) -> DataFrame:
    """Merge all delivery months of ``data_dir`` into the stored table and
    return it; the default location is keyed by the inputs, so a later call
    resumes where an earlier one stopped. If ``office_actions`` is a folder, part
    files that it gains later are merged into the same table."""
    base = output_path or artifacts.entry_path(spark, "upsert", data_dir, INPUTS, {},
                                               growing="office_actions")
    return run_upsert(spark, readers.load_actions(spark, data_dir),
                      readers.load_rejections(spark, data_dir),
                      readers.load_citations(spark, data_dir), base, stop_after,
                      chunk_months)
