"""Keep held-out metrics current while prediction rows stream in.

The streaming state is one count pair (positives, negatives) per group and
distinct score: enough for every metric, exactly, and bounded by the number
of distinct scores rather than rows. Each micro-batch writes the changed
counts as its partition of a stored count table; the metrics are computed
from the latest counts with the same exact, bucketed plan as the batch job.
With continuous scores the distinct scores approach the row count, so large
streams want the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.operators import metrics
from casefile.plans import artifacts
from casefile.sources import schemas
from casefile.streaming import store

GROUP = list(metrics.PREDICTION_GROUP)
COLUMNS = [*GROUP, "n", "accuracy", "precision", "recall", "f1", "roc_auc"]


def prediction_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Predictions read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.PREDICTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_evaluation_stream(spark: SparkSession, predictions: DataFrame, counts_path: str,
                          checkpoint_path: str) -> DataFrame:
    """Process all available prediction rows, then return current metrics."""
    scored = predictions.where(F.col("score").isNotNull())
    counts = scored.groupBy(*GROUP, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda changed, batch_id: store.write_batch(changed, counts_path,
                                                                       batch_id))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_metrics(spark, counts_path)


def current_metrics(spark: SparkSession, counts_path: str) -> DataFrame:
    """Metrics per group from the latest stored counts."""
    counts = store.current_rows(spark, counts_path, [*GROUP, "score"],
                                [*GROUP, "score", "pos", "neg"])
    return metrics.evaluation_from_counts(counts, GROUP).select(*COLUMNS)


def evaluation_stream(spark: SparkSession, data_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """Stream ``predictions`` of ``data_dir`` and return the current metrics."""
    base = output_path or artifacts.entry_path(spark, "evaluation_stream", data_dir,
                                               ("predictions",), {}, growing="predictions")
    rows = prediction_stream(spark, store.deliveries(data_dir, "predictions"))
    return run_evaluation_stream(spark, rows, f"{base}/counts", f"{base}/checkpoint")
