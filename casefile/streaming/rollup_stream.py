"""Keep the application table current from office actions read as a stream.

Letters stream in (Parquet files of deliveries); rejections and citations
are static tables. Each letter is joined to the static per-letter rejection
rollup (a stream-static join), and one streaming aggregation per app_id keeps
the decomposable aggregates of every application in the state store. No
watermark is set, so a letter delivered years after its mail date still
updates its application. Each micro-batch emits the applications it changed
(update mode); the sink finishes those rows (citation count, categories of
the earliest letter, days of prosecution) and writes them as that batch's
partition of the stored table. Progress and state live in the checkpoint,
so a stopped stream resumes without loss or double counting, and a replayed
batch appends the same rows again, which leaves the table unchanged.

State holds one row per application, so it grows with the application
count. For large state, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) before the first start.
The number of state partitions is fixed by ``spark.sql.shuffle.partitions``
at the first start of a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casefile.operators import history
from casefile.plans import artifacts
from casefile.sources import readers, schemas
from casefile.streaming import store

INPUTS = ("office_actions", "rejections", "citations")


def letter_stream(spark: SparkSession, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Office actions read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.OFFICE_ACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return readers.prepare_actions(reader.parquet(folder))


def run_rollup_stream(spark: SparkSession, letters: DataFrame, rejections: DataFrame,
                      citations: DataFrame, table_path: str, checkpoint_path: str,
                      codes: Sequence[str] = history.DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """Process all available letters, then return the stored table."""
    rollup = history.rejection_rollup(rejections)
    counts = history.citation_counts(citations)
    enriched = history.attach_rollup(history.known_letters(letters), rollup)
    rolled = enriched.groupBy("app_id").agg(*history.letter_aggregates(codes))

    def sink(changed: DataFrame, batch_id: int) -> None:
        store.write_batch(history.finish_application_table(changed, counts, codes),
                          table_path, batch_id)

    query = (rolled.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(spark, table_path, codes)


def current_table(spark: SparkSession, table_path: str,
                  codes: Sequence[str] = history.DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """The stored application table: the latest row of each application."""
    return store.current_rows(spark, table_path, "app_id", history.application_columns(codes))


def application_rollup_stream(spark: SparkSession, data_dir: str,
                              output_path: str | None = None) -> DataFrame:
    """Stream ``office_actions`` of ``data_dir`` into the stored application
    table and return it. The default location (table and checkpoint) is keyed
    by the inputs, so a second call resumes the same stream and reads only
    part files delivered since. Changed rejections or citations start anew."""
    base = output_path or artifacts.entry_path(spark, "rollup_stream", data_dir, INPUTS, {},
                                               growing="office_actions")
    letters = letter_stream(spark, store.deliveries(data_dir, "office_actions"))
    return run_rollup_stream(spark, letters, readers.load_rejections(spark, data_dir),
                             readers.load_citations(spark, data_dir), f"{base}/table",
                             f"{base}/checkpoint")
