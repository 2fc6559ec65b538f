"""Jobs over the prosecution-history tables (office_actions, rejections,
citations). Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casefile.operators import claims, features, history, timeline
from casefile.session import scratch_path
from casefile.sources import readers
from casefile.sources.writers import write_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (readers.load_actions(spark, data_dir), readers.load_rejections(spark, data_dir),
            readers.load_citations(spark, data_dir))


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office actions with parsed mail dates and without diagnostic columns."""
    return readers.load_actions(spark, data_dir)


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejection grounds table, unchanged."""
    return readers.load_rejections(spark, data_dir)


def load_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citations table, unchanged."""
    return readers.load_citations(spark, data_dir)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and stored column types of the three inputs."""
    tables = {name: spark.read.parquet(f"{data_dir}/{name}.parquet")
              for name in ("office_actions", "rejections", "citations")}
    return history.table_profile(tables)


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, missing and malformed dates, orphans and repeated rows."""
    return history.input_checks(readers.read_table(spark, data_dir, "office_actions"),
                                readers.load_rejections(spark, data_dir),
                                readers.load_citations(spark, data_dir))


def code_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Novelty (102) and obviousness (103) flags per rejection row."""
    return history.code_indicators(readers.load_rejections(spark, data_dir))


def rejection_rollup_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per letter: grounds counted, and whether 102/103 grounds occur."""
    return history.rejection_rollup(readers.load_rejections(spark, data_dir), count_rows=False)


def rejection_rollup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per letter: grounds counted, with 102/103 grounds counted by row."""
    return history.rejection_rollup(readers.load_rejections(spark, data_dir), count_rows=True)


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows per application."""
    return history.citation_counts(readers.load_citations(spark, data_dir))


def attach_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every letter with its rejection rollup."""
    actions, rejections, _ = _inputs(spark, data_dir)
    return history.attach_rejections(actions, rejections)


def attach_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every letter with its application's citation count."""
    actions, _, citations = _inputs(spark, data_dir)
    return history.attach_citations(actions, citations)


def application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 per-application aggregates of the enriched letter history."""
    actions, rejections, citations = _inputs(spark, data_dir)
    return history.application_rollup(history.attach_rejections(actions, rejections), citations)


def document_type_counts(spark: SparkSession, data_dir: str,
                         codes: Sequence[str] = history.DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """Per application, letters of each document code."""
    return history.document_type_counts(readers.load_actions(spark, data_dir), codes)


def earliest_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, its earliest letter and the categories taken from it."""
    return history.earliest_action(readers.load_actions(spark, data_dir))


def prosecution_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, first and last mail date and whole days between them."""
    return history.prosecution_span(readers.load_actions(spark, data_dir))


def rejected_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters carrying at least one counted rejection ground."""
    actions, rejections, _ = _inputs(spark, data_dir)
    return history.rejected_actions(actions, rejections)


def build_application_table(spark: SparkSession, data_dir: str,
                            count_rows: bool = False,
                            codes: Sequence[str] = history.DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """The application table as a lazy plan (not written)."""
    actions, rejections, citations = _inputs(spark, data_dir)
    return history.application_table(actions, rejections, citations, codes, count_rows)


def application_table(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      count_rows: bool = False) -> DataFrame:
    """Build the application table, write it as Parquet and return the stored
    table. The default location is a new folder under the session's shared
    checkpoint folder."""
    path = output_path or scratch_path(spark, "application_table")
    write_table(build_application_table(spark, data_dir, count_rows), path)
    return spark.read.parquet(path)


def application_table_rejection_rows(spark: SparkSession, data_dir: str,
                                     output_path: str | None = None) -> DataFrame:
    """The application table with 102/103 grounds counted by rejection row."""
    return application_table(spark, data_dir, output_path, count_rows=True)


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` applications of the application table by app_id: the
    head of the table shown before modelling (a top-n by key, so only n rows
    per task reach the final merge)."""
    return build_application_table(spark, data_dir).orderBy("app_id").limit(n)


def history_at_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application table as it stood at each letter, with the outcome of the later ones."""
    return timeline.history_at_letter(*_inputs(spark, data_dir))


def art_unit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes, length and grounds of examination by art unit and year, with totals."""
    return history.unit_outcomes(build_application_table(spark, data_dir))


def document_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application, letters of every document code found in the data."""
    actions = readers.load_actions(spark, data_dir)
    return features.document_code_counts(actions, features.document_code_indexer(actions))


def claim_history(spark: SparkSession, data_dir: str, quarantine_path: str | None = None
                  ) -> DataFrame:
    """Every claim's rejections through examination, and whether it still stands rejected.
    Rejection rows with an unreadable claim list are written to a quarantine table."""
    actions, rejections, citations = _inputs(spark, data_dir)
    write_table(claims.unreadable_claims(rejections),
                quarantine_path or scratch_path(spark, "unreadable_claims"))
    letters = timeline.history_at_letter(actions, rejections, citations).select(
        "ifw_number", "app_id", "letter_no")
    return claims.claim_history(letters, rejections)


def allowance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applications with allowed claims by day since the first letter, per art unit."""
    return claims.allowance_curve(readers.load_actions(spark, data_dir))
