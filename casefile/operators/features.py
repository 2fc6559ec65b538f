"""Model input: the application table as identifier, categories, numeric
features and an integer label."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casefile.functions.columns import category_text
from casefile.sources.schemas import CATEGORY_COLUMNS, CITE_FLAGS, LABEL, LETTER_FLAGS

# The 21 numeric features, in application-table order.
NUMERIC_FEATURES = (
    "app_id_count", *LETTER_FLAGS, *CITE_FLAGS, "alice_in", "bilski_in", "cite103_max",
    "rejection_count", "is_102", "is_103", "citation_count", "CTFR_count", "CTNF_count",
    "prosecution_days",
)

ID = "app_id"


def check_binary_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Fail the job with a clear error when a label is not 0/1."""
    bad = F.col(label).isNull() | ~F.col(label).isin(0, 1)
    return df.withColumn(label, F.when(bad, F.raise_error(
        F.concat(F.lit("labels must be 0 or 1, found "),
                 F.coalesce(F.col(label).cast("string"), F.lit("null")))))
        .otherwise(F.col(label)).cast("int"))


def feature_label_frame(applications: DataFrame, label: str = LABEL,
                        numeric: tuple[str, ...] = NUMERIC_FEATURES,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible applications (no null numeric feature) with categories as
    text ('nan' for null), numeric features unchanged, the label as int and
    the columns named in ``keep``.
    A null label or one other than 0/1 fails the job."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in numeric])
    eligible = applications.where(complete)
    frame = eligible.select(
        ID, *[category_text(F.col(c)).alias(c) for c in CATEGORY_COLUMNS],
        *numeric, F.col(label).alias("label"), *keep)
    return check_binary_labels(frame)


def require_two_classes(frame: DataFrame, label: str = "label") -> DataFrame:
    """Check (one small aggregation) that both label classes are present;
    raises ValueError otherwise. Returns ``frame`` unchanged."""
    present = frame.agg(F.count_distinct(F.col(label)).alias("k")).first()["k"]
    if present < 2:
        raise ValueError(f"labels must have two classes; found {present}")
    return frame


def document_code_indexer(actions: DataFrame) -> StringIndexerModel:
    """The feature list of document codes: every code in the letters, by code point, gets a slot.

    Save it with the model that was fitted on its slots, or put it into the same pipeline: later
    letters then get the same slots, and codes that the model does not know are left out.
    """
    codes = actions.where("app_id is not null and document_cd is not null").select(
        "document_cd").distinct().orderBy("document_cd").collect()
    return StringIndexerModel.from_labels([row["document_cd"] for row in codes], "document_cd",
                                          outputCol="slot", handleInvalid="skip")


def document_code_counts(actions: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Letters of each application with each code: (app_id, slot, feature, value), zeros left
    out."""
    counts = actions.where("app_id is not null and document_cd is not null").groupBy(
        "app_id", "document_cd").agg(F.count(F.lit(1)).alias("value"))
    return indexer.transform(counts).select(
        "app_id", F.col("slot").cast("int").alias("slot"),
        F.concat("document_cd", F.lit("_count")).alias("feature"), "value")


def with_document_codes(frame: DataFrame, counts: DataFrame, indexer: StringIndexerModel,
                        output: str = "document_codes") -> DataFrame:
    """``frame`` with the counts of all codes as one vector column, which
    ``encoding.design_pipeline`` takes among its numeric features."""
    by_slot = counts.groupBy(ID).agg(F.map_from_entries(F.collect_list(
        F.struct("slot", F.col("value").cast("double")))).alias("by_slot"))
    values = F.transform(F.sequence(F.lit(0), F.lit(len(indexer.labels) - 1)),
                         lambda slot: F.coalesce(F.col("by_slot")[slot], F.lit(0.0)))
    return frame.join(by_slot, ID, "left").withColumn(
        output, array_to_vector(values)).drop("by_slot")
