"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across files (no inference)
and lets the Parquet reader prune to the columns a job projects.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Examiner letters as stored; mail_dt is text and is parsed by the loader.
OFFICE_ACTIONS = _schema(
    ("app_id", S), ("ifw_number", S), ("document_cd", S), ("mail_dt", S),
    ("art_unit", S), ("uspc_class", S), ("uspc_subclass", S),
    ("header_missing", I), ("fp_missing", I),
    ("rejection_fp_mismatch", I), ("rejection_101", I), ("rejection_102", I),
    ("rejection_103", I), ("rejection_112", I), ("rejection_dp", I),
    ("objection", I), ("allowed_claims", I), ("cite102_gt1", I),
    ("cite103_gt3", I), ("cite103_eq1", I), ("cite103_max", I),
    ("closing_missing", I), ("signature_type", I), ("ingest_ts", TS),
)

REJECTIONS = _schema(
    ("app_id", S), ("ifw_number", S), ("action_type", S), ("action_subtype", S),
    ("claim_numbers", S), ("alice_in", I), ("bilski_in", I), ("mayo_in", I),
    ("myriad_in", I),
)

CITATIONS = _schema(
    ("app_id", S), ("citation_pat_pgpub_id", S), ("parsed", S), ("ifw_number", S),
    ("action_type", S), ("form892", I), ("form1449", I), ("citation_in_oa", I),
)

PREDICTIONS = _schema(
    ("run_id", L), ("model", S), ("split", S), ("fold", I), ("app_id", S),
    ("label", I), ("score", D), ("scored_at", TS),
)

FOLD_SCORES = _schema(
    ("run_id", L), ("stage", S), ("model", S), ("candidate", I), ("params", S),
    ("fold", I), ("side", S), ("metric", S), ("score", D), ("fit_seconds", D),
    ("score_seconds", D), ("n_rows", L), ("logged_at", TS),
)

SEARCH_SPACE = _schema(
    ("variant", S), ("param", S), ("position", I), ("value", D),
)

# Extraction diagnostics that carry no signal about the outcome.
DIAGNOSTIC_COLUMNS = ("header_missing", "fp_missing", "closing_missing", "signature_type")

# 0/1 grounds and citation flags raised in one letter.
LETTER_FLAGS = (
    "rejection_fp_mismatch", "rejection_101", "rejection_102", "rejection_103",
    "rejection_112", "rejection_dp", "objection",
)
CITE_FLAGS = ("cite102_gt1", "cite103_gt3", "cite103_eq1")
LABEL = "allowed_claims"
CATEGORY_COLUMNS = ("art_unit", "uspc_class", "uspc_subclass")

BY_NAME = {
    "office_actions": OFFICE_ACTIONS,
    "rejections": REJECTIONS,
    "citations": CITATIONS,
    "predictions": PREDICTIONS,
    "fold_scores": FOLD_SCORES,
    "search_space": SEARCH_SPACE,
}
