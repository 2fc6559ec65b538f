"""Prosecution-history operators: per-letter and per-application rollups.

Every function takes DataFrames and returns a DataFrame; nothing is collected.
Aggregations run before joins, so each join has at least one side that is
unique on its key. Grouping by ``app_id`` uses partial (map-side)
aggregation, which absorbs applications that hold a large share of all
letters; no window is partitioned by a key that can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefile.functions.columns import code_flag, is_bad_date, whole_days
from casefile.sources.schemas import CATEGORY_COLUMNS, CITE_FLAGS, LABEL, LETTER_FLAGS

# Document codes of the two rejection letter kinds: final and non-final.
DEFAULT_DOCUMENT_CODES = ("CTFR", "CTNF")

# Rejection grounds counted separately: novelty (102) and obviousness (103).
NOVELTY_CODE = "102"
OBVIOUSNESS_CODE = "103"

# Per-letter columns added by the rejection rollup, in output order.
ROLLUP_COLUMNS = ("rejection_count", "alice_in", "bilski_in", "is_102", "is_103")

# Columns of the application table, in output order.
APPLICATION_COLUMNS = (
    "app_id", *CATEGORY_COLUMNS, "app_id_count", *LETTER_FLAGS, LABEL, *CITE_FLAGS,
    "alice_in", "bilski_in", "cite103_max", "rejection_count", "is_102", "is_103",
    "first_mail_date", "last_mail_date", "citation_count",
)


def code_indicators(rejections: DataFrame) -> DataFrame:
    """Mark each rejection row as a novelty (102) or obviousness (103) ground."""
    return rejections.select(
        "ifw_number", "action_type",
        code_flag(F.col("action_type"), NOVELTY_CODE).alias("is_102"),
        code_flag(F.col("action_type"), OBVIOUSNESS_CODE).alias("is_103"),
    )


def rejection_rollup(rejections: DataFrame, count_rows: bool = False) -> DataFrame:
    """One row per non-null ifw_number: grounds counted, case-law flags, and
    whether (or, with ``count_rows``, how often) 102 and 103 grounds occur."""
    combine = F.sum if count_rows else F.max
    rows = rejections.where(F.col("ifw_number").isNotNull())
    return rows.groupBy("ifw_number").agg(
        F.count("action_type").alias("rejection_count"),
        F.max("alice_in").alias("alice_in"),
        F.max("bilski_in").alias("bilski_in"),
        combine(code_flag(F.col("action_type"), NOVELTY_CODE)).alias("is_102"),
        combine(code_flag(F.col("action_type"), OBVIOUSNESS_CODE)).alias("is_103"),
    )


def citation_counts(citations: DataFrame) -> DataFrame:
    """Citation rows per non-null app_id; repeats and re-citations all count."""
    return (citations.where(F.col("app_id").isNotNull())
            .groupBy("app_id").agg(F.count(F.lit(1)).alias("citation_count")))


def attach_rejections(actions: DataFrame, rejections: DataFrame,
                      count_rows: bool = False) -> DataFrame:
    """Every letter row with its rejection rollup; zeros when it has none."""
    return attach_rollup(actions, rejection_rollup(rejections, count_rows))


def attach_rollup(actions: DataFrame, rolled: DataFrame) -> DataFrame:
    """Every letter row with a precomputed per-letter rejection rollup."""
    joined = actions.join(rolled, "ifw_number", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ROLLUP_COLUMNS]
    return joined.select(*[F.col(c) for c in actions.columns], *filled)


def attach_citations(actions: DataFrame, citations: DataFrame) -> DataFrame:
    """Every letter row with its application's citation count; 0 when none."""
    joined = actions.join(citation_counts(citations), "app_id", "left")
    return joined.select(*[F.col(c) for c in actions.columns],
                         F.coalesce(F.col("citation_count"), F.lit(0)).cast("bigint")
                         .alias("citation_count"))


def _earliest_key(*payload: str) -> Column:
    """Struct ordering letters by mail date (nulls last), then ifw_number."""
    return F.struct(F.col("mail_dt").isNull().alias("undated"), F.col("mail_dt"),
                    F.col("ifw_number"), *[F.col(c) for c in payload])


def _document_counts(codes: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col("document_cd") == F.lit(code)).alias(f"{code}_count")
            for code in sorted(codes)]


def _history_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("app_id_count"),
        *[F.max(c).alias(c) for c in (*LETTER_FLAGS, LABEL, *CITE_FLAGS,
                                      "alice_in", "bilski_in")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("cite103_max", "rejection_count", "is_102", "is_103")],
        F.min("mail_dt").alias("first_mail_date"),
        F.max("mail_dt").alias("last_mail_date"),
    ]


def application_rollup(enriched: DataFrame, citations: DataFrame) -> DataFrame:
    """The 21 per-application aggregates of letters that already carry their
    rejection rollup (see attach_rejections). Letters are aggregated before
    they meet the citation counts, so an application with many letters is
    reduced before the shuffle."""
    letters = enriched.where(F.col("app_id").isNotNull())
    rolled = letters.groupBy("app_id").agg(*_history_aggregates())
    return attach_citations(rolled, citations)


def document_type_counts(actions: DataFrame,
                         codes: Sequence[str] = DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """Per application, letters with each document code (exact match), 0 if none."""
    return (actions.where(F.col("app_id").isNotNull())
            .groupBy("app_id").agg(*_document_counts(codes)))


def earliest_action(actions: DataFrame) -> DataFrame:
    """Per application, its earliest letter (by mail date, nulls last, then
    ifw_number) with the art unit and classification taken from it."""
    first = (actions.where(F.col("app_id").isNotNull())
             .groupBy("app_id")
             .agg(F.min(_earliest_key(*CATEGORY_COLUMNS)).alias("first")))
    return first.select("app_id", "first.ifw_number", "first.mail_dt",
                        *[f"first.{c}" for c in CATEGORY_COLUMNS])


def prosecution_span(actions: DataFrame) -> DataFrame:
    """Per application: first and last mail date and whole days between them."""
    span = (actions.where(F.col("app_id").isNotNull())
            .groupBy("app_id")
            .agg(F.min("mail_dt").alias("first_mail_date"),
                 F.max("mail_dt").alias("last_mail_date")))
    return span.withColumn("prosecution_days",
                           whole_days(F.col("first_mail_date"), F.col("last_mail_date")))


def letter_aggregates(codes: Sequence[str] = DEFAULT_DOCUMENT_CODES) -> list[Column]:
    """Per-application aggregates of enriched letters: the earliest letter
    (as struct ``first``), the history aggregates and the document-code counts.
    All are decomposable, so they run as partial aggregates and as streaming
    state alike."""
    return [F.min(_earliest_key(*CATEGORY_COLUMNS)).alias("first"),
            *_history_aggregates(), *_document_counts(codes)]


def application_columns(codes: Sequence[str] = DEFAULT_DOCUMENT_CODES) -> list[str]:
    """Columns of the application table, in order."""
    return [*APPLICATION_COLUMNS, *[f"{code}_count" for code in sorted(codes)],
            "prosecution_days"]


def running_letter_aggregates(monthly: DataFrame, order: str,
                              codes: Sequence[str] = DEFAULT_DOCUMENT_CODES) -> DataFrame:
    """Running totals of ``letter_aggregates`` per application.

    ``monthly`` holds ``letter_aggregates`` per (app_id, ``order``); each row
    becomes the aggregate over all of that application's rows up to and
    including its own ``order`` value. The window per application spans at
    most one row per ``order`` value (for example per delivery month), so an
    application with many letters stays a short partition.
    """
    upto = (Window.partitionBy("app_id").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    maxed = (*LETTER_FLAGS, LABEL, *CITE_FLAGS, "alice_in", "bilski_in")
    summed = ("app_id_count", "cite103_max", "rejection_count", "is_102", "is_103",
              *[f"{code}_count" for code in sorted(codes)])
    return monthly.select(
        "app_id", order,
        F.min("first").over(upto).alias("first"),
        *[F.sum(c).over(upto).cast("bigint").alias(c) for c in summed if c != "app_id_count"],
        F.sum("app_id_count").over(upto).cast("bigint").alias("app_id_count"),
        *[F.max(c).over(upto).alias(c) for c in maxed],
        F.min("first_mail_date").over(upto).alias("first_mail_date"),
        F.max("last_mail_date").over(upto).alias("last_mail_date"),
    )


def finish_application_table(rolled: DataFrame, counts: DataFrame,
                             codes: Sequence[str] = DEFAULT_DOCUMENT_CODES,
                             keep: Sequence[str] = ()) -> DataFrame:
    """From per-application aggregates (``letter_aggregates``) to the
    application table: categories of the earliest letter, the citation count
    (joined after the rollup, one row per application on both sides) and the
    whole days of prosecution. ``counts`` is ``citation_counts`` output;
    columns named in ``keep`` are carried along at the end."""
    with_citations = rolled.join(counts, "app_id", "left")
    code_columns = [f"{code}_count" for code in sorted(codes)]
    return with_citations.select(
        "app_id",
        *[F.col(f"first.{c}").alias(c) for c in CATEGORY_COLUMNS],
        *[c for c in APPLICATION_COLUMNS if c not in ("app_id", *CATEGORY_COLUMNS,
                                                      "citation_count")],
        F.coalesce(F.col("citation_count"), F.lit(0)).cast("bigint").alias("citation_count"),
        *code_columns,
        whole_days(F.col("first_mail_date"), F.col("last_mail_date")).alias("prosecution_days"),
        *keep,
    )


def known_letters(actions: DataFrame) -> DataFrame:
    """Letters with an application. No date is as early as the second test asks: it reads the
    dates of the other letters, so that text that is not a date fails the job there too."""
    return actions.where(F.col("app_id").isNotNull() | (F.year("mail_dt") < -1_000_000))


def application_table(actions: DataFrame, rejections: DataFrame, citations: DataFrame,
                      codes: Sequence[str] = DEFAULT_DOCUMENT_CODES,
                      count_rows: bool = False) -> DataFrame:
    """One feature row per application.

    Letters (rows with non-null app_id, repeats included) are joined to the
    per-letter rejection rollup; then a single ``groupBy("app_id")`` computes
    the history aggregates, the document-code counts and the earliest letter's
    categories together. Citation counts are joined after that rollup.

    ``count_rows`` selects the counting of 102/103 grounds: presence per
    letter (default) or number of rejection rows.
    """
    letters = attach_rejections(known_letters(actions), rejections, count_rows)
    rolled = letters.groupBy("app_id").agg(*letter_aggregates(codes))
    return finish_application_table(rolled, citation_counts(citations), codes)


def unit_outcomes(applications: DataFrame) -> DataFrame:
    """How examination ends by art unit and year of the first letter, with totals per unit and
    over all (``level`` is unit_year, unit or all; columns a level does not group by are null).

    Applications without an art unit or date form groups of their own. The exact median keeps one
    counter per distinct number of days, which the calendar bounds.
    """
    def share(column: str) -> Column:
        return F.count_if(F.col(column) == 1) / F.count(F.lit(1))

    level = F.when(F.grouping_id() == 0, "unit_year").when(
        F.grouping_id() == 1, "unit").otherwise("all")
    return applications.withColumn("first_year", F.year("first_mail_date")).rollup(
        "art_unit", "first_year").agg(
        level.alias("level"), F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col(LABEL) == 1).alias("allowed"), share(LABEL).alias("allowed_share"),
        F.median("prosecution_days").alias("median_days"),
        F.avg("app_id_count").alias("mean_letters"),
        F.avg("citation_count").alias("mean_citations"),
        *[share(f"rejection_{ground}").alias(f"share_{ground}")
          for ground in ("101", "102", "103", "112")],
        share("alice_in").alias("share_alice")).select(
        "level", "art_unit", "first_year", "applications", "allowed", "allowed_share",
        "median_days", "mean_letters", "mean_citations", "share_101", "share_102", "share_103",
        "share_112", "share_alice")


def rejected_actions(actions: DataFrame, rejections: DataFrame) -> DataFrame:
    """Letter rows with at least one counted rejection ground, with the number
    of obviousness rows and the Alice flag (row-counting rollup)."""
    rolled = rejection_rollup(rejections, count_rows=True).where(F.col("rejection_count") > 0)
    return actions.select("ifw_number", "mail_dt").join(rolled, "ifw_number", "inner").select(
        "ifw_number", "mail_dt", "rejection_count",
        F.col("is_103").cast("bigint").alias("is_103"), "alice_in")


def input_checks(raw_actions: DataFrame, rejections: DataFrame,
                 citations: DataFrame) -> DataFrame:
    """Counts of rows failing each validation check of the three raw inputs.

    ``raw_actions`` is office_actions as stored (mail_dt still text).
    """
    def repeated(df: DataFrame) -> DataFrame:
        # Rows minus distinct rows; grouping treats nulls as equal.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
                          .cast("bigint").alias("bad_rows"))

    def checks(table: str, df: DataFrame, named: dict[str, Column]) -> DataFrame:
        counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in named.items()])
        pairs = [F.struct(F.lit(name).alias("check_name"),
                          F.col(name).cast("bigint").alias("bad_rows")) for name in named]
        return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))

    def labelled(table: str, check: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         "bad_rows")

    letter_ids = raw_actions.where(F.col("ifw_number").isNotNull()).select("ifw_number").distinct()
    app_ids = raw_actions.where(F.col("app_id").isNotNull()).select("app_id").distinct()

    rej_orphans = (rejections.where(F.col("ifw_number").isNotNull())
                   .join(letter_ids, "ifw_number", "left_anti")
                   .agg(F.count(F.lit(1)).alias("bad_rows")))
    cit_orphans = (citations.where(F.col("app_id").isNotNull())
                   .join(app_ids, "app_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("bad_rows")))

    parts = [
        checks("office_actions", raw_actions, {
            "null_app_id": F.col("app_id").isNull(),
            "null_mail_dt": F.col("mail_dt").isNull(),
            "bad_mail_dt": is_bad_date(F.col("mail_dt")),
        }),
        labelled("office_actions", "repeated_rows", repeated(raw_actions)),
        checks("rejections", rejections, {"null_ifw_number": F.col("ifw_number").isNull()}),
        labelled("rejections", "orphan", rej_orphans),
        labelled("rejections", "repeated_rows", repeated(rejections)),
        checks("citations", citations, {"null_app_id": F.col("app_id").isNull()}),
        labelled("citations", "orphan", cit_orphans),
        labelled("citations", "repeated_rows", repeated(citations)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Stored type names reported by table_profile; naive timestamps are timestamps.
_TYPE_NAMES = {"timestamp_ntz": "timestamp"}


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Shape and column types of each table: one row per (table, column) with
    the table's row and column counts repeated on each row."""
    out = None
    for name, df in tables.items():
        fields = [F.struct(F.lit(f.name).alias("column_name"),
                           F.lit(i + 1).alias("column_position"),
                           F.lit(_TYPE_NAMES.get(f.dataType.simpleString(),
                                                 f.dataType.simpleString())).alias("data_type"))
                  for i, f in enumerate(df.schema.fields)]
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.inline(F.array(*fields)), "n_rows",
            F.lit(len(fields)).alias("n_columns"))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "column_position", "data_type",
                      "n_rows", "n_columns")
