"""Column expressions: strict date parsing, exact code flags, day spans,
category text and zero-safe ratios. All are built-in expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted mail date spellings: a date, or a date with a time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Text used for a missing category, so that it is a category of its own.
MISSING_CATEGORY = "nan"


def try_parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' to timestamp_ntz; null if not a valid date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp_strict(text: Column, name: str = "mail_dt") -> Column:
    """Parse a date column; non-null text that is not a valid date fails the job."""
    parsed = try_parse_timestamp(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a date: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def is_bad_date(text: Column) -> Column:
    """True for non-null text that is not a valid date or date-time."""
    return text.isNotNull() & try_parse_timestamp(text).isNull()


def code_flag(column: Column, code: str) -> Column:
    """1 when the text equals ``code`` exactly (case and spaces count), else 0; null gives 0."""
    return column.eqNullSafe(F.lit(code)).cast("int")


def whole_days(first: Column, last: Column) -> Column:
    """Elapsed time from ``first`` to ``last`` truncated to whole days (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", first, last)


def category_text(column: Column) -> Column:
    """A category as text, with null as the category 'nan'."""
    return F.coalesce(column.cast("string"), F.lit(MISSING_CATEGORY))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def strict_mean(score: Column) -> Column:
    """Mean that is null when any input is null (a failed fit is never skipped)."""
    return F.when(F.count(F.lit(1)) == F.count(score), F.avg(score))


def strict_stddev_pop(score: Column) -> Column:
    """Population deviation that is null when any input is null."""
    return F.when(F.count(F.lit(1)) == F.count(score), F.stddev_pop(score))


def count_below(edges: Column, value: Column, max_edges: int) -> Column:
    """Number of elements of the ascending array ``edges`` strictly below
    ``value``, by binary search: about log2(max_edges) steps per row instead
    of a scan of every edge. ``max_edges`` bounds the array length."""
    steps = max(1, int(max_edges).bit_length() + 1)
    start = F.struct(F.lit(0).alias("lo"), F.size(edges).alias("hi"))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.element_at(edges, mid + 1) < value
        return F.when(lo >= hi, acc).otherwise(F.struct(
            F.when(below, mid + 1).otherwise(lo).alias("lo"),
            F.when(below, hi).otherwise(mid).alias("hi")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])
