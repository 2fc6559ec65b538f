"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it,
    also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def is_blank(text: Column) -> Column:
    """True for null and for text without a word."""
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)) == "", F.lit(True))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; null has none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(is_blank(text), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN))


def word_count(text: Column) -> Column:
    """Number of ``words`` as long; null has 0."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(is_blank(text), F.lit(0)).otherwise(
        F.size(F.split(trimmed, WHITE_SPACE_RUN))).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays, accented capitals included."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
