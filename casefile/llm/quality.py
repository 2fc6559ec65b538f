"""Quality rules: text statistics, and an ordered decision list learned from labelled ones.

Sequential covering finds one rule at a time. A rule is a conjunction of thresholds on
statistics. It is grown on two thirds of the sample until it covers no good document, pruned on
the last third, and kept while it is precise there; what it covers is then set aside. The
list becomes one conditional expression that Spark evaluates beside the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.tables import read
from casefile.llm.text import WHITE_SPACE, bind, words



def repeated_words(tokens: Column) -> Column:
    """Number of words inside windows of three words that occur at least twice, the first
    occurrence included. ``tokens`` must be bound (see ``bind``)."""
    windows = F.when(F.size(tokens) > 2, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda s: bind(
            F.transform(F.filter(s, lambda x, k: (
                F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))),
                lambda x: x["i"]),
            lambda at: F.size(F.array_distinct(F.concat(
                at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                .otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """Statistics of one whole text as a struct of longs; null text has no words or lines.

    n_words; word_chars (code points in words); n_symbols (characters of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier one); n_repeat_words (see
    ``repeated_words``); n_exclaims; n_capitals (A-Z).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    duplicates = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))

    def count(marks: Column, others: str) -> Column:
        return F.char_length(F.regexp_replace(marks, others, "")).cast("long")

    # One pass over the text keeps every character that is counted below.
    marked = F.regexp_replace(whole, r"[^!A-Z#*$%&|<>]+", "")
    return bind(marked, lambda marks: bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        count(marks, "[^#*$%&|<>]+").alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        count(marks, "[^!]+").alias("n_exclaims"), count(marks, "[^A-Z]+").alias("n_capitals"))))


def rates(stats: Column) -> dict[str, Column]:
    """What rules may test: statistics per word, so that they mean the same at any length."""
    n = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return {"chars_per_word": stats["word_chars"] / n,
            "symbols_per_word": stats["n_symbols"] / n,
            "dup_lines_per_word": stats["n_dup_lines"] / n,
            "repeated_share": stats["n_repeat_words"] / n,
            "exclaims_per_word": stats["n_exclaims"] / n,
            "capitals_per_word": stats["n_capitals"] / n}


def fails_base(stats: Column) -> Column:
    """Too short (under 50 words), or more than half of the words lie in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def _covers(rule: tuple[Condition, ...], table: dict[str, np.ndarray], size: int) -> np.ndarray:
    out = np.ones(size, bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray,
                    inside: np.ndarray) -> Condition | None:
    """The threshold with the largest gain in information about bad rows among ``inside``."""
    p0, n0 = int((bad & inside).sum()), int((~bad & inside).sum())
    if not p0 or not n0:
        return None
    base, best, found = np.log2(p0 / (p0 + n0)), 1e-9, None
    for feature in sorted(table):
        values = table[feature][inside]
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        cuts = np.flatnonzero(np.diff(ordered) > 0)
        below_bad = np.cumsum(bad[inside][order])[cuts]
        below_good = cuts + 1 - below_bad
        for above, p, n in ((True, p0 - below_bad, n0 - below_good),
                            (False, below_bad, below_good)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / (p + n)) - base), -np.inf)
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best = gain[at]
                middle = float((ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2)
                found = Condition(feature, above, middle)
    return found


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                min_cover: int = 5, max_conditions: int = 4) -> list[tuple[Condition, ...]]:
    """Sequential covering over labelled statistics: an ordered list of rules for bad rows.

    Row i grows rules unless i % 3 is 2; the other rows prune them. Learning ends when no rule
    covers ``min_cover`` bad rows of all with ``min_precision`` among growing and pruning rows
    alike. No rows, or rows of one class, give no rules.
    """
    size = len(bad)
    left, grows, rules = np.ones(size, bool), np.arange(size) % 3 != 2, []
    while (left & bad).any():
        rule: tuple[Condition, ...] = ()
        while len(rule) < max_conditions:
            inside = _covers(rule, table, size) & left & grows
            condition = _best_condition(table, bad, inside)
            if condition is None:
                break
            rule += (condition,)

        def worth(candidate: tuple[Condition, ...]) -> float:
            covered = _covers(candidate, table, size) & left & ~grows
            p, n = int((covered & bad).sum()), int((covered & ~bad).sum())
            return (p - n) / (p + n) if p + n else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, table, size) & left
        hits = int((covered & bad).sum())
        if not rule or hits < min_cover or hits < min_precision * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[tuple[Condition, ...]], features: dict[str, Column]) -> Column:
    """0 when no rule covers the row, else the number of the first that does, from 1."""
    out = None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(features)
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(0) if out is None else out.otherwise(0)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Rates of labelled documents and whether they fail the base checks: all of them, or
    ``max_labelled`` spread by hash. A repeated id gives one row, that of its least statistics."""
    chosen = (labels.filter("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled pairs of numbers are broadcast.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = joined.select("doc_id", "quality", bind(text_statistics(F.col("text")), lambda s: F.struct(
        fails_base(s).alias("base_failed"),
        F.struct(*[c.alias(n) for n, c in rates(s).items()]).alias("rates"))).alias("s"))
    return measured.groupBy("doc_id", "quality").agg(F.min("s").alias("s"))


def fit(docs: DataFrame, labels: DataFrame,
        max_labelled: int = 10_000) -> list[tuple[Condition, ...]]:
    """Rules for documents labelled 0. Learning sees at most ``max_labelled`` documents; more
    labels would only sharpen thresholds. Repeated labels of a document count as their lowest."""
    sample = labelled_sample(docs, labels, max_labelled).collect()
    rows = sorted((r for r in sample if not r["s"]["base_failed"]), key=lambda r: r["doc_id"])
    names = list(rows[0]["s"]["rates"].asDict()) if rows else []
    table = {n: np.array([r["s"]["rates"][n] for r in rows], float) for n in names}
    return learn_rules(table, np.array([r["quality"] == 0 for r in rows], bool))


def judge(docs: DataFrame, rules: list[tuple[Condition, ...]], text: str = "text") -> Column:
    """Struct of the text's statistics, ``base_failed``, ``rule`` and ``kept`` for each row.

    Null and empty texts fail the base checks. Repeated rows get equal results.
    """
    return bind(text_statistics(docs[text]), lambda s: F.struct(
        s.alias("stats"), fails_base(s).alias("base_failed"),
        verdict(rules, rates(s)).alias("rule"),
        (~fails_base(s) & (verdict(rules, rates(s)) == 0)).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with the first rule that rejected it."""
    docs = read(spark, data_dir, "documents")
    rules = fit(docs, read(spark, data_dir, "labels"))
    judged = docs.select("doc_id", judge(docs, rules).alias("j"))
    return judged.select("doc_id", "j.stats.*", "j.base_failed", "j.kept", "j.rule")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the base checks and every learned rule, unchanged."""
    rules = fit(docs, read(spark, data_dir, "labels"))
    return docs.filter(judge(docs, rules)["kept"])
