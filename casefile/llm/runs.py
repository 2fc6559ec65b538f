"""Periodic runs of words: stretches that repeat one phrase at least three times in a row.

Every word of such a run occurs at least three times in it. So words that are rarer than that
within a segment cut it, and the pieces are counted again until none is cut. The surviving
segments are scanned at every lag. Equal words at lag q must reach over at least twice the period,
which leaves few places to look at: a text of n words takes about n log n probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3

# Words compared at once at a probed place, and probes made at once (this bounds memory).
PROBE_WORDS = 8
PROBE_BLOCK = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def segments(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of at least ``MIN_WORDS`` words in which every word occurs at least
    ``MIN_REPEATS`` times. Every qualifying run lies inside one of them."""
    to_count, stable = [(0, len(ids))], []
    while to_count:
        start, end = to_count.pop()
        if end - start < MIN_WORDS:
            continue
        _, word, counts = np.unique(ids[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[word] < MIN_REPEATS)
        if not len(rare):
            stable.append((start, end))
            continue
        cuts = start + np.r_[-1, rare, end - start]
        for i in np.flatnonzero(np.diff(cuts) > MIN_WORDS):
            to_count.append((int(cuts[i]) + 1, int(cuts[i + 1])))
    return sorted(stable)


def _probes(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(lag, place) where words agree with those one lag later at two neighbouring probes, lags
    ascending. Every qualifying run is hit at its period."""
    size = len(words) - PROBE_WORDS + 1
    grams = np.zeros(size, np.uint64)
    for i in range(PROBE_WORDS):
        grams = (grams + words[i:i + size].astype(np.uint64) + np.uint64(1)) * MIX
        grams ^= grams >> np.uint64(31)
    lags = np.arange(1, len(words) // MIN_REPEATS + 1)
    # Within a run, words agree with those one lag later over at least this many places. Two
    # probes fit into them wherever the run begins.
    agreeing = np.maximum(MIN_WORDS - lags, (MIN_REPEATS - 1) * lags)
    steps = (agreeing - PROBE_WORDS + 1) // 2
    counts = np.maximum(0, (size - 1 - lags) // steps)
    blocks = np.cumsum(counts) // PROBE_BLOCK
    for block in np.split(np.arange(len(lags)), np.flatnonzero(np.diff(blocks)) + 1):
        many = counts[block]
        lag, step = np.repeat(lags[block], many), np.repeat(steps[block], many)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(many) - many, many)) * step
        agree = grams[place] == grams[place + lag]
        lag, step, place = lag[agree], step[agree], place[agree]
        agree = grams[place + step] == grams[place + step + lag]
        yield from zip(lag[agree].tolist(), place[agree].tolist())


def _agreeing(words: np.ndarray, lag: int, place: int) -> tuple[int, int]:
    """The stretch around ``place`` in which every word equals the one a lag later."""
    def reach(left: np.ndarray, right: np.ndarray) -> int:
        done, size = 0, 64
        while done < len(left):
            differ = left[done:done + size] != right[done:done + size]
            if differ.any():
                return done + int(differ.argmax())
            done, size = done + size, 2 * size
        return len(left)

    ahead = reach(words[place:len(words) - lag], words[place + lag:])
    behind = reach(words[:place][::-1], words[lag:place + lag][::-1])
    return place - behind, place + ahead


def runs_in(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run of the word numbers ``ids`` as (start, length, period), by start and period."""
    found = []
    for begin, end in segments(ids):
        words, seen, known = ids[begin:end], {}, np.empty((0, 3), np.int64)
        last, done = 0, 0
        for lag, place in _probes(words):
            if lag == last and place < done:
                continue  # inside the stretch just measured
            # A run whose period divides this lag explains the agreement.
            if ((known[:, 0] <= place) & (known[:, 1] >= place + lag)
                    & (lag % known[:, 2] == 0)).any():
                continue
            start, done = _agreeing(words, lag, place)
            last, length = lag, done + lag - start
            if length >= max(MIN_WORDS, MIN_REPEATS * lag) and (start, length) not in seen:
                seen[start, length] = lag
                known = np.vstack([known, (start, start + length, lag)])
        found += [(begin + start, length, lag) for (start, length), lag in seen.items()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text, and its words joined by single spaces with each run cut to one period."""
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = runs_in(ids)
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return runs, b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length, period in words from 0) and ``collapsed`` for every
    whole text. Null and blank texts have no run and an empty collapsed text."""
    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed binary")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            runs, left = collapse(one)
            rows.append((*(zip(*runs) if runs else ((), (), ())), left))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    found = find(text.cast("binary"))
    runs = F.transform(F.arrays_zip(found["starts"], found["lengths"], found["periods"]),
                       lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"),
                                          r["periods"].alias("period")))
    return F.struct(runs.alias("runs"), found["collapsed"].cast("string").alias("collapsed"))


def summarise(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its number of runs, the run that repeats its phrase most often, and
    checksums of all runs and of the collapsed text.

    Repeated rows and ids each give a row; other columns are not read. A text without a run has
    null in place of the strongest run.
    """
    found = docs.select(docs[id_col].alias(id_col), periodic_runs(docs[text]).alias("found"))
    runs = F.col("found.runs")
    # Exact order of length / period; on ties the earlier run in the list stays.
    strongest = F.aggregate(
        runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
        lambda best, run: F.when(best.isNull() | (
            run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.select(
        id_col, F.size(runs).cast("long").alias("n_runs"), strongest.alias("top"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
