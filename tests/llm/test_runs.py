"""Periodic runs against a plain search of all stretches."""

import hashlib
import random

import numpy as np
import pytest

from casefile.llm import runs


def plain_runs(words):
    """Every stretch with its smallest period, by trying all of them."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    gone = {i for s, n, p in plain_runs(words) for i in range(s + p, s + n)}
    return [w for i, w in enumerate(words) if i not in gone]


def made_up(rng):
    """Words with planted repeats, nested repeats and noise."""
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice("abcdef") for _ in range(rng.choice([1, 2, 3, 7, 12, 40]))]
        words += phrase * rng.choice([1, 2, 3, 4, 9]) + phrase[:rng.randint(0, len(phrase))]
        words += [rng.choice("abcxyz") + rng.choice("012") for _ in range(rng.choice([0, 1, 5, 30]))]
    return words


@pytest.mark.parametrize("seed", range(300))
def test_finds_what_a_plain_search_finds(seed):
    words = made_up(random.Random(seed))
    found, left = runs.collapse(" \n".join(words).encode())
    assert found == plain_runs(words)
    assert left.decode().split() == plain_collapse(words)


def test_rare_words_cut_segments_until_none_is_left():
    # The rare word in the middle halves the counts of all others.
    half = [1, 2, 3, 4, 5, 6, 7, 8] * 2 + [1, 2, 3, 4, 5, 6, 7, 8][:7]
    assert runs.segments(np.array(half + [99] + half)) == []


def test_long_uniform_text_is_one_run():
    found, left = runs.collapse(b"word " * 200_000)
    assert found == [(0, 200_000, 1)] and left == b"word"


def test_summary_of_odd_rows(spark):
    phrase = "one two three four five six seven eight "
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, phrase * 3), (4, phrase * 3), (4, phrase * 3),
            (5, "a " * 24 + "x y z " * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'clash' as start", "map(1, 2) as `found.runs`")
    out = [r.asDict() for r in runs.summarise(docs).collect()]
    assert len(out) == len(rows)
    nothing = hashlib.sha256(b"").hexdigest()
    for row in out:
        if row["doc_id"] in (1, 2, 3):
            assert row["n_runs"] == 0 and row["start"] is None and row["exponent_milli"] is None
            assert row["runs_sha256"] == row["collapsed_sha256"] == nothing
        elif row["doc_id"] == 5:
            assert (row["n_runs"], row["start"], row["length"], row["period"]) == (2, 0, 24, 1)
            assert row["runs_sha256"] == hashlib.sha256(b"0,24,1\n24,24,3\n").hexdigest()
            assert row["collapsed_sha256"] == hashlib.sha256(b"a x y z").hexdigest()
        else:
            assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == (
                0, 24, 8, 3000)
    assert runs.summarise(docs.limit(0)).count() == 0
