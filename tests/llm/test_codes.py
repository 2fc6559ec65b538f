"""Vector codes against a plain version on Python integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casefile.llm import codes


def plain_codebooks(vectors, parts, entries, turns):
    width = len(vectors[0]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for v in vectors]
           for p in range(parts)]
    books, result = [], []
    for rows in cut:
        book = [list(r) for r in rows[:entries]]
        distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        choose = lambda r: min(range(len(book)), key=lambda k: (distance(r, book[k]), k))
        for _ in range(turns):
            chosen = [choose(r) for r in rows]
            for k in range(len(book)):
                own = [r for r, c in zip(rows, chosen) if c == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
        books.append(book)
        result.append([(c := choose(r), distance(r, book[c])) for r in rows])
    return books, [("".join(f"{c:02x}" for c, _ in r), sum(d for _, d in r)) for r in zip(*result)]


@pytest.mark.parametrize("width", [8, 24, 40])
def test_codes_match_a_plain_version(spark, width):
    rng = random.Random(width)
    # Half of the vectors are repeated, so there are ties.
    vectors = [[float(np.float32(rng.gauss(0, 0.2))) for _ in range(width)] for _ in range(60)]
    vectors = (vectors + vectors)[:100]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    books = codes.learn_codebooks(table.repartition(5))
    wanted, coded = plain_codebooks(vectors, 8, 16, 6)
    assert books.tolist() == wanted
    found = table.select("vec_id", codes.encode(F.col("embedding"), books).alias("c")).orderBy("vec_id")
    assert [(r["c"]["code"], r["c"]["error"]) for r in found.collect()] == coded


@pytest.mark.parametrize("width", [1, 2, 3, 8, 13])
def test_transform_scales_distances_and_orders_by_sign_changes(width):
    rows = np.random.default_rng(width).integers(-1000, 1000, (20, width))
    out = codes.transformed(rows)
    assert ((out ** 2).sum(1) == out.shape[1] * (rows ** 2).sum(1)).all()
    patterns = codes.transformed(np.eye(out.shape[1], dtype=int)).T
    assert [(np.diff(np.sign(p)) != 0).sum() for p in patterns] == list(range(out.shape[1]))


def test_unusable_vectors_go_and_small_tables_give_fewer_entries(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 8), (1, [0.5] * 8), (None, [0.1] * 8), (2, None), (3, [nan] * 8),
            (4, [inf] + [0.0] * 7), (5, [None] * 8), (6, []), (7, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = codes.usable(table, "embedding")
    assert sorted(r["vec_id"] or 0 for r in kept.collect()) == [0, 1, 1, 7]
    assert codes.learn_codebooks(kept).shape == (8, 4, 1)
    nothing = codes.learn_codebooks(kept.limit(0))
    assert nothing.size == 0
    assert kept.limit(0).select(codes.encode(F.col("embedding"), nothing)).collect() == []


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="cannot be coded exactly"):
        codes.learn_codebooks(table)
