"""Calibrated scores, yearly drift and comparable applications."""

import random

import pytest
from pyspark.sql import functions as F

from casefile.operators import calibration, drift


@pytest.mark.parametrize("buckets", [1, 7, 256])
def test_calibration_does_not_depend_on_buckets(spark, buckets):
    draw = random.Random(3)
    rows = [(1, "m", "validation", int(draw.random() < s / 90), s / 100)
            for s in (draw.randrange(20, 80) for _ in range(600))]
    rows += [(1, "m", "test", 1, s) for s in (0.0, 0.505, 0.99)]
    rows += [(2, "m", "test", 1, 0.5), (1, "m", "validation", 1, None),
             (1, "m", "validation", 1, float("nan"))]
    table = spark.createDataFrame(rows, "run_id long, model string, split string, label int, "
                                        "score double")
    found = {r.score: r for r in calibration.calibration_map(
        table, ["run_id", "model"], buckets).orderBy("score").collect()}
    chances = [r.probability for r in found.values()]
    assert chances == sorted(chances) and {r.run_id for r in found.values()} == {1}
    assert abs(sum(r.probability * r.n_validation for r in found.values())
               - sum(r.positives_validation for r in found.values())) < 1e-9
    assert found[0.0].probability == found[0.2].probability
    assert found[0.505].probability == found[0.5].probability
    # Brute force: the largest of the smallest means around every score.
    steps = [(s, r.n_validation, r.positives_validation) for s, r in found.items()
             if r.n_validation]
    for i, (score, _, _) in enumerate(steps):
        want = max(min(sum(p for *_, p in steps[a:b + 1]) / sum(n for _, n, _ in steps[a:b + 1])
                       for b in range(i, len(steps))) for a in range(i + 1))
        assert abs(found[score].probability - want) < 1e-12


def test_drift_by_hand(spark):
    rows = spark.createDataFrame([(2001, "a", 1), (2001, "b", 2), (2003, "a", 2), (2003, "c", 2),
                                  (2004, "a", 1)], "year int, kind string, size int")
    found = {(r.year, r.feature): (r.n, r.n_before, round(r.drift, 9)) for r in
             drift.drift_by_period(rows, "year", ["kind"], ["size"]).collect()}
    assert found == {(2003, "kind"): (2, 2, 0.5), (2003, "size"): (2, 2, 0.5),
                     (2004, "kind"): (1, 4, 0.5), (2004, "size"): (1, 4, 0.75)}
    assert drift.drift_by_period(rows.filter(F.lit(False)), "year", ["kind"], ["size"]).count() == 0
