import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from casefile.operators import encoding, features, metrics, models, sampling
from casefile.plans import training


def test_one_hot_unseen_is_all_zeros(spark):
    train = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "b")], "app_id string, c string")
    apply = spark.createDataFrame([("4", "a"), ("5", "b"), ("6", "z")], "app_id string, c string")
    entries = encoding.one_hot_entries(apply, train, categories=["c"]).collect()
    assert sorted((r.app_id, r.slot, r.value) for r in entries) == [("4", 0, 1.0), ("5", 1, 1.0)]
    pipe = encoding.design_pipeline(False, categories=["c"], numeric=[]).fit(train)
    vecs = {r.app_id: r.features.toArray().tolist() for r in pipe.transform(apply).collect()}
    assert vecs == {"4": [1.0, 0.0], "5": [0.0, 1.0], "6": [0.0, 0.0]}


def test_population_scaling(spark):
    df = spark.createDataFrame([("1", 1, 7), ("2", 2, 7), ("3", 3, 7)], "app_id string, x int, k int")
    out = {r.app_id: (r.x, r.k) for r in encoding.standard_scale(df, df, ["x", "k"]).collect()}
    assert out["1"][0] == pytest.approx(-1.224745, abs=1e-6)
    assert out["2"] == (0.0, 0.0)
    assert out["3"][0] == pytest.approx(1.224745, abs=1e-6)


def test_design_layout(spark, sf0001):
    entries = training.assemble_raw(spark, sf0001)
    train, test = training.train_test_rows(spark, sf0001)
    k = sum(len(v) for v in encoding.category_indexer().fit(train).labelsArray)
    rows = entries.collect()
    assert max(r.slot for r in rows) < k + len(features.NUMERIC_FEATURES)
    per_app = {}
    for r in rows:
        if r.slot < k:
            per_app[r.app_id] = per_app.get(r.app_id, 0) + 1
    assert max(per_app.values()) <= 3
    assert {r.app_id for r in rows} <= {r.app_id for r in train.unionByName(test).collect()}


def test_logistic_is_the_optimum(spark, sf001):
    coefs = {r.slot: r.coefficient for r in training.train_logistic(spark, sf001).collect()}
    train, _ = training.train_test_rows(spark, sf001)
    pipe = encoding.design_pipeline(True).fit(train)
    data = pipe.transform(train).select("features", "label").collect()
    x = np.array([r.features.toArray() for r in data])
    y = np.array([r.label for r in data], dtype=float)
    w = np.array([coefs[i] for i in range(x.shape[1])])
    b = coefs[-1]
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = w + x.T @ (p - y)
    grad_b = np.sum(p - y)
    # The penalty makes the loss curve by at least 1 in every weight, so no weight is further from
    # the optimum than the gradient is long.
    assert np.linalg.norm(np.r_[grad_w, grad_b]) < 1e-9
    assert len(coefs) == x.shape[1] + 1


def _auc(scored):
    return metrics.evaluation_table(scored.withColumn("g", F.lit(1)), ["g"]).first().roc_auc


def test_forest_beats_chance_and_is_repeatable(spark, sf001):
    first = training.train_forest(spark, sf001)
    assert _auc(first) > 0.55
    a = {r.app_id: r.score for r in first.collect()}
    b = {r.app_id: r.score for r in training.train_forest(spark, sf001).collect()}
    assert a == b
    _, test = training.train_test_rows(spark, sf001)
    assert set(a) == {r.app_id for r in test.collect()}
    assert all(0.0 <= s <= 1.0 for s in a.values())


def test_weighted_boosting_beats_chance(spark, sf001):
    # A small tree budget: this checks the weighting and scoring path.
    scored = training.train_boosted_weighted(
        spark, sf001, models.BoostingSettings(n_estimators=10, max_depth=4))
    assert _auc(scored) > 0.55
    rows = scored.collect()
    assert all(r.prediction == int(r.score > 0.5) for r in rows)


def test_every_document_code_is_a_feature_with_a_lasting_slot(spark):
    schema = "app_id string, document_cd string"
    letters = spark.createDataFrame([("1", "CTNF"), ("1", "CTNF"), ("1", "ctnf"), ("2", "A.1 b"),
                                     ("3", None), (None, "XXXX")], schema)
    indexer = features.document_code_indexer(letters)
    counts = features.document_code_counts(letters, indexer)
    assert sorted(map(tuple, counts.collect())) == [
        ("1", 1, "CTNF_count", 2), ("1", 2, "ctnf_count", 1), ("2", 0, "A.1 b_count", 1)]
    # Later letters keep the slots; a code that came since is left out.
    later = spark.createDataFrame([("4", "ctnf"), ("4", "AAAA")], schema)
    assert [tuple(r) for r in features.document_code_counts(later, indexer).collect()] == [
        ("4", 2, "ctnf_count", 1)]
    frame = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "a")], "app_id string, c string")
    whole = features.with_document_codes(frame, counts, indexer)
    pipe = encoding.design_pipeline(False, categories=["c"], numeric=["document_codes"]).fit(whole)
    vectors = {r.app_id: r.features.toArray().tolist() for r in pipe.transform(whole).collect()}
    assert vectors == {"1": [1, 0, 0, 2, 1], "2": [0, 1, 1, 0, 0], "3": [1, 0, 0, 0, 0]}
