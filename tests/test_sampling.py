import math

import pytest
from pyspark.sql import functions as F

from casefile.operators import sampling
from casefile.plans import modeling, modeling_sql as sql
from oracle import assert_matches

JOBS = [
    ("feature_label_frame", modeling.feature_label_frame, sql.FEATURE_LABEL_FRAME_SQL),
    ("positive_class_weight", modeling.positive_class_weight, sql.POSITIVE_CLASS_WEIGHT_SQL),
    ("class_balance", modeling.class_balance, sql.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,query", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, query)


def _labelled(spark, negatives, positives, prefix="a"):
    rows = [(f"{prefix}{i:05d}", 0) for i in range(negatives)]
    rows += [(f"{prefix}{i:05d}", 1) for i in range(negatives, negatives + positives)]
    return spark.createDataFrame(rows, "app_id string, label int")


def _counts(df, column):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(column, "label").count().collect()}


def test_fixture_sizes(spark):
    df = _labelled(spark, 90, 10)
    split = sampling.split_and_fold(df, folds=5)
    counts = _counts(split, "split")
    assert counts[("test", 0)] == 18 and counts[("test", 1)] == 2
    sub = sampling.stratified_subsample(df, 50)
    assert _counts(sub, "app_id").__len__() == 50
    assert sub.where("label = 1").count() == 5
    assert sampling.stratified_subsample(df, 100).count() == 100
    assert sampling.stratified_subsample(df, None).count() == 100
    weight = sampling.positive_weight(df).collect()[0]
    assert weight.weight == 9.0


@pytest.mark.parametrize("neg,pos", [(7, 3), (101, 13), (1000, 1), (2, 2), (33, 29)])
def test_split_quota_rule(spark, neg, pos):
    df = _labelled(spark, neg, pos + (1 if pos == 1 else 0))
    n = df.count()
    split = sampling.split_and_fold(df, folds=5).collect()
    test = [r for r in split if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    train = [r for r in split if r.split == "train"]
    t = n - len(test)
    sizes = {0: neg, 1: n - neg}
    base = {c: sizes[c] * t // n for c in sizes}
    left = t - sum(base.values())
    for c in sorted(sizes, key=lambda c: (-(sizes[c] * t % n), c))[:left]:
        base[c] += 1
    for c in sizes:
        assert sum(1 for r in train if r.label == c) == base[c]
    folds = [sum(1 for r in train if r.fold == f) for f in range(5)]
    assert max(folds) - min(folds) <= 1
    for c in sizes:
        per = [sum(1 for r in train if r.fold == f and r.label == c) for f in range(5)]
        assert max(per) - min(per) <= 1
    assert all(r.fold is None for r in test)


def test_split_ignores_partitioning_and_order(spark):
    df = _labelled(spark, 300, 41)
    a = {r.app_id: (r.split, r.fold) for r in sampling.split_and_fold(df).collect()}
    shuffled = df.repartition(7, "label").orderBy(F.rand(3))
    b = {r.app_id: (r.split, r.fold) for r in
         sampling.split_and_fold(shuffled, buckets=5).collect()}
    assert a == b
    c = {r.app_id: r.split for r in sampling.split_and_fold(df, seed=7).collect()}
    assert c != {k: v[0] for k, v in a.items()}


def test_single_row_class_fails(spark):
    with pytest.raises(Exception, match="fewer than 2 rows"):
        sampling.split_and_fold(_labelled(spark, 20, 1)).collect()


def test_one_class_fails(spark):
    with pytest.raises(Exception, match="fewer than two label classes"):
        sampling.split_and_fold(_labelled(spark, 20, 0)).collect()


def test_approx_split_tolerance(spark):
    df = _labelled(spark, 5000, 700)
    out = sampling.approx_split(df)
    for c, n_c in ((0, 5000), (1, 700)):
        k = out.where((F.col("label") == c) & (F.col("split") == "test")).count()
        assert abs(k - 0.2 * n_c) <= 4 * math.sqrt(0.16 * n_c) + 1


def test_model_ready_split_is_consistent(spark, sf001):
    table = modeling.model_ready_split(spark, sf001)
    rows = table.select("app_id", "label", "split", "fold").collect()
    assert len({r.app_id for r in rows}) == len(rows)
    n = len(rows)
    assert sum(r.split == "test" for r in rows) == math.ceil(0.2 * n)
    folds = modeling.stratified_folds(spark, sf001).collect()
    assert {(r.app_id, r.fold) for r in folds} == {(r.app_id, r.fold) for r in rows
                                                   if r.split == "train"}
    sub = modeling.stratified_subsample(spark, sf001, n=500).collect()
    assert len(sub) == 500
    assert {r.app_id for r in sub} <= {r.app_id for r in rows if r.split == "train"}


def test_feature_frame_rejects_bad_labels(spark):
    from casefile.operators import features as feats
    cols = ", ".join(f"{c} bigint" for c in feats.NUMERIC_FEATURES)
    schema = f"app_id string, art_unit string, uspc_class string, uspc_subclass string, {cols}, allowed_claims int"
    # A made-up application row; only its label varies.
    base = ["a1", None, "424", "001"] + [1] * len(feats.NUMERIC_FEATURES)
    for label in (2, None):
        df = spark.createDataFrame([tuple(base + [0]), tuple(["a2"] + base[1:] + [label])], schema)
        with pytest.raises(Exception, match="labels must be 0 or 1"):
            feats.feature_label_frame(df).collect()
    one_class = spark.createDataFrame([tuple(base + [0])], schema)
    with pytest.raises(ValueError, match="two classes"):
        feats.require_two_classes(feats.feature_label_frame(one_class))
    row = feats.feature_label_frame(spark.createDataFrame([tuple(base + [1])], schema)).first()
    assert row.art_unit == "nan" and row.label == 1


def test_model_ready_columns_keep_feature_order(spark, sf0001):
    from casefile.operators import features as feats
    table = modeling.model_ready_split(spark, sf0001)
    assert table.columns == ["app_id", "art_unit", "uspc_class", "uspc_subclass",
                             *feats.NUMERIC_FEATURES, "label", "split", "fold"]
