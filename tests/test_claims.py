"""Claim records and allowance curves, and direct tests of small jobs."""

import numpy as np
import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from casefile.operators import encoding
from casefile.plans import prosecution, prosecution_sql, training


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_their_sql(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    found = prosecution.claim_history(spark, data_dir, str(tmp_path / folder))
    assert_matches(found, data_dir, prosecution_sql.CLAIM_HISTORY_SQL)
    assert_matches(prosecution.allowance_curve(spark, data_dir), data_dir,
                   prosecution_sql.ALLOWANCE_CURVE_SQL)


def test_table_profile_counts_rows_and_columns(spark, sf0001):
    found = [r.asDict() for r in prosecution.table_profile(spark, sf0001).collect()]
    for name in ("office_actions", "rejections", "citations"):
        own = [r for r in found if name in r.values()]
        rows, columns = duck(sf0001, f"SELECT * FROM {name}").shape
        assert own and all({rows, columns} <= {v for v in r.values() if isinstance(v, int)}
                           for r in own)


def test_scaled_design_has_mean_zero_and_deviation_one(spark, sf0001):
    train, _ = training.train_test_rows(spark, sf0001)
    ids = [r[0] for r in train.select("app_id").collect()]
    slots = sum(len(v) for v in encoding.category_indexer().fit(train).labelsArray)
    entries = training.assemble_scaled(spark, sf0001).filter(F.col("slot") >= slots).join(
        train.select("app_id"), "app_id").collect()
    table = np.zeros((len(ids), 21))
    place = {a: i for i, a in enumerate(ids)}
    for r in entries:
        table[place[r.app_id], r.slot - slots] = r.value
    assert np.allclose(table.mean(0), 0, atol=1e-9)
    spread = table.std(0)
    assert all(abs(s - 1) < 1e-9 or s == 0 for s in spread) and (spread > 0).sum() > 15


@pytest.mark.parametrize("job", [training.train_boosted, training.train_boosted_deep,
                                 training.train_boosted_compact])
def test_presets_score_every_held_out_application(spark, sf001, job):
    _, test = training.train_test_rows(spark, sf001)
    rows = job(spark, sf001).collect()
    assert {r.app_id: r.label for r in rows} == {r.app_id: r.label for r in test.collect()}
    assert all(0 <= r.score <= 1 and r.prediction == int(r.score > 0.5) for r in rows)
    positive, negative = ([r.score for r in rows if r.label == y] for y in (1, 0))
    wins = np.mean([(p > np.array(negative)).mean() + (p == np.array(negative)).mean() / 2
                    for p in positive])
    assert wins > 0.52


def test_cross_validation_covers_every_row_once(spark, sf001):
    train, _ = training.train_test_rows(spark, sf001)
    sizes = {r.fold: r["count"] for r in train.groupBy("fold").count().collect()}
    for model in ("LogReg", "XGBoost"):
        found = training.cross_validate(spark, sf001, model).collect()
        assert {r.fold: r.n_valid_rows for r in found} == sizes
        assert all(r.n_fit_rows + r.n_valid_rows == sum(sizes.values()) for r in found)
        assert np.mean([r.roc_auc for r in found]) > 0.52
