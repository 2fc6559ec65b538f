import pytest
from pyspark.sql import functions as F

from casefile.operators import metrics
from casefile.plans import evaluation, evaluation_sql as sql
from oracle import assert_matches

JOBS = [
    ("accuracy", evaluation.accuracy, sql.ACCURACY_SQL),
    ("precision", evaluation.precision, sql.PRECISION_SQL),
    ("recall", evaluation.recall, sql.RECALL_SQL),
    ("confusion_matrix", evaluation.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    ("roc_auc", evaluation.roc_auc, sql.ROC_AUC_SQL),
    ("average_precision", evaluation.average_precision, sql.AVERAGE_PRECISION_SQL),
    ("roc_curve", evaluation.roc_curve, sql.ROC_CURVE_SQL),
    ("curve_area", evaluation.curve_area, sql.CURVE_AREA_SQL),
    ("precision_recall_curve", evaluation.precision_recall_curve,
     sql.PRECISION_RECALL_CURVE_SQL),
    ("evaluation_report", evaluation.evaluation_report, sql.EVALUATION_REPORT_SQL),
    ("fold_metrics", evaluation.fold_metrics, sql.FOLD_METRICS_SQL),
    ("decision_threshold", evaluation.decision_threshold, sql.DECISION_THRESHOLD_SQL),
    ("leaderboard_from_predictions", evaluation.leaderboard_from_predictions,
     sql.LEADERBOARD_FROM_PREDICTIONS_SQL),
    ("metrics_long", evaluation.metrics_long, sql.METRICS_LONG_SQL),
]


@pytest.mark.parametrize("name,job,query", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, query)


TIED = [(1, .9), (0, .8), (1, .8), (1, .6), (0, .4), (0, .4), (1, .3), (0, .1)]


def _frame(spark, pairs, group="g"):
    rows = [(group, lab, float(s)) for lab, s in pairs]
    return metrics.scored_rows(spark.createDataFrame(rows, "g string, label int, score double"))


@pytest.mark.parametrize("buckets", [1, 2, 3, 64])
def test_tied_scores_any_bucketing(spark, buckets):
    scored = _frame(spark, TIED)
    table = metrics.evaluation_table(scored, ["g"], buckets=buckets).collect()[0]
    assert (table.tp, table.fp, table.fn, table.tn) == (3, 1, 1, 3)
    for name in ("accuracy", "precision", "recall", "f1"):
        assert table[name] == pytest.approx(0.75)
    assert table.roc_auc == pytest.approx(0.71875)
    assert table.average_precision == pytest.approx(0.747024, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 2, 64])
def test_curve_thinning(spark, buckets):
    scored = _frame(spark, [(1, .9), (1, .8), (1, .7), (0, .6), (0, .5)])
    ladder = metrics.score_ladder(scored, ["g"], buckets)
    pts = metrics.roc_curve(ladder, ["g"]).orderBy("point").collect()
    assert [(p.fpr, p.tpr) for p in pts] == [(0, 0), (0, pytest.approx(1 / 3)), (0, 1), (1, 1)]
    assert [p.threshold for p in pts] == [float("inf"), .9, .7, .5]
    area = metrics.curve_area(metrics.roc_curve(ladder, ["g"]), ["g"]).collect()[0].area
    assert area == pytest.approx(1.0)


def test_no_predicted_positive(spark):
    table = metrics.evaluation_table(_frame(spark, [(1, .5), (0, .2)]), ["g"]).collect()[0]
    assert (table.precision, table.recall, table.f1) == (0, 0, 0)
    assert table.roc_auc == 1.0


def test_single_class_gives_null_auc(spark):
    table = metrics.evaluation_table(_frame(spark, [(0, .5), (0, .2)]), ["g"]).collect()[0]
    assert table.roc_auc is None and table.average_precision is None


def test_published_ratios(spark):
    # Confusion totals derived from the published held-out metrics.
    totals = spark.createDataFrame([(43309, 75515, 7396, 311388)], "tp long, fp long, fn long, tn long")
    row = totals.select(*metrics.threshold_metrics().values()).collect()[0]
    assert row.accuracy == pytest.approx(0.810536, abs=1e-6)
    assert row.precision == pytest.approx(0.364480, abs=1e-6)
    assert row.recall == pytest.approx(0.854137, abs=1e-6)
    assert row.f1 == pytest.approx(0.510933, abs=1e-6)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r.run_id, r.model, r.split, r.fold): r.roc_auc
             for r in evaluation.roc_auc(spark, sf001).collect()}
    for r in evaluation.roc_auc_binned(spark, sf001).collect():
        want = exact[(r.run_id, r.model, r.split, r.fold)]
        assert r.roc_auc_approx == pytest.approx(want, abs=0.005)


def test_binned_auc_bins_many_distinct_scores(spark):
    # 3,000 distinct scores force quantile bins; the result stays near exact.
    rows = [("g", i % 3 == 0 and 1 or 0, (i * 7919 % 3000) / 3000.0 + (i % 3 == 0) * 0.1)
            for i in range(3000)]
    scored = metrics.scored_rows(spark.createDataFrame(rows, "g string, label int, score double"))
    approx = metrics.binned_auc(scored, ["g"]).collect()[0].roc_auc_approx
    exact = metrics.evaluation_table(scored, ["g"]).collect()[0].roc_auc
    assert approx == pytest.approx(exact, abs=0.005)


def test_curve_area_equals_auc(spark, odd):
    area = {(r.run_id, r.model, r.split, r.fold): r.area
            for r in evaluation.curve_area(spark, odd).collect()}
    for r in evaluation.roc_auc(spark, odd).collect():
        assert area[(r.run_id, r.model, r.split, r.fold)] == pytest.approx(r.roc_auc, abs=1e-9)


def test_average_precision_from_pr_points(spark, odd):
    ap = {(r.run_id, r.model, r.split, r.fold): r.average_precision
          for r in evaluation.average_precision(spark, odd).collect()}
    pts = {}
    for r in evaluation.precision_recall_curve(spark, odd).collect():
        pts.setdefault((r.run_id, r.model, r.split, r.fold), []).append(r)
    for key, rows in pts.items():
        rows.sort(key=lambda r: r.point)
        if rows[0].recall is None:
            assert ap[key] is None
            continue
        total, prev = 0.0, 0.0
        for r in rows:
            total += (r.recall - prev) * r.precision
            prev = r.recall
        assert total == pytest.approx(ap[key], abs=1e-9)


def test_auc_and_ap_against_brute_force(spark, odd):
    import numpy as np
    rows = spark.read.parquet(f"{odd}/predictions.parquet").where("score IS NOT NULL") \
        .select("run_id", "model", "split", "fold", "label", "score").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.run_id, r.model, r.split, r.fold), []).append((r.label, r.score))
    ranking = {(r.run_id, r.model, r.split, r.fold): (r.roc_auc, r.average_precision)
               for r in metrics.ranking_metrics(metrics.score_ladder(
                   metrics.scored_rows(spark.read.parquet(f"{odd}/predictions.parquet")),
                   list(metrics.PREDICTION_GROUP)), list(metrics.PREDICTION_GROUP)).collect()}
    assert set(ranking) == set(groups)
    for key, pairs in groups.items():
        labels = np.array([p[0] for p in pairs])
        scores = np.array([p[1] for p in pairs])
        pos, neg = scores[labels == 1], scores[labels == 0]
        auc, ap = ranking[key]
        if len(pos) and len(neg):
            wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
            assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        else:
            assert auc is None
        if len(pos):
            total = 0.0
            for s in np.unique(scores):
                at = scores == s
                tp = ((scores >= s) & (labels == 1)).sum()
                predicted = (scores >= s).sum()
                total += (labels[at] == 1).sum() / len(pos) * tp / predicted
            assert ap == pytest.approx(total, abs=1e-12)


def test_binned_auc_is_exact_with_few_distinct_scores(spark, odd):
    exact = {(r.run_id, r.model, r.split, r.fold): r.roc_auc
             for r in evaluation.roc_auc(spark, odd).collect()}
    distinct = {(r.run_id, r.model, r.split, r.fold): r.k for r in
                spark.read.parquet(f"{odd}/predictions.parquet").where("score IS NOT NULL")
                .groupBy("run_id", "model", "split", "fold")
                .agg(F.countDistinct("score").alias("k")).collect()}
    checked = 0
    for r in evaluation.roc_auc_binned(spark, odd).collect():
        key = (r.run_id, r.model, r.split, r.fold)
        if distinct[key] <= 1000 and exact[key] is not None:
            assert r.roc_auc_approx == pytest.approx(exact[key], abs=1e-12)
            checked += 1
        assert r.roc_auc_approx is None or 0.0 <= r.roc_auc_approx <= 1.0
    assert checked > 0


def test_count_below_matches_a_scan(spark):
    import random
    from casefile.functions.columns import count_below
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        edges = sorted(rng.choice([0.1, 0.2, 0.5, rng.random()]) for _ in range(rng.randint(0, 40)))
        rows.append((edges, rng.choice([0.1, 0.2, 0.5, rng.random(), -1.0, 2.0])))
    df = spark.createDataFrame(rows, "edges array<double>, v double")
    got = df.select(count_below(F.col("edges"), F.col("v"), 40).alias("k"), "edges", "v").collect()
    for r in got:
        assert r.k == sum(1 for e in r.edges if e < r.v)


def test_binned_auc_keeps_rare_positives_apart_from_a_heavy_tie(spark):
    # Made up: 1,000 positives just below a score that most of the 200,000 negatives share.
    positives = spark.range(1000).selectExpr("'g' AS g", "1 AS label", "0.5 + id / 1e7 AS score")
    negatives = spark.range(200_000).selectExpr(
        "'g' AS g", "0 AS label", "if(id % 4 > 0, 0.51D, 0.6D + id / 1e7) AS score")
    scored = metrics.scored_rows(positives.union(negatives))
    approx = metrics.binned_auc(scored, ["g"]).first().roc_auc_approx
    exact = metrics.evaluation_table(scored, ["g"]).first().roc_auc
    assert approx == pytest.approx(exact, abs=0.005)
