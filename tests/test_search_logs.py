import pytest

from casefile.plans import search_logs, search_logs_sql as sql
from oracle import assert_matches

JOBS = [
    ("fold_score_summary", search_logs.fold_score_summary, sql.FOLD_SCORE_SUMMARY_SQL),
    ("rank_models", search_logs.rank_models, sql.RANK_MODELS_SQL),
    ("top_candidates", search_logs.top_candidates, sql.TOP_CANDIDATES_SQL),
    ("best_candidate", search_logs.best_candidate, sql.BEST_CANDIDATE_SQL),
    ("search_summary", search_logs.search_summary, sql.SEARCH_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,query", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, query)


def test_failed_fit_makes_mean_null(spark):
    from casefile.operators import search_logs as ops
    from casefile.sources.schemas import FOLD_SCORES
    # Made-up log lines: model A has one failed fit (null score), B a repeated line.
    rows = [(1, "compare", "A", None, None, f, "test", "roc_auc", s, 1.0, 0.5, 10, None)
            for f, s in enumerate([0.8, 0.9, None])]
    rows += [(1, "compare", "B", None, None, f, "test", "roc_auc", 0.7, 1.0, 0.5, 10, None)
             for f in range(3)]
    rows.append(rows[-1])
    log = spark.createDataFrame(rows, FOLD_SCORES)
    out = {r.model: r for r in ops.comparison_summary(log).collect()}
    assert out["A"].cv_auc_mean is None and out["A"].n_folds == 3
    assert out["B"].cv_auc_mean == pytest.approx(0.7) and out["B"].n_folds == 3
    ranked = ops.leaderboard(ops.comparison_summary(log)).orderBy("rank").collect()
    assert [r.model for r in ranked] == ["B", "A"]
