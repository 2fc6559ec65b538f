"""SQL stating the expected results of the fold-score summaries, written for DuckDB over a view
named ``fold_scores``. Tests compare each job with its SQL."""

_METRICS = ("roc_auc", "pr_auc", "accuracy", "recall", "f1")


def _strict(side: str, metric: str, fn: str) -> str:
    hit = f"metric = '{metric}' AND side = '{side}'"
    return (f"CASE WHEN count(*) FILTER (WHERE {hit}) = count(score) FILTER (WHERE {hit}) "
            f"THEN {fn}(score) FILTER (WHERE {hit}) END")


FOLD_SCORE_SUMMARY_SQL = """
SELECT run_id, model, count(*) AS n_folds,
  CASE WHEN count(score) = count(*) THEN avg(score) END AS cv_auc_mean,
  CASE WHEN count(score) = count(*) THEN stddev_pop(score) END AS cv_auc_std,
  sum(fit_seconds + score_seconds) AS seconds,
  sum(fit_seconds + score_seconds) / 60.0 AS minutes,
  max(n_rows) AS n_rows
FROM (SELECT DISTINCT * FROM fold_scores)
WHERE stage = 'compare' AND side = 'test' AND metric = 'roc_auc'
GROUP BY run_id, model
"""

RANK_MODELS_SQL = f"""
SELECT * FROM (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id
                      ORDER BY cv_auc_mean DESC NULLS LAST, model) AS INT) AS rank,
         model, cv_auc_mean, cv_auc_std
  FROM ({FOLD_SCORE_SUMMARY_SQL})) WHERE rank <= 5
"""

_TIMINGS = """
SELECT run_id, candidate, avg(fit) AS mean_fit_time, stddev_pop(fit) AS std_fit_time,
       avg(st) AS mean_score_time, stddev_pop(st) AS std_score_time
FROM (SELECT run_id, candidate, fold, max(fit_seconds) AS fit, max(score_seconds) AS st
      FROM rows {where} GROUP BY ALL)
GROUP BY ALL
"""

_MEANS = ", ".join(f"{_strict('test', m, 'avg')} AS mean_test_{m}" for m in _METRICS)

TOP_CANDIDATES_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM fold_scores WHERE stage = 'search'),
means AS (
  SELECT run_id, candidate, max(params) AS params, {_MEANS}
  FROM rows WHERE side = 'test' GROUP BY ALL
),
t AS ({_TIMINGS.format(where="WHERE side = 'test'")}),
ranked AS (
  SELECT m.*, t.mean_fit_time,
    CAST(row_number() OVER (PARTITION BY m.run_id
         ORDER BY m.mean_test_roc_auc DESC NULLS LAST, m.candidate) AS INT) AS rank
  FROM means m LEFT JOIN t ON m.run_id = t.run_id AND m.candidate IS NOT DISTINCT FROM t.candidate
)
SELECT run_id, rank, candidate, params, mean_test_roc_auc, mean_test_pr_auc,
  mean_test_accuracy, mean_test_recall, mean_test_f1, mean_fit_time
FROM ranked WHERE rank <= 50
"""

BEST_CANDIDATE_SQL = f"""
SELECT run_id, candidate, params, mean_test_roc_auc FROM ({TOP_CANDIDATES_SQL}) WHERE rank = 1
"""

_STATS = ", ".join(
    f"{_strict(side, m, 'avg')} AS mean_{side}_{m}, {_strict(side, m, 'stddev_pop')} AS std_{side}_{m}"
    for m in _METRICS for side in ("test", "train"))

_RANKS = ", ".join(
    f"CAST(rank() OVER (PARTITION BY run_id ORDER BY mean_test_{m} DESC NULLS LAST) AS INT) "
    f"AS rank_test_{m}" for m in _METRICS)

_ORDER = ", ".join(
    f"mean_test_{m}, std_test_{m}, rank_test_{m}, mean_train_{m}, std_train_{m}" for m in _METRICS)

SEARCH_SUMMARY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM fold_scores WHERE stage = 'search'),
stats AS (SELECT run_id, candidate, max(params) AS params, {_STATS} FROM rows GROUP BY ALL),
ranked AS (SELECT *, {_RANKS} FROM stats),
t AS ({_TIMINGS.format(where="")})
SELECT r.run_id, r.candidate, r.params, {_ORDER},
  t.mean_fit_time, t.std_fit_time, t.mean_score_time, t.std_score_time
FROM ranked r LEFT JOIN t ON r.run_id = t.run_id AND r.candidate IS NOT DISTINCT FROM t.candidate
"""
