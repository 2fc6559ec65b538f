"""SQL stating the expected results of the prediction-evaluation jobs, written for DuckDB over
a view named ``predictions``. Tests compare each job with its SQL."""

_GROUP = "run_id, model, split, fold"


def _scored(where: str = "") -> str:
    return f"""scored AS (
  SELECT run_id, model, split, fold, label, score,
         CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM predictions WHERE score IS NOT NULL {where}
)"""


_TOTALS = f"""totals AS (
  SELECT *,
    coalesce((tp + tn) / nullif(CAST(tp + fp + fn + tn AS DOUBLE), 0), 0) AS accuracy,
    coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
    coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
    coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1
  FROM (
    SELECT {_GROUP}, count(*) AS n,
      count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
      count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
      count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
      count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
    FROM scored GROUP BY ALL)
)"""

_LADDER = f"""counts AS (
  SELECT {_GROUP}, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
),
ladder AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY {_GROUP}) AS P, sum(neg) OVER (PARTITION BY {_GROUP}) AS N,
    lead(pos) OVER (PARTITION BY {_GROUP} ORDER BY score DESC) AS next_pos,
    lead(neg) OVER (PARTITION BY {_GROUP} ORDER BY score DESC) AS next_neg,
    row_number() OVER (PARTITION BY {_GROUP} ORDER BY score DESC) AS rn
  FROM counts
  WINDOW w AS (PARTITION BY {_GROUP} ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

_RANKING = f"""ranking AS (
  SELECT {_GROUP},
    CASE WHEN max(P) > 0 AND max(N) > 0
         THEN sum(neg * (tp - pos / 2.0)) / (max(P) * CAST(max(N) AS DOUBLE)) END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(pos * (tp / CAST(tp + fp AS DOUBLE))) / max(P) END
      AS average_precision
  FROM ladder GROUP BY ALL
)"""


def _report(where: str = "") -> str:
    return f"""WITH {_scored(where)}, {_TOTALS}, {_LADDER}, {_RANKING}
SELECT t.run_id, t.model, t.split, t.fold, t.n, t.accuracy, r.roc_auc, t.precision,
       t.recall, t.f1, r.average_precision
FROM totals t JOIN ranking r
  ON t.run_id = r.run_id AND t.model = r.model AND t.split = r.split
 AND t.fold IS NOT DISTINCT FROM r.fold"""


ACCURACY_SQL = f"WITH {_scored()}, {_TOTALS} SELECT {_GROUP}, accuracy FROM totals"

PRECISION_SQL = f"WITH {_scored()}, {_TOTALS} SELECT {_GROUP}, precision FROM totals"

RECALL_SQL = f"WITH {_scored()}, {_TOTALS} SELECT {_GROUP}, recall FROM totals"

CONFUSION_MATRIX_SQL = f"""WITH {_scored()}, {_TOTALS}
SELECT {_GROUP}, 0 AS label, 0 AS predicted, tn AS count FROM totals
UNION ALL SELECT {_GROUP}, 0, 1, fp FROM totals
UNION ALL SELECT {_GROUP}, 1, 0, fn FROM totals
UNION ALL SELECT {_GROUP}, 1, 1, tp FROM totals"""

ROC_AUC_SQL = f"WITH {_scored()}, {_LADDER}, {_RANKING} SELECT {_GROUP}, roc_auc FROM ranking"

AVERAGE_PRECISION_SQL = (f"WITH {_scored()}, {_LADDER}, {_RANKING} "
                         f"SELECT {_GROUP}, average_precision FROM ranking")

ROC_CURVE_SQL = f"""WITH {_scored()}, {_LADDER},
kept AS (
  SELECT * FROM ladder
  WHERE rn = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg
)
SELECT {_GROUP}, 0 AS point, CAST('Infinity' AS DOUBLE) AS threshold,
  0.0 AS fpr, 0.0 AS tpr
FROM kept WHERE rn = 1
UNION ALL
SELECT {_GROUP}, CAST(row_number() OVER (PARTITION BY {_GROUP} ORDER BY score DESC) AS INT),
  score, fp / nullif(CAST(N AS DOUBLE), 0), tp / nullif(CAST(P AS DOUBLE), 0)
FROM kept"""

CURVE_AREA_SQL = f"""WITH pts AS ({ROC_CURVE_SQL}),
seg AS (
  SELECT *, lead(fpr) OVER w AS fpr_next, lead(tpr) OVER w AS tpr_next
  FROM pts WINDOW w AS (PARTITION BY {_GROUP} ORDER BY point)
)
SELECT {_GROUP},
  CASE WHEN count(*) FILTER (WHERE fpr IS NULL OR tpr IS NULL) = 0
       THEN coalesce(sum((fpr_next - fpr) * (tpr + tpr_next) / 2.0), 0.0) END AS area
FROM seg GROUP BY ALL"""

EVALUATION_REPORT_SQL = f"""SELECT run_id, model, split, fold, n, accuracy, roc_auc, precision,
  recall, f1 FROM ({_report()})"""

FOLD_METRICS_SQL = f"""SELECT run_id, model, fold, n, roc_auc, average_precision AS pr_auc,
  accuracy, recall, f1 FROM ({_report("AND split = 'validation'")})"""

LEADERBOARD_FROM_PREDICTIONS_SQL = f"""WITH folds AS ({FOLD_METRICS_SQL}),
board AS (
  SELECT run_id, model, count(*) AS n_folds,
    CASE WHEN count(roc_auc) = count(*) THEN avg(roc_auc) END AS cv_auc_mean,
    CASE WHEN count(roc_auc) = count(*) THEN stddev_pop(roc_auc) END AS cv_auc_std,
    CAST(sum(n) AS BIGINT) AS n_rows
  FROM folds GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY run_id
                                  ORDER BY cv_auc_mean DESC NULLS LAST, model) AS INT) AS rank
FROM board"""

METRICS_LONG_SQL = f"""WITH report AS ({EVALUATION_REPORT_SQL})
SELECT run_id, model AS Model, 'Accuracy' AS Metric, accuracy AS Score FROM report
  WHERE split = 'test'
UNION ALL SELECT run_id, model, 'ROC AUC', roc_auc FROM report WHERE split = 'test'
UNION ALL SELECT run_id, model, 'Precision', precision FROM report WHERE split = 'test'
UNION ALL SELECT run_id, model, 'Recall', recall FROM report WHERE split = 'test'
UNION ALL SELECT run_id, model, 'F1', f1 FROM report WHERE split = 'test'"""

EVALUATION_STREAM_SQL = f"""SELECT run_id, model, split, fold, n, accuracy, precision, recall,
  f1, roc_auc FROM ({_report()})"""

PRECISION_RECALL_CURVE_SQL = f"""WITH {_scored()}, {_LADDER}
SELECT {_GROUP}, CAST(rn AS INT) AS point, score AS threshold,
  tp / nullif(CAST(P AS DOUBLE), 0) AS recall, tp / CAST(tp + fp AS DOUBLE) AS precision
FROM ladder"""

DECISION_THRESHOLD_SQL = """
WITH scored AS (SELECT * FROM predictions WHERE score IS NOT NULL AND NOT isnan(score)),
steps AS (
  SELECT run_id, model, score, sum(pos) OVER down AS tp, sum(n) OVER down AS above,
         sum(pos) OVER (PARTITION BY run_id, model) AS p
  FROM (SELECT run_id, model, score, count(*) AS n, sum(label) AS pos FROM scored
        WHERE split = 'validation' GROUP BY ALL)
  WINDOW down AS (PARTITION BY run_id, model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
chosen AS (
  SELECT run_id, model, score AS threshold, f1 AS validation_f1
  FROM (SELECT *, CAST(2 * tp AS DOUBLE) / CAST(p + above AS DOUBLE) AS f1 FROM steps)
  QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, score DESC) = 1
),
totals AS (
  SELECT run_id, model, count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
  FROM scored JOIN chosen USING (run_id, model) WHERE split = 'test' GROUP BY ALL
)
SELECT run_id, model, threshold, validation_f1, coalesce(n, 0) AS n_test,
  (n - fp - fn) / n AS test_accuracy,
  CASE WHEN n > 0 THEN coalesce(tp / nullif(tp + fp, 0), 0) END AS test_precision,
  CASE WHEN n > 0 THEN coalesce(tp / nullif(tp + fn, 0), 0) END AS test_recall,
  CASE WHEN n > 0 THEN coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) END AS test_f1
FROM chosen LEFT JOIN totals USING (run_id, model)
"""

# The rising function of least squared error: at each score, the largest over all starts below of
# the smallest mean from that start to any end above.
CALIBRATED_SCORES_SQL = """
WITH counts AS (
  SELECT run_id, model, score,
    count(*) FILTER (split = 'validation') AS n_validation,
    count(*) FILTER (split = 'validation' AND label = 1) AS positives_validation,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'test' AND label = 1) AS positives_test
  FROM predictions WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
steps AS (
  SELECT run_id, model, score, sum(n_validation) OVER up AS n, sum(positives_validation) OVER up AS p,
         n_validation, positives_validation
  FROM counts WHERE n_validation > 0
  WINDOW up AS (PARTITION BY run_id, model ORDER BY score)),
means AS (
  SELECT a.run_id, a.model, a.score AS start, b.score,
    min((b.p - a.p + a.positives_validation) / (b.n - a.n + a.n_validation)) OVER (
      PARTITION BY a.run_id, a.model, a.score ORDER BY b.score DESC) AS low
  FROM steps a JOIN steps b ON a.run_id = b.run_id AND a.model = b.model AND a.score <= b.score),
fitted AS (
  SELECT run_id, model, score, max(low) AS probability FROM means GROUP BY run_id, model, score),
lowest AS (
  SELECT run_id, model, min(probability) AS floor FROM fitted GROUP BY run_id, model)
SELECT c.run_id, c.model, c.score, coalesce(f.probability, l.floor) AS probability,
  n_validation, positives_validation, n_test, positives_test
FROM counts c JOIN lowest l USING (run_id, model)
ASOF LEFT JOIN fitted f ON c.run_id = f.run_id AND c.model = f.model AND c.score >= f.score
"""
