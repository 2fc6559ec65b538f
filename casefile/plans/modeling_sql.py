"""SQL stating the expected results of the model-input jobs whose values are fixed by the quota
rules, written for DuckDB over views named after the input tables."""

from casefile.plans.prosecution_sql import APPLICATION_TABLE_SQL

FEATURE_LABEL_FRAME_SQL = f"""
SELECT app_id, coalesce(art_unit, 'nan') AS art_unit, coalesce(uspc_class, 'nan') AS uspc_class,
  coalesce(uspc_subclass, 'nan') AS uspc_subclass, app_id_count, rejection_fp_mismatch,
  rejection_101, rejection_102, rejection_103, rejection_112, rejection_dp, objection,
  cite102_gt1, cite103_gt3, cite103_eq1, alice_in, bilski_in, cite103_max, rejection_count,
  is_102, is_103, citation_count, CTFR_count, CTNF_count, prosecution_days,
  CAST(allowed_claims AS INT) AS label
FROM ({APPLICATION_TABLE_SQL})
WHERE prosecution_days IS NOT NULL
"""

# Training quota per class: floor(n_c * t / n) plus largest-remainder places,
# where the test split holds ceil(n / 5) rows.
_TRAIN_QUOTAS = f"""
counts AS (SELECT label, count(*) AS n_c FROM ({FEATURE_LABEL_FRAME_SQL}) GROUP BY label),
sized AS (SELECT *, sum(n_c) OVER () AS n FROM counts),
staged AS (SELECT *, n - (n + 4) // 5 AS t FROM sized),
based AS (SELECT *, (n_c * t) // n AS base, (n_c * t) % n AS rem FROM staged),
quotas AS (
  SELECT label, n_c, n, t,
    base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                     <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM based
)"""

POSITIVE_CLASS_WEIGHT_SQL = f"""
WITH {_TRAIN_QUOTAS}
SELECT CAST(max(quota) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
       CAST(max(quota) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       max(quota) FILTER (WHERE label = 0) / CAST(max(quota) FILTER (WHERE label = 1) AS DOUBLE)
         AS weight
FROM quotas
"""

CLASS_BALANCE_SQL = f"""
WITH {_TRAIN_QUOTAS},
sub_sized AS (SELECT label, quota AS n_c, sum(quota) OVER () AS n,
                     least(200000, sum(quota) OVER ()) AS t FROM quotas),
sub_based AS (SELECT *, (n_c * t) // n AS base, (n_c * t) % n AS rem FROM sub_sized),
sub AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                 <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM sub_based
)
SELECT 'train' AS split, CAST(sum(quota) AS BIGINT) AS n_rows,
       sum(quota) FILTER (WHERE label = 1) / CAST(sum(quota) AS DOUBLE) AS positive_rate
FROM quotas
UNION ALL
SELECT 'test', CAST(sum(n_c - quota) AS BIGINT),
       sum(n_c - quota) FILTER (WHERE label = 1) / CAST(sum(n_c - quota) AS DOUBLE)
FROM quotas
UNION ALL
SELECT 'subsample', CAST(sum(quota) AS BIGINT),
       sum(quota) FILTER (WHERE label = 1) / CAST(sum(quota) AS DOUBLE)
FROM sub
"""
