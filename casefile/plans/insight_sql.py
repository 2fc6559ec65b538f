"""SQL stating the expected results of drift and precedents, written for DuckDB over views named
after the input tables. Tests compare each job with its SQL."""

from casefile.plans.modeling_sql import FEATURE_LABEL_FRAME_SQL
from casefile.plans.prosecution_sql import APPLICATION_TABLE_SQL

FEATURE_DRIFT_SQL = f"""
WITH dated AS (
  SELECT f.* EXCLUDE (app_id), year(a.first_mail_date) AS year
  FROM ({FEATURE_LABEL_FRAME_SQL}) f JOIN ({APPLICATION_TABLE_SQL}) a USING (app_id)),
texts AS (SELECT year, CAST(COLUMNS(* EXCLUDE (year)) AS VARCHAR) FROM dated),
cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (year)) INTO NAME feature VALUE value),
compared AS (
  SELECT y.year, feature, value, count(*) FILTER (c.year = y.year) AS own,
         count(*) FILTER (c.year < y.year) AS before
  FROM (SELECT DISTINCT year FROM dated) y JOIN cells c ON c.year <= y.year GROUP BY ALL),
shares AS (
  SELECT *, sum(own) OVER w AS n, sum(before) OVER w AS n_before,
         sum(own) OVER upto AS own_upto, sum(before) OVER upto AS before_upto
  FROM compared
  WINDOW w AS (PARTITION BY year, feature),
         upto AS (PARTITION BY year, feature ORDER BY TRY_CAST(value AS DOUBLE)))
SELECT CAST(year AS INT) AS year, feature, CAST(n AS BIGINT) AS n,
  CAST(n_before AS BIGINT) AS n_before,
  CASE WHEN feature IN ('art_unit', 'uspc_class', 'uspc_subclass')
       THEN sum(abs(own / n - before / n_before)) / 2
       ELSE max(abs(own_upto / n - before_upto / n_before)) END AS drift
FROM shares WHERE n_before > 0 GROUP BY year, feature, n, n_before
"""

COMPARABLE_APPLICATIONS_SQL = """
WITH outcome AS (
  SELECT app_id, max(allowed_claims) AS allowed FROM office_actions
  WHERE app_id IS NOT NULL GROUP BY app_id),
cited AS (
  SELECT DISTINCT app_id, coalesce(parsed, citation_pat_pgpub_id) AS document
  FROM citations SEMI JOIN outcome USING (app_id)),
sizes AS (SELECT app_id, count(*) AS size FROM cited GROUP BY app_id),
pairs AS (
  SELECT a.app_id, b.app_id AS other_app_id, count(*) AS shared
  FROM cited a JOIN cited b USING (document) WHERE a.app_id != b.app_id GROUP BY ALL),
alike AS (
  SELECT pairs.*, shared / (a.size + b.size - shared) AS similarity
  FROM pairs JOIN sizes a ON a.app_id = pairs.app_id JOIN sizes b ON b.app_id = other_app_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id
                               ORDER BY similarity DESC, shared DESC, other_app_id) AS rank
  FROM alike)
SELECT r.app_id, CAST(rank AS INT) AS rank, other_app_id, shared, similarity,
       o.allowed AS other_allowed
FROM ranked r JOIN outcome o ON o.app_id = other_app_id WHERE rank <= 10
"""
