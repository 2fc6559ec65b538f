"""SQL stating the expected results of the prosecution-history jobs, written for DuckDB over
views named after the input tables. Tests compare each job with its SQL."""

_LETTERS = """
letters AS (
  SELECT app_id, ifw_number, document_cd, CAST(mail_dt AS TIMESTAMP) AS mail_dt,
         art_unit, uspc_class, uspc_subclass,
         rejection_fp_mismatch, rejection_101, rejection_102, rejection_103, rejection_112,
         rejection_dp, objection, allowed_claims, cite102_gt1, cite103_gt3, cite103_eq1,
         cite103_max
  FROM office_actions WHERE app_id IS NOT NULL
)"""


def _rollup(combine: str) -> str:
    return f"""
rj AS (
  SELECT ifw_number, count(action_type) AS rejection_count,
         max(alice_in) AS alice_in, max(bilski_in) AS bilski_in,
         CAST({combine}(CASE WHEN action_type = '102' THEN 1 ELSE 0 END) AS BIGINT) AS is_102,
         CAST({combine}(CASE WHEN action_type = '103' THEN 1 ELSE 0 END) AS BIGINT) AS is_103
  FROM rejections WHERE ifw_number IS NOT NULL GROUP BY ifw_number
)"""


_ENRICHED = """
enriched AS (
  SELECT l.*, coalesce(r.rejection_count, 0) AS rejection_count,
         coalesce(r.alice_in, 0) AS alice_in, coalesce(r.bilski_in, 0) AS bilski_in,
         coalesce(r.is_102, 0) AS is_102, coalesce(r.is_103, 0) AS is_103
  FROM letters l LEFT JOIN rj r ON l.ifw_number = r.ifw_number
)"""


def _application_table(combine: str) -> str:
    return f"""
WITH {_LETTERS},{_rollup(combine)},{_ENRICHED},
firsts AS (
  SELECT app_id, art_unit, uspc_class, uspc_subclass FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id
                                 ORDER BY mail_dt ASC NULLS LAST, ifw_number ASC) AS rn
    FROM letters) WHERE rn = 1
),
agg AS (
  SELECT app_id, count(*) AS app_id_count,
    max(rejection_fp_mismatch) AS rejection_fp_mismatch, max(rejection_101) AS rejection_101,
    max(rejection_102) AS rejection_102, max(rejection_103) AS rejection_103,
    max(rejection_112) AS rejection_112, max(rejection_dp) AS rejection_dp,
    max(objection) AS objection, max(allowed_claims) AS allowed_claims,
    max(cite102_gt1) AS cite102_gt1, max(cite103_gt3) AS cite103_gt3,
    max(cite103_eq1) AS cite103_eq1, max(alice_in) AS alice_in, max(bilski_in) AS bilski_in,
    CAST(coalesce(sum(cite103_max), 0) AS BIGINT) AS cite103_max,
    CAST(coalesce(sum(rejection_count), 0) AS BIGINT) AS rejection_count,
    CAST(coalesce(sum(is_102), 0) AS BIGINT) AS is_102,
    CAST(coalesce(sum(is_103), 0) AS BIGINT) AS is_103,
    min(mail_dt) AS first_mail_date, max(mail_dt) AS last_mail_date,
    count(*) FILTER (WHERE document_cd = 'CTFR') AS CTFR_count,
    count(*) FILTER (WHERE document_cd = 'CTNF') AS CTNF_count
  FROM enriched GROUP BY app_id
),
cites AS (
  SELECT app_id, count(*) AS citation_count FROM citations
  WHERE app_id IS NOT NULL GROUP BY app_id
)
SELECT a.app_id, f.art_unit, f.uspc_class, f.uspc_subclass, a.app_id_count,
  a.rejection_fp_mismatch, a.rejection_101, a.rejection_102, a.rejection_103,
  a.rejection_112, a.rejection_dp, a.objection, a.allowed_claims, a.cite102_gt1,
  a.cite103_gt3, a.cite103_eq1, a.alice_in, a.bilski_in, a.cite103_max,
  a.rejection_count, a.is_102, a.is_103, a.first_mail_date, a.last_mail_date,
  coalesce(c.citation_count, 0) AS citation_count, a.CTFR_count, a.CTNF_count,
  CAST((epoch_us(a.last_mail_date) - epoch_us(a.first_mail_date)) // 86400000000 AS BIGINT)
    AS prosecution_days
FROM agg a JOIN firsts f ON a.app_id = f.app_id
LEFT JOIN cites c ON a.app_id = c.app_id
"""


# One row per application: the full feature table (presence counting of 102/103).
APPLICATION_TABLE_SQL = _application_table("max")

# The same table with 102/103 grounds counted by rejection row.
APPLICATION_TABLE_REJECTION_ROWS_SQL = _application_table("sum")

REJECTION_ROLLUP_PRESENCE_SQL = f"WITH {_rollup('max')} SELECT * FROM rj"

REJECTION_ROLLUP_COUNT_SQL = f"WITH {_rollup('sum')} SELECT * FROM rj"

CITATION_COUNTS_SQL = """
SELECT app_id, count(*) AS citation_count FROM citations
WHERE app_id IS NOT NULL GROUP BY app_id
"""

CODE_INDICATORS_SQL = """
SELECT ifw_number, action_type,
       CASE WHEN action_type = '102' THEN 1 ELSE 0 END AS is_102,
       CASE WHEN action_type = '103' THEN 1 ELSE 0 END AS is_103
FROM rejections
"""

DOCUMENT_TYPE_COUNTS_SQL = """
SELECT app_id,
       count(*) FILTER (WHERE document_cd = 'CTFR') AS CTFR_count,
       count(*) FILTER (WHERE document_cd = 'CTNF') AS CTNF_count
FROM office_actions WHERE app_id IS NOT NULL GROUP BY app_id
"""

EARLIEST_ACTION_SQL = f"""
WITH {_LETTERS}
SELECT app_id, ifw_number, mail_dt, art_unit, uspc_class, uspc_subclass FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id
                               ORDER BY mail_dt ASC NULLS LAST, ifw_number ASC) AS rn
  FROM letters) WHERE rn = 1
"""

PROSECUTION_SPAN_SQL = f"""
WITH {_LETTERS}
SELECT app_id, min(mail_dt) AS first_mail_date, max(mail_dt) AS last_mail_date,
  CAST((epoch_us(max(mail_dt)) - epoch_us(min(mail_dt))) // 86400000000 AS BIGINT)
    AS prosecution_days
FROM letters GROUP BY app_id
"""

REJECTED_ACTIONS_SQL = f"""
WITH {_rollup('sum')}
SELECT o.ifw_number, CAST(o.mail_dt AS TIMESTAMP) AS mail_dt, r.rejection_count,
       r.is_103, r.alice_in
FROM office_actions o JOIN rj r ON o.ifw_number = r.ifw_number
WHERE r.rejection_count > 0
"""

ATTACH_REJECTIONS_SQL = f"""
WITH {_rollup('max')}
SELECT o.app_id, o.ifw_number, o.document_cd, CAST(o.mail_dt AS TIMESTAMP) AS mail_dt,
  o.art_unit, o.uspc_class, o.uspc_subclass, o.rejection_fp_mismatch, o.rejection_101,
  o.rejection_102, o.rejection_103, o.rejection_112, o.rejection_dp, o.objection,
  o.allowed_claims, o.cite102_gt1, o.cite103_gt3, o.cite103_eq1, o.cite103_max, o.ingest_ts,
  coalesce(r.rejection_count, 0) AS rejection_count, coalesce(r.alice_in, 0) AS alice_in,
  coalesce(r.bilski_in, 0) AS bilski_in, CAST(coalesce(r.is_102, 0) AS INT) AS is_102,
  CAST(coalesce(r.is_103, 0) AS INT) AS is_103
FROM office_actions o LEFT JOIN rj r ON o.ifw_number = r.ifw_number
"""

ATTACH_CITATIONS_SQL = f"""
WITH cites AS ({CITATION_COUNTS_SQL})
SELECT o.app_id, o.ifw_number, o.document_cd, CAST(o.mail_dt AS TIMESTAMP) AS mail_dt,
  o.art_unit, o.uspc_class, o.uspc_subclass, o.rejection_fp_mismatch, o.rejection_101,
  o.rejection_102, o.rejection_103, o.rejection_112, o.rejection_dp, o.objection,
  o.allowed_claims, o.cite102_gt1, o.cite103_gt3, o.cite103_eq1, o.cite103_max, o.ingest_ts,
  coalesce(c.citation_count, 0) AS citation_count
FROM office_actions o LEFT JOIN cites c ON o.app_id = c.app_id
"""

APPLICATION_ROLLUP_SQL = f"""
SELECT app_id, app_id_count, rejection_fp_mismatch, rejection_101, rejection_102,
  rejection_103, rejection_112, rejection_dp, objection, allowed_claims, cite102_gt1,
  cite103_gt3, cite103_eq1, alice_in, bilski_in, cite103_max, rejection_count, is_102, is_103,
  first_mail_date, last_mail_date, citation_count
FROM ({APPLICATION_TABLE_SQL})
"""

LOAD_ACTIONS_SQL = """
SELECT app_id, ifw_number, document_cd, CAST(mail_dt AS TIMESTAMP) AS mail_dt, art_unit,
  uspc_class, uspc_subclass, rejection_fp_mismatch, rejection_101, rejection_102,
  rejection_103, rejection_112, rejection_dp, objection, allowed_claims, cite102_gt1,
  cite103_gt3, cite103_eq1, cite103_max, ingest_ts
FROM office_actions
"""

LOAD_REJECTIONS_SQL = """
SELECT app_id, ifw_number, action_type, action_subtype, claim_numbers, alice_in, bilski_in,
  mayo_in, myriad_in
FROM rejections
"""

LOAD_CITATIONS_SQL = """
SELECT app_id, citation_pat_pgpub_id, parsed, ifw_number, action_type, form892, form1449,
  citation_in_oa
FROM citations
"""

INPUT_CHECKS_SQL = """
SELECT 'office_actions' AS table_name, 'null_app_id' AS check_name,
       count(*) FILTER (WHERE app_id IS NULL) AS bad_rows FROM office_actions
UNION ALL SELECT 'office_actions', 'null_mail_dt', count(*) FILTER (WHERE mail_dt IS NULL)
  FROM office_actions
UNION ALL SELECT 'office_actions', 'bad_mail_dt',
  count(*) FILTER (WHERE mail_dt IS NOT NULL
    AND coalesce(try_strptime(mail_dt, '%Y-%m-%d'),
                 try_strptime(mail_dt, '%Y-%m-%d %H:%M:%S')) IS NULL)
  FROM office_actions
UNION ALL SELECT 'office_actions', 'repeated_rows',
  (SELECT count(*) FROM office_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM office_actions))
UNION ALL SELECT 'rejections', 'null_ifw_number', count(*) FILTER (WHERE ifw_number IS NULL)
  FROM rejections
UNION ALL SELECT 'rejections', 'orphan', count(*) FROM rejections
  WHERE ifw_number IS NOT NULL
    AND ifw_number NOT IN (SELECT ifw_number FROM office_actions WHERE ifw_number IS NOT NULL)
UNION ALL SELECT 'rejections', 'repeated_rows',
  (SELECT count(*) FROM rejections) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rejections))
UNION ALL SELECT 'citations', 'null_app_id', count(*) FILTER (WHERE app_id IS NULL)
  FROM citations
UNION ALL SELECT 'citations', 'orphan', count(*) FROM citations
  WHERE app_id IS NOT NULL
    AND app_id NOT IN (SELECT app_id FROM office_actions WHERE app_id IS NOT NULL)
UNION ALL SELECT 'citations', 'repeated_rows',
  (SELECT count(*) FROM citations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM citations))
"""

PREVIEW_SQL = f"SELECT * FROM ({APPLICATION_TABLE_SQL}) ORDER BY app_id LIMIT 10"

_FLAGS = ("rejection_fp_mismatch", "rejection_101", "rejection_102", "rejection_103",
          "rejection_112", "rejection_dp", "objection", "allowed_claims", "cite102_gt1",
          "cite103_gt3", "cite103_eq1", "alice_in", "bilski_in")
_SUMS = ("cite103_max", "rejection_count", "is_102", "is_103")

# The application table over each letter and the earlier ones of its application.
HISTORY_AT_LETTER_SQL = f"""
WITH {_LETTERS},{_rollup('max')},{_ENRICHED},
cites AS (
  SELECT app_id, ifw_number, count(*) AS n FROM citations GROUP BY app_id, ifw_number
),
single AS (
  SELECT app_id, ifw_number, min(mail_dt) AS mail_date, any_value(art_unit) AS art_unit,
    any_value(uspc_class) AS uspc_class, any_value(uspc_subclass) AS uspc_subclass,
    count(*) AS copies, {", ".join(f"max({c}) AS {c}" for c in _FLAGS)},
    {", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in _SUMS)},
    count(*) FILTER (WHERE document_cd = 'CTFR') AS ctfr,
    count(*) FILTER (WHERE document_cd = 'CTNF') AS ctnf
  FROM enriched GROUP BY app_id, ifw_number
)
SELECT *, CAST((epoch_us(last_mail_date) - epoch_us(first_mail_date)) // 86400000000 AS BIGINT)
    AS prosecution_days
FROM (
  SELECT s.ifw_number, count(*) OVER upto AS letter_no, mail_date, s.app_id,
    first_value(art_unit) OVER upto AS art_unit, first_value(uspc_class) OVER upto AS uspc_class,
    first_value(uspc_subclass) OVER upto AS uspc_subclass,
    CAST(sum(copies) OVER upto AS BIGINT) AS app_id_count,
    {", ".join(f"max({c}) OVER upto AS {c}" for c in _FLAGS)},
    {", ".join(f"CAST(sum({c}) OVER upto AS BIGINT) AS {c}" for c in _SUMS)},
    min(mail_date) OVER upto AS first_mail_date, max(mail_date) OVER upto AS last_mail_date,
    CAST(sum(coalesce(n, 0)) OVER upto AS BIGINT) AS citation_count,
    CAST(sum(ctfr) OVER upto AS BIGINT) AS CTFR_count,
    CAST(sum(ctnf) OVER upto AS BIGINT) AS CTNF_count,
    max(allowed_claims) OVER (PARTITION BY s.app_id ORDER BY mail_date NULLS LAST, s.ifw_number
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS allowed_later
  FROM single s LEFT JOIN cites c ON s.app_id = c.app_id AND s.ifw_number = c.ifw_number
  WINDOW upto AS (PARTITION BY s.app_id ORDER BY mail_date NULLS LAST, s.ifw_number
                  ROWS UNBOUNDED PRECEDING))
"""

ART_UNIT_OUTCOMES_SQL = f"""
SELECT CASE grouping(art_unit, first_year) WHEN 0 THEN 'unit_year' WHEN 1 THEN 'unit'
         ELSE 'all' END AS level,
  art_unit, first_year, count(*) AS applications,
  count(*) FILTER (WHERE allowed_claims = 1) AS allowed,
  count(*) FILTER (WHERE allowed_claims = 1) / count(*) AS allowed_share,
  CAST(median(prosecution_days) AS DOUBLE) AS median_days, avg(app_id_count) AS mean_letters,
  avg(citation_count) AS mean_citations,
  count(*) FILTER (WHERE rejection_101 = 1) / count(*) AS share_101,
  count(*) FILTER (WHERE rejection_102 = 1) / count(*) AS share_102,
  count(*) FILTER (WHERE rejection_103 = 1) / count(*) AS share_103,
  count(*) FILTER (WHERE rejection_112 = 1) / count(*) AS share_112,
  count(*) FILTER (WHERE alice_in = 1) / count(*) AS share_alice
FROM (SELECT *, CAST(year(first_mail_date) AS INTEGER) AS first_year FROM ({APPLICATION_TABLE_SQL}))
GROUP BY ROLLUP (art_unit, first_year)
"""

DOCUMENT_CODE_FEATURES_SQL = """
WITH letters AS (SELECT app_id, document_cd FROM office_actions
                 WHERE app_id IS NOT NULL AND document_cd IS NOT NULL),
codes AS (SELECT document_cd, CAST(row_number() OVER (ORDER BY document_cd) - 1 AS INTEGER) AS slot
          FROM (SELECT DISTINCT document_cd FROM letters))
SELECT app_id, slot, document_cd || '_count' AS feature, count(*) AS value
FROM letters JOIN codes USING (document_cd) GROUP BY ALL
"""

CLAIM_HISTORY_SQL = r"""
WITH letter AS (
  SELECT ifw_number, min(app_id) AS app_id, min(CAST(mail_dt AS TIMESTAMP)) AS mail_dt
  FROM office_actions WHERE app_id IS NOT NULL GROUP BY ifw_number),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY mail_dt ASC NULLS LAST, ifw_number) AS no,
         count(*) OVER (PARTITION BY app_id) AS latest FROM letter),
item AS (
  SELECT DISTINCT ifw_number, action_type, claim_numbers,
         unnest(string_split(regexp_replace(claim_numbers, '\s', '', 'g'), ',')) AS item
  FROM rejections
  WHERE regexp_full_match(claim_numbers,
    '\s*0*[1-9]\d{0,3}\s*(-\s*0*[1-9]\d{0,3}\s*)?(,\s*0*[1-9]\d{0,3}\s*(-\s*0*[1-9]\d{0,3}\s*)?)*')),
span AS (
  SELECT *, CAST(split_part(item, '-', 1) AS INT) AS low,
         CAST(string_split(item, '-')[-1] AS INT) AS high FROM item),
fine AS (
  SELECT * FROM span WHERE claim_numbers NOT IN (SELECT claim_numbers FROM span WHERE low > high)),
named AS (
  SELECT DISTINCT ifw_number, action_type, CAST(unnest(range(low, high + 1)) AS INT) AS claim FROM fine)
SELECT app_id, claim, count(DISTINCT ifw_number) AS letters, min(no) AS first_letter_no,
  max(no) AS last_letter_no,
  coalesce(string_agg(DISTINCT action_type, ',' ORDER BY action_type), '') AS grounds,
  CAST(max(no) = max(latest) AS INT) AS standing
FROM named JOIN numbered USING (ifw_number) GROUP BY app_id, claim
"""

ALLOWANCE_CURVE_SQL = """
WITH dated AS (
  SELECT app_id, ifw_number, art_unit, allowed_claims, CAST(mail_dt AS TIMESTAMP) AS mailed
  FROM office_actions WHERE app_id IS NOT NULL AND mail_dt IS NOT NULL),
unit AS (
  SELECT app_id, art_unit FROM dated
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY mailed, ifw_number) = 1),
span AS (
  SELECT app_id, min(mailed) AS first, min(mailed) FILTER (allowed_claims = 1) AS allowed_at, max(mailed) AS last
  FROM dated GROUP BY app_id),
ends AS (
  SELECT art_unit, (epoch_us(coalesce(allowed_at, last)) - epoch_us(first)) // 86400000000 AS day,
         allowed_at IS NOT NULL AS allowed FROM span JOIN unit USING (app_id)),
days AS (
  SELECT art_unit, day, count(*) AS ended, count(*) FILTER (allowed) AS allowed
  FROM ends GROUP BY art_unit, day),
risk AS (
  SELECT *, sum(ended) OVER (PARTITION BY art_unit ORDER BY day DESC) AS at_risk FROM days)
SELECT art_unit, CAST(day AS BIGINT) AS day, CAST(at_risk AS BIGINT) AS at_risk, allowed,
  1 - product(1 - allowed / at_risk) OVER (PARTITION BY art_unit ORDER BY day) AS allowed_share
FROM risk WHERE allowed > 0
"""
