import pytest

from casefile.plans import prosecution, prosecution_sql as sql
from oracle import assert_matches

JOBS = [
    ("application_table", prosecution.build_application_table, sql.APPLICATION_TABLE_SQL),
    ("application_table_rejection_rows",
     lambda s, d: prosecution.build_application_table(s, d, count_rows=True),
     sql.APPLICATION_TABLE_REJECTION_ROWS_SQL),
    ("rejection_rollup_presence", prosecution.rejection_rollup_presence,
     sql.REJECTION_ROLLUP_PRESENCE_SQL),
    ("rejection_rollup_count", prosecution.rejection_rollup_count, sql.REJECTION_ROLLUP_COUNT_SQL),
    ("citation_counts", prosecution.citation_counts, sql.CITATION_COUNTS_SQL),
    ("code_indicators", prosecution.code_indicators, sql.CODE_INDICATORS_SQL),
    ("document_type_counts", prosecution.document_type_counts, sql.DOCUMENT_TYPE_COUNTS_SQL),
    ("earliest_action", prosecution.earliest_action, sql.EARLIEST_ACTION_SQL),
    ("prosecution_span", prosecution.prosecution_span, sql.PROSECUTION_SPAN_SQL),
    ("rejected_actions", prosecution.rejected_actions, sql.REJECTED_ACTIONS_SQL),
    ("attach_rejections", prosecution.attach_rejections, sql.ATTACH_REJECTIONS_SQL),
    ("attach_citations", prosecution.attach_citations, sql.ATTACH_CITATIONS_SQL),
    ("application_rollup", prosecution.application_rollup, sql.APPLICATION_ROLLUP_SQL),
    ("load_actions", prosecution.load_actions, sql.LOAD_ACTIONS_SQL),
    ("load_rejections", prosecution.load_rejections, sql.LOAD_REJECTIONS_SQL),
    ("load_citations", prosecution.load_citations, sql.LOAD_CITATIONS_SQL),
    ("input_checks", prosecution.input_checks, sql.INPUT_CHECKS_SQL),
    ("preview", prosecution.preview, sql.PREVIEW_SQL),
    ("history_at_letter", prosecution.history_at_letter, sql.HISTORY_AT_LETTER_SQL),
    ("art_unit_outcomes", prosecution.art_unit_outcomes, sql.ART_UNIT_OUTCOMES_SQL),
    ("document_code_features", prosecution.document_code_features,
     sql.DOCUMENT_CODE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,query", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, query)


def _raw_actions(spark, rows):
    from casefile.sources import schemas
    names = [f.name for f in schemas.OFFICE_ACTIONS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.OFFICE_ACTIONS)


def test_bad_mail_dates_fail_the_load_and_are_counted(spark):
    from casefile.operators import history
    from casefile.sources import readers
    # Made-up letters; two carry deliberately malformed mail dates.
    rows = [{"app_id": "a1", "ifw_number": "I1", "mail_dt": "2020-01-01"},
            {"app_id": "a1", "ifw_number": "I2", "mail_dt": "2020-01-01 10:00:00"},
            {"app_id": "a2", "ifw_number": "I3", "mail_dt": "2020-02-30"},
            {"app_id": "a2", "ifw_number": "I4", "mail_dt": "soon"},
            {"app_id": None, "ifw_number": "I5", "mail_dt": None}]
    raw = _raw_actions(spark, rows)
    with pytest.raises(Exception, match="not a date"):
        readers.prepare_actions(raw).collect()
    good = readers.prepare_actions(raw.where("ifw_number IN ('I1', 'I2', 'I5')")).collect()
    assert [r.mail_dt.hour if r.mail_dt else None for r in good] == [0, 10, None]
    assert "header_missing" not in readers.prepare_actions(raw).columns
    empty = spark.createDataFrame([], "app_id string, ifw_number string, action_type string")
    checks = {(r.table_name, r.check_name): r.bad_rows for r in history.input_checks(
        raw, empty, empty.select("app_id")).collect()}
    assert checks[("office_actions", "bad_mail_dt")] == 2
    assert checks[("office_actions", "null_app_id")] == 1
    assert checks[("office_actions", "null_mail_dt")] == 1
    assert checks[("rejections", "orphan")] == 0 and len(checks) == 10


def test_edge_history(spark):
    from casefile.operators import history
    from casefile.sources import readers
    # Made-up letters: a date tie, a null date sorting last, two hours across midnight.
    rows = [
        {"app_id": "app1", "ifw_number": "I1", "document_cd": "CTNF", "mail_dt": "2015-01-10",
         "art_unit": "1611", "allowed_claims": 0, "cite103_max": 2},
        {"app_id": "app1", "ifw_number": "I2", "document_cd": "CTFR", "mail_dt": "2015-07-01",
         "art_unit": "1612", "allowed_claims": 1, "cite103_max": 3},
        {"app_id": "app2", "ifw_number": "I4", "document_cd": "CTNF", "mail_dt": "2016-03-01",
         "art_unit": "2122", "allowed_claims": 0},
        {"app_id": "app2", "ifw_number": "I3", "document_cd": "CTNF", "mail_dt": "2016-03-01",
         "art_unit": "2121", "allowed_claims": 0},
        {"app_id": "app3", "ifw_number": "I5", "document_cd": "CTNF", "mail_dt": None,
         "art_unit": "3600", "allowed_claims": 0, "cite103_max": 1},
        {"app_id": "app3", "ifw_number": "I6", "document_cd": "CTFR",
         "mail_dt": "2017-01-01 23:00:00", "art_unit": "3621", "allowed_claims": 0},
        {"app_id": "app3", "ifw_number": "I7", "document_cd": "CTFR",
         "mail_dt": "2017-01-02 01:00:00", "art_unit": "3622", "allowed_claims": 0},
        {"app_id": None, "ifw_number": "I9", "document_cd": "CTNF", "mail_dt": "2017-05-05",
         "allowed_claims": 1},
    ]
    actions = readers.prepare_actions(_raw_actions(spark, rows))
    rejections = spark.createDataFrame(
        [("I1", "103", 0, 0), ("I1", "103", 0, 0), ("I1", "102", 0, 0), ("I2", "103", 0, 0),
         ("I2", "101", 1, 0), ("I5", None, 0, 1), ("I99", "102", 1, 1), (None, "103", 0, 0)],
        "ifw_number string, action_type string, alice_in int, bilski_in int")
    citations = spark.createDataFrame([("app1",), ("app1",), ("app1",), ("app3",), ("app9",),
                                       (None,)], "app_id string")
    table = {r.app_id: r for r in history.application_table(
        actions, rejections, citations).collect()}
    assert set(table) == {"app1", "app2", "app3"}
    a1, a2, a3 = table["app1"], table["app2"], table["app3"]
    assert (a1.art_unit, a1.rejection_count, a1.is_103, a1.citation_count,
            a1.prosecution_days, a1.alice_in, a1.cite103_max) == ("1611", 5, 2, 3, 172, 1, 5)
    assert (a2.art_unit, a2.cite103_max, a2.CTNF_count, a2.prosecution_days) == ("2121", 0, 2, 0)
    assert (a3.art_unit, a3.bilski_in, a3.rejection_count, a3.prosecution_days,
            a3.CTFR_count) == ("3621", 1, 0, 0, 2)
    counted = {r.app_id: r for r in history.application_table(
        actions, rejections, citations, count_rows=True).collect()}
    assert counted["app1"].is_103 == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enriching_joins_keep_every_letter(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    letters = prosecution.load_actions(spark, data_dir).count()
    assert prosecution.attach_rejections(spark, data_dir).count() == letters
    assert prosecution.attach_citations(spark, data_dir).count() == letters
