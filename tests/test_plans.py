"""Physical-plan checks: built-in expressions only (no Python UDFs) and no
cartesian or nested-loop joins, with filters and column pruning at the scans."""

import pytest

from casefile.plans import evaluation, modeling, prosecution, search_logs

JOBS = {
    "application_table": prosecution.build_application_table,
    "input_checks": prosecution.input_checks,
    "rejected_actions": prosecution.rejected_actions,
    "earliest_action": prosecution.earliest_action,
    "evaluation_table": evaluation.evaluation_table,
    "roc_curve": evaluation.roc_curve,
    "curve_area": evaluation.curve_area,
    "precision_recall_curve": evaluation.precision_recall_curve,
    "roc_auc_binned": evaluation.roc_auc_binned,
    "leaderboard_from_predictions": evaluation.leaderboard_from_predictions,
    "search_summary": search_logs.search_summary,
    "top_candidates": search_logs.top_candidates,
    "split_frame": modeling.split_frame,
    "class_balance": modeling.class_balance,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_udf_or_cross_join(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(prosecution.build_application_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(app_id)]" in plan
    assert "header_missing" not in plan and "claim_numbers" not in plan
    citations_scan = [line for line in plan.splitlines() if "citations.parquet" in line]
    assert citations_scan and all("ReadSchema: struct<app_id:string>" in line
                                  for line in citations_scan)
