"""Plans read only the columns they need and push filters into the scans."""

from __future__ import annotations

import os

from gradeflow.plans import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_push_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = physical(jobs.grade_distribution(spark, folder))
    assert "ReadSchema: struct<grading_group:string>" in plan
    plan = physical(jobs.school_pass_rate(spark, folder))
    assert "PushedFilters: [IsNotNull(school_id)]" in plan
    assert "ReadSchema: struct<score:double,school_id:string>" in plan


def test_no_python_in_report_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.avg_score_by_school, jobs.top_students_per_school, jobs.dq_score_range):
        plan = physical(job(spark, folder))
        assert "EvalPython" not in plan and "MapInPandas" not in plan
