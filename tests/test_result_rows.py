"""Results stored without surrogate keys against the fact that has them, and what reports build."""

from __future__ import annotations

import os

import pytest

from gradeflow.operators.star import RESULT_COLUMNS
from gradeflow.plans import jobs, layers
from tests.conftest import as_bag


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_results_are_the_stored_fact_without_keys(spark, data_dir, name):
    g = layers.gold_layers(spark, os.path.join(data_dir, name))
    assert as_bag(g.results.collect()) == as_bag(g.fact.select(*RESULT_COLUMNS).collect())


@pytest.mark.parametrize("job", [
    jobs.school_pass_rate, jobs.student_progress, jobs.level_disagreement, jobs.approx_distinct_students,
    jobs.results_with_past_names, jobs.dq_report, jobs.pass_risk_prediction, jobs.test_difficulty_irt])
def test_reports_do_not_build_the_facts(spark, data_dir, monkeypatch, job):
    def refuse(*args):
        raise AssertionError("the facts were built")

    monkeypatch.setattr(layers, "write_facts", refuse)
    # Builds are kept by code version: under a new one nothing is there yet.
    monkeypatch.setattr(layers, "code_version", lambda: f"test-{job.__name__}")
    assert job(spark, os.path.join(data_dir, "sf0.01")).columns


def test_checks_look_up_keys_for_failing_rows_only(spark, data_dir, monkeypatch):
    def refuse(*args):
        raise AssertionError("the keys of all results were looked up")

    monkeypatch.setattr(layers, "write_keyed_results", refuse)
    monkeypatch.setattr(layers, "code_version", lambda: "test-checks")
    failed = {r["dataset"]: r["failed_records"] for r in jobs.quality_checks(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert failed["fact_test_results"] > 0


def test_repeated_ids_leave_tests_alone(spark, data_dir, monkeypatch):
    stored, write = [], layers.write_silver
    monkeypatch.setattr(layers, "write_silver", lambda s, raw, root: stored.extend(raw) or write(s, raw, root))
    monkeypatch.setattr(layers, "code_version", lambda: "test-ids")
    assert jobs.dq_unique(spark, os.path.join(data_dir, "sf0.001")).columns
    assert sorted(stored) == ["grading_groups", "schools", "students", "test_details"]
