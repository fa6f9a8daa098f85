"""One entry per query: each takes a SparkSession and the folder holding the
input tables and returns a DataFrame.

Reports and checks read Silver, dimensions and facts as stored for this input and
build what they need when it is not there yet. Pipeline stages, sinks, incremental loads and
streams write when called and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.domain import (DEFAULT_AS_OF, ENTITIES, LEVEL_ID, LINEAGE, REQUIRED_COLUMN,
                              STACKED_COLUMNS)
from gradeflow.operators import cleaning, quality, reports
from gradeflow.plans.layers import gold_layers, layers
from gradeflow.sources.tables import read_entity


# Reports -------------------------------------------------------------------

def avg_score_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score per school name (schools sharing a name merge), highest first."""
    g = gold_layers(spark, source_dir)
    return reports.avg_score_by_school(g.results, g.dim("dim_school"))


def grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows per grading group, the unmatched level as its own group."""
    return reports.grade_distribution(gold_layers(spark, source_dir).results)


def top_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten students (id and name spelling) with the highest mean score."""
    g = gold_layers(spark, source_dir)
    return reports.top_students(g.results, g.dim("dim_student"))


def teacher_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score per teacher name over every assignment row, highest first."""
    g = gold_layers(spark, source_dir)
    return reports.teacher_effectiveness(g.results, g.dim("dim_teacher"))


def school_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of results scoring at least the pass mark per school name."""
    g = gold_layers(spark, source_dir)
    return reports.school_pass_rate(g.results, g.dim("dim_school"))


def test_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of scores per test name, hardest first."""
    g = gold_layers(spark, source_dir)
    return reports.test_difficulty(g.results, g.dim("dim_test"))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score per calendar month of the exam date, in time order."""
    return reports.monthly_trend(gold_layers(spark, source_dir).results)


def school_report_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school id: results, distinct students, mean score and pass rate."""
    g = gold_layers(spark, source_dir)
    return reports.school_report_card(g.results, g.dim("dim_school"))


def school_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results and mean score per school id and exam month."""
    return reports.school_monthly_trend(gold_layers(spark, source_dir).results)


def teacher_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per teacher id: results, mean score and pass rate."""
    return reports.teacher_pass_rate(gold_layers(spark, source_dir).results)


def top_students_per_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best students by mean score within each school."""
    return reports.top_students_per_school(gold_layers(spark, source_dir).results)


def score_percentile_by_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of scores per test."""
    return reports.score_percentile_by_test(gold_layers(spark, source_dir).results)


def student_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's change in mean score between first and last exam day."""
    return reports.student_progress(gold_layers(spark, source_dir).results, DEFAULT_AS_OF)


def municipality_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results and mean score per school, per municipality and in total."""
    g = gold_layers(spark, source_dir)
    return reports.municipality_rollup(g.results, g.dim("dim_school"))


def subject_pass_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate per school and subject."""
    return reports.subject_pass_matrix(gold_layers(spark, source_dir).fact_tests)


def score_outlier_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results more than three sample deviations from their test's mean."""
    return reports.score_outliers(gold_layers(spark, source_dir).results)


# Gold tables ---------------------------------------------------------------

def _dimension(spark: SparkSession, source_dir: str, entity: str, key: str) -> DataFrame:
    from gradeflow.operators.star import dimension
    return dimension(cleaning.silver_entity(read_entity(spark, source_dir, entity), entity),
                     entity, key)


def dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_student: Silver students with a dense surrogate student_key."""
    return _dimension(spark, source_dir, "students", "student_key")


def dim_teacher(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_teacher: Silver teaching assignments with a dense teacher_key."""
    return _dimension(spark, source_dir, "teachers", "teacher_key")


def dim_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_school: Silver schools with a dense school_key."""
    return _dimension(spark, source_dir, "schools", "school_key")


def dim_grading_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_grading_group: Silver grading bands with a dense grading_group_key."""
    return _dimension(spark, source_dir, "grading_groups", "grading_group_key")


def dim_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_test: Silver test details keyed by test_id with a dense test_key."""
    from gradeflow.operators.star import dim_test as build
    return build(cleaning.silver_entity(read_entity(spark, source_dir, "test_details"),
                                        "test_details"))


def fact_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_tests: Silver tests with their details and band key, numbered densely."""
    return gold_layers(spark, source_dir).fact_tests


def fact_test_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_test_results: natural ids, dimension keys, exam date and score per fact row."""
    return gold_layers(spark, source_dir).fact


# Cleaning ------------------------------------------------------------------

def required_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every input row with whether its required id is present."""
    return cleaning.required_split(layers(spark, source_dir).raw)


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct test data tuples with the earliest arrival's lineage and copy count."""
    tests = read_entity(spark, source_dir, "tests")
    return cleaning.dedupe(tests, copies="copies", rows=tests.count())


def schema_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each entity, whether each column its rules and joins need is present."""
    rows = cleaning.schema_guard(layers(spark, source_dir).raw)
    return spark.createDataFrame(rows, "entity string, column_name string, present boolean")


# Quality -------------------------------------------------------------------

def _checked(spark: SparkSession, source_dir: str):
    g = gold_layers(spark, source_dir)
    return g, quality.check_all(g.silver, g.fact_tests, DEFAULT_AS_OF, g.failing_results)


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null values in the key columns the completeness rule checks."""
    return quality.null_counts(gold_layers(spark, source_dir).silver)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id values held by two or more Silver rows."""
    return quality.repeated_ids(gold_layers(spark, source_dir).silver)


def dq_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teaching assignments whose composite key has a null part or repeats."""
    return quality.composite_key_failures(
        cleaning.silver_entity(read_entity(spark, source_dir, "teachers"), "teachers"))


def dq_valid_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assessment date texts that are missing, unparseable or in the future."""
    raw = read_entity(spark, source_dir, "tests")
    tests = cleaning.silver_entity(raw, "tests", raw.count())
    return quality.invalid_dates(tests, as_of=DEFAULT_AS_OF)


def dq_score_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows whose score is missing or outside its level's band."""
    g = gold_layers(spark, source_dir)
    return quality.score_range_failures(g.results, g.silver["grading_groups"])


def dq_global_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores outside the overall range of the bands the results use."""
    g = gold_layers(spark, source_dir)
    return quality.global_range(g.results, g.silver["grading_groups"])


def level_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results outside their filed level's band, by the level whose band fits the score."""
    g = gold_layers(spark, source_dir)
    return quality.level_disagreement(g.results, g.silver["grading_groups"])


def dq_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and repeated surrogate keys in every Gold table."""
    g = gold_layers(spark, source_dir)
    t = g.star.tables()
    keys = {"dim_student": "student_key", "dim_teacher": "teacher_key", "dim_school": "school_key",
            "dim_grading_group": "grading_group_key", "dim_test": "test_key",
            "fact_tests": "fact_test_key", "fact_test_results": "test_result_key"}
    return quality.primary_key_report({n: (t[n], k) for n, k in keys.items()})


def dq_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows whose natural id is missing from its dimension."""
    g = gold_layers(spark, source_dir)
    d = g.dims
    return quality.foreign_key_report(g.results, [
        ("student_id", d["dim_student"], "student_id"),
        ("teacher_id", d["dim_teacher"], "teacher_id"),
        ("school_id", d["dim_school"], "school_id"),
        ("test_id", d["dim_test"], "test_id"),
        (LEVEL_ID, d["dim_grading_group"], LEVEL_ID)])


# Workbook sheets -----------------------------------------------------------

def _sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    from gradeflow.sources.tables import read_table
    return read_table(spark, source_dir, "sheet_rows")


def workbook_all_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet's data cells by workbook, sheet, row and header position."""
    from gradeflow.sources import workbooks
    return workbooks.all_sheet_cells(_sheet_rows(spark, source_dir))


def workbook_first_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first sheet's cells with lightly cleaned header names."""
    from gradeflow.sources import workbooks
    return workbooks.first_sheet_cells(_sheet_rows(spark, source_dir))


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard column names of every sheet header and their collisions."""
    from gradeflow.sources import workbooks
    return workbooks.header_names(_sheet_rows(spark, source_dir))


def route_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sheet's entity by name alias and whether the workbook uses it."""
    from gradeflow.sources import workbooks
    return workbooks.route_sheets(_sheet_rows(spark, source_dir))


def sheet_tests_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed test rows from every workbook's used test sheet."""
    from gradeflow.sources import workbooks
    return workbooks.extract_tests(_sheet_rows(spark, source_dir))


# History and arrivals ------------------------------------------------------

def resume_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each earlier run, the last stage done and the stage to restart from."""
    from gradeflow.operators import history
    from gradeflow.sources.tables import read_table
    return history.resume_points(read_table(spark, source_dir, "run_log"))


def run_history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stage: runs that reached it, succeeded, failed, were retried or skipped."""
    from gradeflow.operators import history
    from gradeflow.sources.tables import read_table
    return history.run_history(read_table(spark, source_dir, "run_log"))


def changed_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upload listings where a workbook is new or changed."""
    from gradeflow.operators import history
    from gradeflow.sources.tables import read_table
    return history.changed_files(read_table(spark, source_dir, "file_manifest"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and arrival month: rows, rows over 30 days late, largest delay."""
    from gradeflow.operators import history
    return history.late_arrivals(read_entity(spark, source_dir, "tests"))


def resent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test results delivered in two or more workbooks."""
    from gradeflow.operators import history
    return history.resent_rows(read_entity(spark, source_dir, "tests"))


def orphan_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids used by Silver tests that match no row of their entity."""
    s = gold_layers(spark, source_dir).silver
    return quality.orphan_ids(s["tests"], [
        ("student_id", s["students"], "student_id"), ("teacher_id", s["teachers"], "teacher_id"),
        ("school_id", s["schools"], "school_id"),
        ("assessment_type", s["test_details"], "assessment_type"),
        (LEVEL_ID, s["grading_groups"], LEVEL_ID)])


def student_id_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test student ids that miss a match only by case or surrounding space."""
    s = gold_layers(spark, source_dir).silver
    return quality.id_variants(s["tests"], s["students"])


def teacher_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per teacher: assignments, schools, results and distinct students."""
    g = gold_layers(spark, source_dir)
    return reports.teacher_load(g.silver["teachers"], g.results)


# Pipeline stages and sinks -------------------------------------------------
# Each job writes into a fresh folder under the session's shared checkpoint
# folder and returns what it wrote, read back.

def _run(spark: SparkSession, purpose: str):
    import uuid

    from gradeflow.plans import stages, storage
    folders = stages.Folders(storage.fresh_dir(spark, purpose))
    return folders, storage.AuditLog(spark, folders.audit), str(uuid.uuid4())


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load new or changed workbooks into Bronze and count rows per sheet."""
    from gradeflow.plans import stages
    from gradeflow.sources.tables import read_optional, read_table, table_path
    folders, audit, run_id = _run(spark, "bronze")
    manifest = read_optional(spark, table_path(source_dir, "file_manifest"))
    return stages.bronze_stage(spark, read_table(spark, source_dir, "sheet_rows"), folders, run_id,
                               audit, manifest)


def silver_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver, quarantine rejects, audit; rows in, rejected and kept per entity."""
    from gradeflow.plans import stages
    folders, audit, run_id = _run(spark, "silver")
    return stages.silver_stage(spark, layers(spark, source_dir).raw, folders, run_id, audit)


def workbook_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six Silver entities built from the raw sheets of all workbooks, stacked by column name."""
    from gradeflow.plans import stages
    from gradeflow.sources.tables import read_table
    folders, audit, run_id = _run(spark, "workbooks")
    stages.bronze_stage(spark, read_table(spark, source_dir, "sheet_rows"), folders, run_id, audit)
    silver = stages.workbook_silver_stage(spark, folders, run_id, audit)
    parts = [df.drop(*LINEAGE).withColumn("entity", F.lit(e)) for e, df in silver.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select("entity", *STACKED_COLUMNS)


def workbook_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value in every stored version of the uploaded workbook files."""
    from gradeflow.plans import uploads
    from gradeflow.sources import xlsx
    from gradeflow.sources.tables import read_table
    _, audit, run_id = _run(spark, "decoding")
    return xlsx.cell_rows(uploads.decode_all(spark, read_table(spark, source_dir, "workbook_files"), run_id, audit))


def upload_folder_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring Bronze in step with the upload folder's listings; the sheets it holds then."""
    from gradeflow.plans import uploads
    from gradeflow.sources.tables import read_table
    folders, audit, run_id = _run(spark, "uploads")
    files, manifest = (read_table(spark, source_dir, t) for t in ("workbook_files", "file_manifest"))
    uploads.load_uploads(spark, files, manifest, folders, run_id, audit)
    return uploads.held_sheets(spark, folders)


def upload_to_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the upload folder's workbooks through all stages to a report card of their schools."""
    from gradeflow.plans import uploads
    from gradeflow.sources.tables import read_table
    folders, audit, run_id = _run(spark, "uploads")
    files, manifest = (read_table(spark, source_dir, t) for t in ("workbook_files", "file_manifest"))
    return uploads.report_uploads(spark, files, manifest, folders, run_id, audit)


def workbook_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook and entity: rows delivered, rejected, repeated, kept, and failing a quality rule."""
    from gradeflow.operators import history
    g = gold_layers(spark, source_dir)
    failing = {c.dataset: c.frame.filter(c.any_failed()) for c in quality.check_silver(g.silver, DEFAULT_AS_OF)}
    return reduce(DataFrame.unionByName, [
        history.reconcile(g.raw[e], cleaning.invalid_flag(g.raw[e], REQUIRED_COLUMN[e]), g.silver[e], failing.get(e), e)
        for e in ENTITIES])


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the quality rules, quarantine failing rows, store verdicts per dataset."""
    from gradeflow.plans import stages
    folders, audit, run_id = _run(spark, "quality")
    g = gold_layers(spark, source_dir)
    return stages.quality_stage(spark, g.silver, lambda: g.fact_tests, folders, run_id, audit, DEFAULT_AS_OF,
                                g.failing_results)


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the star schema; rows per Gold table."""
    from gradeflow.plans import stages
    folders, audit, run_id = _run(spark, "gold")
    return stages.gold_stage(spark, gold_layers(spark, source_dir).silver, folders, run_id, audit)


def full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages under one run id and return that run's audit rows."""
    from gradeflow.plans import stages
    folders, _, run_id = _run(spark, "run")
    stages.run_pipeline(spark, source_dir, folders.root, run_id, DEFAULT_AS_OF)
    return stages.run_audit(spark, folders.root, run_id)


def gold_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the result fact by exam month, load by load; the months that each quarter's arrivals changed."""
    from gradeflow.plans import fact_store
    folders, audit, run_id = _run(spark, "fact")
    tables = layers(spark, source_dir, ("tests", "test_details", "grading_groups")).raw
    return fact_store.load_quarters(fact_store.FactStore(spark, folders.gold("results_by_month")), tables, run_id, audit)


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the Gold tables in schema gold, read each back by its qualified name, then audit."""
    from gradeflow.domain import GOLD_TABLES
    from gradeflow.plans import storage
    folders, audit, run_id = _run(spark, "publish")
    storage.publish(gold_layers(spark, source_dir).star.tables(), f"{folders.root}/gold", "gold")
    rows = [(t, spark.table(f"gold.{t}").count(), spark.table(f"gold.{t}").columns)
            for t in GOLD_TABLES]
    audit.record(run_id, "gold_materialization", "SUCCESS", sum(r[1] for r in rows))
    return spark.createDataFrame(rows, "table_name string, row_count long, column_names array<string>")


def quarantine_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the run's quarantine outputs; rows read back per output with rows."""
    from gradeflow.plans import stages, storage
    folders, _, run_id = _run(spark, "quarantine")
    g, checked = _checked(spark, source_dir)
    written = [("invalid_records", storage.write_run_output(cleaning.quarantine_union(g.raw), folders.quarantine,
                                                            run_id, "invalid_records"))]
    written += [(f"{c.dataset}_dq_failed", stages.quarantine_failing(c, folders, run_id)[1])
                for c in checked if c.rules]
    return spark.createDataFrame([w for w in written if w[1] > 0], "name string, rows_written long")


def write_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy sheet rows to a target twice; the second call finds it complete."""
    from gradeflow.plans import storage
    from gradeflow.sources.tables import read_table
    target = storage.fresh_dir(spark, "copy") + "/sheet_rows"
    rows = read_table(spark, source_dir, "sheet_rows")
    calls = []
    for call in (1, 2):
        action = storage.write_if_absent(rows, target)
        calls.append((call, action, spark.read.parquet(target).count()))
    return spark.createDataFrame(calls, "call long, action string, rows_in_target long")


def quarantine_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of all entities stacked by column name, written to quarantine."""
    from gradeflow.plans import storage
    folders, _, run_id = _run(spark, "quarantine")
    stacked = cleaning.quarantine_union(layers(spark, source_dir).raw)
    storage.write_run_output(stacked, folders.quarantine, run_id, "invalid_records")
    return stacked


def dq_failed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failing Silver or fact row with the names of the rules it fails."""
    from gradeflow.plans import stages
    folders, _, run_id = _run(spark, "quality")
    _, checked = _checked(spark, source_dir)
    parts = [stages.quarantine_failing(c, folders, run_id)[0].select(
        F.lit(c.dataset).alias("dataset"), *LINEAGE, F.col(quality.FAILED_RULES).alias("rules"))
        for c in checked if c.rules]
    return reduce(DataFrame.unionByName, parts)


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and failed rows per dataset and check, appended to the audit table."""
    _, audit, run_id = _run(spark, "quality")
    g = gold_layers(spark, source_dir)
    report = quality.check_report(quality.check_all(g.silver, g.results, DEFAULT_AS_OF))
    audit.record_frame(report, run_id, audit.quality_path)
    return spark.read.parquet(audit.quality_path).drop("run_id", "created_at")


def dq_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts per stage, entity, rule and column, appended to the audit."""
    _, audit, run_id = _run(spark, "quality")
    g, checked = _checked(spark, source_dir)
    report = quality.violations(checked, cleaning.rejected_rows(g.raw))
    audit.record_frame(report, run_id, audit.violations_path)
    return spark.read.parquet(audit.violations_path).drop("run_id", "created_at")


def student_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current student table: one row per id, the latest arrival's name."""
    from gradeflow.plans import incremental, storage
    root = storage.fresh_dir(spark, "students")
    return incremental.upsert_students(spark, read_entity(spark, source_dir, "students"), root)


def student_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each student's name with the time it was valid."""
    from gradeflow.plans import incremental, storage
    root = storage.fresh_dir(spark, "student-history")
    return incremental.update_name_history(spark, read_entity(spark, source_dir, "students"), root)


def results_with_past_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result with the student's name as it was on the exam day."""
    from gradeflow.operators import asof, history
    names = history.name_versions(history.name_arrivals(read_entity(spark, source_dir, "students")))
    return asof.results_with_past_names(gold_layers(spark, source_dir).results, names).select(
        "student_id", "test_id", "exam_date", "score", "version", "student_name")


def tests_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tests appended batch by batch behind a loaded_at watermark."""
    from gradeflow.plans import incremental, storage
    appender = incremental.TestsAppender(spark, storage.fresh_dir(spark, "tests"))
    tests = read_entity(spark, source_dir, "tests")
    appender.load(tests)
    appender.load(tests)
    return appender.table()


# Streams -------------------------------------------------------------------

def stream_tests_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tests read as a stream, checked, split into Silver and quarantine."""
    from gradeflow.plans import storage
    from gradeflow.streaming import tests_stream
    root = storage.fresh_dir(spark, "stream-ingest")
    tests_stream.ingest_tests(spark, source_dir, root, DEFAULT_AS_OF)
    return tests_stream.ingested_flags(spark, root)


def stream_school_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-school totals kept by a streaming aggregation."""
    from gradeflow.plans import storage
    from gradeflow.streaming import tests_stream
    root = storage.fresh_dir(spark, "stream-totals")
    tests_stream.running_school_totals(spark, source_dir, root)
    return tests_stream.current_totals(spark, root)


def stream_exam_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results per exam day from a stream; rows over 30 days late are dropped."""
    from gradeflow.plans import storage
    from gradeflow.streaming import tests_stream
    root = storage.fresh_dir(spark, "stream-days")
    tests_stream.exam_day_counts(spark, source_dir, root)
    return tests_stream.current_day_counts(spark, root)


def stream_fail_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for students who fail three times in a row, raised by a stream of results."""
    from gradeflow.plans import storage
    from gradeflow.streaming import fail_alerts
    root = storage.fresh_dir(spark, "stream-alerts")
    fail_alerts.raise_fail_alerts(spark, source_dir, root)
    return fail_alerts.raised_alerts(spark, root)


# Estimates, components and models -----------------------------------------

def approx_distinct_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct students per school."""
    from gradeflow.operators import insights
    return insights.approx_distinct_students(gold_layers(spark, source_dir).results)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of scores per test."""
    from gradeflow.operators import insights
    return insights.approx_score_quartiles(gold_layers(spark, source_dir).results)


def approx_heavy_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools holding at least five percent of results, from a frequent-items summary."""
    from gradeflow.operators import insights
    return insights.heavy_schools(gold_layers(spark, source_dir).results)


def teacher_school_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of schools linked by shared teachers."""
    from gradeflow.operators import insights
    teachers = cleaning.silver_entity(read_entity(spark, source_dir, "teachers"), "teachers")
    return insights.school_components(teachers)


def pass_risk_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each student's 2024 mean score passes, learned from history."""
    from gradeflow.operators import insights
    return insights.pass_risk(gold_layers(spark, source_dir).results)


def at_risk_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each student at half-yearly cutoffs, and whether they failed afterwards."""
    from gradeflow.operators import training_set
    tests = read_entity(spark, source_dir, "tests")
    return training_set.at_risk_training_set(cleaning.dedupe(tests, rows=tests.count()))


def test_difficulty_irt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test difficulty from a Rasch model fitted jointly with student ability."""
    from gradeflow.operators import insights
    tests, _ = insights.rasch_fit(gold_layers(spark, source_dir).results)
    return tests
