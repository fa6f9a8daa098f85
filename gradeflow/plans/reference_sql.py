"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a self-contained statement over the raw tables registered as
views under their own names. The tests run them in DuckDB and compare the
results with the Spark jobs. Queries whose output depends on surrogate-key
assignment or on an estimate have no constant here.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    """Round half away from zero on the shortest decimal form of the double, as Spark does."""
    return f"CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
         "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")

# Silver entity rows and the result fact without surrogate keys.
SILVER_AND_FACT_CTES = f"""
s_tests AS (
  SELECT DISTINCT student_id, teacher_id, school_id, assessment_type, assessement_level_id,
         assessment_date, {_nan('standard_score')} AS standard_score
  FROM tests),
s_students AS (SELECT DISTINCT student_id, student_name FROM students WHERE student_id IS NOT NULL),
s_teachers AS (
  SELECT DISTINCT teacher_id, teacher_name, school_id, school_year, course_name, course_no
  FROM teachers WHERE teacher_id IS NOT NULL),
s_schools AS (
  SELECT DISTINCT school_id, school_name, municipality FROM schools WHERE school_id IS NOT NULL),
s_groups AS (
  SELECT DISTINCT assessement_level_id, grading_group, {_nan('score_min')} AS score_min,
         {_nan('score_max')} AS score_max
  FROM grading_groups WHERE assessement_level_id IS NOT NULL),
s_details AS (
  SELECT DISTINCT assessment_type, test_name, subject FROM test_details
  WHERE assessment_type IS NOT NULL),
ft AS (
  SELECT t.*, d.test_name, d.subject, g.grading_group
  FROM s_tests t
  LEFT JOIN s_details d ON t.assessment_type = d.assessment_type
  LEFT JOIN s_groups g ON t.assessement_level_id = g.assessement_level_id),
f AS (
  SELECT ft.*, assessment_type AS test_id, standard_score AS score,
         {_DATE.format(c='assessment_date')} AS exam_date
  FROM ft),
bands AS (
  SELECT assessement_level_id, MAX(score_min) AS lo, MIN(score_max) AS hi
  FROM s_groups GROUP BY assessement_level_id)
"""


def _with(body: str) -> str:
    return "WITH " + SILVER_AND_FACT_CTES + body


def _pass_rate(score: str = "score") -> str:
    return _r2(f"100.0::DOUBLE * COUNT_IF(COALESCE({score} >= 55, FALSE)) / COUNT(*)")


SCHOOL_REPORT_CARD = _with(f"""
, per AS (
  SELECT school_id, COUNT(*) AS results, COUNT(DISTINCT student_id) AS students,
         {_r2('AVG(score)')} AS avg_score, {_pass_rate()} AS pass_rate_percent
  FROM f WHERE school_id IS NOT NULL GROUP BY school_id),
names AS (SELECT school_id, MIN(school_name) AS school_name FROM s_schools GROUP BY school_id)
SELECT per.school_id, names.school_name, results, students, avg_score, pass_rate_percent
FROM per LEFT JOIN names ON per.school_id = names.school_id""")

SCHOOL_MONTHLY_TREND = _with(f"""
SELECT school_id, CAST(date_trunc('month', exam_date) AS DATE) AS exam_month, COUNT(*) AS results,
       {_r2('AVG(score)')} AS avg_score
FROM f WHERE school_id IS NOT NULL AND exam_date IS NOT NULL GROUP BY 1, 2""")

TEACHER_PASS_RATE = _with(f"""
SELECT teacher_id, COUNT(*) AS results, {_r2('AVG(score)')} AS avg_score,
       {_pass_rate()} AS pass_rate_percent
FROM f WHERE teacher_id IS NOT NULL GROUP BY teacher_id""")

TOP_STUDENTS_PER_SCHOOL = _with(f"""
, m AS (
  SELECT school_id, student_id, {_r2('AVG(score)')} AS avg_score FROM f
  WHERE school_id IS NOT NULL AND student_id IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY school_id ORDER BY avg_score DESC, student_id) AS rank
  FROM m WHERE avg_score IS NOT NULL)
SELECT school_id, student_id, avg_score, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= 3""")

SCORE_PERCENTILE_BY_TEST = _with("""
, r AS (
  SELECT test_id, score, ROW_NUMBER() OVER (PARTITION BY test_id ORDER BY score) AS pos,
         COUNT(*) OVER (PARTITION BY test_id) AS n
  FROM f WHERE test_id IS NOT NULL AND score IS NOT NULL)
SELECT test_id, CAST(MIN(n) AS BIGINT) AS results,
       MIN(CASE WHEN pos = (n + 1) // 2 THEN score END) AS median_score,
       MIN(CASE WHEN pos = (9 * n + 9) // 10 THEN score END) AS p90_score
FROM r GROUP BY test_id""")

STUDENT_PROGRESS = _with(f"""
, d AS (
  SELECT student_id, exam_date, AVG(score) AS m FROM f
  WHERE student_id IS NOT NULL AND score IS NOT NULL AND exam_date <= DATE '2024-06-30'
  GROUP BY 1, 2),
p AS (
  SELECT student_id, MIN(exam_date) AS first_date, MAX(exam_date) AS last_date,
         arg_min(m, exam_date) AS fs, arg_max(m, exam_date) AS ls, COUNT(*) AS days
  FROM d GROUP BY student_id)
SELECT student_id, first_date, last_date, {_r2('fs')} AS first_score, {_r2('ls')} AS last_score,
       {_r2('ls - fs')} AS score_change
FROM p WHERE days >= 2""")

MUNICIPALITY_ROLLUP = _with(f"""
SELECT CASE GROUPING(s.municipality, s.school_name) WHEN 0 THEN 'school' WHEN 1 THEN 'municipality'
            ELSE 'total' END AS level,
       s.municipality, s.school_name, COUNT(*) AS results, {_r2('AVG(f.score)')} AS avg_score
FROM f JOIN s_schools s ON f.school_id = s.school_id
GROUP BY ROLLUP (s.municipality, s.school_name)""")

SUBJECT_PASS_MATRIX = _with(f"""
SELECT school_id, subject, COUNT(*) AS results, {_pass_rate('standard_score')} AS pass_rate_percent
FROM ft WHERE school_id IS NOT NULL GROUP BY 1, 2""")

SCORE_OUTLIER_DETECTION = _with("""
, st AS (
  SELECT test_id, AVG(score) AS mu, STDDEV_SAMP(score) AS sd FROM f
  WHERE test_id IS NOT NULL AND score IS NOT NULL GROUP BY test_id)
SELECT f.test_id, f.student_id, f.exam_date, f.score, (f.score - st.mu) / st.sd AS z
FROM f JOIN st ON f.test_id = st.test_id
WHERE f.score IS NOT NULL AND st.sd > 0 AND ABS((f.score - st.mu) / st.sd) > 3""")

DEDUPE_ROWS = """
SELECT student_id, teacher_id, school_id, assessment_type, assessement_level_id, assessment_date,
       standard_score, source_file, sheet_name, row_number, loaded_at, copies
FROM (
  SELECT * EXCLUDE (standard_score),
         CASE WHEN isnan(standard_score) THEN NULL ELSE standard_score END AS standard_score,
         ROW_NUMBER() OVER w AS rn, COUNT(*) OVER (PARTITION BY student_id, teacher_id, school_id,
           assessment_type, assessement_level_id, assessment_date,
           CASE WHEN isnan(standard_score) THEN NULL ELSE standard_score END) AS copies
  FROM tests
  WINDOW w AS (PARTITION BY student_id, teacher_id, school_id, assessment_type,
               assessement_level_id, assessment_date,
               CASE WHEN isnan(standard_score) THEN NULL ELSE standard_score END
               ORDER BY loaded_at, source_file, sheet_name, row_number))
WHERE rn = 1"""

REQUIRED_SPLIT = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, source_file, sheet_name, row_number, loaded_at, "
    f"{c} IS NOT NULL AS is_valid FROM {e}"
    for e, c in [("students", "student_id"), ("teachers", "teacher_id"), ("schools", "school_id"),
                 ("grading_groups", "assessement_level_id"), ("test_details", "assessment_type")]
) + " UNION ALL SELECT 'tests', source_file, sheet_name, row_number, loaded_at, TRUE FROM tests"

DQ_NOT_NULL = _with("""
SELECT 'schools' AS dataset, 'school_id' AS column_name, COUNT_IF(school_id IS NULL) AS null_rows FROM s_schools
UNION ALL SELECT 'students', 'student_id', COUNT_IF(student_id IS NULL) FROM s_students
UNION ALL SELECT 'grading_groups', 'assessement_level_id', COUNT_IF(assessement_level_id IS NULL) FROM s_groups
UNION ALL SELECT 'test_details', 'assessment_type', COUNT_IF(assessment_type IS NULL) FROM s_details
UNION ALL SELECT 'tests', 'assessment_date', COUNT_IF(assessment_date IS NULL) FROM s_tests""")

DQ_UNIQUE = _with("""
SELECT 'students' AS dataset, student_id AS id_value, COUNT(*) AS row_count FROM s_students GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'schools', school_id, COUNT(*) FROM s_schools GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'grading_groups', assessement_level_id, COUNT(*) FROM s_groups GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'test_details', assessment_type, COUNT(*) FROM s_details GROUP BY 2 HAVING COUNT(*) > 1""")

DQ_COMPOSITE_KEY = _with("""
SELECT teacher_id, school_id, school_year, course_name, course_no,
       CASE WHEN teacher_id IS NULL OR school_id IS NULL OR school_year IS NULL OR course_name IS NULL
                 OR course_no IS NULL THEN 'null_part' ELSE 'repeated' END AS reason,
       COUNT(*) AS row_count
FROM s_teachers GROUP BY 1, 2, 3, 4, 5
HAVING COUNT(*) > 1 OR teacher_id IS NULL OR school_id IS NULL OR school_year IS NULL
       OR course_name IS NULL OR course_no IS NULL""")

DQ_VALID_DATE = _with(f"""
SELECT assessment_date,
       CASE WHEN assessment_date IS NULL THEN 'null'
            WHEN {_DATE.format(c='assessment_date')} IS NULL THEN 'unparseable'
            ELSE 'future' END AS reason,
       COUNT(*) AS rows
FROM s_tests
WHERE assessment_date IS NULL OR {_DATE.format(c='assessment_date')} IS NULL
      OR {_DATE.format(c='assessment_date')} > DATE '2024-06-30'
GROUP BY assessment_date""")

DQ_SCORE_RANGE = _with("""
, r AS (
  SELECT f.assessement_level_id,
         CASE WHEN f.standard_score IS NULL THEN 'null_score'
              WHEN f.standard_score < b.lo THEN 'below'
              WHEN f.standard_score > b.hi THEN 'above' END AS reason
  FROM f LEFT JOIN bands b ON f.assessement_level_id = b.assessement_level_id)
SELECT assessement_level_id, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2""")

DQ_GLOBAL_RANGE = _with("""
, b AS (
  SELECT MIN(score_min) AS lo, MAX(score_max) AS hi FROM s_groups
  WHERE assessement_level_id IN (SELECT assessement_level_id FROM f))
SELECT b.lo, b.hi, (SELECT COUNT(*) FROM f WHERE standard_score < b.lo OR standard_score > b.hi) AS outside
FROM b""")

DQ_FOREIGN_KEY = _with(" UNION ALL ".join(
    f"""SELECT '{fc}' AS column_name, COUNT(*) AS orphan_rows, COUNT(DISTINCT f.{fc}) AS orphan_ids
FROM f WHERE f.{fc} IS NOT NULL AND f.{fc} NOT IN (SELECT {dc} FROM {dim})"""
    for fc, dim, dc in [("student_id", "s_students", "student_id"),
                        ("teacher_id", "s_teachers", "teacher_id"),
                        ("school_id", "s_schools", "school_id"),
                        ("test_id", "s_details", "assessment_type"),
                        ("assessement_level_id", "s_groups", "assessement_level_id")]))


_MARKERS = ", ".join("'" + m + "'" for m in
                     ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
                      "None", "NaN", "nan", "-NaN", "-nan"))


def _value(x: str) -> str:
    return f"CASE WHEN {x} IN ({_MARKERS}) THEN NULL ELSE {x} END"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _sheet_ctes(src: str) -> str:
    """Per-sheet header and last non-blank data row, and the data rows up to it."""
    return SHEET_CTES.replace("FROM sheet_rows", "FROM " + src)


SHEET_CTES = f"""
h AS (SELECT source_file, sheet_index, cells AS header FROM sheet_rows WHERE row_index = 0),
lr AS (
  SELECT source_file, sheet_index,
         MAX(row_index) FILTER (WHERE row_index > 0 AND
             len(list_filter(cells, lambda c: NOT (c IS NULL OR c IN ({_MARKERS})))) > 0) AS last_row
  FROM sheet_rows GROUP BY source_file, sheet_index),
body AS (
  SELECT r.*, h.header FROM sheet_rows r
  JOIN lr ON r.source_file = lr.source_file AND r.sheet_index = lr.sheet_index
  JOIN h ON r.source_file = h.source_file AND r.sheet_index = h.sheet_index
  WHERE r.row_index > 0 AND r.row_index <= lr.last_row),
cells AS (
  SELECT source_file, sheet_index, sheet_name, row_index, header, cells,
         UNNEST(range(len(header))) AS position FROM body)
"""

WORKBOOK_ALL_SHEETS = "WITH " + SHEET_CTES + f"""
SELECT source_file, sheet_index, sheet_name, row_index, CAST(position AS INTEGER) AS position,
       header[position + 1] AS header, {_value('cells[position + 1]')} AS value
FROM cells"""

WORKBOOK_FIRST_SHEET = "WITH " + SHEET_CTES + f"""
SELECT source_file, row_index, CAST(position AS INTEGER) AS position,
       CASE WHEN header[position + 1] IS NULL OR {_strip('header[position + 1]')} = ''
            THEN 'unnamed: ' || CAST(position AS VARCHAR)
            ELSE lower({_strip('header[position + 1]')}) END AS column_name,
       {_value('cells[position + 1]')} AS value
FROM cells WHERE sheet_index = 0"""

NORMALIZE_HEADERS = f"""
WITH hc AS (
  SELECT source_file, sheet_index, UNNEST(range(len(cells))) AS position, cells FROM sheet_rows
  WHERE row_index = 0),
t AS (
  SELECT source_file, sheet_index, position, cells[position + 1] AS raw_header,
         CASE WHEN cells[position + 1] IS NULL OR {_strip('cells[position + 1]')} = ''
              THEN 'Unnamed: ' || CAST(position AS VARCHAR) ELSE cells[position + 1] END AS txt
  FROM hc),
s AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, sheet_index, txt ORDER BY position) - 1 AS occ
  FROM t),
n AS (
  SELECT source_file, sheet_index, CAST(position AS INTEGER) AS position, raw_header,
         replace(lower({_strip("CASE WHEN occ > 0 THEN txt || '.' || CAST(occ AS VARCHAR) ELSE txt END")}),
                 ' ', '_') AS column_name
  FROM s)
SELECT *, COUNT(*) OVER (PARTITION BY source_file, sheet_index, column_name) > 1 AS collides FROM n"""

_ALIASES = ("('student', 'students'), ('students', 'students'), ('teacher', 'teachers'), "
            "('teachers', 'teachers'), ('school', 'schools'), ('schools', 'schools'), "
            "('test', 'tests'), ('tests', 'tests'), ('test details', 'test_details'), "
            "('test_details', 'test_details'), ('grading group', 'grading_groups'), "
            "('grading groups', 'grading_groups'), ('grading_groups', 'grading_groups')")

ROUTE_SHEETS = f"""
WITH s AS (
  SELECT source_file, sheet_index, first(sheet_name) AS sheet_name,
         COUNT(*) FILTER (WHERE row_index > 0) AS data_rows
  FROM sheet_rows GROUP BY source_file, sheet_index),
a AS (SELECT * FROM (VALUES {_ALIASES}) AS a(k, entity)),
m AS (SELECT s.*, a.entity FROM s LEFT JOIN a ON lower({_strip('s.sheet_name')}) = a.k)
SELECT source_file, sheet_index, sheet_name, entity, data_rows,
       entity IS NOT NULL AND sheet_index = MAX(sheet_index) OVER (PARTITION BY source_file, entity) AS used
FROM m"""

BRONZE_INGEST = "WITH " + SHEET_CTES + """
, s AS (SELECT source_file, sheet_index, first(sheet_name) AS sheet_name FROM sheet_rows GROUP BY ALL),
c AS (SELECT source_file, sheet_index, COUNT(*) AS n FROM body GROUP BY ALL)
SELECT s.source_file, s.sheet_index, s.sheet_name, COALESCE(c.n, 0) AS data_rows,
       CAST(len(h.header) AS INTEGER) AS columns
FROM s LEFT JOIN c ON s.source_file = c.source_file AND s.sheet_index = c.sheet_index
LEFT JOIN h ON s.source_file = h.source_file AND s.sheet_index = h.sheet_index"""

SHEET_TESTS_EXTRACT = "WITH rs AS (" + ROUTE_SHEETS + "), nh0 AS (" + NORMALIZE_HEADERS + """),
tsr AS (
  SELECT * FROM sheet_rows WHERE (source_file, sheet_index) IN
    (SELECT source_file, sheet_index FROM rs WHERE entity = 'tests' AND used)),
nh AS (
  SELECT * FROM nh0 WHERE (source_file, sheet_index) IN (SELECT source_file, sheet_index FROM tsr)),
""" + _sheet_ctes("tsr") + f"""
, pos AS (
  SELECT source_file, sheet_index,
         MIN(position) FILTER (WHERE column_name = 'student_id') AS p_student_id,
         MIN(position) FILTER (WHERE column_name = 'teacher_id') AS p_teacher_id,
         MIN(position) FILTER (WHERE column_name = 'school_id') AS p_school_id,
         MIN(position) FILTER (WHERE column_name = 'assessment_type') AS p_assessment_type,
         MIN(position) FILTER (WHERE column_name IN ('assessement_level_id', 'assessment_level_id')) AS p_level,
         MIN(position) FILTER (WHERE column_name = 'assessment_date') AS p_assessment_date,
         MIN(position) FILTER (WHERE column_name = 'standard_score') AS p_standard_score
  FROM nh GROUP BY ALL)
SELECT b.source_file, b.sheet_index, b.row_index,
       {_value('cells[p_student_id + 1]')} AS student_id,
       {_value('cells[p_teacher_id + 1]')} AS teacher_id,
       {_value('cells[p_school_id + 1]')} AS school_id,
       {_value('cells[p_assessment_type + 1]')} AS assessment_type,
       {_value('cells[p_level + 1]')} AS assessement_level_id,
       {_value('cells[p_assessment_date + 1]')} AS assessment_date,
       CASE WHEN regexp_full_match(cells[p_standard_score + 1], '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
            THEN TRY_CAST(cells[p_standard_score + 1] AS DOUBLE) END AS standard_score
FROM body b LEFT JOIN pos ON b.source_file = pos.source_file AND b.sheet_index = pos.sheet_index"""

RESUME_RUN = """
WITH r AS (
  SELECT run_id,
    COALESCE(BOOL_OR(stage = 'bronze_ingestion' AND status IN ('SUCCESS', 'SKIPPED')), FALSE) AS d0,
    COALESCE(BOOL_OR(stage = 'silver_transform' AND status IN ('SUCCESS', 'SKIPPED')), FALSE) AS d1,
    COALESCE(BOOL_OR(stage = 'gold_materialization' AND status IN ('SUCCESS', 'SKIPPED')), FALSE) AS d2,
    COUNT(*) FILTER (WHERE status = 'FAILED' AND stage <> 'data_quality') AS failures
  FROM run_log GROUP BY run_id)
SELECT run_id,
  CASE WHEN d2 THEN 'gold_materialization' WHEN d1 THEN 'silver_transform'
       WHEN d0 THEN 'bronze_ingestion' END AS last_done_stage,
  CASE WHEN NOT d0 THEN 'bronze_ingestion' WHEN NOT d1 THEN 'silver_transform'
       WHEN NOT d2 THEN 'gold_materialization' END AS resume_stage,
  failures
FROM r"""

RUN_HISTORY_REPORT = """
WITH pr AS (
  SELECT stage, run_id, BOOL_OR(status = 'SUCCESS') AS ok, BOOL_OR(status = 'FAILED') AS failed,
         BOOL_OR(status = 'SKIPPED') AS skipped,
         MIN(created_at) FILTER (WHERE status = 'FAILED') AS ff,
         MAX(created_at) FILTER (WHERE status = 'SUCCESS') AS lo
  FROM run_log GROUP BY 1, 2),
le AS (
  SELECT stage, error_message AS last_error FROM (
    SELECT stage, error_message, ROW_NUMBER() OVER (PARTITION BY stage
           ORDER BY created_at DESC, error_message DESC NULLS LAST) AS rn
    FROM run_log WHERE status = 'FAILED') WHERE rn = 1)
SELECT pr.stage, COUNT(*) AS runs, COUNT(*) FILTER (WHERE ok) AS succeeded,
       COUNT(*) FILTER (WHERE failed) AS failed, COUNT(*) FILTER (WHERE skipped) AS skipped,
       COUNT(*) FILTER (WHERE lo > ff) AS retried, ANY_VALUE(le.last_error) AS last_error
FROM pr LEFT JOIN le ON pr.stage = le.stage GROUP BY pr.stage"""

CHANGED_WORKBOOKS = """
WITH d AS (SELECT DISTINCT source_file, listed_at, modified_at, size_bytes FROM file_manifest),
w AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(size_bytes) OVER w AS ps, LAG(modified_at) OVER w AS pm
  FROM d WINDOW w AS (PARTITION BY source_file ORDER BY listed_at, modified_at, size_bytes))
SELECT source_file, listed_at, modified_at, size_bytes,
       CASE WHEN rn = 1 THEN 'new' ELSE 'changed' END AS change
FROM w WHERE rn = 1 OR ps IS DISTINCT FROM size_bytes OR pm IS DISTINCT FROM modified_at"""

LATE_ARRIVALS = f"""
WITH d AS (SELECT DISTINCT ON (source_file, sheet_name, row_number, loaded_at) * FROM tests),
e AS (SELECT *, {_DATE.format(c='assessment_date')} AS exam FROM d)
SELECT school_id, CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE exam IS NOT NULL AND loaded_at > CAST(exam + INTERVAL 30 DAY AS TIMESTAMP))
         AS late_rows,
       MAX(date_diff('day', exam, CAST(loaded_at AS DATE))) AS max_delay_days
FROM e GROUP BY 1, 2"""

RESENT_ROWS = f"""
WITH t AS (SELECT * EXCLUDE (standard_score), {_nan('standard_score')} AS standard_score FROM tests)
SELECT student_id, teacher_id, school_id, assessment_type, assessement_level_id, assessment_date,
       standard_score, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT (source_file, sheet_name, row_number, loaded_at)) AS copies,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM t GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING COUNT(DISTINCT source_file) >= 2"""

ORPHAN_TESTS = _with(" UNION ALL ".join(
    f"""SELECT '{fc}' AS column_name, {fc} AS id_value, COUNT(*) AS rows FROM s_tests
WHERE {fc} IS NOT NULL AND {fc} NOT IN (SELECT {dc} FROM {ref}) GROUP BY 2"""
    for fc, ref, dc in [("student_id", "s_students", "student_id"),
                        ("teacher_id", "s_teachers", "teacher_id"),
                        ("school_id", "s_schools", "school_id"),
                        ("assessment_type", "s_details", "assessment_type"),
                        ("assessement_level_id", "s_groups", "assessement_level_id")]))

STUDENT_ID_VARIANTS = _with(f"""
, c AS (
  SELECT student_id, COUNT(*) AS rows FROM s_tests
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM s_students)
  GROUP BY 1),
k AS (SELECT DISTINCT student_id FROM s_students)
SELECT c.student_id AS test_student_id, k.student_id, c.rows
FROM c JOIN k ON lower({_strip('c.student_id')}) = lower({_strip('k.student_id')})""")

TEACHER_LOAD = _with("""
, a AS (
  SELECT teacher_id, COUNT(*) AS assignments, COUNT(DISTINCT school_id) AS schools
  FROM s_teachers GROUP BY 1),
r AS (
  SELECT teacher_id, COUNT(*) AS results, COUNT(DISTINCT student_id) AS students
  FROM f WHERE teacher_id IS NOT NULL GROUP BY 1)
SELECT a.teacher_id, assignments, schools, COALESCE(results, 0) AS results,
       COALESCE(students, 0) AS students
FROM a LEFT JOIN r ON a.teacher_id = r.teacher_id""")


def _first_rows(table: str, cols: str, where: str = "TRUE", select: str = "*") -> str:
    """Distinct data tuples of a table, each with the lineage of its earliest row."""
    return f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT {select}, ROW_NUMBER() OVER (PARTITION BY {cols}
         ORDER BY loaded_at, source_file, sheet_name, row_number) AS rn
  FROM {table} WHERE {where}) WHERE rn = 1)"""


_TESTS_NORM = ("student_id, teacher_id, school_id, assessment_type, assessement_level_id, "
               "assessment_date, " + _nan("standard_score") + " AS standard_score, "
               "source_file, sheet_name, row_number, loaded_at")
_TESTS_KEYS = ("student_id, teacher_id, school_id, assessment_type, assessement_level_id, "
               "assessment_date, standard_score")

# Silver rows with the lineage of their first arrival, and the fact with lineage.
LINEAGE_CTES = f"""
l_students AS {_first_rows('students', 'student_id, student_name', 'student_id IS NOT NULL')},
l_teachers AS {_first_rows('teachers', 'teacher_id, teacher_name, school_id, school_year, course_name, course_no', 'teacher_id IS NOT NULL')},
l_schools AS {_first_rows('schools', 'school_id, school_name, municipality', 'school_id IS NOT NULL')},
l_groups AS {_first_rows('grading_groups', 'assessement_level_id, grading_group, score_min, score_max', 'assessement_level_id IS NOT NULL')},
l_details AS {_first_rows('test_details', 'assessment_type, test_name, subject', 'assessment_type IS NOT NULL')},
l_tests0 AS (SELECT {_TESTS_NORM} FROM tests),
l_tests AS {_first_rows('l_tests0', _TESTS_KEYS)},
l_fact AS (
  SELECT t.*, b.lo, b.hi FROM l_tests t
  LEFT JOIN s_details d ON t.assessment_type = d.assessment_type
  LEFT JOIN s_groups g ON t.assessement_level_id = g.assessement_level_id
  LEFT JOIN bands b ON t.assessement_level_id = b.assessement_level_id),
flags AS (
  SELECT 'students' AS dataset, source_file, sheet_name, row_number, loaded_at,
         student_id IS NULL AS not_null, COUNT(*) OVER (PARTITION BY student_id) > 1 AS "unique",
         NULL::BOOLEAN AS composite_key, NULL::BOOLEAN AS valid_date, NULL::BOOLEAN AS score_range
  FROM l_students
  UNION ALL SELECT 'schools', source_file, sheet_name, row_number, loaded_at, school_id IS NULL,
         COUNT(*) OVER (PARTITION BY school_id) > 1, NULL, NULL, NULL FROM l_schools
  UNION ALL SELECT 'grading_groups', source_file, sheet_name, row_number, loaded_at,
         assessement_level_id IS NULL, COUNT(*) OVER (PARTITION BY assessement_level_id) > 1,
         NULL, NULL, NULL FROM l_groups
  UNION ALL SELECT 'test_details', source_file, sheet_name, row_number, loaded_at,
         assessment_type IS NULL, COUNT(*) OVER (PARTITION BY assessment_type) > 1, NULL, NULL, NULL
  FROM l_details
  UNION ALL SELECT 'teachers', source_file, sheet_name, row_number, loaded_at, NULL, NULL,
         teacher_id IS NULL OR school_id IS NULL OR school_year IS NULL OR course_name IS NULL
         OR course_no IS NULL OR COUNT(*) OVER (PARTITION BY teacher_id, school_id, school_year,
         course_name, course_no) > 1, NULL, NULL FROM l_teachers
  UNION ALL SELECT 'tests', source_file, sheet_name, row_number, loaded_at, NULL, NULL, NULL,
         assessment_date IS NULL OR {_DATE.format(c='assessment_date')} IS NULL
         OR {_DATE.format(c='assessment_date')} > DATE '2024-06-30', NULL FROM l_tests
  UNION ALL SELECT 'fact_test_results', source_file, sheet_name, row_number, loaded_at, NULL, NULL,
         NULL, NULL, standard_score IS NULL OR COALESCE(standard_score < lo, FALSE)
         OR COALESCE(standard_score > hi, FALSE) FROM l_fact)
"""

_CHECKS = "(VALUES ('students', 'not_null'), ('students', 'unique'), ('schools', 'not_null'), " \
    "('schools', 'unique'), ('grading_groups', 'not_null'), ('grading_groups', 'unique'), " \
    "('test_details', 'not_null'), ('test_details', 'unique'), ('teachers', 'composite_key'), " \
    "('tests', 'valid_date'), ('fact_test_results', 'score_range')) AS c(dataset, check_type)"

_ANY = ("COALESCE(not_null, FALSE) OR COALESCE(\"unique\", FALSE) OR COALESCE(composite_key, FALSE) "
        "OR COALESCE(valid_date, FALSE) OR COALESCE(score_range, FALSE)")

DQ_FAILED_ROWS = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + f"""
SELECT dataset, source_file, sheet_name, row_number, loaded_at,
       list_sort(list_filter([CASE WHEN not_null THEN 'not_null' END, CASE WHEN "unique" THEN 'unique' END,
                  CASE WHEN composite_key THEN 'composite_key' END,
                  CASE WHEN valid_date THEN 'valid_date' END,
                  CASE WHEN score_range THEN 'score_range' END], lambda x: x IS NOT NULL)) AS rules
FROM flags WHERE {_ANY}"""

QUALITY_CHECKS = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + f"""
SELECT dataset, COUNT(*) AS total_records, COUNT(*) FILTER (WHERE {_ANY}) AS failed_records,
       CASE WHEN COUNT(*) FILTER (WHERE {_ANY}) > 0 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM flags GROUP BY dataset"""

_REPORT_BODY = """
, counts AS (
  SELECT dataset, COUNT_IF(not_null) AS not_null, COUNT_IF("unique") AS "unique",
         COUNT_IF(composite_key) AS composite_key, COUNT_IF(valid_date) AS valid_date,
         COUNT_IF(score_range) AS score_range
  FROM flags GROUP BY dataset),
long AS (UNPIVOT counts ON not_null, "unique", composite_key, valid_date, score_range
         INTO NAME check_type VALUE failed_records),
report AS (
  SELECT l.dataset, l.check_type,
         CASE WHEN l.failed_records > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, l.failed_records
  FROM long l JOIN """ + _CHECKS + """ ON l.dataset = c.dataset AND l.check_type = c.check_type)
"""

DQ_REPORT = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + _REPORT_BODY + """
SELECT dataset, check_type, status, failed_records FROM report"""

DQ_VIOLATIONS = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + _REPORT_BODY + """
, required AS (
  SELECT 'students' AS entity, 'student_id' AS column_name, COUNT_IF(student_id IS NULL) AS n FROM students
  UNION ALL SELECT 'teachers', 'teacher_id', COUNT_IF(teacher_id IS NULL) FROM teachers
  UNION ALL SELECT 'schools', 'school_id', COUNT_IF(school_id IS NULL) FROM schools
  UNION ALL SELECT 'grading_groups', 'assessement_level_id', COUNT_IF(assessement_level_id IS NULL)
  FROM grading_groups
  UNION ALL SELECT 'test_details', 'assessment_type', COUNT_IF(assessment_type IS NULL) FROM test_details)
SELECT 'silver_transform' AS stage, entity, 'required' AS rule_type, column_name, n AS violation_count
FROM required WHERE n > 0
UNION ALL
SELECT 'data_quality', dataset, check_type,
       CASE check_type WHEN 'composite_key' THEN 'teacher_id,school_id,school_year,course_name,course_no'
            WHEN 'valid_date' THEN 'assessment_date' WHEN 'score_range' THEN 'standard_score'
            WHEN 'not_null' THEN (CASE dataset WHEN 'students' THEN 'student_id'
                 WHEN 'schools' THEN 'school_id' WHEN 'grading_groups' THEN 'assessement_level_id'
                 ELSE 'assessment_type' END)
            ELSE (CASE dataset WHEN 'students' THEN 'student_id' WHEN 'schools' THEN 'school_id'
                 WHEN 'grading_groups' THEN 'assessement_level_id' ELSE 'assessment_type' END) END,
       failed_records
FROM report WHERE failed_records > 0"""

_ENTITY_COUNTS = """
SELECT 'students' AS entity, (SELECT COUNT(*) FROM students) AS input_rows,
       (SELECT COUNT_IF(student_id IS NULL) FROM students) AS rejected_rows,
       (SELECT COUNT(*) FROM s_students) AS silver_rows
UNION ALL SELECT 'teachers', (SELECT COUNT(*) FROM teachers),
       (SELECT COUNT_IF(teacher_id IS NULL) FROM teachers), (SELECT COUNT(*) FROM s_teachers)
UNION ALL SELECT 'schools', (SELECT COUNT(*) FROM schools),
       (SELECT COUNT_IF(school_id IS NULL) FROM schools), (SELECT COUNT(*) FROM s_schools)
UNION ALL SELECT 'grading_groups', (SELECT COUNT(*) FROM grading_groups),
       (SELECT COUNT_IF(assessement_level_id IS NULL) FROM grading_groups), (SELECT COUNT(*) FROM s_groups)
UNION ALL SELECT 'test_details', (SELECT COUNT(*) FROM test_details),
       (SELECT COUNT_IF(assessment_type IS NULL) FROM test_details), (SELECT COUNT(*) FROM s_details)
UNION ALL SELECT 'tests', (SELECT COUNT(*) FROM tests), 0, (SELECT COUNT(*) FROM s_tests)"""

SILVER_TRANSFORM = _with(_ENTITY_COUNTS)

_GOLD_COUNTS = """
SELECT 'dim_student' AS table_name, (SELECT COUNT(*) FROM s_students) AS row_count
UNION ALL SELECT 'dim_teacher', (SELECT COUNT(*) FROM s_teachers)
UNION ALL SELECT 'dim_school', (SELECT COUNT(*) FROM s_schools)
UNION ALL SELECT 'dim_grading_group', (SELECT COUNT(*) FROM s_groups)
UNION ALL SELECT 'dim_test', (SELECT COUNT(*) FROM s_details)
UNION ALL SELECT 'fact_tests', (SELECT COUNT(*) FROM ft)
UNION ALL SELECT 'fact_test_results', (SELECT COUNT(*) FROM ft)"""

GOLD_BUILD = _with(_GOLD_COUNTS)

PUBLISH_TABLES = _with(", c AS (" + _GOLD_COUNTS + """),
n AS (SELECT * FROM (VALUES
  ('dim_student', ['student_id', 'student_name', 'student_key']),
  ('dim_teacher', ['teacher_id', 'teacher_name', 'school_id', 'school_year', 'course_name', 'course_no', 'teacher_key']),
  ('dim_school', ['school_id', 'school_name', 'municipality', 'school_key']),
  ('dim_grading_group', ['assessement_level_id', 'grading_group', 'score_min', 'score_max', 'grading_group_key']),
  ('dim_test', ['test_id', 'test_name', 'subject', 'test_key']),
  ('fact_tests', ['student_id', 'teacher_id', 'school_id', 'assessment_type', 'assessement_level_id', 'assessment_date', 'standard_score', 'source_file', 'sheet_name', 'row_number', 'loaded_at', 'test_name', 'subject', 'grading_group_key', 'fact_test_key']),
  ('fact_test_results', ['test_result_key', 'student_key', 'teacher_key', 'school_key', 'test_key', 'exam_date', 'score', 'student_id', 'teacher_id', 'school_id', 'test_id', 'grading_group', 'assessement_level_id', 'standard_score'])
  ) AS n(table_name, column_names))
SELECT c.table_name, c.row_count, n.column_names FROM c JOIN n ON c.table_name = n.table_name""")

QUARANTINE_UNION = """
SELECT student_id, student_name, NULL::VARCHAR AS teacher_id, NULL::VARCHAR AS teacher_name,
  NULL::VARCHAR AS school_id, NULL::VARCHAR AS school_year, NULL::VARCHAR AS course_name,
  NULL::VARCHAR AS course_no, NULL::VARCHAR AS school_name, NULL::VARCHAR AS municipality,
  NULL::VARCHAR AS assessement_level_id, NULL::VARCHAR AS grading_group, NULL::DOUBLE AS score_min,
  NULL::DOUBLE AS score_max, NULL::VARCHAR AS assessment_type, NULL::VARCHAR AS test_name,
  NULL::VARCHAR AS subject, source_file, sheet_name, row_number, loaded_at, 'students' AS source_entity
FROM students WHERE student_id IS NULL
UNION ALL BY NAME SELECT *, 'teachers' AS source_entity FROM teachers WHERE teacher_id IS NULL
UNION ALL BY NAME SELECT *, 'schools' AS source_entity FROM schools WHERE school_id IS NULL
UNION ALL BY NAME SELECT *, 'grading_groups' AS source_entity FROM grading_groups
  WHERE assessement_level_id IS NULL
UNION ALL BY NAME SELECT *, 'test_details' AS source_entity FROM test_details
  WHERE assessment_type IS NULL"""

QUARANTINE_SINK = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + """
, q AS (
  SELECT 'invalid_records' AS name, (SELECT COUNT(*) FROM (""" + QUARANTINE_UNION + """)) AS rows_written
  UNION ALL
  SELECT dataset || '_dq_failed', COUNT(*) FILTER (WHERE """ + _ANY + """) FROM flags GROUP BY dataset)
SELECT name, rows_written FROM q WHERE rows_written > 0"""

WRITE_IF_ABSENT = """
SELECT 1::BIGINT AS call, 'written' AS action, (SELECT COUNT(*) FROM sheet_rows) AS rows_in_target
UNION ALL SELECT 2, 'skipped', (SELECT COUNT(*) FROM sheet_rows)"""

STUDENT_UPSERT = """
SELECT student_id, arg_max(student_name, (loaded_at, source_file, row_number)) AS student_name,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT student_name) AS name_versions
FROM students WHERE student_id IS NOT NULL GROUP BY student_id"""

TESTS_INCREMENTAL_APPEND = f"""
SELECT {_TESTS_KEYS}, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(*) AS copies
FROM (SELECT {_TESTS_NORM} FROM tests) GROUP BY ALL"""

FULL_RUN = "WITH " + SILVER_AND_FACT_CTES + "," + LINEAGE_CTES + """
, b AS (""" + BRONZE_INGEST.replace("WITH ", "WITH ", 1) + """)
SELECT 'bronze_ingestion' AS stage, 'SUCCESS' AS status, (SELECT SUM(data_rows) FROM b)::BIGINT AS row_count,
       NULL::VARCHAR AS error_message
UNION ALL SELECT 'silver_transform', 'SUCCESS', (SELECT SUM(input_rows) FROM (""" + _ENTITY_COUNTS + """))::BIGINT, NULL
UNION ALL SELECT 'data_quality', 'SUCCESS', (SELECT COUNT(*) FROM flags WHERE """ + _ANY + """), NULL
UNION ALL SELECT 'gold_materialization', 'SUCCESS',
  (SELECT SUM(row_count) FROM (""" + _GOLD_COUNTS + """) WHERE table_name NOT IN ('dim_test', 'fact_test_results'))::BIGINT, NULL"""

STREAM_TESTS_INGEST = _with(f"""
, d AS (SELECT DISTINCT ON (source_file, sheet_name, row_number, loaded_at) * FROM tests),
c AS (
  SELECT d.source_file, d.sheet_name, d.row_number, d.loaded_at,
         {_DATE.format(c='d.assessment_date')} AS exam_date,
         d.standard_score IS NOT NULL AND NOT isnan(d.standard_score)
           AND NOT COALESCE(d.standard_score < b.lo, FALSE)
           AND NOT COALESCE(d.standard_score > b.hi, FALSE) AS score_ok
  FROM d LEFT JOIN bands b ON d.assessement_level_id = b.assessement_level_id)
SELECT source_file, sheet_name, row_number, loaded_at, exam_date,
       COALESCE(exam_date <= DATE '2024-06-30', FALSE) AS date_ok, score_ok,
       COALESCE(exam_date <= DATE '2024-06-30', FALSE) AND score_ok AS is_valid
FROM c""")

STREAM_SCHOOL_RUNNING_TOTALS = f"""
WITH d AS (SELECT DISTINCT ON (source_file, sheet_name, row_number, loaded_at) * FROM tests)
SELECT school_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE standard_score IS NOT NULL AND NOT isnan(standard_score)) AS scored_rows,
       {_r2('AVG(standard_score) FILTER (WHERE NOT isnan(standard_score))')} AS avg_score
FROM d GROUP BY school_id"""

LEVEL_DISAGREEMENT = _with("""
, o AS (
  SELECT f.assessement_level_id, f.standard_score FROM f
  JOIN bands b ON f.assessement_level_id = b.assessement_level_id
  WHERE f.standard_score IS NOT NULL AND (f.standard_score < b.lo OR f.standard_score > b.hi))
SELECT o.assessement_level_id, b.assessement_level_id AS fitting_level_id, COUNT(*) AS rows
FROM o LEFT JOIN bands b
  ON (b.lo IS NULL OR o.standard_score >= b.lo) AND (b.hi IS NULL OR o.standard_score <= b.hi)
GROUP BY 1, 2""")

RESULTS_WITH_PAST_NAMES = _with("""
, arrivals AS (
  SELECT student_id, loaded_at, arg_max(struct_pack(n := student_name),
         struct_pack(a := source_file, b := row_number, c := sheet_name)).n AS student_name
  FROM students WHERE student_id IS NOT NULL GROUP BY student_id, loaded_at),
marked AS (
  SELECT *, lag(loaded_at) OVER w IS NULL OR student_name IS DISTINCT FROM lag(student_name) OVER w AS starts
  FROM arrivals WINDOW w AS (PARTITION BY student_id ORDER BY loaded_at)),
versions AS (
  SELECT student_id, student_name, loaded_at AS valid_from,
         row_number() OVER (PARTITION BY student_id ORDER BY loaded_at) AS version
  FROM marked WHERE starts),
days AS (SELECT DISTINCT student_id, exam_date FROM f WHERE student_id IS NOT NULL AND exam_date IS NOT NULL),
valid AS (
  SELECT d.student_id, d.exam_date, max(v.version) AS version
  FROM days d JOIN versions v ON d.student_id = v.student_id
       AND (v.version = 1 OR v.valid_from < CAST(d.exam_date + 1 AS TIMESTAMP))
  GROUP BY d.student_id, d.exam_date)
SELECT f.student_id, f.test_id, f.exam_date, f.score, v.version, v.student_name
FROM f LEFT JOIN valid USING (student_id, exam_date)
LEFT JOIN versions v ON v.student_id = valid.student_id AND v.version = valid.version""")

AT_RISK_TRAINING_SET = f"""
WITH rows AS (
  SELECT student_id, {_nan('standard_score')} AS score, {_DATE.format(c='assessment_date')} AS exam_date,
         MIN(loaded_at) AS loaded_at
  FROM tests GROUP BY student_id, teacher_id, school_id, assessment_type, assessement_level_id, assessment_date,
       {_nan('standard_score')}),
used AS (SELECT * FROM rows WHERE student_id IS NOT NULL AND score IS NOT NULL AND exam_date <= CAST(loaded_at AS DATE)),
cutoffs AS (SELECT CAST(c AS DATE) AS cutoff FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-01-01',
                                                                  INTERVAL 6 MONTH) AS g(c)),
known AS (
  SELECT cutoff, student_id, COUNT(*) AS results, AVG(score) AS avg_score,
         100.0 * COUNT(*) FILTER (score >= 55) / COUNT(*) AS pass_rate_percent, MAX(exam_date) AS last_exam_date
  FROM cutoffs JOIN used ON exam_date < cutoff AND loaded_at < cutoff GROUP BY cutoff, student_id),
outcomes AS (
  SELECT cutoff, student_id, AVG(score) < 55 AS at_risk
  FROM cutoffs JOIN used ON exam_date >= cutoff AND exam_date < cutoff + INTERVAL 6 MONTH GROUP BY cutoff, student_id)
SELECT cutoff, student_id, results, avg_score, CAST(pass_rate_percent AS DOUBLE) AS pass_rate_percent, last_exam_date, at_risk
FROM known JOIN outcomes USING (cutoff, student_id)"""

STREAM_FAIL_ALERTS = """
WITH first_arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, teacher_id, school_id, assessment_type, assessement_level_id,
         assessment_date, standard_score ORDER BY loaded_at, source_file, sheet_name, row_number) AS copy
  FROM tests WHERE student_id IS NOT NULL AND standard_score IS NOT NULL AND NOT isnan(standard_score)),
runs AS (
  SELECT *, COUNT(*) FILTER (standard_score >= 55) OVER w AS run
  FROM first_arrivals WHERE copy = 1
  WINDOW w AS (PARTITION BY student_id ORDER BY loaded_at, source_file, sheet_name, row_number ROWS UNBOUNDED PRECEDING)),
fails AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, run ORDER BY loaded_at, source_file, sheet_name, row_number) AS n
  FROM runs WHERE standard_score < 55)
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY run) AS alert_no,
       MIN(loaded_at) AS first_failed_at, MAX(loaded_at) AS alerted_at, AVG(standard_score) AS avg_score
FROM fails WHERE n <= 3 GROUP BY student_id, run HAVING COUNT(*) = 3"""

_STORED = ("exam_date, score, student_id, teacher_id, school_id, test_id, grading_group, assessement_level_id, "
           "standard_score")

GOLD_FACT_REFRESH = f"""
WITH loads AS (
  SELECT *, lead(load_start) OVER (ORDER BY load_start) AS next_load FROM (
    SELECT DISTINCT CAST(date_trunc('quarter', loaded_at) AS DATE) AS load_start FROM (
      SELECT loaded_at FROM tests UNION ALL SELECT loaded_at FROM test_details UNION ALL SELECT loaded_at FROM grading_groups))),
t AS (
  SELECT DISTINCT load_start, student_id, teacher_id, school_id, assessment_type, assessement_level_id, assessment_date,
         {_nan('standard_score')} AS standard_score
  FROM loads JOIN tests ON loaded_at < load_start + INTERVAL 3 MONTH),
d AS (SELECT DISTINCT load_start, assessment_type, test_name, subject
      FROM loads JOIN test_details ON loaded_at < load_start + INTERVAL 3 MONTH AND assessment_type IS NOT NULL),
g AS (SELECT DISTINCT load_start, assessement_level_id, grading_group, {_nan('score_min')} AS lo, {_nan('score_max')} AS hi
      FROM loads JOIN grading_groups ON loaded_at < load_start + INTERVAL 3 MONTH AND assessement_level_id IS NOT NULL),
facts AS (
  SELECT t.load_start, {_DATE.format(c='assessment_date')} AS exam_date, standard_score AS score, student_id, teacher_id,
         school_id, t.assessment_type AS test_id, grading_group, t.assessement_level_id, standard_score, COUNT(*) AS n
  FROM t LEFT JOIN d ON t.load_start = d.load_start AND t.assessment_type = d.assessment_type
  LEFT JOIN g ON t.load_start = g.load_start AND t.assessement_level_id = g.assessement_level_id
  GROUP BY ALL),
changes AS (
  SELECT load_start, {_STORED}, SUM(n) AS n FROM (
    SELECT load_start, {_STORED}, n FROM facts
    UNION ALL SELECT next_load, {_STORED}, -n FROM facts JOIN loads USING (load_start) WHERE next_load IS NOT NULL)
  GROUP BY ALL HAVING SUM(n) <> 0),
after AS (SELECT load_start, CAST(date_trunc('month', exam_date) AS DATE) AS exam_month, SUM(n) AS rows_after
          FROM facts GROUP BY ALL)
SELECT c.load_start, c.exam_month, CAST(c.added AS BIGINT) AS added_rows, CAST(c.removed AS BIGINT) AS removed_rows,
       CAST(COALESCE(a.rows_after, 0) AS BIGINT) AS rows_after
FROM (SELECT load_start, CAST(date_trunc('month', exam_date) AS DATE) AS exam_month,
             SUM(greatest(n, 0)) AS added, SUM(greatest(-n, 0)) AS removed FROM changes GROUP BY ALL) c
LEFT JOIN after a ON c.load_start = a.load_start AND c.exam_month IS NOT DISTINCT FROM a.exam_month"""
