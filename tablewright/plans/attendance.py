"""Class attendance: subjects and sessions from the school export,
students, attendance marks and the attendance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import trimmed
from tablewright.operators.change import AmbiguousUpdate
from tablewright.operators.identity import with_identity
from tablewright.operators.quality import Validation, duplicates
from tablewright.operators.versions import current_persons
from tablewright.plans.common import CURRENT_PERSONS_SQL, Run, load_table
from tablewright.sources.raw import delivery_token

# Study mode given to new students: full-time.
DEFAULT_STUDY_MODE = "Redovan"
STUDY_YEAR = 2
FILE_NO_CHARS = 3


def subject_code(c: str = "subject_code"):
    """A subject code as keyed: outer white space trimmed, upper-cased."""
    return F.upper(trimmed(c))


def load_subjects_rows(class_records: DataFrame) -> DataFrame:
    """One subject per normalised code, named by its smallest name, keyed
    1, 2, ... in code order."""
    subjects = class_records.groupBy(subject_code().alias("code")).agg(F.min("subject_name").alias("name"))
    # Codes are unique after the grouping, so the order needs no check.
    return with_identity(subjects, "subject_id", "code", check_order=False).select("subject_id", "code", "name")


def subjects_validation(rows: DataFrame) -> Validation:
    """Subject codes and names must each be unique."""
    return (
        Validation("subjects")
        .add("unique_code", duplicates(rows, ["code"]))
        .add("unique_name", duplicates(rows, ["name"]))
    )


def sessions_rows(class_records: DataFrame, subjects: DataFrame) -> DataFrame:
    """One session per session id of the attendance records, keyed to its
    subject instead of carrying the subject text."""
    att = class_records.where(F.col("kind") == "attendance").where(F.col("session_id").isNotNull())
    per_session = att.groupBy("session_id").agg(
        F.max("event_date").alias("held_on"),
        F.max("teacher").alias("teacher"),
        F.max("room").alias("room"),
        F.max(subject_code()).alias("code"),
    )
    return per_session.join(subjects.select("subject_id", "code"), "code", "left").select(
        "session_id", "held_on", "teacher", "room", "subject_id"
    )


def load_students_rows(persons: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` current persons with a phone and the smallest ids become
    year-two students; the file number is the first three characters of
    their first phone."""
    chosen = current_persons(persons).where(F.size("phones") > 0).orderBy("person_id").limit(n)
    rows = chosen.select(
        "person_id",
        F.substring(F.get(F.col("phones"), 0), 1, FILE_NO_CHARS).alias("file_no"),
        "first_name",
        "last_name",
        F.lit(STUDY_YEAR).alias("study_year"),
        F.lit(DEFAULT_STUDY_MODE).alias("study_mode"),
        "email",
    )
    keyed = with_identity(rows, "student_id", "person_id", check_order=False)
    return keyed.select("student_id", "person_id", "file_no", "first_name", "last_name", "study_year", "study_mode", "email")


def set_study_mode(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Students whose file number matches a request take its study mode, NULL included.

    A batch giving one file number two different modes is rejected whole.
    """
    req = requests.select(trimmed("file_no").alias("_f"), "study_mode")
    # A struct, so that NULL counts as a mode of its own.
    conflicts = req.groupBy("_f").agg(F.countDistinct(F.struct("study_mode")).alias("_m")).where(F.col("_m") > 1)
    if not conflicts.isEmpty():
        raise AmbiguousUpdate("a file number is given two study modes")
    modes = req.distinct().select("_f", F.struct("study_mode").alias("_asked"))
    joined = students.withColumn("_f", trimmed("file_no")).join(modes, "_f", "left")
    return joined.select(
        *[F.when(F.col("_asked").isNull(), F.col(c)).otherwise(F.col("_asked.study_mode")).alias(c) if c == "study_mode" else F.col(c) for c in students.columns]
    )


def mark_everyone_present(sessions: DataFrame, students: DataFrame) -> DataFrame:
    """One attendance row per new session and student, keyed 1, 2, ... in
    (session, student) order.

    Every session gets the whole roster, so the result is the product of
    the two.
    """
    pairs = sessions.select("session_id").crossJoin(students.select("student_id"))
    keyed = with_identity(pairs, "attendance_id", ["session_id", "student_id"], check_order=False)
    return keyed.select("attendance_id", "session_id", "student_id")


def remove_attendance(attendance: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove rows matching a (session, student) request; a request with a
    NULL part removes nothing."""
    return attendance.join(
        requests.select("session_id", "student_id"), ["session_id", "student_id"], "left_anti"
    ).select(*attendance.columns)


def attendance_report(attendance: DataFrame, students: DataFrame, sessions: DataFrame, subjects: DataFrame) -> DataFrame:
    """File number, names, date, room, teacher and subject of every
    attendance row (joined by the student's key)."""
    return (
        attendance.join(students.select("student_id", "file_no", "first_name", "last_name"), "student_id")
        .join(sessions.select("session_id", "held_on", "room", "teacher", "subject_id"), "session_id")
        .join(subjects.select("subject_id", F.col("name").alias("subject")), "subject_id")
        .select("attendance_id", "file_no", "first_name", "last_name", "held_on", "room", "teacher", "subject")
    )


# -- packaged runs -------------------------------------------------------------
def _subjects(run: Run):
    rows = load_subjects_rows(run.source("class_records"))
    loaded = load_table(run, "subjects", rows, subjects_validation).rows
    sessions = sessions_rows(run.source("class_records"), loaded)
    return loaded, sessions


def _students(run: Run, n: int):
    rows = load_students_rows(run.source("persons"), n)
    return load_table(run, "students", rows, lambda r: Validation("students").add("unique_file_no", duplicates(r, ["file_no"])))


def run_class_load_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load subjects from the school export and write the sessions with a subject key in place of the subject text."""
    run = Run.open(spark, "attendance", source_dir)
    subjects, sessions = _subjects(run)
    run.warehouse.write("sessions", sessions)
    return subjects


def run_class_load_students(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Make the n persons with a phone and the smallest ids year-two students; a repeated file number rejects the load."""
    return _students(Run.open(spark, "attendance", source_dir), n).rows


def class_set_study_mode(spark: SparkSession, source_dir: str, requests: DataFrame, n: int = 10) -> DataFrame:
    """Apply study-mode requests to the students of the run and write the students table, unless their load was refused."""
    run = Run.open(spark, "attendance", source_dir)
    students = _students(run, n)
    return students.change(run, set_study_mode(students.rows, requests))


def _add_sessions(run: Run, n: int):
    subjects, sessions = _subjects(run)
    students = _students(run, n).rows
    attendance = mark_everyone_present(sessions, students)
    wh = run.warehouse
    token = delivery_token(run.source("class_records"))
    new_sessions, new_marks = sessions, attendance
    if wh.exists("sessions"):
        new_sessions = sessions.join(wh.read("sessions").select("session_id"), "session_id", "left_anti").select(*sessions.columns)
    if wh.exists("attendance"):
        stored = wh.read("attendance")
        last = stored.agg(F.max("attendance_id")).first()[0] or 0
        unmarked = attendance.join(stored.select("session_id").distinct(), "session_id", "left_anti").drop("attendance_id")
        new_marks = with_identity(unmarked, "attendance_id", ["session_id", "student_id"], after=int(last), check_order=False).select(*attendance.columns)
    wh.append("sessions", new_sessions, token)
    wh.append("attendance", new_marks, token)
    return subjects, sessions, students, attendance


def run_class_add_sessions(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Add a session per attendance session id and mark every student present; append both tables once."""
    return _add_sessions(Run.open(spark, "attendance", source_dir), n)[3]


def class_remove_attendance(spark: SparkSession, source_dir: str, requests: DataFrame, n: int = 10) -> DataFrame:
    """Remove the requested (session, student) marks and write the remaining attendance."""
    run = Run.open(spark, "attendance", source_dir)
    attendance = _add_sessions(run, n)[3]
    return run.warehouse.write("attendance_current", remove_attendance(attendance, requests))


def class_attendance_report(spark: SparkSession, source_dir: str, requests: DataFrame, n: int = 10) -> DataFrame:
    """Attendance report after the requested removals: file number, names, date, room, teacher and subject."""
    run = Run.open(spark, "attendance", source_dir)
    subjects, sessions, students, attendance = _add_sessions(run, n)
    remaining = run.warehouse.write("attendance_current", remove_attendance(attendance, requests))
    return attendance_report(remaining, students, sessions, subjects)


# -- DuckDB statements of the packaged runs (n = 10) ---------------------------------------
SUBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS subject_id, code, name
FROM (SELECT upper(trim(subject_code)) AS code, min(subject_name) AS name FROM class_records GROUP BY 1) s
"""

STUDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY person_id) AS BIGINT) AS student_id, person_id,
       substr(phones[1], 1, 3) AS file_no, first_name, last_name, 2 AS study_year, 'Redovan' AS study_mode, email
FROM (SELECT * FROM ({CURRENT_PERSONS_SQL}) p WHERE len(phones) > 0 ORDER BY person_id LIMIT 10) s
"""

NEW_ATTENDANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.session_id, st.student_id) AS BIGINT) AS attendance_id,
       s.session_id, st.student_id
FROM (SELECT DISTINCT session_id FROM class_records WHERE kind = 'attendance' AND session_id IS NOT NULL) s
CROSS JOIN ({STUDENTS_SQL}) st
"""
