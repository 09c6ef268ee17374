"""People, cards, contacts and grades over the current person register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import equals_ci, join_or_null, like_ci
from tablewright.operators.identity import with_identity
from tablewright.operators.layout import prefix_lookup, sorted_rows, write_sorted
from tablewright.operators.quality import Validation, duplicates, mark_later
from tablewright.operators.versions import current_persons, once_per_key
from tablewright.plans.attendance import DEFAULT_STUDY_MODE, STUDY_YEAR, load_subjects_rows, subject_code
from tablewright.plans.common import CURRENT_PERSONS_SQL, Run, load_table
from tablewright.sources.raw import delivery_token

TOKEN_CHARS = 24


# -- students and grades ---------------------------------------------------------
def grade_students_rows(persons: DataFrame) -> DataFrame:
    """Current persons with an email and a customer account become year-two
    students, filed under the account number."""
    chosen = current_persons(persons).where(F.col("email").isNotNull() & F.col("account_number").isNotNull())
    rows = chosen.select(
        "person_id",
        F.col("account_number").alias("file_no"),
        "first_name",
        "last_name",
        F.lit(STUDY_YEAR).alias("study_year"),
        F.lit(DEFAULT_STUDY_MODE).alias("study_mode"),
        "email",
    )
    return with_identity(rows, "student_id", "person_id", check_order=False).select(
        "student_id", "person_id", "file_no", "first_name", "last_name", "study_year", "study_mode", "email"
    )


def check_grades(class_records: DataFrame, persons: DataFrame, subjects: DataFrame) -> DataFrame:
    """Grade records, each once, with their subject's key and the failed check
    as ``reason``: subject and student must be known, grade and points given."""
    grades = once_per_key(class_records.where(F.col("kind") == "grade"), "record_id")
    known = persons.select(F.col("person_id").alias("student_id")).distinct().withColumn("_known", F.lit(True))
    keyed = grades.withColumn("code", subject_code()).join(subjects.select("subject_id", "code"), "code", "left")
    return keyed.join(known, "student_id", "left").select(
        "subject_id",
        *class_records.columns,
        F.when(F.col("student_id").isNull(), F.lit("missing_student"))
        .when(F.col("_known").isNull(), F.lit("unknown_student"))
        .when(F.col("subject_id").isNull(), F.lit("unknown_subject"))
        .when(F.col("grade").isNull(), F.lit("missing_grade"))
        .when(F.col("points").isNull(), F.lit("missing_points"))
        .alias("reason"),
    )


def screen_grades(class_records: DataFrame, persons: DataFrame, subjects: DataFrame) -> DataFrame:
    """Checked grade records, of which only the earliest recorded is valid for
    each subject and student."""
    checked = check_grades(class_records, persons, subjects)
    return mark_later(checked, ["subject_id", "student_id"], ["recorded_at", "record_id"], "already_graded")


def grades_of(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Grade records as rows of the grades table, with ``keep`` as further columns."""
    return records.select("subject_id", "student_id", "grade", "points", F.col("event_date").alias("taken_on"), *keep)


# -- people and cards -----------------------------------------------------------
def people_by_title(persons: DataFrame, pattern: str) -> DataFrame:
    """Current persons whose title matches the pattern (case and trailing
    spaces ignored)."""
    return current_persons(persons).where(like_ci("title", pattern)).select(
        "person_id", "first_name", "last_name", "title"
    )


def card_holders(persons: DataFrame) -> DataFrame:
    """Current persons that hold a card, with its fields."""
    return current_persons(persons).where(F.col("card").isNotNull()).select(
        "person_id",
        "last_name",
        "first_name",
        F.col("card.number").alias("card_number"),
        F.col("card.type").alias("card_type"),
        F.col("card.exp_month").alias("exp_month"),
        F.col("card.exp_year").alias("exp_year"),
    )


def cards_by_type(persons: DataFrame, pattern: str) -> DataFrame:
    """Card holders whose card type matches a pattern, case ignored."""
    return card_holders(persons).where(like_ci("card_type", pattern)).select(
        "person_id", "last_name", "first_name", "card_number", "card_type"
    )


def _blank(v) -> bool:
    return v is None or v == ""


def cards_search(holders: DataFrame, last_name=None, first_name=None, number=None) -> DataFrame:
    """Holders whose surname equals ``last_name`` (case and trailing spaces
    ignored), or every holder when all three arguments are blank.  First
    name and number never narrow the result."""
    if _blank(last_name) and _blank(first_name) and _blank(number):
        return holders
    if last_name is None:
        return holders.limit(0)
    return holders.where(equals_ci("last_name", last_name))


def erase_cards(holders: DataFrame, numbers: DataFrame) -> DataFrame:
    """Remove cards whose number (trailing spaces ignored) is requested; a
    NULL number removes nothing.  The persons stay, without a card."""
    req = numbers.select(F.rtrim("number").alias("_n")).where(F.col("_n").isNotNull()).distinct()
    kept = holders.withColumn("_n", F.rtrim("card_number")).join(req, "_n", "left_anti")
    return kept.select("person_id", "card_number", "card_type", "exp_month", "exp_year")


# -- contacts ---------------------------------------------------------------------
def contacts_extract(persons: DataFrame) -> DataFrame:
    """One row per current person and phone, with title or 'NA', names,
    card number, a ``first.last`` user name and a random 24-character token,
    numbered by (last name, first name, person, phone)."""
    current = current_persons(persons)
    rows = current.select(
        "person_id",
        F.coalesce("title", F.lit("NA")).alias("title"),
        "last_name",
        "first_name",
        F.posexplode("phones").alias("_pos", "phone"),
        F.col("card.number").alias("card_number"),
        join_or_null(["first_name", "last_name"], ".").alias("user_name"),
        F.substring(F.lower(F.expr("uuid()")), 1, TOKEN_CHARS).alias("token"),
    )
    keyed = with_identity(rows, "position", ["last_name", "first_name", "person_id", "phone", "_pos"], check_order=False)
    return keyed.select(
        "position", "person_id", "title", "last_name", "first_name", "phone", "card_number", "user_name", "token"
    )


def contacts_by_prefix(contacts: DataFrame, prefix: str) -> DataFrame:
    """Contacts whose last name starts with ``prefix``, case ignored."""
    return contacts.where(F.lower("last_name").startswith(prefix.lower())).select(
        "position", "last_name", "first_name", "user_name"
    )


def drop_cardholders(contacts: DataFrame) -> DataFrame:
    """Contacts without a card."""
    return contacts.where(F.col("card_number").isNull())


# -- packaged runs -------------------------------------------------------------
def run_grades_load_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make students of the persons with an email and a customer account; a repeated file number rejects the load."""
    run = Run.open(spark, "grades", source_dir)
    rows = grade_students_rows(run.source("persons"))
    return load_table(run, "students", rows, lambda r: Validation("students").add("unique_file_no", duplicates(r, ["file_no"]))).rows


def run_grades_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record grades from the school export once per subject and student; rejects are quarantined and reruns add nothing twice."""
    run = Run.open(spark, "grades", source_dir)
    token = delivery_token(run.source("class_records"))
    # Read back from storage, the few subjects are known to be small.
    subjects = run.warehouse.write("subjects", load_subjects_rows(run.source("class_records")), token=token)
    # Which grade of a student counts is judged over all records, late ones too.
    records = run.source("class_records")
    accepted = run.screened("grades", screen_grades(records, run.source("persons"), subjects), records.columns)
    return run.warehouse.write("grades", grades_of(accepted), token=token)


def run_people_by_title(spark: SparkSession, source_dir: str, pattern: str = "Mr.") -> DataFrame:
    """Current persons whose title matches a pattern, also stored in name order for lookups."""
    run = Run.open(spark, "people", source_dir)
    rows = people_by_title(run.source("persons"), pattern)
    write_sorted(rows, run.warehouse.table_path("people_by_name"), ["last_name", "first_name"], include=["title"])
    return rows


def run_cards_by_type(spark: SparkSession, source_dir: str, pattern: str = "Vista%") -> DataFrame:
    """Card holders whose card type matches a pattern."""
    run = Run.open(spark, "people", source_dir)
    return cards_by_type(run.source("persons"), pattern)


def run_cards_search(spark: SparkSession, source_dir: str, last_name=None, first_name=None, number=None) -> DataFrame:
    """Search card holders; without arguments every holder is returned."""
    run = Run.open(spark, "people", source_dir)
    holders = cards_by_type(run.source("persons"), "%")
    return cards_search(holders, last_name, first_name, number)


def cards_erase(spark: SparkSession, source_dir: str, numbers: DataFrame) -> DataFrame:
    """Delete the requested cards and their holder links; write both tables and return the cards that remain."""
    run = Run.open(spark, "people", source_dir)
    holders = card_holders(run.source("persons"))
    kept = erase_cards(holders, numbers)
    links = kept.select("person_id", "card_number")
    run.warehouse.write_many({"cards": kept.drop("person_id"), "card_holders": links})
    return kept


def _contacts(run: Run) -> DataFrame:
    """The staged extract, made anew when the persons have changed since."""
    return run.warehouse.write("contacts", contacts_extract(run.source("persons")), token=delivery_token(run.source("persons")))


def run_contacts_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the contact extract once for each state of the persons (its tokens are random) and return it."""
    return _contacts(Run.open(spark, "contacts", source_dir))


def run_contacts_by_prefix(spark: SparkSession, source_dir: str, prefix: str = "K") -> DataFrame:
    """Contacts whose last name starts with a prefix, read from the extract stored in name order."""
    run = Run.open(spark, "contacts", source_dir)
    contacts = _contacts(run)
    # The layout is made once for each extract; lookups only read it.
    laid = sorted_rows(contacts, ["last_name", "first_name"], include=["position", "user_name"])
    layout = run.warehouse.write("contacts_by_name", laid, token=delivery_token(contacts))
    # The prefix test on the stored lookup key reaches the Parquet scan.
    return prefix_lookup(layout, prefix).select("position", "last_name", "first_name", "user_name")


def run_contacts_drop_cardholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the extracted contacts that have a card and write the rest."""
    run = Run.open(spark, "contacts", source_dir)
    return run.warehouse.write("contacts_without_cards", drop_cardholders(_contacts(run)))


# -- DuckDB statements of the packaged runs -------------------------------------------
GRADE_STUDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY person_id) AS BIGINT) AS student_id, person_id, account_number AS file_no,
       first_name, last_name, 2 AS study_year, 'Redovan' AS study_mode, email
FROM ({CURRENT_PERSONS_SQL}) p WHERE email IS NOT NULL AND account_number IS NOT NULL
"""

RECORDED_GRADES_SQL = """
WITH subjects AS (
  SELECT row_number() OVER (ORDER BY code) AS subject_id, code
  FROM (SELECT DISTINCT upper(trim(subject_code)) AS code FROM class_records) s),
g AS (SELECT DISTINCT ON (record_id) * FROM class_records WHERE kind = 'grade'),
v AS (SELECT s.subject_id, g.* FROM g JOIN subjects s ON s.code = upper(trim(g.subject_code))
      WHERE g.student_id IN (SELECT person_id FROM persons) AND g.grade IS NOT NULL AND g.points IS NOT NULL)
SELECT CAST(subject_id AS BIGINT) AS subject_id, student_id, grade, points, event_date AS taken_on FROM v
QUALIFY row_number() OVER (PARTITION BY subject_id, student_id ORDER BY recorded_at, record_id) = 1
"""

PEOPLE_BY_TITLE_SQL = f"""
SELECT person_id, first_name, last_name, title FROM ({CURRENT_PERSONS_SQL}) p WHERE rtrim(title) ILIKE 'Mr.'
"""

CARD_HOLDERS_SQL = f"""
SELECT person_id, last_name, first_name, card.number AS card_number, card.type AS card_type
FROM ({CURRENT_PERSONS_SQL}) p WHERE card IS NOT NULL
"""

CARDS_BY_TYPE_SQL = f"SELECT * FROM ({CARD_HOLDERS_SQL}) h WHERE rtrim(card_type) ILIKE 'Vista%'"

CONTACT_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, person_id, phone, pos) AS position,
       person_id, last_name, first_name, phone,
       first_name || '.' || last_name AS user_name
FROM (SELECT person_id, last_name, first_name, unnest(phones) AS phone,
             unnest(generate_series(1, len(phones))) AS pos
      FROM ({CURRENT_PERSONS_SQL}) p) x
"""

CONTACTS_BY_PREFIX_SQL = f"""
SELECT CAST(position AS BIGINT) AS position, last_name, first_name, user_name
FROM ({CONTACT_POSITIONS_SQL}) c WHERE starts_with(lower(last_name), 'k')
"""
