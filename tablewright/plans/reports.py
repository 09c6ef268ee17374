"""Reports that combine the loaded tables: stock to reorder, account
statements, trip occupancy, progress of students, people registered more than
once, and declared rules over all raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import text_key
from tablewright.operators.components import connected_components
from tablewright.operators.quality import duplicates, key_violations, length_violations, null_violations, orphans
from tablewright.operators.versions import once_per_key
from tablewright.plans.attendance import load_subjects_rows, subject_code
from tablewright.plans.bank import LOADED_PAYMENTS_SQL, check_payments, transactions_of
from tablewright.plans.common import Run
from tablewright.plans.people import RECORDED_GRADES_SQL, grades_of, screen_grades
from tablewright.plans.sales import ADJUSTED_STOCK_SQL, run_stock_adjust
from tablewright.plans.travel import ACCEPTED_BOOKINGS_SQL, run_travel_add_bookings, trip_totals
from tablewright.sources.raw import read_source


# -- stock -------------------------------------------------------------------
def stock_to_reorder(stock: DataFrame, products: DataFrame, below: int) -> DataFrame:
    """Stock rows with a quantity less than ``below``, with their catalog row."""
    low = stock.where(F.col("quantity") < below)
    return low.join(once_per_key(products, "product_id"), "product_id").select(
        "warehouse_id", "warehouse", "quantity", *products.columns
    )


def run_stock_reorder_report(spark: SparkSession, source_dir: str, below: int = 10) -> DataFrame:
    """Products that run low in a warehouse once all movements are applied."""
    return stock_to_reorder(run_stock_adjust(spark, source_dir), read_source(spark, source_dir, "products"), below)


# -- banking -----------------------------------------------------------------
def monthly_statement(transactions: DataFrame, balances: DataFrame) -> DataFrame:
    """Per account and month with payments: opening balance, sum paid out and closing balance.

    ``balances`` gives an account's balance at the start of one day, from
    which earlier and later ones follow; without it they are NULL.  Payments
    are summed per day before they meet the balance, so that a busy account
    is as small as any other.
    """
    daily = (
        transactions.where("account_id IS NOT NULL AND paid_on IS NOT NULL")
        .groupBy("account_id", "paid_on")
        .agg(F.sum("amount").alias("paid"))
    )
    known = balances.where("balance_on IS NOT NULL").groupBy("account_id").agg(F.max(F.struct("balance_on", "balance")).alias("known"))
    months = (
        daily.join(known, "account_id", "left")
        .groupBy("account_id", F.trunc("paid_on", "month").alias("month"), "known")
        .agg(
            F.sum("paid").alias("paid_out"),
            F.sum(F.when(F.col("paid_on") < F.col("known.balance_on"), F.col("paid")).otherwise(0)).alias("paid_before"),
        )
    )
    account = Window.partitionBy("account_id")
    paid_until = F.sum("paid_out").over(account.orderBy("month")) - F.col("paid_out")
    opening = F.col("known.balance") + F.sum("paid_before").over(account) - paid_until
    money = "decimal(28,2)"
    return months.select(
        "account_id",
        "month",
        opening.cast(money).alias("opening_balance"),
        F.col("paid_out").cast(money).alias("paid_out"),
        (opening - F.col("paid_out")).cast(money).alias("closing_balance"),
    )


def run_bank_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statements of all accounts from their accepted payments."""
    run = Run.open(spark, "bank", source_dir)
    checked = check_payments(run.source("payments"), run.source("accounts"))
    return monthly_statement(transactions_of(checked.where("reason IS NULL")), run.source("account_balances"))


# -- travel ------------------------------------------------------------------
def trip_occupancy(trips: DataFrame, capacities: DataFrame, bookings: DataFrame) -> DataFrame:
    """Travellers booked on each trip, and their share of its places (NULL without places)."""
    places = capacities.groupBy("trip_id").agg(F.max("capacity").alias("capacity"))
    zero = F.lit(0).cast("long")
    travellers = F.coalesce("adults", zero) + F.coalesce("children", zero)
    return (
        once_per_key(trips, "trip_id")
        .join(places, "trip_id", "left")
        .join(trip_totals(bookings), "trip_id", "left")
        .select("trip_id", "code", "name", "capacity", travellers.alias("travellers"))
        .withColumn("occupancy", F.when(F.col("capacity") > 0, F.col("travellers") / F.col("capacity")))
    )


def run_travel_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy of every trip by its accepted bookings."""
    trips, capacities = (read_source(spark, source_dir, name) for name in ("trips", "trip_capacities"))
    return trip_occupancy(trips, capacities, run_travel_add_bookings(spark, source_dir))


# -- school ------------------------------------------------------------------
def student_progress(class_records: DataFrame, persons: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject and known student with an attendance mark or a grade:
    sessions held and attended, and the grade that counts."""
    marks = (
        class_records.where("kind = 'attendance' AND session_id IS NOT NULL")
        .select(subject_code().alias("code"), "student_id", "session_id")
        .distinct()
    )
    held = marks.select("code", "session_id").distinct().groupBy("code").agg(F.count("session_id").alias("sessions"))
    taught = subjects.join(held, "code", "left").select(
        "subject_id", "code", F.col("name").alias("subject"), F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions")
    )
    known = persons.select(F.col("person_id").alias("student_id")).distinct()
    attended = (
        marks.join(known, "student_id", "left_semi")
        .groupBy("code", "student_id")
        .agg(F.count("session_id").alias("attended"))
        .join(subjects.select("code", "subject_id"), "code")
        .drop("code")
    )
    grades = grades_of(screen_grades(class_records, persons, subjects).where("reason IS NULL"))
    return (
        attended.join(grades, ["subject_id", "student_id"], "full")
        .join(taught, "subject_id")
        .withColumn("attended", F.coalesce("attended", F.lit(0).cast("long")))
        .withColumn("attendance", F.when(F.col("sessions") > 0, F.col("attended") / F.col("sessions")))
        .select("subject_id", "subject", "student_id", "sessions", "attended", "attendance", "grade", "points", "taken_on")
    )


def run_class_progress_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance and grades of every student in every subject, from the school export."""
    run = Run.open(spark, "progress", source_dir)
    # Read back from storage, the few subjects are known to be small.
    subjects = run.warehouse.write("subjects", load_subjects_rows(run.source("class_records")))
    return student_progress(run.source("class_records"), run.source("persons"), subjects)


# -- people ------------------------------------------------------------------
def registered_twice(persons: DataFrame) -> DataFrame:
    """Group the person ids that share an email, card or customer account, directly or through others.

    Values are compared without case and trailing spaces.  Each person is
    linked to the smallest id that has the same value, so there are never
    more links than values.  Returns person_id, group_id (the smallest id of
    the group) and persons, the size of the group.
    """
    values = F.array(*(
        F.struct(F.lit(kind).alias("kind"), text_key(F.col(column)).alias("value"))
        for kind, column in (("email", "email"), ("card", "card.number"), ("account", "account_number"))
    ))
    held = persons.where("person_id IS NOT NULL").select("person_id", F.explode(values).alias("v")).where("trim(v.value) <> ''")
    held = held.select("person_id", "v.*").distinct()
    first = held.groupBy("kind", "value").agg(F.min("person_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = held.join(first, ["kind", "value"]).select(F.col("person_id").alias("a"), "b")
    groups = connected_components(links)
    everyone = persons.where("person_id IS NOT NULL").select("person_id").distinct()
    grouped = everyone.join(groups, F.col("person_id") == F.col("node"), "left").select(
        "person_id", F.coalesce("component", "person_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("persons"))
    return grouped.join(sizes, "group_id").select("person_id", "group_id", "persons")


def run_persons_group_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered more than once, over all versions of the register."""
    return registered_twice(Run.open(spark, "people", source_dir).source("persons"))


# -- rules -------------------------------------------------------------------
@dataclass(frozen=True)
class Rule:
    """One check of a table's columns; ``limit`` is a length, ``parent`` the table that a foreign key points to."""

    check: str
    table: str
    columns: tuple[str, ...]
    limit: int | None = None
    parent: str | None = None

    def violations(self, read) -> DataFrame:
        """Rows that break the rule; ``read`` gives a table by its name."""
        rows, columns = read(self.table), list(self.columns)
        if self.check == "not_null":
            return null_violations(rows, columns)
        if self.check == "length":
            return length_violations(rows, {column: self.limit for column in columns})
        if self.check == "primary_key":
            return key_violations(rows, columns)
        if self.check == "unique":
            return duplicates(rows, columns)
        if self.check == "foreign_key":
            parent = read(self.parent)
            return orphans(rows, columns[0], parent, parent.columns[0])
        raise ValueError(f"there is no check {self.check}")


RULES = (
    Rule("not_null", "persons", ("contact_name",)),
    Rule("not_null", "persons", ("email",)),
    Rule("not_null", "bookings", ("children",)),
    Rule("length", "payments", ("payee",), limit=50),
    Rule("length", "payments", ("purpose",), limit=200),
    Rule("length", "titles", ("title",), limit=100),
    Rule("length", "titles", ("notes",), limit=1000),
    Rule("length", "accounts", ("number",), limit=16),
    Rule("primary_key", "products", ("product_id",)),
    Rule("primary_key", "order_headers", ("order_id",)),
    Rule("primary_key", "bookings", ("client_id", "trip_id")),
    Rule("unique", "products", ("product_number",)),
    Rule("unique", "persons", ("email",)),
    Rule("unique", "accounts", ("number",)),
    Rule("unique", "publishers", ("name",)),
    Rule("foreign_key", "order_details", ("order_id",), parent="order_headers"),
    Rule("foreign_key", "order_details", ("product_id",), parent="products"),
    Rule("foreign_key", "accounts", ("person_id",), parent="persons"),
    Rule("foreign_key", "payments", ("account_id",), parent="accounts"),
    Rule("foreign_key", "bookings", ("client_id",), parent="persons"),
    Rule("foreign_key", "bookings", ("trip_id",), parent="trips"),
    Rule("foreign_key", "titles", ("publisher_id",), parent="publishers"),
)


def run_validate_tables(spark: SparkSession, source_dir: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Violations of each rule; those of broken rules are stored as reports."""
    run = Run.open(spark, "rules", source_dir)
    counts = reduce(DataFrame.unionByName, (
        rule.violations(run.source).agg(F.count("*").alias("violations")).select(
            F.lit(rule.check).alias("check"), F.lit(rule.table).alias("table"),
            F.lit(",".join(rule.columns)).alias("columns"), "violations",
        )
        for rule in rules
    ))
    stored = run.report("violations", counts)
    broken = {tuple(row) for row in stored.where("violations > 0").select("check", "table", "columns").collect()}
    for rule in rules:
        if (rule.check, rule.table, ",".join(rule.columns)) in broken:
            run.report(f"{rule.table}.{rule.check}_{'_'.join(rule.columns)}", rule.violations(run.source))
    return stored


# -- DuckDB statements of the packaged runs ------------------------------------
STOCK_TO_REORDER_SQL = f"""
SELECT s.warehouse_id, s.warehouse, s.quantity, p.*
FROM ({ADJUSTED_STOCK_SQL}) s JOIN (SELECT DISTINCT ON (product_id) * FROM products) p ON p.product_id = s.product_id
WHERE s.quantity < 10
"""

MONTHLY_STATEMENT_SQL = f"""
WITH t AS (SELECT * FROM ({LOADED_PAYMENTS_SQL}) p WHERE account_id IS NOT NULL AND paid_on IS NOT NULL),
b AS (SELECT DISTINCT * FROM account_balances),
m AS (SELECT account_id, CAST(date_trunc('month', paid_on) AS DATE) AS month, sum(amount) AS paid_out FROM t GROUP BY 1, 2),
before_month AS (SELECT m.account_id, m.month, sum(t.amount) AS paid FROM m JOIN t ON t.account_id = m.account_id AND t.paid_on < m.month GROUP BY 1, 2),
before_known AS (SELECT b.account_id, sum(t.amount) AS paid FROM b JOIN t ON t.account_id = b.account_id AND t.paid_on < b.balance_on GROUP BY 1),
o AS (SELECT m.*, b.balance + coalesce(k.paid, 0) - coalesce(x.paid, 0) AS opening
      FROM m LEFT JOIN b ON b.account_id = m.account_id LEFT JOIN before_known k ON k.account_id = m.account_id
      LEFT JOIN before_month x ON x.account_id = m.account_id AND x.month = m.month)
SELECT account_id, month, opening AS opening_balance, paid_out, opening - paid_out AS closing_balance FROM o
"""

TRIP_OCCUPANCY_SQL = f"""
SELECT t.trip_id, t.code, t.name, c.capacity, CAST(coalesce(b.n, 0) AS BIGINT) AS travellers,
       CASE WHEN c.capacity > 0 THEN coalesce(b.n, 0) / c.capacity END AS occupancy
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t
LEFT JOIN (SELECT DISTINCT * FROM trip_capacities) c ON c.trip_id = t.trip_id
LEFT JOIN (SELECT trip_id, sum(coalesce(adults, 0) + children) AS n FROM ({ACCEPTED_BOOKINGS_SQL}) a GROUP BY trip_id) b ON b.trip_id = t.trip_id
"""

STUDENT_PROGRESS_SQL = f"""
WITH subjects AS (
  SELECT row_number() OVER (ORDER BY code) AS subject_id, code, name
  FROM (SELECT upper(trim(subject_code)) AS code, min(subject_name) AS name FROM class_records GROUP BY 1) s),
marks AS (SELECT DISTINCT s.subject_id, r.student_id, r.session_id FROM class_records r
          JOIN subjects s ON s.code = upper(trim(r.subject_code)) WHERE r.kind = 'attendance' AND r.session_id IS NOT NULL),
held AS (SELECT subject_id, count(DISTINCT session_id) AS sessions FROM marks GROUP BY 1),
own AS (SELECT subject_id, student_id, count(*) AS attended FROM marks
        WHERE student_id IN (SELECT person_id FROM persons) GROUP BY 1, 2),
grades AS ({RECORDED_GRADES_SQL}),
both_parts AS (SELECT coalesce(o.subject_id, g.subject_id) AS subject_id, coalesce(o.student_id, g.student_id) AS student_id,
                      coalesce(o.attended, 0) AS attended, g.grade, g.points, g.taken_on
               FROM own o FULL JOIN grades g ON g.subject_id = o.subject_id AND g.student_id = o.student_id)
SELECT b.subject_id, s.name AS subject, b.student_id, coalesce(h.sessions, 0) AS sessions, b.attended,
       CASE WHEN h.sessions > 0 THEN b.attended / h.sessions END AS attendance, b.grade, b.points, b.taken_on
FROM both_parts b JOIN subjects s ON s.subject_id = b.subject_id LEFT JOIN held h ON h.subject_id = b.subject_id
"""
