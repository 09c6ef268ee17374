"""Upkeep of the person register and of all tables that name people: merging
people registered more than once, and copies that can be shared."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.common import Run
from tablewright.plans.reports import registered_twice

#: The column of each table that holds a person's id; titles hold a list of them, ``author_ids``.
PERSON_COLUMNS = {
    "accounts": "person_id",
    "order_headers": "customer_id",
    "bookings": "client_id",
    "class_records": "student_id",
}

#: Names and contact data, which tell who somebody is.
PERSONAL_TEXTS = {
    "persons": ("first_name", "middle_name", "last_name", "contact_name", "email", "zip", "account_number"),
    "accounts": ("number",),
    "payments": ("payee", "payee_account", "payee_address"),
    "order_headers": ("ship_name", "ship_address"),
    "class_records": ("teacher",),
}


# -- merging ---------------------------------------------------------------------
def merge_registrations(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group of ``groups`` (person_id, group_id), named by its group_id.

    Each other column takes its latest known value in the group; of equally
    late ones, that of the smallest person_id.
    """
    age = F.struct("modified_at", -F.col("person_id"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in persons.columns if c != "person_id"]
    merged = persons.join(groups.select("person_id", "group_id"), "person_id").groupBy("group_id").agg(*latest)
    return merged.withColumnRenamed("group_id", "person_id").select(persons.columns)


def rename_people(rows: DataFrame, column: str, renamed: DataFrame) -> DataFrame:
    """Rows whose ``column`` has the group_id in place of each person_id of ``renamed``; other ids stay."""
    new = renamed.select(F.col("person_id").alias(column), "group_id")
    return rows.join(new, column, "left").withColumn(column, F.coalesce("group_id", column)).select(rows.columns)


def rename_authors(titles: DataFrame, renamed: DataFrame) -> DataFrame:
    """Titles whose author lists have the group_id in place of each person_id of ``renamed``, at the same place.

    Each different list is rewritten once, so that repeated titles stay repeated.
    """
    authors = titles.select("author_ids").distinct().select("author_ids", F.posexplode("author_ids").alias("place", "person_id"))
    authors = rename_people(authors, "person_id", renamed)
    lists = authors.groupBy("author_ids").agg(F.array_sort(F.collect_list(F.struct("place", "person_id"))).alias("new"))
    return titles.join(lists, "author_ids", "left").withColumn("author_ids", F.coalesce("new.person_id", "author_ids")).select(titles.columns)


def count_mentions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per person_id, how many rows of each referring table name the person."""
    named = [tables[t].select(F.col(c).alias("person_id"), F.lit(t).alias("table")) for t, c in PERSON_COLUMNS.items()]
    named.append(tables["titles"].select(F.explode(F.array_distinct("author_ids")).alias("person_id"), F.lit("titles").alias("table")))
    counts = [F.count_if(F.col("table") == t).alias(t) for t in (*PERSON_COLUMNS, "titles")]
    return reduce(DataFrame.unionByName, named).where("person_id IS NOT NULL").groupBy("person_id").agg(*counts)


def run_persons_merge_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge people registered more than once and point all their rows at the merged record.

    Writes the merged register and the five tables that refer to it, all or
    none, and returns the register with the number of ids merged and of rows
    that name each person.
    """
    run = Run.open(spark, "register", source_dir)
    groups = run.warehouse.write("groups", registered_twice(run.source("persons")))
    renamed = groups.where("person_id <> group_id")
    changed = {t: rename_people(run.source(t), c, renamed) for t, c in PERSON_COLUMNS.items()}
    changed["titles"] = rename_authors(run.source("titles"), renamed)
    changed["persons"] = merge_registrations(run.source("persons"), groups)
    stored = run.warehouse.write_many(changed)
    sizes = groups.where("person_id = group_id").select("person_id", F.col("persons").alias("merged"))
    mentions = count_mentions(stored).withColumnRenamed("order_headers", "orders")
    counts = [c for c in mentions.columns if c != "person_id"]
    merged = stored["persons"].join(sizes, "person_id").join(mentions, "person_id", "left").fillna(0, counts)
    details = [c for c in stored["persons"].columns if c != "person_id"]
    return merged.select("person_id", "merged", *details, "accounts", "orders", "bookings", "class_records", "titles")


# -- pseudonyms ------------------------------------------------------------------
class Pseudonyms:
    """Replacements that only the holder of a secret can compute.

    Texts become the first 128 bits of their HMAC-SHA256.  Ids go through a
    Feistel network of such codes, which maps 64-bit numbers one to one, so
    no two ids can ever meet.  Nothing is looked up: every table can be
    replaced on its own, at any time, and still be joined with the others.

    The keys are part of the query plan.  Keep event logs of such a run as
    safe as the secret.
    """

    ID_STEPS = 8

    def __init__(self, secret: str):
        self._secret = secret.encode()

    def _code(self, purpose: str, value: Column) -> Column:
        """HMAC-SHA256 of a text in hexadecimal, with a key of its own for each purpose."""
        key = hmac.digest(self._secret, purpose.encode(), "sha256").ljust(hashlib.sha256().block_size, b"\0")
        inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)

    def text(self, column: str, value: Column) -> Column:
        return F.substring(self._code(column, value), 1, 32)

    def person_id(self, value: Column) -> Column:
        low = 0xFFFFFFFF

        def step(halves: Column, number: Column) -> Column:
            code = self._code("person_id", F.concat_ws(":", number, halves["right"]))
            mixed = halves["left"].bitwiseXOR(F.conv(F.substring(code, 1, 8), 16, 10).cast("long"))
            return F.struct(halves["right"].alias("left"), mixed.alias("right"))

        halves = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(F.lit(low)).alias("right"))
        steps = F.sequence(F.lit(1), F.lit(self.ID_STEPS))
        new = F.aggregate(steps, halves, step, lambda h: F.shiftleft(h["left"], 32).bitwiseOR(h["right"]))
        return F.when(value.isNotNull(), new)


def pseudonymize(tables: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The seven tables that hold personal data, with ids, names and contact data replaced.

    Equal values of a column stay equal and different ones different; nulls,
    list lengths and all other columns stay.  The purpose of a payment is
    free text that may name people, and becomes null.
    """
    names = Pseudonyms(secret)
    new: dict[str, dict[str, Column]] = {t: {} for t in ("persons", "payments", "titles", *PERSON_COLUMNS)}
    for table, columns in PERSONAL_TEXTS.items():
        new[table] |= {c: names.text(f"{table}.{c}", F.col(c)) for c in columns}
    for table, column in {"persons": "person_id", **PERSON_COLUMNS}.items():
        new[table][column] = names.person_id(F.col(column))
    new["titles"]["author_ids"] = F.transform("author_ids", names.person_id)
    new["persons"]["phones"] = F.transform("phones", lambda phone: names.text("persons.phones", phone))
    new["persons"]["card"] = F.col("card").withField("number", names.text("persons.card.number", F.col("card.number")))
    new["payments"]["purpose"] = F.lit(None).cast("string")
    return {table: tables[table].withColumns(columns) for table, columns in new.items()}


def run_export_pseudonyms(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the tables with personal data that can be shared, and return its persons.

    The same secret gives the same copy.  Without one, a random secret is
    drawn and forgotten, so that nobody can ever repeat the replacements.
    """
    run = Run.open(spark, "pseudonyms", source_dir)
    tables = {t: run.source(t) for t in ("persons", "payments", "titles", *PERSON_COLUMNS)}
    return run.warehouse.write_many(pseudonymize(tables, secret or secrets.token_hex(32)))["persons"]


# -- DuckDB statements of the packaged runs -----------------------------------------
GROUPED_PERSONS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT person_id, kind, lower(rtrim(value)) AS value
  FROM (SELECT person_id, 'email' AS kind, email AS value FROM persons UNION ALL
        SELECT person_id, 'card', card.number FROM persons UNION ALL
        SELECT person_id, 'account', account_number FROM persons) v
  WHERE trim(value) <> ''),
links AS (SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (SELECT p.person_id, coalesce(min(r.b), p.person_id) AS group_id
            FROM (SELECT DISTINCT person_id FROM persons) p LEFT JOIN reached r ON r.a = p.person_id GROUP BY p.person_id)
SELECT person_id, group_id, count(*) OVER (PARTITION BY group_id) AS persons FROM grouped
"""

_LATEST_VALUES = ", ".join(
    f"(list({c} ORDER BY modified_at DESC, p.person_id) FILTER ({c} IS NOT NULL))[1] AS {c}"
    for c in ("title", "first_name", "middle_name", "last_name", "contact_name", "job_title", "email", "phones", "city",
              "country_code", "zip", "account_number", "card", "modified_at")
)
MERGED_PERSONS_SQL = f"""
WITH g AS ({GROUPED_PERSONS_SQL}),
m AS (SELECT g.group_id AS person_id, count(DISTINCT p.person_id) AS merged, {_LATEST_VALUES}
      FROM persons p JOIN g ON g.person_id = p.person_id GROUP BY g.group_id),
a AS (SELECT group_id, count(*) AS n FROM accounts t JOIN g ON g.person_id = t.person_id GROUP BY 1),
o AS (SELECT group_id, count(*) AS n FROM order_headers t JOIN g ON g.person_id = t.customer_id GROUP BY 1),
b AS (SELECT group_id, count(*) AS n FROM bookings t JOIN g ON g.person_id = t.client_id GROUP BY 1),
c AS (SELECT group_id, count(*) AS n FROM class_records t JOIN g ON g.person_id = t.student_id GROUP BY 1),
w AS (SELECT group_id, count(DISTINCT t.n) AS n
      FROM (SELECT n, unnest(author_ids) AS person_id FROM (SELECT row_number() OVER () AS n, author_ids FROM titles) r) t
      JOIN g ON g.person_id = t.person_id GROUP BY 1)
SELECT m.*, coalesce(a.n, 0) AS accounts, coalesce(o.n, 0) AS orders, coalesce(b.n, 0) AS bookings,
       coalesce(c.n, 0) AS class_records, coalesce(w.n, 0) AS titles
FROM m LEFT JOIN a ON a.group_id = m.person_id LEFT JOIN o ON o.group_id = m.person_id
LEFT JOIN b ON b.group_id = m.person_id LEFT JOIN c ON c.group_id = m.person_id LEFT JOIN w ON w.group_id = m.person_id
"""
