"""Queries whose output is random or open: checked by brute force and laws."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.spec import ConformError, TableSpec, conform, validation
from tablewright.operators.versions import current_persons
from tablewright.plans import people
from tablewright.sources import read_source

TOKEN = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-$")


def test_contacts_extract_against_brute_force(spark, sf001):
    persons = read_source(spark, sf001, "persons")
    got = people.contacts_extract(persons).orderBy("position").collect()
    current = current_persons(persons).collect()
    expected = []
    for p in current:
        for i, phone in enumerate(p.phones):
            expected.append((p.last_name, p.first_name, p.person_id, phone, i, p))
    expected.sort(key=lambda t: ((t[0] is not None, t[0] or ""), (t[1] is not None, t[1] or ""), t[2], t[3], t[4]))
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    for r, (last, first, pid, phone, _, p) in zip(got, expected):
        assert (r.person_id, r.last_name, r.first_name, r.phone) == (pid, last, first, phone)
        assert r.title == (p.title if p.title is not None else "NA")
        assert r.card_number == (p.card.number if p.card is not None else None)
        assert r.user_name == (f"{first}.{last}" if first is not None and last is not None else None)
        assert TOKEN.match(r.token)
    assert len({r.token for r in got}) == len(got)


def test_drop_cardholders_law(spark, sf001):
    contacts = people.contacts_extract(read_source(spark, sf001, "persons")).checkpoint(eager=True)
    kept = people.drop_cardholders(contacts)
    assert kept.where(F.col("card_number").isNotNull()).count() == 0
    assert kept.count() == contacts.where(F.col("card_number").isNull()).count()


@pytest.fixture()
def spec():
    schema = StructType.fromDDL("id STRING, name STRING, notes STRING, created_on DATE")
    return TableSpec(
        name="publishers",
        schema=schema,
        key=["id"],
        unique=[["name"]],
        required=["id", "name"],
        lengths={"id": 4},
        defaults={"notes": "No notes yet.", "created_on": dt.date(2017, 6, 20)},
    )


def test_conform_by_name_fills_defaults_only_when_omitted(spark, spec):
    rows = spark.createDataFrame([("0001", "Press", None)], "ID STRING, name STRING, created_on DATE")
    out = conform(rows, spec).first()
    assert (out.id, out.name, out.notes, out.created_on) == ("0001", "Press", "No notes yet.", None)
    with pytest.raises(ConformError):
        conform(spark.createDataFrame([("x",)], "colour STRING"), spec)


def test_conform_by_position_casts(spark, spec):
    rows = spark.createDataFrame([(1, "Press")], "a INT, b STRING")
    out = conform(rows, spec, by="position").first()
    assert (out.id, out.name, out.notes) == ("1", "Press", "No notes yet.")


def test_append_checks_stored_and_new_rows_together(spark, spec):
    stored = conform(spark.createDataFrame([("0001", "Press")], "id STRING, name STRING"), spec)
    new = conform(spark.createDataFrame([("0002", "PRESS "), ("00003", "Other"), ("0004", None)], "id STRING, name STRING"), spec)
    failed = validation(spec, stored, new).failures()
    assert set(failed) == {"unique_name", "length", "not_null"}
    ok = conform(spark.createDataFrame([("0005", "Fresh")], "id STRING, name STRING"), spec)
    assert validation(spec, stored, ok).failures() == {}
