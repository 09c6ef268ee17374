"""Merged registrations and copies without personal data."""

import datetime as dt
import hmac

import pytest
from pyspark.sql import functions as F

from tablewright.plans import register, reports
from tablewright.sources import read_source
from tests.oracle import assert_same, duck, rows_of_spark

SECRET = "made up for the test"
TABLES = ("persons", "payments", "titles", *register.PERSON_COLUMNS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_persons_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(register.run_persons_merge_duplicates(spark, path), duck(path), register.MERGED_PERSONS_SQL)
    assert_same(reports.run_persons_group_duplicates(spark, path), duck(path), register.GROUPED_PERSONS_SQL)


def test_merging_again_changes_nothing(spark, sf001):
    persons = read_source(spark, sf001, "persons")
    once = register.merge_registrations(persons, reports.registered_twice(persons)).checkpoint()
    groups = reports.registered_twice(once)
    assert groups.where("persons <> 1").isEmpty() and once.count() < persons.select("person_id").distinct().count()
    assert rows_of_spark(register.merge_registrations(once, groups)) == rows_of_spark(once)


def test_the_latest_known_value_wins(spark):
    t = lambda n: dt.datetime(2014, 1, n)
    rows = [(1, "A", None, t(1)), (2, None, "x", t(3)), (3, "C", "y", t(2)), (4, "D", "z", t(2)), (9, None, None, t(1))]
    persons = spark.createDataFrame(rows, "person_id BIGINT, title STRING, zip STRING, modified_at TIMESTAMP_NTZ")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (9, 9)], "person_id BIGINT, group_id BIGINT")
    got = {tuple(r) for r in register.merge_registrations(persons, groups).collect()}
    assert got == {(1, "C", "x", t(3)), (9, None, None, t(1))}


def test_author_lists_keep_their_order_and_length(spark):
    lists = [[5, 2, 3, 2], [5, 2, 3, 2], [], None, [None, 3], [7]]
    titles = spark.createDataFrame([("t", a, "n") for a in lists], "title_id STRING, author_ids ARRAY<BIGINT>, new_notes STRING")
    renamed = spark.createDataFrame([(2, 1), (3, 1)], "person_id BIGINT, group_id BIGINT")
    got = [r.author_ids for r in register.rename_authors(titles, renamed).collect()]
    assert sorted(got, key=repr) == sorted([[5, 1, 1, 1], [5, 1, 1, 1], [], None, [None, 1], [7]], key=repr)


def replaced(value):
    """The values below a replaced one: the parts of lists and the number of a card."""
    return value if isinstance(value, list) else [value.number] if hasattr(value, "number") else [value]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_copy_has_other_names_that_still_join(spark, request, folder):
    path = request.getfixturevalue(folder)
    originals = {t: read_source(spark, path, t) for t in TABLES}
    copies = register.pseudonymize(originals, SECRET)
    ids = {}
    for table, original in originals.items():
        assert copies[table].schema.simpleString() == original.schema.simpleString()
        both = original.select(F.struct("*").alias("old")).withColumn("n", F.monotonically_increasing_id())
        both = both.join(copies[table].select(F.struct("*").alias("new")).withColumn("n", F.monotonically_increasing_id()), "n").collect()
        assert len(both) == original.count()
        changed = {*register.PERSONAL_TEXTS.get(table, ()), *(("phones", "card") if table == "persons" else ())}
        people = {"persons": "person_id", "titles": "author_ids", **register.PERSON_COLUMNS}.get(table)
        for column in original.columns:
            pairs = [(r.old[column], r.new[column]) for r in both]
            if column == "purpose":
                assert {new for _, new in pairs} == {None}
            elif column in changed or column == people:
                assert all((old is None) == (new is None) for old, new in pairs)
                values = ids if column == people else {}
                for old, new in pairs:
                    if old is not None:
                        assert len(replaced(old)) == len(replaced(new))
                        for a, b in zip(replaced(old), replaced(new)):
                            assert values.setdefault(a, b) == b and (a is None or a != b)
                assert len(set(values.values())) == len(values)
            else:
                assert all(old == new for old, new in pairs)


def test_pseudonyms_depend_on_the_secret(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, None]
    df = spark.createDataFrame([(n, "Žana") for n in ids], "id BIGINT, name STRING")
    one, same, other = ([tuple(r) for r in df.select(p.person_id(F.col("id")), p.text("t.name", F.col("name"))).collect()]
                        for p in map(register.Pseudonyms, (SECRET, SECRET, "another")))
    assert one == same and one[-1][0] is None and len({n for n, _ in one}) == len(ids)
    assert not {n for n, _ in one[:-1]} & {n for n, _ in other}
    key = hmac.digest(SECRET.encode(), b"t.name", "sha256")
    assert one[0][1] == hmac.new(key, "Žana".encode(), "sha256").hexdigest()[:32] != other[0][1]


def test_the_written_copy_is_returned(spark, sf0001):
    written = register.run_export_pseudonyms(spark, sf0001, SECRET)
    assert rows_of_spark(written) == rows_of_spark(register.pseudonymize({t: read_source(spark, sf0001, t) for t in TABLES}, SECRET)["persons"])
