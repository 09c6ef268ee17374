"""Reports on small made-up tables, and against SQL."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tablewright.operators.quality import orphans
from tablewright.plans import reports
from tablewright.sources import read_source
from tests.oracle import assert_same, duck

CASES = {
    "stock": (reports.run_stock_reorder_report, reports.STOCK_TO_REORDER_SQL),
    "statement": (reports.run_bank_monthly_statement, reports.MONTHLY_STATEMENT_SQL),
    "occupancy": (reports.run_travel_occupancy, reports.TRIP_OCCUPANCY_SQL),
    "progress": (reports.run_class_progress_report, reports.STUDENT_PROGRESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_statement_opens_before_the_known_balance(spark):
    paid = spark.createDataFrame(
        [(1, dt.date(2014, 2, 3), D("30.00")), (1, dt.date(2014, 2, 10), D("20.00")), (2, dt.date(2014, 3, 1), D("5.00"))],
        "account_id long, paid_on date, amount decimal(18,2)",
    )
    known = spark.createDataFrame([(1, dt.date(2014, 2, 10), D("100.00"))], "account_id long, balance_on date, balance decimal(18,2)")
    got = {r.account_id: (r.opening_balance, r.paid_out, r.closing_balance) for r in reports.monthly_statement(paid, known).collect()}
    assert got == {1: (D("130.00"), D("50.00"), D("80.00")), 2: (None, D("5.00"), None)}


def test_people_are_grouped_through_others(spark, sf001):
    persons = read_source(spark, sf001, "persons")
    leader = {}

    def root(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for p in persons.collect():
        root(p.person_id)
        for kind, value in (("email", p.email), ("card", p.card and p.card.number), ("account", p.account_number)):
            if value and value.strip():
                a, b = root(p.person_id), root((kind, value.rstrip().lower()))
                leader[a] = b
    groups = {}
    for x in list(leader):
        if isinstance(x, int):
            groups.setdefault(root(x), []).append(x)
    want = sorted((x, min(group), len(group)) for group in groups.values() for x in group)
    assert sorted(map(tuple, reports.run_persons_group_duplicates(spark, sf001).collect())) == want


def test_every_rule_is_counted(spark, sf001):
    got = {(r.check, r.table, r["columns"]): r.violations for r in reports.run_validate_tables(spark, sf001).collect()}
    assert len(got) == len(reports.RULES)
    lost = orphans(read_source(spark, sf001, "order_details"), "product_id", read_source(spark, sf001, "products"), "product_id")
    assert got["foreign_key", "order_details", "product_id"] == lost.count() > 0
