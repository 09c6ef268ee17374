"""Stored tables after several deliveries against runs over whole feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators.merge import merge_first
from tablewright.plans import maintenance, people, refresh, sales, travel
from tablewright.plans.attendance import load_subjects_rows
from tablewright.plans.bank import LOADED_PAYMENTS_SQL
from tablewright.plans.common import Run
from tablewright.sources.warehouse import Warehouse
from tests.oracle import assert_same, duck

WHOLE = {
    "transactions": LOADED_PAYMENTS_SQL,
    "bookings": travel.ACCEPTED_BOOKINGS_SQL,
    "orders": maintenance.MERGED_ORDERS_SQL,
    "grades": people.RECORDED_GRADES_SQL,
    "stock": sales.ADJUSTED_STOCK_SQL,
}


@pytest.mark.parametrize("parts", [[0, 1, 2], [2, 1, 1, 0, 2]])
def test_deliveries_in_any_order_equal_one_run(spark, odd, tmp_path, parts):
    """Feeds split by chance, so that late rows replace stored ones; some parts come twice."""
    run = Run(spark, odd, Warehouse(spark, str(tmp_path)))
    subjects = load_subjects_rows(run.source("class_records"))
    for part in parts:
        feeds = {name: run.source(name) for name in refresh.ARRIVAL}
        feeds = {name: df.where(F.pmod(F.xxhash64(df.columns[0], arrived), F.lit(3)) == part) for (name, df), arrived in zip(feeds.items(), refresh.ARRIVAL.values())}
        stored = refresh.apply_delivery(run, feeds, subjects)
    con = duck(odd)
    for name, sql in WHOLE.items():
        assert_same(stored[name], con, sql)


def test_delivered_moves_are_computed_once(spark, odd, tmp_path, monkeypatch):
    plans, report = {}, Run.report

    def planned(run, name, rows):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return report(run, name, rows)

    monkeypatch.setattr(Run, "report", planned)
    run = Run(spark, odd, Warehouse(spark, str(tmp_path)))
    feeds = {name: run.source(name) for name in refresh.ARRIVAL}
    refresh.apply_delivery(run, feeds, load_subjects_rows(run.source("class_records")))
    assert "InMemoryTableScan" in plans["stock.rejected"]


def test_refresh_counts_new_and_changed_rows(spark, sf001):
    got = {r.table: r for r in refresh.run_refresh_tables(spark, sf001, dt.datetime(2014, 1, 1)).collect()}
    con = duck(sf001)
    for name, sql in WHOLE.items():
        early = sql
        for feed, arrived in refresh.ARRIVAL.items():
            if name != "grades":
                early = early.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE {arrived} <= TIMESTAMP '2014-01-01')")
        early = early.replace("WHERE kind = 'grade'", "WHERE kind = 'grade' AND recorded_at <= TIMESTAMP '2014-01-01'")
        key = ", ".join(refresh.TABLES[name].key)
        differs = f"SELECT count(*) FROM (SELECT {key} FROM ((FROM ({early}) a) EXCEPT (FROM ({sql}) b)))"
        want = [con.execute(f"SELECT count(*) FROM ({q}) x").fetchone()[0] for q in (early, sql)] + [con.execute(differs).fetchone()[0]]
        assert [got[name].rows_before, got[name].rows_after, got[name].updated] == want, name
    assert got["stock"].updated > 0 and got["orders"].rows_after > got["orders"].rows_before


def test_first_row_of_a_key_is_kept_whenever_it_comes(spark):
    stored = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, None)], "k INT, at INT, v STRING")
    feed = spark.createDataFrame([(1, 4, "new"), (2, 6, "late"), (2, 7, "later"), (4, 1, None)], "k INT, at INT, v STRING")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(merge_first(stored, feed, ["k"], ["at"])) == [(1, 4, "new"), (2, 5, "b"), (3, 5, None), (4, 1, None)]
    assert rows(merge_first(stored, feed, ["k"], ["at"], latest=True)) == [(1, 5, "a"), (2, 7, "later"), (3, 5, None), (4, 1, None)]
    assert rows(merge_first(None, feed, ["k"], ["at"])) == [(1, 4, "new"), (2, 6, "late"), (4, 1, None)]
