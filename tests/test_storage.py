"""Warehouse commits, snapshots and streaming restarts."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.snapshot import IncompleteSnapshot, apply_diff, diff, export_snapshot, restore_snapshot
from tablewright.sources.schemas import declared_schema
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import feeds


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_write_append_and_tokens(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    assert rows(wh.write("t", df)) == [(1, "a")]
    wh.append("t", spark.createDataFrame([(2, "b")], "id BIGINT, v STRING"), token="batch-1")
    again = wh.append("t", spark.createDataFrame([(2, "b")], "id BIGINT, v STRING"), token="batch-1")
    assert rows(again) == [(1, "a"), (2, "b")]
    assert wh.empty("t").count() == 0 and wh.read("t").schema == df.schema


def test_write_many_commits_nothing_when_a_write_fails(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("a", spark.createDataFrame([(1,)], "x INT"))
    bad = spark.createDataFrame([("x",)], "s STRING").select(F.assert_true(F.lit(False)).alias("s"))
    with pytest.raises(Exception):
        wh.write_many({"a": spark.createDataFrame([(2,)], "x INT"), "b": bad})
    assert rows(wh.read("a")) == [(1,)] and not wh.exists("b")


def test_snapshot_round_trip_keeps_types(spark, scratch):
    df = spark.createDataFrame(
        [(1, ["a", None], (1, "x"), D("1.2345"), dt.datetime(2020, 1, 1)), (1, ["a", None], (1, "x"), D("1.2345"), dt.datetime(2020, 1, 1)),
         (2, [], None, None, None)],
        "id BIGINT, xs ARRAY<STRING>, s STRUCT<n: INT, t: STRING>, m DECIMAL(19,4), at TIMESTAMP_NTZ",
    )
    out = export_snapshot(spark, {"t": df}, scratch)
    back = restore_snapshot(spark, out.path)["t"]
    assert out.counts == {"t": 3} and back.schema == df.schema and rows(back) == rows(df)
    with pytest.raises(IncompleteSnapshot):
        restore_snapshot(spark, scratch + "/nothing-here")


row = st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from(["a", "b"])), st.one_of(st.none(), st.integers(0, 2)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=6, unique_by=lambda r: r[0]), st.lists(row, max_size=6, unique_by=lambda r: r[0]))
def test_restoring_a_diff_gives_the_current_table(spark, base_rows, current_rows):
    schema = "k INT, v STRING, n INT"
    base = spark.createDataFrame(base_rows, schema)
    current = spark.createDataFrame(current_rows, schema)
    changes = diff(base, current, "k")
    assert rows(apply_diff(base, changes, "k")) == rows(current)
    unchanged = {r[0] for r in base_rows} & {r[0] for r in current_rows} - {r.k for r in changes.collect()}
    assert all(dict((r[0], r) for r in base_rows)[k] == dict((r[0], r) for r in current_rows)[k] for k in unchanged)


def _moves(spark, rows_):
    return spark.createDataFrame(
        rows_,
        "move_id BIGINT, product_id BIGINT, warehouse STRING, quantity INT, moved_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    )


def test_stream_restart_counts_each_move_once(spark, scratch):
    t = dt.datetime(2014, 1, 1)
    feed = f"{scratch}/feed"
    _moves(spark, [(1, 7, "North", 5, t, t), (2, 7, " north ", 3, t, t)]).coalesce(1).write.parquet(f"{feed}/a")
    wh = Warehouse(spark, f"{scratch}/wh")
    first = feeds.stock_levels(spark, f"{feed}/*", wh)
    assert rows(first.select("product_id", "warehouse", "quantity", "moves")) == [(7, "north", 8, 2)]
    # a later delivery repeats move 2 and brings a move that happened long before
    late = t - dt.timedelta(days=40)
    _moves(spark, [(2, 7, " north ", 3, t, t), (3, 7, "NORTH", 10, late, t), (4, 8, None, 1, t, t)]).coalesce(1).write.parquet(f"{feed}/b")
    second = feeds.stock_levels(spark, f"{feed}/*", wh)
    assert rows(second.select("product_id", "warehouse", "quantity", "moves")) == [(7, "north", 18, 3)]
    assert rows(feeds.stock_levels(spark, f"{feed}/*", wh)) == rows(second)


@pytest.mark.parametrize("table, job, log", [
    ("payments", feeds.payments_daily, "payments_daily"),
    ("stock_moves", feeds.stock_levels, "stock_levels"),
    ("class_records", feeds.class_attendance, "presence"),
    ("bookings", feeds.trip_bookings, "first_bookings"),
])
def test_many_small_files_are_one_batch(spark, scratch, table, job, log):
    spark.createDataFrame([], declared_schema(table)).write.parquet(f"{scratch}/feed/none")
    for n in range(9):
        shutil.copytree(f"{scratch}/feed/none", f"{scratch}/feed/{n}")
    wh = Warehouse(spark, f"{scratch}/wh")
    job(spark, f"{scratch}/feed/*", wh)
    assert wh.tokens(log) == {"batch-0"}


@pytest.mark.parametrize("table, job, log", [
    ("stock_moves", feeds.stock_levels, "stock_levels"),
    ("class_records", feeds.class_attendance, "presence"),
])
def test_state_partitions_do_not_follow_the_session(spark, scratch, table, job, log):
    spark.createDataFrame([], declared_schema(table)).write.parquet(f"{scratch}/feed")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "120")
    try:
        job(spark, f"{scratch}/feed", Warehouse(spark, f"{scratch}/wh"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "120"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stores = [s for s in os.listdir(f"{scratch}/wh/_checkpoints/{log}/state/0") if s.isdigit()]
    assert len(stores) == 32


def test_mismatching_source_is_refused(spark, scratch):
    from tablewright.sources.raw import SchemaMismatch, read_source

    # a trips file whose price arrives as text instead of a decimal
    bad = spark.createDataFrame(
        [(1, "1", "x", "20190801", "20190802", "50.00", None)],
        "trip_id BIGINT, code STRING, name STRING, departs STRING, returns STRING, price STRING, description STRING",
    )
    bad.write.parquet(f"{scratch}/trips.parquet")
    with pytest.raises(SchemaMismatch) as err:
        read_source(spark, scratch, "trips")
    assert "price is string instead of decimal(18,2)" in str(err.value)


def test_sorted_layout_lookups_match_full_search(spark, scratch):
    from tablewright.functions.text import text_key
    from tablewright.operators.layout import lookup, prefix_lookup, write_sorted

    # made-up product codes, some differing only in case or trailing spaces
    products = spark.createDataFrame(
        [(1, "FR-1", "a"), (2, "fr-1 ", "b"), (3, "FR-2", "c"), (4, "BK-1", "d"), (5, None, "e")],
        "product_id BIGINT, product_number STRING, name STRING",
    )
    layout = write_sorted(products, f"{scratch}/layout", ["product_number"], include=["name"])
    assert layout.columns == ["product_number", "name", "lookup_key"]
    full = products.withColumn("k", text_key("product_number"))
    for value in ["FR-1", "fr-1  ", "BK-1", "none"]:
        want = sorted(r.name for r in full.where(full.k == value.rstrip().lower()).collect())
        assert sorted(r.name for r in lookup(layout, value).collect()) == want
    for prefix in ["fr", "F", "B", "x"]:
        want = sorted(r.name for r in full.where(full.k.startswith(prefix.lower())).collect())
        assert sorted(r.name for r in prefix_lookup(layout, prefix).collect()) == want


def test_stream_over_an_empty_feed_is_empty(spark, scratch):
    import os

    os.makedirs(f"{scratch}/feed")
    out = feeds.payments_daily(spark, f"{scratch}/feed", Warehouse(spark, f"{scratch}/wh"))
    assert out.count() == 0 and out.columns == ["account_id", "paid_on", "payments", "amount"]


def test_transactions_are_appended_once_per_id(spark, scratch):
    from types import SimpleNamespace

    from tablewright.plans.bank import append_transactions

    run = SimpleNamespace(warehouse=Warehouse(spark, scratch))
    schema = "transaction_id BIGINT, amount DECIMAL(18,2)"
    append_transactions(run, spark.createDataFrame([(1, D("1.00")), (2, D("2.00"))], schema), "feed-a")
    added = append_transactions(run, spark.createDataFrame([(2, D("2.00")), (3, D("3.00"))], schema), "feed-b")
    assert rows(added) == [(3, D("3.00"))]
    append_transactions(run, spark.createDataFrame([(2, D("2.00")), (3, D("3.00"))], schema), "feed-b")
    assert sorted(r.transaction_id for r in run.warehouse.read("transactions").collect()) == [1, 2, 3]


def test_raw_ingest_refuses_a_mismatching_file(spark, scratch, sf0001):
    import shutil

    from tablewright.plans.maintenance import run_raw_ingest
    from tablewright.sources.schemas import RAW_TABLES

    for t in RAW_TABLES:
        if t != "trips":
            shutil.copy(f"{sf0001}/{t}.parquet", f"{scratch}/{t}.parquet")
    # a trips file whose price arrives as text
    spark.createDataFrame(
        [(1, "1", "x", "20190801", "20190802", "50.00", None)],
        "trip_id BIGINT, code STRING, name STRING, departs STRING, returns STRING, price STRING, description STRING",
    ).write.parquet(f"{scratch}/trips.parquet")
    out = {r.table: (r.rows, r.repeats) for r in run_raw_ingest(spark, scratch).collect()}
    assert "trips" not in out and len(out) == len(RAW_TABLES) - 1
    assert out["products"][1] == 0
    again = {r.table: (r.rows, r.repeats) for r in run_raw_ingest(spark, scratch).collect()}
    assert again == out
