"""Tables that come as several files, and files that arrive after a first run."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from tablewright.operators.quality import Validation, duplicates
from tablewright.operators.spec import TableSpec, validation
from tablewright.plans import attendance, bank, maintenance, people, sales, travel
from tablewright.plans.common import Run, load_table
from tablewright.sources.raw import SchemaMismatch, read_source
from tablewright.sources.schemas import RAW_TABLES
from tablewright.sources.warehouse import Warehouse, WarehouseError
from tablewright.streaming import feeds

#: Job, its feed, and the stored table to compare (None: what the run returns).
JOBS = {
    "payments": (bank.run_bank_load_payments, "payments", ("bank", "transactions")),
    "grades": (people.run_grades_record, "class_records", ("grades", "grades")),
    "bookings": (travel.run_travel_add_bookings, "bookings", None),
    "orders": (maintenance.run_orders_merge_feed, "order_headers", None),
    "ingest": (maintenance.run_raw_ingest, "payments", None),
    "stock_stream": (feeds.run_stock_levels_stream, "stock_moves", None),
    "bookings_stream": (feeds.run_trip_bookings_stream, "bookings", None),
    "payments_stream": (feeds.run_payments_daily_stream, "payments", None),
    "attendance_stream": (feeds.run_class_attendance_stream, "class_records", None),
    "orders_stream": (feeds.run_orders_current_stream, "order_headers", None),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_a_later_delivery_gives_the_result_of_one_run(spark, sf0001, tmp_path, name):
    job, feed, stored = JOBS[name]
    rows = spark.read.parquet(f"{sf0001}/{feed}.parquet")
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*[c for c in rows.columns if c != "phones"]), F.lit(3)))
    for folder in ("late", "whole"):
        os.makedirs(tmp_path / folder)
        for table in os.listdir(sf0001):
            if table != f"{feed}.parquet":
                os.symlink(f"{sf0001}/{table}", tmp_path / folder / table)

    def deliver(folder, part):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(str(tmp_path / folder / f"{feed}.parquet"))

    def result(folder):
        found = job(spark, str(tmp_path / folder))
        if stored:
            found = Warehouse.for_job(spark, stored[0], str(tmp_path / folder)).read(stored[1])
        return sorted(map(str, found.collect()))

    deliver("late", 0)
    deliver("late", 1)
    first = result("late")
    deliver("late", 2)
    late = result("late")
    for part in range(3):
        deliver("whole", part)
    assert late == result("whole") and late != first
    assert result("late") == late


def test_one_differing_file_is_refused(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/bookings.parquet")
    path = str(tmp_path / "bookings.parquet")
    rows.write.parquet(path)
    rows.withColumn("extra", F.lit(1)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "bookings")


def test_one_file_without_a_column_is_refused(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/bookings.parquet")
    path = str(tmp_path / "with spaces" / "bookings.parquet")
    rows.write.parquet(path)
    assert read_source(spark, str(tmp_path / "with spaces"), "bookings").count() == rows.count()
    rows.drop("children").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path / "with spaces"), "bookings")


def test_ingest_of_refused_tables_only_is_empty(spark, tmp_path):
    for table in RAW_TABLES:
        spark.range(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert maintenance.run_raw_ingest(spark, str(tmp_path)).count() == 0


def test_sessions_are_stored_once(spark, sf0001, tmp_path):
    shutil.copytree(sf0001, tmp_path / "in")
    folder = str(tmp_path / "in")
    attendance.run_class_load_subjects(spark, folder)
    attendance.run_class_add_sessions(spark, folder)
    sessions = Warehouse.for_job(spark, "attendance", folder).read("sessions")
    assert sessions.count() == sessions.select("session_id").distinct().count() > 0


def test_a_stopped_commit_leaves_the_table_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("t", spark.range(3))
    (tmp_path / "t" / "_manifest" / "0000000001.json").touch()
    assert warehouse.read("t").count() == 3
    assert warehouse.append("t", spark.range(2), "next").count() == 5


def test_a_stop_between_commits_changes_no_table(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_many({"a": spark.range(3), "b": spark.range(3)})
    write = warehouse._write_new_file

    def stop_at_b(path, text):
        if "/b/" in path:
            raise OSError("stopped")
        write(path, text)

    monkeypatch.setattr(warehouse, "_write_new_file", stop_at_b)
    with pytest.raises(WarehouseError):
        warehouse.write_many({"a": spark.range(1), "b": spark.range(1)})
    monkeypatch.undo()
    assert warehouse.read("a").count() == warehouse.read("b").count() == 3


def test_an_append_is_refused_only_for_its_own_faults(spark):
    spec = TableSpec("t", spark.range(1).schema, key=["id"])
    stored = spark.createDataFrame([(1,), (1,)], "id long")
    assert validation(spec, stored, spark.createDataFrame([(2,)], "id long")).failures() == {}
    assert set(validation(spec, stored, spark.createDataFrame([(1,)], "id long")).failures()) == {"primary_key"}


def test_a_null_study_mode_conflicts(spark):
    students = spark.createDataFrame([(1, "101", "Redovan")], "student_id long, file_no string, study_mode string")
    requests = spark.createDataFrame([("101", "X"), ("101", None)], "file_no string, study_mode string")
    with pytest.raises(attendance.AmbiguousUpdate):
        attendance.set_study_mode(students, requests)


def test_cards_search_without_arguments_returns_every_holder(spark, sf0001):
    assert people.run_cards_search(spark, sf0001).count() == people.run_cards_by_type(spark, sf0001, "%").count()


def test_products_added_later_are_guarded(spark, sf0001, tmp_path):
    products = spark.read.parquet(f"{sf0001}/products.parquet")
    path = str(tmp_path / "products.parquet")
    products.where("product_id <> 707").write.parquet(path)
    assert sales.run_sales_protect_products(spark, str(tmp_path)).isEmpty()
    products.where("product_id = 707").write.mode("append").parquet(path)
    assert sales.run_sales_protect_products(spark, str(tmp_path)).count() == 1


def test_changes_of_a_refused_load_are_not_stored(spark, tmp_path):
    run = Run.open(spark, "codes", str(tmp_path))
    check = lambda rows: Validation("codes").add("unique", duplicates(rows, ["code"]))
    offered = spark.createDataFrame([(1, "a"), (2, "a")], "id long, code string")
    refused = load_table(run, "codes", offered, check)
    assert {r.code for r in refused.change(run, refused.rows.withColumn("code", F.upper("code"))).collect()} == {"A"}
    assert not run.warehouse.exists("codes")
    loaded = load_table(run, "codes", offered.where("id = 1"), check)
    loaded.change(run, loaded.rows.withColumn("code", F.upper("code")))
    assert [tuple(r) for r in run.warehouse.read("codes").collect()] == [(1, "A")]
