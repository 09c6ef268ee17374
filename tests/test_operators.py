import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tablewright.operators.identity import OrderNotUnique, with_identity
from tablewright.operators.joins import left_join_hot_right
from tablewright.operators.merge import merge_latest
from tablewright.operators.quality import (
    LoadRejected,
    Validation,
    duplicates,
    key_violations,
    length_violations,
    null_violations,
    orphans,
)
from tablewright.operators.versions import latest_version


def _order(t):
    return tuple((x is not None, x) if x is not None else (False, 0) for x in t)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


# -- checks ---------------------------------------------------------------------
def test_null_violations_one_row_per_null(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", None), (3, "a", "b"), (2, "a", None)], "id INT, x STRING, y STRING")
    assert rows(null_violations(df, ["x", "y"])) == [("1", "x"), ("1", "y"), ("2", "y"), ("2", "y")]


def test_length_violations_counts_characters(spark):
    df = spark.createDataFrame([(1, "čćžšđ"), (2, "abcdef"), (3, None)], "id INT, s STRING")
    assert rows(length_violations(df, {"s": 5})) == [("2", "s", 6)]


def test_key_violations_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1)], "a INT, b INT")
    assert rows(key_violations(df, ["a", "b"])) == [("1|1", 2, "duplicate"), ("2|NULL", 1, "null")]


def test_duplicates_ignore_case_trailing_spaces_and_nulls_collide(spark):
    df = spark.createDataFrame([("AB",), ("ab ",), ("ab",), (None,), (None,), (" ab",)], "c STRING")
    assert rows(duplicates(df, ["c"])) == [("NULL", 2), ("ab", 3)]


def test_duplicates_with_new_rows(spark):
    stored = spark.createDataFrame([("x@a",)], "email STRING")
    new = spark.createDataFrame([("X@A ",), ("y@a",)], "email STRING")
    assert rows(duplicates(stored, ["email"], new)) == [("x@a", 2)]


def test_orphans_null_key_passes_and_text_ignores_case(spark):
    parent = spark.createDataFrame([("AB",)], "k STRING")
    child = spark.createDataFrame([(1, "ab "), (2, None), (3, "zz"), (3, "zz")], "id INT, k STRING")
    assert rows(orphans(child, "k", parent, "k")) == [("3", "zz"), ("3", "zz")]


def test_validation_runs_all_checks_in_one_pass(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id INT")
    v = Validation("t").add("pk", key_violations(df, ["id"])).add("nn", null_violations(df, ["id"]))
    assert set(v.failures()) == {"pk", "nn"}
    with pytest.raises(LoadRejected):
        v.enforce()
    ok = Validation("t").add("pk", key_violations(df.where("id = 2"), ["id"]))
    assert ok.failures() == {}


# -- keys -----------------------------------------------------------------------
@pytest.mark.parametrize("parts", [1, 3, 7])
def test_identity_does_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(parts)
    keyed = with_identity(df, "key", "k", after=5000, partitions=parts)
    got = rows(keyed.select("k", "key"))
    assert got == [(k, 5001 + k) for k in range(1000)]


def test_identity_seed_and_step(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "name STRING")
    assert rows(with_identity(df, "id", "name", seed=1, step=2)) == [("a", 1), ("b", 3), ("c", 5)]


def test_identity_rejects_repeated_order(spark):
    df = spark.createDataFrame([(1,), (1,)], "k INT")
    with pytest.raises(OrderNotUnique):
        with_identity(df, "id", "k")


def test_left_join_hot_right_equals_outer_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k INT, l STRING")
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30)], "k INT, r INT")
    assert rows(left_join_hot_right(left, right, "k")) == rows(left.join(right, "k", "left").select("k", "l", "r"))


# -- versions and merges -------------------------------------------------------------
def test_latest_version_is_idempotent(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(1, "old", t(2020, 1, 1)), (1, "new", t(2021, 1, 1)), (1, "new", t(2021, 1, 1)), (2, "x", t(2020, 1, 1))],
        "id INT, v STRING, at TIMESTAMP_NTZ",
    )
    once = latest_version(df, "id", "at")
    assert rows(once.select("id", "v")) == [(1, "new"), (2, "x")]
    assert rows(latest_version(once, "id", "at")) == rows(once)


def test_merge_never_applies_older_versions(spark):
    t = dt.datetime
    target = spark.createDataFrame([(1, "b", t(2021, 1, 1)), (2, "x", t(2020, 1, 1))], "id INT, v STRING, at TIMESTAMP_NTZ")
    feed = spark.createDataFrame(
        [(1, "a", t(2020, 6, 1)), (3, "n", t(2022, 1, 1)), (3, "n", t(2022, 1, 1)), (2, "y", t(2022, 1, 1))],
        "id INT, v STRING, at TIMESTAMP_NTZ",
    )
    merged = merge_latest(target, feed, "id", "at")
    assert rows(merged.select("id", "v")) == [(1, "b"), (2, "y"), (3, "n")]
    assert rows(merge_latest(merged, feed, "id", "at")) == rows(merged)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sets(st.integers(-1000, 1000), min_size=1, max_size=40), st.integers(1, 6), st.integers(1, 3))
def test_identity_property_dense_and_ordered(spark, keys, parts, step):
    df = spark.createDataFrame([(k,) for k in keys], "k INT").repartition(parts)
    got = rows(with_identity(df, "id", "k", seed=10, step=step, partitions=parts))
    assert got == [(k, 10 + i * step) for i, k in enumerate(sorted(keys))]
