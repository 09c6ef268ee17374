"""Keys, references and similar names against plain versions."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import discovery, similarity
from tablewright.operators.similarity import similar_texts
from tablewright.plans.discovery import names_borne, run_discover_keys, run_persons_similar_names, similar_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_similar_texts_match_brute_force(spark, distance):
    """Names made up for the test, short ones, letters with marks and an emoji included."""
    names = ["", "a", "b", "ab", "abc", "xyz", "ana kovač", "anna kovac", "ana kovac", "an kova", "🙂 li", "li", "marko horvat", "mrako horvat", "horvat marko", "aaaa", "aaaaaaa"]
    got = {tuple(r) for r in similar_texts(spark.createDataFrame([(n,) for n in names], "name STRING"), "name", distance).collect()}
    assert got == {(*sorted((a, b)), edits(a, b)) for a, b in combinations(names, 2) if edits(a, b) <= distance}


@pytest.mark.parametrize("hashes", [50, similarity.REST_HASHES])
def test_numbered_texts_match_brute_force(spark, monkeypatch, hashes):
    """Names made up for the test; rests that share a hash by chance change nothing, nor does the order of the numbers."""
    monkeypatch.setattr(similarity, "REST_HASHES", hashes)
    names = ["", "ana kovač", "anna kovac", "ana kovac", "an kova", "🙂 li", "li", "marko horvat", "mrako horvat", "horvat marko"]
    texts = spark.createDataFrame([(n, 7 * k % 10) for k, n in enumerate(names)], "name STRING, number BIGINT")
    got = [tuple(r) for r in similar_texts(texts, "name", 2, "number").collect()]
    assert sorted(got) == sorted((*sorted((a, b)), edits(a, b)) for a, b in combinations(names, 2) if edits(a, b) <= 2)


def test_only_names_and_versions_are_sorted_out(spark, odd):
    plan = names_borne(spark.read.parquet(f"{odd}/persons.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "last_name" in plan and "phones" not in plan


def test_similar_names_are_never_broadcast(spark):
    """The rests of a few short names, made up for the test, are many times larger than the names."""
    persons = spark.createDataFrame([(n, "Ana", f"Horvat{n}", None) for n in range(20)], "person_id BIGINT, first_name STRING, last_name STRING, modified_at TIMESTAMP_NTZ")
    plan = similar_names(persons.withColumn("modified_at", F.lit("2014-01-01").cast("timestamp_ntz")), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similar_names_of_the_register(spark, odd):
    current = {}
    for r in spark.read.parquet(f"{odd}/persons.parquet").collect():
        if r.person_id not in current or current[r.person_id].modified_at < r.modified_at:
            current[r.person_id] = r
    names = Counter(" ".join(f"{r.first_name} {r.last_name}".lower().split()) for r in current.values())
    asked = sorted(names)[::5]
    expected = {(*sorted((a, b)), names[min(a, b)], names[max(a, b)], edits(a, b)) for a in asked for b in names if a != b and abs(len(a) - len(b)) < 3 and edits(a, b) <= 2}
    got = {tuple(r) for r in run_persons_similar_names(spark, odd).collect()}
    assert expected <= got and {r for r in got if r[0] in asked or r[1] in asked} == expected


def test_declared_keys_are_found(spark, sf001):
    found = run_discover_keys(spark, sf001).collect()
    keys = {(r.table, r.columns) for r in found if r.kind == "key"}
    declared = {"products": "product_id", "order_details": "detail_id", "stock_moves": "move_id", "accounts": "account_id", "payments": "payment_id",
                "trips": "trip_id", "trip_capacities": "trip_id", "publishers": "publisher_id", "titles": "title_id", "class_records": "record_id"}
    assert set(declared.items()) <= keys and ("order_headers", "order_id") not in keys
    assert ("order_headers", "order_id,modified_at") in keys or ("order_headers", "modified_at") in keys
    links = {(r.table, r.columns, r.parent, r.parent_column): r.matched for r in found if r.kind == "reference"}
    assert links["order_details", "product_id", "products", "product_id"] >= 0.98
    assert links["trip_capacities", "trip_id", "trips", "trip_id"] == 1.0


@pytest.mark.parametrize("sample", [4, discovery.SAMPLE_ROWS])
def test_keys_and_references_match_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", sample)
    left = [(n, n // 2, n % 2, n % 3 or None, "x", [n]) for n in range(12)]
    right = [(n, str(n), n % 5) for n in range(0, 20, 2)]
    tables = {
        "left": spark.createDataFrame(left, "a BIGINT, b BIGINT, c BIGINT, d BIGINT, e STRING, f ARRAY<BIGINT>"),
        "right": spark.createDataFrame(right, "k BIGINT, s STRING, t BIGINT"),
        "none": spark.createDataFrame([], "k BIGINT"),
    }
    keys = discovery.smallest_keys(tables, 3)
    assert set(keys) == {("left", ("a",)), ("left", ("b", "c")), ("right", ("k",)), ("right", ("s",))}
    found = {r[:4]: r[4] for r in discovery.references(tables, keys, 0.5)}
    assert found == {("left", "a", "right", "k"): 0.5, ("left", "b", "right", "k"): 0.5, ("left", "c", "right", "k"): 0.5, ("left", "d", "right", "k"): 0.5,
                     ("right", "k", "left", "a"): 0.6, ("right", "t", "left", "a"): 1.0}


def test_columns_beside_a_nearly_unique_one_are_tested_on_few_rows(spark, monkeypatch):
    """Rows 0 and 1 share their number, so only they can agree in it and another column."""
    read, explode = {}, discovery._exploded

    def counted(tables, sets, *share):
        for name, columns in sets:
            read[columns] = max(read.get(columns, 0), tables[name].count())
        return explode(tables, sets, *share)

    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 20)
    monkeypatch.setattr(discovery, "_exploded", counted)
    rows = spark.range(2000).selectExpr("greatest(id, 1) AS number", "id % 2 AS side", "id % 3 DIV 2 AS other")
    assert discovery.smallest_keys({"rows": rows}, 2) == [("rows", ("number", "side"))]
    assert read["number",] == 2000 and read["number", "side"] < 100


def test_few_rows_rule_out_most_sets(spark, monkeypatch):
    read, explode = {}, discovery._exploded

    def counted(tables, sets, *share):
        for name, columns in sets:
            read[columns] = max(read.get(columns, 0), tables[name].count())
        return explode(tables, sets, *share)

    monkeypatch.setattr(discovery, "FIRST_ROWS", 20)
    monkeypatch.setattr(discovery, "_exploded", counted)
    rows = spark.range(2000).selectExpr("id", "id % 2 AS side", "id % 3 AS other")
    assert discovery.smallest_keys({"rows": rows}, 2) == [("rows", ("id",))]
    assert read["id",] == 2000 and max(read["side",], read["other",], read["side", "other"]) < 100


def test_columns_of_all_types_are_compared_together(spark, monkeypatch):
    """Days have the hashes of their numbers, but only columns of the same type are compared."""
    passes, explode = [], discovery._exploded
    monkeypatch.setattr(discovery, "_exploded", lambda tables, sets, *share: passes.append(share) or explode(tables, sets, *share))
    days = "date_add(DATE '1970-01-01', n) AS day"
    tables = {
        "parent": spark.range(40).selectExpr("CAST(id AS INT) AS n").selectExpr("n", days, "CAST(n AS STRING) AS code"),
        "child": spark.range(80).selectExpr("CAST(id DIV 2 AS INT) AS n", "id").selectExpr("IF(n = 0, NULL, n) AS n", days, "IF(n < 20, CAST(n AS STRING), NULL) AS code", "CAST(NULL AS STRING) AS empty"),
    }
    keys = [("parent", ("n",)), ("parent", ("day",)), ("parent", ("code",))]
    found = discovery.references(tables, keys, 0.98)
    assert sorted(found) == [("child", c, "parent", c, 1.0) for c in ("code", "day", "n")]
    assert len(passes) == 2
