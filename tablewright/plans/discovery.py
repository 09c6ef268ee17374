"""What the data itself tells: keys, references and nearly equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import join_or_null, trimmed
from tablewright.operators.discovery import known_values, references, smallest_keys
from tablewright.operators.similarity import similar_texts
from tablewright.operators.versions import current_persons
from tablewright.plans.common import Run
from tablewright.sources.schemas import ALL_TABLES

KEY_SCHEMA = "kind STRING, table STRING, columns STRING, parent STRING, parent_column STRING, matched DOUBLE"


def run_discover_keys(spark: SparkSession, source_dir: str, most_columns: int = 3, least_matched: float = 0.98) -> DataFrame:
    """Smallest keys of all tables, and columns that refer to them, chance finds included."""
    run = Run.open(spark, "discovery", source_dir)
    tables = {name: run.warehouse.stage(f"distinct/{name}", run.source(name).distinct())[1] for name in ALL_TABLES}
    known = known_values(tables)
    keys = smallest_keys(tables, most_columns, known)
    found = [("key", table, ",".join(columns), None, None, None) for table, columns in keys]
    found += [("reference", *reference) for reference in references(tables, keys, least_matched, known)]
    return spark.createDataFrame(found, KEY_SCHEMA)


def names_borne(persons: DataFrame) -> DataFrame:
    """Full names of the current persons in lower case and with single spaces, and how many bear each."""
    full = F.regexp_replace(trimmed(F.lower(join_or_null(["first_name", "last_name"], " "))), r"\s+", " ")
    named = persons.select("person_id", "modified_at", "first_name", "last_name")
    return current_persons(named).select(full.alias("name")).where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("persons"))


def similar_names(persons: DataFrame, distance: int) -> DataFrame:
    """Pairs of different names at most ``distance`` characters apart, with the people who bear each."""
    names = names_borne(persons).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    found = similar_texts(names, "name", distance, "number").select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance")
    for side in ("a", "b"):
        borne = names.select(F.col("name").alias(f"name_{side}"), F.col("persons").alias(f"persons_{side}"))
        found = found.join(borne.hint("merge"), f"name_{side}")
    return found.select("name_a", "name_b", "persons_a", "persons_b", "distance")


def run_persons_similar_names(spark: SparkSession, source_dir: str, distance: int = 2) -> DataFrame:
    """Nearly equal names in the person register, such as misspelt ones."""
    return similar_names(Run.open(spark, "discovery", source_dir).source("persons"), distance)
