"""Near-duplicate detection with SimHash fingerprints and covering masks.

The 64 bits of a fingerprint are dealt over the seven points of a Fano plane.
A table per line of the plane masks out the bits of its three points.  Any two
points lie on a line, so two fingerprints that differ in at most two bits are
equal under some mask and meet in that table.  Those that meet nobody have no
near duplicate.  The others are linked if they are within two bits, which
holds exactly if both reach a common value by changing at most one bit each;
so links need neither pairs nor comparisons within a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.llm.texts import read_table
from tablewright.sources.warehouse import checkpoint_root

#: Lines of the Fano plane over the points 0 to 6.
LINES = [(0, 1, 2), (0, 3, 4), (0, 5, 6), (1, 3, 5), (1, 4, 6), (2, 3, 6), (2, 4, 5)]
SEED = 42


def covering_masks() -> list[int]:
    """Signed 64-bit masks that keep the bits off each line."""
    masks = [sum(1 << bit for bit in range(64) if bit % 7 not in line) for line in LINES]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a text: a bit is set if it is in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, count)
    bits = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of each row.  ASCII letters are lower-cased; texts without words get 0."""

    def convert(batches):
        for batch in batches:
            found = [simhash(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle) for value in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(convert, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within two bits of each other."""
    tables = F.array(*(F.struct(F.lit(n).alias("line"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("masked")) for n, mask in enumerate(covering_masks())))
    met = distinct.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    crowded = met.groupBy("line", "masked").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    near = met.join(crowded, ["line", "masked"], "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)))
    reached = near.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    shared = reached.groupBy("value").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    return reached.join(shared, "value").where("fingerprint <> low").select(F.col("fingerprint").alias("a"), F.col("low").alias("b")).distinct()


def find_near_copies(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, fingerprint (hexadecimal) and component_id, the smallest key reachable over links.

    Texts without words share fingerprint 0 and are linked like all others.
    Null keys are never the smallest unless a group has no other.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, shingle, key, text).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(distinct))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    found = marked.join(named, "fingerprint")
    return found.select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest key.

    Rows that share a key are one document and stay together.
    """
    found = find_near_copies(documents, shingle, key, text).where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_keep")).distinct()
    return documents.join(found, documents[key].eqNullSafe(found["_keep"]), "left_semi")


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return find_near_copies(read_table(spark, source_dir, "documents"))
