"""Full snapshots, differential snapshots and restore.

A full snapshot is one Parquet dataset per table under a snapshot folder,
plus a manifest written last: a folder without the manifest is an
unfinished export and is never restored.  A differential snapshot holds,
per key, the rows inserted, changed or deleted since a base.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_SNAPSHOT.json"


class IncompleteSnapshot(RuntimeError):
    """The folder holds no finished snapshot."""


@dataclass
class ExportResult:
    path: str
    counts: dict[str, int]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def export_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> ExportResult:
    """Write every table under a new snapshot folder inside ``folder``, then
    the manifest with row counts and schemas.  Returns the snapshot path."""
    path = f"{folder.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    counts, schemas = {}, {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        stored = spark.read.parquet(f"{path}/{name}")
        counts[name] = stored.count()
        schemas[name] = df.schema.json()
    p, fs = _fs(spark, f"{path}/{MANIFEST}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps({"tables": list(tables), "counts": counts, "schemas": schemas}).encode()))
    finally:
        out.close()
    return ExportResult(path, counts)


def snapshot_manifest(spark: SparkSession, path: str) -> dict:
    """The manifest of a finished snapshot; raises when the export never finished."""
    p, fs = _fs(spark, f"{path}/{MANIFEST}")
    if not fs.exists(p):
        raise IncompleteSnapshot(path)
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def restore_snapshot(spark: SparkSession, path: str, tables: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Read tables back from a finished snapshot with their exported schemas."""
    m = snapshot_manifest(spark, path)
    names = list(tables) if tables is not None else m["tables"]
    return {
        n: spark.read.schema(StructType.fromJson(json.loads(m["schemas"][n]))).parquet(f"{path}/{n}") for n in names
    }


def _row(df_alias: str, cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{df_alias}.{c}") for c in cols])


def diff(base: DataFrame, current: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows inserted, updated or deleted from ``base`` to ``current``.

    One row per changed key: ``change`` then the columns of the current row,
    or of the base row for a delete.  Rows are compared whole, NULL equal
    to NULL.  Keys must be unique on each side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = base.columns
    b, c = base.alias("b"), current.alias("c")
    cond = None
    for k in keys:
        e = F.col(f"b.{k}") == F.col(f"c.{k}")
        cond = e if cond is None else cond & e
    joined = b.join(c, cond, "full_outer")
    in_b = F.col(f"b.{keys[0]}").isNotNull()
    in_c = F.col(f"c.{keys[0]}").isNotNull()
    change = (
        F.when(~in_b, F.lit("insert"))
        .when(~in_c, F.lit("delete"))
        .when(~_row("b", cols).eqNullSafe(_row("c", cols)), F.lit("update"))
    )
    picked = [F.when(in_c, F.col(f"c.{x}")).otherwise(F.col(f"b.{x}")).alias(x) for x in cols]
    return joined.select(change.alias("change"), *picked).where(F.col("change").isNotNull())


def apply_diff(base: DataFrame, changes: DataFrame | None, key: str | Sequence[str]) -> DataFrame:
    """Restore: the base, or the base with a differential applied (rows of
    changed keys replaced, deletes removed, inserts added)."""
    if changes is None:
        return base
    keys = [key] if isinstance(key, str) else list(key)
    kept = base.join(changes.select(*keys), keys, "left_anti")
    added = changes.where(F.col("change").isin("insert", "update")).select(*base.columns)
    return kept.unionByName(added).select(*base.columns)
