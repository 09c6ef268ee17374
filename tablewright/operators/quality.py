"""Key, reference and content checks.

Parquet tables accept anything, so each constraint of a target table is a
Spark job that returns the rows that break it; a load that finds any
violation writes nothing.  Every check is a single scan or a single
aggregation/anti join, with no driver-side loops over data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.text import render_value, text_key


class LoadRejected(RuntimeError):
    """A load found violations and wrote nothing."""

    def __init__(self, table: str, violations: dict[str, DataFrame]):
        self.table = table
        self.violations = violations
        super().__init__(f"load of {table} rejected: {', '.join(sorted(violations))}")


def _row_key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per stored row and required column that is NULL in it:
    ``row_key`` (the row's first column as text) and ``column``."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (
        df.select(_row_key(df).alias("row_key"), F.filter(flagged, lambda x: x.isNotNull()).alias("_bad"))
        .where(F.size("_bad") > 0)
        .select("row_key", F.explode("_bad").alias("column"))
    )


def length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per stored row and text column longer than its limit, counted
    in characters: ``row_key``, ``column``, ``length``.  NULLs pass."""
    flagged = F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column"), F.length(c).cast("int").alias("length")))
        for c, n in limits.items()
    ])
    return (
        df.select(_row_key(df).alias("row_key"), F.filter(flagged, lambda x: x.isNotNull()).alias("_bad"))
        .where(F.size("_bad") > 0)
        .select("row_key", F.explode("_bad").alias("_v"))
        .select("row_key", "_v.column", "_v.length")
    )


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or containing a NULL:
    ``key`` (parts joined by '|', 'NULL' for a null), ``rows``, ``problem``."""
    key = list(key)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    return counts.where(has_null | (F.col("rows") > 1)).select(
        F.concat_ws("|", *[render_value(k) for k in key]).alias("key"),
        "rows",
        F.when(has_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
    )


def _normalised(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, StringType):
        return text_key(c)
    return F.col(c)


def duplicates(df: DataFrame, cols: Sequence[str], new_rows: DataFrame | None = None) -> DataFrame:
    """Values that break a unique constraint over ``cols``.

    Text is compared lower-cased without trailing spaces and two NULLs
    collide.  ``new_rows``, when given, are checked together with the
    stored ones.  Output: ``value`` (normalised parts joined by '|') and
    ``rows``, for every value held by more than one row.
    """
    cols = list(cols)
    rows = df.select(*cols)
    if new_rows is not None:
        rows = rows.unionByName(new_rows.select(*cols))
    norm = rows.select(*[_normalised(rows, c).alias(c) for c in cols])
    return (
        norm.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.concat_ws("|", *[render_value(c) for c in cols]).alias("value"), "rows")
    )


def mark_later(rows: DataFrame, key: Sequence[Column | str], order: Sequence[str], reason: str) -> DataFrame:
    """Give ``reason`` to rows that come after the first valid one of their key.

    ``rows`` have a column ``reason``, NULL where they are valid; a rejected
    row never blocks another one, and rows with a NULL in their key never
    meet.  The first row of each key comes from an aggregation that is
    combined map-side, so a key may hold any share of the rows.
    """
    names = [f"_key{n}" for n in range(len(key))]
    keyed = rows.select("*", *[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(key, names)])
    first = keyed.where("reason IS NULL").groupBy(*names).agg(F.min(F.struct(*order)).alias("_first"))
    late = F.col("reason").isNull() & (F.struct(*order) > F.col("_first"))
    marked = keyed.join(first, names, "left").withColumn("reason", F.when(late, F.lit(reason)).otherwise(F.col("reason")))
    return marked.select(*rows.columns)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent ``pk``:
    ``row_key`` (the child's first column as text) and ``value``.

    Integers compare exactly; text compares without case or trailing spaces.
    """
    text = isinstance(child.schema[fk].dataType, StringType)
    c_key = text_key(fk) if text else F.col(fk)
    p_key = text_key(pk) if text else F.col(pk)
    kids = child.where(F.col(fk).isNotNull()).select(
        _row_key(child).alias("row_key"), F.col(fk).cast("string").alias("value"), c_key.alias("_k")
    )
    return kids.join(parent.select(p_key.alias("_k")), "_k", "left_anti").select("row_key", "value")


@dataclass
class Validation:
    """Named checks of one load, run together before anything is written."""

    table: str
    checks: dict[str, DataFrame] = field(default_factory=dict)

    def add(self, name: str, violations: DataFrame) -> "Validation":
        self.checks[name] = violations
        return self

    def failures(self) -> dict[str, DataFrame]:
        """Run every check in one Spark job; return those that found something.

        Each check contributes at most one marker row (``limit(1)``), so a
        check stops as soon as it finds a violation.
        """
        if not self.checks:
            return {}
        markers = None
        for name, v in self.checks.items():
            m = v.limit(1).select(F.lit(name).alias("_check"))
            markers = m if markers is None else markers.unionByName(m)
        failed = {r["_check"] for r in markers.collect()}
        return {name: v for name, v in self.checks.items() if name in failed}

    def enforce(self) -> None:
        failed = self.failures()
        if failed:
            raise LoadRejected(self.table, failed)
