"""Target table specifications and the conforming append.

A :class:`TableSpec` holds what a database would enforce for a table:
its schema, primary key, unique column sets, required columns, text
limits, defaults and foreign keys.  ``conform`` casts offered rows to the
schema (by name or by position) and fills omitted columns with their
defaults; ``append`` validates the conformed rows together with the stored
ones and writes all of them or none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.quality import (
    Validation,
    duplicates,
    key_violations,
    length_violations,
    null_violations,
    orphans,
)


class ConformError(ValueError):
    """Offered rows cannot be matched to the target schema."""


@dataclass(frozen=True)
class Reference:
    column: str
    parent: DataFrame
    key: str


@dataclass
class TableSpec:
    name: str
    schema: StructType
    key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    required: Sequence[str] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    references: Sequence[Reference] = ()


def conform(rows: DataFrame, spec: TableSpec, by: str = "name") -> DataFrame:
    """Cast ``rows`` to the spec's schema.

    ``by="name"`` matches columns by name (case ignored) and fills omitted
    columns with their default, or NULL; an explicit NULL stays NULL.
    ``by="position"`` takes the offered columns in order; fewer columns
    than the target leaves the rest to their defaults.
    """
    out = []
    offered = {c.lower(): c for c in rows.columns}
    if by == "position":
        if len(rows.columns) > len(spec.schema.fields):
            raise ConformError("more columns offered than the target has")
        for i, f in enumerate(spec.schema.fields):
            if i < len(rows.columns):
                out.append(F.col(f"`{rows.columns[i]}`").cast(f.dataType).alias(f.name))
            else:
                out.append(_default(spec, f))
        return rows.select(*out)
    unknown = set(offered) - {f.name.lower() for f in spec.schema.fields}
    if unknown:
        raise ConformError(f"columns not in {spec.name}: {sorted(unknown)}")
    for f in spec.schema.fields:
        if f.name.lower() in offered:
            out.append(F.col(f"`{offered[f.name.lower()]}`").cast(f.dataType).alias(f.name))
        else:
            out.append(_default(spec, f))
    return rows.select(*out)


def _default(spec: TableSpec, f):
    v = spec.defaults.get(f.name)
    return (v if hasattr(v, "alias") else F.lit(v)).cast(f.dataType).alias(f.name)


def validation(spec: TableSpec, stored: DataFrame | None, new: DataFrame) -> Validation:
    """Every constraint of the spec that the new rows break, alone or
    together with the stored ones."""

    def caused(check, cols):
        if stored is None:
            return check(new, cols)
        before = stored.select(*new.columns)
        return check(before.unionByName(new), cols).exceptAll(check(before, cols))

    v = Validation(spec.name)
    if spec.key:
        v.add("primary_key", caused(key_violations, spec.key))
    for cols in spec.unique:
        v.add("unique_" + "_".join(cols), caused(duplicates, cols))
    if spec.required:
        v.add("not_null", null_violations(new, spec.required))
    if spec.lengths:
        v.add("length", length_violations(new, spec.lengths))
    for ref in spec.references:
        v.add(f"reference_{ref.column}", orphans(new, ref.column, ref.parent, ref.key))
    return v
