"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_hot_right(left: DataFrame, right: DataFrame, on: str | Sequence[str], right_keys: DataFrame | None = None) -> DataFrame:
    """``left LEFT JOIN right`` for a right side whose keys may be skewed.

    In a left outer join Spark can split a skewed partition of the left
    side only, because splitting the right side would repeat unmatched
    left rows.  This join is written as an inner join, which adaptive
    execution can split on either side, plus the unmatched left rows,
    found against the right side's distinct keys (combined map-side, so a
    hot key arrives as one row).  ``right_keys``, a cheaper table with the
    keys of ``right``, spares computing that twice.  The result equals the
    outer join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    matched = left.join(right, keys, "inner")
    right_only = [f for f in right.schema.fields if f.name not in keys]
    unmatched = left.join((right if right_keys is None else right_keys).select(*keys).distinct(), keys, "left_anti").select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_only]
    )
    return matched.select(*unmatched.columns).unionByName(unmatched)
