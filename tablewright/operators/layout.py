"""Tables stored in lookup-key order.

Sorting by a lower-cased key, trailing spaces removed, and writing range
partitions makes equality and prefix lookups that ignore case prunable:
Parquet keeps min/max statistics per row group, and Spark pushes
``lookup_key = v`` and ``startswith`` filters down to the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import text_key


def sorted_rows(
    df: DataFrame, keys: Sequence[str], include: Sequence[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """``keys`` (plus ``include`` columns, or all columns) ordered by
    ``lookup_key``, the normalised first key."""
    keys = list(keys)
    cols = keys + [c for c in (include if include is not None else df.columns) if c not in keys]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select(*cols, text_key(keys[0]).alias("lookup_key"))
        .repartitionByRange(n, "lookup_key", *keys)
        .sortWithinPartitions("lookup_key", *keys)
    )


def write_sorted(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    include: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write :func:`sorted_rows` into a new folder under ``path`` and return
    the stored layout."""
    target = f"{path.rstrip('/')}/layout-{uuid.uuid4().hex}"
    sorted_rows(df, keys, include, partitions).write.parquet(target)
    return df.sparkSession.read.parquet(target)


def lookup(layout: DataFrame, value: str) -> DataFrame:
    """Rows whose key equals ``value`` ignoring case and trailing spaces."""
    return layout.where(F.col("lookup_key") == value.rstrip().lower())


def prefix_lookup(layout: DataFrame, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix`` ignoring case."""
    return layout.where(F.col("lookup_key").startswith(prefix.lower()))
