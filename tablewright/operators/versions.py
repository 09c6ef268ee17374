"""Current rows of versioned tables and collapsing of repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version must be equal in every column (they are
    repeated deliveries), so which copy survives does not matter.  This is
    an aggregation, not a window: Spark combines versions map-side before
    the shuffle, so a key holding a large share of the rows still arrives
    at its reducer as one partial row per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def once_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse repeated deliveries that are exact copies sharing a key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def current_persons(persons: DataFrame) -> DataFrame:
    """The current row of every person: latest ``modified_at`` per ``person_id``."""
    return latest_version(persons, "person_id", "modified_at")


def current_order_headers(order_headers: DataFrame) -> DataFrame:
    """The current row of every order: latest ``modified_at`` per ``order_id``."""
    return latest_version(order_headers, "order_id", "modified_at")
