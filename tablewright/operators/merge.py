"""Merging a feed of new and corrected versions into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.versions import latest_version


def merge_latest(target: DataFrame, feed: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` among the target and
    the feed; an older feed row never replaces a newer one, and merging
    the same feed twice changes nothing.

    Only keys that appear in the feed are re-resolved: target rows of other
    keys pass through an anti join (the feed's keys are the small side),
    so the stored table is not shuffled to resolve versions.
    """
    keys = feed.select(key).distinct()
    touched = target.join(keys, key, "left_semi")
    untouched = target.join(keys, key, "left_anti")
    resolved = latest_version(touched.unionByName(feed.select(*target.columns)), key, version)
    return untouched.unionByName(resolved).select(*target.columns)


def merge_first(target: DataFrame | None, feed: DataFrame, key: Sequence[str], order: Sequence[str], latest: bool = False) -> DataFrame:
    """Per key, the first row in ``order`` of the target and the feed, or
    with ``latest`` the last one.  Rows equal in key and order are copies.

    Only keys that the feed names are judged again; other rows of the target
    pass through an anti join.
    """
    keys, pick = list(key), F.max_by if latest else F.min_by
    others = [c for c in feed.columns if c not in keys]
    names = feed.select(*keys).distinct()
    rivals = feed if target is None else feed.unionByName(target.join(names, keys, "left_semi"))
    best = rivals.groupBy(*keys).agg(pick(F.struct(*others), F.struct(*order)).alias("_row"))
    resolved = best.select(*keys, "_row.*").select(*feed.columns)
    return resolved if target is None else target.join(names, keys, "left_anti").unionByName(resolved)
