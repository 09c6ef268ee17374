"""Running totals and carried values over ordered groups of any size.

A window puts a whole group into one task.  Here ``part``, a column that never
falls as the order goes on, cuts each group into parts that are windowed one by
one; what one part hands on to the next comes from one row for each part.
Group columns and ``part`` must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, value: str, group: Sequence[str], part: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row of its group as ``name``."""
    key = [*group, part]
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*key).agg(F.sum(value).alias("_total"))
    before = totals.select(*key, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(before, key).withColumn(name, F.col("_before") + within).drop("_before")


def next_known(rows: DataFrame, columns: Sequence[str], group: Sequence[str], part: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with every NULL in ``columns`` replaced by the next value of its group that is not NULL.

    The windows run backwards and look back: one that looks ahead would read
    the rest of its part again for every row.
    """
    key = [*group, part]
    later = Window.partitionBy(*group).orderBy(F.desc(part)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(*key).agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in columns])
    after = firsts.select(*key, *[F.last(c, ignorenulls=True).over(later).alias(f"_next_{c}") for c in columns])
    onward = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    found = {c: F.coalesce(F.last(c, ignorenulls=True).over(onward), F.col(f"_next_{c}")) for c in columns}
    return rows.join(after, key).select(*[found[c].alias(c) if c in found else F.col(c) for c in rows.columns])
