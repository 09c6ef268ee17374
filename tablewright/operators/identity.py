"""Dense surrogate keys that do not depend on how rows are split.

A global ``row_number()`` moves every row into one task.  Here the rows are
range-partitioned on the unique order and sorted within each range, so the
position of a row is the number of rows in earlier ranges plus its index
inside its own range.  ``monotonically_increasing_id`` already carries both
(partition id in the high bits, record index in the low 33 bits); the
per-range counts are one small aggregation, turned into offsets over a
table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.quality import key_violations

_LOW_BITS = (1 << 33) - 1


class OrderNotUnique(ValueError):
    """The order given for key assignment does not identify rows uniquely."""


def with_identity(
    df: DataFrame,
    column: str,
    order_by: str | Sequence[str],
    seed: int = 1,
    step: int = 1,
    after: int | None = None,
    check_order: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``column`` = start + i * step, where i is the 0-based position of
    the row in ``order_by`` and start is ``after + step`` when ``after`` is
    given, else ``seed``.  The order must be unique; a repeated or NULL
    order value is rejected when ``check_order`` is set.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    if check_order:
        bad = key_violations(df.select(*order), order)
        if not bad.isEmpty():
            raise OrderNotUnique(f"order {order} repeats or contains NULL")
    start = (after + step) if after is not None else seed
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Fix the ranges and indices before they are counted and used: a
    # recomputation could sample different range bounds.
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    keyed = ranged.join(F.broadcast(offsets), "_part").withColumn(
        column, (F.lit(start) + (F.col("_off") + F.col("_idx")) * F.lit(step)).cast("bigint")
    )
    return keyed.drop("_mid", "_part", "_idx", "_off")
