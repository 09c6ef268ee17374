"""Stock by lot, first in, first out: which receipt each issued unit came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sequences import next_known, running_total
from tablewright.plans.common import RUN_DATE, Run
from tablewright.plans.sales import initial_stock, matched_moves

#: Units of a product and warehouse that are matched in one task.
PART_UNITS = 1_000_000
_KEY = ["warehouse_id", "product_id"]
_END = (1 << 62) - 1


def trace_lots(moves: DataFrame, until: dt.date) -> DataFrame:
    """One row per receipt and issue that share units, with how many and for how many days they lay in stock.

    Receipts and issues are each lined up unit by unit in order of time; the
    nth unit issued is the nth received.  Every move ends at a place in that
    line, and between two neighbouring ends all units belong to one receipt
    and one issue, so the work grows with the moves and not with their pairs.
    Units never issued have no issue, and their days run to ``until``; units
    never received have no receipt and no days.
    """
    side = F.when(F.col("quantity") > 0, F.lit("receipt")).otherwise(F.lit("issue"))
    sized = moves.where("quantity <> 0").select(*_KEY, side.alias("side"), "move_id", "moved_at", F.abs(F.col("quantity").cast("long")).alias("units"), F.to_date("moved_at").alias("day"))
    placed = running_total(sized, "units", [*_KEY, "side"], "day", ["moved_at", "move_id"], "place")
    move = F.struct((F.col("place") - F.col("units")).alias("start"), F.col("move_id").alias("id"), F.to_date("moved_at").alias("day"))
    ends = placed.groupBy(*_KEY, "place").agg(*[F.max(F.when(F.col("side") == s, move)).alias(s) for s in ("receipt", "issue")])
    # After the last receipt and issue of each line, one without an id takes all further units.
    rest = [
        F.struct(F.coalesce(F.sum(F.when(F.col("side") == s, F.col("units"))), F.lit(0)).cast("long").alias("start"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("date").alias("day")).alias(s)
        for s in ("receipt", "issue")
    ]
    closing = sized.groupBy(*_KEY).agg(*rest).select(*_KEY, F.lit(_END).alias("place"), "receipt", "issue")
    line = ends.unionByName(closing).withColumn("part", F.floor(F.col("place") / PART_UNITS))
    matched = next_known(line, ["receipt", "issue"], _KEY, "part", ["place"]).where(F.col("place") < _END)
    return matched.select(
        *_KEY,
        F.col("receipt.id").alias("receipt_id"),
        F.col("issue.id").alias("issue_id"),
        (F.col("place") - F.greatest("receipt.start", "issue.start")).alias("quantity"),
        F.datediff(F.coalesce("issue.day", F.lit(until)), "receipt.day").alias("days"),
    )


def run_stock_trace_lots(spark: SparkSession, source_dir: str, until: dt.date = RUN_DATE) -> DataFrame:
    """Trace every unit of the stock movement feed from its receipt to its issue."""
    run = Run.open(spark, "stock", source_dir)
    stock = initial_stock(run.source("products"))
    moves, _ = matched_moves(stock, run.source("stock_moves"))
    return trace_lots(moves.join(stock.select(*_KEY), _KEY, "left_semi"), until)


# -- DuckDB statement of the packaged run -----------------------------------------------
_LINED_UP_SQL = """
SELECT w.warehouse_id, m.product_id, m.move_id, CAST(m.moved_at AS DATE) AS day, abs(m.quantity) AS units,
       sum(abs(m.quantity)) OVER (PARTITION BY w.warehouse_id, m.product_id ORDER BY m.moved_at, m.move_id) AS place
FROM (SELECT DISTINCT ON (move_id) * FROM stock_moves) m
JOIN (VALUES (1, 'central'), (2, 'north'), (3, 'south')) w(warehouse_id, name) ON lower(trim(m.warehouse)) = w.name
WHERE m.product_id IN (SELECT product_id FROM products) AND m.quantity """

TRACED_LOTS_SQL = f"""
WITH r AS ({_LINED_UP_SQL} > 0), i AS ({_LINED_UP_SQL} < 0),
shared AS (
  SELECT r.warehouse_id, r.product_id, r.move_id AS receipt_id, i.move_id AS issue_id,
         least(r.place, i.place) - greatest(r.place - r.units, i.place - i.units) AS quantity, i.day - r.day AS days
  FROM r JOIN i ON r.warehouse_id = i.warehouse_id AND r.product_id = i.product_id
              AND r.place > i.place - i.units AND i.place > r.place - r.units)
SELECT CAST(warehouse_id AS INTEGER) AS warehouse_id, product_id, receipt_id, issue_id, CAST(quantity AS BIGINT) AS quantity, CAST(days AS INTEGER) AS days
FROM (
  SELECT * FROM shared
  UNION ALL
  SELECT warehouse_id, product_id, move_id, NULL, units - coalesce((SELECT sum(quantity) FROM shared s WHERE s.receipt_id = r.move_id), 0), DATE '2014-07-01' - day FROM r
  UNION ALL
  SELECT warehouse_id, product_id, NULL, move_id, units - coalesce((SELECT sum(quantity) FROM shared s WHERE s.issue_id = i.move_id), 0), NULL FROM i) x
WHERE quantity > 0
"""
