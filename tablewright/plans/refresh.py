"""Upkeep of the stored tables as deliveries arrive.

A delivery is checked for itself, and only the keys that it names are judged
again, against the row that is stored for each.  What counts is decided by the
rows alone, never by the order in which they came, so all deliveries together
give what one run over the whole feed gives, and repeating one changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.merge import merge_first
from tablewright.operators.versions import once_per_key
from tablewright.plans.attendance import load_subjects_rows
from tablewright.plans.bank import check_payments, transactions_of
from tablewright.plans.common import Run, ntz
from tablewright.plans.people import check_grades, grades_of
from tablewright.plans.sales import adjust_stock, initial_stock, matched_moves
from tablewright.plans.travel import BOOKING_COLUMNS, check_bookings
from tablewright.sources.warehouse import Warehouse

#: Feeds, and the column that tells when a row arrived.
ARRIVAL = {
    "payments": "received_at",
    "bookings": "received_at",
    "order_headers": "modified_at",
    "class_records": "recorded_at",
    "stock_moves": "received_at",
}

#: End of the first delivery of the packaged run.
DEFAULT_CUTOFF = dt.datetime(2014, 1, 1)


@dataclass(frozen=True)
class Upkeep:
    """How a stored table is kept: one row per key, the first in ``order``
    or, with ``latest``, the last.  ``hidden`` columns are stored to decide
    that, but are no part of the table's content."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    latest: bool = False
    hidden: tuple[str, ...] = ()

    def content(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self.hidden)


TABLES = {
    "transactions": Upkeep(("transaction_id",), ("transaction_id",)),
    "bookings": Upkeep(("client_id", "trip_id"), ("booked_at",)),
    "orders": Upkeep(("order_id",), ("modified_at",), latest=True),
    "grades": Upkeep(("subject_id", "student_id"), ("recorded_at", "record_id"), hidden=("recorded_at", "record_id")),
    "stock": Upkeep(("warehouse_id", "product_id"), ()),
}


def offered_rows(run: Run, feeds: Mapping[str, DataFrame], subjects: DataFrame) -> dict[str, DataFrame]:
    """Valid rows of a delivery by the table that they are for; the others are stored with their reason."""
    payments = run.screened("transactions", check_payments(feeds["payments"], run.source("accounts")))
    persons = run.source("persons").select("person_id").distinct().persist()
    bookings = run.screened("bookings", check_bookings(feeds["bookings"], persons, run.source("trips")))
    records = feeds["class_records"]
    grades = run.screened("grades", check_grades(records, persons, subjects), records.columns)
    persons.unpersist()
    return {
        "transactions": transactions_of(payments),
        "bookings": bookings.select(*BOOKING_COLUMNS),
        "orders": feeds["order_headers"],
        "grades": grades_of(grades, keep=("recorded_at", "record_id")),
    }


def apply_delivery(run: Run, feeds: Mapping[str, DataFrame], subjects: DataFrame) -> dict[str, DataFrame]:
    """Bring all stored tables up to date with a delivery and return them.

    The stock keeps the ids of the moves that it holds, and both change in one
    commit, so that a move counts once, however often it is delivered.  The
    delivered moves are kept meanwhile, since rejects, stock and ids need them.
    """
    wh, stored = run.warehouse, {}
    for name, rows in offered_rows(run, feeds, subjects).items():
        known = wh.read(name) if wh.exists(name) else None
        rule = TABLES[name]
        stored[name] = rule.content(wh.write(name, merge_first(known, rows, rule.key, rule.order, rule.latest)))
    stock = wh.read("stock") if wh.exists("stock") else initial_stock(run.source("products"))
    moves, unmatched = matched_moves(stock, once_per_key(feeds["stock_moves"], "move_id"))
    kept = [moves.persist()]
    run.report("stock.rejected", unmatched.withColumn("reason", F.lit("unknown_warehouse_or_product")))
    ids = moves.select("move_id")
    if wh.exists("stock_moves"):
        held = wh.read("stock_moves")
        moves = moves.join(held, "move_id", "left_anti").persist()
        kept.append(moves)
        ids = held.unionByName(moves.select("move_id"))
    stored["stock"] = wh.write_many({"stock": adjust_stock(stock, moves), "stock_moves": ids})["stock"]
    for rows in kept:
        rows.unpersist()
    return stored


def refreshed_rows(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after a delivery, and keys stored before whose row differs after it."""

    def compared(name: str) -> DataFrame:
        key = list(TABLES[name].key)
        old, new = (
            side.select(*key, F.struct(*[c for c in side.columns if c not in key]).alias(row))
            for side, row in ((before[name], "_old"), (after[name], "_new"))
        )
        differs = F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))
        return old.join(new, key, "full").agg(
            F.lit(name).alias("table"),
            F.count("_old").alias("rows_before"),
            F.count("_new").alias("rows_after"),
            F.count_if(differs).alias("updated"),
        )

    return reduce(DataFrame.unionByName, map(compared, TABLES))


def run_refresh_tables(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load what arrived up to ``cutoff``, then bring the stored tables up to
    date with the rest; returns how many rows of each table that changed.

    Each run keeps its tables in a folder of its own, since it starts with the
    first delivery."""
    run = Run.open(spark, "refresh", source_dir)
    run.warehouse = Warehouse(spark, f"{run.warehouse.root}/{uuid.uuid4().hex}")
    subjects = run.warehouse.write("subjects", load_subjects_rows(run.source("class_records")))

    def delivered(early: bool) -> dict[str, DataFrame]:
        return {
            feed: run.source(feed).where((F.col(arrived) <= ntz(cutoff)) if early else (F.col(arrived) > ntz(cutoff)))
            for feed, arrived in ARRIVAL.items()
        }

    before = apply_delivery(run, delivered(True), subjects)
    return refreshed_rows(before, apply_delivery(run, delivered(False), subjects))
