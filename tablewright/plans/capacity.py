"""Trips against time and places: who is away when, and which bookings fit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.common import Run
from tablewright.plans.travel import ACCEPTED_BOOKINGS_SQL, BOOKING_COLUMNS, LOADED_TRIPS_SQL, accepted_bookings, load_trips_rows, trip_totals


# -- travellers away -------------------------------------------------------------
def away_by_day(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per day with a booked trip under way: such trips, their travellers, and whether no day has more.

    Trips add their travellers on the day they depart and take them off the
    day after they return.  The running sums go over one row for each such
    day, so their window is never longer than the calendar.
    """
    booked = trips.where("departs <= returns").join(trip_totals(bookings), "trip_id")
    travellers = F.col("adults") + F.col("children")
    change = F.inline(F.array(
        F.struct(F.col("departs").alias("day"), F.lit(1).alias("trips"), travellers.alias("travellers")),
        F.struct(F.date_add("returns", 1).alias("day"), F.lit(-1).alias("trips"), (-travellers).alias("travellers")),
    ))
    daily = booked.select(change).groupBy("day").agg(F.sum("trips").alias("trips"), F.sum("travellers").alias("travellers"))
    calendar = Window.orderBy("day")
    under_way = daily.select(
        "day", F.lead("day").over(calendar).alias("next"), *[F.sum(c).over(calendar).alias(c) for c in ("trips", "travellers")]
    ).where("trips > 0")
    most = F.max("travellers").over(Window.partitionBy())
    return under_way.withColumn("peak", F.col("travellers") == most).select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "trips", "travellers", "peak"
    )


# -- places ------------------------------------------------------------------------
def fill_trips(requests: DataFrame, capacities: DataFrame) -> DataFrame:
    """Confirm requests in the order they were made while their trip has places.

    A party that does not fit waits, and a later, smaller one may still be
    confirmed, so each answer depends on all before it.  The requests of a
    trip are therefore sorted within one partition and streamed; only the
    places left are kept in memory.  ``free`` counts them after each request,
    and is NULL for trips without a limit.
    """
    places = capacities.groupBy("trip_id").agg(F.max("capacity").cast("long").alias("free"))
    party = F.greatest(F.col("adults").cast("long") + F.col("children"), F.lit(0)).alias("party")
    ordered = (
        requests.join(places, "trip_id", "left")
        .select("trip_id", "client_id", "booked_at", "adults", "children", party, "free")
        .repartition("trip_id")
        .sortWithinPartitions("trip_id", "booked_at", "client_id")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trip, free = None, None
        for batch in batches:
            confirmed, left = [], []
            for this, party, places in zip(*(batch.column(c).to_pylist() for c in ("trip_id", "party", "free"))):
                if this != trip:
                    trip, free = this, places
                fits = free is None or party <= free
                if fits and free is not None:
                    free -= party
                confirmed.append(fits)
                left.append(free)
            kept = [batch.column(c) for c in ("trip_id", "client_id", "booked_at", "adults", "children")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(confirmed, pa.bool_()), pa.array(left, pa.int64())], names)

    names = ["trip_id", "client_id", "booked_at", "adults", "children", "confirmed", "free"]
    schema = ordered.drop("party", "free").schema.add("confirmed", "boolean").add("free", "long")
    return ordered.mapInArrow(confirm, schema)


# -- packaged runs -------------------------------------------------------------
def run_travel_away_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers away on each day, by the accepted bookings."""
    run = Run.open(spark, "travel", source_dir)
    return away_by_day(load_trips_rows(run.source("trips")), accepted_bookings(run))


def run_travel_fill_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirm the accepted bookings that fit; writes them and the waiting list."""
    run = Run.open(spark, "travel", source_dir)
    _, judged = run.warehouse.stage("screened/confirmed_bookings", fill_trips(accepted_bookings(run), run.source("trip_capacities")))
    run.warehouse.write_many({
        "confirmed_bookings": judged.where("confirmed").select(*BOOKING_COLUMNS),
        "waiting_list": judged.where("NOT confirmed").select(*BOOKING_COLUMNS),
    })
    return judged


# -- DuckDB statement of the packaged run -----------------------------------------------
AWAY_BY_DAY_SQL = f"""
WITH b AS (SELECT trip_id, sum(adults + children) AS travellers FROM ({ACCEPTED_BOOKINGS_SQL}) a GROUP BY trip_id),
d AS (SELECT CAST(unnest(generate_series(t.departs, t.returns, INTERVAL 1 DAY)) AS DATE) AS day, b.travellers
      FROM ({LOADED_TRIPS_SQL}) t JOIN b ON b.trip_id = t.trip_id WHERE t.departs <= t.returns)
SELECT day, count(*) AS trips, CAST(sum(travellers) AS BIGINT) AS travellers,
       sum(travellers) = max(sum(travellers)) OVER () AS peak
FROM d GROUP BY day
"""
