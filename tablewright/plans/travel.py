"""Travel: clients, the trip catalog, bookings, discounts with a price
history, and trip reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import DEFAULT_DATE_FORMATS, format_day_first, parse_mixed_date
from tablewright.functions.money import to_money
from tablewright.functions.text import equals_ci, like_ci
from tablewright.operators.change import change_history, keep_referenced, update_where
from tablewright.operators.quality import Validation, duplicates, mark_later
from tablewright.operators.versions import current_persons
from tablewright.plans.common import CURRENT_PERSONS_SQL, RUN_TIME, Run, load_table, most_common, ntz
from tablewright.sources.raw import delivery_token

DEFAULT_TITLE_PATTERN = "%Sales%"

BOOKING_COLUMNS = ("client_id", "trip_id", "booked_at", "adults", "children")


def load_clients_rows(persons: DataFrame, title_pattern: str) -> DataFrame:
    """Current persons with an email whose job title matches the pattern,
    one row per phone."""
    staff = current_persons(persons).where(like_ci("job_title", title_pattern) & F.col("email").isNotNull())
    return staff.select(
        "person_id",
        "first_name",
        "last_name",
        F.col("country_code").alias("country"),
        "city",
        "email",
        F.explode("phones").alias("phone"),
    )


def load_trips_rows(trips: DataFrame, formats=DEFAULT_DATE_FORMATS) -> DataFrame:
    """The trip catalog with departure and return dates parsed from text."""
    return trips.select(
        "trip_id",
        "code",
        "name",
        parse_mixed_date("departs", formats).alias("departs"),
        parse_mixed_date("returns", formats).alias("returns"),
        "price",
        "description",
    )


def unparsed_trips(trips: DataFrame, loaded: DataFrame) -> DataFrame:
    """Trips whose departure or return text gave no date."""
    bad = loaded.where(F.col("departs").isNull() | F.col("returns").isNull()).select("trip_id")
    return trips.join(bad, "trip_id", "left_semi")


def check_bookings(bookings: DataFrame, persons: DataFrame, trips: DataFrame) -> DataFrame:
    """Booking requests, each once, with the failed check as ``reason``: client
    and trip must be known, and the number of children given."""
    feed = bookings.dropDuplicates(["client_id", "trip_id", "booked_at"])
    clients = persons.select(F.col("person_id").alias("client_id")).distinct().withColumn("_client", F.lit(True))
    known_trips = trips.select("trip_id").distinct().withColumn("_trip", F.lit(True))
    return feed.join(clients, "client_id", "left").join(known_trips, "trip_id", "left").select(
        *bookings.columns,
        F.when(F.col("_client").isNull(), F.lit("unknown_client"))
        .when(F.col("_trip").isNull(), F.lit("unknown_trip"))
        .when(F.col("children").isNull(), F.lit("missing_children"))
        .alias("reason"),
    )


def screen_bookings(bookings: DataFrame, persons: DataFrame, trips: DataFrame) -> DataFrame:
    """Checked requests, of which only the earliest by booking time is valid
    for each client and trip."""
    return mark_later(check_bookings(bookings, persons, trips), ["client_id", "trip_id"], ["booked_at"], "already_booked")


def trip_totals(bookings: DataFrame) -> DataFrame:
    """Per trip: number of bookings and sums of adults and children,
    combined map-side so popular trips do not skew the shuffle."""
    return bookings.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.col("adults").cast("bigint")).alias("adults"),
        F.sum(F.col("children").cast("bigint")).alias("children"),
    )


def discount_popular(trips: DataFrame, bookings: DataFrame, over: int = 3, rate=Decimal("0.10")) -> DataFrame:
    """Take ``rate`` off the price of trips with more than ``over`` bookings."""
    counts = trip_totals(bookings).select("trip_id", "bookings")
    marked = trips.join(counts, "trip_id", "left")
    price = F.col("price")
    return update_where(
        marked, F.col("bookings") > over, {"price": to_money(price - price * F.lit(Decimal(str(rate))))}
    ).select(*trips.columns)


def popular_trips(trips: DataFrame, bookings: DataFrame, over: int = 3) -> DataFrame:
    """Trips with more than ``over`` bookings."""
    counts = trip_totals(bookings).where(F.col("bookings") > over).select("trip_id")
    return trips.join(counts, "trip_id", "left_semi").select("trip_id")


def trip_summary(trips: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booked trip: code, name, dd.MM.yyyy dates, price and booking totals."""
    t = trip_totals(bookings)
    return trips.join(t, "trip_id").select(
        "trip_id",
        "code",
        "name",
        format_day_first("departs").alias("departs"),
        format_day_first("returns").alias("returns"),
        "price",
        "bookings",
        (F.col("adults") + F.col("children")).alias("travellers"),
        "children",
        "adults",
    )


def trip_revenue(trips: DataFrame, bookings: DataFrame, code: str) -> DataFrame:
    """Adult and child revenue of the booked trips with a code; the 50%
    child discount is reported but not subtracted from the total.  A
    trip's price is constant, so price times the summed counts equals the
    sum of per-booking revenue, exactly, in decimal."""
    chosen = trips.where(equals_ci("code", code))
    t = trip_totals(bookings)
    d = "decimal(38,2)"
    adult = (F.col("price") * F.col("adults")).cast(d)
    child = (F.col("price") * F.col("children")).cast(d)
    return chosen.join(t, "trip_id").select(
        "trip_id",
        "name",
        adult.alias("adult_revenue"),
        child.alias("child_revenue"),
        (child - child * F.lit(Decimal("0.5"))).cast(d).alias("child_discount"),
        (adult + child).cast(d).alias("total"),
    )


def price_log(before: DataFrame, after: DataFrame, targeted: DataFrame, when) -> DataFrame:
    """One price-history row per targeted trip: old and new price at the change time."""
    return change_history(
        before, after, targeted, "trip_id", {"price": ("old_price", "new_price")}, ntz(when)
    )


def price_history(trips: DataFrame, log: DataFrame, trip_id: int) -> DataFrame:
    """A trip's name, dates and current price beside each logged change."""
    return (
        trips.where(F.col("trip_id") == trip_id)
        .join(log.where(F.col("trip_id") == trip_id), "trip_id")
        .select("name", "departs", "returns", "price", "changed_at", "old_price", "new_price")
    )


def prune_clients(persons: DataFrame, bookings: DataFrame) -> DataFrame:
    """Current persons who booked at least once."""
    clients = current_persons(persons).select("person_id", "first_name", "last_name", "city", "email")
    return keep_referenced(clients, bookings, "person_id", "client_id")


# -- packaged runs -------------------------------------------------------------
def _loaded_trips(run: Run) -> DataFrame:
    trips = run.source("trips")
    rows = load_trips_rows(trips)
    run.report("trips.unparsed_dates", unparsed_trips(trips, rows))
    return run.warehouse.write("trips", rows)


def accepted_bookings(run: Run) -> DataFrame:
    """The stored bookings, brought up to date with the feed; rejects are quarantined with their reason."""
    wh, token = run.warehouse, delivery_token(run.source("bookings"))
    if wh.exists("bookings") and token in wh.tokens("bookings"):
        return wh.read("bookings")
    # A late row can be a client's earliest booking of a trip, so a new
    # delivery is judged as a whole and replaces what was accepted before.
    screened = screen_bookings(run.source("bookings"), run.source("persons"), run.source("trips"))
    return wh.write("bookings", run.screened("bookings", screened).select(*BOOKING_COLUMNS), token=token)


def run_travel_load_clients(spark: SparkSession, source_dir: str, title_pattern: str = DEFAULT_TITLE_PATTERN) -> DataFrame:
    """Load travel clients from the employees whose job title matches a pattern, one row per phone."""
    run = Run.open(spark, "travel", source_dir)
    rows = load_clients_rows(run.source("persons"), title_pattern)
    return load_table(run, "clients", rows, lambda r: Validation("clients").add("unique_email", duplicates(r.select("person_id", "email").distinct(), ["email"]))).rows


def run_travel_load_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the trip catalog with parsed dates; trips with unparsed dates are quarantined."""
    return _loaded_trips(Run.open(spark, "travel", source_dir))


def run_travel_add_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the accepted bookings of the feed once; rejects are quarantined with their reason."""
    return accepted_bookings(Run.open(spark, "travel", source_dir))


def run_travel_discount_popular(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount popular trips and write the trips table."""
    run = Run.open(spark, "travel", source_dir)
    trips, bookings = _loaded_trips(run), accepted_bookings(run)
    return run.warehouse.write("trips", discount_popular(trips, bookings))


def run_travel_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per booked trip: formatted dates, price and booking totals."""
    run = Run.open(spark, "travel", source_dir)
    return trip_summary(_loaded_trips(run), accepted_bookings(run))


def run_travel_trip_revenue(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    """Revenue of the trips with a code; without one, the code shared by
    the most trips."""
    run = Run.open(spark, "travel", source_dir)
    trips = _loaded_trips(run)
    if code is None:
        code = most_common(trips.select(F.rtrim("code").alias("code")), "code")
    return trip_revenue(trips, accepted_bookings(run), code)


def _track_prices(run: Run, when):
    trips, bookings = _loaded_trips(run), accepted_bookings(run)
    targeted = popular_trips(trips, bookings)
    changed = discount_popular(trips, bookings)
    log = price_log(trips, changed, targeted, when)
    stored = run.warehouse.write("trips", changed)
    token = f"prices-{when.isoformat()}"
    history = run.warehouse.append("price_history", log, token)
    return stored, log, history


def run_travel_track_prices(spark: SparkSession, source_dir: str, when=RUN_TIME) -> DataFrame:
    """Discount popular trips and log every targeted trip's old and new price."""
    return _track_prices(Run.open(spark, "travel", source_dir), when)[1]


def run_travel_price_history(spark: SparkSession, source_dir: str, trip_id: int | None = None, when=RUN_TIME) -> DataFrame:
    """Price changes of one trip; without an id, the most booked trip."""
    run = Run.open(spark, "travel", source_dir)
    trips, log, _ = _track_prices(run, when)
    if trip_id is None:
        trip_id = most_common(accepted_bookings(run), "trip_id")
    return price_history(trips, log, trip_id)


def run_travel_prune_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep only the clients with a booking and write the clients table."""
    run = Run.open(spark, "travel", source_dir)
    kept = prune_clients(run.source("persons"), accepted_bookings(run))
    return run.warehouse.write("clients", kept)


# -- DuckDB statements of the packaged runs -------------------------------------------
TRAVEL_CLIENTS_SQL = f"""
SELECT person_id, first_name, last_name, country_code AS country, city, email, unnest(phones) AS phone
FROM ({CURRENT_PERSONS_SQL}) p
WHERE rtrim(job_title) ILIKE '%Sales%' AND email IS NOT NULL
"""


def _parsed_date_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CAST(COALESCE(try_strptime({t}, '%Y%m%d'), try_strptime({t}, '%Y-%m-%d'), "
        f"try_strptime({t}, '%d/%m/%Y'), try_strptime({t}, '%d.%m.%Y')) AS DATE)"
    )


LOADED_TRIPS_SQL = f"""
SELECT trip_id, code, name, {_parsed_date_sql('departs')} AS departs, {_parsed_date_sql('returns')} AS returns,
       price, description
FROM trips
"""

ACCEPTED_BOOKINGS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (client_id, trip_id, booked_at) * FROM bookings
  WHERE client_id IN (SELECT person_id FROM persons) AND trip_id IN (SELECT trip_id FROM trips)
    AND children IS NOT NULL)
SELECT client_id, trip_id, booked_at, adults, children FROM v
QUALIFY booked_at = min(booked_at) OVER (PARTITION BY client_id, trip_id)
"""

TRIP_TOTALS_SQL = f"""
SELECT trip_id, count(*) AS bookings, CAST(sum(adults) AS BIGINT) AS adults, CAST(sum(children) AS BIGINT) AS children
FROM ({ACCEPTED_BOOKINGS_SQL}) b GROUP BY trip_id
"""

DISCOUNTED_TRIPS_SQL = f"""
SELECT t.trip_id, t.code, t.name, t.departs, t.returns,
       CAST(CASE WHEN n.bookings > 3 THEN t.price - t.price * 0.10 ELSE t.price END AS DECIMAL(18,2)) AS price,
       t.description
FROM ({LOADED_TRIPS_SQL}) t LEFT JOIN ({TRIP_TOTALS_SQL}) n ON n.trip_id = t.trip_id
"""

TRIP_SUMMARY_SQL = f"""
SELECT t.trip_id, t.code, t.name, strftime(t.departs, '%d.%m.%Y') AS departs, strftime(t.returns, '%d.%m.%Y') AS returns,
       t.price, n.bookings, n.adults + n.children AS travellers, n.children, n.adults
FROM ({LOADED_TRIPS_SQL}) t JOIN ({TRIP_TOTALS_SQL}) n ON n.trip_id = t.trip_id
"""

TRIP_REVENUE_SQL = f"""
WITH code AS (SELECT rtrim(code) AS c FROM trips GROUP BY rtrim(code) ORDER BY count(*) DESC, rtrim(code) LIMIT 1),
b AS ({ACCEPTED_BOOKINGS_SQL})
SELECT t.trip_id, t.name,
       CAST(sum(t.price * b.adults) AS DECIMAL(38,2)) AS adult_revenue,
       CAST(sum(t.price * b.children) AS DECIMAL(38,2)) AS child_revenue,
       CAST(sum(t.price * b.children) - sum(t.price * b.children) * 0.5 AS DECIMAL(38,2)) AS child_discount,
       CAST(sum(t.price * b.adults) + sum(t.price * b.children) AS DECIMAL(38,2)) AS total
FROM trips t JOIN b ON b.trip_id = t.trip_id
WHERE lower(rtrim(t.code)) = lower((SELECT c FROM code))
GROUP BY t.trip_id, t.name
"""

PRICE_LOG_SQL = f"""
SELECT t.trip_id, TIMESTAMP '2014-07-01 12:00:00' AS changed_at, t.price AS old_price,
       CAST(t.price - t.price * 0.10 AS DECIMAL(18,2)) AS new_price
FROM trips t JOIN ({TRIP_TOTALS_SQL}) n ON n.trip_id = t.trip_id
WHERE n.bookings > 3
"""

PRICE_HISTORY_SQL = f"""
WITH k AS (SELECT trip_id FROM ({ACCEPTED_BOOKINGS_SQL}) b GROUP BY trip_id ORDER BY count(*) DESC, trip_id LIMIT 1)
SELECT d.name, d.departs, d.returns, d.price, l.changed_at, l.old_price, l.new_price
FROM ({DISCOUNTED_TRIPS_SQL}) d JOIN ({PRICE_LOG_SQL}) l ON l.trip_id = d.trip_id
WHERE d.trip_id = (SELECT trip_id FROM k)
"""

PRUNED_CLIENTS_SQL = f"""
SELECT person_id, first_name, last_name, city, email
FROM ({CURRENT_PERSONS_SQL}) p
WHERE person_id IN (SELECT client_id FROM ({ACCEPTED_BOOKINGS_SQL}) b)
"""
