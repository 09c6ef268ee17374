"""Structured Streaming jobs over the arrival-ordered feeds.

Each job reads a feed folder as a file stream, keeps its state in Spark's
state store (keyed by the ids it must count once), and emits changed
results in update mode.  The sink appends every micro-batch to a changelog
table in the warehouse under the batch id, so a batch replayed after a
failure is skipped and nothing is counted twice; the checkpoint folder
lets a stopped job resume where it left off.  The current result is the
latest changelog row per key.

No watermark bounds the state, because late rows must count however late
they are; the RocksDB state store keeps that state on disk per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import trimmed
from tablewright.operators.versions import latest_version
from tablewright.plans.common import CURRENT_ORDER_HEADERS_SQL, Run
from tablewright.sources.raw import source_path
from tablewright.sources.schemas import declared_schema
from tablewright.sources.warehouse import Warehouse

BATCH = "_batch"

#: Bytes of new files in one micro-batch.  Every batch commits the state of all
#: partitions, so their number must not follow the number of files.
BATCH_BYTES = 1 << 30

#: Most partitions of a stream's state.  Every task reports a figure for each of them
#: to Spark's driver, so what is sent in a batch grows with their square.  A full batch
#: gives each of them 32 MB of new files.
STATE_PARTITIONS = 32


def read_feed(spark: SparkSession, folder: str, table: str, glob: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw table's feed folder as a stream with the declared schema.

    ``glob`` selects the feed's files inside the folder (for example the
    one file of a table in a folder of tables)."""
    reader = spark.readStream.schema(declared_schema(table)).option("maxBytesPerTrigger", batch_bytes)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def changelog_sink(warehouse: Warehouse, name: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that appends each batch once, keyed by batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(name, batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), token=f"batch-{batch_id}")

    return sink


def run_to_end(updates: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Process everything available in the feed, then stop.  A rerun with
    the same warehouse resumes from the checkpoint, with the partitions of
    its first run."""
    spark = updates.sparkSession
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    # Counting the rows of the state would look up each key once more before it is stored.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(changelog_sink(warehouse, name))
        .option("checkpointLocation", warehouse.table_path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        query = writer.start()  # keeps the settings of this moment
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()


def compact(warehouse: Warehouse, name: str, key: Sequence[str]) -> DataFrame:
    """Rewrite a changelog as its latest row per key, keeping the batch ids
    and committed tokens, so reading it stays proportional to the keys
    rather than to every update ever emitted.  Rows are whole values, not
    deltas, so a batch replayed later still resolves to the same result."""
    if not warehouse.exists(name):
        return None
    log = warehouse.read(name)
    return warehouse.write(name, latest_version(log, list(key), BATCH), keep_tokens=True)


def current(warehouse: Warehouse, name: str, key: Sequence[str], updates: DataFrame) -> DataFrame:
    """The latest emitted row per key, after compacting the changelog; an
    empty result with the updates' schema when nothing was emitted yet."""
    log = compact(warehouse, name, key)
    if log is None:
        return warehouse.spark.createDataFrame([], updates.schema)
    return log.select(*updates.columns)


# -- the state updates of each job -------------------------------------------------------
def stock_level_updates(moves: DataFrame) -> DataFrame:
    """Per (product, normalised warehouse): quantity, distinct moves and
    latest move time; each move id counted once."""
    return (
        moves.where(F.col("warehouse").isNotNull())
        .dropDuplicates(["move_id"])
        .groupBy("product_id", F.lower(trimmed("warehouse")).alias("warehouse"))
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
            F.count(F.lit(1)).alias("moves"),
            F.max("moved_at").alias("last_moved_at"),
        )
    )


def first_booking_updates(bookings: DataFrame) -> DataFrame:
    """Per (client, trip): the booking with the earliest booking time."""
    return bookings.groupBy("client_id", "trip_id").agg(
        F.min_by(F.struct("adults", "children"), "booked_at").alias("_b")
    ).select("client_id", "trip_id", "_b.adults", "_b.children")


def trip_totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per trip totals over the first booking of each client."""
    totals = pairs.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.col("adults").cast("bigint")).alias("adults"),
        F.coalesce(F.sum(F.col("children").cast("bigint")), F.lit(0).cast("bigint")).alias("children"),
    )
    return totals.withColumn("popular", F.col("bookings") > 3)


def daily_payment_updates(payments: DataFrame) -> DataFrame:
    """Per (account, payment day): distinct payments and their sum."""
    return (
        payments.where(F.col("account_id").isNotNull())
        .dropDuplicates(["payment_id"])
        .groupBy("account_id", "paid_on")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )


def session_presence_updates(records: DataFrame) -> DataFrame:
    """Per session: distinct students marked present."""
    return (
        records.where((F.col("kind") == "attendance") & F.col("student_id").isNotNull())
        .dropDuplicates(["session_id", "student_id"])
        .groupBy("session_id")
        .agg(
            F.max(F.upper(trimmed("subject_code"))).alias("subject_code"),
            F.max("event_date").alias("event_date"),
            F.count(F.lit(1)).alias("present"),
        )
    )


ORDER_COLUMNS = (
    "order_id", "order_number", "customer_id", "ordered_on", "shipped_on", "status",
    "ship_name", "ship_city", "ship_address", "total_due", "modified_at",
)


def current_order_updates(headers: DataFrame) -> DataFrame:
    """Per order: the version with the greatest modification time."""
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    return headers.groupBy("order_id").agg(
        F.max_by(F.struct(*others), "modified_at").alias("_v")
    ).select("order_id", *[F.col(f"_v.{c}").alias(c) for c in others])


# -- jobs ----------------------------------------------------------------------------------
def stock_levels(spark: SparkSession, feed_folder: str, warehouse: Warehouse, glob: str | None = None) -> DataFrame:
    """Run the stock-level stream to the end of the feed and return the current levels."""
    updates = stock_level_updates(read_feed(spark, feed_folder, "stock_moves", glob))
    run_to_end(updates, warehouse, "stock_levels")
    return current(warehouse, "stock_levels", ["product_id", "warehouse"], updates)


def trip_bookings(spark: SparkSession, feed_folder: str, warehouse: Warehouse, glob: str | None = None) -> DataFrame:
    """Run the first-booking stream to the end of the feed and return per-trip totals."""
    updates = first_booking_updates(read_feed(spark, feed_folder, "bookings", glob))
    run_to_end(updates, warehouse, "first_bookings")
    pairs = current(warehouse, "first_bookings", ["client_id", "trip_id"], updates)
    return trip_totals_from_pairs(pairs).select("trip_id", "bookings", "adults", "children", "popular")


def payments_daily(spark: SparkSession, feed_folder: str, warehouse: Warehouse, glob: str | None = None) -> DataFrame:
    """Run the daily payment stream to the end of the feed and return the current day totals."""
    updates = daily_payment_updates(read_feed(spark, feed_folder, "payments", glob))
    run_to_end(updates, warehouse, "payments_daily")
    return current(warehouse, "payments_daily", ["account_id", "paid_on"], updates)


def class_attendance(spark: SparkSession, feed_folder: str, warehouse: Warehouse, glob: str | None = None) -> DataFrame:
    """Run the session-presence stream to the end of the feed and return students present per session."""
    updates = session_presence_updates(read_feed(spark, feed_folder, "class_records", glob))
    run_to_end(updates, warehouse, "presence")
    return current(warehouse, "presence", ["session_id"], updates)


def orders_current(spark: SparkSession, feed_folder: str, warehouse: Warehouse, glob: str | None = None) -> DataFrame:
    """Current order headers; the changelog is compacted into the
    ``orders_current`` table after each run."""
    updates = current_order_updates(read_feed(spark, feed_folder, "order_headers", glob))
    run_to_end(updates, warehouse, "orders_log")
    latest = current(warehouse, "orders_log", ["order_id"], updates)
    return warehouse.write("orders_current", latest)


# -- packaged runs over a folder of raw tables ------------------------------------------------------
def _packaged(job: Callable, table: str, name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        r = Run.open(spark, name, source_dir)
        dataset = source_path(source_dir, table)
        if r.warehouse.is_folder(dataset):
            return job(spark, dataset, r.warehouse)
        return job(spark, source_dir, r.warehouse, glob=f"{table}.parquet")

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Run the {name} job over the {table} table of a source folder."
    return run


run_stock_levels_stream = _packaged(stock_levels, "stock_moves", "stock_levels_stream")
run_trip_bookings_stream = _packaged(trip_bookings, "bookings", "trip_bookings_stream")
run_payments_daily_stream = _packaged(payments_daily, "payments", "payments_daily_stream")
run_class_attendance_stream = _packaged(class_attendance, "class_records", "class_attendance_stream")
run_orders_current_stream = _packaged(orders_current, "order_headers", "orders_current_stream")


# -- DuckDB statements of the final results over whole feeds -------------------------------------
STOCK_LEVELS_SQL = """
SELECT product_id, lower(trim(warehouse)) AS warehouse, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS moves, max(moved_at) AS last_moved_at
FROM (SELECT DISTINCT ON (move_id) * FROM stock_moves WHERE warehouse IS NOT NULL) m
GROUP BY product_id, lower(trim(warehouse))
"""

TRIP_BOOKINGS_SQL = """
WITH f AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY client_id, trip_id ORDER BY booked_at) = 1)
SELECT trip_id, count(*) AS bookings, CAST(sum(adults) AS BIGINT) AS adults,
       CAST(coalesce(sum(children), 0) AS BIGINT) AS children, count(*) > 3 AS popular
FROM f GROUP BY trip_id
"""

PAYMENTS_DAILY_SQL = """
SELECT account_id, paid_on, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT ON (payment_id) * FROM payments WHERE account_id IS NOT NULL) p
GROUP BY account_id, paid_on
"""

SESSION_PRESENCE_SQL = """
SELECT session_id, max(upper(trim(subject_code))) AS subject_code, max(event_date) AS event_date,
       count(DISTINCT student_id) AS present
FROM class_records WHERE kind = 'attendance' AND student_id IS NOT NULL
GROUP BY session_id
"""

CURRENT_ORDERS_SQL = CURRENT_ORDER_HEADERS_SQL
