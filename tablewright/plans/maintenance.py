"""Table maintenance: raw ingest, profiles, checks, keys, versions, merges,
changes with history, deletes, cascades, snapshots and sorted layouts.

Each ``run_*`` function applies one operator to the raw tables of a
source folder, with the parameters a data team would use on them.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_mixed_date
from tablewright.functions.text import equals_ci
from tablewright.operators.change import ForeignKey, change_history, delete_cascade, delete_where, not_in, update_where
from tablewright.operators.identity import with_identity
from tablewright.operators.layout import write_sorted
from tablewright.operators.merge import merge_latest
from tablewright.operators.profile import distinct_per_group, profile_tables
from tablewright.operators.quality import duplicates, key_violations, length_violations, null_violations, orphans
from tablewright.operators.snapshot import apply_diff, diff, export_snapshot, restore_snapshot
from tablewright.operators.spec import TableSpec, conform, validation
from tablewright.operators.versions import current_order_headers, current_persons, once_per_key
from tablewright.plans.bank import TRANSACTION_TEXT_LIMITS, table_counts
from tablewright.plans.common import CURRENT_ORDER_HEADERS_SQL, CURRENT_PERSONS_SQL, RUN_DATE, RUN_TIME, Run, load_table, most_common, ntz
from tablewright.sources.raw import SchemaMismatch, delivery_token, read_source
from tablewright.sources.schemas import RAW_TABLES

log = logging.getLogger("tablewright")

# Cut-off between the stored orders and the feed of later versions.
DEFAULT_CUTOFF = dt.datetime(2014, 1, 1)


# -- ingest and profile ----------------------------------------------------------
def repeats_count(df: DataFrame) -> DataFrame:
    """Rows and repeated rows (rows minus distinct rows, NULLs equal)."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").cast("bigint").alias("rows"), (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeats"))


def run_raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every raw table with its declared schema, refuse mismatching
    files, and write the rest to the warehouse; a rerun skips tables that
    were already written from the same file."""
    run = Run.open(spark, "ingest", source_dir)
    wh = run.warehouse
    parts = []
    refused = []
    for name in RAW_TABLES:
        try:
            df = read_source(spark, source_dir, name)
        except SchemaMismatch as exc:
            refused.append((name, "; ".join(exc.differences)))
            log.error("refused %s: %s", name, exc)
            continue
        stored = wh.write(f"raw/{name}", df, token=delivery_token(df))
        parts.append(repeats_count(stored).select(F.lit(name).alias("table"), "rows", "repeats"))
    if refused:
        run.report("raw.refused", spark.createDataFrame(refused, "table STRING, problem STRING"))
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], "table STRING, rows BIGINT, repeats BIGINT"))


def run_column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the twelve raw tables before loading."""
    return profile_tables({t: read_source(spark, source_dir, t) for t in RAW_TABLES})


def run_trip_distinct_clients_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct clients per trip over all bookings (exact for small trips)."""
    bookings = read_source(spark, source_dir, "bookings")
    return distinct_per_group(bookings, "trip_id", "client_id", "clients")


# -- checks ------------------------------------------------------------------------
def run_check_not_null(spark: SparkSession, source_dir: str, table: str = "persons", columns=("contact_name", "email")) -> DataFrame:
    """Missing values of required columns, one row each; by default names and emails of persons."""
    return null_violations(read_source(spark, source_dir, table), list(columns))


def run_check_length(spark: SparkSession, source_dir: str, table: str = "payments", limits=TRANSACTION_TEXT_LIMITS) -> DataFrame:
    """Text longer than its column allows; by default that of payments."""
    return length_violations(read_source(spark, source_dir, table), limits)


def run_check_primary_key(spark: SparkSession, source_dir: str, table: str = "order_headers", key=("order_id",)) -> DataFrame:
    """Keys held by several rows or NULL; by default order ids of the versioned headers."""
    return key_violations(read_source(spark, source_dir, table), list(key))


def run_check_unique(spark: SparkSession, source_dir: str, table: str = "products", columns=("product_number",)) -> DataFrame:
    """Values repeated when case and trailing spaces are ignored; by default product codes."""
    return duplicates(read_source(spark, source_dir, table), list(columns))


def run_check_foreign_key(
    spark: SparkSession, source_dir: str, table: str = "order_details", column: str = "product_id",
    parent: str = "products", key: str = "product_id",
) -> DataFrame:
    """Rows whose foreign key matches no parent; by default order lines of products outside the catalog."""
    return orphans(read_source(spark, source_dir, table), column, read_source(spark, source_dir, parent), key)


# -- keys, dates, versions ---------------------------------------------------------------
def run_assign_identity(spark: SparkSession, source_dir: str, after: int = 5000) -> DataFrame:
    """Dense line keys after 5000 in detail-id order, one per distinct order line."""
    lines = once_per_key(read_source(spark, source_dir, "order_details"), "detail_id").select("detail_id")
    return with_identity(lines, "line_key", "detail_id", after=after)


def run_date_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure and return text of every trip beside the dates parsed from it."""
    trips = read_source(spark, source_dir, "trips")
    return trips.select(
        "trip_id",
        F.col("departs").alias("departs_text"),
        parse_mixed_date("departs").alias("departs"),
        F.col("returns").alias("returns_text"),
        parse_mixed_date("returns").alias("returns"),
    )


def run_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row of every person in the versioned register."""
    return current_persons(read_source(spark, source_dir, "persons"))


def orders_before(order_headers: DataFrame, cutoff) -> DataFrame:
    """Per order, its latest version at the cut-off."""
    return current_order_headers(order_headers.where(F.col("modified_at") <= ntz(cutoff)))


def run_orders_merge_feed(spark: SparkSession, source_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Merge the versions that arrived after ``cutoff`` into the orders
    table; the files applied are committed with the table, so a restart
    skips them, and a header that arrives late is merged whatever its time."""
    run = Run.open(spark, "orders_merge", source_dir)
    wh = run.warehouse
    headers = run.source("order_headers")
    if not wh.exists("orders"):
        wh.write("orders", orders_before(headers, cutoff), token=f"upto:{cutoff.isoformat()}")
    token = delivery_token(headers)
    if token in wh.tokens("orders"):
        return wh.read("orders")
    merged = merge_latest(wh.read("orders"), headers, "order_id", "modified_at")
    return wh.write("orders", merged, token=token)


# -- changes ---------------------------------------------------------------------------
def run_change_history(
    spark: SparkSession, source_dir: str, account_type: str = "Savings", amount: str = "10.00", when=RUN_TIME
) -> DataFrame:
    """Credit every account of a type and log old and new balances."""
    run = Run.open(spark, "accounts_history", source_dir)
    accounts = run.source("accounts")
    targeted = equals_ci("type", account_type)
    after = update_where(accounts, targeted, {"balance": F.col("balance") + F.lit(Decimal(amount))})
    logged = change_history(
        accounts, after, accounts.where(targeted), "account_id",
        {"balance": ("old_balance", "new_balance")}, ntz(when),
    )
    run.warehouse.write("accounts", after)
    run.warehouse.append("balance_history", logged, token=f"{account_type}:{amount}:{when.isoformat()}")
    return logged


def run_delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete bookings with no children or no adults; unknown counts keep their rows."""
    run = Run.open(spark, "bookings_cleanup", source_dir)
    bookings = run.source("bookings")
    kept = delete_where(bookings, (F.col("children") == 0) | (F.col("adults") == 0))
    return run.warehouse.write("bookings", kept)


def run_join_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons that own no account, with SQL NOT IN semantics for NULL owners."""
    persons = read_source(spark, source_dir, "persons").select("person_id").distinct()
    return not_in(persons, "person_id", read_source(spark, source_dir, "accounts"), "person_id")


# Foreign keys of the person register and the tables that depend on it.
PERSON_FOREIGN_KEYS = (
    ForeignKey("accounts", "person_id", "persons", "person_id"),
    ForeignKey("bookings", "client_id", "persons", "person_id"),
    ForeignKey("order_headers", "customer_id", "persons", "person_id"),
    ForeignKey("class_records", "student_id", "persons", "person_id"),
    ForeignKey("payments", "account_id", "accounts", "account_id"),
    ForeignKey("order_details", "order_id", "order_headers", "order_id"),
)


def run_delete_cascade(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """Delete the persons of a city (by default the most populous) and
    everything that depends on them; write all reduced tables or none."""
    run = Run.open(spark, "cascade", source_dir)
    names = ["persons", "accounts", "payments", "bookings", "order_headers", "order_details", "class_records"]
    tables = {n: run.source(n) for n in names}
    current = current_persons(tables["persons"])
    if city is None:
        city = most_common(current.select(F.lower("city").alias("city")), "city")
    roots = current.where(F.lower("city") == F.lower(F.lit(city))).select("person_id")
    after = delete_cascade(tables, PERSON_FOREIGN_KEYS, "persons", "person_id", roots)
    stored = run.warehouse.write_many(after)
    return table_counts(tables, stored)


# -- snapshots and layouts ----------------------------------------------------------------
def run_snapshot_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the twelve raw tables as one atomic full snapshot; returns rows per table."""
    run = Run.open(spark, "snapshots", source_dir)
    tables = {t: run.source(t) for t in RAW_TABLES}
    result = export_snapshot(spark, tables, f"{run.warehouse.root}/full")
    return spark.createDataFrame(list(result.counts.items()), "table STRING, rows BIGINT")


def _order_snapshots(run: Run, cutoff):
    headers = run.source("order_headers")
    base = orders_before(headers, cutoff)
    current = current_order_headers(headers)
    exported = export_snapshot(run.spark, {"order_headers": base}, f"{run.warehouse.root}/full")
    base = restore_snapshot(run.spark, exported.path)["order_headers"]
    return exported, base, current


def run_snapshot_diff(spark: SparkSession, source_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Orders changed since a full snapshot taken at ``cutoff``; the diff is
    written beside the base."""
    run = Run.open(spark, "snapshots", source_dir)
    exported, base, current = _order_snapshots(run, cutoff)
    changes = diff(base, current, "order_id")
    changes.write.parquet(f"{exported.path}/_diff/order_headers")
    return spark.read.parquet(f"{exported.path}/_diff/order_headers")


def run_snapshot_restore(spark: SparkSession, source_dir: str, cutoff=DEFAULT_CUTOFF, with_diff: bool = True) -> DataFrame:
    """Restore orders from the full snapshot plus its differential, and
    replace the stored table with the result."""
    run = Run.open(spark, "snapshots", source_dir)
    exported, base, current = _order_snapshots(run, cutoff)
    changes = None
    if with_diff:
        diff(base, current, "order_id").write.parquet(f"{exported.path}/_diff/order_headers")
        changes = spark.read.parquet(f"{exported.path}/_diff/order_headers")
    restored = apply_diff(base, changes, "order_id")
    part, rows = run.warehouse.stage("order_headers", restored)
    if with_diff and rows.count() != current.count():
        raise RuntimeError("restored orders differ from the current orders")
    return run.warehouse.commit("order_headers", part, restored.schema)


def run_sorted_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store product codes and names in lookup-key order for case-blind point and prefix lookups."""
    run = Run.open(spark, "layouts", source_dir)
    products = run.source("products")
    return write_sorted(products, run.warehouse.table_path("products_by_code"), ["product_number"], include=["name"])


# -- conforming append -----------------------------------------------------------------
# Notes given to a publisher that is loaded without any.
FILLER_NOTES = "No notes yet."


def publishers_spec(spark: SparkSession, run_date) -> TableSpec:
    """Target spec of the publishers table: key, unique name, required columns, limits and defaults."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(
        "publisher_id STRING, name STRING, notes STRING, created_on DATE, modified_on DATE"
    )
    return TableSpec(
        name="publishers",
        schema=schema,
        key=["publisher_id"],
        unique=[["name"]],
        required=["publisher_id", "name", "created_on"],
        lengths={"publisher_id": 4, "name": 100, "notes": 1000},
        defaults={"notes": FILLER_NOTES, "created_on": run_date},
    )


def run_conform_append(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Load publishers that have info text, then append the others by name
    with their omitted notes and dates filled by defaults.  Both are
    validated and written whole or not at all; the append is refused only
    for faults of its own rows."""
    from tablewright.plans.publishing import load_publishers_rows

    run = Run.open(spark, "conform", source_dir)
    publishers = run.source("publishers")
    spec = publishers_spec(spark, run_date)
    load_table(run, "publishers", conform(load_publishers_rows(publishers, run_date), spec), lambda rows: validation(spec, None, rows))
    stored = run.warehouse.read("publishers") if run.warehouse.exists("publishers") else None
    offered = publishers.where(F.col("info").isNull()).select("publisher_id", "name")
    rows = conform(offered, spec, by="name")
    failed = validation(spec, stored, rows).failures()
    if failed:
        for check, bad in failed.items():
            run.report(f"publishers.{check}", bad)
        return rows.limit(0) if stored is None else stored
    return run.warehouse.append("publishers", rows, token="publishers-without-info")


# -- DuckDB statements of the packaged runs -------------------------------------------


def _repeats_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS repeats"
    )


RAW_INGEST_SQL = "\nUNION ALL\n".join(_repeats_sql(t) for t in RAW_TABLES)

NULL_CONTACTS_SQL = """
SELECT CAST(person_id AS VARCHAR) AS row_key, 'contact_name' AS "column" FROM persons WHERE contact_name IS NULL
UNION ALL
SELECT CAST(person_id AS VARCHAR), 'email' FROM persons WHERE email IS NULL
"""

LONG_PAYMENT_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(payment_id AS VARCHAR) AS row_key, '{c}' AS \"column\", CAST(length({c}) AS INTEGER) AS length "
    f"FROM payments WHERE length({c}) > {n}"
    for c, n in {"payee": 50, "payee_account": 50, "payee_city": 50, "payee_address": 50, "purpose": 200}.items()
)

ORDER_KEY_VIOLATIONS_SQL = """
SELECT COALESCE(CAST(order_id AS VARCHAR), 'NULL') AS key, count(*) AS rows,
       CASE WHEN order_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM order_headers GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""

DUPLICATE_CODES_SQL = """
SELECT COALESCE(lower(rtrim(product_number)), 'NULL') AS value, count(*) AS rows
FROM products GROUP BY lower(rtrim(product_number)) HAVING count(*) > 1
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS row_key, CAST(product_id AS VARCHAR) AS value
FROM order_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
"""

LINE_KEYS_SQL = """
SELECT detail_id, 5000 + row_number() OVER (ORDER BY detail_id) AS line_key
FROM (SELECT DISTINCT detail_id FROM order_details) d
"""


def _date_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CAST(COALESCE(try_strptime({t}, '%Y%m%d'), try_strptime({t}, '%Y-%m-%d'), "
        f"try_strptime({t}, '%d/%m/%Y'), try_strptime({t}, '%d.%m.%Y')) AS DATE)"
    )


NORMALIZED_DATES_SQL = f"""
SELECT trip_id, departs AS departs_text, {_date_sql('departs')} AS departs,
       returns AS returns_text, {_date_sql('returns')} AS returns
FROM trips
"""

LATEST_PERSONS_SQL = CURRENT_PERSONS_SQL

MERGED_ORDERS_SQL = CURRENT_ORDER_HEADERS_SQL

BALANCE_HISTORY_SQL = """
SELECT account_id, TIMESTAMP '2014-07-01 12:00:00' AS changed_at, balance AS old_balance,
       CAST(balance + 10.00 AS DECIMAL(18,2)) AS new_balance
FROM accounts WHERE lower(rtrim(type)) = 'savings'
"""

KEPT_BOOKINGS_SQL = "SELECT * FROM bookings WHERE NOT coalesce(children = 0 OR adults = 0, false)"

PERSONS_NOT_IN_ACCOUNTS_SQL = """
SELECT DISTINCT person_id FROM persons WHERE person_id NOT IN (SELECT person_id FROM accounts)
"""

CASCADE_COUNTS_SQL = f"""
WITH top AS (SELECT lower(city) AS c FROM ({CURRENT_PERSONS_SQL}) p WHERE city IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
roots AS (SELECT person_id FROM ({CURRENT_PERSONS_SQL}) p WHERE lower(city) = (SELECT c FROM top)),
gone_accounts AS (SELECT account_id FROM accounts WHERE person_id IN (SELECT person_id FROM roots)),
gone_orders AS (SELECT order_id FROM order_headers WHERE customer_id IN (SELECT person_id FROM roots))
SELECT 'persons' AS "table", (SELECT count(*) FROM persons) AS rows_before,
       (SELECT count(*) FROM persons WHERE person_id NOT IN (SELECT person_id FROM roots)) AS rows_after
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts),
       (SELECT count(*) FROM accounts WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM roots))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
       (SELECT count(*) FROM payments WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM gone_accounts))
UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings),
       (SELECT count(*) FROM bookings WHERE client_id IS NULL OR client_id NOT IN (SELECT person_id FROM roots))
UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers),
       (SELECT count(*) FROM order_headers WHERE customer_id IS NULL OR customer_id NOT IN (SELECT person_id FROM roots))
UNION ALL SELECT 'order_details', (SELECT count(*) FROM order_details),
       (SELECT count(*) FROM order_details WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone_orders))
UNION ALL SELECT 'class_records', (SELECT count(*) FROM class_records),
       (SELECT count(*) FROM class_records WHERE student_id IS NULL OR student_id NOT IN (SELECT person_id FROM roots))
"""

SNAPSHOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS rows" for t in RAW_TABLES
)

_BASE_ORDERS_SQL = (
    "SELECT * FROM order_headers WHERE modified_at <= TIMESTAMP '2014-01-01 00:00:00' "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1"
)

ORDER_CHANGES_SQL = f"""
SELECT CASE WHEN b.order_id IS NULL THEN 'insert' WHEN c.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       COALESCE(c.order_id, b.order_id) AS order_id,
       CASE WHEN c.order_id IS NULL THEN b.order_number ELSE c.order_number END AS order_number,
       CASE WHEN c.order_id IS NULL THEN b.customer_id ELSE c.customer_id END AS customer_id,
       CASE WHEN c.order_id IS NULL THEN b.ordered_on ELSE c.ordered_on END AS ordered_on,
       CASE WHEN c.order_id IS NULL THEN b.shipped_on ELSE c.shipped_on END AS shipped_on,
       CASE WHEN c.order_id IS NULL THEN b.status ELSE c.status END AS status,
       CASE WHEN c.order_id IS NULL THEN b.ship_name ELSE c.ship_name END AS ship_name,
       CASE WHEN c.order_id IS NULL THEN b.ship_city ELSE c.ship_city END AS ship_city,
       CASE WHEN c.order_id IS NULL THEN b.ship_address ELSE c.ship_address END AS ship_address,
       CASE WHEN c.order_id IS NULL THEN b.total_due ELSE c.total_due END AS total_due,
       CASE WHEN c.order_id IS NULL THEN b.modified_at ELSE c.modified_at END AS modified_at
FROM ({_BASE_ORDERS_SQL}) b FULL OUTER JOIN ({CURRENT_ORDER_HEADERS_SQL}) c ON b.order_id = c.order_id
WHERE b.order_id IS NULL OR c.order_id IS NULL OR
      (b.order_number, b.customer_id, b.ordered_on, b.shipped_on, b.status, b.ship_name, b.ship_city,
       b.ship_address, b.total_due, b.modified_at) IS DISTINCT FROM
      (c.order_number, c.customer_id, c.ordered_on, c.shipped_on, c.status, c.ship_name, c.ship_city,
       c.ship_address, c.total_due, c.modified_at)
"""

RESTORED_ORDERS_SQL = CURRENT_ORDER_HEADERS_SQL

PRODUCT_LAYOUT_SQL = "SELECT product_number, name, lower(rtrim(product_number)) AS lookup_key FROM products"
