"""Declared schemas of the twelve raw source tables.

These are the contracts the feeds are delivered under: column names, order
and types, list and struct fields included.  ``read_source`` refuses a file
that differs instead of casting it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "products": (
        "product_id BIGINT, product_number STRING, name STRING, color STRING, size STRING, "
        "subcategory STRING, category STRING, list_price DECIMAL(19,4), sell_start DATE, "
        "sell_end DATE, modified_at TIMESTAMP_NTZ"
    ),
    "order_headers": (
        "order_id BIGINT, order_number STRING, customer_id BIGINT, ordered_on DATE, "
        "shipped_on DATE, status INT, ship_name STRING, ship_city STRING, ship_address STRING, "
        "total_due DECIMAL(19,4), modified_at TIMESTAMP_NTZ"
    ),
    "order_details": (
        "order_id BIGINT, detail_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(19,4), discount DECIMAL(19,4), line_total DECIMAL(19,4), "
        "carrier_tracking STRING, modified_at TIMESTAMP_NTZ"
    ),
    "stock_moves": (
        "move_id BIGINT, product_id BIGINT, warehouse STRING, quantity INT, "
        "moved_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "persons": (
        "person_id BIGINT, title STRING, first_name STRING, middle_name STRING, last_name STRING, "
        "contact_name STRING, job_title STRING, email STRING, phones ARRAY<STRING>, city STRING, "
        "country_code STRING, zip STRING, account_number STRING, "
        "card STRUCT<number: STRING, type: STRING, exp_month: INT, exp_year: INT>, "
        "modified_at TIMESTAMP_NTZ"
    ),
    "accounts": (
        "account_id BIGINT, person_id BIGINT, opened_on DATE, type STRING, number STRING, "
        "balance DECIMAL(18,2)"
    ),
    "payments": (
        "payment_id BIGINT, account_id BIGINT, paid_on DATE, received_at TIMESTAMP_NTZ, "
        "payee STRING, payee_account STRING, payee_city STRING, payee_address STRING, "
        "purpose STRING, amount DECIMAL(18,2)"
    ),
    "trips": (
        "trip_id BIGINT, code STRING, name STRING, departs STRING, returns STRING, "
        "price DECIMAL(18,2), description STRING"
    ),
    "bookings": (
        "client_id BIGINT, trip_id BIGINT, booked_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "adults INT, children INT"
    ),
    "publishers": (
        "publisher_id STRING, name STRING, city STRING, state STRING, country STRING, info STRING"
    ),
    "titles": (
        "title_id STRING, publisher_id STRING, title STRING, type STRING, price DECIMAL(19,4), "
        "notes STRING, published_on DATE, author_ids ARRAY<BIGINT>, modified_at TIMESTAMP_NTZ"
    ),
    "class_records": (
        "record_id BIGINT, kind STRING, student_id BIGINT, subject_code STRING, "
        "subject_name STRING, session_id BIGINT, event_date DATE, teacher STRING, room STRING, "
        "grade INT, points INT, recorded_at TIMESTAMP_NTZ"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(_DDL)

# Reference tables kept by other departments; they are read, never ingested.
_REFERENCE_DDL = {
    "account_balances": "account_id BIGINT, balance_on DATE, balance DECIMAL(18,2)",
    "trip_capacities": "trip_id BIGINT, capacity INT",
}

ALL_TABLES: tuple[str, ...] = tuple(_DDL | _REFERENCE_DDL)


def declared_schema(name: str) -> StructType:
    """The declared schema of a raw or reference table."""
    return StructType.fromDDL((_DDL | _REFERENCE_DDL)[name])
