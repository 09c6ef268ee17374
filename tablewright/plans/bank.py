"""Banking: clients, accounts and payments.

Loads validate before they write; changes return the whole new table;
reports are joins and aggregations over the current person register.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import decimal_text, to_money
from tablewright.functions.text import join_or_null, like_ci, split_first_space, text_key
from tablewright.operators.change import update_where
from tablewright.operators.identity import with_identity
from tablewright.operators.joins import left_join_hot_right
from tablewright.operators.quality import mark_later
from tablewright.operators.sampling import sample_n
from tablewright.operators.versions import current_order_headers, current_persons, once_per_key
from tablewright.plans.common import CURRENT_ORDER_HEADERS_SQL, CURRENT_PERSONS_SQL, RUN_DATE, Run, most_common, year_range
from tablewright.sources.raw import delivery_token

# Suffix of the payee account built from an order id for sampled payments.
PAYEE_ACCOUNT_SUFFIX = "00000123456"

# Column limits of the transactions table.
TRANSACTION_TEXT_LIMITS = {"payee": 50, "payee_account": 50, "payee_city": 50, "payee_address": 50, "purpose": 200}

ACCOUNT_NUMBER_LIMIT = 16

TRANSACTION_COLUMNS = (
    "account_id", "paid_on", "payee", "payee_account", "payee_city", "payee_address", "purpose", "amount",
)


def first_phone(phones: str = "phones") -> Column:
    """The first phone of a list; NULL when the list is empty."""
    return F.get(F.col(phones), 0)


# -- clients -------------------------------------------------------------------
def load_clients_rows(persons: DataFrame, order_headers: DataFrame, year: int, domain: str) -> DataFrame:
    """Current persons who ordered in ``year``, with the contact name split at
    its first space and an email ``first.last@domain`` (spaces kept).

    ``reason`` is set where the name is missing, or where a valid client with
    a smaller id has the same email."""
    # Distinct first: one customer may place a large share of the orders.
    buyers = order_headers.where(year_range("ordered_on", year)).select(F.col("customer_id").alias("person_id")).distinct()
    clients = current_persons(persons).join(buyers, "person_id", "left_semi")
    first, last = split_first_space("contact_name")
    offered = clients.select(
        F.col("person_id").alias("client_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        "city",
        join_or_null([join_or_null([first, last], "."), F.lit(domain)], "@").alias("email"),
        first_phone().alias("phone"),
        F.when(F.col("contact_name").isNull(), F.lit("missing_name")).alias("reason"),
    )
    return mark_later(offered, [text_key("email")], ["client_id"], "repeated_email")


# -- accounts ------------------------------------------------------------------
def open_accounts(requests: DataFrame, persons: DataFrame, run_date) -> tuple[DataFrame, DataFrame]:
    """Screen account requests as if one at a time in ascending account_id.

    A request fails when its number is longer than 16 characters, when its
    client is given but unknown, or when an earlier accepted request has
    the same number (trailing spaces ignored).  Only requests that pass the
    first two checks can block later ones, so the earliest valid request
    per number wins: one aggregation, no sequential pass.

    Returns (accepted accounts, rejected requests with ``reason``).
    """
    known = persons.select("person_id").distinct()
    r = requests.withColumn("_num", F.rtrim("number"))
    too_long = F.length("number") > ACCOUNT_NUMBER_LIMIT
    with_owner = r.join(known.withColumn("_known", F.lit(True)), "person_id", "left")
    unknown = F.col("person_id").isNotNull() & F.col("_known").isNull()
    screened = with_owner.withColumn(
        "reason", F.when(too_long, F.lit("number_too_long")).when(unknown, F.lit("unknown_client"))
    )
    valid = screened.where(F.col("reason").isNull())
    first = valid.groupBy("_num").agg(F.min("account_id").alias("account_id"))
    accepted = valid.join(first, ["_num", "account_id"], "left_semi")
    duplicate = valid.join(first, ["_num", "account_id"], "left_anti").withColumn(
        "reason", F.lit("duplicate_number")
    )
    rejected = screened.where(F.col("reason").isNotNull()).unionByName(duplicate).select(*requests.columns, "reason")
    out = accepted.select(
        "account_id",
        F.col("person_id").alias("client_id"),
        F.coalesce("opened_on", F.lit(run_date)).alias("opened_on"),
        "type",
        "number",
        "balance",
    )
    return out, rejected


def client_accounts(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clients with their accounts (inner join on the owner)."""
    clients = current_persons(persons).select("person_id", "first_name", "last_name", "city", "email")
    return clients.join(accounts.select("person_id", "account_id", "type", "number", "balance"), "person_id")


def credit_accounts(accounts: DataFrame, persons: DataFrame, city_pattern: str, month: int, amount) -> DataFrame:
    """Add ``amount`` to accounts opened in ``month`` of any year whose owner
    lives in a city matching ``city_pattern``; each account at most once."""
    owners = current_persons(persons).where(like_ci("city", city_pattern)).select("person_id")
    return (
        accounts.join(owners.withColumn("_in_city", F.lit(True)), "person_id", "left")
        .transform(
            lambda df: update_where(
                df,
                F.col("_in_city") & (F.month("opened_on") == month),
                {"balance": F.col("balance") + F.lit(Decimal(str(amount)))},
            )
        )
        .select(*accounts.columns)
    )


def client_contacts(persons: DataFrame) -> DataFrame:
    """Name, city, email and first phone of each current person."""
    return current_persons(persons).select(
        "person_id",
        join_or_null(["first_name", "last_name"], " ").alias("full_name"),
        "city",
        "email",
        first_phone().alias("phone"),
    )


def client_activity(persons: DataFrame, accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Every client, their accounts and those accounts' payments, keeping
    clients without accounts and accounts without payments.

    One account can carry a large share of the payments, so the outer
    joins are written in the form that adaptive execution can split.
    """
    pays = once_per_key(payments, "payment_id").select("account_id", "payment_id", "payee", "payee_account", "amount")
    accts = accounts.select("person_id", "account_id", "type", "number", "balance")
    acct_pay = left_join_hot_right(accts, pays, "account_id", right_keys=payments)
    return left_join_hot_right(client_contacts(persons), acct_pay, "person_id", right_keys=accts).select(
        "person_id", "full_name", "city", "email", "phone",
        "account_id", "type", "number", "balance",
        "payment_id", "payee", "payee_account", "amount",
    )


def account_summary(persons: DataFrame, accounts: DataFrame, payments: DataFrame, number: str | None = None) -> DataFrame:
    """Total paid per (name, city, phone, account, balance), money as text
    with two decimals and 'N/A' for what is missing.  Payments are summed
    per account before they meet its client."""
    paid = once_per_key(payments, "payment_id").groupBy("account_id").agg(F.sum("amount").alias("_paid"))
    held = accounts if number is None else accounts.where(F.col("number") == number)
    totals = held.join(paid, "account_id", "left").select("person_id", "number", "balance", "_paid")
    clients = client_contacts(persons)
    if number is None:
        rows = left_join_hot_right(clients, totals, "person_id", right_keys=accounts)
    else:
        rows = clients.join(totals, "person_id")
    na = F.lit("N/A")
    return rows.groupBy("full_name", "city", "phone", "number", "balance").agg(F.sum("_paid").alias("_total")).select(
        "full_name",
        "city",
        "phone",
        F.coalesce("number", na).alias("account"),
        F.coalesce(decimal_text("balance"), na).alias("balance"),
        F.coalesce(decimal_text("_total"), na).alias("total"),
    )


def erase_clients(persons: DataFrame, accounts: DataFrame, payments: DataFrame, person_ids: DataFrame):
    """Remove persons, their accounts and those accounts' payments.
    Returns the three reduced tables."""
    ids = person_ids.select("person_id").where(F.col("person_id").isNotNull()).distinct()
    gone_accounts = accounts.join(ids, "person_id", "left_semi").select("account_id")
    return (
        persons.join(ids, "person_id", "left_anti").select(*persons.columns),
        accounts.join(ids, "person_id", "left_anti").select(*accounts.columns),
        payments.join(gone_accounts, "account_id", "left_anti").select(*payments.columns),
    )


# -- payments ------------------------------------------------------------------
def check_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The payment feed, each payment once, with the failed check as ``reason``."""
    feed = once_per_key(payments, "payment_id")
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    checked = feed.join(known, "account_id", "left")
    reason = F.lit(None).cast("string")
    for c, n in reversed(list(TRANSACTION_TEXT_LIMITS.items())):
        reason = F.when(F.length(c) > n, F.lit(f"{c}_too_long")).otherwise(reason)
    reason = F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_account")).otherwise(
        reason
    )
    return checked.withColumn("reason", reason).select(*payments.columns, "reason")


def transactions_of(payments: DataFrame) -> DataFrame:
    """Payments as rows of the transactions table."""
    return payments.select(F.col("payment_id").alias("transaction_id"), *TRANSACTION_COLUMNS)


def sample_transactions(
    order_headers: DataFrame, order_details: DataFrame, account_id: int, n: int, seed: int, keep_line: bool = False
) -> DataFrame:
    """Turn ``n`` order lines, drawn uniformly by a seeded hash, into
    payments charged to ``account_id``; ``keep_line`` keeps the line's
    ``detail_id`` as the last column."""
    headers = current_order_headers(order_headers).select(
        "order_id", "ordered_on", "ship_name", "ship_city", "ship_address"
    )
    lines = once_per_key(order_details, "detail_id").join(headers, "order_id", "left_semi")
    chosen = sample_n(lines.select("detail_id", "order_id", "quantity", "unit_price"), n, "detail_id", seed)
    return chosen.join(headers, "order_id").select(
        F.lit(account_id).cast("bigint").alias("account_id"),
        F.col("ordered_on").alias("paid_on"),
        F.col("ship_name").alias("payee"),
        F.concat(F.col("order_id").cast("string"), F.lit(PAYEE_ACCOUNT_SUFFIX)).alias("payee_account"),
        F.col("ship_city").alias("payee_city"),
        F.col("ship_address").alias("payee_address"),
        F.lit(None).cast("string").alias("purpose"),
        to_money(F.col("quantity") * F.col("unit_price")).alias("amount"),
        *([F.col("detail_id")] if keep_line else []),
    )


# -- packaged runs -------------------------------------------------------------
DEFAULT_YEAR = 2013
DEFAULT_DOMAIN = "bank.example"


def run_bank_load_clients(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Load bank clients from the persons who ordered in a year; those without a name or with the email of an earlier client are quarantined."""
    run = Run.open(spark, "bank", source_dir)
    rows = load_clients_rows(run.source("persons"), run.source("order_headers"), year, domain)
    return run.warehouse.write("clients", run.screened("clients", rows).drop("reason"))


def run_bank_open_accounts(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Open accounts from the account requests; rejected requests are quarantined with their reason."""
    run = Run.open(spark, "bank", source_dir)
    accepted, rejected = open_accounts(run.source("accounts"), run.source("persons"), run_date)
    run.report("accounts.rejected", rejected)
    return run.warehouse.write("accounts", accepted)


def run_bank_client_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current clients with their accounts."""
    run = Run.open(spark, "bank", source_dir)
    return client_accounts(run.source("persons"), run.source("accounts"))


def run_bank_credit_accounts(
    spark: SparkSession, source_dir: str, city_pattern: str | None = None, month: int = 6, amount="500"
) -> DataFrame:
    """Credit accounts of clients in a city; without a pattern, the city
    where most current persons live."""
    run = Run.open(spark, "bank", source_dir)
    persons = run.source("persons")
    if city_pattern is None:
        city_pattern = most_common(current_persons(persons), "city")
    return run.warehouse.write("accounts", credit_accounts(run.source("accounts"), persons, city_pattern, month, amount))


def run_bank_client_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current client with accounts and payments, keeping those without."""
    run = Run.open(spark, "bank", source_dir)
    return client_activity(run.source("persons"), run.source("accounts"), run.source("payments"))


def run_bank_account_summary(spark: SparkSession, source_dir: str, number: str | None = None) -> DataFrame:
    """Total paid per client account as text, 'N/A' where missing; one account number or all."""
    run = Run.open(spark, "bank", source_dir)
    return account_summary(run.source("persons"), run.source("accounts"), run.source("payments"), number)


def run_bank_erase_clients(spark: SparkSession, source_dir: str, person_ids: Iterable[int] = (20001,)) -> DataFrame:
    """Erase clients with their accounts and payments; returns row counts
    before and after per table."""
    run = Run.open(spark, "bank_erase", source_dir)
    before = {t: run.source(t) for t in ("persons", "accounts", "payments")}
    ids = spark.createDataFrame([(int(i),) for i in person_ids], "person_id BIGINT")
    after = dict(zip(before, erase_clients(before["persons"], before["accounts"], before["payments"], ids)))
    stored = run.warehouse.write_many(after)
    return table_counts(before, stored)


def table_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows before and after a change, repeats counted."""
    counts = [
        tables[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table"), F.lit(side).alias("side"), "n")
        for side, tables in (("before", before), ("after", after))
        for t in before
    ]
    return reduce(DataFrame.unionByName, counts).groupBy("table").agg(
        *(F.sum(F.when(F.col("side") == side, F.col("n"))).alias(f"rows_{side}") for side in ("before", "after"))
    )


def run_bank_load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payment feed into transactions, once per payment id; rejects are quarantined with their reason."""
    run = Run.open(spark, "bank", source_dir)
    accepted = transactions_of(run.screened("transactions", check_payments(run.source("payments"), run.source("accounts"))))
    append_transactions(run, accepted, token=delivery_token(run.source("payments")))
    return accepted


def append_transactions(run: Run, rows: DataFrame, token: str) -> DataFrame:
    """Append rows not yet stored (by transaction id) to the transactions
    table; the token makes a rerun of the same batch a no-op."""
    wh = run.warehouse
    if wh.exists("transactions"):
        if token in wh.tokens("transactions"):
            return rows
        low, high = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        if low is not None:
            # Only stored ids inside the batch's id range can collide; the
            # range test reaches the Parquet scan and skips other row groups.
            stored = wh.read("transactions").select("transaction_id").where(
                F.col("transaction_id").between(low, high)
            )
            rows = rows.join(stored, "transaction_id", "left_anti")
    wh.append("transactions", rows, token)
    return rows


def run_bank_sample_transactions(
    spark: SparkSession, source_dir: str, account_id: int = 1, n: int = 10, seed: int = 42
) -> DataFrame:
    """Sample order lines into payments of one account, keyed after the
    largest transaction id already stored."""
    run = Run.open(spark, "bank", source_dir)
    rows = sample_transactions(
        run.source("order_headers"), run.source("order_details"), account_id, n, seed, keep_line=True
    ).checkpoint()
    wh = run.warehouse
    if not wh.exists("transactions"):
        run_bank_load_payments(spark, source_dir)
    token = "sample-" + hashlib.sha1(f"{account_id}:{n}:{seed}".encode()).hexdigest()[:12]
    if token not in wh.tokens("transactions"):
        last = wh.read("transactions").agg(F.max("transaction_id")).first()[0] or 0
        keyed = with_identity(rows, "transaction_id", "detail_id", after=int(last), check_order=False)
        wh.append("transactions", keyed.select("transaction_id", *TRANSACTION_COLUMNS), token)
    return rows.drop("detail_id")


# -- DuckDB statements of the packaged runs -------------------------------------------
BANK_CLIENTS_SQL = f"""
SELECT * FROM (
SELECT person_id AS client_id,
       CASE WHEN strpos(contact_name, ' ') = 0 THEN '' ELSE split_part(contact_name, ' ', 1) END AS first_name,
       CASE WHEN strpos(contact_name, ' ') = 0 THEN contact_name
            ELSE substr(contact_name, strpos(contact_name, ' ') + 1) END AS last_name,
       city,
       CASE WHEN strpos(contact_name, ' ') = 0 THEN '' ELSE split_part(contact_name, ' ', 1) END || '.' ||
       CASE WHEN strpos(contact_name, ' ') = 0 THEN contact_name
            ELSE substr(contact_name, strpos(contact_name, ' ') + 1) END || '@bank.example' AS email,
       phones[1] AS phone
FROM ({CURRENT_PERSONS_SQL}) p
WHERE person_id IN (SELECT customer_id FROM order_headers
                    WHERE ordered_on >= DATE '2013-01-01' AND ordered_on < DATE '2014-01-01')
  AND contact_name IS NOT NULL) c
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(email)) ORDER BY client_id) = 1
"""

OPENED_ACCOUNTS_SQL = """
WITH v AS (
  SELECT * FROM accounts
  WHERE length(number) <= 16 AND (person_id IS NULL OR person_id IN (SELECT person_id FROM persons))),
f AS (SELECT rtrim(number) AS n, min(account_id) AS account_id FROM v GROUP BY rtrim(number))
SELECT account_id, person_id AS client_id, COALESCE(opened_on, DATE '2014-07-01') AS opened_on, type, number, balance
FROM v WHERE account_id IN (SELECT account_id FROM f)
"""

SAMPLED_TRANSACTIONS_SQL = f"""
WITH h AS ({CURRENT_ORDER_HEADERS_SQL}),
c AS (SELECT DISTINCT ON (detail_id) * FROM order_details WHERE order_id IN (SELECT order_id FROM h)),
s AS (SELECT * FROM c ORDER BY md5('42:' || CAST(detail_id AS VARCHAR)), detail_id LIMIT 10)
SELECT CAST(1 AS BIGINT) AS account_id, h.ordered_on AS paid_on, h.ship_name AS payee,
       CAST(s.order_id AS VARCHAR) || '00000123456' AS payee_account, h.ship_city AS payee_city,
       h.ship_address AS payee_address, CAST(NULL AS VARCHAR) AS purpose,
       CAST(s.quantity * s.unit_price AS DECIMAL(18,2)) AS amount
FROM s JOIN h ON s.order_id = h.order_id
"""

CLIENT_ACCOUNTS_SQL = f"""
SELECT p.person_id, p.first_name, p.last_name, p.city, p.email, a.account_id, a.type, a.number, a.balance
FROM ({CURRENT_PERSONS_SQL}) p JOIN accounts a ON a.person_id = p.person_id
"""

CREDITED_ACCOUNTS_SQL = f"""
WITH cur AS ({CURRENT_PERSONS_SQL}),
top AS (SELECT city FROM cur WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
own AS (SELECT person_id FROM cur WHERE rtrim(city) ILIKE rtrim((SELECT city FROM top)))
SELECT account_id, person_id, opened_on, type, number,
       CAST(CASE WHEN person_id IN (SELECT person_id FROM own) AND month(opened_on) = 6
                 THEN balance + 500 ELSE balance END AS DECIMAL(18,2)) AS balance
FROM accounts
"""

CLIENT_ACTIVITY_SQL = f"""
SELECT p.person_id, p.first_name || ' ' || p.last_name AS full_name, p.city, p.email, p.phones[1] AS phone,
       a.account_id, a.type, a.number, a.balance, t.payment_id, t.payee, t.payee_account, t.amount
FROM ({CURRENT_PERSONS_SQL}) p
LEFT JOIN accounts a ON a.person_id = p.person_id
LEFT JOIN (SELECT DISTINCT ON (payment_id) * FROM payments) t ON t.account_id = a.account_id
"""

ACCOUNT_SUMMARY_SQL = f"""
SELECT full_name, city, phone, COALESCE(number, 'N/A') AS account,
       COALESCE(CAST(balance AS VARCHAR), 'N/A') AS balance,
       COALESCE(CAST(CAST(SUM(amount) AS DECIMAL(38,2)) AS VARCHAR), 'N/A') AS total
FROM ({CLIENT_ACTIVITY_SQL}) x
GROUP BY full_name, city, phone, number, balance
"""

ERASED_CLIENTS_SQL = """
WITH gone AS (SELECT account_id FROM accounts WHERE person_id IN (20001))
SELECT 'persons' AS "table", (SELECT count(*) FROM persons) AS rows_before,
       (SELECT count(*) FROM persons WHERE person_id NOT IN (20001)) AS rows_after
UNION ALL
SELECT 'accounts', (SELECT count(*) FROM accounts),
       (SELECT count(*) FROM accounts WHERE person_id IS NULL OR person_id NOT IN (20001))
UNION ALL
SELECT 'payments', (SELECT count(*) FROM payments),
       (SELECT count(*) FROM payments WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM gone))
"""

LOADED_PAYMENTS_SQL = """
SELECT payment_id AS transaction_id, account_id, paid_on, payee, payee_account, payee_city, payee_address, purpose, amount
FROM (SELECT DISTINCT ON (payment_id) * FROM payments) p
WHERE coalesce(length(payee), 0) <= 50 AND coalesce(length(payee_account), 0) <= 50
  AND coalesce(length(payee_city), 0) <= 50 AND coalesce(length(payee_address), 0) <= 50
  AND coalesce(length(purpose), 0) <= 200
  AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
"""
