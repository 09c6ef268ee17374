"""Orders beside the customers as they were registered at the time, and whether customers come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.versions import current_order_headers
from tablewright.plans.common import CURRENT_ORDER_HEADERS_SQL, Run

#: What an order takes over from its customer.
CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "city", "country_code")


def versions_by_day(days: DataFrame, versions: DataFrame, key: str, day: str, changed_at: str, columns: Sequence[str]) -> DataFrame:
    """For each (``key``, ``day``) the last version dated on or before that day, as ``version`` (NULL if there is none).

    Both sides are first reduced to one row for each key and day, so that a
    key's window holds no more rows than there are days, whatever its share
    of the rows is.
    """
    version = F.max_by(F.struct(changed_at, *columns), changed_at).alias("version")
    known = versions.groupBy(key, F.to_date(changed_at).alias(day)).agg(version)
    asked = days.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    both = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("_asked").drop("_asked")


def orders_with_customer(order_headers: DataFrame, persons: DataFrame) -> DataFrame:
    """Current orders, each with its customer as registered on the order date."""
    orders = current_order_headers(order_headers).select("order_id", "ordered_on", "customer_id", "total_due")
    register = persons.withColumnRenamed("person_id", "customer_id")
    found = versions_by_day(orders, register, "customer_id", "ordered_on", "modified_at", CUSTOMER_COLUMNS)
    return orders.join(found, ["customer_id", "ordered_on"], "left").select(
        "order_id", "ordered_on", "customer_id", "total_due",
        F.col("version.modified_at").alias("registered_at"), *[f"version.{c}" for c in CUSTOMER_COLUMNS],
    )


def run_orders_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """All current orders with their customer's name, email and place at the time."""
    run = Run.open(spark, "customers", source_dir)
    return orders_with_customer(run.source("order_headers"), run.source("persons"))


def customer_cohorts(order_headers: DataFrame) -> DataFrame:
    """For each month of first orders, how many of its customers ordered in each month since, and for how much.

    Orders are first summed up by customer and month, so that even the
    largest customer has no more rows than there are months.
    """
    orders = current_order_headers(order_headers).withColumn("month", F.trunc("ordered_on", "month"))
    by_customer = orders.groupBy("customer_id", "month").agg(F.count("*").alias("orders"), F.sum("total_due").alias("revenue"))
    joined = by_customer.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    totals = joined.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(29,4)").alias("revenue")
    )
    everyone = F.max(F.when(F.col("months") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return totals.withColumn("share", F.col("customers") / everyone).select("cohort", "months", "customers", "share", "orders", "revenue")


def run_sales_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers by month of first order, over all current orders."""
    return customer_cohorts(Run.open(spark, "customers", source_dir).source("order_headers"))


# -- DuckDB statements of the packaged runs ---------------------------------------------
ORDERS_WITH_CUSTOMER_SQL = f"""
SELECT o.order_id, o.ordered_on, o.customer_id, o.total_due, p.modified_at AS registered_at,
       p.first_name, p.last_name, p.email, p.city, p.country_code
FROM ({CURRENT_ORDER_HEADERS_SQL}) o
LEFT JOIN (SELECT DISTINCT ON (person_id, modified_at) * FROM persons) p
  ON p.person_id = o.customer_id AND CAST(p.modified_at AS DATE) <= o.ordered_on
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.modified_at DESC NULLS LAST) = 1
"""

CUSTOMER_COHORTS_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('month', ordered_on) AS DATE) AS month, total_due FROM ({CURRENT_ORDER_HEADERS_SQL}) h),
f AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, o.month) AS INTEGER) AS months, count(DISTINCT o.customer_id) AS customers,
       count(DISTINCT o.customer_id) / any_value(s.size) AS share, count(*) AS orders, sum(o.total_due) AS revenue
FROM o JOIN f ON f.customer_id = o.customer_id JOIN s ON s.cohort = f.cohort GROUP BY 1, 2
"""
