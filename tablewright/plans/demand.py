"""What products sell: a demand forecast, and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.versions import current_order_headers
from tablewright.plans.common import Run

#: Month that the packaged run forecasts.
DEFAULT_MONTH = dt.date(2014, 6, 1)
#: Weights of the latest month that are tried, and past months to try them on.
WEIGHTS, TRIALS = (0.1, 0.2, 0.3, 0.5, 1.0), 6
#: Products of one order that meet all of its products in one task.
BASKET_PART = 1000


# -- forecast ----------------------------------------------------------------
def monthly_demand(products: DataFrame, order_headers: DataFrame, order_details: DataFrame, month: dt.date) -> DataFrame:
    """Units ordered per product and month before ``month``; ``ago`` counts the months back from it."""
    orders = current_order_headers(order_headers.select("order_id", "ordered_on", "modified_at"))
    ago = F.months_between(F.lit(month), F.trunc("ordered_on", "month")).cast("int")
    orders = orders.where(F.col("ordered_on") < F.lit(month)).select("order_id", ago.alias("ago"))
    lines = order_details.select("order_id", "detail_id", "product_id", "quantity").join(orders, "order_id")
    monthly = lines.dropDuplicates(["order_id", "detail_id"]).groupBy("product_id", "ago").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    return monthly.join(products.select("product_id"), "product_id", "left_semi")


def smoothed(monthly: DataFrame, weights: tuple[float, ...], trials: int, oldest: int) -> DataFrame:
    """Exponentially smoothed demand per product, weight and trial.

    Trial t forecasts the month t months ago from those before it; trial 0 is
    the forecast itself.  ``units`` is what was ordered in that month.
    """
    tried = F.array(*[F.lit(w) for w in weights])
    rows = monthly.select("*", F.explode(F.sequence(F.lit(0), F.lit(trials))).alias("trial")).where("ago >= trial")
    rows = rows.select("*", F.explode(tried).alias("weight"))
    left = 1 - F.col("weight")
    # The shares of all months since the oldest one add up to 1, also for products that did not sell in them.
    share = F.col("weight") * F.pow(left, F.col("ago") - F.col("trial") - 1) / (1 - F.pow(left, F.lit(oldest) - F.col("trial")))
    before = F.col("ago") > F.col("trial")
    return rows.groupBy("product_id", "weight", "trial").agg(
        F.greatest(F.coalesce(F.sum(F.when(before, share * F.col("units"))), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
        F.coalesce(F.sum(F.when(~before, F.col("units"))), F.lit(0)).alias("units"),
    )


def forecast_demand(products: DataFrame, order_headers: DataFrame, order_details: DataFrame, month: dt.date) -> DataFrame:
    """Expected units per catalog product in ``month``, from earlier orders only.

    The weight of recent months is the one with the smallest total error over
    the months before.  Only monthly sums are kept for that, a few dozen rows
    for each product.
    """
    monthly = monthly_demand(products, order_headers, order_details, month).checkpoint()
    oldest = monthly.agg(F.max("ago")).first()[0] or 1
    trials = min(TRIALS, oldest - 1)
    errors = smoothed(monthly, WEIGHTS, trials, oldest).where("trial > 0").groupBy("weight")
    best = errors.agg(F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("error")).orderBy("error", "weight").first()
    expected = smoothed(monthly, (best["weight"] if best else WEIGHTS[1],), 0, oldest).select("product_id", "forecast")
    return products.select("product_id").distinct().join(expected, "product_id", "left").select(
        "product_id", F.round(F.coalesce("forecast", F.lit(0.0)), 6).alias("forecast")
    )


# -- baskets -------------------------------------------------------------------
def bought_together(products: DataFrame, order_details: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with how
    many hold each and both, and the lift: how much more often than by chance.

    A product in fewer orders is in no such pair, so it is dropped before any
    pair is made.  The products of a large order are dealt to several tasks,
    each of which pairs its part with the whole order.
    """
    items = order_details.select("order_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi").checkpoint()
    baskets = items.select("order_id").distinct().count()
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = items.join(held, "product_id", "left_semi")
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / BASKET_PART)
    sized = frequent.withColumn("parts", parts)
    left = sized.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).alias("part"), F.col("product_id").alias("product_a"))
    right = sized.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "part"]).where("product_a < product_b")
    shared = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    for side in ("a", "b"):
        shared = shared.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return shared.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


# -- packaged runs -------------------------------------------------------------
def run_sales_forecast_demand(spark: SparkSession, source_dir: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Expected units of every catalog product in a month."""
    run = Run.open(spark, "demand", source_dir)
    return forecast_demand(run.source("products"), run.source("order_headers"), run.source("order_details"), month)


def run_sales_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold."""
    run = Run.open(spark, "demand", source_dir)
    return bought_together(run.source("products"), run.source("order_details"), min_orders)


# -- DuckDB statement of the packaged run (pairs in at least 3 orders) ---------------
BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IN (SELECT product_id FROM products)),
held AS (SELECT product_id, count(*) AS orders FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY a.product_id, b.product_id HAVING count(*) >= 3)
SELECT product_a, product_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
