"""Sales and stock: product, order and order-line loads, stock levels and
the product sales report.

Pure functions take DataFrames and return DataFrames; the ``run_*``
functions read the raw tables, write the loaded tables to the run's
warehouse and return the query result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import to_money
from tablewright.functions.text import equals_ci, like_ci, text_key, trimmed
from tablewright.operators.change import lost_keys
from tablewright.operators.quality import Validation, duplicates, key_violations, mark_later, orphans
from tablewright.operators.versions import current_order_headers
from tablewright.plans.common import CURRENT_ORDER_HEADERS_SQL, Run, load_table, year_range
from tablewright.sources.raw import delivery_token

# Year the packaged runs load (the source holds mid-2011 to mid-2014).
DEFAULT_YEAR = 2014

# The fixed warehouses every product is stocked in: id and name.
WAREHOUSES = ((1, "Central"), (2, "North"), (3, "South"))


# -- loads -------------------------------------------------------------------
def load_products_rows(products: DataFrame, order_headers: DataFrame, order_details: DataFrame, year: int) -> DataFrame:
    """Catalog products shipped in ``year`` that have a subcategory, with a
    ``reason`` where a product with a smaller id has the same code.

    A product qualifies through any order line whose order has a header
    version shipped in the year.  Semi joins replace join-then-distinct,
    and the line side is reduced to distinct product ids (combined
    map-side) before it meets the catalog.
    """
    shipped = order_headers.where(year_range("shipped_on", year)).select("order_id")
    sold = order_details.select("order_id", "product_id").join(shipped, "order_id", "left_semi")
    sold_ids = sold.select("product_id").distinct()
    offered = (
        products.where(F.col("subcategory").isNotNull())
        .join(sold_ids, "product_id", "left_semi")
        .select(
            "product_id",
            F.col("product_number").alias("code"),
            "name",
            "category",
            to_money("list_price").alias("list_price"),
            F.lit(None).cast("string").alias("reason"),
        )
    )
    return mark_later(offered, [text_key("code")], ["product_id"], "repeated_code")


def load_orders_rows(order_headers: DataFrame, year: int) -> DataFrame:
    """Orders whose current header was placed in ``year``.

    Only orders with some version placed in the year can qualify, so the
    versions are first reduced to those orders (the year filter reaches
    the Parquet scan); the current version is then resolved and filtered
    again, since a correction may move an order out of the year.
    """
    candidates = order_headers.where(year_range("ordered_on", year)).select("order_id")
    versions = order_headers.join(candidates, "order_id", "left_semi").select(*order_headers.columns)
    current = current_order_headers(versions)
    return current.where(year_range("ordered_on", year)).select(
        "order_id", F.col("order_number").alias("number"), "ordered_on", to_money("total_due").alias("total")
    )


def orders_validation(rows: DataFrame) -> Validation:
    """Order ids and order numbers are unique."""
    return (
        Validation("orders")
        .add("primary_key", key_violations(rows, ["order_id"]))
        .add("unique_number", duplicates(rows, ["number"]))
    )


def load_lines_rows(order_details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One line per (product, order) of the loaded ``orders`` whose product
    is in the catalog.

    Lines are reduced to the year's orders first and rolled up in the
    partitioning of that semi join; only the rolled-up lines are shuffled
    by product to meet the catalog.
    """
    lines = order_details.join(orders.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_id", "detail_id"])
    rolled_up = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").cast("int").alias("quantity"),
        to_money(F.max("unit_price")).alias("price"),
        to_money(F.max("discount")).alias("discount"),
        to_money(F.sum("line_total")).alias("amount"),
    )
    return rolled_up.join(products.select("product_id"), "product_id", "left_semi")


# -- reports -----------------------------------------------------------------
def product_totals(loaded_lines: DataFrame) -> DataFrame:
    """Quantity and gross revenue of the lines of each product."""
    return loaded_lines.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    )


def sales_by_product(loaded_products: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Per loaded product: total quantity and gross revenue (line price times
    quantity, discount ignored).  Lines are summed per product before the
    join, so a best-selling product reaches the join as one row."""
    return (
        loaded_products.join(product_totals(loaded_lines), "product_id")
        .groupBy("code", "name", "list_price")
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def sales_by_category(loaded_products: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Per category of the loaded products: products sold, total quantity
    and gross revenue.  Lines are summed per product first, so the join
    and the roll-up see one row per product."""
    return (
        loaded_products.join(product_totals(loaded_lines), "product_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def sales_by_code(report: DataFrame, code: str | None) -> DataFrame:
    """Quantity and revenue of the report rows for one code (case and
    trailing spaces ignored), or of every row when ``code`` is None."""
    rows = report if code is None else report.where(equals_ci("code", code))
    return rows.select("quantity", "revenue")


def find_products(products: DataFrame, pattern: str) -> DataFrame:
    """Catalog products whose code matches a ``%``/``_`` pattern, ignoring
    case and trailing spaces."""
    return products.where(like_ci("product_number", pattern)).select(
        "product_id", F.col("product_number").alias("code"), "name"
    )


def protect_products(products: DataFrame, proposed: DataFrame) -> DataFrame:
    """Product ids that a proposed new catalog would lose."""
    return lost_keys(products, proposed, ["product_id"])


# -- stock -------------------------------------------------------------------
def warehouses_frame(spark: SparkSession) -> DataFrame:
    """The fixed warehouses as a table."""
    return spark.createDataFrame(list(WAREHOUSES), "warehouse_id INT, warehouse STRING")


def initial_stock(products: DataFrame) -> DataFrame:
    """Every warehouse times every catalog product, at quantity 0.

    The fixed warehouse list is expanded inside each product row, so this
    is a projection of the catalog rather than a join.
    """
    wh = F.array(*[F.struct(F.lit(i).alias("warehouse_id"), F.lit(n).alias("warehouse")) for i, n in WAREHOUSES])
    return (
        products.select("product_id")
        .distinct()
        .select(F.explode(wh).alias("_w"), "product_id")
        .select("_w.warehouse_id", "_w.warehouse", "product_id", F.lit(0).cast("bigint").alias("quantity"))
    )


def matched_moves(stock: DataFrame, stock_moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct moves resolved to a warehouse id, and the moves that match
    no stock row (unknown warehouse or product)."""
    names = F.create_map(*[x for i, n in WAREHOUSES for x in (F.lit(n.lower()), F.lit(i))])
    moves = stock_moves.dropDuplicates(["move_id"]).withColumn(
        "warehouse_id", names[F.lower(trimmed("warehouse"))]
    )
    keys = stock.select("warehouse_id", "product_id")
    unmatched = moves.join(keys, ["warehouse_id", "product_id"], "left_anti").select(*stock_moves.columns)
    return moves, unmatched


def adjust_stock(stock: DataFrame, moves: DataFrame) -> DataFrame:
    """Add each move's quantity to its (warehouse, product) stock row;
    moves for pairs without a stock row change nothing."""
    totals = (
        moves.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("_moved"))
    )
    return stock.join(totals, ["warehouse_id", "product_id"], "left").select(
        "warehouse_id",
        "warehouse",
        "product_id",
        (F.col("quantity") + F.coalesce("_moved", F.lit(0).cast("bigint"))).alias("quantity"),
    )


# -- packaged runs -------------------------------------------------------------
def _load_products(run: Run, year: int):
    rows = load_products_rows(run.source("products"), run.source("order_headers"), run.source("order_details"), year)
    loaded = run.warehouse.write("products", run.screened("products", rows).drop("reason"))
    run.warehouse.write("sequences/products", loaded.agg(F.max("product_id").alias("max_key")))
    return loaded


def _load_orders(run: Run, year: int):
    return load_table(run, "orders", load_orders_rows(run.source("order_headers"), year), orders_validation)


def _load_lines(run: Run, year: int, loaded_products: DataFrame):
    orders = _load_orders(run, year).rows
    rows = load_lines_rows(run.source("order_details"), orders, run.source("products"))
    run.report("order_lines.unloaded_products", orphans(rows, "product_id", loaded_products, "product_id"))
    return load_table(run, "order_lines", rows)


def run_sales_load_products(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the products shipped in a year; of those that share a code the one with the smallest id is loaded, and the others are quarantined."""
    return _load_products(Run.open(spark, "sales", source_dir), year)


def run_sales_load_orders(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the orders placed in a year from their current headers."""
    return _load_orders(Run.open(spark, "sales", source_dir), year).rows


def run_sales_load_lines(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the order lines of a year's orders; lines of unloaded products are reported."""
    run = Run.open(spark, "sales", source_dir)
    products = _load_products(run, year)
    return _load_lines(run, year, products).rows


def run_sales_by_product(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Product sales report of a year: quantity and gross revenue per loaded product."""
    run = Run.open(spark, "sales", source_dir)
    products = _load_products(run, year)
    lines = _load_lines(run, year, products).rows
    return sales_by_product(products, lines)


def run_sales_by_category(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sales of a year's loaded products per category."""
    run = Run.open(spark, "sales", source_dir)
    products = _load_products(run, year)
    lines = _load_lines(run, year, products).rows
    return sales_by_category(products, lines)


# Quantity and revenue of the product sales report for one code, or for
# every product when the code parameter is NULL.
SALES_FOR_CODE_QUERY = """
SELECT quantity, revenue FROM product_sales
WHERE :code IS NULL OR lower(rtrim(code)) = lower(rtrim(:code))
"""


def run_sales_by_code(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, code: str | None = None) -> DataFrame:
    """Quantity and revenue of the product sales report for one code (case
    and trailing spaces ignored), or for every product when the code is None.

    The report is named as a session view and queried with a bound
    parameter, so other SQL can build on the same view; Catalyst folds the
    parameter test away for a NULL or a given code."""
    run_sales_by_product(spark, source_dir, year).createOrReplaceTempView("product_sales")
    return spark.sql(SALES_FOR_CODE_QUERY, args={"code": code})


def run_sales_find_product(spark: SparkSession, source_dir: str, pattern: str = "FR-%") -> DataFrame:
    """Catalog products whose code matches a pattern."""
    run = Run.open(spark, "sales", source_dir)
    return find_products(run.source("products"), pattern)


def run_sales_protect_products(spark: SparkSession, source_dir: str, remove: Iterable[int] = (707,)) -> DataFrame:
    """Try to delete products ``remove``; the guard rejects the change when
    any product would be lost, and the stored catalog stays as it was."""
    run = Run.open(spark, "sales_guard", source_dir)
    products = run.source("products")
    stored = run.warehouse.write("catalog", products, token=delivery_token(products))
    doomed = spark.createDataFrame([(int(i),) for i in remove], "product_id BIGINT")
    proposed = stored.join(doomed, "product_id", "left_anti")
    lost = protect_products(stored, proposed)
    if lost.isEmpty():
        run.warehouse.write("catalog", proposed)
    else:
        run.report("catalog.lost_products", lost)
    return lost


def run_stock_initialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the warehouses and a zero stock row per warehouse and product."""
    run = Run.open(spark, "stock", source_dir)
    run.warehouse.write("warehouses", warehouses_frame(spark))
    return run.warehouse.write("stock", initial_stock(run.source("products")))


def run_stock_adjust(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stock movement feed to fresh stock levels; unmatched moves are reported."""
    run = Run.open(spark, "stock", source_dir)
    run.warehouse.write("warehouses", warehouses_frame(spark))
    stock = run.warehouse.write("stock", initial_stock(run.source("products")))
    moves, unmatched = matched_moves(stock, run.source("stock_moves"))
    run.report("stock.unmatched_moves", unmatched)
    return run.warehouse.write("stock", adjust_stock(stock, moves))


# -- DuckDB statements of the packaged runs (year 2014) ------------------------------
LOADED_PRODUCTS_SQL = """
SELECT product_id, product_number AS code, name, category, CAST(list_price AS DECIMAL(18,2)) AS list_price
FROM products
WHERE subcategory IS NOT NULL
  AND product_id IN (
    SELECT product_id FROM order_details WHERE order_id IN (
      SELECT order_id FROM order_headers WHERE shipped_on >= DATE '2014-01-01' AND shipped_on < DATE '2015-01-01'))
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(product_number)) ORDER BY product_id) = 1
"""

LOADED_ORDERS_SQL = f"""
SELECT order_id, order_number AS number, ordered_on, CAST(total_due AS DECIMAL(18,2)) AS total
FROM ({CURRENT_ORDER_HEADERS_SQL}) cur
WHERE ordered_on >= DATE '2014-01-01' AND ordered_on < DATE '2015-01-01'
"""

LOADED_LINES_SQL = f"""
SELECT product_id, order_id, CAST(SUM(quantity) AS INTEGER) AS quantity,
       CAST(MAX(unit_price) AS DECIMAL(18,2)) AS price, CAST(MAX(discount) AS DECIMAL(18,2)) AS discount,
       CAST(SUM(line_total) AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT ON (detail_id) * FROM order_details) d
WHERE order_id IN (SELECT order_id FROM ({LOADED_ORDERS_SQL}) o)
  AND product_id IN (SELECT product_id FROM products)
GROUP BY product_id, order_id
"""

SALES_BY_PRODUCT_SQL = f"""
SELECT p.code, p.name, p.list_price, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM ({LOADED_PRODUCTS_SQL}) p JOIN ({LOADED_LINES_SQL}) l ON p.product_id = l.product_id
GROUP BY p.code, p.name, p.list_price
"""

SALES_BY_CODE_SQL = f"SELECT quantity, revenue FROM ({SALES_BY_PRODUCT_SQL}) r"

FIND_PRODUCT_SQL = """
SELECT product_id, product_number AS code, name FROM products WHERE rtrim(product_number) ILIKE 'FR-%'
"""

PROTECTED_PRODUCTS_SQL = "SELECT DISTINCT product_id FROM products WHERE product_id IN (707)"

INITIAL_STOCK_SQL = """
SELECT w.warehouse_id, w.warehouse, p.product_id, CAST(0 AS BIGINT) AS quantity
FROM (VALUES (1, 'Central'), (2, 'North'), (3, 'South')) w(warehouse_id, warehouse)
CROSS JOIN (SELECT DISTINCT product_id FROM products) p
"""

ADJUSTED_STOCK_SQL = f"""
WITH s AS ({INITIAL_STOCK_SQL}),
m AS (SELECT DISTINCT ON (move_id) * FROM stock_moves),
mm AS (SELECT s2.warehouse_id, m.product_id, m.quantity
       FROM m JOIN (SELECT DISTINCT warehouse_id, warehouse FROM s) s2 ON lower(trim(m.warehouse)) = lower(s2.warehouse))
SELECT s.warehouse_id, s.warehouse, s.product_id, CAST(COALESCE(SUM(mm.quantity), 0) AS BIGINT) AS quantity
FROM s LEFT JOIN mm ON s.warehouse_id = mm.warehouse_id AND s.product_id = mm.product_id
GROUP BY s.warehouse_id, s.warehouse, s.product_id
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT p.category, count(*) AS products, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(SUM(l.revenue) AS DECIMAL(38,2)) AS revenue
FROM ({LOADED_PRODUCTS_SQL}) p
JOIN (SELECT product_id, SUM(quantity) AS quantity, SUM(price * quantity) AS revenue
      FROM ({LOADED_LINES_SQL}) x GROUP BY product_id) l ON p.product_id = l.product_id
GROUP BY p.category
"""
