"""Cleaning: validity filters, dedup by key and the bag union of order lines.

Every cleaning step filters first and dedups second, so an invalid copy of a
key can never win the dedup and remove a valid row.  Filtering first also
lets every predicate reach the Parquet scan.  Order lines are never
deduplicated: a repeated line counts each time in every demand measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import rules
from cartwise.functions.dedup import keep_one_per_key

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "loaded_at",
)
# Of several valid copies of an order the smallest stays, comparing the columns
# in this order.  The smallest start of a row is the start of the smallest row,
# so a job that needs only the first few columns reads and moves only those.
_ORDER_COMPARISON = (
    "order_dow",
    "order_hour_of_day",
    "user_id",
    "order_number",
    "days_since_prior_order",
    "eval_set",
    "loaded_at",
)
LINE_COLUMNS = ("order_id", "product_id", "reordered")
PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with both ids set, day code 0-6 and hour 0-23; a NULL fails."""
    return orders.where(rules.valid_order())


def dedup_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id (NULL ids form one group), whole or cut to the id and ``columns``.

    Landing metadata (``loaded_at``) is carried where the table has it.
    """
    compared = [c for c in _ORDER_COMPARISON if c in orders.columns]
    wanted = columns or [c for c in ORDER_COLUMNS if c in compared]
    needed = compared[:max(map(compared.index, wanted)) + 1]
    return keep_one_per_key(orders.select("order_id", *needed), "order_id").select("order_id", *wanted)


def clean_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Valid orders, one row per order id: every column unchanged, or the id and ``columns`` only.

    The filter runs first, so an invalid copy never removes a valid order.
    Whatever the columns asked for, the same copy of an order is kept.
    """
    valid = filter_valid_orders(orders)
    if columns == ("order_dow",):
        # A valid day is never NULL, so this is the day of the smallest row.
        return valid.groupBy("order_id").agg(F.min("order_dow").alias("order_dow"))
    return dedup_orders(valid, *columns)


def dedup_orders_raw(orders: DataFrame) -> DataFrame:
    """One whole row per order id before any validity check; NULL ids form one row."""
    return dedup_orders(orders)


def filter_valid_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with product, aisle and department ids set; NULL names are allowed."""
    return products.where(rules.valid_product())


def dedup_products(products: DataFrame) -> DataFrame:
    """One whole row per product id."""
    return keep_one_per_key(products.select(*PRODUCT_COLUMNS), "product_id")


def clean_products(products: DataFrame) -> DataFrame:
    """Valid catalogue rows, one per product id; names pass unchanged."""
    return dedup_products(filter_valid_products(products))


def clean_aisles(aisles: DataFrame) -> DataFrame:
    """One row per aisle id, no other filter: a NULL name stays."""
    return keep_one_per_key(aisles.select("aisle_id", "aisle"), "aisle_id")


def clean_departments(departments: DataFrame) -> DataFrame:
    """One row per department id, no other filter: a NULL name stays."""
    return keep_one_per_key(departments.select("department_id", "department"), "department_id")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with both ids set, cart position > 0 and reorder flag 0 or 1."""
    return lines.where(rules.valid_line())


def project_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Order id, product id and reorder flag, plus any ``extra`` columns."""
    return lines.select(*LINE_COLUMNS, *extra)


def valid_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Valid rows of one line table: ids, reorder flag and any ``extra`` columns."""
    return project_lines(filter_valid_lines(lines), *extra)


def union_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Bag union by column name: repeated lines stay."""
    return prior.unionByName(train)


def clean_order_lines(prior: DataFrame, train: DataFrame, *extra: str) -> DataFrame:
    """Valid lines of both line tables as one bag; repeats are kept.

    Lines are not checked against orders or products.  ``extra`` names further
    columns to carry, such as ``add_to_cart_order`` or ``loaded_at``.
    """
    return union_lines(valid_lines(prior, *extra), valid_lines(train, *extra))


# Reference SQL (DuckDB, raw tables registered as views under their names) for
# the cleaned tables, as a WITH prefix that later clauses extend with ", name AS".
# Dedup keeps the smallest row of a key comparing the other columns in order,
# NULLs first, as keep_one_per_key does.
CLEAN_TABLES_SQL = """
WITH clean_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, loaded_at
  FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL
    AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_dow NULLS FIRST, order_hour_of_day NULLS FIRST, user_id NULLS FIRST,
             order_number NULLS FIRST, days_since_prior_order NULLS FIRST,
             eval_set NULLS FIRST, loaded_at NULLS FIRST) = 1
), clean_order_lines AS (
  SELECT order_id, product_id, reordered FROM order_products_prior
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND add_to_cart_order > 0 AND reordered IN (0, 1)
  UNION ALL
  SELECT order_id, product_id, reordered FROM order_products_train
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND add_to_cart_order > 0 AND reordered IN (0, 1)
), clean_products AS (
  SELECT product_id, product_name, aisle_id, department_id
  FROM products
  WHERE product_id IS NOT NULL AND aisle_id IS NOT NULL AND department_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name NULLS FIRST, aisle_id NULLS FIRST, department_id NULLS FIRST) = 1
), clean_aisles AS (
  SELECT aisle_id, aisle FROM aisles
  QUALIFY row_number() OVER (PARTITION BY aisle_id ORDER BY aisle NULLS FIRST) = 1
), clean_departments AS (
  SELECT department_id, department FROM departments
  QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY department NULLS FIRST) = 1
), product_demand AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS product_order_count,
         avg(CAST(reordered AS DOUBLE)) AS reorder_rate
  FROM clean_order_lines GROUP BY product_id
), product_metrics AS (
  SELECT d.product_id, d.product_order_count, d.reorder_rate,
         p.product_name, p.aisle_id, p.department_id
  FROM product_demand d LEFT JOIN clean_products p USING (product_id)
), basket_sizes AS (
  SELECT order_id, CAST(count(*) AS BIGINT) AS total_products_order
  FROM clean_order_lines GROUP BY order_id
)
"""

CLEAN_ORDERS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_orders"
CLEAN_ORDER_LINES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_order_lines"
CLEAN_PRODUCTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_products"
CLEAN_AISLES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_aisles"
CLEAN_DEPARTMENTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_departments"
DEDUP_ORDERS_RAW_SQL = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, loaded_at
FROM shop_orders
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY order_dow NULLS FIRST, order_hour_of_day NULLS FIRST, user_id NULLS FIRST,
           order_number NULLS FIRST, days_since_prior_order NULLS FIRST,
           eval_set NULLS FIRST, loaded_at NULLS FIRST) = 1
"""
