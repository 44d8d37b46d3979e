"""Referential checks and the quarantine of rejected rows.

Membership tests are semi and anti joins on the key, so neither side is
multiplied.  Lines are reduced to their distinct keys first, on the map side, so
a best seller's lines never meet in one task.  A line keeps its own row whatever it matches: the flags that
say which side is known come from left joins against the distinct key sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import rules
from cartwise.operators.cleaning import CLEAN_TABLES_SQL, LINE_COLUMNS, PRODUCT_COLUMNS


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean catalogue products without any valid line."""
    return products.join(lines.select("product_id").distinct(), "product_id", "left_anti").select(*PRODUCT_COLUMNS)


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean orders without any valid line, such as final orders whose lines are withheld."""
    return orders.join(lines.select("order_id").distinct(), "order_id", "left_anti").select("order_id", "user_id", "eval_set")


def orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines whose order or product is not in the clean tables, with both flags."""
    known_orders = orders.select("order_id", F.lit(True).alias("order_known"))
    known_products = products.select("product_id", F.lit(True).alias("product_known"))
    flagged = (
        lines.select(*LINE_COLUMNS)
        .join(known_orders, "order_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            *LINE_COLUMNS,
            F.coalesce("order_known", F.lit(False)).alias("order_known"),
            F.coalesce("product_known", F.lit(False)).alias("product_known"),
        )
    )
    return flagged.where(~(F.col("order_known") & F.col("product_known")))


def catalog_integrity(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Clean products whose aisle or department id has no row in its lookup."""
    known_aisles = aisles.select("aisle_id", F.lit(True).alias("aisle_known")).where(F.col("aisle_id").isNotNull())
    known_departments = departments.select("department_id", F.lit(True).alias("department_known")).where(
        F.col("department_id").isNotNull()
    )
    flagged = (
        products.select("product_id", "aisle_id", "department_id")
        .join(known_aisles, "aisle_id", "left")
        .join(known_departments, "department_id", "left")
        .select(
            "product_id", "aisle_id", "department_id",
            F.coalesce("aisle_known", F.lit(False)).alias("aisle_known"),
            F.coalesce("department_known", F.lit(False)).alias("department_known"),
        )
    )
    return flagged.where(~(F.col("aisle_known") & F.col("department_known")))


def rejected_rows(orders: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw row that fails its validity rule, with the first rule it breaks.

    Repeats are kept; a copy dropped only as a duplicate is not rejected.
    """
    null_id = F.lit(None).cast("bigint")
    parts = [
        orders.select(
            F.lit("shop_orders").alias("table_name"), "order_id",
            null_id.alias("product_id"), rules.order_reject_reason().alias("reason"),
        ),
        prior.select(
            F.lit("order_products_prior").alias("table_name"), "order_id", "product_id",
            rules.line_reject_reason().alias("reason"),
        ),
        train.select(
            F.lit("order_products_train").alias("table_name"), "order_id", "product_id",
            rules.line_reject_reason().alias("reason"),
        ),
        products.select(
            F.lit("products").alias("table_name"), null_id.alias("order_id"), "product_id",
            rules.product_reject_reason().alias("reason"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for the checks.
UNSOLD_PRODUCTS_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM clean_products p
WHERE NOT EXISTS (SELECT 1 FROM clean_order_lines l WHERE l.product_id = p.product_id)
"""

ORDERS_WITHOUT_LINES_SQL = CLEAN_TABLES_SQL + """
SELECT order_id, user_id, eval_set FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_order_lines l WHERE l.order_id = o.order_id)
"""

ORPHAN_LINES_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
  SELECT l.order_id, l.product_id, l.reordered,
         l.order_id IN (SELECT order_id FROM clean_orders) AS order_known,
         l.product_id IN (SELECT product_id FROM clean_products) AS product_known
  FROM clean_order_lines l)
WHERE NOT (order_known AND product_known)
"""

CATALOG_INTEGRITY_SQL = CLEAN_TABLES_SQL + """
SELECT * FROM (
  SELECT product_id, aisle_id, department_id,
         coalesce(aisle_id IN (SELECT aisle_id FROM clean_aisles WHERE aisle_id IS NOT NULL), false) AS aisle_known,
         coalesce(department_id IN (SELECT department_id FROM clean_departments
                                    WHERE department_id IS NOT NULL), false) AS department_known
  FROM clean_products)
WHERE NOT (aisle_known AND department_known)
"""

REJECTED_ROWS_SQL = """
SELECT * FROM (
  SELECT 'shop_orders' AS table_name, order_id, CAST(NULL AS BIGINT) AS product_id,
         CASE WHEN order_id IS NULL THEN 'null_order_id'
              WHEN user_id IS NULL THEN 'null_user_id'
              WHEN NOT coalesce(order_dow BETWEEN 0 AND 6, false) THEN 'bad_dow'
              WHEN NOT coalesce(order_hour_of_day BETWEEN 0 AND 23, false) THEN 'bad_hour' END AS reason
  FROM shop_orders
  UNION ALL
  SELECT 'order_products_prior', order_id, product_id,
         CASE WHEN order_id IS NULL THEN 'null_order_id'
              WHEN product_id IS NULL THEN 'null_product_id'
              WHEN NOT coalesce(add_to_cart_order > 0, false) THEN 'bad_cart_position'
              WHEN NOT coalesce(reordered IN (0, 1), false) THEN 'bad_reordered' END
  FROM order_products_prior
  UNION ALL
  SELECT 'order_products_train', order_id, product_id,
         CASE WHEN order_id IS NULL THEN 'null_order_id'
              WHEN product_id IS NULL THEN 'null_product_id'
              WHEN NOT coalesce(add_to_cart_order > 0, false) THEN 'bad_cart_position'
              WHEN NOT coalesce(reordered IN (0, 1), false) THEN 'bad_reordered' END
  FROM order_products_train
  UNION ALL
  SELECT 'products', CAST(NULL AS BIGINT), product_id,
         CASE WHEN product_id IS NULL THEN 'null_product_id'
              WHEN aisle_id IS NULL THEN 'null_aisle_id'
              WHEN department_id IS NULL THEN 'null_department_id' END
  FROM products)
WHERE reason IS NOT NULL
"""
