"""Demand measures at product and basket grain, and the wide line table.

Product measures aggregate the order lines down to one row per product
before joining the catalogue (eager aggregation): the join then moves one
row per product instead of one per line, and the partial aggregate on the
map side absorbs best-seller skew.  The catalogue side of every join is left
to Spark's size-checked join selection: it is broadcast while its measured
size is under the broadcast threshold and sort-merge joined beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import CLEAN_TABLES_SQL


def product_demand(lines: DataFrame) -> DataFrame:
    """Line count and reorder share per product sold (lines, not distinct orders)."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_order_count"),
        F.avg("reordered").alias("reorder_rate"),
    )


def product_metrics(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Product demand labelled from the clean catalogue; unknown products keep NULLs."""
    catalogue = products.select("product_id", "product_name", "aisle_id", "department_id")
    return demand.join(catalogue, "product_id", "left").select(
        "product_id", "product_order_count", "reorder_rate",
        "product_name", "aisle_id", "department_id",
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Number of valid lines of every order id that has any, checked against nothing."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_products_order"))


def baskets_with_day(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """Baskets of valid orders with the order's day code; other baskets drop out."""
    return baskets.join(orders.select("order_id", "order_dow"), "order_id", "inner").select(
        "order_id", "total_products_order", "order_dow"
    )


def order_line_facts(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Every valid line joined to its order, product, aisle and department.

    All joins are left joins from the lines, so no line is dropped and an
    unmatched side gives NULLs.  The order join is the only large-to-large
    join; it shuffles on ``order_id``, which is not skewed by a best seller.
    """
    order_side = orders.select(
        "order_id", "user_id", "eval_set", "order_number",
        "order_dow", "order_hour_of_day", "days_since_prior_order",
    )
    return (
        lines.select("order_id", "product_id", "reordered")
        .join(order_side, "order_id", "left")
        .join(products.select("product_id", "product_name", "aisle_id", "department_id"), "product_id", "left")
        .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
        .join(departments.select("department_id", "department"), "department_id", "left")
        .select(
            "order_id", "product_id", "reordered", "user_id", "eval_set", "order_number",
            "order_dow", "order_hour_of_day", "days_since_prior_order",
            "product_name", "aisle_id", "aisle", "department_id", "department",
        )
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order id: valid lines and reordered lines.

    Collapsing lines to orders before joining order attributes shrinks the
    join input to one row per basket.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("reordered").alias("reordered_count"),
    )


# Reference SQL (DuckDB) for the base measures.
PRODUCT_DEMAND_SQL = CLEAN_TABLES_SQL + "SELECT * FROM product_demand"
PRODUCT_METRICS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM product_metrics"
BASKET_SIZES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM basket_sizes"
BASKETS_WITH_DAY_SQL = CLEAN_TABLES_SQL + """
SELECT b.order_id, b.total_products_order, o.order_dow
FROM basket_sizes b JOIN clean_orders o USING (order_id)
"""
ORDER_LINE_FACTS_SQL = CLEAN_TABLES_SQL + """
SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.eval_set, o.order_number,
       o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
       p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM clean_order_lines l
LEFT JOIN clean_orders o ON o.order_id = l.order_id
LEFT JOIN clean_products p ON p.product_id = l.product_id
LEFT JOIN clean_aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN clean_departments d ON d.department_id = p.department_id
"""
