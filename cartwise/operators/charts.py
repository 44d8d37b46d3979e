"""Dashboard datasets drawn from the reports.

Each takes the leading rows of a report first and drops incomplete rows
afterwards, so a chart may show fewer rows than its limit.  Only real NULLs
are dropped: texts such as 'NA' or 'null' are names.  Rows keep report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators import reports
from cartwise.operators.cleaning import CLEAN_TABLES_SQL

CHART_ROWS = 10


def chart_top_products(metrics: DataFrame, k: int = CHART_ROWS) -> DataFrame:
    """Names and line counts of the first k best sellers that have both."""
    return (
        reports.top_products(metrics, k)
        .where(F.col("product_name").isNotNull() & F.col("product_order_count").isNotNull())
        .orderBy(F.desc("product_order_count"), F.asc("product_id"))
        .select("product_name", "product_order_count")
    )


def chart_reorder_rate(metrics: DataFrame, min_support: int = reports.MIN_SUPPORT, k: int = CHART_ROWS) -> DataFrame:
    """Names and reorder rates of the first k rows of the reorder ranking that have both."""
    return (
        reports.reorder_analysis(metrics, min_support, k)
        .where(F.col("product_name").isNotNull() & F.col("reorder_rate").isNotNull())
        .orderBy(F.desc("reorder_rate"), F.asc("product_id"))
        .select("product_name", "reorder_rate")
    )


def chart_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Valid orders per hour without incomplete rows, in hour order."""
    return reports.orders_by_hour(orders).dropna(how="any")


def chart_orders_by_day(orders: DataFrame) -> DataFrame:
    """Valid orders per day code, the code as its decimal text, in code order."""
    return (
        reports.orders_by_day(orders)
        .dropna(how="any")
        .orderBy("order_dow")
        .select(F.col("order_dow").cast("string").alias("order_dow"), "order_count")
    )


def chart_departments(metrics: DataFrame, departments: DataFrame) -> DataFrame:
    """Line counts of named departments, in the order of the department report."""
    return (
        reports.department_totals(metrics, departments)
        .where(F.col("department").isNotNull() & F.col("department_order_count").isNotNull())
        .orderBy(F.desc("department_order_count"), F.asc_nulls_last("department_id"))
        .select("department", "department_order_count")
    )


# Reference SQL (DuckDB) for the chart datasets.
CHART_TOP_PRODUCTS_SQL = CLEAN_TABLES_SQL + """
SELECT product_name, product_order_count FROM (
  SELECT * FROM product_metrics ORDER BY product_order_count DESC, product_id LIMIT 10)
WHERE product_name IS NOT NULL AND product_order_count IS NOT NULL
ORDER BY product_order_count DESC, product_id
"""

CHART_REORDER_RATE_SQL = CLEAN_TABLES_SQL + """
SELECT product_name, reorder_rate FROM (
  SELECT * FROM product_metrics WHERE product_order_count >= 100
  ORDER BY reorder_rate DESC, product_id LIMIT 10)
WHERE product_name IS NOT NULL AND reorder_rate IS NOT NULL
ORDER BY reorder_rate DESC, product_id
"""

CHART_ORDERS_BY_HOUR_SQL = CLEAN_TABLES_SQL + """
SELECT order_hour_of_day, CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY order_hour_of_day ORDER BY order_hour_of_day
"""

CHART_ORDERS_BY_DAY_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(order_dow AS VARCHAR) AS order_dow, order_count FROM (
  SELECT order_dow, CAST(count(*) AS BIGINT) AS order_count
  FROM clean_orders GROUP BY order_dow)
ORDER BY CAST(order_dow AS INT)
"""

CHART_DEPARTMENTS_SQL = CLEAN_TABLES_SQL + """
SELECT d.department, t.department_order_count
FROM (SELECT department_id, CAST(sum(product_order_count) AS BIGINT) AS department_order_count
      FROM product_metrics GROUP BY department_id) t
LEFT JOIN clean_departments d USING (department_id)
WHERE d.department IS NOT NULL AND t.department_order_count IS NOT NULL
ORDER BY t.department_order_count DESC, t.department_id NULLS LAST
"""
