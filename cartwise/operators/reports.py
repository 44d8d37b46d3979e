"""The report tables: rankings, category totals, order volume and basket size.

Rankings break ties on the measure by the id, ascending with NULL last, so a
top-k is the same on every run and partitioning.  A sort followed by a limit
plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those meet in the final merge, so no global sort of the input happens.
Category totals re-aggregate product metrics rather than lines, so the line
table is read once for all product, aisle and department reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import rules
from cartwise.operators.cleaning import CLEAN_TABLES_SQL

TOP_K = 20
MIN_SUPPORT = 100


def top_products(metrics: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k products with the most valid lines, ties by product id."""
    return (
        metrics.orderBy(F.desc("product_order_count"), F.asc_nulls_last("product_id"))
        .limit(k)
        .select("product_id", "product_name", "product_order_count")
    )


def filter_min_support(metrics: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Products with at least ``min_support`` valid lines."""
    return metrics.where(F.col("product_order_count") >= min_support)


def reorder_analysis(metrics: DataFrame, min_support: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """The k highest reorder rates among products with at least ``min_support`` lines."""
    return (
        filter_min_support(metrics, min_support)
        .orderBy(F.desc("reorder_rate"), F.asc_nulls_last("product_id"))
        .limit(k)
        .select("product_id", "product_name", "product_order_count", "reorder_rate")
    )


def department_demand(metrics: DataFrame) -> DataFrame:
    """Valid lines per department id, summed from product counts; unknown products form the NULL group."""
    return metrics.groupBy("department_id").agg(F.sum("product_order_count").alias("department_order_count"))


def label_departments(totals: DataFrame, departments: DataFrame) -> DataFrame:
    """Department totals with the department name; an id without a lookup row keeps a NULL name."""
    return totals.join(departments.select("department_id", "department"), "department_id", "left").select(
        "department_id", "department", "department_order_count"
    )


def department_totals(metrics: DataFrame, departments: DataFrame) -> DataFrame:
    """Valid lines per department id, labelled."""
    return label_departments(department_demand(metrics), departments)


def aisle_demand_totals(metrics: DataFrame) -> DataFrame:
    """Valid lines per aisle id, summed from product counts; unknown products form the NULL group."""
    return metrics.groupBy("aisle_id").agg(F.sum("product_order_count").alias("aisle_order_count"))


def label_aisles(totals: DataFrame, aisles: DataFrame) -> DataFrame:
    """Aisle totals with the aisle name; an id without a lookup row keeps a NULL name."""
    return totals.join(aisles.select("aisle_id", "aisle"), "aisle_id", "left").select(
        "aisle_id", "aisle", "aisle_order_count"
    )


def aisle_totals(metrics: DataFrame, aisles: DataFrame) -> DataFrame:
    """Valid lines per aisle id, labelled."""
    return label_aisles(aisle_demand_totals(metrics), aisles)


def top_departments(metrics: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department with demand, largest first; no limit."""
    return department_totals(metrics, departments).orderBy(
        F.desc("department_order_count"), F.asc_nulls_last("department_id")
    )


def aisle_demand(metrics: DataFrame, aisles: DataFrame) -> DataFrame:
    """Every aisle with demand, largest first; no limit."""
    return aisle_totals(metrics, aisles).orderBy(F.desc("aisle_order_count"), F.asc_nulls_last("aisle_id"))


def top_aisles(metrics: DataFrame, aisles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k aisles with the most valid lines, ties by aisle id, NULL last."""
    return aisle_demand(metrics, aisles).limit(k)


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Valid orders per hour of day, in hour order."""
    return (
        orders.groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("order_hour_of_day")
    )


def orders_by_day(orders: DataFrame) -> DataFrame:
    """Valid orders per day code, in code order."""
    return orders.groupBy("order_dow").agg(F.count(F.lit(1)).alias("order_count")).orderBy("order_dow")


def orders_by_day_hour(orders: DataFrame) -> DataFrame:
    """Valid orders per (day code, hour): the weekly heat map."""
    return (
        orders.groupBy("order_dow", "order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("order_dow", "order_hour_of_day")
    )


def orders_time_period(orders: DataFrame) -> DataFrame:
    """Valid orders per part of the day: night, morning, afternoon, evening."""
    order_of_period = F.array_position(F.array(*[F.lit(p[0]) for p in rules.TIME_PERIODS]), F.col("time_period"))
    return (
        orders.select(rules.time_period().alias("time_period"))
        .groupBy("time_period")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(order_of_period)
    )


def average_days_between_orders(orders: DataFrame) -> DataFrame:
    """Mean gap in days over valid orders, NULL gaps skipped, values as stored."""
    return orders.agg(F.avg("days_since_prior_order").alias("average_days_between_orders"))


def basket_size_analysis(baskets: DataFrame) -> DataFrame:
    """Mean valid lines per order that has lines."""
    return baskets.agg(F.avg("total_products_order").cast("double").alias("average_products_per_order"))


def basket_by_day(baskets_day: DataFrame) -> DataFrame:
    """Mean basket size of valid orders per day code, in code order."""
    return (
        baskets_day.groupBy("order_dow")
        .agg(F.avg("total_products_order").cast("double").alias("average_products_per_order"))
        .orderBy("order_dow")
    )


def basket_by_hour(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """Basket count and mean basket size of valid orders per hour, in hour order."""
    return (
        baskets.join(orders.select("order_id", "order_hour_of_day"), "order_id", "inner")
        .groupBy("order_hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("basket_count"),
            F.avg("total_products_order").cast("double").alias("average_products_per_order"),
        )
        .orderBy("order_hour_of_day")
    )


def top_products_per_department(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of every department, the NULL group included.

    Metrics hold one row per product, so a department's window holds at most
    the catalogue; the ``rank <= k`` filter lets Spark cut each window group
    to k rows before the shuffle.
    """
    w = Window.partitionBy("department_id").orderBy(F.desc("product_order_count"), F.asc("product_id"))
    return (
        metrics.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("department_id", "rank", "product_id", "product_name", "product_order_count")
        .orderBy(F.asc_nulls_last("department_id"), "rank")
    )


# Reference SQL (DuckDB) for the reports above.
TOP_PRODUCTS_SQL = CLEAN_TABLES_SQL + """
SELECT product_id, product_name, product_order_count FROM product_metrics
ORDER BY product_order_count DESC, product_id LIMIT 20
"""

REORDER_ANALYSIS_SQL = CLEAN_TABLES_SQL + """
SELECT product_id, product_name, product_order_count, reorder_rate FROM product_metrics
WHERE product_order_count >= 100
ORDER BY reorder_rate DESC, product_id LIMIT 20
"""

DEPARTMENT_TOTALS_SQL = CLEAN_TABLES_SQL + """
SELECT t.department_id, d.department, t.department_order_count
FROM (SELECT department_id, CAST(sum(product_order_count) AS BIGINT) AS department_order_count
      FROM product_metrics GROUP BY department_id) t
LEFT JOIN clean_departments d USING (department_id)
ORDER BY department_order_count DESC, department_id NULLS LAST
"""
TOP_DEPARTMENTS_SQL = DEPARTMENT_TOTALS_SQL

AISLE_DEMAND_SQL = CLEAN_TABLES_SQL + """
SELECT t.aisle_id, a.aisle, t.aisle_order_count
FROM (SELECT aisle_id, CAST(sum(product_order_count) AS BIGINT) AS aisle_order_count
      FROM product_metrics GROUP BY aisle_id) t
LEFT JOIN clean_aisles a USING (aisle_id)
ORDER BY aisle_order_count DESC, aisle_id NULLS LAST
"""
TOP_AISLES_SQL = AISLE_DEMAND_SQL + "LIMIT 20\n"

ORDERS_BY_HOUR_SQL = CLEAN_TABLES_SQL + """
SELECT order_hour_of_day, CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY order_hour_of_day ORDER BY order_hour_of_day
"""

ORDERS_BY_DAY_SQL = CLEAN_TABLES_SQL + """
SELECT order_dow, CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY order_dow ORDER BY order_dow
"""

ORDERS_BY_DAY_HOUR_SQL = CLEAN_TABLES_SQL + """
SELECT order_dow, order_hour_of_day, CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY order_dow, order_hour_of_day ORDER BY order_dow, order_hour_of_day
"""

ORDERS_TIME_PERIOD_SQL = CLEAN_TABLES_SQL + """
SELECT CASE WHEN order_hour_of_day BETWEEN 0 AND 5 THEN 'night'
            WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'morning'
            WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'afternoon'
            ELSE 'evening' END AS time_period,
       CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY 1
ORDER BY min(order_hour_of_day)
"""

AVERAGE_DAYS_BETWEEN_ORDERS_SQL = CLEAN_TABLES_SQL + """
SELECT avg(days_since_prior_order) AS average_days_between_orders FROM clean_orders
"""

BASKET_SIZE_ANALYSIS_SQL = CLEAN_TABLES_SQL + """
SELECT avg(CAST(total_products_order AS DOUBLE)) AS average_products_per_order FROM basket_sizes
"""

BASKET_BY_DAY_SQL = CLEAN_TABLES_SQL + """
SELECT o.order_dow, avg(CAST(b.total_products_order AS DOUBLE)) AS average_products_per_order
FROM basket_sizes b JOIN clean_orders o USING (order_id)
GROUP BY o.order_dow ORDER BY o.order_dow
"""

BASKET_BY_HOUR_SQL = CLEAN_TABLES_SQL + """
SELECT o.order_hour_of_day, CAST(count(*) AS BIGINT) AS basket_count,
       avg(CAST(b.total_products_order AS DOUBLE)) AS average_products_per_order
FROM basket_sizes b JOIN clean_orders o USING (order_id)
GROUP BY o.order_hour_of_day ORDER BY o.order_hour_of_day
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = CLEAN_TABLES_SQL + """
SELECT department_id, CAST(rank AS INT) AS rank, product_id, product_name, product_order_count
FROM (SELECT *, row_number() OVER (PARTITION BY department_id
                                   ORDER BY product_order_count DESC, product_id) AS rank
      FROM product_metrics)
WHERE rank <= 5
ORDER BY department_id NULLS LAST, rank
"""
