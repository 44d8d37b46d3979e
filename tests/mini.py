"""A small, hand-checkable set of raw tables with every kind of defect.

All rows are made up for the tests.

Orders: range bounds (1, 2), an exact copy (2), an order without lines (5),
a bad day (6), a bad hour (7), a NULL user (8), a NULL id, a NULL day (9).
Prior lines: a repeated line (kept), an unknown product (999), a line of a
rejected order (6), a line of an unknown order (77), then five invalid lines.
Products: a quoted comma and a copy (101), non-ASCII (102), a NULL aisle so
rejected yet sold (103), category ids with no lookup row (104), never sold
(105).  Aisles and departments have copies and an unused id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


ORDERS = [
    (1, 10, "prior", 1, 0, 0, None, at(0)),
    (2, 10, "prior", 2, 6, 23, 7.0, at(1)),
    (2, 10, "prior", 2, 6, 23, 7.0, at(1)),
    (3, 10, "train", 3, 0, 9, 14.0, at(30)),
    (4, 20, "prior", 1, 3, 9, None, at(2)),
    (5, 20, "test", 2, 4, 12, 0.0, at(50)),
    (6, 30, "prior", 1, 7, 10, 5.0, at(3)),
    (7, 30, "prior", 2, 1, 24, 5.0, at(4)),
    (8, None, "prior", 1, 1, 8, 5.0, at(5)),
    (None, 40, "prior", 1, 1, 8, 5.0, at(6)),
    (9, 40, "prior", 2, None, 8, 5.0, at(7)),
]

PRIOR = [
    (1, 100, 1, 0, at(0.1)),
    (1, 101, 2, 0, at(0.2)),
    (2, 100, 1, 1, at(1.1)),
    (2, 100, 1, 1, at(1.1)),
    (2, 102, 2, 0, at(3.5)),
    (4, 101, 1, 0, at(2.1)),
    (4, 999, 2, 0, at(2.2)),
    (6, 100, 1, 0, at(3.1)),
    (77, 103, 1, 1, at(26)),
    (None, 100, 1, 0, at(27)),
    (1, None, 3, 0, at(27)),
    (1, 102, 0, 0, at(27)),
    (1, 102, 3, 2, at(27)),
    (1, 102, 4, None, at(27)),
]

TRAIN = [
    (3, 100, 1, 1, at(30.5)),
    (3, 101, 2, 1, at(28.5)),
    (3, 104, 3, 0, at(30.2)),
]

PRODUCTS = [
    (100, "Apple", 1, 1),
    (101, "Milk, whole", 2, 2),
    (101, "Milk, whole", 2, 2),
    (102, "Jalapeño", 1, 1),
    (103, "No aisle", None, 2),
    (104, "Lost shelf", 9, 9),
    (105, "Never sold", 3, 3),
]

AISLES = [(1, "fruit"), (2, "milk"), (2, "milk"), (3, "unused")]
DEPARTMENTS = [(1, "fresh"), (2, "dairy"), (2, "dairy"), (3, "unused")]

ORDER_SCHEMA = (
    "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double, loaded_at timestamp_ntz"
)
LINE_SCHEMA = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp_ntz"
PRODUCT_SCHEMA = "product_id bigint, product_name string, aisle_id bigint, department_id bigint"

TABLES = {
    "shop_orders": (ORDERS, ORDER_SCHEMA),
    "order_products_prior": (PRIOR, LINE_SCHEMA),
    "order_products_train": (TRAIN, LINE_SCHEMA),
    "products": (PRODUCTS, PRODUCT_SCHEMA),
    "aisles": (AISLES, "aisle_id bigint, aisle string"),
    "departments": (DEPARTMENTS, "department_id bigint, department string"),
}

# The nine reports on these tables, in order, with reorder support 3.
EXPECTED = {
    "top_products": [(100, "Apple", 5), (101, "Milk, whole", 3), (102, "Jalapeño", 1), (103, None, 1),
                     (104, "Lost shelf", 1), (999, None, 1)],
    "reorder_analysis": [(100, "Apple", 5, 0.6), (101, "Milk, whole", 3, 1 / 3)],
    "top_departments": [(1, "fresh", 6), (2, "dairy", 3), (None, None, 2), (9, None, 1)],
    "top_aisles": [(1, "fruit", 6), (2, "milk", 3), (None, None, 2), (9, None, 1)],
    "orders_by_hour": [(0, 1), (9, 2), (12, 1), (23, 1)],
    "orders_by_day": [(0, 2), (3, 1), (4, 1), (6, 1)],
    "average_days_between_orders": [(7.0,)],
    "basket_size_analysis": [(2.0,)],
    "basket_by_day": [(0, 2.5), (3, 2.0), (6, 3.0)],
}


def write_tables(spark: SparkSession, folder: str, tables: dict) -> None:
    """Write each (rows, schema) pair as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")


def write_mini_tables(spark: SparkSession, folder: str) -> None:
    write_tables(spark, folder, TABLES)
