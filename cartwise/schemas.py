"""Table declarations shared by loading, validation and cleaning.

Each raw table of the grocery order data has a fixed list of required columns
(the shop's own schema), a Spark type for every known column and, where the
table has one, a dedup key.  ``loaded_at`` is landing metadata: it is known and
typed but never required.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = "shop_orders"
LINES_PRIOR = "order_products_prior"
LINES_TRAIN = "order_products_train"
PRODUCTS = "products"
AISLES = "aisles"
DEPARTMENTS = "departments"

# The six raw inputs, in the order they are checked and reported.
RAW_TABLES = (ORDERS, LINES_PRIOR, LINES_TRAIN, PRODUCTS, AISLES, DEPARTMENTS)
LINE_TABLES = (LINES_PRIOR, LINES_TRAIN)

# Required columns of each raw table, in the shop's column order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    ORDERS: (
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    ),
    LINES_PRIOR: ("order_id", "product_id", "add_to_cart_order", "reordered"),
    LINES_TRAIN: ("order_id", "product_id", "add_to_cart_order", "reordered"),
    PRODUCTS: ("product_id", "product_name", "aisle_id", "department_id"),
    AISLES: ("aisle_id", "aisle"),
    DEPARTMENTS: ("department_id", "department"),
}

# Spark type of every known column, landing metadata included.
COLUMN_TYPES: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "user_id": T.LongType(),
    "eval_set": T.StringType(),
    "order_number": T.IntegerType(),
    "order_dow": T.IntegerType(),
    "order_hour_of_day": T.IntegerType(),
    "days_since_prior_order": T.DoubleType(),
    "product_id": T.LongType(),
    "add_to_cart_order": T.IntegerType(),
    "reordered": T.IntegerType(),
    "product_name": T.StringType(),
    "aisle_id": T.LongType(),
    "department_id": T.LongType(),
    "aisle": T.StringType(),
    "department": T.StringType(),
    "loaded_at": T.TimestampNTZType(),
}

# The four main identifiers profiled by key_profile.
MAIN_KEYS = (
    (ORDERS, "order_id"),
    (PRODUCTS, "product_id"),
    (AISLES, "aisle_id"),
    (DEPARTMENTS, "department_id"),
)


def schema_for(table: str, with_landing: bool = False) -> T.StructType:
    """Required columns of ``table`` as a StructType, all nullable."""
    names = list(REQUIRED_COLUMNS[table])
    if with_landing and table not in (AISLES, DEPARTMENTS):
        names.append("loaded_at")
    return T.StructType([T.StructField(n, COLUMN_TYPES[n], True) for n in names])


def schema_for_header(table: str, header: list[str]) -> T.StructType:
    """Schema that binds a file's columns by header name.

    Known names get their declared type wherever they stand in the header;
    unknown names are read as text so that nothing is lost or misplaced.
    """
    fields = []
    for name in header:
        dtype = COLUMN_TYPES[name] if name in _known(table) else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def _known(table: str) -> set[str]:
    known = set(REQUIRED_COLUMNS[table])
    if table not in (AISLES, DEPARTMENTS):
        known.add("loaded_at")
    return known
