"""Column expressions for validity rules and derived labels.

All rules are plain Catalyst expressions, so they run inside whole-stage
codegen and, placed directly over a scan, are pushed into the Parquet reader.
A NULL in a checked field fails the rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _true(cond: Column) -> Column:
    """``cond`` with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def valid_order() -> Column:
    """An order is valid with both ids set, day code 0-6 and hour 0-23."""
    return (
        F.col("order_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("order_dow").between(0, 6)
        & F.col("order_hour_of_day").between(0, 23)
    )


def valid_line() -> Column:
    """An order line is valid with both ids set, cart position > 0, flag 0 or 1."""
    return (
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("add_to_cart_order") > 0)
        & F.col("reordered").isin(0, 1)
    )


def valid_product() -> Column:
    """A catalogue row is valid with product, aisle and department ids set."""
    return (
        F.col("product_id").isNotNull()
        & F.col("aisle_id").isNotNull()
        & F.col("department_id").isNotNull()
    )


def order_reject_reason() -> Column:
    """First validity check an order row fails, NULL when it passes."""
    return (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("user_id").isNull(), "null_user_id")
        .when(~_true(F.col("order_dow").between(0, 6)), "bad_dow")
        .when(~_true(F.col("order_hour_of_day").between(0, 23)), "bad_hour")
    )


def line_reject_reason() -> Column:
    """First validity check an order line fails, NULL when it passes."""
    return (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("product_id").isNull(), "null_product_id")
        .when(~_true(F.col("add_to_cart_order") > 0), "bad_cart_position")
        .when(~_true(F.col("reordered").isin(0, 1)), "bad_reordered")
    )


def product_reject_reason() -> Column:
    """First validity check a catalogue row fails, NULL when it passes."""
    return (
        F.when(F.col("product_id").isNull(), "null_product_id")
        .when(F.col("aisle_id").isNull(), "null_aisle_id")
        .when(F.col("department_id").isNull(), "null_department_id")
    )


def normalised_eval_set(col: str = "eval_set") -> Column:
    """Evaluation set label trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def is_final_order(col: str = "eval_set") -> Column:
    """True for a user's final order: label 'train' or 'test' after normalising."""
    return _true(normalised_eval_set(col).isin("train", "test"))


# Parts of the day by hour, bounds included: night 0-5, morning 6-11,
# afternoon 12-17, evening 18-23.
TIME_PERIODS = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23))


def time_period(col: str = "order_hour_of_day") -> Column:
    """Part of the day an hour falls in, NULL outside 0-23."""
    expr = None
    for label, lo, hi in TIME_PERIODS:
        cond = F.col(col).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
