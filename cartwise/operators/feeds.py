"""Profiles of landed rows that can be stored by day and merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2^14 registers: distinct counts have a standard error of 0.8%.
SKETCH_SIZE = 14


def day_profile(rows: DataFrame) -> DataFrame:
    """(landing_day, column_name, row_count, null_count, sketch) of a table's rows.

    ``sketch`` summarises the column's different values.  It takes 16 kB at
    most, however many rows there are, and sketches of several sets of rows
    merge without loss.  Rows without a landing time belong to no day.
    """
    fields = [_field_profile(field) for field in rows.schema.fields]
    days = rows.where(F.col("loaded_at").isNotNull()).groupBy(F.to_date("loaded_at").alias("landing_day"))
    counted = days.agg(F.count("*").alias("row_count"), *fields)
    listed = F.explode(F.array(*[F.col(f"`{_result(f.name)}`") for f in rows.schema.fields]))
    return counted.select("landing_day", "row_count", listed.alias("profile")).select(
        "landing_day", "profile.column_name", "row_count", "profile.null_count", "profile.sketch")


def _result(name: str) -> str:
    return f"profile of {name}".replace("`", "``")


def _field_profile(field: T.StructField) -> Column:
    value = F.col(f"`{field.name.replace('`', '``')}`")
    # Maps have no hash of their own.
    hashed = F.xxhash64(F.map_entries(value) if isinstance(field.dataType, T.MapType) else value)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count_if(value.isNull()).alias("null_count"),
        F.hll_sketch_agg(F.when(value.isNotNull(), hashed), F.lit(SKETCH_SIZE)).alias("sketch"),
    ).alias(f"profile of {field.name}")


def running_profile(profiles: DataFrame) -> DataFrame:
    """Add up day profiles, and count each column's different values up to and including each day.

    ``profiles`` has a ``table_name`` and may hold several profiles of a day.
    """
    keys = ["table_name", "landing_day", "column_name"]
    days = profiles.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("sketch").alias("sketch"))
    to_date = Window.partitionBy("table_name", "column_name").orderBy("landing_day")
    return days.select(*keys, "row_count", "null_count", F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(to_date)).alias("distinct_to_date"))
