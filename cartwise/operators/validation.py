"""Validation and profiling of the raw inputs.

Findings come back as DataFrames.  Presence and column checks only need the
tables' schemas; row and NULL counts need one aggregate pass per table, which
computes the row count and every column's NULL count together.  The gate
decides every table before raising, so one run reports every problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise import schemas
from cartwise.errors import MissingColumnsError, MissingTablesError


Tables = dict[str, "DataFrame | None"]

_PAIR_SCHEMA = "table_name string, column_name string"


def files_present(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per required input: whether it could be read."""
    rows = [(name, tables.get(name) is not None) for name in schemas.RAW_TABLES]
    return spark.createDataFrame(rows, "table_name string, present boolean")


def _missing(tables: Tables) -> list[tuple[str, str]]:
    out = []
    for name in schemas.RAW_TABLES:
        df = tables.get(name)
        if df is None:
            continue
        present = set(df.columns)
        out.extend((name, c) for c in schemas.REQUIRED_COLUMNS[name] if c not in present)
    return out


def _extra(tables: Tables) -> list[tuple[str, str]]:
    out = []
    for name in schemas.RAW_TABLES:
        df = tables.get(name)
        if df is None:
            continue
        required = set(schemas.REQUIRED_COLUMNS[name])
        out.extend((name, c) for c in df.columns if c not in required)
    return out


def missing_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Required columns absent from present tables; exact, case-sensitive names."""
    return spark.createDataFrame(_missing(tables), _PAIR_SCHEMA)


def extra_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Columns of present tables outside the required list; information only."""
    return spark.createDataFrame(_extra(tables), _PAIR_SCHEMA)


def _profile(name: str, df: DataFrame) -> DataFrame:
    """One aggregate pass: row count and each column's NULL count, one row per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    if not cols:
        return wide.select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("bigint").alias("null_count"), F.col("__rows").alias("row_count"),
        ).where(F.lit(False))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    return wide.select(
        F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"), F.inline(entries)
    ).select("table_name", "column_name", "null_count", "row_count")


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def _profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    empty = spark.createDataFrame([], "table_name string, column_name string, null_count bigint, row_count bigint")
    parts = [_profile(n, tables[n]) for n in schemas.RAW_TABLES if tables.get(n) is not None]
    return _union(parts, empty)


def row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Raw rows of each present table, repeated and invalid rows included."""
    empty = spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in schemas.RAW_TABLES
        if tables.get(n) is not None
    ]
    return _union(parts, empty)


def null_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """NULL count of every column of every present table, extra columns included."""
    return _profiles(spark, tables).select("table_name", "column_name", "null_count")


def key_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """NULL, distinct and surplus counts of the four main identifiers, on raw rows."""
    empty = spark.createDataFrame(
        [], "table_name string, key_name string, row_count bigint, null_count bigint, "
            "distinct_count bigint, duplicate_count bigint",
    )
    parts = []
    for table, key in schemas.MAIN_KEYS:
        df = tables.get(table)
        if df is None or key not in df.columns:
            continue
        counted = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_count"),
            F.count_distinct(key).alias("distinct_count"),
        )
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
            "row_count", "null_count", "distinct_count",
            (F.col("row_count") - F.col("null_count") - F.col("distinct_count")).alias("duplicate_count"),
        ))
    return _union(parts, empty)


def gate_statuses(tables: Tables) -> list[tuple[str, str]]:
    """Status per required table: 'missing_file', 'missing_columns' or 'ok'."""
    missing = {t for t, _ in _missing(tables)}
    out = []
    for name in schemas.RAW_TABLES:
        if tables.get(name) is None:
            out.append((name, "missing_file"))
        elif name in missing:
            out.append((name, "missing_columns"))
        else:
            out.append((name, "ok"))
    return out


def raise_on_errors(tables: Tables) -> None:
    """After deciding every table: raise naming every absent table, else every absent column."""
    absent = [n for n in schemas.RAW_TABLES if tables.get(n) is None]
    if absent:
        raise MissingTablesError("absent input tables: " + ", ".join(absent))
    missing = _missing(tables)
    if missing:
        raise MissingColumnsError("absent required columns: " + ", ".join(f"{t}.{c}" for t, c in missing))


def validation_gate(spark: SparkSession, tables: Tables, strict: bool = True) -> DataFrame:
    """Pass or fail per input table; in strict mode a failure raises after all are decided."""
    statuses = gate_statuses(tables)
    if strict:
        raise_on_errors(tables)
    return spark.createDataFrame(statuses, "table_name string, status string")


def validate_inputs(spark: SparkSession, tables: Tables, strict: bool = True) -> DataFrame:
    """Every required and present column with presence, NULL count and table row count.

    All tables are checked first; in strict mode the job then fails for
    absent tables, else for absent required columns.  Extra columns only
    inform.
    """
    expected = []
    for name in schemas.RAW_TABLES:
        df = tables.get(name)
        present = set(df.columns) if df is not None else set()
        names = list(schemas.REQUIRED_COLUMNS[name]) + [
            c for c in (df.columns if df is not None else []) if c not in schemas.REQUIRED_COLUMNS[name]
        ]
        for c in names:
            expected.append((name, c, c in schemas.REQUIRED_COLUMNS[name], c in present))
    catalogue = spark.createDataFrame(
        expected,
        T.StructType([
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("required", T.BooleanType()),
            T.StructField("present", T.BooleanType()),
        ]),
    )
    profiles = _profiles(spark, tables)
    # An absent column has no profile; its table's row count comes from the columns that do.
    table_rows = F.max("row_count").over(Window.partitionBy("table_name"))
    result = catalogue.join(profiles, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "required", "present", "null_count", table_rows.alias("row_count"),
    )
    if strict:
        raise_on_errors(tables)
    return result


# Reference SQL (DuckDB) for the profiles.
ROW_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL SELECT 'order_products_prior', CAST(count(*) AS BIGINT) FROM order_products_prior
UNION ALL SELECT 'order_products_train', CAST(count(*) AS BIGINT) FROM order_products_train
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'aisles', CAST(count(*) AS BIGINT) FROM aisles
UNION ALL SELECT 'departments', CAST(count(*) AS BIGINT) FROM departments
"""

KEY_PROFILE_SQL = """
SELECT table_name, key_name, row_count, null_count, distinct_count,
       row_count - null_count - distinct_count AS duplicate_count
FROM (
  SELECT 'shop_orders' AS table_name, 'order_id' AS key_name, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count(*) - count(order_id) AS BIGINT) AS null_count,
         CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_count FROM shop_orders
  UNION ALL
  SELECT 'products', 'product_id', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM products
  UNION ALL
  SELECT 'aisles', 'aisle_id', count(*), count(*) - count(aisle_id), count(DISTINCT aisle_id) FROM aisles
  UNION ALL
  SELECT 'departments', 'department_id', count(*), count(*) - count(department_id),
         count(DISTINCT department_id) FROM departments)
"""
