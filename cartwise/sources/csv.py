"""Headed CSV files: reading under fixed schemas and writing reports.

Reading binds columns by header name: the header line is read first and the
schema is built in the file's own column order, so a file with reordered
columns loads every value into the right field.  Values that do not parse
as their column type become NULL, as in any permissive load.  Quotes are
escaped by doubling, so a name such as ``Tape 2" wide, clear`` round-trips.
Files are split across tasks (no multi-line records), so large files load
in parallel.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise import schemas
from cartwise.errors import MissingTablesError

# The CSV dialect of every file this library reads or writes: comma separated,
# a header line, double quotes doubled inside quoted fields, white space kept,
# NULL as an empty unquoted field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# A quoted empty field is read as this stand-in and turned back into the empty
# string afterwards; without it Spark reads "" and an empty field both as NULL.
EMPTY_STAND_IN = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_STAND_IN}
# In a file with one column a NULL row would be an empty line, which readers
# skip, so results with a single column write NULL as this word.
SINGLE_COLUMN_NULL = "NULL"


def _null_option(n_columns: int) -> dict[str, str]:
    return {"nullValue": SINGLE_COLUMN_NULL} if n_columns == 1 else {}


def _restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the stand-in of quoted empty fields back into empty strings."""
    cols = [
        F.when(F.col(f"`{f.name}`") == EMPTY_STAND_IN, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the file(s) at ``path``."""
    try:
        return spark.read.options(**READ_OPTIONS).csv(path).columns
    except AnalysisException as err:
        raise MissingTablesError(f"absent input file: {path}") from err


def read_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from headed CSV, typing known columns by their header name."""
    schema = schemas.schema_for_header(table, read_header(spark, path))
    return _restore_empty_strings(spark.read.options(**READ_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV and infer its column types, as a first look at unknown files."""
    try:
        return _restore_empty_strings(spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path))
    except AnalysisException as err:
        raise MissingTablesError(f"absent input file: {path}") from err


def load_raw_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw tables from ``<folder>/<table>.csv``; an absent file raises."""
    return {t: read_csv_typed(spark, f"{folder.rstrip('/')}/{t}.csv", t) for t in schemas.RAW_TABLES}


# The raw tables under the names that the shop exports them by.
EXPORT_FILES = {
    schemas.ORDERS: "orders.csv",
    schemas.LINES_PRIOR: "order_products__prior.csv",
    schemas.LINES_TRAIN: "order_products__train.csv",
    schemas.PRODUCTS: "products.csv",
    schemas.AISLES: "aisles.csv",
    schemas.DEPARTMENTS: "departments.csv",
}


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from the shop's CSV export in ``folder``; an absent file raises."""
    return read_csv_typed(spark, f"{folder.rstrip('/')}/{EXPORT_FILES[table]}", table)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV at ``path``, which must be a folder this run owns.

    ``single_file`` writes one part file, which keeps the row order of a small
    sorted report; large tables are written by every task in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS | _null_option(len(df.columns))).csv(path)


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by ``write_csv`` under the report's own schema, given as a type or as text."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    options = READ_OPTIONS | _null_option(len(schema.fields))
    try:
        return _restore_empty_strings(spark.read.options(**options).schema(schema).csv(path))
    except AnalysisException as err:
        raise MissingTablesError(f"absent result: {path}") from err
