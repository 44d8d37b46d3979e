"""The cleaned inputs every job starts from, built lazily from one location."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import cleaning, demand
from cartwise.sources.tables import read_table


class Inputs:
    """Raw tables under ``root`` and the cleaned tables and base measures on them.

    ``read`` opens one raw table by name; by default the tables are Parquet.

    Each raw table is opened only when a job first needs it, and nothing is
    scanned until an action runs; each property only declares a plan, so
    Catalyst prunes the columns and pushes the filters each job needs.
    """

    def __init__(self, spark: SparkSession, root: str, read: Callable[[SparkSession, str, str], DataFrame] = read_table):
        self.spark = spark
        self.root = root
        self.read = read

    def _raw(self, table: str) -> DataFrame:
        return self.read(self.spark, self.root, table)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self._raw(schemas.ORDERS)

    @cached_property
    def raw_lines_prior(self) -> DataFrame:
        return self._raw(schemas.LINES_PRIOR)

    @cached_property
    def raw_lines_train(self) -> DataFrame:
        return self._raw(schemas.LINES_TRAIN)

    @cached_property
    def raw_products(self) -> DataFrame:
        return self._raw(schemas.PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw_orders)

    def orders_with(self, *columns: str) -> DataFrame:
        """Clean orders cut to the id and ``columns``; the scan reads little more than those."""
        return cleaning.clean_orders(self.raw_orders, *columns)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.raw_lines_prior, self.raw_lines_train)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def aisles(self) -> DataFrame:
        return cleaning.clean_aisles(self._raw(schemas.AISLES))

    @cached_property
    def departments(self) -> DataFrame:
        return cleaning.clean_departments(self._raw(schemas.DEPARTMENTS))

    @cached_property
    def demand(self) -> DataFrame:
        return demand.product_demand(self.lines)

    @cached_property
    def metrics(self) -> DataFrame:
        return demand.product_metrics(self.demand, self.products)

    @cached_property
    def baskets(self) -> DataFrame:
        return demand.basket_sizes(self.lines)

    def lines_with(self, *extra: str) -> DataFrame:
        """Valid lines carrying further raw line columns, such as ``add_to_cart_order``."""
        return cleaning.clean_order_lines(self.raw_lines_prior, self.raw_lines_train, *extra)

    def lines_with_landing_row(self) -> DataFrame:
        """Valid lines with a hash of each one's place in its input file."""
        place = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("landing_row")
        prior, train = (t.select("*", place) for t in (self.raw_lines_prior, self.raw_lines_train))
        return cleaning.clean_order_lines(prior, train, "landing_row")
