"""Batch jobs: each takes a session and the location of the raw tables.

Every function here reads the six raw tables under ``root`` (or the subset
it needs), cleans them and returns the result as a lazy DataFrame.  They are
the entry points a scheduler or notebook calls; the DataFrame-level
operators they compose live in ``cartwise.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import (
    adoption, approximate, baskets, behaviour, charts, cleaning, demand, integrity, prediction, recommendation, reports,
    repurchase, validation,
)
from cartwise.plans.incremental import latest_orders
from cartwise.plans.inputs import Inputs
from cartwise.sources.tables import try_read_table
from cartwise import schemas


# Cleaned tables -------------------------------------------------------------

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated orders."""
    return Inputs(spark, root).orders


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of both line tables as one bag."""
    return Inputs(spark, root).lines


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Valid, deduplicated catalogue rows."""
    return Inputs(spark, root).products


def clean_aisles(spark: SparkSession, root: str) -> DataFrame:
    """One row per aisle id."""
    return Inputs(spark, root).aisles


def clean_departments(spark: SparkSession, root: str) -> DataFrame:
    """One row per department id."""
    return Inputs(spark, root).departments


def dedup_orders_raw(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id before any validity check."""
    return cleaning.dedup_orders_raw(Inputs(spark, root).raw_orders)


# Base measures ---------------------------------------------------------------

def product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Line count and reorder share per product sold."""
    return Inputs(spark, root).demand


def product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Product demand labelled from the catalogue."""
    return Inputs(spark, root).metrics


def basket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per order id."""
    return Inputs(spark, root).baskets


def baskets_with_day(spark: SparkSession, root: str) -> DataFrame:
    """Basket sizes of valid orders with the day code."""
    inp = Inputs(spark, root)
    return demand.baskets_with_day(inp.baskets, inp.orders_with("order_dow"))


def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with its order, product, aisle and department."""
    inp = Inputs(spark, root)
    return demand.order_line_facts(inp.lines, inp.orders, inp.products, inp.aisles, inp.departments)


# The nine reports ------------------------------------------------------------

def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 products with the most valid lines."""
    return reports.top_products(Inputs(spark, root).metrics)


def reorder_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest reorder rates among products with at least 100 lines."""
    return reports.reorder_analysis(Inputs(spark, root).metrics)


def top_departments(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of every department with demand, largest first."""
    inp = Inputs(spark, root)
    return reports.top_departments(inp.metrics, inp.departments)


def top_aisles(spark: SparkSession, root: str) -> DataFrame:
    """The 20 aisles with the most valid lines."""
    inp = Inputs(spark, root)
    return reports.top_aisles(inp.metrics, inp.aisles)


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per hour of day."""
    return reports.orders_by_hour(Inputs(spark, root).orders_with("order_hour_of_day"))


def orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per day code."""
    return reports.orders_by_day(Inputs(spark, root).orders_with("order_dow"))


def average_days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    """Mean days between consecutive orders."""
    return reports.average_days_between_orders(Inputs(spark, root).orders_with("days_since_prior_order"))


def basket_size_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid lines per order with lines."""
    return reports.basket_size_analysis(Inputs(spark, root).baskets)


def basket_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean basket size of valid orders per day code."""
    inp = Inputs(spark, root)
    return reports.basket_by_day(demand.baskets_with_day(inp.baskets, inp.orders_with("order_dow")))


# Further reports ---------------------------------------------------------------

def aisle_demand(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of every aisle with demand."""
    inp = Inputs(spark, root)
    return reports.aisle_demand(inp.metrics, inp.aisles)


def orders_time_period(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per part of the day."""
    return reports.orders_time_period(Inputs(spark, root).orders_with("order_hour_of_day"))


def orders_by_day_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per day code and hour."""
    return reports.orders_by_day_hour(Inputs(spark, root).orders_with("order_dow", "order_hour_of_day"))


def basket_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Basket count and mean basket size of valid orders per hour."""
    inp = Inputs(spark, root)
    return reports.basket_by_hour(inp.baskets, inp.orders_with("order_hour_of_day"))


def top_products_per_department(spark: SparkSession, root: str) -> DataFrame:
    """The five best sellers of every department."""
    return reports.top_products_per_department(Inputs(spark, root).metrics)


# Dashboard datasets --------------------------------------------------------------

def chart_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Names and line counts of the ten best sellers."""
    return charts.chart_top_products(Inputs(spark, root).metrics)


def chart_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    """Names and rates of the ten highest reorder rates."""
    return charts.chart_reorder_rate(Inputs(spark, root).metrics)


def chart_orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per hour."""
    return charts.chart_orders_by_hour(Inputs(spark, root).orders_with("order_hour_of_day"))


def chart_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per day code as text."""
    return charts.chart_orders_by_day(Inputs(spark, root).orders_with("order_dow"))


def chart_departments(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of named departments."""
    inp = Inputs(spark, root)
    return charts.chart_departments(inp.metrics, inp.departments)


# Reorder and customer behaviour ---------------------------------------------------

def reorder_rate_by_order_number(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share of lines by the order's position in the user's history."""
    inp = Inputs(spark, root)
    return behaviour.reorder_rate_by_order_attribute(inp.lines, inp.orders_with("order_number"), "order_number")


def reorder_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share of lines by hour of the order."""
    inp = Inputs(spark, root)
    return behaviour.reorder_rate_by_order_attribute(inp.lines, inp.orders_with("order_hour_of_day"), "order_hour_of_day")


def reorder_rate_by_days_since_prior(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share of lines by days since the user's previous order."""
    inp = Inputs(spark, root)
    return behaviour.reorder_rate_by_order_attribute(inp.lines, inp.orders_with("days_since_prior_order"), "days_since_prior_order")


def department_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share of lines per department."""
    inp = Inputs(spark, root)
    return behaviour.reorder_rate_by_category(inp.lines, inp.products, inp.departments, "department_id", "department")


def aisle_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share of lines per aisle."""
    inp = Inputs(spark, root)
    return behaviour.reorder_rate_by_category(inp.lines, inp.products, inp.aisles, "aisle_id", "aisle")


def department_demand_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of valid orders per department and day code."""
    inp = Inputs(spark, root)
    return behaviour.department_demand_by_day(inp.lines, inp.orders_with("order_dow"), inp.products)


def first_in_cart_share(spark: SparkSession, root: str) -> DataFrame:
    """Per product: share of lines first in the cart and mean cart position."""
    return behaviour.first_in_cart_share(Inputs(spark, root).lines_with("add_to_cart_order"))


def user_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and product: lines, orders, first and last order number."""
    inp = Inputs(spark, root)
    return behaviour.user_product_history(inp.lines, inp.orders_with("user_id", "order_number"))


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product: buyers and buyers in two or more orders."""
    inp = Inputs(spark, root)
    return behaviour.repeat_buyer_rate(inp.lines, inp.orders_with("user_id"))


def product_reorder_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per product: mean gap in days before orders that bought it again."""
    inp = Inputs(spark, root)
    return behaviour.product_reorder_interval(inp.lines, inp.orders_with("days_since_prior_order"))


def user_order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, gap, basket size and reorder share."""
    inp = Inputs(spark, root)
    return behaviour.user_order_profile(inp.lines, inp.orders_with("user_id", "order_number", "days_since_prior_order"))


def users_by_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Customers per number of valid orders."""
    return behaviour.users_by_order_count(Inputs(spark, root).orders_with("user_id"))


def order_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose valid order history is broken."""
    return behaviour.order_sequence_check(Inputs(spark, root).orders)


def eval_set_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders and users per normalised evaluation set."""
    return behaviour.eval_set_summary(Inputs(spark, root).orders)


def days_since_prior_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders per days-since-prior value."""
    return behaviour.days_since_prior_histogram(Inputs(spark, root).orders_with("days_since_prior_order"))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Baskets per basket size."""
    return behaviour.basket_size_histogram(Inputs(spark, root).baskets)


def department_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each department's share of the lines ordered in each hour."""
    inp = Inputs(spark, root)
    return behaviour.department_share_by_hour(inp.lines, inp.orders_with("order_hour_of_day"), inp.products)


def basket_size_by_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Mean basket size of valid orders per evaluation set."""
    inp = Inputs(spark, root)
    return behaviour.basket_size_by_eval_set(inp.baskets, inp.orders)


def reorder_gap_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Mean days since the prior order of reordered lines, per department."""
    inp = Inputs(spark, root)
    return behaviour.reorder_gap_by_department(inp.lines, inp.orders_with("days_since_prior_order"), inp.products)


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by the mix of departments they buy from."""
    inp = Inputs(spark, root)
    return behaviour.user_segments(inp.lines, inp.orders_with("user_id"), inp.products)


def reorder_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Scores of previously bought products for customers with a withheld final order."""
    inp = Inputs(spark, root)
    return prediction.reorder_prediction(inp.lines, inp.orders)


def demand_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How many best sellers make up half, 80% and 90% of all lines."""
    return behaviour.demand_concentration(Inputs(spark, root).demand)


# Integrity ---------------------------------------------------------------------------

def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean catalogue products without valid lines."""
    inp = Inputs(spark, root)
    return integrity.unsold_products(inp.products, inp.lines)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders without valid lines."""
    inp = Inputs(spark, root)
    return integrity.orders_without_lines(inp.orders, inp.lines)


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of unknown or rejected orders or products."""
    inp = Inputs(spark, root)
    return integrity.orphan_lines(inp.lines, inp.orders_with("order_dow"), inp.products)


def catalog_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Clean products whose aisle or department has no lookup row."""
    inp = Inputs(spark, root)
    return integrity.catalog_integrity(inp.products, inp.aisles, inp.departments)


# Validation -------------------------------------------------------------------------

def probe_tables(spark: SparkSession, root: str) -> dict:
    """Each required raw table under ``root``, or None when it cannot be read."""
    return {t: try_read_table(spark, root, t) for t in schemas.RAW_TABLES}


def files_present(spark: SparkSession, root: str) -> DataFrame:
    """Which of the six inputs can be read."""
    return validation.files_present(spark, probe_tables(spark, root))


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required columns absent from present inputs."""
    return validation.missing_columns(spark, probe_tables(spark, root))


def extra_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of present inputs outside the required list."""
    return validation.extra_columns(spark, probe_tables(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per input."""
    return validation.row_counts(spark, probe_tables(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs of every column of every input."""
    return validation.null_profile(spark, probe_tables(spark, root))


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and distinct counts of the four main identifiers."""
    return validation.key_profile(spark, probe_tables(spark, root))


def validation_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per input; raises on absent tables or columns."""
    return validation.validation_gate(spark, probe_tables(spark, root))


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Column-level validation report; raises on absent tables or columns."""
    return validation.validate_inputs(spark, probe_tables(spark, root))


# Bought together ----------------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets that at least one percent of all baskets hold."""
    return baskets.frequent_itemsets(Inputs(spark, root).lines)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which product follows from which others in a basket."""
    return baskets.association_rules(Inputs(spark, root).lines)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    inp = Inputs(spark, root)
    return recommendation.product_recommendations(inp.lines, inp.orders_with("user_id", "eval_set"), inp.products)


def product_adoption_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of first purchases that at least five percent of all customers follow."""
    inp = Inputs(spark, root)
    return adoption.product_adoption_sequences(inp.lines, latest_orders(inp.raw_orders))


def product_repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    """How soon the buyers of each product buy it again."""
    inp = Inputs(spark, root)
    return repurchase.product_repurchase_curve(inp.lines, latest_orders(inp.raw_orders))


# Approximate and sampled ---------------------------------------------------------------

def approx_basket_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate basket size percentiles."""
    return approximate.approx_basket_size_percentiles(Inputs(spark, root).baskets)


def approx_days_between_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate gap percentiles per day code."""
    return approximate.approx_days_between_percentiles(Inputs(spark, root).orders_with("order_dow", "days_since_prior_order"))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    inp = Inputs(spark, root)
    return approximate.approx_distinct_buyers_per_product(inp.lines, inp.orders_with("user_id"))


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of all valid lines."""
    return approximate.heavy_hitter_products(Inputs(spark, root).demand)


def department_reorder_rate_by_order_number(spark: SparkSession, root: str) -> DataFrame:
    """Reorder share per department and order position."""
    inp = Inputs(spark, root)
    return behaviour.department_reorder_rate_by_order_number(
        inp.lines, inp.orders_with("order_number"), inp.products, inp.departments)


def reorder_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose reorder flag disagrees with the customer's history."""
    inp = Inputs(spark, root)
    return behaviour.reorder_flag_audit(inp.lines, inp.orders_with("user_id", "order_number"))


def replenishment_due(spark: SparkSession, root: str) -> DataFrame:
    """Regularly bought products that are overdue at the customer's latest order."""
    inp = Inputs(spark, root)
    return behaviour.replenishment_due(inp.lines, inp.orders_with("user_id", "order_number", "days_since_prior_order"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and customers by department, day and hour, with all subtotals."""
    inp = Inputs(spark, root)
    orders = inp.orders_with("user_id", "order_dow", "order_hour_of_day")
    return behaviour.dashboard_cube(inp.lines, orders, inp.products, inp.departments)


def sampled_department_reorder_rates(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Department reorder rates from a 1% sample of valid lines."""
    inp = Inputs(spark, root)
    return approximate.sampled_department_reorder_rates(inp.lines_with_landing_row(), inp.products, seed)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each breaks."""
    inp = Inputs(spark, root)
    return integrity.rejected_rows(inp.raw_orders, inp.raw_lines_prior, inp.raw_lines_train, inp.raw_products)
