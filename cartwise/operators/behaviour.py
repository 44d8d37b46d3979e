"""Customer and reorder behaviour: rates by order attribute, profiles, histograms.

Measures that need an order attribute for each line join the valid lines to
the clean orders on ``order_id``, which no best-selling product skews, and
aggregate right after: the partial aggregate before the next shuffle shrinks
the joined rows to the grain of the answer (product and day, say).  Where
lines collapse well before the join, as totals per order do, they are
aggregated first; a pre-aggregate by (order, product) would shrink little,
since repeated lines are rare, and would cost a whole extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import rules
from cartwise.operators.cleaning import CLEAN_TABLES_SQL
from cartwise.operators.demand import order_line_totals
from cartwise.session import new_run_dir, stored


def reorder_rate_by_order_attribute(lines: DataFrame, orders: DataFrame, attribute: str) -> DataFrame:
    """Line count and reorder share of lines of valid orders, per order attribute value.

    A NULL attribute value forms its own row.
    """
    per_order = order_line_totals(lines)
    return (
        per_order.join(orders.select("order_id", attribute), "order_id", "inner")
        .groupBy(attribute)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("reordered_count").alias("_reordered"),
        )
        .select(
            attribute,
            "line_count",
            (F.col("_reordered") / F.col("line_count")).alias("reorder_rate"),
        )
        .orderBy(F.asc_nulls_first(attribute))
    )


def reorder_rate_by_category(metrics_lines: DataFrame, products: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Line count and reorder share per aisle or department id, the NULL group included.

    ``metrics_lines`` is the valid line bag; lines are reduced to per-product
    counts before the catalogue join, then re-aggregated by category.
    """
    per_product = metrics_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("reordered").alias("reordered_count")
    )
    per_category = (
        per_product.join(products.select("product_id", key), "product_id", "left")
        .groupBy(key)
        .agg(F.sum("line_count").alias("line_count"), F.sum("reordered_count").alias("reordered_count"))
    )
    return (
        per_category.join(labels.select(key, label), key, "left")
        .select(key, label, "line_count", (F.col("reordered_count") / F.col("line_count")).alias("reorder_rate"))
        .orderBy(F.desc("line_count"), F.asc_nulls_last(key))
    )


def department_demand_by_day(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines of valid orders per (department id, day code), NULL department included."""
    per_product_day = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id", "order_dow"), "order_id", "inner")
        .groupBy("product_id", "order_dow")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product_day.join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("department_id", "order_dow")
        .agg(F.sum("n").alias("line_count"))
        .orderBy(F.asc_nulls_last("department_id"), "order_dow")
    )


def first_in_cart_share(lines_with_cart: DataFrame) -> DataFrame:
    """Per product: lines, lines first in the cart, that share and the mean cart position."""
    return (
        lines_with_cart.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("add_to_cart_order") == 1).alias("first_count"),
            F.avg("add_to_cart_order").cast("double").alias("mean_cart_position"),
        )
        .select(
            "product_id", "line_count", "first_count",
            (F.col("first_count") / F.col("line_count")).alias("first_share"),
            "mean_cart_position",
        )
    )


def user_product_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (user, product): lines, distinct orders and first and last order number."""
    per_order_product = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_order_product.join(orders.select("order_id", "user_id", "order_number"), "order_id", "inner")
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("n").alias("line_count"),
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
        )
    )


def repeat_buyer_rate(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: distinct buyers and buyers with lines in two or more distinct orders.

    A buyer bought a product in two or more distinct orders exactly when the
    smallest and largest order id of their lines differ, so no distinct
    count is needed: min and max combine partially on the map side.
    """
    per_user_product = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("product_id", "user_id")
        .agg(F.min("order_id").alias("first_order"), F.max("order_id").alias("last_order"))
    )
    return (
        per_user_product.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("buyer_count"),
            F.count_if(F.col("first_order") != F.col("last_order")).alias("repeat_buyer_count"),
        )
        .select(
            "product_id", "buyer_count", "repeat_buyer_count",
            (F.col("repeat_buyer_count") / F.col("buyer_count")).alias("repeat_buyer_rate"),
        )
    )


def product_reorder_interval(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: reordered lines of valid orders with a gap, and the mean gap before them."""
    reordered = lines.where(F.col("reordered") == 1).select("order_id", "product_id")
    gaps = orders.where(F.col("days_since_prior_order").isNotNull()).select("order_id", "days_since_prior_order")
    return (
        reordered.join(gaps, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("reorder_line_count"),
            F.avg("days_since_prior_order").alias("mean_days_since_prior"),
        )
    )


def user_order_profile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: orders, last order number, mean gap, lines, basket size, reorder share."""
    per_order = order_line_totals(lines)
    joined = orders.select("order_id", "user_id", "order_number", "days_since_prior_order").join(
        per_order, "order_id", "left"
    )
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_number").alias("max_order_number"),
        F.avg("days_since_prior_order").alias("mean_days_between"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        (F.sum("line_count") / F.count("line_count")).alias("mean_basket_size"),
        (F.sum("reordered_count") / F.sum("line_count")).alias("reorder_rate"),
    )


def users_by_order_count(orders: DataFrame) -> DataFrame:
    """How many customers have each number of valid orders."""
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    return per_user.groupBy("order_count").agg(F.count(F.lit(1)).alias("user_count")).orderBy("order_count")


def order_sequence_check(orders: DataFrame) -> DataFrame:
    """Customers whose valid history is not 1..n with exactly one final order, and last.

    One aggregate per user decides it: the numbers are exactly 1..n when
    their minimum is 1, maximum n and distinct count n.
    """
    final = rules.is_final_order()
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_number").alias("_min_number"),
        F.count_distinct("order_number").alias("_distinct_numbers"),
        F.count_if(final).alias("final_count"),
        F.max(F.when(final, F.col("order_number"))).alias("_final_number"),
        F.count_if(F.col("order_number").isNull()).alias("_null_numbers"),
    )
    in_sequence = (
        (F.col("_min_number") == 1)
        & (F.col("max_order_number") == F.col("order_count"))
        & (F.col("_distinct_numbers") == F.col("order_count"))
        & (F.col("_null_numbers") == 0)
    )
    final_ok = (F.col("final_count") == 1) & (F.col("_final_number") == F.col("max_order_number"))
    return per_user.where(~F.coalesce(in_sequence & final_ok, F.lit(False))).select(
        "user_id", "order_count", "max_order_number", "final_count"
    )


def eval_set_summary(orders: DataFrame) -> DataFrame:
    """Valid orders and distinct users per normalised evaluation set label."""
    return (
        orders.select(rules.normalised_eval_set().alias("eval_set"), "user_id")
        .groupBy("eval_set")
        .agg(F.count(F.lit(1)).alias("order_count"), F.count_distinct("user_id").alias("user_count"))
        .orderBy(F.asc_nulls_last("eval_set"))
    )


def days_since_prior_histogram(orders: DataFrame) -> DataFrame:
    """Valid orders per gap value as stored, NULL gaps in their own row."""
    return (
        orders.groupBy("days_since_prior_order")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.asc_nulls_first("days_since_prior_order"))
    )


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """How many baskets have each size."""
    return (
        baskets.groupBy("total_products_order")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("total_products_order")
    )


def demand_concentration(demand: DataFrame, shares: tuple[float, ...] = (0.5, 0.8, 0.9)) -> DataFrame:
    """Smallest number of leading products whose lines reach each share of all lines.

    Products are ranked by line count, ties by id.  Instead of a running sum
    over every product, products are first grouped by their line count: all
    products of a group have the same count, so the running total only runs
    over the distinct counts, and the answer inside the group where the total
    crosses the target follows by arithmetic.  Distinct counts summing to N
    lines number at most sqrt(2N), so the one ordered window stays small.
    """
    by_count = demand.groupBy("product_order_count").agg(F.count(F.lit(1)).alias("products"))
    ordered = Window.orderBy(F.desc("product_order_count")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    group_lines = F.col("products") * F.col("product_order_count")
    cumulative = by_count.select(
        "product_order_count",
        "products",
        F.sum(group_lines).over(ordered).alias("lines_through"),
        F.sum("products").over(ordered).alias("products_through"),
        F.sum(group_lines).over(everything).alias("total_lines"),
    )
    target = F.col("share") * F.col("total_lines")
    lines_before = F.col("lines_through") - group_lines
    crossing = (
        cumulative.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
        .where((F.col("lines_through") >= target) & (lines_before < target))
    )
    return crossing.select(
        "share",
        (
            F.col("products_through") - F.col("products")
            + F.ceil((target - lines_before) / F.col("product_order_count"))
        ).cast("bigint").alias("product_count"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
    ).orderBy("share")


def department_share_by_hour(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each department's share of the valid lines of valid orders placed in each hour.

    Lines joined to their order's hour shrink to per (product, hour) counts
    before the catalogue join; the share divides by the hour's total over a
    window that holds one row per department.
    """
    per_product_hour = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id", "order_hour_of_day"), "order_id", "inner")
        .groupBy("product_id", "order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_department_hour = (
        per_product_hour.join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("order_hour_of_day", "department_id")
        .agg(F.sum("n").alias("line_count"))
    )
    hour = Window.partitionBy("order_hour_of_day")
    return per_department_hour.select(
        "order_hour_of_day", "department_id", "line_count",
        (F.col("line_count") / F.sum("line_count").over(hour)).alias("line_share"),
    ).orderBy("order_hour_of_day", F.asc_nulls_last("department_id"))


def basket_size_by_eval_set(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """Basket count and mean basket size of valid orders per normalised evaluation set."""
    return (
        baskets.join(orders.select("order_id", rules.normalised_eval_set().alias("eval_set")), "order_id", "inner")
        .groupBy("eval_set")
        .agg(
            F.count(F.lit(1)).alias("basket_count"),
            F.avg("total_products_order").cast("double").alias("average_products_per_order"),
        )
        .orderBy(F.asc_nulls_last("eval_set"))
    )


def reorder_gap_by_department(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per department: reordered lines of valid orders with a gap, and the mean gap before them.

    It shows which departments customers restock fastest.  Lines joined to
    their order's gap shrink to per-product sums before the catalogue join.
    """
    reordered = lines.where(F.col("reordered") == 1).select("order_id", "product_id")
    gaps = orders.where(F.col("days_since_prior_order").isNotNull()).select("order_id", "days_since_prior_order")
    per_product = (
        reordered.join(gaps, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("days_since_prior_order").alias("gap_sum"))
    )
    return (
        per_product.join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("department_id")
        .agg(F.sum("n").alias("reorder_line_count"), F.sum("gap_sum").alias("gap_sum"))
        .select(
            "department_id", "reorder_line_count",
            (F.col("gap_sum") / F.col("reorder_line_count")).alias("mean_days_since_prior"),
        )
        .orderBy(F.asc("mean_days_since_prior"), F.asc_nulls_last("department_id"))
    )


# Segment thresholds: a customer is a 'specialist' when one department holds
# at least half of their lines, 'broad' when they buy from at least eight
# departments otherwise, and 'regular' in between.
SPECIALIST_SHARE = 0.5
BROAD_DEPARTMENTS = 8


def user_segments(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Customers grouped by their department mix.

    Lines of valid orders are reduced to counts per (user, product), then per
    (user, department) before ranking, so each user's window holds at most
    one row per department.
    Unknown or uncatalogued products count as one NULL department.
    """
    per_user_product = (
        lines.select("order_id", "product_id")
        .join(orders.select("order_id", "user_id"), "order_id", "inner")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user_department = (
        per_user_product.join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("user_id", "department_id")
        .agg(F.sum("n").alias("n"))
    )
    ranked = Window.partitionBy("user_id").orderBy(F.desc("n"), F.asc_nulls_last("department_id"))
    everything = Window.partitionBy("user_id")
    with_rank = per_user_department.select(
        "user_id", "department_id", "n",
        F.row_number().over(ranked).alias("rank"),
        F.sum("n").over(everything).alias("line_count"),
        F.count(F.lit(1)).over(everything).alias("department_count"),
    )
    top = with_rank.where(F.col("rank") == 1).select(
        "user_id", "line_count", "department_count",
        F.col("department_id").alias("top_department_id"),
        (F.col("n") / F.col("line_count")).alias("top_department_share"),
    )
    segment = (
        F.when(F.col("top_department_share") >= SPECIALIST_SHARE, "specialist")
        .when(F.col("department_count") >= BROAD_DEPARTMENTS, "broad")
        .otherwise("regular")
    )
    return top.withColumn("segment", segment)


def department_reorder_rate_by_order_number(
    lines: DataFrame, orders: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Lines of valid orders and their reorder share per department and order position."""
    totals = (
        lines.join(orders.select("order_id", "order_number"), "order_id")
        .groupBy("product_id", "order_number").agg(F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("again"))
        .join(products.select("product_id", "department_id"), "product_id", "left")
        .groupBy("department_id", "order_number").agg(F.sum("n").alias("line_count"), F.sum("again").alias("again"))
    )
    return totals.join(departments.select("department_id", "department"), "department_id", "left").select(
        "department_id", "department", "order_number", "line_count",
        (F.col("again") / F.col("line_count")).alias("reorder_rate"),
    )


def reorder_flag_audit(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of valid orders whose reorder flag disagrees with the customer's earlier orders."""
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    placed = lines.join(orders.select("order_id", "user_id", "order_number"), "order_id")
    checked = placed.withColumn("expected_reordered", (first < F.col("order_number")).cast("int"))
    return checked.where("reordered <> expected_reordered").select(
        "order_id", "product_id", "user_id", "order_number", "reordered", "expected_reordered"
    )


_CUBE_CELL = ["all_departments", "all_days", "all_hours", "department_id", "order_dow", "order_hour_of_day"]


def _day_and_hour_subtotals(all_departments: Column, department: Column, day: Column, hour: Column) -> Column:
    """The cube cells that a department's figures of one day and hour belong to: their own and three subtotals."""
    return F.array(*[
        F.struct(
            all_departments.alias("all_departments"), F.lit(all_days).alias("all_days"), F.lit(all_hours).alias("all_hours"),
            department.alias("department_id"), F.when(F.lit(not all_days), day).alias("order_dow"),
            F.when(F.lit(not all_hours), hour).alias("order_hour_of_day"))
        for all_days in (False, True) for all_hours in (False, True)
    ])


def _subtotals_seen(days: str, hours: str) -> Column:
    """The subtotals over days, hours or both that a customer belongs to, from the bits of their days and hours."""
    none = F.lit(None).cast("int")

    def cell(all_days: bool, all_hours: bool, day: Column, hour: Column) -> Column:
        return F.struct(
            F.lit(all_days).alias("all_days"), F.lit(all_hours).alias("all_hours"),
            day.alias("order_dow"), hour.alias("order_hour_of_day"))

    def seen(bits: str, values: int) -> Column:
        return F.filter(F.sequence(F.lit(0), F.lit(values - 1)), lambda value: F.getbit(F.col(bits), value) == 1)

    return F.concat(
        F.transform(seen(days, 7), lambda day: cell(False, True, day, none)),
        F.transform(seen(hours, 24), lambda hour: cell(True, False, none, hour)),
        F.array(cell(True, True, none, none)))


def dashboard_cube(lines: DataFrame, orders: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines, orders and customers by department, day and hour, with every subtotal.

    An order has one day and hour, so its figures per department and in all add
    up over days and hours.  Customers do not.  Each one has at most one row per
    department, day and hour, which gives the finest counts; for the subtotals,
    the days and hours on which they bought from a department become bits of one
    row.  So no task holds a customer's subtotals one by one.
    """
    per_department = lines.join(products.select("product_id", "department_id"), "product_id", "left").groupBy(
        "order_id", "department_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = per_department.groupBy("order_id").agg(
        F.collect_list(F.struct(F.lit(False).alias("all_departments"), "department_id", "n")).alias("parts"), F.sum("n").alias("n"))
    whole = F.struct(F.lit(True).alias("all_departments"), F.lit(None).cast("bigint").alias("department_id"), F.col("n"))
    finest = ["all_departments", "department_id", "order_dow", "order_hour_of_day"]
    visits = (
        per_order.join(orders.select("order_id", "user_id", "order_dow", "order_hour_of_day"), "order_id")
        .select("user_id", "order_dow", "order_hour_of_day", F.explode(F.array_append("parts", whole)).alias("part"))
        .select("user_id", "order_dow", "order_hour_of_day", "part.*")
        .groupBy("user_id", *finest).agg(F.sum("n").alias("line_count"), F.count("*").alias("order_count"))
    )
    visits = stored(visits, f"{new_run_dir(lines.sparkSession, 'dashboard-cube')}/visits")
    cell = F.explode(_day_and_hour_subtotals(*map(F.col, finest))).alias("cell")
    sums = visits.groupBy(*finest).agg(
        F.sum("line_count").alias("line_count"), F.sum("order_count").alias("order_count"), F.count("*").alias("customers"))
    sums = sums.select(cell, "line_count", "order_count", "customers").select(
        "cell.*", "line_count", "order_count", F.when(F.expr("NOT all_days AND NOT all_hours"), F.col("customers")).alias("customer_count"))
    customers = visits.select("user_id", *finest).repartition("user_id").groupBy("user_id", "all_departments", "department_id").agg(
        F.bit_or(F.expr("shiftleft(1, order_dow)")).alias("days"), F.bit_or(F.expr("shiftleft(1, order_hour_of_day)")).alias("hours"))
    customers = customers.select("all_departments", "department_id", F.explode(_subtotals_seen("days", "hours")).alias("cell")).select(
        "all_departments", "department_id", "cell.*").groupBy(*_CUBE_CELL).agg(F.count("*").alias("customer_count"))
    cube = sums.unionByName(customers, allowMissingColumns=True)
    counts = [F.sum(c).alias(c) for c in ("line_count", "order_count", "customer_count")]
    return cube.groupBy(*_CUBE_CELL).agg(*counts).join(
        departments.select("department_id", "department"), "department_id", "left"
    ).select(
        "all_departments", "all_days", "all_hours", "department_id", "department", "order_dow", "order_hour_of_day",
        "line_count", "order_count", "customer_count",
    )


def replenishment_due(lines: DataFrame, orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Regularly bought products that are overdue at the customer's latest order.

    An order's day is the sum of the gaps up to it.  A product bought in at
    least ``min_orders`` orders is due when more days have passed since its last
    order than lay between its orders on average.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, 0)
    days = orders.select("order_id", "user_id", F.coalesce(F.sum("days_since_prior_order").over(so_far), F.lit(0.0)).alias("day"))
    latest = days.groupBy("user_id").agg(F.max("day").alias("latest_day"))
    bought = (
        lines.select("order_id", "product_id").distinct().join(days, "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("order_count") >= min_orders)
    )
    return bought.join(latest, "user_id").select(
        "user_id", "product_id", "order_count",
        ((F.col("last_day") - F.col("first_day")) / (F.col("order_count") - 1)).alias("mean_days_between"),
        (F.col("latest_day") - F.col("last_day")).alias("days_since_last"),
    ).where("days_since_last > mean_days_between")


# Reference SQL (DuckDB) for the behaviour measures.
_LINES_OF_VALID_ORDERS = """
, lo AS (SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number, o.order_dow,
                o.order_hour_of_day, o.days_since_prior_order
         FROM clean_order_lines l JOIN clean_orders o USING (order_id))
"""

REORDER_RATE_BY_ORDER_NUMBER_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT order_number, CAST(count(*) AS BIGINT) AS line_count, avg(CAST(reordered AS DOUBLE)) AS reorder_rate
FROM lo GROUP BY order_number ORDER BY order_number NULLS FIRST
"""

REORDER_RATE_BY_HOUR_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT order_hour_of_day, CAST(count(*) AS BIGINT) AS line_count, avg(CAST(reordered AS DOUBLE)) AS reorder_rate
FROM lo GROUP BY order_hour_of_day ORDER BY order_hour_of_day NULLS FIRST
"""

REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT days_since_prior_order, CAST(count(*) AS BIGINT) AS line_count,
       avg(CAST(reordered AS DOUBLE)) AS reorder_rate
FROM lo GROUP BY days_since_prior_order ORDER BY days_since_prior_order NULLS FIRST
"""

DEPARTMENT_REORDER_RATES_SQL = CLEAN_TABLES_SQL + """
SELECT p.department_id, d.department, CAST(count(*) AS BIGINT) AS line_count,
       avg(CAST(l.reordered AS DOUBLE)) AS reorder_rate
FROM clean_order_lines l LEFT JOIN clean_products p USING (product_id)
LEFT JOIN clean_departments d ON d.department_id = p.department_id
GROUP BY p.department_id, d.department
ORDER BY line_count DESC, p.department_id NULLS LAST
"""

AISLE_REORDER_RATES_SQL = CLEAN_TABLES_SQL + """
SELECT p.aisle_id, a.aisle, CAST(count(*) AS BIGINT) AS line_count,
       avg(CAST(l.reordered AS DOUBLE)) AS reorder_rate
FROM clean_order_lines l LEFT JOIN clean_products p USING (product_id)
LEFT JOIN clean_aisles a ON a.aisle_id = p.aisle_id
GROUP BY p.aisle_id, a.aisle
ORDER BY line_count DESC, p.aisle_id NULLS LAST
"""

DEPARTMENT_DEMAND_BY_DAY_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT p.department_id, lo.order_dow, CAST(count(*) AS BIGINT) AS line_count
FROM lo LEFT JOIN clean_products p USING (product_id)
GROUP BY p.department_id, lo.order_dow
ORDER BY p.department_id NULLS LAST, lo.order_dow
"""

FIRST_IN_CART_SHARE_SQL = """
WITH l AS (
  SELECT product_id, add_to_cart_order FROM order_products_prior
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0 AND reordered IN (0, 1)
  UNION ALL
  SELECT product_id, add_to_cart_order FROM order_products_train
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0 AND reordered IN (0, 1))
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE add_to_cart_order = 1) AS BIGINT) AS first_count,
       count(*) FILTER (WHERE add_to_cart_order = 1) / count(*) AS first_share,
       avg(CAST(add_to_cart_order AS DOUBLE)) AS mean_cart_position
FROM l GROUP BY product_id
"""

USER_PRODUCT_HISTORY_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       min(order_number) AS first_order_number, max(order_number) AS last_order_number
FROM lo GROUP BY user_id, product_id
"""

REPEAT_BUYER_RATE_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
, up AS (SELECT product_id, user_id, count(DISTINCT order_id) AS orders FROM lo GROUP BY product_id, user_id)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyer_count,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_buyer_count,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_buyer_rate
FROM up GROUP BY product_id
"""

PRODUCT_REORDER_INTERVAL_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT product_id, CAST(count(*) AS BIGINT) AS reorder_line_count,
       avg(days_since_prior_order) AS mean_days_since_prior
FROM lo WHERE reordered = 1 AND days_since_prior_order IS NOT NULL
GROUP BY product_id
"""

USER_ORDER_PROFILE_SQL = CLEAN_TABLES_SQL + """
, per_order AS (SELECT order_id, count(*) AS line_count, sum(reordered) AS reordered_count
                FROM clean_order_lines GROUP BY order_id)
SELECT o.user_id, CAST(count(*) AS BIGINT) AS order_count, max(o.order_number) AS max_order_number,
       avg(o.days_since_prior_order) AS mean_days_between,
       CAST(coalesce(sum(p.line_count), 0) AS BIGINT) AS line_count,
       sum(p.line_count) / count(p.line_count) AS mean_basket_size,
       sum(p.reordered_count) / sum(p.line_count) AS reorder_rate
FROM clean_orders o LEFT JOIN per_order p USING (order_id)
GROUP BY o.user_id
"""

USERS_BY_ORDER_COUNT_SQL = CLEAN_TABLES_SQL + """
SELECT order_count, CAST(count(*) AS BIGINT) AS user_count FROM (
  SELECT user_id, CAST(count(*) AS BIGINT) AS order_count FROM clean_orders GROUP BY user_id)
GROUP BY order_count ORDER BY order_count
"""

ORDER_SEQUENCE_CHECK_SQL = CLEAN_TABLES_SQL + """
, u AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS order_count, max(order_number) AS max_order_number,
         min(order_number) AS min_number, count(DISTINCT order_number) AS distinct_numbers,
         CAST(count(*) FILTER (WHERE lower(trim(eval_set)) IN ('train', 'test')) AS BIGINT) AS final_count,
         max(order_number) FILTER (WHERE lower(trim(eval_set)) IN ('train', 'test')) AS final_number
  FROM clean_orders GROUP BY user_id)
SELECT user_id, order_count, max_order_number, final_count FROM u
WHERE NOT (min_number = 1 AND max_order_number = order_count AND distinct_numbers = order_count
           AND final_count = 1 AND final_number = max_order_number)
"""

EVAL_SET_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT lower(trim(eval_set)) AS eval_set, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM clean_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DAYS_SINCE_PRIOR_HISTOGRAM_SQL = CLEAN_TABLES_SQL + """
SELECT days_since_prior_order, CAST(count(*) AS BIGINT) AS order_count
FROM clean_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

BASKET_SIZE_HISTOGRAM_SQL = CLEAN_TABLES_SQL + """
SELECT total_products_order, CAST(count(*) AS BIGINT) AS order_count
FROM basket_sizes GROUP BY 1 ORDER BY 1
"""

DEMAND_CONCENTRATION_SQL = CLEAN_TABLES_SQL + """
, ranked AS (
  SELECT product_order_count,
         sum(product_order_count) OVER (ORDER BY product_order_count DESC, product_id
                                        ROWS UNBOUNDED PRECEDING) AS running,
         row_number() OVER (ORDER BY product_order_count DESC, product_id) AS n
  FROM product_demand),
total AS (SELECT CAST(sum(product_order_count) AS BIGINT) AS total_lines FROM product_demand),
shares AS (SELECT unnest([0.5, 0.8, 0.9]::DOUBLE[]) AS share)
SELECT s.share, CAST(min(r.n) AS BIGINT) AS product_count, t.total_lines
FROM shares s, total t, ranked r
WHERE r.running >= s.share * t.total_lines
GROUP BY s.share, t.total_lines ORDER BY s.share
"""

USER_SEGMENTS_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
, ud AS (SELECT lo.user_id, p.department_id, count(*) AS n
         FROM lo LEFT JOIN clean_products p USING (product_id) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, department_id NULLS LAST) AS rank,
                  sum(n) OVER (PARTITION BY user_id) AS line_count,
                  count(*) OVER (PARTITION BY user_id) AS department_count
           FROM ud)
SELECT user_id, CAST(line_count AS BIGINT) AS line_count, CAST(department_count AS BIGINT) AS department_count,
       department_id AS top_department_id, n / line_count AS top_department_share,
       CASE WHEN n / line_count >= 0.5 THEN 'specialist'
            WHEN department_count >= 8 THEN 'broad' ELSE 'regular' END AS segment
FROM ranked WHERE rank = 1
"""

DEPARTMENT_SHARE_BY_HOUR_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
, hd AS (SELECT lo.order_hour_of_day, p.department_id, CAST(count(*) AS BIGINT) AS line_count
         FROM lo LEFT JOIN clean_products p USING (product_id) GROUP BY 1, 2)
SELECT order_hour_of_day, department_id, line_count,
       line_count / sum(line_count) OVER (PARTITION BY order_hour_of_day) AS line_share
FROM hd ORDER BY order_hour_of_day, department_id NULLS LAST
"""

BASKET_SIZE_BY_EVAL_SET_SQL = CLEAN_TABLES_SQL + """
SELECT lower(trim(o.eval_set)) AS eval_set, CAST(count(*) AS BIGINT) AS basket_count,
       avg(CAST(b.total_products_order AS DOUBLE)) AS average_products_per_order
FROM basket_sizes b JOIN clean_orders o USING (order_id)
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

REORDER_GAP_BY_DEPARTMENT_SQL = CLEAN_TABLES_SQL + _LINES_OF_VALID_ORDERS + """
SELECT p.department_id, CAST(count(*) AS BIGINT) AS reorder_line_count,
       avg(lo.days_since_prior_order) AS mean_days_since_prior
FROM lo LEFT JOIN clean_products p USING (product_id)
WHERE lo.reordered = 1 AND lo.days_since_prior_order IS NOT NULL
GROUP BY p.department_id
ORDER BY mean_days_since_prior, p.department_id NULLS LAST
"""

_PLACED_LINES_SQL = CLEAN_TABLES_SQL + """
, placed AS (
  SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
         p.department_id
  FROM clean_order_lines l JOIN clean_orders o USING (order_id) LEFT JOIN clean_products p USING (product_id))
"""

DEPARTMENT_REORDER_RATE_BY_ORDER_NUMBER_SQL = _PLACED_LINES_SQL + """
SELECT department_id, any_value(d.department) AS department, order_number, count(*) AS line_count,
       avg(CAST(reordered AS DOUBLE)) AS reorder_rate
FROM placed LEFT JOIN clean_departments d USING (department_id)
GROUP BY department_id, order_number
"""

REORDER_FLAG_AUDIT_SQL = _PLACED_LINES_SQL + """
, checked AS (
  SELECT order_id, product_id, user_id, order_number, reordered,
         CAST(min(order_number) OVER (PARTITION BY user_id, product_id) < order_number AS INTEGER) AS expected_reordered
  FROM placed)
SELECT * FROM checked WHERE reordered <> expected_reordered
"""

DASHBOARD_CUBE_SQL = _PLACED_LINES_SQL + """
, cube AS (
  SELECT grouping(department_id) = 1 AS all_departments, grouping(order_dow) = 1 AS all_days,
         grouping(order_hour_of_day) = 1 AS all_hours, department_id, order_dow, order_hour_of_day,
         count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customer_count
  FROM placed GROUP BY CUBE (department_id, order_dow, order_hour_of_day))
SELECT all_departments, all_days, all_hours, department_id, department, order_dow, order_hour_of_day,
       line_count, order_count, customer_count
FROM cube LEFT JOIN clean_departments USING (department_id)
"""

REPLENISHMENT_DUE_SQL = CLEAN_TABLES_SQL + """
, days AS (
  SELECT order_id, user_id, coalesce(sum(days_since_prior_order) OVER (
           PARTITION BY user_id ORDER BY order_number RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS day
  FROM clean_orders),
bought AS (
  SELECT user_id, product_id, count(DISTINCT order_id) AS order_count, min(day) AS first_day, max(day) AS last_day
  FROM clean_order_lines JOIN days USING (order_id) GROUP BY user_id, product_id HAVING count(DISTINCT order_id) >= 3),
due AS (
  SELECT user_id, product_id, order_count, (last_day - first_day) / (order_count - 1) AS mean_days_between,
         latest_day - last_day AS days_since_last
  FROM bought JOIN (SELECT user_id, max(day) AS latest_day FROM days GROUP BY user_id) USING (user_id))
SELECT * FROM due WHERE days_since_last > mean_days_between
"""
