"""How soon customers buy a product again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.adoption import LATEST_ORDERS_SQL
from cartwise.operators.cleaning import CLEAN_TABLES_SQL


def repurchase_waits(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, days, ended): one wait per customer and product bought.

    A wait runs from the first order with the product to the next one with it.
    Without a next one it stays open (``ended`` is false) and runs to the
    customer's last order.  Days are whole, rounded down.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, 0)
    gap = F.greatest(F.col("days_since_prior_order"), F.lit(0.0))
    days = orders.select("order_id", "user_id", "order_number", F.coalesce(F.sum(gap).over(so_far), F.lit(0.0)).alias("day"))
    # Gaps are never negative, so the last order has the largest day.
    last = days.groupBy("user_id").agg(F.max("day").alias("last_day"))
    bought = lines.select("order_id", "product_id").join(days, "order_id").groupBy("user_id", "product_id", "order_number").agg(
        F.min("day").alias("day"))
    in_order = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    first = bought.select(
        "user_id", "product_id", "day", F.lead("day").over(in_order).alias("next_day"), F.row_number().over(in_order).alias("nth")
    ).where("nth = 1")
    until = F.coalesce("next_day", "last_day")
    return first.join(last, "user_id").select(
        "product_id", F.floor(until - F.col("day")).cast("int").alias("days"), F.col("next_day").isNotNull().alias("ended"))


def product_repurchase_curve(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of a product's buyers who have bought it again after so many days.

    Buyers who have not done so yet count for as long as they were seen (the
    Kaplan-Meier estimate), so recent buyers do not pull the share down.  One
    row per product and number of days after which anyone bought again.
    """
    by_days = repurchase_waits(lines, orders).groupBy("product_id", "days").agg(
        F.count("*").alias("waits"), F.count_if("ended").alias("repurchased"))
    longer = Window.partitionBy("product_id").orderBy(F.desc("days"))
    shorter = Window.partitionBy("product_id").orderBy("days")
    at_risk = by_days.withColumn("at_risk", F.sum("waits").over(longer)).where("repurchased > 0")
    still_waiting = F.product(1 - F.col("repurchased") / F.col("at_risk")).over(shorter)
    return at_risk.select("product_id", "days", "at_risk", "repurchased", (1 - still_waiting).alias("repurchased_share"))


# Reference SQL (DuckDB).
PRODUCT_REPURCHASE_CURVE_SQL = CLEAN_TABLES_SQL + LATEST_ORDERS_SQL + """
, days AS (
  SELECT o.order_id, o.user_id, o.order_number,
         (SELECT coalesce(sum(greatest(e.days_since_prior_order, 0)), 0) FROM latest_orders e
          WHERE e.user_id = o.user_id AND e.order_number <= o.order_number AND e.days_since_prior_order > 0) AS day
  FROM latest_orders o
), last AS (
  SELECT user_id, arg_max(day, order_number) AS last_day FROM days GROUP BY user_id
), bought AS (
  SELECT DISTINCT user_id, product_id, order_number, day FROM clean_order_lines JOIN days USING (order_id)
), firsts AS (
  SELECT user_id, product_id, min(order_number) AS n, arg_min(day, order_number) AS day FROM bought GROUP BY ALL
), nexts AS (
  SELECT f.user_id, f.product_id, arg_min(b.day, b.order_number) AS next_day
  FROM firsts f JOIN bought b ON b.user_id = f.user_id AND b.product_id = f.product_id AND b.order_number > f.n
  GROUP BY ALL
), waits AS (
  SELECT product_id, CAST(floor(coalesce(next_day, last_day) - day) AS INTEGER) AS days, next_day IS NOT NULL AS ended
  FROM firsts LEFT JOIN nexts USING (user_id, product_id) JOIN last USING (user_id)
), ends AS (
  SELECT product_id, days, CAST(count(*) AS BIGINT) AS repurchased FROM waits WHERE ended GROUP BY ALL
), risks AS (
  SELECT e.product_id, e.days, e.repurchased, CAST(count(*) AS BIGINT) AS at_risk
  FROM ends e JOIN waits w ON w.product_id = e.product_id AND w.days >= e.days GROUP BY ALL
)
SELECT product_id, days, at_risk, repurchased,
       1 - product(1 - repurchased / at_risk) OVER (PARTITION BY product_id ORDER BY days) AS repurchased_share
FROM risks
"""
