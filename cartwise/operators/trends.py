"""Sales over time: weekly product counts and the products that rise above their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators import cleaning

COMPARED_WEEKS = 4


def weekly_demand(lines: DataFrame) -> DataFrame:
    """(week_start, product_id, line_count) of the valid lines in a raw line table.

    A line belongs to the week, from Monday on, in which it landed.  Counts of
    several sets of lines add up, so they can be stored and extended.
    """
    monday = F.next_day(F.date_sub(F.to_date("loaded_at"), 7), "Mon")
    weeks = cleaning.valid_lines(lines, "loaded_at").select(monday.alias("week_start"), "product_id")
    return weeks.groupBy("week_start", "product_id").agg(F.count("*").alias("line_count"))


def trending_products(weekly: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """Each week's ``k`` products that sold most above their mean of the four weeks before.

    The first four weeks have nothing to compare with and are left out, and so
    is any product that did not rise.  Ties go to the smaller product id.
    ``weekly`` may hold several counts for a week and product; they are added.
    """
    week_no = F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7
    counts = weekly.groupBy("week_start", "product_id").agg(F.sum("line_count").alias("line_count")).withColumn(
        "week_no", week_no.cast("int"))
    # The range looks at week numbers, so a week without sales counts as none.
    before = Window.partitionBy("product_id").orderBy("week_no").rangeBetween(-COMPARED_WEEKS, -1)
    usual = F.coalesce(F.sum("line_count").over(before), F.lit(0)) / COMPARED_WEEKS
    first = weekly.agg(F.date_add(F.min("week_start"), 7 * COMPARED_WEEKS).alias("first_week"))
    rise = F.col("line_count") - F.col("usual_count")
    risen = counts.withColumn("usual_count", usual).join(F.broadcast(first), F.col("week_start") >= F.col("first_week")).where(rise > 0)
    ranked = Window.partitionBy("week_start").orderBy(rise.desc(), "product_id")
    top = risen.withColumn("trend_rank", F.row_number().over(ranked)).where(F.col("trend_rank") <= k)
    return top.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "week_start", "trend_rank", "product_id", "product_name", "line_count", "usual_count")


# Reference SQL (DuckDB).
TRENDING_PRODUCTS_SQL = cleaning.CLEAN_TABLES_SQL + """
, landed AS (
  SELECT * FROM order_products_prior UNION ALL BY NAME SELECT * FROM order_products_train
), weekly AS (
  SELECT CAST(date_trunc('week', loaded_at) AS DATE) AS week_start, product_id, count(*) AS line_count
  FROM landed
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0 AND reordered IN (0, 1)
  GROUP BY ALL
), compared AS (
  SELECT w.week_start, w.product_id, w.line_count, coalesce(sum(b.line_count), 0) / 4.0::DOUBLE AS usual_count
  FROM weekly w LEFT JOIN weekly b
    ON b.product_id = w.product_id AND b.week_start < w.week_start AND b.week_start >= w.week_start - 28
  WHERE w.week_start >= (SELECT min(week_start) + 28 FROM weekly)
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY line_count - usual_count DESC, product_id) AS trend_rank
  FROM compared WHERE line_count > usual_count
)
SELECT week_start, CAST(trend_rank AS INTEGER) AS trend_rank, product_id, product_name,
       CAST(line_count AS BIGINT) AS line_count, usual_count
FROM ranked LEFT JOIN clean_products USING (product_id) WHERE trend_rank <= 20
"""
