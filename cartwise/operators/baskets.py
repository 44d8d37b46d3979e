"""What is bought together: frequent product sets and the rules that follow from them.

A basket is the set of distinct products among the valid lines of one order.
Baskets grow to hundreds of products, so pairs within a basket are never
written out.  Lines move once, to gather the baskets.  Parallel FP-growth drops
products below the support first: at one percent, no more than a hundred times
the mean basket size can remain, at any size of the data.  It then deals the
rest out by product, and each task grows the sets of its products from a tree of
shared beginnings.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import CLEAN_TABLES_SQL
from cartwise.session import new_run_dir, stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1


def baskets_of(lines: DataFrame) -> DataFrame:
    """(order_id, items): the distinct products of every order with lines."""
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def frequent_itemsets(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(items, freq): every set of products that at least ``min_support`` of all baskets hold.

    ``items`` are ascending.  No lines give no sets.
    """
    return _counted_sets(_stored_baskets(lines), min_support)


def association_rules(
    lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules 'baskets with these products also hold that product' from the frequent sets.

    ``confidence`` is the share of the antecedent's baskets that hold the
    consequent too, ``lift`` how many times its share of all baskets that is.
    """
    spark, folder = lines.sparkSession, new_run_dir(lines.sparkSession, "association-rules")
    baskets = _stored_baskets(lines)
    n = baskets.count()
    sets = stored(_counted_sets(baskets, min_support), f"{folder}/sets")
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    # Every part of a frequent set is frequent, so each lookup finds its row.
    parts = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_freq"))
    confidence = F.col("freq") / F.col("antecedent_freq")
    return rules.join(parts, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", confidence.alias("confidence"),
        (confidence / (F.col("consequent_freq") / F.lit(n))).alias("lift"), (F.col("freq") / F.lit(n)).alias("support"),
    ).where(F.col("confidence") >= min_confidence)


def _stored_baskets(lines: DataFrame) -> DataFrame:
    """The baskets, written once: mining reads them several times."""
    return stored(baskets_of(lines), f"{new_run_dir(lines.sparkSession, 'baskets')}/items")


def _counted_sets(baskets: DataFrame, min_support: float) -> DataFrame:
    sets = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    return sets.select(F.sort_array("items").alias("items"), "freq")


# Reference SQL (DuckDB): sets grow by one larger product at a time, keeping the orders that hold them.
_SETS_SQL = CLEAN_TABLES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, bought AS (SELECT DISTINCT order_id, product_id FROM clean_order_lines
), total AS (SELECT count(DISTINCT order_id) AS n FROM bought
), single AS (
  SELECT product_id, list(order_id) AS orders FROM bought
  GROUP BY product_id HAVING count(*) >= (SELECT ceil(0.01::DOUBLE * n) FROM total)
), sets AS (
  SELECT [product_id] AS items, orders FROM single
  UNION ALL
  SELECT list_append(s.items, p.product_id), list_intersect(s.orders, p.orders)
  FROM sets s JOIN single p ON p.product_id > s.items[-1]
  WHERE len(list_intersect(s.orders, p.orders)) >= (SELECT ceil(0.01::DOUBLE * n) FROM total)
), frequent AS (SELECT items, CAST(len(orders) AS BIGINT) AS freq FROM sets)
"""
FREQUENT_ITEMSETS_SQL = _SETS_SQL + "SELECT items, freq FROM frequent"
ASSOCIATION_RULES_SQL = _SETS_SQL + """
, rules AS (
  SELECT [x for x in items if x <> consequent] AS antecedent, consequent, freq
  FROM (SELECT items, freq, unnest(items) AS consequent FROM frequent WHERE len(items) > 1)
)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / n) AS lift, r.freq / n AS support
FROM rules r JOIN frequent a ON a.items = r.antecedent JOIN frequent c ON c.items = [r.consequent], total
WHERE r.freq / a.freq >= 0.1
"""
