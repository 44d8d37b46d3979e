"""Reorder prediction: which previously bought products a customer's final order holds.

Candidates are the (customer, product) pairs bought in the customer's valid
'prior' orders.  Features come from aggregates over those orders only:

* how often and how recently the customer bought the product;
* the customer's reorder habit and number of orders;
* the product's overall reorder rate;
* the gap before the final order.

Customers whose final valid order is 'train' give labelled candidates (the
product is in that order or not).  A logistic regression from Spark ML is fit
on them, and candidates of customers whose final order is 'test' are scored
with the predicted probability.  Everything is joins and grouped aggregates
keyed by customer or product, and the model fits with distributed
gradient-based optimisation, so nothing gathers on one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import rules
from cartwise.session import new_run_dir, stored

FEATURES = (
    "up_orders",
    "up_share",
    "up_orders_since_last",
    "up_lines",
    "user_orders",
    "user_reorder_rate",
    "product_reorder_rate",
    "product_buyers_log",
    "final_gap",
)


def final_orders(orders: DataFrame) -> DataFrame:
    """Each customer's final valid order: the one with the largest order number.

    A per-user maximum over (order number, order id, ...) rather than a
    window: it combines on the map side, so a customer with a huge history
    never lands whole in one task.
    """
    last = orders.groupBy("user_id").agg(
        F.max(F.struct(
            F.col("order_number"), F.col("order_id"), F.col("days_since_prior_order"),
            rules.normalised_eval_set().alias("final_set"),
        )).alias("_last")
    )
    return last.select(
        "user_id",
        F.col("_last.order_id").alias("order_id"),
        F.col("_last.order_number").alias("order_number"),
        F.col("_last.days_since_prior_order").alias("days_since_prior_order"),
        F.col("_last.final_set").alias("final_set"),
    )


def candidate_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Features of every (user, product) bought in a valid prior order, with the user's final set."""
    prior_orders = orders.where(rules.normalised_eval_set() == "prior").select("order_id", "user_id", "order_number")
    per_order_product = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("reordered").alias("re")
    )
    pairs = per_order_product.join(prior_orders, "order_id", "inner").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_orders"),
        F.sum("n").alias("up_lines"),
        F.max("order_number").alias("up_last_number"),
        F.sum("re").alias("reorders"),
    )
    # The figures of customers and products follow from their pairs, so the lines are moved only once.
    pairs = stored(pairs, f"{new_run_dir(lines.sparkSession, 'reorder-features')}/pairs")
    reorder_rate = F.sum("reorders") / F.sum("up_orders")
    user_stats = prior_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_orders"), F.max("order_number").alias("user_last_number")
    )
    user_habit = pairs.groupBy("user_id").agg(reorder_rate.alias("user_reorder_rate"))
    product_stats = pairs.groupBy("product_id").agg(
        reorder_rate.alias("product_reorder_rate"), F.log1p(F.count(F.lit(1))).alias("product_buyers_log")
    )
    finals = final_orders(orders).select(
        "user_id", F.col("order_id").alias("final_order_id"), "final_set",
        F.coalesce(F.col("days_since_prior_order"), F.lit(0.0)).alias("final_gap"),
    )
    return (
        pairs.join(user_stats.join(user_habit, "user_id").join(finals, "user_id"), "user_id")
        .join(product_stats, "product_id")
        .select(
            "user_id", "product_id", "final_order_id", "final_set",
            F.col("up_orders").cast("double").alias("up_orders"),
            (F.col("up_orders") / F.col("user_orders")).alias("up_share"),
            (F.col("user_last_number") - F.col("up_last_number")).cast("double").alias("up_orders_since_last"),
            F.col("up_lines").cast("double").alias("up_lines"),
            F.col("user_orders").cast("double").alias("user_orders"),
            "user_reorder_rate", "product_reorder_rate", "product_buyers_log", "final_gap",
        )
    )


def labelled(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Candidates of customers whose final order is 'train', labelled 1 when it holds the product."""
    bought = lines.select(F.col("order_id").alias("final_order_id"), "product_id").distinct().withColumn(
        "label", F.lit(1.0)
    )
    return (
        candidates.where(F.col("final_set") == "train")
        .join(bought, ["final_order_id", "product_id"], "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    )


def fit(train: DataFrame) -> PipelineModel:
    """A scaled logistic regression on the candidate features."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, candidates: DataFrame) -> DataFrame:
    """Probability that each candidate is in the final order."""
    return model.transform(candidates).select(
        "user_id", "product_id", vector_to_array("probability")[1].alias("score")
    )


def reorder_prediction(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Scores for every candidate of customers whose final valid order is 'test'.

    The features and the labelled candidates are each written once to the
    shared work folder: scaling, fitting and scoring all read them.
    """
    folder = new_run_dir(lines.sparkSession, "reorder-features")
    candidates = stored(candidate_features(lines, orders), f"{folder}/candidates")
    model = fit(stored(labelled(candidates, lines), f"{folder}/labelled"))
    return score(model, candidates.where(F.col("final_set") == "test"))
