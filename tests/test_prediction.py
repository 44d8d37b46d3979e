"""Reorder prediction: held-out accuracy and the shape of the scores."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwise.operators import prediction
from cartwise.plans import batch
from cartwise.plans.inputs import Inputs


def test_held_out_area_under_roc(spark, sf001):
    inp = Inputs(spark, sf001)
    labelled = prediction.labelled(prediction.candidate_features(inp.lines, inp.orders), inp.lines)
    folds = labelled.withColumn("fold", F.abs(F.xxhash64("user_id")) % 5)
    model = prediction.fit(folds.where("fold != 0"))
    held = model.transform(folds.where("fold = 0"))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.70


def test_scores_cover_test_customers_only(spark, sf001):
    inp = Inputs(spark, sf001)
    scores = batch.reorder_prediction(spark, sf001)
    finals = prediction.final_orders(inp.orders)
    test_users = {r[0] for r in finals.where("final_set = 'test'").select("user_id").collect()}
    rows = scores.collect()
    assert rows and {r["user_id"] for r in rows} <= test_users
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert len({(r["user_id"], r["product_id"]) for r in rows}) == len(rows)


def test_features_move_the_lines_only_once(spark, mini):
    inp = Inputs(spark, mini)
    plan = prediction.candidate_features(inp.lines, inp.orders)._jdf.queryExecution().executedPlan().toString()
    assert "add_to_cart_order" not in plan
