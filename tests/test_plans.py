"""Physical plan shapes: pushed-down filters, no Python in the hot path, no cross products."""

from __future__ import annotations

import re

import pytest

from cartwise.functions import rules
from cartwise.plans import batch
from tests.mini import ORDER_SCHEMA

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLANNED = [
    "top_products", "reorder_analysis", "top_departments", "top_aisles", "orders_by_hour", "orders_by_day",
    "average_days_between_orders", "basket_size_analysis", "basket_by_day", "order_line_facts",
    "user_order_profile", "repeat_buyer_rate", "department_demand_by_day", "demand_concentration",
    "approx_heavy_hitter_products", "rejected_rows", "orphan_lines", "null_profile",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cross_product_or_python(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_top_k_is_take_ordered(spark, sf0001):
    plan = _plan(batch.top_products(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_line_filters_reach_the_scan(spark, sf0001):
    plan = _plan(batch.product_demand(spark, sf0001))
    assert "PushedFilters: [IsNotNull(add_to_cart_order), IsNotNull(order_id), IsNotNull(product_id)" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,add_to_cart_order:int,reordered:int>" in plan


def test_product_join_sits_above_the_aggregate(spark, sf0001):
    plan = batch.product_metrics(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert plan.index("Aggregate [product_id", join_at) > join_at


def test_customers_of_the_cube_are_gathered_before_their_subtotals_are_written_out(spark, mini):
    plan = batch.dashboard_cube(spark, mini)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate explode") < plan.index("Aggregate [user_id")


def test_day_report_reads_only_what_it_needs(spark, mini):
    schema = _plan(batch.orders_by_day(spark, mini)).split("ReadSchema: ")[1].split(">")[0]
    assert "order_dow" in schema and not {"eval_set", "order_number", "days_since_prior_order", "loaded_at"} & set(re.findall(r"\w+", schema))


def test_every_cut_of_the_orders_keeps_the_same_copy(spark, tmp_dir):
    rows = [(1, 10, "prior", 1, 3, 4, None, None), (1, 10, "prior", 1, 2, 9, None, None), (2, 10, "prior", 2, 2, 9, None, None)]
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(f"{tmp_dir}/shop_orders.parquet")
    both = [tuple(r) for r in batch.orders_by_day_hour(spark, tmp_dir).collect()]
    assert both == [(2, 9, 2)]
    assert [tuple(r) for r in batch.orders_by_day(spark, tmp_dir).collect()] == [(2, 2)]
    assert [tuple(r) for r in batch.orders_by_hour(spark, tmp_dir).collect()] == [(9, 2)]


def test_validation_scans_each_table_once(spark, mini):
    assert _plan(batch.validate_inputs(spark, mini)).count("FileScan") == 6


def test_labels_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("\t Prior\n",), ("\u00a0test ",), (None,)], "eval_set string")
    assert [r[0] for r in df.select(rules.normalised_eval_set()).collect()] == ["prior", "test", None]
