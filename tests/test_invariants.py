"""Invariants over generated dirty tables: totals agree, rates are shares, cleaning is stable."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwise.operators import cleaning, demand, reports
from tests.mini import LINE_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA

T0 = dt.datetime(2026, 1, 5, 9)

small_id = st.one_of(st.none(), st.integers(min_value=1, max_value=12))
order_row = st.tuples(
    small_id, small_id, st.sampled_from(["prior", "train", "test", " Prior", None]),
    st.integers(min_value=1, max_value=5), st.one_of(st.none(), st.integers(min_value=-1, max_value=8)),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=25)),
    st.one_of(st.none(), st.sampled_from([0.0, 3.0, 7.0, 30.0, -1.0])), st.just(T0),
)
line_row = st.tuples(
    small_id, small_id, st.one_of(st.none(), st.integers(min_value=-1, max_value=4)),
    st.one_of(st.none(), st.integers(min_value=-1, max_value=2)), st.just(T0),
)
product_row = st.tuples(small_id, st.sampled_from(["A", "B", "NA", "", None]), small_id, small_id)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _total(df, col):
    return sum(r[0] for r in df.select(col).collect() if r[0] is not None)


@SETTINGS
@given(st.lists(order_row, max_size=25), st.lists(line_row, max_size=40), st.lists(product_row, max_size=10))
def test_totals_agree_and_rates_are_shares(spark, orders, lines, products):
    o = cleaning.clean_orders(spark.createDataFrame(orders, ORDER_SCHEMA))
    raw_lines = spark.createDataFrame(lines, LINE_SCHEMA)
    ln = cleaning.clean_order_lines(raw_lines, raw_lines.limit(0))
    p = cleaning.clean_products(spark.createDataFrame(products, PRODUCT_SCHEMA))
    n_orders, n_lines = o.count(), ln.count()
    assert _total(reports.orders_by_hour(o), "order_count") == n_orders
    assert _total(reports.orders_by_day(o), "order_count") == n_orders
    metrics = demand.product_metrics(demand.product_demand(ln), p)
    depts = cleaning.clean_departments(spark.createDataFrame([(1, "x")], "department_id bigint, department string"))
    assert _total(reports.top_departments(metrics, depts), "department_order_count") == n_lines
    assert _total(demand.basket_sizes(ln), "total_products_order") == n_lines
    assert all(0.0 <= r[0] <= 1.0 for r in metrics.select("reorder_rate").collect())


@SETTINGS
@given(st.lists(order_row, max_size=25), st.integers(min_value=1, max_value=6))
def test_cleaning_is_idempotent_and_partition_independent(spark, orders, parts):
    raw = spark.createDataFrame(orders, ORDER_SCHEMA)
    once = sorted((tuple(r) for r in cleaning.clean_orders(raw).collect()), key=repr)
    twice = sorted((tuple(r) for r in cleaning.clean_orders(cleaning.clean_orders(raw)).collect()), key=repr)
    spread = sorted((tuple(r) for r in cleaning.clean_orders(raw.repartition(parts)).collect()), key=repr)
    assert once == twice == spread
