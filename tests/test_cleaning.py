"""Cleaning rules: filter before dedup, deterministic picks, bag semantics of lines."""

from __future__ import annotations

import datetime as dt

from cartwise.functions.dedup import keep_one_per_key
from cartwise.operators import cleaning
from tests.mini import ORDER_SCHEMA, PRODUCT_SCHEMA

T = dt.datetime(2026, 5, 1, 12, 0, 0)


def test_invalid_copy_never_removes_a_valid_order(spark):
    rows = [(2, 10, "prior", 2, 9, 23, 7.0, T)] * 5 + [(2, 10, "prior", 2, 6, 23, 7.0, T)]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, ORDER_SCHEMA).repartition(parts)
        assert [tuple(r)[:6] for r in cleaning.clean_orders(df).collect()] == [(2, 10, "prior", 2, 6, 23)]


def test_raw_dedup_keeps_one_row_per_key_null_included(spark):
    rows = [(None, 1, "prior", 1, 0, 0, None, T), (None, 2, "prior", 1, 0, 0, None, T), (3, 1, "x", 1, 9, 0, None, T)]
    got = cleaning.dedup_orders_raw(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert sorted((r["order_id"] is None, r["order_id"]) for r in got) == [(False, 3), (True, None)]


def test_product_copy_with_null_aisle_never_wins(spark):
    rows = [(7, "Tea", None, 1), (7, "Tea", 4, 1), (7, "Tea", None, 1)]
    got = [tuple(r) for r in cleaning.clean_products(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()]
    assert got == [(7, "Tea", 4, 1)]


def test_dedup_pick_is_the_same_under_any_partitioning(spark):
    rows = [(1, "b", 2), (1, "a", 3), (1, "a", 1), (2, None, 5), (2, "z", 0)]
    picks = set()
    for parts in (1, 2, 5):
        df = spark.createDataFrame(rows, "k bigint, s string, n int").repartition(parts)
        picks.add(tuple(sorted(tuple(r) for r in keep_one_per_key(df, "k").collect())))
    assert picks == {((1, "a", 1), (2, None, 5))}


def test_names_pass_unchanged(spark):
    names = ["NA", "null", "N/A", "", "  padded\t", 'Tape 2" wide, clear', "Crème brûlée"]
    rows = [(i, n, 1, 1) for i, n in enumerate(names)]
    got = {r["product_id"]: r["product_name"] for r in cleaning.clean_products(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()}
    assert [got[i] for i in range(len(names))] == names


def test_lines_are_a_bag(spark):
    schema = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp_ntz"
    line = (1, 5, 1, 0, T)
    prior = spark.createDataFrame([line, line], schema)
    train = spark.createDataFrame([line], schema)
    assert cleaning.clean_order_lines(prior, train).count() == 3
