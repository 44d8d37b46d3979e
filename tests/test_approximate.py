"""Approximate and sampled measures against exact brute-force answers."""

from __future__ import annotations

import math

from cartwise.plans import batch


def _rank_ok(sorted_values, value, q, slack):
    """True when some position of ``value`` is within ``slack`` of rank ceil(q * n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_basket_size_percentiles(spark, sf001):
    sizes = sorted(r[1] for r in batch.basket_sizes(spark, sf001).collect())
    row = batch.approx_basket_size_percentiles(spark, sf001).first()
    for q, v in zip((0.5, 0.9, 0.99), (row["p50"], row["p90"], row["p99"])):
        assert _rank_ok(sizes, v, q, 0.01 * len(sizes))
    assert row["p50"] <= row["p90"] <= row["p99"]


def test_gap_percentiles_per_day(spark, sf001):
    gaps = {}
    for r in batch.clean_orders(spark, sf001).collect():
        if r["days_since_prior_order"] is not None:
            gaps.setdefault(r["order_dow"], []).append(r["days_since_prior_order"])
    got = {r["order_dow"]: r for r in batch.approx_days_between_percentiles(spark, sf001).collect()}
    assert set(got) == set(gaps)
    for dow, values in gaps.items():
        values.sort()
        assert got[dow]["order_count"] == len(values)
        assert _rank_ok(values, got[dow]["p50"], 0.5, 0.01 * len(values))
        assert _rank_ok(values, got[dow]["p90"], 0.9, 0.01 * len(values))


def test_distinct_buyers_within_tolerance(spark, sf001):
    facts = batch.order_line_facts(spark, sf001).where("user_id IS NOT NULL")
    exact = {r["product_id"]: r["n"] for r in facts.selectExpr("product_id", "user_id").distinct()
             .groupBy("product_id").count().withColumnRenamed("count", "n").collect()}
    approx = {r[0]: r[1] for r in batch.approx_distinct_buyers_per_product(spark, sf001).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for p, n in exact.items() if abs(approx[p] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert all(approx[p] >= 1 and abs(approx[p] - n) <= 0.15 * n for p, n in exact.items())


def test_heavy_hitters(spark, sf001):
    demand = {r[0]: r[1] for r in batch.product_demand(spark, sf001).collect()}
    total = sum(demand.values())
    got = {r[0]: r[1] for r in batch.approx_heavy_hitter_products(spark, sf001).collect()}
    assert {p for p, n in demand.items() if n >= 0.01 * total} <= set(got)
    assert all(demand[p] >= 0.009 * total and abs(c - demand[p]) <= 0.001 * total for p, c in got.items())


def test_sampled_rates_are_repeatable_and_close(spark, sf001):
    a = sorted(tuple(r) for r in batch.sampled_department_reorder_rates(spark, sf001, seed=11).collect() if r[0] is not None)
    b = sorted(tuple(r) for r in batch.sampled_department_reorder_rates(spark, sf001, seed=11).collect() if r[0] is not None)
    assert a == b
    exact = {r[0]: r[3] for r in batch.department_reorder_rates(spark, sf001).collect()}
    total = sum(r[1] for r in a)
    lines = batch.clean_order_lines(spark, sf001).count()
    assert abs(total - 0.01 * lines) < 5 * math.sqrt(0.01 * lines) + 5
    for dept, n, rate in a:
        if n >= 10_000:
            assert abs(rate - exact[dept]) <= 0.02


def test_a_seed_draws_the_same_lines_however_files_are_split(spark, sf001):
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, batch.sampled_department_reorder_rates(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
