"""Frequent product sets and rules against a count of every subset of small baskets."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from cartwise.operators.baskets import association_rules, baskets_of, frequent_itemsets

SCHEMA = "order_id bigint, product_id bigint, reordered int"


def _lines(seed: int) -> list[tuple]:
    """Made-up baskets: products that go together, a best seller, repeats, and one very large basket."""
    draw = random.Random(seed)
    lines = [(0, product, 0) for product in range(300)]
    for order in range(1, 90):
        products = {draw.randrange(12) for _ in range(draw.randrange(1, 7))}
        if draw.random() < 0.5:
            products |= {1, 2, 3}
        lines += [(order, product, 1) for product in products]
    return lines + lines[-20:]


def _counts(lines: list[tuple]) -> tuple[Counter, int]:
    baskets: dict[int, set[int]] = {}
    for order, product, _ in lines:
        baskets.setdefault(order, set()).add(product)
    counts: Counter = Counter()
    for products in baskets.values():
        # Products above 12 are in one basket only, which is too few for any set.
        own = sorted(p for p in products if p < 12)
        counts.update(s for k in range(1, len(own) + 1) for s in itertools.combinations(own, k))
    return counts, len(baskets)


@pytest.mark.parametrize("support", [0.04, 0.2, 1.0])
def test_sets_equal_a_count_of_every_subset(spark, support):
    lines = _lines(1)
    counts, n = _counts(lines)
    found = [(tuple(r["items"]), r["freq"]) for r in frequent_itemsets(spark.createDataFrame(lines, SCHEMA), support).collect()]
    assert sorted(found) == sorted((s, c) for s, c in counts.items() if c >= math.ceil(support * n))


def test_rules_follow_from_the_counts(spark):
    lines = _lines(2)
    counts, n = _counts(lines)
    want = {}
    for items, both in counts.items():
        for consequent in items if both >= math.ceil(0.1 * n) else ():
            rest = tuple(p for p in items if p != consequent)
            if rest and both / counts[rest] >= 0.5:
                want[rest, consequent] = (both / counts[rest], both / counts[rest] / (counts[consequent,] / n), both / n)
    found = association_rules(spark.createDataFrame(lines, SCHEMA), 0.1, 0.5).collect()
    assert len(found) == len(want) > 10
    for r in found:
        assert (r["confidence"], r["lift"], r["support"]) == pytest.approx(want[tuple(r["antecedent"]), r["consequent"]])


def test_no_lines_give_no_sets(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert frequent_itemsets(none).count() == association_rules(none).count() == 0


def test_baskets_are_gathered_in_one_move_of_the_lines(spark):
    baskets = baskets_of(spark.createDataFrame([(1, 5, 0), (1, 5, 1), (1, 6, 0), (2, 6, 0)], SCHEMA))
    assert sorted((r["order_id"], sorted(r["items"])) for r in baskets.collect()) == [(1, [5, 6]), (2, [6])]
    assert baskets._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
