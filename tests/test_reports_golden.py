"""The nine reports on the hand-checked tables, row order included."""

from __future__ import annotations

import pytest

from cartwise.operators import reports
from cartwise.plans import batch
from cartwise.plans.inputs import Inputs
from tests.mini import EXPECTED


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", [n for n in EXPECTED if n != "reorder_analysis"])
def test_report_matches_hand_checked_rows(spark, mini, name):
    got = _rows(getattr(batch, name)(spark, mini))
    assert got == EXPECTED[name]


def test_reorder_analysis_with_low_support(spark, mini):
    got = _rows(reports.reorder_analysis(Inputs(spark, mini).metrics, min_support=3))
    assert [r[:3] for r in got] == [r[:3] for r in EXPECTED["reorder_analysis"]]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in EXPECTED["reorder_analysis"]])


def test_reorder_analysis_default_support_is_empty_on_small_tables(spark, mini):
    assert batch.reorder_analysis(spark, mini).count() == 0


def test_cleaned_table_sizes(spark, mini):
    inp = Inputs(spark, mini)
    assert inp.orders.count() == 5
    assert inp.lines.count() == 12
    assert inp.products.count() == 5
    assert inp.aisles.count() == 3
    assert inp.departments.count() == 3


def test_chart_datasets(spark, mini):
    assert _rows(batch.chart_top_products(spark, mini)) == [
        ("Apple", 5), ("Milk, whole", 3), ("Jalapeño", 1), ("Lost shelf", 1)
    ]
    assert _rows(batch.chart_orders_by_day(spark, mini)) == [("0", 2), ("3", 1), ("4", 1), ("6", 1)]
    assert _rows(batch.chart_departments(spark, mini)) == [("fresh", 6), ("dairy", 3)]
    assert _rows(batch.chart_orders_by_hour(spark, mini)) == EXPECTED["orders_by_hour"]
    assert batch.chart_reorder_rate(spark, mini).count() == 0


def test_orders_time_period(spark, mini):
    assert _rows(batch.orders_time_period(spark, mini)) == [("night", 1), ("morning", 2), ("afternoon", 1), ("evening", 1)]


def test_integrity_checks(spark, mini):
    assert sorted(_rows(batch.unsold_products(spark, mini))) == [(105, "Never sold", 3, 3)]
    assert _rows(batch.orders_without_lines(spark, mini)) == [(5, 20, "test")]
    assert sorted(_rows(batch.orphan_lines(spark, mini))) == sorted([
        (4, 999, 0, True, False), (6, 100, 0, False, True), (77, 103, 1, False, False),
    ])
    assert sorted(_rows(batch.catalog_integrity(spark, mini))) == [(104, 9, 9, False, False)]


def test_rejected_rows_reasons(spark, mini):
    got = sorted(_rows(batch.rejected_rows(spark, mini)), key=repr)
    assert sorted(got, key=repr) == sorted([
        ("shop_orders", 6, None, "bad_dow"),
        ("shop_orders", 7, None, "bad_hour"),
        ("shop_orders", 8, None, "null_user_id"),
        ("shop_orders", None, None, "null_order_id"),
        ("shop_orders", 9, None, "bad_dow"),
        ("order_products_prior", None, 100, "null_order_id"),
        ("order_products_prior", 1, None, "null_product_id"),
        ("order_products_prior", 1, 102, "bad_cart_position"),
        ("order_products_prior", 1, 102, "bad_reordered"),
        ("order_products_prior", 1, 102, "bad_reordered"),
        ("products", None, 103, "null_aisle_id"),
    ], key=repr)


def test_top_products_per_department(spark, mini):
    got = _rows(batch.top_products_per_department(spark, mini))
    assert sorted(got, key=repr) == sorted([
        (1, 1, 100, "Apple", 5), (1, 2, 102, "Jalapeño", 1),
        (2, 1, 101, "Milk, whole", 3),
        (None, 1, 103, None, 1), (None, 2, 999, None, 1),
        (9, 1, 104, "Lost shelf", 1),
    ], key=repr)


def test_demand_concentration(spark, mini):
    # Counts 5, 3, 1, 1, 1, 1 over 12 lines: 5 + 3 >= 6, 5 + 3 + 1 + 1 >= 9.6, + 1 >= 10.8.
    assert _rows(batch.demand_concentration(spark, mini)) == [(0.5, 2, 12), (0.8, 4, 12), (0.9, 5, 12)]
