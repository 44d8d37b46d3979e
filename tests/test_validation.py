"""Validation findings and the gate, on deliberately broken copies of the small tables."""

from __future__ import annotations

import pytest

from cartwise.errors import MissingColumnsError, MissingTablesError
from cartwise.plans import batch
from tests.mini import TABLES, write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _broken(spark, folder, drop_tables=(), drop_columns=None, extra_column=None):
    tables = {}
    for name, (rows, schema) in TABLES.items():
        if name in drop_tables:
            continue
        tables[name] = (rows, schema)
    write_tables(spark, folder, tables)
    if drop_columns or extra_column:
        from pyspark.sql import functions as F
        for name, cols in (drop_columns or {}).items():
            df = spark.read.parquet(f"{folder}/{name}.parquet").drop(*cols)
            df.write.parquet(f"{folder}/{name}_v2.parquet")
        for name, col in (extra_column or {}).items():
            df = spark.read.parquet(f"{folder}/{name}.parquet").withColumn(col, F.lit("x"))
            df.write.parquet(f"{folder}/{name}_v2.parquet")
    return folder


def test_everything_present_passes(spark, mini):
    assert _rows(batch.files_present(spark, mini)) == sorted((t, True) for t in TABLES)
    assert batch.missing_columns(spark, mini).count() == 0
    assert _rows(batch.validation_gate(spark, mini)) == sorted((t, "ok") for t in TABLES)
    assert _rows(batch.extra_columns(spark, mini)) == [
        ("order_products_prior", "loaded_at"), ("order_products_train", "loaded_at"), ("shop_orders", "loaded_at"),
    ]


def test_absent_tables_are_recorded_and_raise_naming_each(spark, tmp_dir):
    folder = _broken(spark, tmp_dir, drop_tables=("aisles", "departments"))
    assert _rows(batch.files_present(spark, folder)) == sorted(
        (t, t not in ("aisles", "departments")) for t in TABLES
    )
    with pytest.raises(MissingTablesError) as err:
        batch.validation_gate(spark, folder)
    assert "aisles" in str(err.value) and "departments" in str(err.value)
    with pytest.raises(FileNotFoundError):
        batch.validate_inputs(spark, folder)


def test_absent_column_is_an_error_naming_table_and_column(spark, tmp_dir):
    from cartwise.operators import validation
    from cartwise.sources.tables import read_table
    folder = _broken(spark, tmp_dir)
    tables = {t: read_table(spark, folder, t) for t in TABLES}
    tables["order_products_train"] = tables["order_products_train"].drop("reordered")
    assert _rows(validation.missing_columns(spark, tables)) == [("order_products_train", "reordered")]
    statuses = dict(validation.gate_statuses(tables))
    assert statuses["order_products_train"] == "missing_columns"
    assert statuses["shop_orders"] == "ok"
    with pytest.raises(MissingColumnsError) as err:
        validation.validation_gate(spark, tables)
    assert "order_products_train.reordered" in str(err.value)


def test_column_names_compare_case_sensitively(spark, mini):
    from cartwise.operators import validation
    from cartwise.sources.tables import read_table
    tables = {t: read_table(spark, mini, t) for t in TABLES}
    tables["aisles"] = tables["aisles"].withColumnRenamed("aisle_id", "Aisle_ID")
    assert _rows(validation.missing_columns(spark, tables)) == [("aisles", "aisle_id")]
    assert ("aisles", "Aisle_ID") in _rows(validation.extra_columns(spark, tables))


def test_row_counts_and_null_profile(spark, mini):
    counts = dict(_rows(batch.row_counts(spark, mini)))
    assert counts == {name: len(rows) for name, (rows, _) in TABLES.items()}
    nulls = {(t, c): n for t, c, n in _rows(batch.null_profile(spark, mini))}
    assert nulls[("shop_orders", "order_id")] == 1
    assert nulls[("shop_orders", "user_id")] == 1
    assert nulls[("shop_orders", "days_since_prior_order")] == 2
    assert nulls[("products", "aisle_id")] == 1
    assert nulls[("order_products_prior", "reordered")] == 1
    assert nulls[("order_products_prior", "loaded_at")] == 0


def test_empty_tables_profile_as_zero(spark, tmp_dir):
    empty = {name: ([], schema) for name, (_, schema) in TABLES.items()}
    write_tables(spark, tmp_dir, empty)
    assert set(_rows(batch.row_counts(spark, tmp_dir))) == {(t, 0) for t in TABLES}
    assert {n for _, _, n in _rows(batch.null_profile(spark, tmp_dir))} == {0}
    assert batch.top_products(spark, tmp_dir).count() == 0
    assert _rows(batch.average_days_between_orders(spark, tmp_dir)) == [(None,)]
    assert _rows(batch.basket_size_analysis(spark, tmp_dir)) == [(None,)]


def test_validate_inputs_report(spark, mini):
    rows = {(r["table_name"], r["column_name"]): r for r in batch.validate_inputs(spark, mini).collect()}
    r = rows[("shop_orders", "loaded_at")]
    assert (r["required"], r["present"], r["null_count"], r["row_count"]) == (False, True, 0, 11)
    r = rows[("products", "aisle_id")]
    assert (r["required"], r["present"], r["null_count"], r["row_count"]) == (True, True, 1, 7)
    assert len(rows) == 26


def test_key_profile(spark, mini):
    got = {(t, k): (rc, nc, dc, dup) for t, k, rc, nc, dc, dup in _rows(batch.key_profile(spark, mini))}
    assert got[("shop_orders", "order_id")] == (11, 1, 9, 1)
    assert got[("products", "product_id")] == (7, 0, 6, 1)
    assert got[("aisles", "aisle_id")] == (4, 0, 3, 1)
