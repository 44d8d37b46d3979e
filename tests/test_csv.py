"""CSV reading by header name and exact round trips of report text."""

from __future__ import annotations

import os

import pytest

from cartwise.errors import MissingTablesError
from cartwise.sources import csv

HEADER_SWAPPED = "product_id,product_name,department_id,aisle_id\n"


def _write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


def test_columns_bind_by_header_name(spark, tmp_dir):
    path = f"{tmp_dir}/products.csv"
    _write(path, HEADER_SWAPPED + '106,"Tape 2"" wide, clear",9,1\n107,Jam,8,2\n')
    got = sorted(tuple(r) for r in csv.read_csv_typed(spark, path, "products")
                 .select("product_id", "product_name", "aisle_id", "department_id").collect())
    assert got == [(106, 'Tape 2" wide, clear', 1, 9), (107, "Jam", 2, 8)]


def test_unparsable_values_become_null(spark, tmp_dir):
    path = f"{tmp_dir}/aisles.csv"
    _write(path, "aisle_id,aisle\nx,odd\n1.0,half\n3,ok\n")
    got = [tuple(r) for r in csv.read_csv_typed(spark, path, "aisles").collect()]
    assert sorted(got, key=repr) == sorted([(None, "odd"), (None, "half"), (3, "ok")], key=repr)


def test_absent_file_raises(spark, tmp_dir):
    with pytest.raises(MissingTablesError):
        csv.read_csv_typed(spark, f"{tmp_dir}/nothing.csv", "aisles")


def test_byte_order_mark_is_not_part_of_the_first_name(spark, tmp_dir):
    path = f"{tmp_dir}/report.csv"
    _write(path, "order_dow,order_count\r\n0,5\r\n1,6\r\n", bom=True)
    df = csv.read_csv_result(spark, path, "order_dow int, order_count bigint")
    assert sorted(tuple(r) for r in df.collect()) == [(0, 5), (1, 6)]
    assert csv.read_header(spark, path)[0] == "order_dow"


def test_report_text_round_trips_exactly(spark, tmp_dir):
    # Names made up for the test, covering quoting and spacing edge cases.
    names = ["NA", "null", "N/A", "", " padded ", "\ttabbed", 'say "hi", twice', '"', "Jalapeño", None]
    rows = [(i, n, 10 - i) for i, n in enumerate(names)]
    schema = "product_id bigint, product_name string, product_order_count bigint"
    df = spark.createDataFrame(rows, schema)
    csv.write_csv(df, f"{tmp_dir}/top", single_file=True)
    back = csv.read_csv_result(spark, f"{tmp_dir}/top", schema).orderBy("product_id").collect()
    assert [tuple(r) for r in back] == rows


def test_inferred_schema(spark, tmp_dir):
    path = f"{tmp_dir}/orders.csv"
    _write(path, "order_id,eval_set,days_since_prior_order\n1,prior,\n2,train,7.0\n")
    types = {f.name: f.dataType.simpleString() for f in csv.read_csv_inferred(spark, path).schema.fields}
    assert types == {"order_id": "int", "eval_set": "string", "days_since_prior_order": "double"}
