"""The report job: gate before writes, published runs, CSV export, lake zones, catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from cartwise import schemas
from cartwise.errors import MissingTablesError
from cartwise.plans import batch, report_job
from cartwise.sources import csv
from cartwise.sources.lake import Run, latest_run
from tests.mini import EXPECTED, LINE_SCHEMA, TABLES, at, write_mini_tables, write_tables


def test_report_job_writes_fourteen_outputs_and_publishes(spark, mini, tmp_dir):
    out = f"{tmp_dir}/results"
    counts = dict(tuple(r) for r in report_job.run_report_job(spark, mini, out).collect())
    assert set(counts) == set(report_job.REPORT_NAMES) | set(report_job.CHART_NAMES)
    for name in report_job.REPORT_NAMES:
        assert counts[name] == getattr(batch, name)(spark, mini).count()
    first = latest_run(spark, out)
    top = [tuple(r) for r in report_job.read_report(spark, out, "top_products").collect()]
    assert top == EXPECTED["top_products"]
    again = dict(tuple(r) for r in report_job.run_report_job(spark, mini, out).collect())
    assert again == counts
    assert latest_run(spark, out) > first


def test_failed_gate_writes_nothing(spark, tmp_dir):
    raw = f"{tmp_dir}/raw"
    write_tables(spark, raw, {k: v for k, v in TABLES.items() if k != "products"})
    out = f"{tmp_dir}/results"
    with pytest.raises(MissingTablesError):
        report_job.run_report_job(spark, raw, out)
    assert not os.path.exists(out)


def test_csv_export_reads_back_equal(spark, mini, tmp_dir):
    got = [tuple(r) for r in report_job.export_reports_csv(spark, mini, f"{tmp_dir}/csv").collect()]
    assert got == EXPECTED["top_products"]


def test_lake_zones(spark, mini, tmp_dir):
    rows = {(z, t): n for z, t, n in report_job.lake_zone_refresh(spark, mini, f"{tmp_dir}/lake").collect()}
    for name, (data, _) in TABLES.items():
        assert rows[("raw", name)] == len(data)
    assert rows[("processed", "clean_orders")] == 5
    assert rows[("processed", "clean_order_lines")] == 12
    assert rows[("results", "top_departments")] == 4
    assert len(rows) == 6 + 5 + 9


def _lake_counts(df):
    return {(zone, table): n for zone, table, n in df.collect()}


def _copied_rows(spark, lake, table):
    """Rows of a raw table that the latest refresh copied itself; 0 if it copied none."""
    path = Run(spark, lake, latest_run(spark, lake)).path_for("raw", table)
    return spark.read.parquet(path).count() if os.path.exists(path) else 0


def test_a_refresh_copies_only_files_that_landed_since(spark, tmp_dir):
    raw, lake = f"{tmp_dir}/raw tables %1", f"{tmp_dir}/lake"
    write_mini_tables(spark, raw)
    first = _lake_counts(report_job.lake_zone_refresh(spark, raw, lake))
    assert _copied_rows(spark, lake, "order_products_prior") == 14
    assert _lake_counts(report_job.lake_zone_refresh(spark, raw, lake)) == first
    assert [_copied_rows(spark, lake, t) for t in TABLES] == [0] * 6
    # One valid and one invalid line land.
    late = [(5, 105, 1, 0, at(60)), (5, None, 2, 0, at(60))]
    spark.createDataFrame(late, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{raw}/order_products_prior.parquet")
    second = _lake_counts(report_job.lake_zone_refresh(spark, raw, lake))
    assert [_copied_rows(spark, lake, t) for t in TABLES] == [0, 2, 0, 0, 0, 0]
    assert second[("raw", "order_products_prior")] == 16
    assert second[("processed", "clean_order_lines")] == 13
    assert second[("results", "top_products")] == batch.top_products(spark, raw).count() == 7


def test_a_compacted_table_is_copied_whole_again(spark, tmp_dir):
    raw, lake = f"{tmp_dir}/raw", f"{tmp_dir}/lake"
    write_mini_tables(spark, raw)
    first = _lake_counts(report_job.lake_zone_refresh(spark, raw, lake))
    rows, schema = TABLES["order_products_prior"]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{raw}/order_products_prior.parquet")
    assert _lake_counts(report_job.lake_zone_refresh(spark, raw, lake)) == first
    assert [_copied_rows(spark, lake, t) for t in TABLES] == [0, 14, 0, 0, 0, 0]


def test_catalog_tables_are_queryable(spark, mini, tmp_dir):
    got = dict(tuple(r) for r in report_job.publish_report_tables(
        spark, mini, "mini_reports", f"{tmp_dir}/warehouse").collect())
    assert got["orders_by_day"] == 4
    assert [tuple(r) for r in spark.sql("SELECT * FROM mini_reports.top_departments ORDER BY 3 DESC, 1").collect()][:2] == [
        (1, "fresh", 6), (2, "dairy", 3)
    ]


def test_rejected_rows_are_written_to_a_quarantine(spark, mini, tmp_dir):
    got = sorted((tuple(r) for r in report_job.quarantine_rejected_rows(spark, mini, f"{tmp_dir}/q").collect()), key=repr)
    want = sorted((tuple(r) for r in batch.rejected_rows(spark, mini).collect()), key=repr)
    assert got == want and len(got) == 11


def test_clean_input_gives_an_empty_quarantine(spark, tmp_dir):
    raw = f"{tmp_dir}/raw"
    write_tables(spark, raw, {name: (rows[:1], schema) for name, (rows, schema) in TABLES.items()})
    assert report_job.quarantine_rejected_rows(spark, raw, f"{tmp_dir}/q").count() == 0


def test_tables_are_published_again_by_an_application_with_a_new_catalog(spark, mini, tmp_dir):
    where = f"{tmp_dir}/published"
    first = sorted(report_job.publish_report_tables(spark, mini, "again_reports", where).collect())
    # Another application sees the files but not the tables.
    for row in first:
        spark.sql(f"DROP TABLE again_reports.{row['table_name']}")
    assert sorted(report_job.publish_report_tables(spark, mini, "again_reports", where).collect()) == first


def test_reports_from_the_export_files(spark, tmp_dir):
    folder = f"{tmp_dir}/export"
    for table, file in csv.EXPORT_FILES.items():
        rows, schema = TABLES[table]
        df = spark.createDataFrame(rows, schema).select(*schemas.REQUIRED_COLUMNS[table])
        if table != "aisles":
            csv.write_csv(df, f"{folder}/{file}")
    with pytest.raises(MissingTablesError, match="aisles"):
        report_job.report_export(spark, folder, f"{tmp_dir}/out")
    assert not os.path.exists(f"{tmp_dir}/out")
    rows, schema = TABLES["aisles"]
    csv.write_csv(spark.createDataFrame(rows, schema), f"{folder}/{csv.EXPORT_FILES['aisles']}")
    listed = report_job.report_export(spark, folder, f"{tmp_dir}/out", min_support=3).collect()
    for name, want in EXPECTED.items():
        got = sorted((r for r in listed if r["report"] == name), key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, len(want) + 1))
        values = [tuple(v for v, column in zip((r["id"], r["name"], r["item_count"], r["mean_value"]), report_job._LISTED[name]) if column) for r in got]
        assert values == want


def _figures(spark, folder):
    """(report, id) to position, count and mean, straight from the single reports."""
    out = {}
    for name, (id_, _, count, mean) in report_job._LISTED.items():
        for i, row in enumerate(getattr(batch, name)(spark, folder).collect()):
            out[name, row[id_] if id_ else None] = (i + 1, row[count] if count else None, row[mean] if mean else None)
    return out


def test_changed_figures_of_the_reports(spark, mini, tmp_dir):
    cutoff, before = at(20), f"{tmp_dir}/before"
    write_tables(spark, before, {
        name: ([r for r in rows if "loaded_at" not in schema or r[-1] < cutoff], schema)
        for name, (rows, schema) in TABLES.items()})
    old, new = _figures(spark, before), _figures(spark, mini)
    want = {key: ("added" if key not in old else "removed" if key not in new else "changed",
                  old.get(key, (None,) * 3), new.get(key, (None,) * 3))
            for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    rows = report_job.report_changes(spark, mini, f"{tmp_dir}/out", cutoff).collect()
    got = {(r["report"], r["id"]): (r["change"], tuple(r)[3::2], tuple(r)[4::2]) for r in rows}
    assert got == want and len(rows) == len(want) and {c for c, _, _ in want.values()} >= {"added", "changed"}
    assert report_job.report_changes(spark, mini, f"{tmp_dir}/none", at(1000)).count() == 0


def test_inputs_without_landing_times_are_accepted(spark, tmp_dir):
    raw = f"{tmp_dir}/raw"
    for table, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).select(*schemas.REQUIRED_COLUMNS[table]).write.parquet(f"{raw}/{table}.parquet")
    assert report_job.run_report_job(spark, raw, f"{tmp_dir}/results").count() == 14
    assert report_job.lake_zone_refresh(spark, raw, f"{tmp_dir}/lake").count() == 20


def test_an_empty_mean_survives_the_csv_export(spark, tmp_dir):
    schema = T.StructType([T.StructField("mean", T.DoubleType())])
    csv.write_csv(spark.createDataFrame([(None,)], schema), f"{tmp_dir}/one", single_file=True)
    assert [tuple(r) for r in csv.read_csv_result(spark, f"{tmp_dir}/one", schema).collect()] == [(None,)]
