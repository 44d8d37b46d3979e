"""The report job and the jobs that store its outputs.

``run_report_job`` goes from the raw tables to the nine reports and five
chart datasets in one Spark application:

1. the validation gate decides every input and raises before any write;
2. the shared intermediates (product metrics, clean orders, basket sizes)
   are written once to the run's staging folder and read back, so the line
   table is scanned twice in all (once per grain) rather than once per
   report, and a lost executor recomputes from those files instead of from
   the raw tables;
3. every output is written into a fresh run folder, and one commit marker
   publishes the run, so a failure midway never leaves old and new outputs
   mixed and a rerun simply publishes a newer, identical run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.errors import MissingTablesError
from cartwise.operators import charts, cleaning, demand, integrity, reports, validation
from cartwise.plans.incremental import latest_orders
from cartwise.plans.inputs import Inputs
from cartwise.session import work_root
from cartwise.sources import catalog, csv
from cartwise.sources.lake import Run, latest_path
from cartwise.sources.landed import part_paths, take_in
from cartwise.sources.tables import read_table, try_read_table

REPORT_NAMES = (
    "top_products",
    "reorder_analysis",
    "top_departments",
    "top_aisles",
    "orders_by_hour",
    "orders_by_day",
    "average_days_between_orders",
    "basket_size_analysis",
    "basket_by_day",
)
CHART_NAMES = (
    "chart_top_products",
    "chart_orders_by_hour",
    "chart_orders_by_day",
    "chart_reorder_rate",
    "chart_departments",
)


@dataclass(frozen=True)
class ReportInputs:
    """What the reports read: product metrics, clean orders, baskets and the lookups."""

    metrics: DataFrame
    orders: DataFrame
    baskets: DataFrame
    aisles: DataFrame
    departments: DataFrame


def report_tables(src: ReportInputs, min_support: int = reports.MIN_SUPPORT) -> dict[str, DataFrame]:
    """The nine reports, by name, in report order."""
    return {
        "top_products": reports.top_products(src.metrics),
        "reorder_analysis": reports.reorder_analysis(src.metrics, min_support),
        "top_departments": reports.top_departments(src.metrics, src.departments),
        "top_aisles": reports.top_aisles(src.metrics, src.aisles),
        "orders_by_hour": reports.orders_by_hour(src.orders),
        "orders_by_day": reports.orders_by_day(src.orders),
        "average_days_between_orders": reports.average_days_between_orders(src.orders),
        "basket_size_analysis": reports.basket_size_analysis(src.baskets),
        "basket_by_day": reports.basket_by_day(demand.baskets_with_day(src.baskets, src.orders)),
    }


def chart_tables(src: ReportInputs, min_support: int = reports.MIN_SUPPORT) -> dict[str, DataFrame]:
    """The five dashboard datasets, by name."""
    return {
        "chart_top_products": charts.chart_top_products(src.metrics),
        "chart_orders_by_hour": charts.chart_orders_by_hour(src.orders),
        "chart_orders_by_day": charts.chart_orders_by_day(src.orders),
        "chart_reorder_rate": charts.chart_reorder_rate(src.metrics, min_support),
        "chart_departments": charts.chart_departments(src.metrics, src.departments),
    }


def _gate(spark: SparkSession, raw_root: str) -> None:
    tables = {t: try_read_table(spark, raw_root, t) for t in schemas.RAW_TABLES}
    validation.raise_on_errors(tables)


def _gate_export(spark: SparkSession, csv_root: str) -> None:
    tables = {}
    for table in schemas.RAW_TABLES:
        try:
            tables[table] = csv.read_export(spark, csv_root, table)
        except MissingTablesError:
            tables[table] = None
    validation.raise_on_errors(tables)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def staged_inputs(spark: SparkSession, inp: Inputs, run: Run) -> ReportInputs:
    """Materialise the shared intermediates of the reports in the run's staging folder."""
    return ReportInputs(
        metrics=_stage(spark, inp.metrics, run.path_for("_staging", "product_metrics")),
        orders=_stage(spark, inp.orders, run.path_for("_staging", "clean_orders")),
        baskets=_stage(spark, inp.baskets, run.path_for("_staging", "basket_sizes")),
        aisles=inp.aisles,
        departments=inp.departments,
    )


def _write_small(df: DataFrame, path: str) -> None:
    """Write a small, ordered output as one Parquet file, keeping its row order."""
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def _counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_report_job(
    spark: SparkSession, raw_root: str, results_root: str, min_support: int = reports.MIN_SUPPORT
) -> DataFrame:
    """Validate, clean and write the nine reports and five charts; publish them as one run.

    Returns one row per written output with its row count, read back from
    the written files.
    """
    _gate(spark, raw_root)
    run = Run(spark, results_root)
    src = staged_inputs(spark, Inputs(spark, raw_root), run)
    outputs = {**report_tables(src, min_support), **chart_tables(src, min_support)}
    paths = {name: run.path_for(name) for name in outputs}
    for name, df in outputs.items():
        _write_small(df, paths[name])
    run.commit()
    return _counts({name: spark.read.parquet(path) for name, path in paths.items()}, "output_name")


def read_report(spark: SparkSession, results_root: str, name: str) -> DataFrame:
    """One output of the latest published run of the report job."""
    return spark.read.parquet(latest_path(spark, results_root, name))


# Where each report's columns go in the combined listing: id, name, count and mean.
_LISTED = {
    "top_products": ("product_id", "product_name", "product_order_count", None),
    "reorder_analysis": ("product_id", "product_name", "product_order_count", "reorder_rate"),
    "top_departments": ("department_id", "department", "department_order_count", None),
    "top_aisles": ("aisle_id", "aisle", "aisle_order_count", None),
    "orders_by_hour": ("order_hour_of_day", None, "order_count", None),
    "orders_by_day": ("order_dow", None, "order_count", None),
    "average_days_between_orders": (None, None, None, "average_days_between_orders"),
    "basket_size_analysis": (None, None, None, "average_products_per_order"),
    "basket_by_day": ("order_dow", None, None, "average_products_per_order"),
}


def report_export(
    spark: SparkSession, csv_root: str, results_root: str, min_support: int = reports.MIN_SUPPORT
) -> DataFrame:
    """From the shop's six CSV files to the nine reports, published as one run.

    All files and columns are checked before anything is written.  Returns
    every row of every report, read back: report, position (from 1), id, name,
    item_count and mean_value; what a report lacks is NULL.
    """
    _gate_export(spark, csv_root)
    run = Run(spark, results_root)
    src = staged_inputs(spark, Inputs(spark, csv_root, csv.read_export), run)
    for name, df in report_tables(src, min_support).items():
        _write_small(df, run.path_for(name))
    run.commit()
    return _listing(spark, run)


def _listing(spark: SparkSession, run: Run) -> DataFrame:
    """Every row of the nine reports of a run under common columns."""
    out = None
    for name, columns in _LISTED.items():
        id_, label, count, mean = (F.lit(None) if c is None else F.col(c) for c in columns)
        # Each report is one file, so a row's place in the file is its place in the report.
        listed = spark.read.parquet(run.path_for(name)).select(
            F.lit(name).alias("report"), (F.col("_metadata.row_index") + 1).cast("int").alias("position"),
            id_.cast("bigint").alias("id"), label.cast("string").alias("name"),
            count.cast("bigint").alias("item_count"), mean.cast("double").alias("mean_value"))
        out = listed if out is None else out.unionByName(listed)
    return out


def report_changes(
    spark: SparkSession, raw_root: str, results_root: str, cutoff: dt.datetime = dt.datetime(2026, 10, 1),
    min_support: int = reports.MIN_SUPPORT,
) -> DataFrame:
    """Which figures of the nine reports are new, gone or different since ``cutoff``.

    Publishes the reports over the orders and lines that landed before
    ``cutoff`` and then those over all of them.  Of several valid copies of an
    order the latest landed counts, so a correction shows as a change.  Rows
    match by report and id; means that differ by rounding only are equal.
    """
    _gate(spark, raw_root)
    sides = []
    for side, landed in (("old", F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), ("new", F.lit(True))):
        def read(spark: SparkSession, root: str, table: str, landed: Column = landed) -> DataFrame:
            rows = read_table(spark, root, table)
            return rows.where(landed) if "loaded_at" in rows.columns else rows
        inp = Inputs(spark, raw_root, read)
        inp.orders = latest_orders(inp.raw_orders)
        run = Run(spark, results_root)
        for name, df in report_tables(staged_inputs(spark, inp, run), min_support).items():
            _write_small(df, run.path_for(name))
        run.commit()
        figures = ("position", "item_count", "mean_value")
        sides.append(_listing(spark, run).select("report", "id", *[F.col(c).alias(f"{side}_{c}") for c in figures]))
    old, new = (df.alias(side) for df, side in zip(sides, ("old", "new")))
    both = old.join(new, (F.col("old.report") == F.col("new.report")) & F.col("old.id").eqNullSafe(F.col("new.id")), "full")
    old_mean, new_mean = F.col("old_mean_value"), F.col("new_mean_value")
    same_mean = old_mean.eqNullSafe(new_mean) | F.coalesce(
        F.abs(old_mean - new_mean) < 1e-9 * F.greatest(F.abs(old_mean), F.abs(new_mean)), F.lit(False))
    same = F.col("old_position").eqNullSafe(F.col("new_position")) & F.col("old_item_count").eqNullSafe(
        F.col("new_item_count")) & same_mean
    change = F.when(F.col("old.report").isNull(), "added").when(F.col("new.report").isNull(), "removed").when(~same, "changed")
    return both.select(
        F.coalesce("old.report", "new.report").alias("report"), F.coalesce("old.id", "new.id").alias("id"), change.alias("change"),
        "old_position", "new_position", "old_item_count", "new_item_count", "old_mean_value", "new_mean_value",
    ).where("change IS NOT NULL")


def export_reports_csv(
    spark: SparkSession, raw_root: str, out_root: str, min_support: int = reports.MIN_SUPPORT
) -> DataFrame:
    """Write the nine reports as headed CSV in a new published run; return top_products read back.

    Each report is read back under its own schema; the ranking is restored by
    sorting on its rank keys, since a folder of files has no row order.
    """
    _gate(spark, raw_root)
    run = Run(spark, out_root)
    tables = report_tables(staged_inputs(spark, Inputs(spark, raw_root), run), min_support)
    for name, df in tables.items():
        csv.write_csv(df, run.path_for(name), single_file=True)
    run.commit()
    back = {name: csv.read_csv_result(spark, run.path_for(name), df.schema) for name, df in tables.items()}
    for name, df in tables.items():
        written, read = df.count(), back[name].count()
        if written != read:
            raise RuntimeError(f"{name}: {written} rows were written but {read} read back")
    return back["top_products"].orderBy(F.desc("product_order_count"), F.asc("product_id"))


def lake_zone_refresh(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """Copy raw inputs to 'raw', clean tables to 'processed', reports to 'results'; publish.

    Only files that landed since the last refresh are copied, and only their
    order lines are cleaned; earlier copies stay part of the new run.  If a
    file changed or vanished, its table is copied whole again.  Every table is
    Parquet.  Returns (zone, table_name, row_count) as read back from the zones.
    """
    _gate(spark, raw_root)
    run = Run(spark, lake_root)
    raw, lines = {}, []
    for table, landed in take_in(run, raw_root, schemas.RAW_TABLES).items():
        if landed.rows is not None:
            landed.rows.write.mode("errorifexists").parquet(run.path_for("raw", table))
        schema = try_read_table(spark, raw_root, table).schema
        raw[table] = spark.read.schema(schema).parquet(*part_paths(run, landed.parts, "raw", table))
        if table in (schemas.LINES_PRIOR, schemas.LINES_TRAIN):
            # Lines are cleaned one by one, so those of earlier parts need no second look.
            if landed.rows is not None:
                copied = spark.read.schema(schema).parquet(run.path_for("raw", table))
                cleaning.valid_lines(copied).write.mode("errorifexists").parquet(
                    run.path_for("processed", "clean_order_lines", table))
            lines += part_paths(run, landed.parts, "processed", "clean_order_lines", table)
    # Everything else starts from the raw zone, so all zones show the same state of the inputs.
    inp = Inputs(spark, raw_root, lambda _spark, _root, table: raw[table])
    clean = {
        "clean_orders": inp.orders,
        "clean_products": inp.products,
        "clean_aisles": inp.aisles,
        "clean_departments": inp.departments,
    }
    processed = {name: _stage(spark, df, run.path_for("processed", name)) for name, df in clean.items()}
    processed["clean_order_lines"] = spark.read.schema(inp.lines.schema).parquet(*lines)
    # Reports read the processed zone, so the raw tables are cleaned only once.
    src = ReportInputs(
        metrics=_stage(spark, demand.product_metrics(
            demand.product_demand(processed["clean_order_lines"]), processed["clean_products"],
        ), run.path_for("_staging", "product_metrics")),
        orders=processed["clean_orders"],
        baskets=_stage(spark, demand.basket_sizes(processed["clean_order_lines"]), run.path_for("_staging", "basket_sizes")),
        aisles=processed["clean_aisles"],
        departments=processed["clean_departments"],
    )
    results = {}
    for name, df in report_tables(src).items():
        _write_small(df, run.path_for("results", name))
        results[name] = spark.read.parquet(run.path_for("results", name))
    run.commit()
    zones = [("raw", raw), ("processed", processed), ("results", results)]
    parts = [_counts(tables, "table_name").select(F.lit(z).alias("zone"), "table_name", "row_count")
             for z, tables in zones]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_report_tables(spark: SparkSession, raw_root: str, database: str, location: str) -> DataFrame:
    """Save the nine reports as tables of ``database``; return their row counts read by SQL."""
    _gate(spark, raw_root)
    catalog.ensure_database(spark, database, location)
    src = staged_inputs(spark, Inputs(spark, raw_root), Run(spark, location))
    return catalog.publish_tables(spark, report_tables(src), database, location)


def quarantine_rejected_rows(spark: SparkSession, raw_root: str, quarantine_root: str) -> DataFrame:
    """Write every raw row that cleaning drops, with its first failed rule, as a published run.

    Returns the quarantine table as read back.
    """
    inp = Inputs(spark, raw_root)
    rejected = integrity.rejected_rows(inp.raw_orders, inp.raw_lines_prior, inp.raw_lines_train, inp.raw_products)
    run = Run(spark, quarantine_root)
    rejected.write.mode("errorifexists").partitionBy("table_name").parquet(run.path_for("rejected_rows"))
    run.commit()
    # Clean input leaves no files to infer a schema from.
    stored = spark.read.schema(rejected.schema).parquet(latest_path(spark, quarantine_root, "rejected_rows"))
    return stored.select("table_name", "order_id", "product_id", "reason")


# Jobs over a table location, with outputs under the session's shared work folder.

def run_report_job_at(spark: SparkSession, root: str) -> DataFrame:
    """The report job over ``root``, publishing under the work folder's report area."""
    return run_report_job(spark, root, f"{work_root(spark)}/report_job")


def report_changes_at(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the reports over ``root`` since the default cutoff."""
    return report_changes(spark, root, f"{work_root(spark)}/report_changes")


def export_reports_csv_at(spark: SparkSession, root: str) -> DataFrame:
    """CSV export of the reports over ``root`` under the work folder."""
    return export_reports_csv(spark, root, f"{work_root(spark)}/report_csv")


def lake_zone_refresh_at(spark: SparkSession, root: str) -> DataFrame:
    """Lake refresh over ``root`` under the work folder."""
    return lake_zone_refresh(spark, root, f"{work_root(spark)}/lake")


def publish_report_tables_at(spark: SparkSession, root: str) -> DataFrame:
    """Report tables over ``root`` in the database ``grocery_reports``."""
    return publish_report_tables(spark, root, "grocery_reports", f"{work_root(spark)}/warehouse/grocery_reports.db")


def quarantine_rejected_rows_at(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the rows cleaning drops from the tables under ``root``."""
    return quarantine_rejected_rows(spark, root, f"{work_root(spark)}/quarantine")
