"""Structured Streaming jobs over landed orders and order lines.

Each job reads its tables as streams, keeps its state in the checkpoint and
writes to a sink that survives restarts: an append-only file sink (exactly
once with the checkpoint) or a ``SnapshotSink`` for complete results.  Each
job function takes the landed tables' location and an output folder, runs
everything that is available, stops, and returns the final result.

State kept per job:

* ingest and order counts keep every seen valid order id, with no time
  limit, so a late copy is never admitted twice;
* demand keeps one running count per product, hourly volume one per hour;
* the bounded join keeps rows only while the watermark allows a match
  within the one-hour bound, then drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions import rules
from cartwise.operators import cleaning, reports
from cartwise.operators.cleaning import CLEAN_TABLES_SQL
from cartwise.session import new_run_dir, stored
from cartwise.sources.tables import read_table, table_path
from cartwise.streaming.io import SnapshotSink, read_table_stream, run_available

# How far event times of landed rows may run behind the newest one seen and
# still be matched; rows older than that are out of the join's state.
JOIN_LATENESS = "7 days"
# The landing-time bound within which a line joins its order.
JOIN_BOUND = "INTERVAL 1 HOUR"


def _bound():
    return F.expr(JOIN_BOUND)

_ORDER_SCHEMA = schemas.schema_for(schemas.ORDERS, with_landing=True)
_LINE_SCHEMA = schemas.schema_for(schemas.LINES_PRIOR, with_landing=True)


def _orders_stream(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, table_path(root, schemas.ORDERS), _ORDER_SCHEMA, max_files)


def _lines_stream(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    prior = read_table_stream(spark, table_path(root, schemas.LINES_PRIOR), _LINE_SCHEMA, max_files)
    train = read_table_stream(spark, table_path(root, schemas.LINES_TRAIN), _LINE_SCHEMA, max_files)
    return prior.unionByName(train)


def _event_time(col: str):
    """A landing time as an event-time column: watermarks need TIMESTAMP.

    Landing times are UTC wall clock (TIMESTAMP_NTZ).  They are turned into
    instants through their microseconds since the epoch, so every value and
    every difference is kept whatever the session time zone.
    """
    return F.timestamp_micros(_micros(col))


def _micros(col: str):
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(col))


def _valid_orders(stream: DataFrame) -> DataFrame:
    return stream.where(rules.valid_order()).select(*cleaning.ORDER_COLUMNS)


def stream_clean_orders(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append each valid order id once to the processed orders table; return the table."""
    deduped = _valid_orders(_orders_stream(spark, root, max_files)).dropDuplicates(["order_id"])
    writer = deduped.writeStream.format("parquet").outputMode("append").option("path", f"{out}/table")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.schema(_ORDER_SCHEMA).parquet(f"{out}/table")


def stream_orders_by_hour(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running count of valid orders per hour, each order id counted once."""
    deduped = _valid_orders(_orders_stream(spark, root, max_files)).dropDuplicates(["order_id"])
    counts = deduped.groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("order_count"))
    sink = SnapshotSink(spark, f"{out}/results")
    run_available(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{out}/checkpoint")
    return sink.latest("order_hour_of_day int, order_count bigint").orderBy("order_hour_of_day")


def _running_demand(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    lines = _lines_stream(spark, root, max_files).where(rules.valid_line())
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_order_count"),
        F.sum("reordered").cast("bigint").alias("reordered_count"),
    )


def stream_product_demand(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running line count and reorder share per product over both line streams."""
    sink = SnapshotSink(spark, f"{out}/results")
    writer = _running_demand(spark, root, max_files).writeStream.outputMode("complete").foreachBatch(sink)
    run_available(writer, f"{out}/checkpoint")
    state = sink.latest("product_id bigint, product_order_count bigint, reordered_count bigint")
    return state.select(
        "product_id", "product_order_count",
        (F.col("reordered_count") / F.col("product_order_count")).alias("reorder_rate"),
    )


def stream_top_products(
    spark: SparkSession, root: str, out: str, k: int = reports.TOP_K, max_files: int | None = None
) -> DataFrame:
    """The k best sellers, refreshed after every micro-batch from running counts.

    The catalogue is a static table; each refresh joins only the k leading
    products to it.
    """
    products = cleaning.clean_products(read_table(spark, root, schemas.PRODUCTS))
    sink = SnapshotSink(spark, f"{out}/results")

    def refresh(counts: DataFrame, batch_id: int) -> None:
        top = counts.orderBy(F.desc("product_order_count"), F.asc("product_id")).limit(k)
        ranked = top.join(products.select("product_id", "product_name"), "product_id", "left")
        sink(ranked.select("product_id", "product_name", "product_order_count"), batch_id)

    writer = _running_demand(spark, root, max_files).writeStream.outputMode("complete").foreachBatch(refresh)
    run_available(writer, f"{out}/checkpoint")
    latest = sink.latest("product_id bigint, product_name string, product_order_count bigint")
    return latest.orderBy(F.desc("product_order_count"), F.asc("product_id"))


def stream_hourly_line_volume(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Valid lines and reordered lines per one-hour tumbling window of landing time.

    No lateness limit: every line counts in its window however late it
    lands, so the per-window counts are kept for the life of the query.
    """
    lines = _lines_stream(spark, root, max_files).where(rules.valid_line())
    volume = lines.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reordered") == 1).alias("reordered_count"),
    ).select(F.col("w.start").alias("window_start"), "line_count", "reordered_count")
    sink = SnapshotSink(spark, f"{out}/results")
    run_available(volume.writeStream.outputMode("complete").foreachBatch(sink), f"{out}/checkpoint")
    return sink.latest("window_start timestamp_ntz, line_count bigint, reordered_count bigint").orderBy(
        "window_start"
    )


_LATE_COLUMNS = ("order_id", "product_id", "reordered", "loaded_at", "order_loaded_at")
_LATE_SCHEMA = ("order_id bigint, product_id bigint, reordered int, loaded_at timestamp_ntz, "
                "order_loaded_at timestamp_ntz")


def _outside_bound():
    """Whether a line landed more than the bound away from its order; NULL while the order is unknown."""
    return (F.col("loaded_at") > F.col("order_loaded_at") + _bound()) | (
        F.col("loaded_at") < F.col("order_loaded_at") - _bound()
    )


def stream_late_line_quarantine(
    spark: SparkSession, root: str, out: str, max_files: int | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Quarantine valid lines that landed more than an hour from their order's row.

    Every micro-batch of lines is joined to the ids and landing times of the
    clean orders, which a run writes once before it starts.  A line whose order has not landed yet
    is stored with the late ones, without an order time; every later run looks
    for its order again, so a line that came first is found once the order
    lands.  Pass ``orders`` to join an already processed orders table (such as
    the output of ``stream_clean_orders``); by default the raw orders under
    ``root`` are cleaned.
    """
    lines = _lines_stream(spark, root, max_files).where(rules.valid_line())
    known = orders if orders is not None else cleaning.clean_orders(read_table(spark, root, schemas.ORDERS))
    known = stored(known.select("order_id", F.col("loaded_at").alias("order_loaded_at")), f"{out}/orders/{uuid.uuid4().hex[:12]}")
    held = lines.join(known, "order_id", "left").where(F.coalesce(_outside_bound(), F.lit(True)))
    writer = (
        held.select(*_LATE_COLUMNS).writeStream.format("parquet")
        .outputMode("append").option("path", f"{out}/quarantine")
    )
    run_available(writer, f"{out}/checkpoint")
    quarantined = spark.read.schema(_LATE_SCHEMA).parquet(f"{out}/quarantine")
    waited = quarantined.where("order_loaded_at IS NULL").drop("order_loaded_at").join(known, "order_id")
    late = quarantined.where("order_loaded_at IS NOT NULL").unionByName(waited.where(_outside_bound()))
    return late.select(
        *_LATE_COLUMNS,
        F.timestamp_diff("SECOND", F.col("order_loaded_at"), F.col("loaded_at")).alias("delay_seconds"),
    )


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the lines of an order that landed in the same hour, with the last and all of their times."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["line_order_id", "hour"], use_threads=False).aggregate(
            [("landed", "max"), ("landed", "list")])
        yield from table.select(["line_order_id", "landed_max", "landed_list"]).rename_columns(
            ["line_order_id", "last", "landed"]).to_batches()


def _lines_by_hour(lines: DataFrame) -> DataFrame:
    """(line_order_id, line_loaded_at, landed): lines gathered by order and hour before the join keeps them.

    Lines of an order mostly lie together in a file, so the join's state holds
    about one row per order instead of one per line.  Lines that lie apart make
    several rows, which join alike.
    """
    hour = F.col("landed") - F.pmod("landed", F.lit(3_600_000_000))
    times = lines.select(F.col("order_id").alias("line_order_id"), _micros("loaded_at").alias("landed"))
    gathered = times.withColumn("hour", hour).mapInArrow(_gathered, "line_order_id bigint, last bigint, landed array<bigint>")
    return gathered.select("line_order_id", F.timestamp_micros("last").alias("line_loaded_at"), "landed")


def stream_basket_by_day_joined(
    spark: SparkSession, root: str, out: str, lateness: str = JOIN_LATENESS, max_files: int | None = None
) -> DataFrame:
    """Mean joined basket size per day code from a bounded stream-stream join.

    Lines join their order when the landing times lie within one hour of each
    other.  Every table carries its own watermark, and the slowest one rules,
    so the join drops rows once no match within the bound can arrive, and a
    table that is read faster never expires the rows of another.  A row that
    lands later than ``lateness`` allows stops the job with an error.  Lines
    outside the bound go to the quarantine in the same run.  The numbers of
    joined lines per order are appended to a file sink; the per-day mean is a
    batch aggregate over it.
    """
    prior, train = (
        _lines_by_hour(read_table_stream(spark, table_path(root, table), _LINE_SCHEMA, max_files).where(rules.valid_line()))
        .withWatermark("line_loaded_at", lateness)
        for table in (schemas.LINES_PRIOR, schemas.LINES_TRAIN)
    )
    lines = prior.unionByName(train)
    orders = (
        _valid_orders(_orders_stream(spark, root, max_files))
        .select("order_id", "order_dow", _event_time("loaded_at").alias("order_loaded_at"))
        .withWatermark("order_loaded_at", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    earliest, latest = F.col("order_loaded_at") - _bound(), F.col("order_loaded_at") + _bound()
    # The first of the gathered lines landed up to an hour before the last one, whose time the row has.
    joined = lines.join(
        orders,
        (F.col("line_order_id") == F.col("order_id"))
        & (F.col("line_loaded_at") >= earliest)
        & (F.col("line_loaded_at") <= latest + F.expr("INTERVAL 1 HOUR")),
        "inner",
    )
    within = F.filter("landed", lambda t: F.timestamp_micros(t).between(earliest, latest))
    joined = joined.select("order_id", "order_dow", F.size(within).alias("lines")).where("lines > 0")
    writer = joined.writeStream.format("parquet").outputMode("append").option("path", f"{out}/joined")
    run_available(writer, f"{out}/checkpoint", may_drop=False)
    stream_late_line_quarantine(spark, root, f"{out}/late", max_files)
    counts = spark.read.schema("order_id bigint, order_dow int, lines int").parquet(f"{out}/joined")
    per_order = counts.groupBy("order_id", "order_dow").agg(F.sum("lines").alias("size"))
    return (
        per_order.groupBy("order_dow")
        .agg(F.avg("size").cast("double").alias("average_products_per_order"))
        .orderBy("order_dow")
    )


# Jobs over a table location, with outputs in a new folder of the work area.

def stream_clean_orders_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest of the orders under ``root``."""
    return stream_clean_orders(spark, root, new_run_dir(spark, "stream-clean-orders"))


def stream_orders_by_hour_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming orders per hour over the orders under ``root``."""
    return stream_orders_by_hour(spark, root, new_run_dir(spark, "stream-orders-by-hour"))


def stream_product_demand_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming product demand over the lines under ``root``."""
    return stream_product_demand(spark, root, new_run_dir(spark, "stream-product-demand"))


def stream_top_products_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming top products over the lines under ``root``."""
    return stream_top_products(spark, root, new_run_dir(spark, "stream-top-products"))


def stream_hourly_line_volume_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly line volume over the lines under ``root``."""
    return stream_hourly_line_volume(spark, root, new_run_dir(spark, "stream-hourly-volume"))


def stream_late_line_quarantine_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming late-line quarantine over the tables under ``root``."""
    return stream_late_line_quarantine(spark, root, new_run_dir(spark, "stream-late-lines"))


def stream_basket_by_day_joined_at(spark: SparkSession, root: str) -> DataFrame:
    """Streaming bounded join of lines to orders under ``root``."""
    return stream_basket_by_day_joined(spark, root, new_run_dir(spark, "stream-basket-join"))


# Reference SQL (DuckDB) for the final results of the streams that have no
# batch counterpart.
_VALID_LINES_WITH_LANDING = """
  SELECT order_id, product_id, reordered, loaded_at FROM order_products_prior
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0 AND reordered IN (0, 1)
  UNION ALL
  SELECT order_id, product_id, reordered, loaded_at FROM order_products_train
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND add_to_cart_order > 0 AND reordered IN (0, 1)
"""

STREAM_HOURLY_LINE_VOLUME_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_count
FROM (""" + _VALID_LINES_WITH_LANDING + """)
GROUP BY 1 ORDER BY 1
"""

STREAM_LATE_LINE_QUARANTINE_SQL = CLEAN_TABLES_SQL + """
, landed AS (""" + _VALID_LINES_WITH_LANDING + """)
SELECT l.order_id, l.product_id, l.reordered, l.loaded_at, o.loaded_at AS order_loaded_at,
       CAST(trunc((epoch_us(l.loaded_at) - epoch_us(o.loaded_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM landed l JOIN clean_orders o USING (order_id)
WHERE l.loaded_at > o.loaded_at + INTERVAL 1 HOUR OR l.loaded_at < o.loaded_at - INTERVAL 1 HOUR
"""

STREAM_BASKET_BY_DAY_JOINED_SQL = CLEAN_TABLES_SQL + """
, landed AS (""" + _VALID_LINES_WITH_LANDING + """),
joined AS (
  SELECT o.order_id, o.order_dow, count(*) AS size
  FROM landed l JOIN clean_orders o
    ON l.order_id = o.order_id
   AND l.loaded_at BETWEEN o.loaded_at - INTERVAL 1 HOUR AND o.loaded_at + INTERVAL 1 HOUR
  GROUP BY o.order_id, o.order_dow)
SELECT order_dow, avg(CAST(size AS DOUBLE)) AS average_products_per_order
FROM joined GROUP BY order_dow ORDER BY order_dow
"""
