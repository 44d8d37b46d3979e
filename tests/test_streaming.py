"""Streaming jobs: restarts from the checkpoint neither double count nor lose rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwise.errors import LateRowsError
from cartwise.plans import batch
from cartwise.streaming import jobs
from cartwise.streaming.io import run_available
from tests.mini import LINE_SCHEMA, ORDER_SCHEMA, ORDERS, PRIOR, TRAIN, TABLES, write_tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(spark, folder, table, rows, schema):
    """Append rows to a landed table folder as a new file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _land_in_two_waves(spark, raw):
    write_tables(spark, raw, {k: v for k, v in TABLES.items() if k in ("products", "aisles", "departments")})
    _land(spark, raw, "shop_orders", ORDERS[:6], ORDER_SCHEMA)
    _land(spark, raw, "order_products_prior", PRIOR[:7], LINE_SCHEMA)
    _land(spark, raw, "order_products_train", TRAIN[:1], LINE_SCHEMA)


def _second_wave(spark, raw):
    _land(spark, raw, "shop_orders", ORDERS[6:] + ORDERS[:2], ORDER_SCHEMA)
    _land(spark, raw, "order_products_prior", PRIOR[7:], LINE_SCHEMA)
    _land(spark, raw, "order_products_train", TRAIN[1:], LINE_SCHEMA)


def test_ingest_and_counts_survive_a_restart(spark, mini, tmp_dir):
    raw = f"{tmp_dir}/raw"
    _land_in_two_waves(spark, raw)
    outs = {name: f"{tmp_dir}/{name}" for name in ("clean", "hour", "demand", "top", "volume")}
    jobs.stream_clean_orders(spark, raw, outs["clean"])
    jobs.stream_orders_by_hour(spark, raw, outs["hour"])
    jobs.stream_product_demand(spark, raw, outs["demand"])
    jobs.stream_top_products(spark, raw, outs["top"])
    jobs.stream_hourly_line_volume(spark, raw, outs["volume"])
    _second_wave(spark, raw)
    assert _sorted(jobs.stream_clean_orders(spark, raw, outs["clean"])) == _sorted(batch.clean_orders(spark, mini))
    assert _sorted(jobs.stream_orders_by_hour(spark, raw, outs["hour"])) == _sorted(batch.orders_by_hour(spark, mini))
    assert _sorted(jobs.stream_product_demand(spark, raw, outs["demand"])) == _sorted(batch.product_demand(spark, mini))
    top = [tuple(r) for r in jobs.stream_top_products(spark, raw, outs["top"]).collect()]
    assert top == [tuple(r) for r in batch.top_products(spark, mini).collect()]
    volume = {r[0]: (r[1], r[2]) for r in jobs.stream_hourly_line_volume(spark, raw, outs["volume"]).collect()}
    assert sum(v[0] for v in volume.values()) == 12
    assert volume[dt.datetime(2026, 3, 2, 10)] == (1, 1)


def test_many_small_batches_give_the_same_result(spark, mini, tmp_dir):
    raw = f"{tmp_dir}/raw"
    _land_in_two_waves(spark, raw)
    _second_wave(spark, raw)
    got = jobs.stream_product_demand(spark, raw, f"{tmp_dir}/demand", max_files=1)
    assert _sorted(got) == _sorted(batch.product_demand(spark, mini))


def test_late_lines_and_bounded_join(spark, mini, tmp_dir):
    late = _sorted(jobs.stream_late_line_quarantine(spark, mini, f"{tmp_dir}/late"))
    # Order 2 landed at 09:00; its line of product 102 landed at 11:30: 9000 s late.
    # Order 3 landed at 14:00 the next day; its line of 101 landed two hours before it.
    assert [(r[0], r[1], r[5]) for r in late] == [(2, 102, 9000), (3, 101, -5400)]
    by_day = [tuple(r) for r in jobs.stream_basket_by_day_joined(spark, mini, f"{tmp_dir}/joined").collect()]
    # Joined baskets: order 1 (2 lines, day 0), 2 (2 of 3, day 6), 3 (2 of 3, day 0), 4 (2, day 3).
    assert by_day == [(0, 2.0), (3, 2.0), (6, 2.0)]


def test_bounded_join_over_many_batches_matches_one_batch(spark, mini, tmp_dir):
    raw = f"{tmp_dir}/raw"
    _land_in_two_waves(spark, raw)
    _second_wave(spark, raw)
    split = [tuple(r) for r in jobs.stream_basket_by_day_joined(spark, raw, f"{tmp_dir}/split", max_files=1).collect()]
    whole = [tuple(r) for r in jobs.stream_basket_by_day_joined(spark, mini, f"{tmp_dir}/whole").collect()]
    assert split == whole == [(0, 2.0), (3, 2.0), (6, 2.0)]


def test_lines_of_an_order_enter_the_join_as_one_row_per_hour(spark, tmp_dir):
    start = dt.datetime(2026, 3, 1, 9, 50)
    # Lines of order 1 landed from 9:50 to 10:59; its order row at 9:58, so the last one is too late.
    landed = [start + dt.timedelta(minutes=m) for m in (0, 5, 9, 12, 68, 69)]
    lines = spark.createDataFrame([(1, 100 + i, i + 1, 0, t) for i, t in enumerate(landed)], LINE_SCHEMA)
    assert [len(r["landed"]) for r in jobs._lines_by_hour(lines.coalesce(1)).orderBy("line_loaded_at").collect()] == [3, 3]
    raw = f"{tmp_dir}/raw"
    lines.coalesce(1).write.parquet(f"{raw}/order_products_prior.parquet")
    lines.limit(0).write.parquet(f"{raw}/order_products_train.parquet")
    spark.createDataFrame([(1, 10, "prior", 1, 4, 9, None, start + dt.timedelta(minutes=8))], ORDER_SCHEMA).write.parquet(
        f"{raw}/shop_orders.parquet")
    assert [tuple(r) for r in jobs.stream_basket_by_day_joined(spark, raw, f"{tmp_dir}/out").collect()] == [(4, 5.0)]


def test_bounded_join_keeps_a_year_of_lines_read_file_by_file(spark, tmp_dir):
    start = dt.datetime(2026, 1, 1, 12)
    orders = [(k, 1, "prior", k, k % 7, 9, None, start + dt.timedelta(days=k)) for k in range(1, 361)]
    lines = [(k, 100 + n, n, 0, start + dt.timedelta(days=k, minutes=n)) for k in range(1, 361) for n in range(1, k % 3 + 2)]
    for folder, parts in (("split", 6), ("whole", 1)):
        raw = f"{tmp_dir}/{folder}"
        for part in range(parts):
            # Each table lands in time order, but the train file holds the whole year at once.
            _land(spark, raw, "shop_orders", orders[part * 360 // parts:(part + 1) * 360 // parts], ORDER_SCHEMA)
            own = [x for x in lines if (x[0] - 1) * parts // 360 == part]
            _land(spark, raw, "order_products_prior", own, LINE_SCHEMA)
        _land(spark, raw, "order_products_train", [x for x in lines if x[0] % 60 == 0], LINE_SCHEMA)
    split = jobs.stream_basket_by_day_joined(spark, f"{tmp_dir}/split", f"{tmp_dir}/a", max_files=1)
    whole = jobs.stream_basket_by_day_joined(spark, f"{tmp_dir}/whole", f"{tmp_dir}/b")
    assert _sorted(split) == _sorted(whole) and split.count() == 7


def test_a_line_that_lands_before_its_order_is_quarantined_later(spark, tmp_dir):
    raw, out, noon = f"{tmp_dir}/raw", f"{tmp_dir}/late", dt.datetime(2026, 3, 1, 12)
    _land(spark, raw, "shop_orders", [(1, 10, "prior", 1, 0, 0, None, noon)], ORDER_SCHEMA)
    _land(spark, raw, "order_products_prior", [(2, 100, 1, 0, noon), (3, 100, 1, 0, noon)], LINE_SCHEMA)
    _land(spark, raw, "order_products_train", [(1, 100, 1, 0, noon)], LINE_SCHEMA)
    assert jobs.stream_late_line_quarantine(spark, raw, out).count() == 0
    later = [(2, 10, "prior", 2, 0, 0, None, noon + dt.timedelta(hours=3)), (3, 10, "prior", 3, 0, 0, None, noon)]
    _land(spark, raw, "shop_orders", later, ORDER_SCHEMA)
    for _ in range(2):
        found = jobs.stream_late_line_quarantine(spark, raw, out).collect()
        assert [(r["order_id"], r["delay_seconds"]) for r in found] == [(2, -10_800)]


def test_late_rows_of_an_early_batch_raise_an_error(spark, tmp_dir):
    for day in (10, 11, 1, 12, 13):
        spark.createDataFrame([(dt.datetime(2026, 3, day),)], "at timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_dir}/rows")
    rows = spark.readStream.schema("at timestamp").option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/rows")
    counts = rows.withWatermark("at", "1 hour").groupBy("at").count()
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1)
    try:
        # A retry finds nothing new to read and must not pass for a whole result.
        for _ in range(2):
            with pytest.raises(LateRowsError):
                run_available(counts.writeStream.format("noop").outputMode("append"), f"{tmp_dir}/checkpoint", may_drop=False)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
