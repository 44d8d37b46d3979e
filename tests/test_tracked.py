"""Stored summaries: each run adds what landed since, and the result equals one run over everything."""

from __future__ import annotations

import datetime as dt

import duckdb

from cartwise.plans import tracked
from cartwise.sources.lake import Run, latest_run
from tests.mini import LINE_SCHEMA, write_mini_tables

MONDAY = dt.datetime(2026, 3, 2)


def _sales(week, product, count):
    """Valid lines of one product, made up, spread over the days of a week."""
    return [(1, product, 1, 0, MONDAY + dt.timedelta(days=7 * week + i % 7, hours=i % 24)) for i in range(count)]


def _land(spark, raw, rows, table="order_products_prior", mode="append"):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{raw}/{table}.parquet")


def test_trends_extend_stored_counts(spark, tmp_dir):
    raw, state = f"{tmp_dir}/raw", f"{tmp_dir}/state"
    write_mini_tables(spark, raw)
    _land(spark, raw, _sales(0, 100, 8) + _sales(3, 101, 2), mode="overwrite")
    _land(spark, raw, [(1, None, 1, 0, MONDAY)], "order_products_train", "overwrite")
    assert tracked.trending_products(spark, raw, state).collect() == []
    # Week 4 is the first to be judged; 999 is not in the catalogue, 100 sells as usual.
    _land(spark, raw, _sales(4, 100, 2) + _sales(4, 101, 3) + _sales(4, 999, 3))
    week4 = [(dt.date(2026, 3, 30), 1, 999, None, 3, 0.0), (dt.date(2026, 3, 30), 2, 101, "Milk, whole", 3, 0.5)]
    assert sorted(map(tuple, tracked.trending_products(spark, raw, state).collect())) == week4
    part = Run(spark, state, latest_run(spark, state)).path_for("summaries", "order_products_prior")
    assert spark.read.parquet(part).count() == 3
    # Week 5 is empty and counts as none for week 6; late lines still join week 4.
    _land(spark, raw, _sales(6, 100, 1) + _sales(4, 101, 1))
    got = sorted(map(tuple, tracked.trending_products(spark, raw, state, k=1).collect()))
    assert got == [(dt.date(2026, 3, 30), 1, 101, "Milk, whole", 4, 0.5), (dt.date(2026, 4, 13), 1, 100, "Apple", 1, 0.5)]
    assert got == sorted(map(tuple, tracked.trending_products(spark, raw, f"{tmp_dir}/once", k=1).collect()))


def test_feed_profile_keeps_earlier_days(spark, tmp_dir):
    raw, state = f"{tmp_dir}/raw", f"{tmp_dir}/state"
    write_mini_tables(spark, raw)
    first = {tuple(r) for r in tracked.daily_feed_profile(spark, raw, state).collect()}
    day = dt.date(2026, 3, 1)
    assert ("shop_orders", day, "user_id", 9, 1, 4) in first
    assert ("order_products_prior", day, "order_id", 8, 0, 4) in first
    _land(spark, raw, [(77, 100, 1, None, dt.datetime(2026, 3, 5)), (78, 100, 1, None, dt.datetime(2026, 3, 5))])
    second = {tuple(r) for r in tracked.daily_feed_profile(spark, raw, state).collect()}
    assert first < second
    added = {r[2]: r[3:] for r in second - first}
    # Orders 1, 2, 4, 6 and 77 were known.
    assert added["order_id"] == (2, 0, 6) and added["reordered"] == (2, 2, 3)


def test_feed_profile_counts_within_five_percent(spark, sf001, tmp_dir):
    con = duckdb.connect()
    got = tracked.daily_feed_profile(spark, sf001, f"{tmp_dir}/state").collect()
    tables = ("shop_orders", "order_products_prior", "order_products_train")
    seen = 0
    for table in tables:
        source = f"read_parquet('{sf001}/{table}.parquet')"
        for (column,) in con.execute(f"SELECT column_name FROM (DESCRIBE SELECT * FROM {source})").fetchall():
            want = con.execute(f"""
                WITH firsts AS (SELECT {column} AS v, min(CAST(loaded_at AS DATE)) AS day FROM {source} WHERE {column} IS NOT NULL GROUP BY 1),
                days AS (SELECT CAST(loaded_at AS DATE) AS day, count(*) AS n, count(*) - count({column}) AS nulls FROM {source} GROUP BY 1)
                SELECT day, n, nulls, (SELECT count(*) FROM firsts f WHERE f.day <= d.day) FROM days d ORDER BY day""").fetchall()
            mine = sorted(tuple(r)[1:2] + tuple(r)[3:] for r in got if (r[0], r[2]) == (table, column))
            assert [r[:3] for r in mine] == [r[:3] for r in want]
            assert all(abs(a[3] - b[3]) <= max(1, 0.05 * b[3]) for a, b in zip(mine, want))
            seen += len(mine)
    assert seen == len(got)
