"""Mixing sources to target weights: targets, closeness, repeats and reruns."""

import random

import pytest
from pyspark.sql import functions as F

from cartwise.llm import source_mix
from cartwise.llm.source_mix import balanced_copies, mixed_documents, moved_chances, source_targets
from tests.llm.corpus import ODD_ROWS, documents, words


def test_targets_follow_the_weights_and_stop_at_the_limit():
    assert source_targets([100, 100, 100], (3, 1, 2)) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    targets = source_targets([10, 1000, 0, 500], (3, 1, 2, 3))
    assert targets[0] == 20 and targets[2] == 0 and sum(targets) == pytest.approx(1.5 * 1510)
    assert source_targets([], ()) == []


def test_chances_settle_and_keep_words_and_count():
    draw = random.Random(1)
    sizes = [draw.randrange(1, 500) for _ in range(400)]
    settled = moved_chances([0.3] * 400, sizes, draw, land=True)
    assert set(settled) == {0.0, 1.0}
    assert sum(s * c for s, c in zip(sizes, settled)) == pytest.approx(0.3 * sum(sizes), abs=5)
    assert sum(settled) == pytest.approx(120, abs=8)
    open_ = moved_chances([0.3] * 400, sizes, random.Random(2), land=False)
    assert sum(0 < c < 1 for c in open_) <= 2
    assert sum(s * c for s, c in zip(sizes, open_)) == pytest.approx(0.3 * sum(sizes))


@pytest.mark.parametrize("block", [20_000, 50])
def test_each_source_comes_near_its_target_and_reruns_agree(spark, monkeypatch, block):
    monkeypatch.setattr(source_mix, "BLOCK", block)
    draw = random.Random(5)
    rows = [(k, draw.choice(["b", "a", "c", "é", None]), draw.randrange(0, 300)) for k in range(1500)]
    units = spark.createDataFrame(rows, "id bigint, source string, size bigint")
    found = balanced_copies(spark, units.repartition(5)).collect()
    assert sorted((r["id"], r["source"] or "", r["size"]) for r in found) == sorted((i, s or "", n) for i, s, n in rows)
    assert {r["copies"] for r in found} <= {0, 1, 2}
    taken = {}
    for r in found:
        words_, _ = taken.get(r["source"], (0, 0))
        taken[r["source"]] = words_ + r["size"] * r["copies"], r["target"]
    assert all(got == pytest.approx(want, abs=20) for got, want in taken.values())
    assert sum(want for _, want in taken.values()) == pytest.approx(1.5 * sum(n for *_, n in rows))
    again = balanced_copies(spark, units.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_documents_come_as_often_as_taken(spark):
    rows = [(100 + k, words(k, 50), "en", "big" if k % 4 else "small", 0) for k in range(60)]
    mixed = mixed_documents(spark, documents(spark, rows + ODD_ROWS, ("id", "copies", "row")))
    assert mixed.columns[-3:] == ["id", "copies", "row"]
    assert mixed.groupBy("doc_id", F.md5("text")).count().agg(F.max("count")).first()[0] <= 4
    assert mixed_documents(spark, documents(spark, [])).count() == 0


def test_many_small_sources_are_settled(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK", 50)
    units = spark.createDataFrame([(k, f"site{k // 2}", 100 + k % 7) for k in range(400)], "id bigint, source string, size bigint")
    found = balanced_copies(spark, units).collect()
    assert sorted(r["id"] for r in found) == list(range(400)) and {r["copies"] for r in found} <= {0, 1, 2}


def test_targets_reach_the_tasks_without_python_workers(spark, monkeypatch):
    made, create = [], type(spark).createDataFrame
    units = spark.createDataFrame([(1, "a", 5), (2, None, 7)], "id bigint, source string, size bigint")
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: made.append(create(*a, **k)) or made[-1])
    assert balanced_copies(spark, units).count() == 2
    plan, = made
    assert "PythonRDD" not in plan._jdf.queryExecution().toRdd().toDebugString()
