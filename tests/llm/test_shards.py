"""Shards of equal size that all hold the corpus's mixture."""

import pytest

from cartwise.llm import ranks
from cartwise.llm.shards import interleaved_shards
from tests.llm.corpus import ODD_ROWS, documents


@pytest.mark.parametrize("together", [50_000, 40])
def test_shards_are_even_and_mixed(spark, monkeypatch, together):
    monkeypatch.setattr(ranks, "ROWS_TOGETHER", together)
    sources = ["web"] * 6 + ["book"] * 3 + [None]
    rows = [(k, f"text {k}", "en", sources[k % 10], 0) for k in range(1003)]
    table = documents(spark, rows, ("slice", "place", "row", "shard"))
    found = interleaved_shards(spark, table, shards=24).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1003))
    for shard in range(24):
        own = [r for r in found if r["shard"] == shard]
        assert len(own) in (41, 42) and sorted(r["slot"] for r in own) == list(range(len(own)))
        for source, share in (("web", 0.6), ("book", 0.3), (None, 0.1)):
            assert sum(r["source"] == source for r in own) == pytest.approx(share * len(own), abs=2)
    again = interleaved_shards(spark, table.repartition(7), shards=24).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again} == {(r["doc_id"], r["shard"], r["slot"]) for r in found}


def test_odd_rows_and_an_empty_table(spark):
    found = interleaved_shards(spark, documents(spark, ODD_ROWS), shards=5).collect()
    assert sorted(r["shard"] for r in found) == sorted(k * 5 // len(ODD_ROWS) for k in range(len(ODD_ROWS)))
    assert interleaved_shards(spark, documents(spark, [])).count() == 0
