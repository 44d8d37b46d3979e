"""Removal of repeated passages against a count of every string of that length."""

import random
from collections import Counter

import pytest

from cartwise.llm import repeated_spans
from cartwise.llm.repeated_spans import readable, without_repeats
from cartwise.llm.suffix_order import sorted_within_groups
from tests.llm.corpus import ODD_ROWS, documents

SIZE = repeated_spans.REPEAT_BYTES


def expected(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + SIZE] for d in data for i in range(len(d) - SIZE + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SIZE + 1):
            if times[d[i:i + SIZE]] > 1:
                gone[i:i + SIZE] = b"\1" * SIZE
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


def corpus():
    draw = random.Random(3)

    def some(n):
        return "".join(draw.choice("ab cdeé\n") for _ in range(n))

    passages, texts = [some(n) for n in (230, 900, 200, 199, 150)], []
    for _ in range(80):
        text = some(draw.randrange(0, 300))
        for _ in range(draw.randrange(0, 4)):
            passage = draw.choice(passages)
            text += passage[draw.randrange(0, 20):len(passage) - draw.randrange(0, 30)] + some(draw.randrange(0, 120))
        texts.append(text)
    return [*texts, "ab" * 300, "a" * 199, "a" * 200, texts[5], texts[5]]


@pytest.mark.parametrize("crowd", [2_000, 3])
def test_matches_a_count_of_every_string(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    texts = corpus() + [r[1] for r in ODD_ROWS if r[0] != 6]
    rows = [(k, t, "en", "web", 0) for k, t in enumerate(texts)]
    found = without_repeats(spark, documents(spark, rows, ("kept", "row", "cut"))).collect()
    assert len(found) == len(rows)
    want = expected(texts)
    for r in found:
        assert (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) == want[r["doc_id"]]
        assert r["row"] == r["cut"] == "own"


def test_long_texts_are_taken_in_stretches(monkeypatch):
    text = random.Random(1).randbytes(5_000)
    whole = repeated_spans.anchored_runs(text)
    monkeypatch.setattr(repeated_spans, "STRETCH", 700)
    cut = repeated_spans.anchored_runs(text)
    assert whole["count"].sum() == cut["count"].sum() == len(text) - SIZE + 1
    assert set(whole["anchor"].tolist()) == set(cut["anchor"].tolist())


def test_characters_cut_in_half_are_left_out(spark):
    row = spark.createDataFrame([(b"a\xc3",), (None,)], "kept binary").select(readable("kept").alias("t"))
    assert [r["t"] for r in row.collect()] == ["a", None]


def test_text_is_cut_and_decoded_in_one_step(spark):
    shared = "é" * 150
    table = documents(spark, [(k, f"{k}{shared}{chr(0xE8 + k)}", "en", "web", 0) for k in range(2)] + [(2, None, "en", "web", 0)])
    found = without_repeats(spark, table, as_text=True)
    # "è" and "é" share their first byte, which goes with the passage before it.
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {0: "0", 1: "1", 2: ""}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_an_empty_table(spark):
    assert without_repeats(spark, documents(spark, [])).count() == 0


def test_hash_compared_order_is_the_plain_order():
    import numpy as np
    draw = random.Random(2)
    groups = np.array(sorted(draw.randrange(9) for _ in range(300)))
    strings = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(0, 12))) for _ in groups]
    order, common = sorted_within_groups(strings, groups)
    assert [(groups[k], strings[k]) for k in order] == sorted(zip(groups, strings))
    for k in range(1, len(order)):
        a, b = strings[order[k - 1]], strings[order[k]]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert common[k] == (same if groups[k] == groups[k - 1] else -1)
