"""The similarity join against a comparison of all pairs."""

import random

import pytest

from cartwise.llm import similarity_join
from cartwise.llm.similarity_join import similar_documents
from tests.llm.corpus import ODD_ROWS, documents, words


def word_sets(text):
    """Distinct five-word runs, from the words themselves; a shorter text is one run."""
    own = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()


def grouped(rows):
    """Smallest reachable doc_id per row, by comparing every pair."""
    sets = [word_sets(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j]:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group) if r[0] is not None)


def edited(text, draw, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = f"new{draw.randrange(10**6)}"
    return " ".join(parts)


def crowds(draw):
    """Copies with few and with many changes, chains of copies, short texts, and pages that share long passages."""
    rows = [*ODD_ROWS, (9, "a b c", "en", "web", 0), (10, "A B\nC", "en", "web", 0), (11, "a b c d", "en", "web", 0)]
    passage = words(77, 60)
    for base in range(4):
        text = words(200 + base, 120)
        rows += [(1_000 * (base + 1) - k, edited(text, draw, draw.randrange(0, 7)), "en", "web", 0) for k in range(40)]
        for k in range(20):
            text = edited(text, draw, 2)
            rows.append((20_000 * (base + 1) - k, text, "en", "web", 0))
    rows += [(100_000 + k, f"{words(600 + k, 20 + k)} {passage}", "en", "web", 0) for k in range(40)]
    return rows


@pytest.mark.parametrize("together", [2**21, 3_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(similarity_join, "TOGETHER", together)
    monkeypatch.setattr(similarity_join, "PIVOTS", 4)
    rows = crowds(random.Random(together))
    found = similar_documents(spark, documents(spark, rows, ("node", "size", "region"))).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None) == grouped(rows)


def test_an_empty_table(spark):
    assert similar_documents(spark, documents(spark, [])).count() == 0
