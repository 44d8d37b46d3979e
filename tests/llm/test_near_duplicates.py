"""Near-duplicate groups against a comparison of all pairs."""

import random

from cartwise.llm.components import connected_components
from cartwise.llm.near_duplicates import near_duplicate_groups, shingles, without_near_duplicates
from tests.llm.corpus import ODD_ROWS, documents, words


def grouped(rows):
    """Smallest reachable doc_id per row, by comparing every pair."""
    sets = [set(shingles(r[1]).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group) if r[0] is not None)


def edited(text, draw, changes):
    parts = text.split(" ")
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = f"new{draw.randrange(10**6)}"
    return " ".join(parts)


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(1)
    rows = list(ODD_ROWS)
    for base in range(12):
        text = words(100 + base, 150)
        rows += [(1000 * (base + 1) - k, edited(text, draw, draw.randrange(0, 9)), "en", "web", 0) for k in range(6)]
    # A crowd of copies that resemble their original more than each other.
    crowd = words(99, 200)
    rows += [(50_000, crowd, "en", "web", 0)] + [(40_000 + k, edited(crowd, draw, 5), "en", "web", 0) for k in range(60)]
    found = near_duplicate_groups(spark, documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None) == grouped(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_pairs_within_a_templated_crowd_are_found(spark):
    # Made-up pages with one long template: 74% alike, which is too little, but some share part of their own words too.
    template, rows = words(500, 300), []
    for k in range(400):
        own = words(1_000 + k, 55)
        if k % 10 == 1:
            own = " ".join(words(1_000 + k - 1, 55).split()[:8] + own.split()[8:])
        rows.append((k, f"{template} {own}", "en", "web", 0))
    expected = grouped(rows)
    assert sum(doc_id != group for doc_id, _, group in expected) == 40
    found = near_duplicate_groups(spark, documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected


def test_case_and_white_space_do_not_count():
    assert (shingles("One  two\tTHREE four five six") == shingles("one two three four five six")).all()
    assert len(shingles("É a b c d")) == 1 and len(shingles(None)) == len(shingles(" \n")) == 0
    assert (shingles("É a b c d") != shingles("é a b c d")).all()


def test_one_document_of_each_group_stays(spark):
    rows = [*ODD_ROWS, (9, words(5, 60).upper(), "en", "web", 0)]
    left = without_near_duplicates(spark, documents(spark, rows, ("kept", "component", "row")))
    assert left.columns[-3:] == ["kept", "component", "row"]
    # The repeated row and the upper-case copy go; rows without words stay.
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 0, 1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert without_near_duplicates(spark, documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(5, 5), (None, 1), (7, 8), (8, 7)]
    found = dict(connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 120)} | {7: 7, 8: 7}
