"""Runs of repeating words against a search that tries every start and period."""

import random

import numpy as np
import pytest

from cartwise.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, periodic_runs, repetition, with_repetition
from tests.llm.corpus import ODD_ROWS, documents, words


def expected(sequence):
    """Every maximal run, from the lengths of matching stretches at each lag."""
    n, found = len(sequence), set()
    for period in range(1, n // MIN_REPEATS + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and sequence[end] == sequence[end + period]:
                end += 1
            length = end - start + period
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                part = sequence[start:start + length]
                if not any(all(part[i] == part[i + q] for i in range(length - q)) for q in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_those_of_a_full_search(seed):
    draw = random.Random(seed)
    letters = draw.choice([1, 2, 3, 9])
    sequence: list[int] = []
    for _ in range(draw.randrange(1, 7)):
        block = [draw.randrange(letters) for _ in range(draw.randrange(1, 24))]
        sequence += (block * draw.randrange(1, 8))[:draw.randrange(1, 160)]
    assert periodic_runs(np.array(sequence)) == expected(sequence)


def test_a_period_whose_parts_all_recur_inside_it():
    a, b, c, v = ([k] * 1 + list(range(10 * k, 10 * k + 6)) for k in range(1, 5))
    sequence = (v + a + v + b + v + c + v + a + v + c + v + b) * 5
    assert periodic_runs(np.array(sequence)) == expected(sequence)
    assert max(period for *_, period in periodic_runs(np.array(sequence))) == 84


def test_repeats_are_left_out():
    assert repetition("x " + "a b " * 5 + "y") == (12, [(1, 10, 2)], "x a b y")
    assert repetition("go go go go go") == (5, [], "go go go go go")
    assert repetition(None) == repetition(" \n") == (0, [], "")


def test_long_texts_of_one_word():
    assert repetition("la " * 300_000) == (300_000, [(0, 300_000, 1)], "la")


def test_odd_rows_and_clashing_columns(spark):
    rows = [*ODD_ROWS, (20, words(1, 30) + " tra la" * 40, "en", "web", 0)]
    found = with_repetition(documents(spark, rows, ("runs", "repetition"))).collect()
    assert len(found) == len(rows)
    for r in found:
        n_words, runs, collapsed = repetition(r["text"])
        assert r["runs"] == "own"
        assert (r["repetition"]["n_words"], r["repetition"]["collapsed"]) == (n_words, collapsed)
        assert [tuple(run) for run in r["repetition"]["runs"]] == runs
    assert with_repetition(documents(spark, [])).count() == 0
