"""Fingerprints against the plain difference of paragraph sets."""

import random

import numpy as np
import pytest

from cartwise.llm.fingerprints import Sketches, compared_versions, fingerprints, likeness, paragraph_digests
from tests.llm.corpus import ODD_ROWS, documents, words


def test_likeness_equals_the_plain_difference_of_sets():
    draw = random.Random(4)
    texts = [words(k, draw.randrange(1, 900)) for k in range(60)] + ["", " \n", "one", "a b " * 4000]
    other = [t[:len(t) * 2 // 3] + words(500 + k, 50) for k, t in enumerate(texts)]
    a, b = ([paragraph_digests(t) for t in x] for x in (texts, other))
    for x, y, near in zip(a, b, likeness(a, b), strict=True):
        assert len(set(x.tolist())) == len(x)
        assert near == pytest.approx(1 - len(set(x.tolist()) ^ set(y.tolist())) / max(len(x) + len(y), 1))
    assert (likeness(a, a) == 1).all()


def test_two_fingerprints_alone_give_the_differing_digests():
    base = words(1, 400)
    a, b = paragraph_digests(base), paragraph_digests(base.replace(base.split(" ")[200], "edited", 1))
    left, right = (Sketches.named(fingerprints([x])) for x in (a, b))
    left.subtract(right)
    found, whole = left.peel()
    assert whole.all() and found[0] == len(np.setxor1d(a, b)) > 0


def test_rows_with_odd_texts(spark):
    table = documents(spark, ODD_ROWS, ("edited", "versions"))
    found = compared_versions(table, "text", ["edited", "text"]).collect()
    assert len(found) == len(ODD_ROWS)
    for r in found:
        assert r["versions"]["near_text"] == 1 and r["versions"]["fingerprint"] == r["versions"]["text_fingerprint"]
    assert compared_versions(documents(spark, []), "text", ["lang"]).count() == 0
