"""Alignment of two tokenizers against the definition, link by link."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartwise.llm import token_alignment
from cartwise.llm.perfect_hash import PerfectHash
from cartwise.llm.token_alignment import aligned_tokens
from cartwise.llm.token_ids import PieceIds, shared_token_ids
from tests.llm.corpus import ODD_ROWS, documents, words

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = ["a  b", " lead", "trail ", "line\nbreak\t\ttab", "▁ looks like a space", "naïve café 日本語 😀", "a\x00b", "</s> <s> <|endoftext|> <0x41>",
         "don't stop", "x" * 50, "two \n\n  lines \n", "\nfirst", "   ", "the the the", "The quick brown fox jumps over the lazy dog."]


def expected(texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum and the groups as text."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    a_bytes, b_bytes = shared_token_ids(BYTE_LEVEL, spaced=True).pieces, PieceIds(PIECES).pieces
    found = []
    for text in texts:
        data = f" {text}".encode()
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(a_bytes[i] for i in a) != data or b"".join(b_bytes[i] for i in b) != data:
            found.append(([], [], [], []))
            continue
        spans = []
        for ids, table in ((a, a_bytes), (b, b_bytes)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        found.append((a, b, groups, links))
    times = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in times.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), len(groups), len(links), sum(times[p] == most[p[0]] for p in links), sum(times[p] for p in links), ";".join(groups))
            for a, b, groups, links in found]


@pytest.mark.parametrize("together", [2_000_000, 100])
def test_alignment_follows_its_definition(spark, monkeypatch, together):
    monkeypatch.setattr(token_alignment, "PAIRS_TOGETHER", together)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    texts = [r[1] for r in ODD_ROWS if r[0] != 6] + TEXTS + [words(k, 40) for k in range(20)] + [TEXTS[-1]]
    rows = [(k, text, "en", "web", 0) for k, text in enumerate(texts)]
    found = aligned_tokens(spark, documents(spark, rows, ("row", "groups", "a")), BYTE_LEVEL, PIECES).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [tuple(r[c] for c in columns) for r in sorted(found, key=lambda r: r["doc_id"])] == expected(texts)


def test_an_empty_table(spark):
    assert aligned_tokens(spark, documents(spark, []), BYTE_LEVEL, PIECES).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 50_000))
    numbering = PerfectHash(keys)
    assert sorted(numbering.numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbering.numbers(keys[:3] + 1)
    assert len(PerfectHash(keys[:0]).numbers(keys[:0])) == 0
