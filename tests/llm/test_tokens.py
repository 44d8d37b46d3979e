"""Token ids, their packing into rows, and the grammar store: exact round trips."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm.chat_format import formatted_conversations
from cartwise.llm.grammar_store import END_ID as STORE_END
from cartwise.llm.grammar_store import FIRST_RULE, Decoder, _places, compressed, read_store, write_store
from cartwise.llm.packing import END_ID, ROW_SEGMENTS, ROW_TOKENS, Packer, packed_rows
from cartwise.llm.token_ids import ByteLevelIds, WordLevelIds
from tests.llm.corpus import ODD_ROWS, documents, words

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = [
    "", " ", "a", " a  b ", "x\n\ny z.", "x \n y", "x\n  y", "tab\tb c", "don't stop 's", "é ́a",
    "a <|endoftext|> b <|startoftext|>x", "İstanbul İ a\xa0b c d", "a\x1cb c", "a \x1f b", "Straße, 12% ok... (yes)",
    "日本語 テスト。 ok", "a\x00b c", "ß''ll i'll 've", "1a a1 12 3", "ǅ ﬁ ² x²", "BELLİ. İ! İSTANBUL, ŉ? ẞ.", "emoji 😀 👩‍👩‍👧 ok", "line.\nNext line.\r\nnew",
    " " * 20_000, f"a{' ' * 12_000}b", f"a\n{' ' * 10_000}\nb", f"{chr(10) * 11_000} x",
]


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize(("path", "kind"), [(BYTE_LEVEL, ByteLevelIds), (WORD_LEVEL, WordLevelIds)])
def test_ids_are_those_of_the_tokenizer(path, kind, monkeypatch):
    monkeypatch.setattr("cartwise.llm.token_ids._CACHED_WORDS", 100)
    encoder, texts = kind(path), ODD_TEXTS + [words(k, 80) for k in range(9)]
    for _ in range(2):
        assert encoder.encode(texts) == ids_of(path, texts)


def test_very_long_white_space():
    ids = ByteLevelIds(BYTE_LEVEL).encode([f"a{' ' * 1_000_000}b"])[0]
    assert len(ids) > 4 and ids[-4:] == ByteLevelIds(BYTE_LEVEL).encode([" b"])[0]


def test_rows_hold_every_id_once_and_little_padding(spark):
    rows = [(100 + k, words(k, 20 + 37 * k % 900), "en", "web", 0) for k in range(150)] + ODD_ROWS
    table = documents(spark, rows, ("row", "offset", "ids")).coalesce(1)
    pieces = packed_rows(table, BYTE_LEVEL).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], bytes(p["ids"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    whole = [ids + np.array([END_ID], "<u4").tobytes() for ids in ids_of(BYTE_LEVEL, [r[1] or "" for r in rows])]
    want = {}
    for r, ids in zip(rows, whole):
        want[r[0], len(ids) // 4] = want.get((r[0], len(ids) // 4), 0) + len(ids)
    assert {k: sum(len(d) for _, d in v) for k, v in by_document.items()} == want
    for r, ids in zip(rows, whole):
        if r[0] and r[0] >= 100:
            assert b"".join(d for _, d in sorted(by_document[r[0], len(ids) // 4])) == ids
    for own in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= ROW_TOKENS and len(own) <= ROW_SEGMENTS
    assert sum(len(p["ids"]) // 4 for p in pieces) > 0.98 * ROW_TOKENS * len(by_sequence)


def test_rows_respect_all_three_limits():
    packer = Packer((100, 4, 50))
    packer.add([(k, 0, 10 + 7 * k % 90, k % 3 / 2) for k in range(200)])
    loss, placed = {k: k % 3 / 2 for k in range(200)}, 0
    while len(packer):
        row = packer.next_row()
        assert 0 < len(row) <= 4 and sum(n for *_, n in row) <= 100
        assert sum(n * loss[k] for k, _, n in row) <= 50
        placed += sum(n for *_, n in row)
    assert placed == sum(10 + 7 * k % 90 for k in range(200))


def test_chats_are_packed_with_their_loss_mask(spark):
    # Chat turns made up for the test: short questions, answers up to several rows long.
    turns = [(c, t, "assistant" if t % 2 else "user", words(c + t, 300 if (c, t) == (3, 1) else 5 + 9 * c * t % 70)) for c in range(40) for t in range(4)]
    records = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").select(
        "conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = formatted_conversations(records).select(F.col("conv_id").alias("doc_id"), F.col("chat").alias("text"), "loss")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", [(0, 4)]), (-3, "no mask", None), (-4, "past the end", [(5, 99)])], chats.schema)
    pieces = packed_rows(chats.union(odd).coalesce(1), BYTE_LEVEL, (256, 5, 90), "loss").collect()
    rows, learned, n_ids = {}, {}, {}
    names = ByteLevelIds(BYTE_LEVEL).pieces
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids, loss = np.frombuffer(p["ids"], "<u4"), np.frombuffer(p["loss"], np.uint8)
        rows.setdefault(p["sequence_id"], []).append((len(ids), 1, int(loss.sum())))
        learned[p["doc_id"]] = learned.get(p["doc_id"], b"") + b"".join(names[i] for i in ids[loss == 1] if i != END_ID)
        n_ids[p["doc_id"], p["doc_tokens"]] = n_ids.get((p["doc_id"], p["doc_tokens"]), 0) + len(ids)
    assert all(total == n for (_, total), n in n_ids.items()) and len(n_ids) == 44
    assert (np.array([np.sum(r, axis=0) for r in rows.values()]) <= (256, 5, 90)).all()
    for c in range(40):
        assert learned[c].decode() == "".join(text for conv, t, _, text in turns if conv == c and t % 2)
    assert [learned[k] for k in (-1, -2, -3, -4)] == [b"", b"", b"", b"the end"]


def test_grammar_gives_back_every_id():
    draw = np.random.default_rng(0)
    repeated = draw.zipf(1.4, 40_000) % 3000
    for ids in (np.r_[repeated, repeated[:9000], np.full(5000, 7), STORE_END], np.array([5]), np.array([STORE_END] * 99), np.zeros(0, int)):
        grammar = compressed(ids.astype("<u4"))
        decoder = Decoder(grammar.rules, grammar.lengths()[FIRST_RULE:].astype("<u4"))
        assert (decoder.ids(grammar.symbols) == ids).all()
        for start, count in ((0, 1), (len(ids) // 2, len(ids) // 3)):
            assert (decoder.ids_from(grammar.symbols, start, count) == ids[start:start + count]).all()
    assert len(compressed(np.tile(repeated[:100] + 2, 50)).symbols) < 500


def test_chosen_pairs_are_found_even_where_slots_are_shared():
    pairs = np.random.default_rng(1).choice(2**24, 30_000, replace=False).astype(np.uint32)
    places = _places(pairs[:20_000], np.r_[pairs, pairs])
    assert places.tolist() == 2 * [*range(20_000), *[20_000] * 10_000]


def test_new_words_of_plain_letters_need_no_slow_encoder(monkeypatch):
    encoder, new = WordLevelIds(WORD_LEVEL), ["Été", "ŽIVOT", "Привет", "ab"]
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encoder.encode(new) == ids_of(WORD_LEVEL, new)


def test_store_keeps_documents_in_order(spark, tmp_dir, monkeypatch):
    rows = [(1000 - k, words(k % 5, 90), "en", "web", 0) for k in range(60)] + ODD_ROWS
    write_store(documents(spark, rows, ("part", "start")), WORD_LEVEL, f"{tmp_dir}/store")
    found = sorted(read_store(spark, f"{tmp_dir}/store").collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    end, start = np.array([STORE_END], "<u4").tobytes(), 0
    for r, row, ids in zip(found, ordered, ids_of(WORD_LEVEL, [r[1] or "" for r in ordered]), strict=True):
        assert (r["doc_id"], r["start"], bytes(r["ids"])) == (row[0], start, ids + end)
        start += len(ids) // 4 + 1


def test_empty_tables(spark, tmp_dir):
    assert packed_rows(documents(spark, []), BYTE_LEVEL).count() == 0
    write_store(documents(spark, []), WORD_LEVEL, f"{tmp_dir}/none")
    assert read_store(spark, f"{tmp_dir}/none").count() == 0
