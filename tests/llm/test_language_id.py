"""Language identification: held-out accuracy on invented languages."""

from cartwise.llm.language_id import UNKNOWN, LanguageModel, suffix_automaton, symbols, with_language
from tests.llm.corpus import ODD_ROWS, documents, words

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éßñijkl"}


def test_phrases_are_the_longest_matches():
    sample = "the cat sat on the mat"
    model = LanguageModel({"en": sample})
    read = "".join(chr(97 + s - 1) if s else " " for s in symbols("the mat sat zz"))
    count, at, known = 0, 0, " " + sample + " "
    while at < len(read):
        length = 1
        while at + length < len(read) and read[at:at + length + 1] in known:
            length += 1
        count, at = count + 1, at + length
    assert model.phrases(["the mat sat zz"])[0, 0] * len(read) == count
    assert len(suffix_automaton(symbols(sample))) <= 2 * len(symbols(sample)) + 1


def test_held_out_texts_are_recognised(spark):
    rows = [(k, words(k, 30 + k % 50 * 40, LETTERS[lang]), lang, "web", 0) for k in range(150) for lang in LETTERS]
    learned = documents(spark, [r for r in rows if r[0] % 4 != 2])
    asked = documents(spark, [r for r in rows if r[0] % 4 == 2] + [r[:2] + (None,) + r[3:] for r in ODD_ROWS], ("score", "found", "row"))
    found = with_language(spark, asked, learned).collect()
    known = [r for r in found if r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.99 * len(known)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if not (r["text"] or "").strip()} == {UNKNOWN}


def test_empty_tables(spark):
    rows = [(1, "some text", "aa", "web", 0)]
    assert with_language(spark, documents(spark, []), documents(spark, rows)).count() == 0
    assert [r["lang_pred"] for r in with_language(spark, documents(spark, rows), documents(spark, [])).collect()] == [UNKNOWN]
    assert [r["lang_pred"] for r in with_language(spark, documents(spark, rows), documents(spark, rows)).collect()] == ["aa"]


def test_texts_without_letters_have_no_language():
    languages, _ = LanguageModel({"aa": "some text"}).predict(["½ ² 3", "Ⅷ ①", "12 _ %", "é"])
    assert languages == [UNKNOWN] * 3 + ["aa"]
