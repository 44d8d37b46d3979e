"""Line-first cleaning: counts against a plain count, and the verdicts of each rule."""

import re
import textwrap
from collections import Counter

from cartwise.llm.line_quality import judge, judged_documents, judged_lines, line_passes
from tests.llm.corpus import ODD_ROWS, documents, words


def counted(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count():
    texts = [r[1] or "" for r in ODD_ROWS if r[0] != 6]
    texts += ["a b c a b c d", "x y\nx y\n\nx y z", "a\x1cb \x85 c d # $ |", words(1, 50) + "\n" + words(1, 50)]
    for text in texts:
        assert judge(text)[:5] == counted(text)


def test_rules_fail_menus_notices_and_shouting_but_not_prose():
    prose = "The committee met on Monday and agreed on a plan for the coming year."
    assert line_passes(prose, len(prose.split()))
    for line in ("Home | News | Sport | Weather | Contact", "Read more", "© 2020 All rights reserved.",
                 "BUY!! NOW!! CHEAP!! OFFERS!!", "one### two$$$ three*** four%%%", " ".join(["word"] * 30)):
        assert not line_passes(line, len(line.split()))


def test_prose_stays_however_it_is_wrapped_and_in_any_script():
    # Sentences made up for the test.
    english = ("Although the harbour had been closed since the storm and nobody in the town expected it to open before spring "
               "the council sent for an engineer who measured every wall and wrote a report of forty pages. ") * 4
    hindi = "नदी के किनारे बसे इस गाँव के लोग हर साल बारिश से पहले अपने घरों की छत ठीक करते हैं।"
    arabic = "هل يعرف سكان القرية القديمة متى يعود الصيادون من البحر في أيام الشتاء الباردة والطويلة جدا؟"
    thai = " ".join(["ชาวบ้าน เดินทาง ไปตลาด"] * 5)
    for width in (60, 80, 120, 10_000):
        wrapped = textwrap.fill(english, width)
        assert all(stays for _, _, stays in judged_lines(wrapped)), width
    for line in (hindi, arabic, thai,
                 "Profit rose 5% to $12 million.", "R&D costs at AT&T fell 3% from $9 to $8.", "Really?? I had no idea.",
                 "The new privacy policy was debated for two days before the council voted against it."):
        assert line_passes(line, len(line.split())), line


def test_long_lines_without_sentences_fail_in_any_paragraph():
    names = " ".join(["label"] * 30)
    text = "\n".join([names] * 10) + "\nOne sentence ends here.\n\n" + names
    assert [stays for _, _, stays in judged_lines(text)] == [False] * 10 + [True, True, False]


def test_failing_lines_go_and_documents_losing_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, words(1, 100) + "\n" + menu, "en", "web", 0), (2, words(2, 60) + "\n" + "\n".join(words(k, 8).replace(" ", " | ") for k in range(20)), "en", "web", 0)]
    found = {r["doc_id"]: r["quality"] for r in judged_documents(documents(spark, rows, ("kept", "quality"))).collect()}
    assert found[1]["kept"] and found[1]["clean_text"] == words(1, 100)
    assert not found[2]["kept"] and not found[2]["base_failed"]


def test_odd_rows_and_an_empty_table(spark):
    judged = judged_documents(documents(spark, ODD_ROWS))
    assert judged.count() == len(ODD_ROWS)
    assert judged.where("text is null or trim(text) = ''").select("quality.base_failed").distinct().collect() == [(True,)]
    assert judged_documents(documents(spark, [])).count() == 0
