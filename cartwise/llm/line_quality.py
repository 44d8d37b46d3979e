"""Cleaning of documents line by line, and rejection of those that lose too much.

Each line is judged: does it read like running text, like a menu, or like
boilerplate that sites repeat on every page?  Only for the ends of sentences
its paragraph counts too, since text may be wrapped anywhere.  Failing lines
go.  A document is rejected when too large a share of its words went with them, or
when plain counts over the whole text show that it is too short or repeats
itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.slices import by_slices, in_small_batches
from cartwise.llm.word_hashes import run_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_RUN = 3
# A document losing more than this share of its words to failing lines is rejected.
MAX_LOST_PERCENT = 30

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"

# Punctuation rule: a line of running text has few symbols, few shouted words
# and, if it is as long as a sentence, a mark that ends one.  A single symbol or
# stacked mark is no sign of anything, nor are symbols as in "$5", "10%" or "R&D".
MAX_SYMBOLS_PER_WORD = 0.1
SYMBOL_IN_USE = re.compile(r"[$#](?=\d)|(?<=\d)%|(?<=\w)&(?=\w)|(?<=\s)[&<>](?=\s)")
MAX_UPPER_SHARE = 0.7
SENTENCE_WORDS = 12
SENTENCE_END = re.compile(r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？]""")
# The marks of other scripts.  Thai and Lao do not mark the ends of sentences, so
# any of their letters will do.
OTHER_END = regex.compile(r"[\p{STerm}--[.!?]]|[\p{Thai}\p{Lao}]", regex.V1)
# In a paragraph with a mark for this many words, a line needs none of its own.
WORDS_PER_SENTENCE = 100
STACKED_MARKS = re.compile(r"[!?]{2,}")

# Navigation rule: menus and breadcrumbs string short entries together.
SEPARATOR = re.compile(r"\s[|>»•·/]\s")
MIN_SEPARATORS = 3
MENU_LINE = re.compile(
    r"^\W*(home|menu|search|log ?in|sign ?(in|up)|register|next|previous|back to top|read more|share|print|contact|about us)\W*$",
    re.IGNORECASE)

# Boilerplate rule: notices that say nothing about the page they stand on.  Prose
# may mention them, so they must make up a good part of their line.
BOILERPLATE = re.compile(
    r"all rights reserved|terms (of|and) (use|service|conditions)|privacy policy|cookie policy|uses? cookies|accept (all )?cookies"
    r"|enable javascript|lorem ipsum|subscribe to our newsletter|(©|\(c\)|copyright) *(\d{4}|©)",
    re.IGNORECASE)
MAX_WORDS_PER_NOTICE = 12
MAX_BOILERPLATE_WORDS = 40

_QUALITY = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "n_lost_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
    "clean_text": pa.string(),
}
_QUALITY_TYPE = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                 "n_lost_words bigint, base_failed boolean, kept boolean, clean_text string")


def line_passes(line: str, n_words: int, in_prose: bool = False) -> bool:
    """Whether a line of ``n_words`` words stays: it breaks none of the three rules.

    ``in_prose`` tells that the paragraph around it has ends of sentences.
    """
    few = max(1, MAX_SYMBOLS_PER_WORD * n_words)
    symbols = sum(map(line.count, SYMBOLS))
    if symbols > few:
        symbols -= len(SYMBOL_IN_USE.findall(line))
    upper = sum(map(str.isupper, line))
    letters = upper + sum(map(str.islower, line))
    punctuated = (
        symbols <= few
        and (n_words < 3 or upper <= MAX_UPPER_SHARE * letters)
        and len(STACKED_MARKS.findall(line)) <= few
        and (n_words < SENTENCE_WORDS or in_prose or SENTENCE_END.search(line) is not None or OTHER_END.search(line) is not None)
    )
    navigation = len(SEPARATOR.findall(line)) >= MIN_SEPARATORS or MENU_LINE.match(line)
    notices = len(BOILERPLATE.findall(line)) if n_words <= MAX_BOILERPLATE_WORDS else 0
    return punctuated and not navigation and (not notices or n_words > MAX_WORDS_PER_NOTICE * notices)


def judged_lines(text: str) -> Iterator[tuple[str, int, bool]]:
    """Each line of a text, its number of words, and whether it stays; blank lines part paragraphs and stay."""
    # Bytes split at ASCII white space only, which is how words are defined.
    lines = ((line, len(line.encode().split())) for line in text.split("\n"))
    for blank, group in groupby(lines, key=lambda line: not line[1]):
        paragraph, in_prose = list(group), None
        for line, n in paragraph:
            stays = blank or line_passes(line, n)
            if not stays and n >= SENTENCE_WORDS and len(paragraph) > 1:
                in_prose = has_sentences(paragraph) if in_prose is None else in_prose
                stays = in_prose and line_passes(line, n, in_prose)
            yield line, n, stays


def has_sentences(paragraph: list[tuple[str, int]]) -> bool:
    """Whether sentences end often enough in a paragraph, given as lines with their numbers of words."""
    ends = sum(1 for line, _ in paragraph for marks in (SENTENCE_END, OTHER_END) for _ in marks.finditer(line))
    return ends * WORDS_PER_SENTENCE >= sum(n for _, n in paragraph)


def repeated_words(data: bytes) -> tuple[int, int]:
    """Words of a text, and how many lie in 3-word runs that the text holds twice or more."""
    words = word_hashes(data)
    runs = run_hashes(words, REPEAT_RUN)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    covered = np.zeros(len(words), bool)
    again = order[np.r_[False, same] | np.r_[same, False]] if len(runs) else order
    for k in range(REPEAT_RUN):
        covered[again + k] = True
    return len(words), int(covered.sum())


def judge(text: str | None) -> tuple:
    """The counts, verdicts and cleaned text of one document, in the order of the result."""
    text = text or ""
    n_words, n_repeat_words = repeated_words(text.encode())
    seen: set[str] = set()
    kept_lines, n_dup_lines, n_lost = [], 0, 0
    for line, own, stays in judged_lines(text):
        if own:
            n_dup_lines += line in seen
            seen.add(line)
        if stays:
            kept_lines.append(line)
        else:
            n_lost += own
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    kept = not base_failed and 100 * n_lost <= MAX_LOST_PERCENT * n_words
    return (n_words, len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            n_dup_lines, n_repeat_words, n_lost, base_failed, kept, "\n".join(kept_lines))


def judged_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with one more column ``quality`` (replaced if present).

    ``quality`` is a struct: counts over the whole text, ``n_lost_words`` in
    failing lines, ``base_failed`` for texts that are too short or repeat
    themselves, ``kept``, and ``clean_text`` without the failing lines.  A NULL
    or empty text has no words, so it fails.  Rows are judged one by one;
    repeated rows get the same verdict.
    """
    # Called nondeterministic so that a filter on the verdict does not judge every text a second time.
    return in_small_batches(documents).withColumn("quality", F.arrow_udf(by_slices(_judged), _QUALITY_TYPE).asNondeterministic()("text"))


def _judged(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(judge(text.as_py()) for text in texts))) or [[]] * len(_QUALITY)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _QUALITY.values())], list(_QUALITY))
