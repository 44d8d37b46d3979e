"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """``n`` invented words in sentences and lines."""
    draw = random.Random(seed)
    out = []
    for k in range(n):
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(2, 8)))
        out.append(word + (".\n" if k % 40 == 39 else ". " if k % 9 == 8 else " "))
    return "".join(out).strip() + "."


#: NULLs in every column, blank texts, one word, a repeated row, a repeated id,
#: a very long text and a text of one repeated letter.
ODD_ROWS = [
    (None, None, None, None, None),
    (1, "", "en", "web", 0),
    (2, " \n\t ", None, "web", 4),
    (3, "word", "en", None, 4),
    (4, words(4, 120), "en", "web", None),
    (4, words(4, 120), "en", "web", None),
    (5, words(5, 60), "en", "book", None),
    (5, words(6, 60), "en", "book", None),
    (6, words(7, 30_000), "en", "web", None),
    (7, "a" * 3_000, "en", "web", None),
    (None, words(8, 80), "en", "book", None),
    (8, "émile 日本語 \x00 \x1f <|im_end|> ok then", "fr", "book", None),
]


def documents(spark: SparkSession, rows: list[tuple], clashes: tuple[str, ...] = ()) -> DataFrame:
    """A documents table; ``clashes`` are extra columns with names that operators use themselves."""
    table = spark.createDataFrame([r + ("own",) * len(clashes) for r in rows], SCHEMA + "".join(f", `{c}` string" for c in clashes))
    return table.repartition(3)
