"""Language identification by cross-parsing.

For each language a suffix automaton holds every string that occurs in a
sample of its labelled text.  A new text is parsed greedily into the longest
phrases that each automaton knows.  Text in the automaton's own language needs
few phrases, so the language with the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The sample per language: so many different texts, those of about this length
# first, of which the automaton reads this many bytes at most.  All automata
# together read no more than MODEL_BYTES, whatever the number of languages.
SAMPLE_TEXTS = 60
SAMPLE_TEXT_CHARS = 300
SAMPLE_BYTES = 24_000
MODEL_BYTES = 200_000

UNKNOWN = "und"
# Texts are parsed in stretches of this many bytes, all side by side.
STRETCH = 1024
STRETCHES_TOGETHER = 8192

_LETTER = regex.compile(r"\p{L}")

# Symbols: 0 for all that is no letter, 1-26 for a-z, then the bytes of non-ASCII characters.
_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[[*range(ord("a"), ord("z") + 1)]] = _SYMBOLS[[*range(ord("A"), ord("Z") + 1)]] = range(1, 27)
_SYMBOLS[0x80:0xC0] = range(27, 91)
_SYMBOLS[0xC0:] = 91 + np.arange(64) % 37
_N_SYMBOLS = 128


def symbols(text: str) -> np.ndarray:
    """A text as symbols, with every stretch of non-letters as one 0."""
    found = _SYMBOLS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    return found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]]


def suffix_automaton(sample: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that knows every string within ``sample``.

    Row per state, column per symbol.  An entry holds the next state times two;
    where no transition exists, it is the state after starting a new phrase
    with that symbol, plus one.  The last state follows a symbol that the sample
    lacks: every symbol starts a new phrase there.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        new, state = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            known = following[state][symbol]
            if length[known] == length[state] + 1:
                link[new] = known
            else:
                copy = len(following)
                following.append(dict(following[known]))
                length.append(length[state] + 1)
                link.append(link[known])
                link[known] = link[new] = copy
                while state >= 0 and following[state].get(symbol) == known:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    restart = np.full(_N_SYMBOLS, 2 * len(following) + 1, np.int32)
    for symbol, state in following[0].items():
        restart[symbol] = 2 * state + 1
    table = np.tile(restart, (len(following) + 1, 1))
    for state, own in enumerate(following):
        table[state, list(own)] = [2 * s for s in own.values()]
    return table


class LanguageModel:
    """The automata of all languages in one transition table."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        most = min(SAMPLE_BYTES, MODEL_BYTES // max(len(samples), 1))
        tables = [suffix_automaton(symbols(samples[x])[:most]) for x in self.languages]
        self._roots = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        self._table = np.concatenate([t + 2 * r for t, r in zip(tables, self._roots)]).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per symbol that each text (row) needs in each language (column)."""
        read = [symbols(text) for text in texts]
        lengths = np.array([len(r) for r in read])
        owner = np.repeat(np.arange(len(texts)), -(-lengths // STRETCH))
        stretches = [r[k:k + STRETCH] for r in read for k in range(0, len(r), STRETCH)]
        counts = np.zeros((len(texts), len(self.languages)))
        for k in range(0, len(stretches), STRETCHES_TOGETHER):
            np.add.at(counts, owner[k:k + STRETCHES_TOGETHER], self._parsed(stretches[k:k + STRETCHES_TOGETHER]))
        return counts / lengths[:, None]

    def _parsed(self, stretches: list[np.ndarray]) -> np.ndarray:
        """Phrases of each stretch in each language, one symbol of all stretches at a time."""
        lengths = np.array([len(s) for s in stretches])
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((lengths.max(), len(stretches)), np.int32)
        for column, k in enumerate(order):
            grid[:lengths[k], column] = stretches[k]
        open_ = np.searchsorted(-lengths[order], -np.arange(len(grid)), side="left")
        state = np.repeat(self._roots[:, None], len(stretches), 1)
        count = np.ones(state.shape, np.int32)
        for symbol, n in zip(grid, open_):
            found = self._table[state[:, :n] * _N_SYMBOLS + symbol[:n]]
            count[:, :n] += found & 1
            state[:, :n] = found >> 1
        out = np.empty((len(stretches), len(self.languages)))
        out[order] = count.T
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1.

        The score is the share of phrases that the runner-up needs of both
        together, from 0.5 for a tie.  Texts without a letter are ``und`` with
        score 0.
        """
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [k for k, t in enumerate(texts) if t and _LETTER.search(t)]
        if lettered and self.languages:
            phrases = self.phrases([texts[k] for k in lettered])
            best = phrases.argmin(1)
            sorted_ = np.sort(phrases, 1)
            share = sorted_[:, 1] / sorted_[:, :2].sum(1) if len(self.languages) > 1 else np.ones(len(lettered))
            for k, b, s in zip(lettered, best, share):
                languages[k], scores[k] = self.languages[b], float(s)
        return languages, scores


def learned_languages(labelled: DataFrame) -> LanguageModel:
    """A model from rows of (doc_id, text, lang); rows without a label or text are not used.

    It reads SAMPLE_TEXTS texts per language: those nearest above
    SAMPLE_TEXT_CHARS characters, shorter ones only where too few are left.
    """
    n_chars = F.length("text")
    place = F.struct(n_chars < SAMPLE_TEXT_CHARS, F.abs(n_chars - SAMPLE_TEXT_CHARS), F.xxhash64("text"))
    usable = labelled.where(F.col("lang").isNotNull() & (n_chars > 0)).select("lang", place.alias("place"), "text")
    # Copies of a text share its place and count once.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = usable.select("lang", "place").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)
    rows = (usable.join(F.broadcast(chosen), ["lang", "place"]).dropDuplicates(["lang", "rank"])
            .orderBy("lang", "rank").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({lang: "\n".join(own) for lang, own in texts.items()})


def with_language(spark: SparkSession, documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (replaced if present), predicted from ``text`` alone."""
    model = spark.sparkContext.broadcast(learned_languages(labelled))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.value.predict(texts[k:k + 500].to_pylist()) for k in range(0, len(texts), 500)]
            columns = [pa.array([x for part in found for x in part[k]], t) for k, t in ((0, pa.string()), (1, pa.float64()))]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    return _replaced(documents, F.arrow_udf(predict, "lang string, score double")("text"))


def _replaced(documents: DataFrame, found: Column) -> DataFrame:
    packed = documents.select(F.struct(*documents.columns).alias("row"), found.alias("found"))
    own = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("lang_pred", "score")]
    return packed.select(*own, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
