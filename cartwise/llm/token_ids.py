"""Token ids of whole texts, for the kinds of vocabulary that corpora are prepared with."""

from __future__ import annotations

import functools
import json
import os
import re
import string

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

ID = np.dtype("<u4")

# How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer white space is split off first: the pattern's search would run out of stack on it.
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")

# A word with the spaces or the line break before it.
_SPACED_WORD = re.compile(r" +[^ \n]*|\n[^ \n]*")

# Letters whose lower case and composed form do not depend on their neighbours.
_PLAIN_LETTERS = re.compile("[ A-Za-zÀ-ÖØ-öø-įı-ňŊ-žЀ-џ]*")

# Words kept in each of two generations, at about 200 bytes a word.
_CACHED_WORDS = 1_000_000
_JOINED = 200


def _byte_values() -> dict[str, int]:
    """Vocabulary files write every byte as a visible character: itself where it has one, else the next from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelIds:
    """Encodes texts with a byte-level tokenizer file into little-endian 32-bit ids.

    The ids are those that the tokenizers library gives; tiktoken computes them
    from the same file several times faster.  Control strings inside a text,
    such as an end-of-text marker, are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte = _byte_values()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if all(c in byte for c in piece)}
        ranks = {piece: i for piece, i in ranks.items() if piece != b"<|endoftext|>"}
        self._ranks = ranks
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        return {i: piece for piece, i in self._ranks.items()}

    @functools.cached_property
    def _spaces(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of a little-endian uint32 array."""
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The last blank before a word belongs to what follows.
            end = space.end() - (space.end() < len(text))
            parts += [self._encoding.encode_to_numpy(text[at:space.start()], disallowed_special=()),
                      self._spaces.encode_to_numpy(text[space.start():end], disallowed_special=())]
            at = end
        parts.append(self._encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(parts).astype(ID)


class PieceIds:
    """Encodes texts with a sentencepiece model, which puts a space before each text.

    ``pieces`` holds the bytes that each id stands for.  Control strings inside
    a text are ordinary text.  No piece holds a space after another character
    or a line break, so a text's ids are those of its words put together, and
    each distinct word is encoded once per Python worker.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.pieces = {i: bytes([int(name[1:-1], 16)]) if self._model.is_byte(i) else name.replace("\u2581", " ").encode()
                       for i, name in names}
        self._space = self._model.piece_to_id("\u2581")
        self._cache: dict[str, bytes | None] = {}

    def encode_exactly(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text, as the bytes of a little-endian uint32 array; None if they do not give back its bytes."""
        words = [_SPACED_WORD.findall(f" {text}") for text in texts]
        self._learn(set().union(*words))
        found = []
        for text, own in zip(texts, words):
            ids = [self._cache[word] for word in own]
            found.append(self._whole(f" {text}", self._model.encode(text)) if None in ids else b"".join(ids))
        return found

    def _whole(self, text: str, ids: list[int]) -> bytes | None:
        return np.array(ids, ID).tobytes() if b"".join(map(self.pieces.__getitem__, ids)) == text.encode() else None

    def _learn(self, words: set[str]) -> None:
        if len(self._cache) > _CACHED_WORDS:
            self._cache = {}
        new = list(words.difference(self._cache))
        # The model adds the first space itself, also before a line break, where it does not belong.
        for word, ids in zip(new, self._model.encode([w.removeprefix(" ") for w in new], num_threads=1)):
            self._cache[word] = self._whole(word, [self._space] if word == " " else ids[1:] if word[0] == "\n" else ids)


class WordLevelIds:
    """Encodes texts with a tokenizer file that marks word ends and drops white space.

    A corpus repeats its words, so each distinct word is encoded once per Python
    worker and a text's ids are the ids of its words put together.  Control
    strings inside a text are ordinary text.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; more threads in each would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._cache: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {"": b""}
        pieces = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self._ends_word[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self._letters, self._ids = _word_encoding(self._tokenizer.get_vocab(with_added_tokens=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of a little-endian uint32 array."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*words))
        known = self._cache.__getitem__
        return [b"".join(map(known, own)) for own in words]

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Bring ``words`` into the cache; a full cache gives way to a new one that takes back what is in use."""
        if len(self._cache) > _CACHED_WORDS:
            self._older, self._cache = self._cache, {"": b""}
        cache, older = self._cache, self._older
        # Given the dict itself, not its keys, this looks up each word; else it would walk through the cache.
        missing = words.difference(cache)
        if older:
            cache.update((w, older[w]) for w in missing if w in older)
        stems = {w: w.rstrip(string.punctuation) for w in missing if w not in cache}
        if older:
            cache.update((s, older[s]) for s in stems.values() if s in older)
        plain = list({s for s in stems.values() if s not in cache and _is_word(s)})
        for k in range(0, len(plain), _JOINED):
            self._learn_joined(plain[k:k + _JOINED])
        others = [word for word, stem in stems.items() if word not in cache and not _is_word(stem)]
        found = self._tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else []
        cache.update((word, np.array(one.ids, ID).tobytes()) for word, one in zip(others, found))
        for word, stem in stems.items():
            if word not in cache:
                # Punctuation after letters is a word of its own.
                tail = word[len(stem):]
                if tail not in self._tails:
                    self._tails[tail] = self._whole(tail)
                cache[word] = cache[stem] + self._tails[tail]

    def _learn_joined(self, words: list[str]) -> None:
        """Encode words of letters in one call and cut the ids at the word ends."""
        joined = " ".join(words)
        if _PLAIN_LETTERS.fullmatch(joined):
            ids = self._ids[self._letters.encode_to_numpy(f"{joined.lower()} ", disallowed_special=())]
        else:
            ids = np.array(self._tokenizer.encode(joined, add_special_tokens=False).ids, ID)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            self._cache.update((w, self._whole(w)) for w in words)
            return
        data, bounds = ids.tobytes(), [0, *(ID.itemsize * ends).tolist()]
        self._cache.update((w, data[a:b]) for w, a, b in zip(words, bounds, bounds[1:]))


def _word_encoding(vocabulary: dict[str, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A tiktoken encoding of words that each end with a space, and the vocabulary's id for each of its ids.

    The space stands for the mark of a word's end.  It joins the last byte
    before anything else is merged, so these pairs have the lowest ranks.
    """
    byte, ranks = _byte_values(), {}
    pieces = {p: i for p, i in vocabulary.items() if all(c in byte for c in p.removesuffix("</w>")) and not p.startswith("<|")}
    order = sorted(pieces, key=lambda p: (len(p.removesuffix("</w>")) > 1, not p.endswith("</w>") and len(p) == 1, pieces[p]))
    for rank, piece in enumerate(order):
        stem = piece.removesuffix("</w>")
        ranks[bytes(byte[c] for c in stem) + b" " * (stem != piece)] = rank
    return (tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}),
            np.array([pieces[p] for p in order], ID))


def _is_word(text: str) -> bool:
    """Whether a text is letters only, also in lower case: a few capitals turn into a letter and a mark."""
    return text.isalpha() and (text.isascii() or text.lower().isalpha())


@functools.cache
def shared_token_ids(path: str, spaced: bool) -> ByteLevelIds | WordLevelIds:
    """One encoder per Python worker and file, kept from task to task.

    ``spaced`` says that the file is byte-level, where a word's ids depend on
    the space before it.
    """
    return ByteLevelIds(path) if spaced else WordLevelIds(path)


@functools.cache
def shared_piece_ids(path: str) -> PieceIds:
    """One sentencepiece encoder per Python worker and file."""
    return PieceIds(path)
