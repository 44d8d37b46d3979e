"""Packing of token sequences into training rows of one length.

Stretches of a whole row's length are cut from long documents.  What is left
of each is packed under three limits at once: tokens, segments (each needs its
own attention mask) and tokens that bear loss.  A row takes the piece whose
needs point most in the direction of the room it has left (the largest dot
product); when nothing fits, a piece is cut to fill the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.slices import in_small_batches
from cartwise.llm.token_ids import ID, ByteLevelIds, shared_token_ids

ROW_TOKENS = 1024
ROW_SEGMENTS = 64
# A row's tokens, segments and loss-bearing tokens at most.
LIMITS = (ROW_TOKENS, ROW_SEGMENTS, ROW_TOKENS)
END_ID = 0
# Pieces a task chooses from; more documents are read as pieces are placed.
CHOICE = 1024
TEXTS_TOGETHER = 500

_PIECE = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, row bigint, offset bigint, loss binary"


class Tokens(NamedTuple):
    """A document's ids, and for each place between them how many of the ids before it bear loss."""

    doc_id: int | None
    ids: bytes
    borne: np.ndarray


class Packer:
    """Fills rows from a pool of pieces; ``limits`` are tokens, segments and loss-bearing tokens.

    A piece is (document, start, tokens, loss): ``loss`` is the share of its
    tokens that bear loss.  Rows come out as lists of (document, start, tokens).
    """

    def __init__(self, limits: tuple[int, int, int] = LIMITS):
        self.limits = np.array(limits, float)
        self._documents: list = []
        self._starts = np.zeros(0, np.int64)
        self._needs = np.zeros((0, 3))

    def __len__(self) -> int:
        return len(self._documents)

    def add(self, pieces: list[tuple]) -> None:
        """Put pieces into the pool; each has at least one token and fits an empty row's tokens."""
        if pieces:
            self._documents += [p[0] for p in pieces]
            self._starts = np.r_[self._starts, [p[1] for p in pieces]]
            self._needs = np.vstack([self._needs, [(p[2], 1, p[2] * p[3]) for p in pieces]])

    def next_row(self) -> list[tuple]:
        """Fill one row from the pool."""
        room, row = self.limits.copy(), []
        free = np.ones(len(self), bool)
        while free.any() and room[0] >= 1 and room[1] >= 1:
            fits = free & (self._needs <= room).all(1)
            worth = self._needs @ (room / self.limits**2)
            if fits.any():
                k = int(np.where(fits, worth, -1).argmax())
                row.append((self._documents[k], int(self._starts[k]), int(self._needs[k, 0])))
                room -= self._needs[k]
                free[k] = False
                continue
            k = int(np.where(free, worth, -1).argmax())
            taken, loss = self._cut(k, room)
            if taken < 1:
                break
            row.append((self._documents[k], int(self._starts[k]), taken))
            room -= (taken, 1, loss)
            self._starts[k] += taken
            self._needs[k] -= (taken, 0, loss)
        self._documents = [d for d, f in zip(self._documents, free) if f]
        self._starts, self._needs = self._starts[free], self._needs[free]
        return row

    def _cut(self, k: int, room: np.ndarray) -> tuple[int, float]:
        """How many tokens of a piece the room can take, and how many of these bear loss: here as many as anywhere in it."""
        loss = self._needs[k, 2] / self._needs[k, 0]
        taken = int(min(room[0], self._needs[k, 0], room[2] / loss if loss else room[0]))
        return taken, taken * loss


class TokenPacker(Packer):
    """Packs pieces of ``Tokens``, whose loss-bearing tokens are known one by one."""

    def _cut(self, k: int, room: np.ndarray) -> tuple[int, float]:
        borne, start = self._documents[k].borne, int(self._starts[k])
        most = int(min(room[0], self._needs[k, 0]))
        taken = int(np.searchsorted(borne[start:start + most + 1], borne[start] + room[2], side="right")) - 1
        return taken, float(borne[start + taken] - borne[start])


def packed_rows(documents: DataFrame, tokenizer: str, limits: tuple[int, int, int] = LIMITS, loss: str | None = None) -> DataFrame:
    """Pieces of the documents of (doc_id, text), each placed in a row of ``limits[0]`` tokens.

    Returns doc_id, ``start`` (ids of the document before the piece), ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    that sequence.  Every document ends with END_ID, so a NULL or empty text is
    one token.  Each task packs the documents it reads: nothing is shuffled,
    and only the last sequence of a task may need padding, unless ``limits`` on
    segments or loss-bearing tokens end a row early.  All three are at least 1.

    All tokens of a plain document bear loss.  For instruction data, ``loss``
    names a column with the stretches (start, length) of characters that do, as
    ``loss_mask`` gives them; none if it is NULL.  No token then crosses the
    border of a stretch, the end id counts with the last character, and a
    further column ``loss`` holds one byte per id: 1 if it bears loss.
    """
    if min(limits) < 1:
        raise ValueError(f"limits {limits} leave no room for a token")
    mask = F.lit(None).cast("array<struct<start: bigint, length: bigint>>") if loss is None else F.col(loss)
    pieces = in_small_batches(documents).select("doc_id", "text", mask.alias("mask")).mapInArrow(
        _packed(tokenizer, limits, loss is not None), _PIECE)
    sequence = F.shiftleft(F.spark_partition_id().cast("bigint"), 33) + F.col("row")
    return pieces.select("doc_id", "start", "ids", "doc_tokens", sequence.alias("sequence_id"), "offset", *["loss"] * (loss is not None))


def plain_tokens(encoder: ByteLevelIds, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
    """The ids of each text with END_ID, all of which bear loss."""
    end = np.array([END_ID], ID).tobytes()
    return [(ids + end, np.arange(len(ids) // ID.itemsize + 2)) for ids in encoder.encode(texts)]


def masked_tokens(encoder: ByteLevelIds, texts: list[str], masks: list[list[dict] | None]) -> list[tuple[bytes, np.ndarray]]:
    """The ids of each text with END_ID, encoded stretch by stretch, and how many before each place bear loss."""
    end, found = np.array([END_ID], ID).tobytes(), []
    for text, mask in zip(texts, masks):
        bears = np.zeros(len(text), bool)
        for stretch in mask or ():
            bears[max(stretch["start"], 0):max(stretch["start"] + stretch["length"], 0)] = True
        cuts = [0, *(np.flatnonzero(bears[1:] != bears[:-1]) + 1).tolist(), len(text)]
        parts = encoder.encode([text[a:b] for a, b in zip(cuts, cuts[1:])]) + [end]
        own = [bool(bears[a]) for a in cuts[:-1]] if text else [False]
        each = np.repeat([*own, own[-1]], [len(p) // ID.itemsize for p in parts])
        found.append((b"".join(parts), np.r_[0, np.cumsum(each)]))
    return found


def _packed(tokenizer: str, limits: tuple[int, int, int], masked: bool):
    row_tokens = limits[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, n_rows = shared_token_ids(tokenizer, spaced=True), TokenPacker(limits), 0

        def placed(rows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal n_rows
            out = []
            for row in rows:
                offset = 0
                for (doc_id, data, borne), start, length in row:
                    piece = data[ID.itemsize * start:ID.itemsize * (start + length)]
                    loss = np.diff(borne[start:start + length + 1]).astype(np.uint8).tobytes() if masked else None
                    out.append((doc_id, start, piece, len(data) // ID.itemsize, n_rows, offset, loss))
                    offset += length
                n_rows += 1
            return _batch(out)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                some = batch.slice(at, TEXTS_TOGETHER)
                texts, whole, rest = [t or "" for t in some["text"].to_pylist()], [], []
                tokens = masked_tokens(encoder, texts, some["mask"].to_pylist()) if masked else plain_tokens(encoder, texts)
                for doc_id, (ids, borne) in zip(some["doc_id"].to_pylist(), tokens):
                    document, length = Tokens(doc_id, ids, borne), len(borne) - 1
                    for k in range(0, length, row_tokens):
                        n = min(row_tokens, length - k)
                        loss = int(borne[k + n] - borne[k])
                        if n == row_tokens and loss <= limits[2]:
                            whole.append([(document, k, n)])
                        else:
                            rest.append((document, k, n, loss / n))
                packer.add(rest)
                yield placed(whole + [packer.next_row() for _ in range(len(packer) - CHOICE) if len(packer) > CHOICE])
        while len(packer):
            yield placed([packer.next_row()])
    return pack


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*pieces)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _PIECE.split(", ")])
