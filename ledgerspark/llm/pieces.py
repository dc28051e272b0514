"""Tokenize whole batches by encoding every distinct piece of text once.

Tokenizers split a text before they merge characters, so a text can be cut
wherever no token can reach across, and the ids of its pieces put one after
another are the ids of the text. Words repeat, so a worker keeps the ids of
the pieces that it has seen, up to a bounded size."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .batches import spread

MOST_BYTES = 48 << 20  # that a worker's remembered pieces take, by estimate, before it drops those not met lately
PIECE_BYTES = 96  # of a remembered piece besides its text and ids, with its share of the table that finds it
AT_ONCE = 1 << 13  # new pieces encoded in one call; bounds what the tokenizer returns
LONG_PIECE = 256  # bytes; longer pieces hardly repeat and are not remembered

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SOLID = np.zeros(256, bool)  # ASCII characters that are surely no white space
_SOLID[33:127] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)  # punctuation that ends a word and opens no contraction or special token
_STOP[list(b'.,;:!?)"')] = True


def cuts(data: np.ndarray, punctuation: bool, space: np.ndarray = _SPACE) -> np.ndarray:
    """Positions where a text may be cut: before white space (``space``, by
    byte) that follows another character, and with ``punctuation`` also between a letter and a
    mark that ends its word. Unicode white space (all of it starts with the
    bytes C2, E1, E2 or E3) is never taken for a character."""
    at = np.flatnonzero(space[data])
    at = at[at > 0]
    before = data[at - 1]
    wide = (before >= 0x80) & ((data[at - 2] >= 0xC3) | (data[at - 3] >= 0xE4)) & (at > 3)
    found = [at[_SOLID[before] | wide]]
    if punctuation:
        at = np.flatnonzero(_STOP[data])
        at = at[at > 1]
        before = data[at - 1]
        # C3 leads the accented Latin letters, and the signs for times and division
        found.append(at[_LETTER[before] | ((data[at - 2] == 0xC3) & (before != 0x97) & (before != 0xB7))])
    return np.concatenate(found)


class PieceEncoder:
    """Ids of texts by way of their distinct pieces. ``encode`` gives the id
    lists of a list of pieces (bytes). ``spaces`` are the ASCII characters that
    a text may be cut in front of."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], punctuation: bool = True, spaces: bytes = b"\t\n\v\f\r "):
        self.encode, self.punctuation, self.space = encode, punctuation, np.zeros(256, bool)
        self.space[list(spaces)] = True
        self.known = pa.array([], pa.binary())  # the remembered pieces; starts and lengths follow their order
        self.flat = np.zeros(0, np.uint32)  # the ids of all pieces
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.last = np.zeros(0, np.int32)  # the pieces of the last batch

    def _add(self, pieces: pa.Array) -> None:
        flat, lengths, n = [self.flat], [self.lengths], len(self.flat)
        for i in range(0, len(pieces), AT_ONCE):
            ids = self.encode(pieces[i:i + AT_ONCE].to_pylist())
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(lengths[-1].sum())))
        added = np.concatenate(lengths[1:])
        self.starts = np.concatenate([self.starts, n + np.cumsum(added) - added])
        self.flat, self.lengths = np.concatenate(flat), np.concatenate(lengths)

    def _forget(self) -> None:
        """Drop the long pieces and, where the others take too much, those
        that the last batch did not have."""
        size = pc.binary_length(self.known).to_numpy()
        taken = size + 4 * self.lengths + PIECE_BYTES
        keep = size <= LONG_PIECE
        if taken[keep].sum() > MOST_BYTES:
            recent = np.zeros(len(keep), bool)
            recent[self.last] = True
            keep &= recent
            keep &= taken[keep].sum() <= MOST_BYTES
        if not keep.all():
            self.known = self.known.filter(pa.array(keep))
            self.flat = self.flat[spread(self.starts[keep], self.lengths[keep])]
            self.lengths = self.lengths[keep]
            self.starts = np.cumsum(self.lengths) - self.lengths

    def distinct(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the remembered piece for each piece of the texts,
        and the first piece of each text (n + 1 positions)."""
        self._forget()
        mark = np.zeros(len(data) + 1, bool)
        mark[cuts(data, self.punctuation, self.space)] = True
        mark[offsets] = True
        bounds = np.flatnonzero(mark)
        if len(bounds) < 2:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        column = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        # A dictionary lists values as they first occur: the remembered pieces keep their numbers, new ones follow.
        column = pa.chunked_array([self.known, column]).dictionary_encode().chunks[-1]
        if len(column.dictionary) > len(self.known):
            self._add(column.dictionary[len(self.known):])
            self.known = column.dictionary
        self.last = column.indices.to_numpy()
        return self.last, np.searchsorted(bounds, offsets)

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start
        (n + 1 positions)."""
        pieces, first = self.distinct(data, offsets)
        lengths = self.lengths[pieces]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[spread(self.starts[pieces], lengths)], before[first]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of ids of each text."""
        pieces, first = self.distinct(data, offsets)
        return np.diff(np.concatenate([[0], np.cumsum(self.lengths[pieces])])[first])


def read_file(path: str) -> bytes:
    """A tokenizer file, read where the job starts and sent with its tasks
    (these files have one or two MB)."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(4)
def json_tokenizer(content: bytes):
    """A tokenizer of the ``tokenizers`` library, without padding or
    truncation; one per worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(tokenizer, pieces: list[bytes]) -> list[list[int]]:
    texts = [x.decode() for x in pieces]
    return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(4)
def json_pieces(content: bytes) -> PieceEncoder:
    """The piece encoder of a ``tokenizers`` file whose pre-tokenizer keeps
    letters, marks and white space apart; one per worker."""
    return PieceEncoder(functools.partial(encode_pieces, json_tokenizer(content)))
