"""The words of whole batches of texts, and hashes of runs of words."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_B = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits spread over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of a batch of texts: lower-cased runs of digits, letters and
    non-ASCII characters, with their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        low = LOWER[data]
        inside = np.concatenate([[False], _IN_WORD[low], [False]])
        edge = np.zeros(len(low) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge) & (np.arange(len(low) + 1) < len(low)))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.starts, offsets)  # of each text, n + 1 positions
        self.low = low.tobytes()
        with np.errstate(over="ignore"):
            ahead = np.full(len(low) + 1, _B, np.uint64)
            back = np.full(len(low) + 1, pow(_B, -1, 1 << 64), np.uint64)
            ahead[0] = back[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((low.astype(np.uint64) + np.uint64(1)) * np.cumprod(ahead)[:-1])])
            self.hashes = mixed((sums[self.ends] - sums[self.starts]) * np.cumprod(back)[self.starts])

    def grams(self, length: int) -> np.ndarray:
        """Hashes of every run of ``length`` words, text ends left aside."""
        grams = np.zeros(max(0, len(self.hashes) - length + 1), np.uint64)
        with np.errstate(over="ignore"):
            for i in range(length):
                grams = grams * np.uint64(_B) + self.hashes[i:i + len(grams)]
            return mixed(grams + np.uint64(length))

    def runs(self, length: int) -> np.ndarray:
        """First words of the runs of ``length`` words that lie in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))  # end of each word's text
        return np.flatnonzero(np.arange(len(last)) + length <= last)

    def text(self, word: int, length: int) -> str:
        return b" ".join([self.low[a:b] for a, b in zip(self.starts[word:word + length].tolist(), self.ends[word:word + length].tolist())]).decode()
