"""Word and shingle hashes of many texts at once, as numpy arrays.

The texts of a block lie in one byte buffer with a separator after each, so that every step is one array
operation over the block: bytes are folded, word borders found, words hashed as polynomials over 2^64 by
prefix sums, and five neighbouring word hashes mixed into one shingle hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Characters handled at a time: array operations hold some hundred bytes for each.
BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_powers = np.ones(1, np.uint64)

#: Byte values after folding A-Z to a-z, plus one; white space is 0.
FOLDED = np.arange(1, 257, dtype=np.uint64)
FOLDED[ord("A") : ord("Z") + 1] += 32
FOLDED[list(WHITE_SPACE)] = 0


def powers(n: int) -> np.ndarray:
    """The first n powers of the polynomial base, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers[:n]


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that near values have unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def blocks(texts: list[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about `size` characters; a longer text is a range of its own."""
    first = held = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if held and held + n > size:
            yield first, i
            first, held = i, 0
        held += n + 1
    if first < len(texts):
        yield first, len(texts)


_inverses = np.ones(1, np.uint64)


def inverse_powers(n: int) -> np.ndarray:
    """The first n powers of the base's inverse modulo 2^64."""
    global _inverses
    if len(_inverses) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), _INVERSE, np.uint64)
        factors[0] = 1
        _inverses = np.multiply.accumulate(factors)
    return _inverses[:n]


class Words:
    """The words of some texts in order: runs of bytes that ``folded`` maps to other values than 0."""

    def __init__(self, texts: list[str | None], folded: np.ndarray = FOLDED) -> None:
        raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        self.bytes = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        self.ends = np.cumsum([len(x) + 1 for x in raw])
        values = folded[self.bytes]
        inside = np.zeros(len(values) + 1, np.int8)
        inside[1:] = values > 0
        edges = np.flatnonzero(np.diff(inside, append=np.int8(0)))
        self.starts, self.stops = edges[::2], edges[1::2]
        #: Each text's first word, with one more entry than texts.
        self.first = np.concatenate([[0], np.searchsorted(self.starts, self.ends)])
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """The words' hashes, or those of their first ``length`` bytes, with 0 for shorter words.

        A word's sum is divided by the power at its start, so the same word has the same hash anywhere.
        """
        stops = self.stops if length is None else np.minimum(self.starts + length, self.stops)
        found = mixed((self.sums[stops] - self.sums[self.starts]) * inverse_powers(len(self.bytes))[self.starts])
        return found if length is None else np.where(self.starts + length <= self.stops, found, np.uint64(0))


def shingle_sets(texts: list[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text of fewer words, but not none, has its whole word sequence as its one shingle; a text without words
    has none.
    """
    for first, last in blocks(texts):
        found = Words(texts[first:last])
        hashes, at = found.hashes(), found.first
        n = max(len(hashes) - words + 1, 0)
        rolled = np.zeros(n, np.uint64)
        for k in range(words):
            rolled = (rolled + hashes[k : k + n]) * _BASE
        rolled = mixed(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * int(_BASE) + int(h)) % (1 << 64))
                yield mixed(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
