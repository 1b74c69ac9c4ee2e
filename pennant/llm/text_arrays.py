"""Words and rolling hashes of many whole texts at once, as numpy arrays.

Arrow hands a batch of texts to a Python task as one byte buffer.  The helpers
here cut that buffer into chunks of whole texts, find every word in it and hash
words and word sequences without a Python loop over words or bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A chunk holds whole texts of about this many bytes, so the work arrays stay small.
CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 14       # and at most so many texts, however short they are

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> _U(31))) * _U(0x7FB5D329728EA185)
    h = (h ^ (h >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return h ^ (h >> _U(33))


_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE if kind == "base" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Texts:
    """Some whole texts: ``data`` holds their bytes, text ``i`` from ``offsets[i]`` on."""

    first: int                 # position of the first text within its batch
    data: np.ndarray           # uint8
    offsets: np.ndarray        # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        return Texts(self.first, LOWER_ASCII[self.data], self.offsets)

    def padded(self) -> "Texts":
        """The same texts, each followed by a space; the first is also led by one.

        Every text then has a space on both sides: text ``i`` with its spaces is
        ``data[offsets[i] - 1:offsets[i + 1]]``.
        """
        shift = np.arange(1, len(self) + 2)
        data = np.full(len(self.data) + len(self) + 1, 0x20, np.uint8)
        data[np.arange(len(self.data)) + np.repeat(shift[:-1], np.diff(self.offsets))] = self.data
        return Texts(self.first, data, self.offsets + shift)

    def words(self, breaks: np.ndarray = IS_SPACE) -> "Words":
        """Every maximal run of bytes outside ``breaks``, by default ASCII white space."""
        inside = ~breaks[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # neighbouring texts touch in the buffer: a word never runs on into the next text
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(begins)
        return Words(self, starts, np.flatnonzero(ends) + 1,
                     np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """The words of some texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return mix(span_hashes(self.texts.data, self.starts, self.ends))

    def shingles(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of ``width`` words.

        A text with fewer words has one shingle, its whole word sequence; a
        text without words has none.
        """
        h = self.hashes() if hashes is None else hashes
        n = self.counts()
        text_of = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(h)) - self.bounds[:-1][text_of]
        size = np.minimum(n, width)[text_of]
        keep = place + size <= n[text_of]
        at, size, text_of = np.flatnonzero(keep), size[keep], text_of[keep]
        total = np.zeros(len(at), np.uint64)
        for j in range(width):
            used = size > j
            if used.all():
                total = total * _BASE + h[at + j]
            else:
                total[used] = total[used] * _BASE + h[at[used] + j]
        return mix(total + size.astype(np.uint64)), text_of


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A position-independent polynomial hash of each ``data[start:end]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _power("base", len(data)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power("inverse", len(data) + 1)[starts]


def distinct_per_text(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order."""
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], text_of[new]


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into chunks of whole texts; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1
        to = min(max(to, at + 1), at + CHUNK_TEXTS, len(column))
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def per_text(reducer: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """Reduce ``values[bounds[i]:bounds[i + 1]]`` for each text, ``empty`` where there are none."""
    full = np.diff(bounds) > 0
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    if full.any():
        out[full] = reducer.reduceat(values, bounds[:-1][full], axis=0)
    return out
