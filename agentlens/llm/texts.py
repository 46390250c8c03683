"""Word hashes of many texts at once, with numpy over Arrow buffers.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial over random 64-bit values of its bytes, read off one running sum
over the whole buffer, so the cost is a few array passes whatever the text
lengths are. Runs of words are hashed the same way from the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the arrays in memory.
GROUP_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: equal inputs stay equal, near ones become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(21, int(n + 1).bit_length()))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, by content alone."""
    up, down = _powers_for(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Table:
    """Sorted hashes with one row of values each; a hash's leading bits tell where to start looking."""

    keys: np.ndarray
    values: np.ndarray
    start: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        hashes = mix(keys)
        order = np.argsort(hashes)
        hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        bits = max(1, len(keys).bit_length())
        shift = np.uint64(64 - bits)
        return cls(hashes, values[order], np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << shift), shift)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 where absent."""
        hashes = mix(keys)
        row = self.start[hashes >> self.shift]
        behind = np.flatnonzero(self.keys[row] < hashes)
        while len(behind):
            row[behind] += 1
            behind = behind[self.keys[row[behind]] < hashes[behind]]
        row[(self.keys[row] != hashes) | (row == len(self.values))] = -1
        return row


@dataclass
class Words:
    """The words of a group of texts: byte range, hash and text number of each."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # per text, the number of its first word; one more entry closes the last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of ``n`` words; with ``short``, a text of fewer words gives one run of them all."""
        counts = self.counts
        each = np.maximum(counts - n + 1, 0)
        size = np.full(len(counts), n)
        if short:
            few = (counts > 0) & (counts < n)
            each[few], size[few] = 1, counts[few]
        text = np.repeat(np.arange(len(counts)), each)
        start = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each) + self.first[text]
        return text, run_hashes(self.hash, start, start + size[text])


def words_of(texts: pa.Array) -> Words:
    """Words of an Arrow string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, offsets, start, end, run_hashes(_BYTE_VALUES[data], start, end), np.searchsorted(start, offsets))


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)[kept]
    start, length = words.start[kept], (words.end - words.start)[kept]
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    # Each word brings the separator after it, but for the last one of a text.
    size = length + ~last
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
    out = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, dtype=np.uint8)
    out[(ends - 1)[~last]] = 0x20
    offsets = np.zeros(len(words.counts) + 1, dtype=np.int32)
    np.cumsum(np.bincount(text, weights=size, minlength=len(words.counts)).astype(np.int64), out=offsets[1:])
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(out))


def groups(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about GROUP_BYTES of text; a longer text comes alone."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.diff(np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + GROUP_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to
