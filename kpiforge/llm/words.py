"""Words and word windows of whole texts as arrays: the shared ground of the text operators.

Texts arrive as Arrow columns and are handled a few megabytes at a time, so a task's memory does not grow with
its partition. Words are found on UTF-8 bytes (every separator is ASCII) and are named by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled together hold about this many bytes; a longer text is handled alone and whole.
SLICE_BYTES = 2_000_000

#: Space and the control characters tab to carriage return end a word.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters ends a word.
NOT_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser); each seed gives an independent order."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(first: np.uint64, second: np.uint64) -> np.uint64:
    """The hash that ``Words.windows(2)`` gives two neighbouring words."""
    return mix(np.array([first]) * _BASE + second, 1)[0]


@dataclass
class Words:
    """Words of several texts, in order. Word w of text t is ``first[t] + w``; starts and ends are byte places."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places (word indexes) and hashes of all runs of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        left = self.first[1:].repeat(self.counts)[:n] - np.arange(n)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _BASE + self.hashes[k:k + n]
        at = np.flatnonzero(left >= size)
        return at, mix(total[at], seed + 1)


def find_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Split texts into words; NULL has none. ``lower`` folds A-Z in the hashes and in ``data``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    finishes = inside
    finishes[:-1] &= ~(is_word[data[1:]] & ~begins[1:])
    ends = np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, first, starts, ends, np.empty(0, np.uint64))
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    flat = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = _BYTE_VALUES[data[flat + np.repeat(starts, lengths)]] * powers[flat]
    hashes = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return Words(data, first, starts, ends, mix(hashes + lengths.astype(np.uint64)))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about SLICE_BYTES; every row comes once."""
    texts = batch.column(column)
    if not len(texts):
        return
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float)).cumsum()
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0.0
        stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def short_slices(texts: pa.Array, separators: bytes = SPACES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``slices``, with texts of more than SLICE_BYTES cut between words: (places in ``texts``, pieces of text).

    Each pair holds about SLICE_BYTES, unless a single word is longer. Places ascend, without gaps.
    """
    inside = re.compile(b"[^" + re.escape(separators) + b"]*")
    places, pieces, size = [], [], 0
    for place, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else None
        data, at = memoryview(data) if data is not None else memoryview(b""), 0
        while True:
            end = len(data) if len(data) - at <= SLICE_BYTES else inside.match(data, at + SLICE_BYTES).end()
            places.append(place)
            pieces.append(data[at:end])
            size, at = size + end - at, end
            if size >= SLICE_BYTES:
                yield np.array(places), _as_texts(pieces)
                places, pieces, size = [], [], 0
            if at >= len(data):
                break
    if places:
        yield np.array(places), _as_texts(pieces)


def _as_texts(pieces: list[memoryview]) -> pa.Array:
    ends = np.cumsum([0, *map(len, pieces)], dtype=np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(pieces))])
