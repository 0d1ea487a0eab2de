"""Words of Arrow text columns as numpy arrays, for operators that run in tasks.

A word is a run of bytes other than ASCII white space. Its 64-bit hash depends on
its bytes alone, so tasks agree on it without exchanging a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below size."""
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table, out=table))
    return tables[0], tables[1]


@dataclass
class Spans:
    """Hashes of byte ranges of one buffer, equal for equal bytes wherever they stand."""

    sums: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Spans:
        power, inverse = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length()) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * power[:len(data)], out=sums[1:])
        return cls(sums, inverse)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of a chunk of documents, in order. ``first[d]:first[d + 1]`` are document d's."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, at: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[s:e] for s, e in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text, with A-Z in lower case if asked for."""
    data, offsets = buffer(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE_SPACE[data]
    here, inner = inside[1:-1], np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins, stops = here & ~inside[:-2], here & ~inside[2:]
    begins[inner] = here[inner]
    stops[inner - 1] = here[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), Spans.of(data).hash(starts, ends))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with a bounded number of text bytes each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each document's words."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one document."""
    count = max(len(words.hash) - size + 1, 0)
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    at = np.flatnonzero(np.arange(count) <= last[:count])
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        total = total * np.uint64(BASE) + words.hash[at + step]
    return at, mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order] = same[1:] | same[:-1]
    return found


def repeated_windows(words: Words, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its document holds twice or more."""
    at, keys = windows(words, size)
    at = at[repeated(keys ^ mix(words.document[at].astype(np.uint64) + np.uint64(1)))]
    covered = np.zeros(len(words.hash), bool)
    for step in range(size):
        covered[at + step] = True
    return covered
