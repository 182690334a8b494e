"""Words, rolling hashes and packed number columns for functions that run on Arrow batches.

A word is a maximal run of bytes outside ASCII white space (space, tab to carriage return).  All
functions work on whole chunks of texts with numpy, so no Python code runs per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The words of a text as a Java regular expression.
WORD = "[^\\x20\\x09-\\x0D]+"
#: Text bytes that are handled at once; a longer single text forms a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Words whose bytes are hashed at once.
HASHED_WORDS = 50_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that powers of it have an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(n + n // 4, base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all of their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of values[start:end], each in constant time by prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of a chunk of texts: byte positions, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word number at which each text starts, and the number of words at the end
    offsets: np.ndarray  # the same for bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of each word, worked out for some words at a time: a byte of text takes tens of bytes here."""
        out = np.empty(len(self.starts), np.uint64)
        for a in range(0, len(out), HASHED_WORDS):
            starts, ends = self.starts[a:a + HASHED_WORDS], self.ends[a:a + HASHED_WORDS]
            out[a:a + HASHED_WORDS] = range_hashes(_BYTE_VALUES[self.data[starts[0]:ends[-1]]],
                                                   starts - starts[0], ends - starts[0])
        return out

    def windows(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of size words inside one text."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        starts = np.flatnonzero(room >= size)
        return starts, range_hashes(hashes, starts, starts + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offset of each; a null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of all texts; lower turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here, so no word continues
    edge[offsets] = True
    edge[:1] = edge[-1:] = True
    before = np.concatenate(([False], inside))[:len(data)]
    after = np.concatenate((inside, [False]))[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def chunks(batches: Iterable[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about limit bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as differences with like bytes side by side, which shuffles compress well."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """What pack() was given, as 64-bit numbers."""
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def pack_hashes(values: np.ndarray, width: int) -> bytes:
    """The low width bytes of each hash."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack_hashes(packed: bytes, width: int) -> np.ndarray:
    """What pack_hashes() was given, with the upper bytes 0."""
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def count_matches(pattern: re.Pattern[bytes], text: bytes, piece: int = CHUNK_BYTES) -> Counter[bytes]:
    """How often each match occurs.  No match may hold a space, as a long text is read in pieces that end at one."""
    found, start = Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + piece)
        end = len(text) if end < 0 else end
        found.update(pattern.findall(text, start, end))
        start = end
    return found
