"""Words of many texts at once, as arrays: positions and 64-bit hashes.

A word is a maximal run of bytes outside a set of separators. Its hash is a
polynomial over random byte codes, taken from prefix sums, so that the cost
is a few array passes whatever the word lengths. Two different words share
a hash with a chance of about 2**-58.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is not a letter.
NON_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
CHUNK_BYTES = 1 << 18
_SLICE_ROWS = 256

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of a run of texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Hashes of each word's first ``n_bytes`` bytes."""
        return _between(self._sums, self.starts, np.minimum(self.starts + n_bytes, self.ends))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = 1 << max(20, int(len(sums)).bit_length())
    return mix((sums[ends] - sums[starts]) * _powers(size)[1][starts])


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive runs of whole texts of about ``CHUNK_BYTES``, which bounds the arrays' memory."""
    run: list[bytes] = []
    size = 0
    for t in texts:
        if run and len(t) >= CHUNK_BYTES:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t) + 1
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of a whole column, without a second copy of it."""
    for at in range(0, len(texts), _SLICE_ROWS):
        yield from chunks(text_bytes(texts.slice(at, _SLICE_ROWS)))


def cut_text(text: bytes, size: int, following: int) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut between words, each with the next ``following`` words."""
    reach = re.compile(rb"(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){0,%d}" % following)
    at = 0
    while len(text) - at > size and (cut := _SPACE.search(text, at + size)):
        yield text[at:reach.match(text, cut.start()).end()]
        at = cut.start()
    yield text[at:]


def split_words(texts: list[bytes], separators: bytes = SPACES) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    solid = np.concatenate([[False], inside[data]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(size)[0][:len(data)], out=sums[1:])
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return Words(_between(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets), sums)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out + hashes[i:i + n]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out)
