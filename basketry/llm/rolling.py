"""Words of many texts at once, each with a 64-bit hash.

Short words get a rolling polynomial over their bytes, which numpy computes for all of them together.
Modulo 2**64 a polynomial can't tell some long strings of a regular pattern apart, whatever its factor,
so anything longer than ``ROLLED`` gets its XXH64 instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
GROUP_BYTES = 2_000_000
#: The longest string, in bytes or characters, whose hash is the polynomial.
ROLLED = 64
#: Bytes whose polynomial is computed at once, so that long texts need little memory for it.
_BLOCK = 1 << 20
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_flags(characters: bytes) -> np.ndarray:
    """A table that is true for these bytes."""
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def text_groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about ``GROUP_BYTES``; a longer text stands alone."""
    group, size = [], 0
    for t in texts:
        if group and size + len(t) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, modulo 2**64, for the places of one block."""
    powers = np.full(_BLOCK + ROLLED, FACTOR)
    inverse = np.full(_BLOCK + ROLLED, np.uint64(pow(int(FACTOR), -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    return np.cumprod(powers), np.cumprod(inverse)


def hash_long(hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
    """Replace the hashes of all spans of ``data`` that are longer than ``ROLLED``."""
    long = np.flatnonzero(end - start > ROLLED)
    spans = zip(start[long].tolist(), end[long].tolist(), strict=True)
    hashes[long] = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(long))


class HashedWords:
    """The words between ``separators`` (a byte table that holds the line feed) in UTF-8 texts.

    ``data`` holds the texts, each with a line feed behind.  ``start`` and ``end`` of each word are
    places there, ``owner`` is the number of its text and ``hash`` its hash.
    """

    def __init__(self, texts: list[bytes], separators: np.ndarray):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.gaps = np.cumsum([0, *(len(t) + 1 for t in texts)])
        apart = separators[self.data]
        edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
        if len(apart) and not apart[0]:
            edges = np.concatenate(([0], edges))
        self.start, self.end = edges[::2], edges[1::2]
        self.owner = self.owner_of(self.start)
        self.hash = self.span_hash(self.start, self.end)

    def owner_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.gaps, at, side="right") - 1

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start (ascending) up to its end."""
        powers, inverse = _powers()
        hashes = np.zeros(len(start), np.uint64)
        blocks = np.searchsorted(start, np.arange(0, len(self.data) + _BLOCK, _BLOCK))
        for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False)):
            part = self.data[i * _BLOCK:(i + 1) * _BLOCK + ROLLED]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * powers[:len(part)])))
            first, last = start[a:b] - i * _BLOCK, end[a:b] - i * _BLOCK
            hashes[a:b] = mixed((sums[np.minimum(last, len(part))] - sums[first]) * inverse[first])
        hash_long(hashes, self.data, start, end)
        return hashes
