"""Splitting texts into the pieces a BPE tokenizer encodes one by one, for whole batches at once.

Byte-pair encoding never merges across pre-tokens ("pieces"), so the tokens of
a text are the tokens of its pieces in order, and a piece met before need not
be encoded again.  ``scan_pieces`` finds the pieces of many texts with numpy:
each character gets a class (letter, number, space, other), pieces start where
the class changes, and a rolling polynomial over the characters gives each
piece a 64-bit hash; pieces too long for a safe polynomial get another.

The split rules are those of the two tokenizer files' own patterns.  A text with
a character outside ``PLAIN`` (scripts whose normal form or lower case depends
on context) or with the string of an added token is left to the tokenizer
library itself; ``is_plain`` tells which.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

from basketry.llm.rolling import hash_long

LETTER, NUMBER, SPACE, OTHER, END = range(5)
#: Code points whose class, lower case and normal form don't depend on their neighbours:
#: Latin without the dotted capital I, Cyrillic, general punctuation, kana and Han.
PLAIN = ((0x0, 0x130), (0x131, 0x300), (0x400, 0x483), (0x48A, 0x530), (0x2010, 0x2060),
         (0x3001, 0x3030), (0x3041, 0x3097), (0x30A1, 0x30FB), (0x4E00, 0x9FA6))
_PLAIN_ONLY = regex.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in PLAIN) + "]*")
#: Texts longer than this are cut where a piece surely starts, so that memory stays bounded.
MAX_CHARS = 1_000_000
_SAFE_CUT = regex.compile(r"[a-z] (?=[A-Za-z])")
_END_CODE = 0x10000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)


def is_plain(text: str, added_tokens: tuple[str, ...]) -> bool:
    """Whether ``scan_pieces`` may split the text instead of the tokenizer library."""
    return _PLAIN_ONLY.fullmatch(text) is not None and not any(t in text for t in added_tokens)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, lower-case form and a random 64-bit value of every code point below 0x10001."""
    chars = [chr(c) if not 0xD800 <= c < 0xE000 else "" for c in range(_END_CODE)]
    everything = "".join(chars)
    kinds = np.full(_END_CODE + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, everything):
            kinds[m.start():m.end()] = kind
    kinds[_END_CODE] = END
    lower = np.arange(_END_CODE + 1, dtype=np.uint32)
    for a, b in PLAIN:
        lower[a:b] = [ord(chr(c).lower()) for c in range(a, b)]
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, _END_CODE + 1, dtype=np.uint64)
    return kinds, lower, values


@lru_cache(maxsize=8)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64, for positions below ``n``."""
    up = np.full(n, _MULTIPLIER)
    up[0] = 1
    inverse = np.full(n, np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64)))
    inverse[0] = 1
    return np.cumprod(up), np.cumprod(inverse)


def cut_long(text: str) -> Iterator[str]:
    """The text in parts of about ``MAX_CHARS``, cut only where a piece starts in any case."""
    at = 0
    while len(text) - at > MAX_CHARS:
        m = _SAFE_CUT.search(text, at + MAX_CHARS)
        if m is None:
            break
        yield text[at:m.start() + 1]
        at = m.start() + 1
    yield text[at:] if at else text


class Pieces:
    """The pieces of some texts: ``start`` and ``end`` in ``codes``, ``hash``, and the text's number in ``owner``."""

    def __init__(self, codes, start, end, hashes, owner):
        self.codes, self.start, self.end, self.hash, self.owner = codes, start, end, hashes, owner

    def texts(self, which: np.ndarray) -> list[str]:
        """The pieces with these numbers, as text."""
        whole = self.codes.tobytes().decode("utf-32-le") if len(which) else ""
        return [whole[a:b] for a, b in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def scan_pieces(texts: list[str], spaced: bool) -> Pieces:
    """All pieces of plain texts, in order.

    ``spaced``: the byte-level pattern, where one space joins the piece after
    it and runs of spaces are pieces.  Else the word pattern over lower-cased
    text, where spaces are dropped and each digit stands alone.
    """
    kinds_of, lower, values = _tables()
    codes = np.frombuffer(("\0".join(["", *texts, ""])).encode("utf-32-le"), np.uint32).copy()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    gaps = np.concatenate(([0], np.cumsum(lengths + 1)))
    codes[gaps] = _END_CODE
    if not spaced:
        codes = lower[codes]
    kind = kinds_of[codes]
    is_space, is_end = kind == SPACE, kind == END
    starts = np.empty(len(codes), bool)
    starts[0] = False
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    if spaced:
        joined = codes == 32
        # The last space before a word starts a piece; a word after a blank belongs to the blank's piece.
        starts[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_end[1:]
        starts[1:] &= ~(joined[:-1] & ~is_space[1:] & ~is_end[1:])
    else:
        starts |= kind == NUMBER
    _mark_contractions(codes, kind, starts)
    starts |= is_end
    edges = np.flatnonzero(starts)
    start, end = edges[:-1], edges[1:]
    real = ~is_end[start] if spaced else ~(is_end[start] | is_space[start])
    start, end = start[real], end[real]
    size = 1 << max(16, int(len(codes)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values[codes] * power[:len(codes)], out=sums[1:])
    hashes = (sums[end] - sums[start]) * inverse[start]
    hashes ^= hashes >> np.uint64(29)
    hash_long(hashes, codes, start, end)
    return Pieces(codes, start, end, hashes, np.searchsorted(gaps, start, side="right") - 1)


def _mark_contractions(codes: np.ndarray, kind: np.ndarray, starts: np.ndarray) -> None:
    """Make 's 't 're 've 'm 'll 'd pieces of their own wherever a piece starts at the apostrophe."""
    quotes = np.flatnonzero((codes == 39) & starts)
    if not len(quotes):
        return
    one, two = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    length = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 2
    quotes, length = quotes[length > 0], length[length > 0]
    starts[quotes + 1] = False
    after = quotes + 1 + length
    starts[after[kind[after] == LETTER]] = True
