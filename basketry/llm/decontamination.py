"""Finding benchmark items in documents by edit distance.

Texts are sequences of lower-cased words.  A document holds an item when, from
some word on, at most ``MAX_EDITS`` of the item's length in words must be
inserted, deleted or replaced to turn one into the other.

1. An item that may have n edits is cut into n + 1 pieces, of two to five words for
   items of five words or more.  However the edits fall, one piece stays whole, so
   looking up the pieces finds every place that can match.
2. Each word there that the item doesn't have costs an edit.  Counting those words
   leaves few places.
3. The exact edit distance from each start around such a place decides.

Items are broadcast in blocks of bounded size, each compared with all documents.  Of several
blocks, each is released before the next one is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from basketry.llm.rolling import FACTOR, HashedWords, byte_flags, mixed, text_groups
from basketry.session import materialize

MAX_EDITS = 0.2
#: Characters of benchmark text compared, and broadcast, at once.
BLOCK_CHARS = 20_000_000
_SEPARATORS = byte_flags(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Words of possible places that are looked at together.
_PLACE_WORDS = 4_000_000


def hashed_words(texts: list[bytes]) -> HashedWords:
    """Words of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return HashedWords([t.lower() for t in texts], _SEPARATORS)


def edits(masks: dict[int, int], length: int, words: list[int]) -> int:
    """The fewest edits between an item and any beginning of ``words`` (Myers' bit-parallel method).

    ``masks`` maps each word of the item to a number with a bit for every place where it stands.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, length
    for w in words:
        equal = masks.get(w, 0)
        across = ((equal & up) + up ^ up) | equal
        plus, minus = down | ~(across | up) & full, up & across
        score += bool(plus & last) - bool(minus & last)
        plus, minus = (plus << 1 | 1) & full, minus << 1 & full
        up, down = minus | ~(equal | down | plus) & full, plus & (equal | down)
        best = min(best, score)
    return best


def runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of each run, ``size`` of them, one run after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def piece_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Keys of the ``size`` words from each start."""
    keys = np.full(len(starts), size, np.uint64)
    for i in range(size):
        keys = keys * FACTOR + words[starts + i]
    return mixed(keys)


class KeyFilter:
    """Tells fast which keys can't be among the given ones; lets few others pass."""

    def __init__(self, keys: np.ndarray):
        bits = (8 * len(keys) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.flags = np.zeros(1 << bits, bool)
        self.flags[keys >> self.shift] = True

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self.flags[keys >> self.shift]


class ItemIndex:
    """What documents are compared with: the items' words, and their pieces by size."""

    def __init__(self, texts: list[str]):
        found = hashed_words([t.encode() for t in texts])
        first = np.searchsorted(found.owner, np.arange(len(texts) + 1))
        self.lengths = np.diff(first)
        self.most = (self.lengths * MAX_EDITS).astype(np.int64)
        self.masks: list[dict[int, int]] = []
        for a, b in zip(first, first[1:], strict=False):
            masks: dict[int, int] = {}
            for i, w in enumerate(found.hash[a:b].tolist()):
                masks[w] = masks.get(w, 0) | 1 << i
            self.masks.append(masks)
        self.vocabulary = KeyFilter(self._own(found.hash, found.owner))
        number = np.where(self.lengths > 0, self.most + 1, 0)
        item = np.repeat(np.arange(len(texts)), number)
        piece = runs(np.zeros(len(texts), np.int64), number)
        offset = piece * self.lengths[item] // number[item]
        sizes = (piece + 1) * self.lengths[item] // number[item] - offset
        #: For each size of pieces: a filter of their keys, and in the order of the keys those, their items and offsets.
        self.pieces = {}
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            keys = piece_keys(found.hash, first[item[own]] + offset[own], size)
            order = np.argsort(keys, kind="stable")
            self.pieces[size] = KeyFilter(keys), keys[order], item[own][order], offset[own][order]

    @staticmethod
    def _own(words: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Keys of words as parts of an item."""
        return mixed(words + items.astype(np.uint64) * FACTOR)

    def _possible(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether few enough words from ``start`` on are foreign to the item or outside the text (``begin`` to ``end``)."""
        length = self.lengths[item]
        low, high = np.maximum(start, begin), np.minimum(start + length, end)
        size = high - low
        known = self.vocabulary.passes(self._own(words[runs(low, size)], np.repeat(item, size)))
        inside = np.concatenate(([0], np.cumsum(known)))
        until = np.cumsum(size)
        return length - (inside[until] - inside[until - size]) <= self.most[item]

    def candidates(self, words: np.ndarray, owner: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], list[int]]:
        """For each text and item that share a piece at a possible place, where the item would start without edits."""
        places: dict[tuple[int, int], list[int]] = {}
        for size, (known, keys, items, offsets) in self.pieces.items():
            at = np.arange(max(0, len(words) - size + 1))
            own = piece_keys(words, at, size)
            at = at[known.passes(own) & (owner[at] == owner[at + size - 1])]
            low, high = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], side="right")
            count, before = high - low, np.concatenate(([0], np.cumsum(self.lengths[items])))
            # Pieces that very many items share are taken in parts, so that memory stays bounded.
            part = np.cumsum(before[high] - before[low]) // _PLACE_WORDS
            for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                piece = runs(low[own], count[own])
                item, start = items[piece], np.repeat(at[own], count[own]) - offsets[piece]
                text = owner[np.repeat(at[own], count[own])]
                fits = self._possible(words, first[text], first[text + 1], start, item)
                for t, i, s in zip(text[fits].tolist(), item[fits].tolist(), start[fits].tolist(), strict=True):
                    places.setdefault((t, i), []).append(s)
        return places

    def best_place(self, words: np.ndarray, begin: int, end: int, item: int, starts: list[int]) -> tuple[int, int]:
        """The fewest edits, and the first start that needs no more, as far from ``starts`` as edits can move it."""
        length, most = int(self.lengths[item]), int(self.most[item])
        count = lambda at: edits(self.masks[item], length, words[at:min(end, at + 2 * length)].tolist())
        best, until = (most + 1, end), begin
        for start in sorted(set(starts)):
            at = max(until, start - most)
            until = max(until, min(end, start + most + 1))
            if at <= start < end:
                best = min(best, (count(start), start))
            while at < until and (best[0] or at < best[1]):
                n = count(at)
                best = min(best, (n, at))
                # One start further on, the edits differ by one at most.
                at += max(1, n - best[0])
            if not best[0]:
                break
        return best

    def leaks(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text the items it holds, with first word and edits, at the place with fewest edits, then first."""
        found = hashed_words(texts)
        first = np.searchsorted(found.owner, np.arange(len(texts) + 1))
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for (text, item), starts in sorted(self.candidates(found.hash, found.owner, first).items()):
            n, start = self.best_place(found.hash, int(first[text]), int(first[text + 1]), item, starts)
            if n <= self.most[item]:
                out[text].append((item, start - int(first[text]), n))
        return out


def _finder(items: DataFrame) -> tuple[Callable[[Column], Column], Broadcast]:
    """A function that finds the leaks of one block of items in texts, and the broadcast that it reads."""
    rows = items.orderBy("item_id", "text").collect()
    index = items.sparkSession.sparkContext.broadcast((ItemIndex([r.text for r in rows]), [r.item_id for r in rows]))
    id_type = items.schema["item_id"].dataType
    kind = pa.list_(pa.struct({"item_id": to_arrow_type(id_type), "start": pa.int32(), "edits": pa.int32()}))

    @F.arrow_udf(f"array<struct<item_id:{id_type.simpleString()},start:int,edits:int>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found, ids = index.value
        for batch in batches:
            rows = (row for group in text_groups(batch.cast(pa.binary()).to_pylist()) for row in found.leaks(group))
            yield pa.array([[{"item_id": ids[i], "start": s, "edits": n} for i, s, n in row] for row in rows], kind)

    return leaks, index


def add_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaks`` to documents: an array of ``item_id``, ``start`` (first word, from 0) and ``edits``.

    ``benchmark`` has ``item_id`` and ``text``.  Items without a word match nothing; a null text
    holds nothing; repeated rows, of either side, are treated each.  A column named
    ``leaks`` is replaced, all others stay.

    With more than ``BLOCK_CHARS`` of benchmark text, what each block finds is stored by the
    checksum of the document's text, and joined to the documents at the end.
    """
    items = benchmark.filter("text is not null").select("item_id", "text")
    blocks = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // BLOCK_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    whole = F.coalesce(F.col(text), F.lit(""))
    if blocks == 1:
        return docs.withColumn("leaks", _finder(items)[0](whole))
    checksum, found = F.sha2(whole.cast("binary"), 256), None
    for b in range(blocks):
        leaks, index = _finder(items.filter(block == b))
        # Called deterministic, the function would run once for the filter and once for the result.
        held = docs.select(checksum.alias("_text"), leaks.asNondeterministic()(whole).alias("_leaks")).filter("size(_leaks) > 0")
        part = materialize(held.dropDuplicates(["_text"]), "leaks")
        index.destroy()
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("_text").agg(F.array_sort(F.flatten(F.collect_list("_leaks"))).alias("_leaks"))
    none = F.array().cast(found.schema["_leaks"].dataType)
    joined = docs.withColumn("_text", checksum).join(found, "_text", "left")
    return joined.withColumn("leaks", F.coalesce("_leaks", none)).drop("_text", "_leaks")
