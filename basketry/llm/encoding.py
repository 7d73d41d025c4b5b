"""Encoding many texts with a BPE tokenizer file, each distinct piece only once per worker."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketry.llm.pieces import Pieces, cut_long, is_plain, scan_pieces

#: Characters scanned at once, and pieces a worker remembers; both bound memory.
GROUP_CHARS = 1_000_000
MAX_CACHED = 600_000
#: Pieces handed to the library as one text.
TOGETHER = 200


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str):
    """Send a tokenizer file's text, a few MB whatever the data, to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class PieceEncoder:
    """Token ids of texts as the tokenizer library gives them, without added special tokens.

    Texts that ``is_plain`` accepts are split here and looked up piece by
    piece; the library encodes pieces that are new to this worker, and all
    other texts whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        self.added = tuple(t["content"] for t in described["added_tokens"])
        kind = described["pre_tokenizer"]["type"]
        if kind not in ("ByteLevel", "Sequence"):
            raise ValueError(f"no split rules for tokenizers with a {kind} pre-tokenizer")
        self.spaced = kind == "ByteLevel"
        # With a suffix on every piece's last token, pieces can be encoded together and told apart.
        suffix = described["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these pieces in a row, and how many each has."""
        together = not self.spaced and self.is_last.any()
        texts = [" ".join(pieces[a:a + TOGETHER]) for a in range(0, len(pieces), TOGETHER)] if together else pieces
        encoded = self.encode_whole(texts)
        ids = np.array([i for e in encoded for i in e], np.uint32)
        if together:
            return ids, np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)
        return ids, np.fromiter(map(len, encoded), np.int64, len(encoded))

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        ids, lengths = self._encode_pieces(pieces)
        first, total = len(self.rows), len(ids)
        while first + len(pieces) > len(self.start):
            self.start, self.length = (np.concatenate((a, np.zeros_like(a))) for a in (self.start, self.length))
        while self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + total] = ids
        self.length[first:first + len(pieces)] = lengths
        self.start[first:first + len(pieces)] = self.used + np.cumsum(lengths) - lengths
        self.used += total
        self.rows.update(zip(hashes, range(first, first + len(pieces)), strict=True))

    def rows_of(self, pieces: Pieces, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The cache row of each of these pieces, encoding those not met before."""
        if len(self.rows) > MAX_CACHED:
            self._forget()
        numbers = np.arange(len(pieces.hash))[which]
        hashes, first, inverse = np.unique(pieces.hash[which], return_index=True, return_inverse=True)
        keys = hashes.tolist()
        unknown = [i for i, h in enumerate(keys) if h not in self.rows]
        if unknown:
            self._learn([keys[i] for i in unknown], pieces.texts(numbers[first[unknown]]))
        return np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))[inverse]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for numbers, parts in self.groups(texts, lambda i, ids: out.__setitem__(i, np.array(ids, np.uint32))):
            pieces = scan_pieces(parts, self.spaced)
            rows = self.rows_of(pieces)
            lengths = self.length[rows]
            ends = np.cumsum(lengths)
            ids = self.ids[np.repeat(self.start[rows] - ends + lengths, lengths) + np.arange(lengths.sum())]
            counts = np.bincount(pieces.owner, lengths, len(parts)).astype(np.int64)
            for i, part in zip(numbers, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                out[i] = np.concatenate((out[i], part)) if len(out[i]) else part
        return out

    def groups(self, texts: list[str], whole) -> Iterator[tuple[list[int], list[str]]]:
        """Plain texts in groups of bounded size, with their numbers; ``whole`` gets the ids of any other text."""
        numbers: list[int] = []
        parts: list[str] = []
        size = 0
        for i, text in enumerate(texts):
            if not is_plain(text, self.added):
                whole(i, self.encode_whole([text])[0])
                continue
            for part in cut_long(text):
                if parts and size + len(part) > GROUP_CHARS:
                    yield numbers, parts
                    numbers, parts, size = [], [], 0
                numbers.append(i)
                parts.append(part)
                size += len(part) + 1
        if parts:
            yield numbers, parts


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker process's encoder, kept with its cache from task to task."""
    return PieceEncoder(tokenizer_json)
