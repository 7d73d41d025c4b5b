"""Quality rules on how much of a document repeats itself, measured for whole batches with numpy.

Words end at ASCII white space.  Every word gets a 64-bit hash, and word n-grams
roll over the hashes of their words.
The verdict rejects a document when duplicated n-grams of some length, or
duplicated lines, hold too many of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.rolling import FACTOR, HashedWords, byte_flags, mixed, text_groups

#: Largest share of a document's word characters inside word n-grams that it has had before, by n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share inside lines equal to an earlier line.
MAX_LINE_SHARE = 0.20
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in _COUNTS) + ",line_share:double,ngram_excess:double>"
_BLANK, _SYMBOL = byte_flags(b" \t\n\x0b\x0c\r"), byte_flags(SYMBOLS)


def _found_again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those have an equal one before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts and shares of each UTF-8 text; all are 0 for a text without words."""
    n = len(texts)
    found = HashedWords(texts, _BLANK)
    data, start, end, owner, words = found.data, found.start, found.end, found.owner, found.hash
    total = lambda owner, what=None: np.bincount(owner, what, n).astype(np.int64)
    chars = np.zeros(len(data) + 1, np.int32 if len(data) < 1 << 31 else np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    before = np.concatenate(([0], np.cumsum(chars[end] - chars[start])))
    word_chars = total(owner, np.diff(before))

    ends = np.flatnonzero(data == 10)
    begins = np.concatenate(([0], ends[:-1] + 1))[:len(ends)]
    first_word, next_word = np.searchsorted(start, begins), np.searchsorted(start, ends)
    real = next_word > first_word
    line_owner = found.owner_of(begins[real])
    lines = found.span_hash(begins[real], ends[real])
    _, later = _found_again(lines + mixed(line_owner.astype(np.uint64) * FACTOR))
    line_chars = (before[next_word] - before[first_word])[real]

    def repeated(size: int, first_too: bool) -> np.ndarray:
        """Which words stand in a window of ``size`` words found before in the text, or, with ``first_too``, found twice."""
        covered = np.zeros(len(words) + 1, np.int64)
        if len(words) >= size:
            keys = np.zeros(len(words) - size + 1, np.uint64)
            for i in range(size):
                keys = keys * FACTOR + words[i:len(words) - size + 1 + i]
            inside = np.flatnonzero(owner[:len(keys)] == owner[size - 1:])
            twice, later = _found_again(mixed(keys[inside]) + mixed(owner[inside].astype(np.uint64) * FACTOR))
            again = inside[twice if first_too else later]
            covered[again] += 1
            covered[again + size] -= 1
        return np.cumsum(covered)[:-1] > 0

    share = lambda part: part / np.maximum(word_chars, 1)
    excess = np.zeros(n)
    for size, most in MAX_NGRAM_SHARE.items():
        excess = np.maximum(excess, share(total(owner, np.diff(before) * repeated(size, False))) / most)
    return {
        "n_words": total(owner), "word_chars": word_chars, "n_symbols": total(found.owner_of(np.flatnonzero(_SYMBOL[data]))),
        "n_dup_lines": total(line_owner[later]), "n_repeat_words": total(owner[repeated(3, True)]),
        "line_share": share(total(line_owner[later], line_chars[later])), "ngram_excess": excess,
    }


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add repetition measures and the verdict ``kept`` to documents.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word, equal to an earlier line);
    ``n_repeat_words`` (words in three-word windows found twice or more);
    ``line_share`` (characters in duplicate lines); ``ngram_excess`` (the largest share
    of characters in duplicated n-grams, over what its length allows);
    ``base_failed`` (fewer than ``MIN_WORDS`` words, or over half of them in
    repeated windows).  A very long text needs about twenty times its size in one worker.  A null text has no words, so it isn't kept.  Columns
    with these names are replaced, all others stay.
    """

    @F.arrow_udf(_TYPE)
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [measure(group) for group in text_groups(batch.cast(pa.binary()).to_pylist())]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in found[0]], list(found[0]))

    names = [*_COUNTS, "line_share", "ngram_excess"]
    rest = [F.col(c) for c in docs.columns if c not in {*names, "base_failed", "kept"}]
    measured = docs.select(*rest, measures(F.coalesce(F.col(text), F.lit(""))).alias("_measures"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.select(*rest, *[F.col(f"_measures.{c}").alias(c) for c in names])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("line_share") <= MAX_LINE_SHARE) & (F.col("ngram_excess") <= 1))
    )
