"""Token counts of documents by a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

First every task counts the pre-tokens of its own texts and passes on only
those it met often; the most frequent of all become a compact hash table of
lengths (a fixed number of slots) that is broadcast.  Then each document's
pre-tokens are looked up in that table, and the rest in a cache that each
worker fills by encoding what it has not met yet.  The table only saves time:
counts are the tokenizer's own whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.encoding import PieceEncoder, broadcast_tokenizer, worker_encoder
from basketry.llm.pieces import scan_pieces

#: Slots of the broadcast table (9 bytes each), and how often in about a million
#: characters a task must meet a pre-token to propose it.
SLOTS = 1 << 18
OFTEN = 8


def frequent_pieces(docs: DataFrame, text: str, tokenizer, limit: int) -> list[str]:
    """The ``limit`` pre-tokens that tasks met most often, over all documents; ties go by the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        for batch in batches:
            for _, parts in encoder.groups(batch.column(0).to_pylist(), lambda i, ids: None):
                pieces = scan_pieces(parts, encoder.spaced)
                _, first, counts = np.unique(pieces.hash, return_index=True, return_counts=True)
                often = counts >= OFTEN
                found = pieces.texts(first[often])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(counts[often])], ["piece", "n"])

    counted = docs.select(F.coalesce(text, F.lit(""))).mapInArrow(count, "piece string, n bigint")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(limit)
    return [r.piece for r in top.collect()]


def length_table(encoder: PieceEncoder, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts by slot; of pre-tokens that share a slot, the first stays."""
    hashes, lengths = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint8)
    if pieces:
        # Alone, a pre-token is a text of one piece, so it gets the hash it has inside any text.
        own = scan_pieces(pieces, encoder.spaced)
        counts = np.fromiter(map(len, encoder.encode_whole(pieces)), np.int64, len(pieces))
        keep = counts < 256
        slots, order = own.hash[keep][::-1] % np.uint64(SLOTS), own.hash[keep][::-1]
        hashes[slots], lengths[slots] = order, counts[keep][::-1]
    return hashes, lengths


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to documents.

    Counts are the tokenizer library's for the whole text without added
    special tokens; a null text counts as empty.  Columns that already have
    one of the three names are replaced, all others stay.  Repeated rows are
    counted each.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    frequent = frequent_pieces(docs, text, tokenizer, SLOTS // 4)
    table = spark.sparkContext.broadcast(length_table(PieceEncoder(tokenizer.value), frequent))

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, (hashes, lengths) = worker_encoder(tokenizer.value), table.value
        for batch in batches:
            texts = batch.to_pylist()
            totals = np.zeros(len(texts), np.int64)
            for numbers, parts in encoder.groups(texts, lambda i, ids: totals.__setitem__(i, len(ids))):
                pieces = scan_pieces(parts, encoder.spaced)
                slots = pieces.hash % np.uint64(SLOTS)
                counts = lengths[slots].astype(np.int64)
                missed = np.flatnonzero(hashes[slots] != pieces.hash)
                if len(missed):
                    rows = encoder.rows_of(pieces, missed)
                    counts[missed] = encoder.length[rows]
                np.add.at(totals, numbers, np.bincount(pieces.owner, counts, len(parts)).astype(np.int64))
            yield pa.array(totals)

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("bigint"), "n_tokens": n_tokens(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
