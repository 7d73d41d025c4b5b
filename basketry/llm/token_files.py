"""Token files: documents' token ids in patched frame-of-reference blocks, in order of document id.

A token file is a Parquet folder with one row per document, so that Spark's own
committers write it to any store and lost tasks are redone safely:

* ``doc_id``; ``part`` and ``start_in_part``: the file part that holds the
  document and the ids before it there; ``n_tokens``;
* ``blocks``: the document's ids in blocks of ``BLOCK`` (the last is shorter);
* ``block_starts``: where each block starts in ``blocks``, so any range of ids
  can be read without decoding what is before it.

A block subtracts its smallest id and packs the differences at a width that
fits nine tenths of them.  The others ("exceptions") keep their low bits there
and stand whole in a list behind.  Layout, little-endian: smallest id (4
bytes), width in bits (1), number of exceptions (1), packed differences
(``BLOCK`` x width bits, highest bit first), positions of the exceptions (1
byte each), their differences (4 bytes each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.llm.encoding import broadcast_tokenizer, worker_encoder

BLOCK = 128
HEADER = 6
WIDTH_SHARE = 0.9
_BATCH_BLOCKS = 8192
_FILE = "doc_id {id}, part int, start_in_part bigint, n_tokens bigint, blocks binary, block_starts array<int>"


def _place(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    out[at[:, None] + np.arange(rows.shape[1])] = rows


def pack_blocks(texts: list[np.ndarray]) -> tuple[list[bytes], list[np.ndarray]]:
    """For the ids of each text its blocks, and the bytes at which they start."""
    counts = np.array([-(-len(ids) // BLOCK) for ids in texts], np.int64)
    values = np.concatenate([np.empty(0, np.uint32), *(
        np.pad(ids, (0, n * BLOCK - len(ids)), mode="edge") for ids, n in zip(texts, counts, strict=True) if n
    )]).reshape(-1, BLOCK)
    packed, starts, size = [], [np.empty(0, np.int64)], 0
    for a in range(0, len(values), _BATCH_BLOCKS):
        data, own = _pack(values[a:a + _BATCH_BLOCKS])
        packed.append(data.tobytes())
        starts.append(own + size)
        size += len(data)
    data, edges = b"".join(packed), np.concatenate((*starts, [size]))
    last = np.cumsum(counts)
    return (
        [data[edges[b - n]:edges[b]] for b, n in zip(last, counts, strict=True)],
        [edges[b - n:b] - edges[b - n] for b, n in zip(last, counts, strict=True)],
    )


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(values)
    low = values.min(1)
    values = values - low[:, None]
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(bits, 1)[:, int(np.ceil(WIDTH_SHARE * BLOCK)) - 1]
    outside = bits > width[:, None]
    exceptions = outside.sum(1)
    sizes = HEADER + width.astype(np.int64) * (BLOCK // 8) + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    _place(out, starts, low.astype("<u4").view(np.uint8).reshape(n, 4))
    out[starts + 4], out[starts + 5] = width, exceptions
    for w in np.unique(width[width > 0]):
        own = width == w
        each = np.unpackbits(values[own].astype(">u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2)[:, :, 32 - w:]
        _place(out, starts[own] + HEADER, np.packbits(each.reshape(len(each), -1), axis=1))
    block, position = np.nonzero(outside)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = (starts + HEADER + width.astype(np.int64) * (BLOCK // 8))[block]
    out[lists + rank] = position
    _place(out, lists + exceptions[block] + 4 * rank, values[block, position].astype("<u4").view(np.uint8).reshape(-1, 4))
    return out, starts


def unpack_blocks(blocks: list[bytes], starts: list[np.ndarray], counts: list[int]) -> list[np.ndarray]:
    """The ids of each text that ``pack_blocks`` packed; ``counts``: how many."""
    offsets = np.cumsum([0, *map(len, blocks)])
    data = np.frombuffer(b"".join(blocks), np.uint8)
    places = np.concatenate([np.empty(0, np.int64), *(s + a for s, a in zip(starts, offsets, strict=False))])
    ids = np.concatenate([np.empty(0, np.uint32), *(
        _unpack(data, places[a:a + _BATCH_BLOCKS]) for a in range(0, len(places), _BATCH_BLOCKS)
    )])
    first = BLOCK * np.cumsum([0, *map(len, starts)])
    return [ids[a:a + n] for a, n in zip(first, counts, strict=False)]


def _unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    low = data[starts[:, None] + np.arange(4)].copy().view("<u4")
    width, exceptions = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = data[(starts[own] + HEADER)[:, None] + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, 32 - w:] = np.unpackbits(packed, axis=1).reshape(len(own), BLOCK, w)
        values[own] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    block = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    lists = (starts + HEADER + width * (BLOCK // 8))[block]
    values[block, data[lists + rank]] = data[(lists + exceptions[block] + 4 * rank)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    return (values + low).reshape(-1)


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                     doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the ids to a new token file at ``path``.

    ``end_id`` is appended to each document.  Documents are sorted by id
    (nulls first, then by text), so repeated rows stand next to each other.  A
    null text counts as empty; other columns are not stored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tail = np.array([] if end_id is None else [end_id], np.uint32)
    schema = _FILE.format(id=docs.schema[doc_id].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, before, part = worker_encoder(tokenizer.value), 0, TaskContext.get().partitionId()
        for whole in batches:
            for batch in (whole.slice(a, 1000) for a in range(0, whole.num_rows, 1000)):
                ids = [np.concatenate((x, tail)) for x in encoder.encode(batch.column(1).to_pylist())]
                blocks, starts = pack_blocks(ids)
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = before + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(ends - counts), pa.array(counts),
                    pa.array(blocks, pa.binary()), pa.array(starts, pa.list_(pa.int32())),
                ], ["doc_id", "part", "start_in_part", "n_tokens", "blocks", "block_starts"])
                before = int(ends[-1])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token file with ``start``: the ids of all documents before each.

    Only the parts' totals, one row each, are summed up in one place.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


@F.arrow_udf(LongType())
def ids_crc32(blocks: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
    """The unsigned crc32 of a document's ids as little-endian 32-bit integers, decoded from its blocks."""
    found: list[int] = []
    for a in range(0, len(blocks), 1000):
        own = [np.array(s.values) for s in starts[a:a + 1000]]
        texts = unpack_blocks(blocks[a:a + 1000].to_pylist(), own, counts[a:a + 1000].to_pylist())
        found += [zlib.crc32(ids.astype("<u4").tobytes()) for ids in texts]
    return pa.array(found, pa.int64())
