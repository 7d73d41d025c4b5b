"""Packing documents into fixed-length training sequences by concatenating and cutting.

The ids of all documents form one long run that is cut every ``length`` ids,
so only the very last sequence is padded.  Two passes place every document
without moving any text:

1. Each task encodes its documents, notes how many ids stand before each in
   its own partition, and the result is written to the shared folder.
2. A prefix sum over the partitions' totals (one row per partition) gives each
   document its place in the whole run.  A document that crosses a cut leaves
   one record per sequence it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.encoding import broadcast_tokenizer, worker_encoder
from basketry.session import run_folder

_ENCODED = "doc_id {id}, part int, start_in_part bigint, doc_tokens bigint, ids binary"


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Every document's ids as 4-byte integers, stored once with its place in its partition."""
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    tail = np.array([end_id], np.uint32)
    schema = _ENCODED.format(id=docs.schema[doc_id].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, before, part = worker_encoder(tokenizer.value), 0, TaskContext.get().partitionId()
        for whole in batches:
            for batch in (whole.slice(a, 1000) for a in range(0, whole.num_rows, 1000)):
                ids = [np.concatenate((x, tail)) for x in encoder.encode(batch.column(1).to_pylist())]
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = before + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(ends - counts), pa.array(counts),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                ], ["doc_id", "part", "start_in_part", "doc_tokens", "ids"])
                before = int(ends[-1])

    path = run_folder(spark, "encoded-documents")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of documents that fill sequences of ``length`` ids, each followed by ``end_id``.

    One row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and ``ids`` (little-endian 32-bit integers).  A null or
    empty text gives a piece with the end id alone; repeated rows are packed
    each; other columns are dropped.
    """
    encoded = _encoded(docs, tokenizer_path, end_id, doc_id, text)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_start") + F.col("start_in_part"))
    cuts = F.expr(f"sequence(at div {length}, (at + doc_tokens - 1) div {length})")
    pieces = placed.withColumn("sequence_id", F.explode(cuts))
    first = F.greatest(F.col("at"), F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    start = first - F.col("at")
    return pieces.select(
        "doc_id", start.alias("start"), (end - first).alias("length"), "doc_tokens", "sequence_id",
        (first - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - first) * 4).cast("int")).alias("ids"),
    )
