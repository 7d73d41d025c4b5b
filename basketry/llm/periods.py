"""Finding stretches of words that repeat with a fixed period, such as a sentence said ten times over.

A run is a stretch of words that equal those ``period`` words further, for the smallest such period, at
least four periods and ``MIN_WORDS`` words long, and as long as it can be.

Periods are solved by octaves (1, 2-3, 4-7, ...).  Long documents are exploded into tiles that overlap by
four of the octave's longest periods, so each part of a run is whole in some tile, and tiles are dealt
over all tasks.  Inside a tile, boundaries stand as close as the octave's shortest period.  For each
boundary the Z-function tells how far the words from there equal those one period further; where that
is long enough the boundary lies in a run, whose ends are then near.  What tiles find of the same
document and period comes together in one shuffle, and parts that overlap by a period are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

MIN_WORDS = 6
#: Words of a tile; octaves whose periods need more than that get tiles of 16 shortest periods.
TILE = 1 << 14
#: Words solved at once, and pairs of words compared at once; both bound memory.
_GROUP, _PAIRS = 1 << 20, 1 << 22
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, equal for equal words, and where each text begins; a number of its own ends each text."""
    seen: dict[bytes, int] = {}
    parts, begins, at = [], [], 0
    for i, text in enumerate(texts):
        words = text.split()
        parts += [np.fromiter(map(seen.setdefault, words, count(at)), np.int64, len(words)), [-1 - i]]
        begins.append(at)
        at += len(words) + 1
    return np.concatenate(parts).astype(np.int64), np.array(begins, np.int64)


def _agree(ids: np.ndarray, at: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` words from each place on equal those one period further; all must lie in ``ids``."""
    found = np.empty(len(at), bool)
    for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(length) // _PAIRS)) + 1):
        if len(own):
            first = np.cumsum(length[own]) - length[own]
            words = np.repeat(at[own] - first, length[own]) + np.arange(length[own].sum())
            found[own] = np.logical_and.reduceat(ids[words] == ids[words + np.repeat(period[own], length[own])], first)
    return found


def octave_runs(ids: np.ndarray, shortest: int, known: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) with a period from ``shortest`` to below its double; ``known`` has those of smaller periods."""
    if len(ids) < max(MIN_WORDS, 4 * shortest):
        return known[:0]
    # Of a boundary and all periods of the octave, those whose first words are equal.
    ahead = np.flatnonzero(np.repeat(ids[::shortest], shortest)[:len(ids) - shortest] == ids[shortest:]) + shortest
    at = (ahead // shortest - 1) * shortest
    period = ahead - at
    # At the first boundary inside a run, at least so many words equal those one period further.
    reach = np.maximum(MIN_WORDS - 1, 2 * period + 1)
    for share in (0, 1, 2, 3, 4, 8, 12, 15):
        fits = at + period + reach <= len(ids)
        place = at + np.minimum(share if share < 4 else reach * share // 16, reach - 1)
        fits[fits] = ids[place[fits]] == ids[(place + period)[fits]]
        at, period, reach = at[fits], period[fits], reach[fits]
    new = np.ones(len(at), bool)
    for start, end, smaller in known[known[:, 1] - known[:, 0] > shortest]:
        a, b = np.searchsorted(at, (start, end))
        new[a:b] &= (period[a:b] % smaller != 0) | (at[a:b] + period[a:b] > end)
    at, period, reach = at[new], period[new], reach[new]
    new = _agree(ids, at, period, reach)
    order = np.lexsort((at[new], period[new]))
    at, period, reach = at[new][order], period[new][order], reach[new][order]

    # Neighbouring boundaries lie in one run; it begins and ends less than a boundary's distance outside.
    apart = np.ones(len(at) + 1, bool)
    apart[1:-1] = (np.diff(period) != 0) | (np.diff(at) != shortest)
    first, last = np.flatnonzero(apart[:-1]), np.flatnonzero(apart[1:])
    runs = []
    for b, e, q in zip(at[first].tolist(), (at + reach)[last].tolist(), period[first].tolist(), strict=True):
        before = np.flatnonzero(ids[max(0, b - shortest):b] != ids[max(0, b - shortest) + q:b + q])
        start = max(0, b - shortest) + before[-1] + 1 if len(before) else max(0, b - shortest)
        after = np.flatnonzero(ids[e:e + shortest + 1][:len(ids) - e - q] != ids[e + q:e + q + shortest + 1])
        end = q + (e + after[0] if len(after) else min(e + shortest + 1, len(ids) - q))
        if end - start >= max(MIN_WORDS, 4 * q):
            runs.append((start, end, q))
    return np.array(runs, np.int64).reshape(-1, 3)


def tile_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) in ``ids`` with periods up to a quarter of ``longest`` words."""
    found, shortest = np.empty((0, 3), np.int64), 1
    while 4 * shortest <= longest:
        found = np.concatenate((found, octave_runs(ids, shortest, found)))
        shortest *= 2
    return found


def cut_tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """First and end word of the tiles of ``n`` words, with the least period and the period below which they answer for."""
    low, high = 1, 1
    while 4 * low <= max(n, 4):
        high = low * 2
        while n <= tile and 4 * high <= n or n > tile and 32 * high <= tile:
            high *= 2
        overlap = 4 * high
        size = n if n <= tile else max(tile, 2 * overlap)
        for first in range(0, max(1, n - overlap), max(1, size - overlap)):
            yield first, min(n, first + size), low, high
        low = high


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tile: int = TILE) -> DataFrame:
    """All runs of documents that have any: ``doc_id``, ``text_hash`` and the array ``runs``.

    ``runs`` holds ``start`` (word number, from 0), ``period`` and ``length``, in that order.  Words end at ASCII
    white space.  ``text_hash`` is the text's XXH64; rows with the same id and text have one result.  A null
    text has no words.
    """
    key = docs.schema[doc_id].dataType
    kind = [("doc_id", to_arrow_type(key)), ("text_hash", pa.int64())]
    whole = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_hash"), whole.alias("part"))
    tiles = pa.schema([*kind, ("part", pa.binary()), ("first", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])
    parts = pa.schema([*kind, ("start", pa.int64()), ("end", pa.int64()), ("period", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = batch.column("part")[i].as_py().encode().split()
                for first, end, low, high in cut_tiles(len(words), tile):
                    row = [*(batch.column(c).slice(i, 1) for c in ("doc_id", "text_hash")), *([v] for v in (b" ".join(words[first:end]), first, low, high))]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) if isinstance(v, list) else v for v, f in zip(row, tiles, strict=True)], schema=tiles)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, low, high = (batch.column(c).to_numpy() for c in ("first", "low", "high"))
            texts = batch.column("part").cast(pa.binary())
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(pa.compute.binary_length(texts).to_numpy()) // (6 * _GROUP))) + 1):
                ids, begins = word_ids(texts.take(pa.array(rows)).to_pylist())
                found = tile_runs(ids, int(np.diff(begins, append=len(ids)).max()))
                tile_no = np.searchsorted(begins, found[:, 0], side="right") - 1
                row, shift = rows[tile_no], first[rows[tile_no]] - begins[tile_no]
                mine = (low[row] <= found[:, 2]) & (found[:, 2] < high[row])
                columns = [batch.column(c).take(pa.array(row[mine])) for c in ("doc_id", "text_hash")]
                values = [(found[:, 0] + shift)[mine], (found[:, 1] + shift)[mine], found[:, 2][mine]]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values)], schema=parts)

    types = f"doc_id {key.simpleString()}, text_hash bigint"
    # A word and the blank behind it take two bytes, so texts up to this size are one tile.
    short = F.octet_length("part") <= 2 * tile
    long = own.filter(~short).mapInArrow(cut, f"{types}, part binary, first bigint, low bigint, high bigint")
    one = own.filter(short).select("*", F.lit(0).cast("long").alias("first"), F.lit(1).cast("long").alias("low"), F.lit(tile).cast("long").alias("high"))
    solved = [t.mapInArrow(solve, f"{types}, start bigint, end bigint, period bigint") for t in (one, long.repartition("text_hash", "first", "low"))]

    same = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "end")
    before = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    stitched = solved[0].unionByName(solved[1]).withColumn("apart", apart).withColumn("run", F.sum("apart").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    runs = stitched.groupBy("doc_id", "text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    return runs.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def collapse(text: str, runs: list[dict]) -> str:
    """The words of a text, one blank apart, without those in a run but outside its first period."""
    words = text.encode().split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, [r["start"] + r["period"] for r in runs], 1)
        np.add.at(edges, [r["start"] + r["length"] for r in runs], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tile: int = TILE) -> DataFrame:
    """Add ``runs`` (see ``periodic_runs``; empty without any) and ``collapsed`` to documents.

    ``collapsed`` is the text without a run's repetitions: of each run the first period stays.  Its words
    stand one blank apart; a null text gives an empty one.  Columns with the two names are replaced, all
    others stay, and so do repeated rows.
    """

    @F.arrow_udf("string")
    def collapsed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            yield pa.array([collapse(t.as_py(), r.as_py()) for t, r in zip(texts, runs, strict=True)], pa.string())

    whole = F.coalesce(F.col(text), F.lit(""))
    # Structs with a null inside are equal, so ids need no null-safe comparison.
    found = periodic_runs(docs, doc_id, text, tile).select(F.struct("doc_id", "text_hash").alias("_document"), F.col("runs").alias("_runs"))
    document = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_hash"))
    joined = docs.drop("runs", "collapsed").withColumn("_document", document).join(found, "_document", "left")
    runs = F.coalesce("_runs", F.array().cast(RUNS))
    return joined.withColumn("runs", runs).withColumn("collapsed", collapsed(whole, "runs")).drop("_document", "_runs")
