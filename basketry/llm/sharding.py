"""Dealing records into shards of nearly equal size by fixed virtual slots.

A hash of its key puts each record into one of ``SLOTS`` slots, for good.  A stored table says which
shard holds each slot.  When shards have drifted apart, or their number changes, some slots are given
to other shards: a new version of the table that lists only those, so earlier versions stay readable
and all records but those of the moved slots stay where they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import materialize

SLOTS = 4096
#: A map is edited when its fullest shard exceeds an equal part of all bytes by more than this share.
TOLERANCE = 0.001
_MAP = "version int, slot int, shard int"


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """The shard of every slot as of a version, by default the latest."""
    moves = spark.read.schema(_MAP).parquet(path)
    if version is not None:
        moves = moves.filter(F.col("version") <= version)
    latest = moves.groupBy("slot").agg(F.max_by("shard", "version").alias("shard"))
    return {r.slot: r.shard for r in latest.collect()}


def _store_moves(spark: SparkSession, path: str, version: int, moves: dict[int, int]) -> None:
    """Add a version to the map in ``path``: the slots that got another shard."""
    rows = [(version, slot, shard) for slot, shard in sorted(moves.items())]
    spark.createDataFrame(rows, _MAP).coalesce(1).write.mode("append").parquet(path)


def begin_slot_map(spark: SparkSession, path: str, shards: int) -> None:
    """Store version 0 of a map in a new folder, with the slots dealt out in turn."""
    _store_moves(spark, path, 0, {slot: slot % shards for slot in range(SLOTS)})


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The slots to move, with their new shards, so that all ``shards`` hold nearly the same.

    Every shard keeps its largest slots up to an equal part of the whole.  The others go, largest
    first, to whichever shard holds least.
    """
    fair = sum(sizes.values()) / shards
    loads = [0] * shards
    for slot, shard in placed.items():
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    if max(placed.values()) < shards and max(loads) <= fair * (1 + TOLERANCE):
        return {}
    loads, loose = [0] * shards, []
    for slot in sorted(placed, key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = sizes.get(slot, 0), placed[slot]
        if shard < shards and loads[shard] + size <= fair:
            loads[shard] += size
        else:
            loose.append(slot)
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    moves = {}
    for slot in loose:
        load, shard = lightest[0]
        heapq.heapreplace(lightest, (load + sizes.get(slot, 0), shard))
        if shard != placed[slot]:
            moves[slot] = shard
    return moves


def shard_records(records: DataFrame, map_path: str, shards: int = 16, key: Sequence[str] = ("doc_id",), size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0), ``place`` (in the shard, from 0 without gaps) and ``virtual_slot`` to records.

    ``map_path`` holds a map begun with ``begin_slot_map``.  It is edited if the number of shards is another
    now or their totals of ``size`` (null counts as 0) aren't nearly equal.  ``key`` should tell records apart: those
    with the same key, null included, share a slot and so a shard.  Repeated rows each get a place.
    Columns with the three names are replaced, all others stay.  Only the ``SLOTS`` totals and the map
    reach the Spark driver.
    """
    spark = records.sparkSession
    slot = F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")
    slotted = materialize(records.drop("shard", "place", "virtual_slot").withColumn("virtual_slot", slot), "slotted-records")
    totals = slotted.groupBy("virtual_slot").agg(F.coalesce(F.sum(size), F.lit(0)).alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r.virtual_slot: r["size"] for r in totals}

    placed = read_slot_map(spark, map_path)
    moves = rebalance(placed, sizes, shards)
    if moves:
        version = spark.read.schema(_MAP).parquet(map_path).agg(F.max("version")).first()[0] + 1
        _store_moves(spark, map_path, version, moves)
        placed |= moves

    filled, rows = [0] * shards, []
    for r in sorted(totals, key=lambda r: r.virtual_slot):
        shard = placed[r.virtual_slot]
        rows.append((r.virtual_slot, shard, filled[shard]))
        filled[shard] += r.n
    homes = spark.createDataFrame(rows, "virtual_slot int, shard int, _first long")
    others = [F.col(c) for c in slotted.columns if c != "virtual_slot"]
    within = Window.partitionBy("virtual_slot").orderBy(*key, F.xxhash64(*others))
    numbered = slotted.withColumn("_within", F.row_number().over(within)).join(F.broadcast(homes), "virtual_slot")
    return numbered.select(*others, "shard", (F.col("_first") + F.col("_within") - 1).alias("place"), "virtual_slot")
