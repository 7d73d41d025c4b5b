"""Near-copies of documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; documents link when theirs differ in at most
``max_bits``.  The bits form a ring of ``SEGMENTS`` consecutive segments.  If two
fingerprints differ in at most k bits, then from some segment on, the first l
segments differ in at most l * k / SEGMENTS bits together, for every l.  While
that budget is below one, the segments are equal: these make the key of an
equality join.  Its pairs must keep the budgets of the longer chains before all
bits are compared.

A group of near-copies can put very many fingerprints under one key.  Keys with
more than ``PAIRED`` fingerprints make no pairs; there each fingerprint is listed
under itself and every fingerprint half of ``max_bits`` away, and those that meet
are linked.  Both ways find exactly the links within ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.graph import connected_components
from basketry.session import materialize

SEGMENTS = 9
PAIRED = 32
SEED = 42
_EDGES = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles: bit i is set if it is in over half of their XXH64 hashes.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist(), strict=True)), "<u8", len(last)
    )
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[a:a + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _chain(first: int, length: int) -> int:
    """A signed mask of the bits of ``length`` segments from ``first`` on, around the ring."""
    bits = sum(1 << b for s in range(first, first + length) for b in range(_EDGES[s % SEGMENTS], _EDGES[s % SEGMENTS + 1]))
    return bits - (1 << 64) if bits >> 63 else bits


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that join the distinct ``fp`` values of ``prints`` as their links within ``max_bits`` do.

    ``max_bits`` must be even and below ``SEGMENTS``.
    """
    if max_bits % 2 or not 0 <= max_bits < SEGMENTS:
        raise ValueError("max_bits must be even, not negative and less than the number of segments")
    if not max_bits:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    budgets = {n * max_bits // SEGMENTS: n for n in range(1, SEGMENTS + 1)}  # the longest chain with each budget
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("ring"), F.col("fp").bitwiseAND(F.lit(_chain(i, budgets[0]))).alias("key"))
        for i in range(SEGMENTS)
    ]))
    keyed = prints.select("fp", keys.alias("k")).select("fp", "k.ring", "k.key")
    sizes = keyed.groupBy("ring", "key").agg(F.count("fp").alias("n")).filter("n > 1")
    shared = materialize(keyed.join(sizes, ["ring", "key"]), "fingerprint-keys")

    few = shared.filter(F.col("n") <= PAIRED)
    a, b = few.select("ring", "key", F.col("fp").alias("a")), few.select("ring", "key", F.col("fp").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for budget, length in budgets.items():
        if budget:
            masks = F.array(*[F.lit(_chain(i, length)) for i in range(SEGMENTS)])
            within &= F.bit_count(differing.bitwiseAND(masks[F.col("ring")])) <= budget
    pairs = a.join(b, ["ring", "key"]).filter(within).select("a", "b")

    flips = [0, *(sum(1 << b for b in c) for n in range(1, max_bits // 2 + 1) for c in combinations(range(64), n))]
    flips = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    many = shared.filter(F.col("n") > PAIRED).select("fp").distinct()
    near = many.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    met = near.groupBy("near").agg(F.collect_set("fp").alias("fps")).filter("size(fps) > 1")
    stars = met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).filter("a <> b")
    return pairs.unionByName(stars)


def near_copy_groups(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that a chain of fingerprints within ``max_bits`` connects.

    One row per document: ``doc_id``, ``text_hash`` (tells rows with the same id
    apart), ``fp`` (the fingerprint as a long), ``root`` (a fingerprint that
    names the group) and ``component_id`` (the group's smallest id; null if it
    has none).  A null text counts as empty; other columns are dropped.
    """

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_hash"), fingerprints(whole).alias("fp"))
    prints = materialize(own, "fingerprints")
    unique = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(unique.select("fp"), max_bits))
    rooted = unique.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    rooted = materialize(rooted, "rooted-fingerprints")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fp", "root", "component_id"), "fp", "left").select(
        "doc_id", "text_hash", "fp", "root", "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one whole document of each group: that with the smallest id (null last), then the smallest text hash."""
    groups = near_copy_groups(docs, shingle, max_bits, doc_id, text)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    # Structs with a null inside are equal, so ids need no null-safe comparison, and both steps share one shuffle of the texts.
    row = ["_near_copy_hash", "_near_copy_id"]
    kept = groups.groupBy("root").agg(first.alias("kept")).select(
        F.col("kept.text_hash").alias(row[0]), F.struct(F.col("kept.doc_id").alias("id")).alias(row[1])
    )
    hashed = docs.withColumns({row[0]: F.xxhash64(F.coalesce(F.col(text), F.lit(""))), row[1]: F.struct(F.col(doc_id).alias("id"))})
    return hashed.dropDuplicates(row).join(kept, row, "left_semi").drop(*row)
