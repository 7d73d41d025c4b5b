"""Allowing and blocking web addresses by rules for hosts and paths.

A rule such as ``example.org/en/`` fits its host and all subdomains, wherever the
path starts with the rule's.  So each address has one possible rule for every
ending of its host and every rule length of its path.  A blocked Bloom filter of
the listed rules (one 64-bit block per rule, four bits each) passes the possible
hits on to an equality join with the rules, which removes the filter's false
positives.  The filter has a fixed size: longer lists let more false positives
through to the join and change no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _place(key: Column) -> tuple[Column, Column]:
    """The filter block of a key's hash and its four bits there."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftright(key, {n}) & 63 as int))") for n in (20, 28, 36, 44)]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    return F.pmod(key, F.lit(FILTER_BLOCKS)).cast("int"), mask


def _bloom_filter(keys: DataFrame) -> Column:
    """All blocks of the filter of ``key`` as one array of longs, FILTER_BLOCKS long."""
    block, mask = _place(F.col("key"))
    empty = keys.sparkSession.range(FILTER_BLOCKS).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("bigint").alias("mask"))
    blocks = keys.select(block.alias("block"), mask.alias("mask")).unionByName(empty)
    blocks = blocks.groupBy("block").agg(F.bit_or("mask").alias("mask"))
    return blocks.agg(F.array_sort(F.collect_list(F.struct("block", "mask"))).getField("mask")).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has ``rule`` (host, then the path from its first slash on; without
    one it fits any path) and ``verdict``.  The longest rule that fits wins; of
    equally long ones that with the longer host, then the greater verdict (block
    before allow).  Without one, ``rule`` is null and the verdict ``default``.  A
    null address has an empty host and path.  Columns with these names are
    replaced, all others stay, and so do repeated rows.
    """
    listed = rules.filter("rule is not null").select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("rule_host"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("rule_path"),
    ).withColumn("key", F.xxhash64("rule_host", "rule_path"))
    lengths = listed.agg(F.collect_set(F.length("rule_path"))).scalar()
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")

    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    possible = (
        judged.select("host", "path", F.explode(endings).alias("rule_host"))
        .select("*", F.explode(lengths).alias("n")).filter(F.col("n") <= F.length("path"))
        .withColumn("rule_path", F.expr("substring(path, 1, n)"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
    )
    block, mask = _place(F.col("key"))
    hits = possible.filter(F.get(_bloom_filter(listed), block).bitwiseAND(mask) == mask)
    order = F.struct(F.length("rule"), F.length("rule_host"), "verdict")
    found = hits.join(listed.drop("key"), ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), order).alias("_best")
    )
    out = judged.join(found, ["host", "path"], "left")
    rest = [c for c in judged.columns if c not in ("host", "path")]
    return out.select(*rest, "host", "path", F.col("_best.rule").alias("rule"),
                      F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
