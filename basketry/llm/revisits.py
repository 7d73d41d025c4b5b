"""Resolving revisit records of a web archive to the page content they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without content.
It stands for the latest earlier full response of the same canonical address,
if no validator says that the content has changed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.scan import ordered_scan
from basketry.session import materialize

#: Headers that describe the stored content or one connection; a 304 answer may not replace them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")
#: Revisits of one response that one task joins; so at most one response in this many captures is split.
REVISITS_PER_TASK = 100_000
HEADERS_TYPE = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """An address without scheme, fragment, default port and empty parts, host lower-cased and query sorted.

    What isn't an address with ``://`` stays as it is.
    """
    part = lambda n: F.regexp_extract(url, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)(?:\?([^#]*))?", n)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)?$", "")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    query = F.array_join(F.array_sort(F.array_remove(F.split(part(3), "&"), "")), "&")
    return F.when(part(1) == "", url).otherwise(F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, new: Column) -> Column:
    """The stored headers with those of a 304 answer in place of equally named ones, where permitted."""
    permitted = F.filter(new, lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), permitted)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit record, with the content it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
    ``status``, ``headers`` (names and values) and ``payload``.  A full response has status 200.
    Returned are the revisit's ``record_id``, ``url`` and ``captured_at``; ``outcome``; and, if that is
    ``resolved``, ``response_id``, ``status``, the merged ``headers`` and ``payload``.  Other
    outcomes: ``changed`` (the ETag, or without one on both sides the Last-Modified date, differs) and
    ``missing`` (no earlier full response).  At equal times responses come first, then the order of
    record ids decides.  Revisits without an address, time or record id are ``missing``; a
    repeated record id counts once, and each revisit without one counts.

    The full responses of an address are numbered by a scan that splits addresses with very many
    captures, so that the latest earlier response is found by an equality join.
    """
    headers = F.coalesce("headers", F.array().cast(HEADERS_TYPE))
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    known = captures.filter(full | (F.col("kind") == "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", full.cast("int").alias("full"),
        F.regexp_replace(header(headers, "etag"), "^W/", "").alias("etag"), header(headers, "last-modified").alias("modified"),
    ).filter("record_id is not null and page is not null and captured_at is not null").dropDuplicates(["record_id"])
    order = [F.col("captured_at").asc(), F.col("full").desc(), F.col("record_id").asc()]
    numbered = ordered_scan(known, ["page"], order, "full", "version")
    responses = numbered.filter("full = 1").select(
        "page", "version", F.col("record_id").alias("response_id"), F.col("etag").alias("old_etag"), F.col("modified").alias("old_modified")
    )
    differs = F.coalesce(F.col("etag") != F.col("old_etag"), F.col("modified") != F.col("old_modified"), F.lit(False))
    matches = materialize(numbered.filter("full = 0").join(responses, ["page", "version"]).select(
        "record_id", F.when(~differs, F.col("response_id")).alias("response_id"), F.when(differs, "changed").otherwise("resolved").alias("outcome")
    ), "revisit-matches")
    revisits = captures.filter("kind = 'revisit'").select("record_id", "url", "captured_at", headers.alias("new"))
    unnamed = revisits.filter("record_id is null").select("record_id", "url", "captured_at", F.lit("missing").alias("outcome"))
    revisits = revisits.filter("record_id is not null").dropDuplicates(["record_id"])
    # A response with very many revisits is joined in parts, on several tasks; there are few such responses.
    parts = matches.groupBy("response_id").agg((F.count("record_id") / REVISITS_PER_TASK).cast("int").alias("more"))
    parts = F.broadcast(parts.filter("more > 0 and response_id is not null").withColumnRenamed("response_id", "source"))
    more = F.coalesce("more", F.lit(0))
    content = captures.filter(full).select(
        F.col("record_id").alias("source"), "status", headers.alias("stored"), "payload"
    ).join(parts, "source", "left").withColumn("part", F.explode(F.sequence(F.lit(0), more))).drop("more")
    content = content.dropDuplicates(["source", "part"])
    # Revisits without a response get keys of their own, so that they don't all meet in one task.
    sought = revisits.join(matches, "record_id", "left").withColumn("source", F.coalesce("response_id", "record_id"))
    sought = sought.join(parts, "source", "left").withColumn("part", F.pmod(F.hash("record_id"), more + 1)).drop("more")
    found = F.col("response_id").isNotNull()
    resolved = sought.join(content, ["source", "part"], "left").select(
        "record_id", "url", "captured_at", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "response_id",
        F.when(found, F.col("status")).alias("status"),
        F.when(found, merge_headers(F.col("stored"), F.col("new"))).alias("headers"),
        F.when(found, F.col("payload")).alias("payload"),
    )
    return resolved.unionByName(unnamed, allowMissingColumns=True)
