"""Finding licence notices in documents by diagonal voting.

Every pair of neighbouring words in a document is joined, by its hash, to the
places of the same pair in the templates.  A pair at word p of a document and
word q of a template votes for the diagonal p - q: a copy of the template puts
all its votes on one diagonal, and a word added or left out moves the rest to
the next.  Votes are bit masks of template places, so repeated rows change
nothing.  Neighbouring diagonals are merged and the span they cover is verified: hardly any word of the
template may be missing there, and hardly any foreign word may stand between its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence, and the label of each; every place where one stands counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Standard notices, at most 64 word pairs long; small changes are allowed.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}
#: Share of a notice's word pairs that must be found, how far apart merged diagonals may
#: be, and the fewest votes of a merged diagonal.
MIN_SHARE, MAX_SHIFT, MIN_VOTES = 0.8, 3, 2
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words: runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _NO_WORD), "")


def _pair_hashes(words: Column) -> Column:
    """The hash of each word with the next; the last word's, with none, equals no pair's."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every template: a table of fixed size."""
    rows = [F.struct(F.lit(t).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
            for texts, exact in ((PHRASES, True), (NOTICES, False)) for t, label in texts.items()]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words_of(F.col("template")))
    pairs = words.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"),
                         F.posexplode(_pair_hashes(F.col("words"))).alias("place", "hash"))
    return pairs.filter("place < pairs")


def license_matches(docs: DataFrame) -> DataFrame:
    """Places of phrases and notices in documents (``doc_id``, ``text_hash``, ``words``).

    Returns ``doc_id``, ``text_hash``, ``label``, ``exact`` (a phrase), ``start`` (first word,
    from 0) and ``share`` of the template's word pairs found there.
    """
    pairs = docs.select("doc_id", "text_hash", F.posexplode(_pair_hashes(F.col("words"))).alias("at", "hash"))
    key = ["doc_id", "text_hash", "template", "label", "exact", "pairs"]
    votes = pairs.join(F.broadcast(_templates(docs.sparkSession)), "hash").withColumn("diagonal", F.col("at") - F.col("place"))
    lines = votes.groupBy(*key, "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    lines = lines.filter((F.bit_count("mask") == F.col("pairs")) | ~F.col("exact") & (F.bit_count("mask") >= MIN_VOTES))

    order = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True)) | F.col("exact")
    runs = lines.withColumn("apart", apart).withColumn("run", F.sum(F.col("apart").cast("int")).over(order))
    spans = runs.groupBy(*key, "run").agg(
        F.min("diagonal").alias("start"), F.bit_or("mask").alias("mask"), (F.max("last") - F.min("first") + 1).alias("length")
    )
    share = F.bit_count("mask") / F.col("pairs")
    compact = F.col("length") <= (2 - MIN_SHARE) * F.col("pairs") + MAX_SHIFT
    return spans.withColumn("share", share).filter((F.col("share") >= MIN_SHARE) & compact).select(
        "doc_id", "text_hash", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "share"
    )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence labels of every document.

    One row per row of ``docs``: ``doc_id``, ``n_words``; ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of one,
    or null); ``base_labels`` and ``labels`` (phrases' and all, sorted and
    comma-joined); ``score`` (the largest share of a template found, 0 without
    a label).  A null text has no words; other columns are dropped.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_hash"), words_of(whole).alias("words"))
    base = F.when(F.col("exact"), F.col("label"))
    found = license_matches(own).groupBy("doc_id", "text_hash").agg(
        F.count(base).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    ).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    counted = own.select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["_id"]) & (counted["text_hash"] == found["_hash"])
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
