"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, stored as Parquet.  The first four
return whole documents with all their columns; the last returns the pieces that fill the sequences.

A null text counts as empty, so the first two stages reject it.  Of repeated rows, as of near-copies,
one stays: that with the smallest id, then the smallest hash of its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import add_leaks
from basketry.llm.encoding import tokenizer_path
from basketry.llm.jobs import END_ID, held_out
from basketry.llm.packing import pack_documents
from basketry.llm.quality_model import learn_quality, score_quality
from basketry.llm.repetition import judge_repetition
from basketry.llm.simhash import drop_near_copies
from basketry.session import materialize


def keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents that meet a condition on what ``judge`` adds, with all their own columns, whatever their names."""
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    kept = judge(docs.withColumnsRenamed(own)).filter(condition)
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the ``labels`` table, doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out())
    model = learn_quality(docs, labels)
    return keep(docs, lambda own: score_quality(own, model), "predicted = 1")


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents long enough that don't repeat themselves."""
    return keep(docs, judge_repetition, "kept")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs, shingle=3, max_bits=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return keep(docs, lambda own: add_leaks(own, benchmark), "size(leaks) = 0")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID, length=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_unrepetitive),
    ("near-copies", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
