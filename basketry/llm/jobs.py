"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per result.

``tables_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import add_leaks
from basketry.llm.encoding import tokenizer_path
from basketry.llm.license_scan import scan_licenses
from basketry.llm.packing import pack_documents
from basketry.llm.quality_model import learn_quality, score_quality
from basketry.llm.repetition import judge_repetition
from basketry.llm.simhash import near_copy_groups
from basketry.llm.sharding import begin_slot_map, shard_records
from basketry.llm.token_counts import count_tokens
from basketry.llm.token_files import ids_crc32, read_token_index, write_token_file
from basketry.llm.url_rules import judge_urls
from basketry.session import run_folder

#: The id that ends each document in token files and training sequences.
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept apart for testing: a quarter of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 1024 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).drop("text")


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back, and give each one's place, length and checksum."""
    path = run_folder(spark, "token-file")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    write_token_file(docs, path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_index(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("blocks", "block_starts", "n_tokens").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place and checksum."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID, length=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-copies' near-copies."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = near_copy_groups(docs, shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return judge_repetition(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that a quarter of the ids (``held_out``) took no part in."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels")
    model = learn_quality(docs, labels.filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


#: Hosts and paths that pages may or may not come from.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES.items()])
    rules = spark.range(1).select(F.inline(rows))
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the edits between them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = add_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks")).withColumnsRenamed({"start": "first_word"})


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes; one row per document with its shard and place there."""
    path = run_folder(spark, "slot-map")
    begin_slot_map(spark, path, 16)
    whole = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32")
    )
    return shard_records(docs, path, 16, key=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
