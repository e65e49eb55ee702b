"""The corpus operators applied to stored tables, each with its production settings.

Every job takes the session and a folder with one Parquet dataset per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.chat_format import format_chats
from drawlake.llm.decontaminate import find_leaks
from drawlake.llm.language_id import identify_language, learn_languages
from drawlake.llm.minhash import near_duplicates as similar_documents
from drawlake.llm.quality_rules import base_failed, passes, repetition
from drawlake.llm.secret_scan import RULES, find_secrets
from drawlake.llm.sharding import assign_shards
from drawlake.llm.simhash import near_duplicates
from drawlake.llm.source_mix import mix_slots
from drawlake.llm.url_filter import judge_urls
from drawlake.llm.warc import key_of, read_warc, write_pages
from drawlake.session import new_work_dir

SHARDS = 8
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Put every document into one of eight contiguous shards of nearly equal bytes."""
    sharded = assign_shards(_table(spark, source, "documents"), SHARDS)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharded.select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much every document repeats itself and say which ones to keep."""
    measured = _table(spark, source, "documents").select("doc_id", repetition(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"),
                           passes(F.col("m")).alias("kept"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, from which no language is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones."""
    docs = _table(spark, source, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """Order all documents so that every source has the same share of any stretch."""
    return mix_slots(_table(spark, source, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "source", "block", "slot", "row")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the secrets in every document, for removal and for revoking them."""
    found = find_secrets(_table(spark, source, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in RULES]
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Repair the turn order of all conversations and render them for chat training."""
    return format_chats(_table(spark, source, "conversations"))


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents into classes of near duplicates."""
    return near_duplicates(_table(spark, source, "documents"))


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents whose word shingles are nearly the same and say which ones to keep."""
    return similar_documents(_table(spark, source, "documents"))


def leaked_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark items that documents hold, so that they don't enter training."""
    return find_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Say for every crawled page whether its URL may be used."""
    return judge_urls(_table(spark, source, "pages").select("page_id", "url"), URL_RULES).drop("url")


def page_archive_records(spark: SparkSession, source: str) -> DataFrame:
    """Archive all crawled pages as WARC files and report each record as read back."""
    archive = new_work_dir(spark, "web-archive")
    pages = _table(spark, source, "pages")
    write_pages(pages, archive)
    kind = dict(pages.dtypes)["page_id"]
    full = F.col("payload").isNotNull()
    digest = F.when(full, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    size = F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes").cast("long"))
    return read_warc(spark, archive).select(
        key_of(F.col("record_id")).cast(kind).alias("page_id"), size.alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", key_of(F.col("refers_to")).cast(kind).alias("refers_to"))
