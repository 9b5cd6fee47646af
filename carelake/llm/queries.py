"""The corpus operators over the `documents` table, as queries of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    bpe,
    compression_classifier,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    ordering,
    quality_rules,
    repeated_passages,
    sharding,
    warc,
)
from carelake.llm.columns import text_or_empty, word_count
from carelake.session import new_work_path


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that meets its source's target."""
    sizes = mixing.stored(_documents(spark, source_dir).select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mixing.mix_sources(sizes).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"),
        "mix.copies")


def edited_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edit replaces the last quarter of a text by the start of the next one.
    """
    docs = _documents(spark, source_dir).select("doc_id", text_or_empty("text").alias("text"))
    docs = docs.withColumn("fp", fingerprints.fingerprint(F.col("text")))
    both = ordering.with_next(docs, "doc_id", F.struct("text", "fp"), "next")
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    both = both.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - quarter),
                                              F.substring(F.col("next.text"), F.lit(1), quarter)))
    both = both.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fp",
                       fingerprints.fingerprint(F.col("edited")).alias("edited_fp"), F.col("next.fp").alias("next_fp"))
    return both.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("fp")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edited_fp")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                       fingerprints.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_docs=10, counts_col="lines").select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard if there were 17."""
    docs = _documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 16, slot_col="slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_hash(F.col("doc_id"), 17).alias("grown_shard"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.quality_ledger(_documents(spark, source_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id", *[f"ledger.{f}" for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _documents(spark, source_dir).select("doc_id", "text")
    return bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> Column:
    """A quarter of the documents, set aside to measure what was learnt from the rest."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from documents that are not held out."""
    docs = _documents(spark, source_dir)
    profiles = language_id.learn_profiles(docs.where(~_held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learnt from labels that are not held out."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~_held_out()).select("doc_id", "quality")
    classifier = compression_classifier.learn_classifier(docs, labels, label_col="quality")
    return compression_classifier.score_quality(docs, classifier).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent or more."""
    return near_duplicates.near_duplicate_groups(_documents(spark, source_dir), words=4, percent=85).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the words of 20-word windows that occurred before."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(docs, counts_col="words").select(
        "doc_id", "words.n_words", "words.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written as web archives, equal ones once, and what the archives say of each."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    path = new_work_path(spark, "archives")
    warc.write_warc(pages, path)
    kind = pages.schema["page_id"].dataType
    columns = ("record_type", "record_id", "refers_to", "payload_digest", "payload_length")
    return warc.read_warc(spark, path, columns).select(
        warc.page_id(F.col("record_id")).cast(kind).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        warc.page_id(F.col("refers_to")).cast(kind).alias("refers_to"))
