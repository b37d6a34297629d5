"""Text jobs over the tables of one folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import (
    decontamination,
    line_rules,
    near_duplicates,
    packing,
    phrases,
    repeated_lines,
    repeated_passages,
    secret_scan,
    text_quality,
    token_count,
    toxicity,
    web_archive,
)
from skyfare.llm.labelled import fold_of
from skyfare.sources.tables import read_table


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in packed sequences of at most 2,048 tokens."""
    tokenizer = token_count.read_vocabulary("byte_bpe_50k.json").decode("utf-8")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, as positions."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 4,096."""
    model = token_count.read_vocabulary("piece_bpe_32k.model")
    return token_count.count_tokens(read_table(spark, data_dir, "documents"), model)


def kept_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    return repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in four is kept out of the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fold in five is kept out of the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = text_quality.fit_quality(docs, labels.where(~held_out))
    return text_quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_line_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether its lines are mostly content."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return line_rules.judge_lines(docs, line_rules.fit_lines(docs, labels))


def unshared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that other documents have."""
    return repeated_lines.drop_shared_lines(read_table(spark, data_dir, "documents")).drop("kept_text")


def best_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of every language."""
    return phrases.best_phrases(read_table(spark, data_dir, "documents"))


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive holds it, in the order of the capture index.

    The pages have no capture time; their numbers, as seconds, stand in for it.
    """
    pages = read_table(spark, data_dir, "pages")
    return web_archive.archive_pages(pages, F.timestamp_seconds("page_id")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "history_order", "archive"
    )
