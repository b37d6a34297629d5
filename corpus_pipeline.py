"""Clean a folder's documents for training, stage by stage.

Each stage takes the documents that the one before it kept.  They are written
as Parquet and read again in between, so a stage can be repeated alone and no
work before it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from skyfare.llm.tables import saved
from skyfare.llm.token_count import read_vocabulary
from skyfare.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not find toxic."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest key of every class of near copies."""
    others = near_duplicates.near_duplicate_classes(docs).where(~F.col("is_first")).select("doc_id")
    return docs.join(saved(others, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked and the character count set anew."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json").decode("utf-8"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
