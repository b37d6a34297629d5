"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import texts_of


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents.

    The rows with the lowest hashes of their keys are taken, so the sample is
    the same however the tables are stored.  Only it reaches the Spark driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = texts_of(docs).join(F.broadcast(chosen), "doc_id").select("text", "label", F.xxhash64("doc_id").alias("o"))
    table = found.toArrow().sort_by([("o", "ascending"), ("text", "ascending")]).slice(0, rows)
    texts = pa.array([], pa.string()) if not table.num_rows else table.column("text").combine_chunks()
    return texts, table.column("label").to_pylist()
