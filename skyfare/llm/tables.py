"""Intermediate tables and small Arrow helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.workspace import workspace_root

#: Length of the longest texts that are remembered.
REMEMBERED_LENGTH = 64


class Remembered(dict):
    """Results of ``work`` for up to ``most`` texts; those over REMEMBERED_LENGTH are worked out each time."""

    def __init__(self, work: Callable, most: int):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, text: str):
        result = self.work(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[text] = result
        return result


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh folder for one run's table, under the cluster's shared folder."""
    return f"{workspace_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Cuts the lineage: later steps read the table, also after an executor is
    lost, and never repeat the work before it.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and text alone, under the names ``doc_id`` and ``text``; no text is the empty text."""
    return docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds ``limit`` bytes of ``text``, or one row if that is longer.

    Keeps the arrays that are computed per byte and word small, however long
    the texts of a batch are together.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        start, base = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(size, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start, base = stop, int(size[stop - 1])
    # Spark uses its workers again; what this stage has freed goes back to the system.
    pa.default_memory_pool().release_unused()


#: Bits of the filter that ``likely_among`` broadcasts: 8 MB at any size of the tables.
FILTER_BITS = 1 << 26


def likely_among(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``keys``, and a few others.

    A bitmap of hashed keys of fixed size goes to every executor, so texts that
    are not asked for need not be shuffled.  With very many keys it lets more
    rows through; a join afterwards is exact in any case.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = docs.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "part")
    return placed.where(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0).select(docs.columns)
