"""Drop lines that other documents have too, such as menus, footers and licence notes.

1. Every line is normalised (no white space at its ends, A-Z in lower case) and
   hashed to 128 bits.
2. Per hash, the documents that hold the line are counted.  Hashes of enough
   documents are shared lines; the first of these documents keeps them.
3. Shared lines find their places again by hash.  A line that stands in very
   many documents would send all of them to one task, so the lines with the most
   documents, a fixed number, are sent to the places instead.
4. Each text is put together again from the positions that stay.

Texts move once, for the last step; until then only hashes and positions do.
All of it is built-in SQL.

A missing or empty text is one empty line.  Rows with the same key count as one
document.  Rows without a key count as no document, but lose shared lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import saved, texts_of

WHITE_SPACE = " \t\n\v\f\r"
#: Shared lines that are broadcast: those of the most documents.  Any other has fewer than 1/1000 of all places.
BROADCAST_LINES = 1000


def normal_line(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """One row per document with what is left of its text.

    Lines of at least ``min_length`` characters that stand in ``min_documents``
    documents or more go, except in the document with the smallest key.
    Columns: doc_id, n_lines, n_dropped, kept_sha256, kept_text.
    """
    # Rows that repeat a key with another text are told apart by the text.
    texts = texts_of(docs).withColumn("version", F.xxhash64("text"))
    lines = texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", normal_line(F.col("line"))).where(F.char_length("line") >= min_length)
    code = [F.xxhash64("line").alias("code1"), F.xxhash64(F.lit(1), "line").alias("code2")]
    places = saved(lines.select("doc_id", "version", "at", *code), "lines")

    held = places.groupBy("code1", "code2").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"))
    shared = saved(held.where(F.col("documents") >= min_documents), "shared-lines")
    common = F.broadcast(shared.orderBy(F.desc("documents"), "code1", "code2").limit(BROADCAST_LINES))
    codes = ["code1", "code2"]
    rare = places.join(common, codes, "left_anti").join(shared, codes)
    repeats = places.join(common, codes).unionByName(rare).where(~F.col("doc_id").eqNullSafe(F.col("first")))
    dropped = repeats.groupBy(F.col("doc_id").alias("key"), F.col("version").alias("of")).agg(F.collect_set("at").alias("dropped"))

    cut = texts.select("doc_id", "version", F.split("text", "\n").alias("lines")).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("key")) & (F.col("version") == F.col("of")), "left"
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(every, "dropped"), lambda at: F.get("lines", at))
    )
    left = cut.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept_text"),
    )
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "kept_text")
