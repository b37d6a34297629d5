"""Remove passages of 50 words or more that an earlier document already has.

A window is 50 consecutive words of a document.  A word goes when a window
over it also starts in a document with a smaller key; what is left keeps its
words and their order.

1. Every document is reduced to some of its six-word phrases, chosen by hash so
   that equal windows always share the phrase with the lowest one.  Phrases
   that occur in two documents confirm where passages may recur.
2. The recurring phrases travel to the documents that have them.  Each batch of
   documents gets an Aho-Corasick automaton of its own phrases and streams
   through it, which locates every occurrence.  So automata stay as small as a
   batch, and each document passes one, however many phrases there are.
3. Windows around an occurrence are compared over all documents by 128-bit
   fingerprints, and the smallest key of each is kept.

To the automata a document is a string with one character per word, so a match
tells the word's number at once.

Words are separated by ASCII white space and otherwise unchanged.  A document
with the same words as an earlier one is removed whole without comparing
windows.  Missing and empty texts have no words.  Keys should be unique: rows
with one key are judged together, rows without a key stay as they are and take
nothing from others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import saved, text_chunks, texts_of
from skyfare.llm.word_codes import RUN_BASES, Words, run_codes, words_of

WINDOW, PHRASE = 50, 6
PHRASES = WINDOW - PHRASE + 1
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()


def sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from the first on."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def one_character_per_word(words: Words) -> str:
    """All words, each as one of the 2^20 characters above the basic plane."""
    return ((words.code >> np.uint64(44)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def chosen_phrases(words: Words) -> np.ndarray:
    """First words of the phrases with the lowest code of some window."""
    code = run_codes(words.code, PHRASE)
    lowest = sliding_lowest(code, PHRASES)
    inside = words.room()[: len(lowest)] >= WINDOW
    # A phrase is chosen if one of the windows over it has its code; no window's lowest code is above it.
    window = np.full(len(lowest) + 2 * (PHRASES - 1), _MOST)
    window[PHRASES - 1 : PHRASES - 1 + len(lowest)] = np.where(inside, ~lowest, _MOST)
    return np.flatnonzero(~sliding_lowest(window, PHRASES) == code) if len(lowest) else np.empty(0, np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = words_of(batch.column("text"))
        spelled, start = one_character_per_word(words), chosen_phrases(words)
        phrases = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(start, words.first).astype(np.int32)),
            pa.array([spelled[i : i + PHRASE] for i in start.tolist()], pa.string()),
        )
        length = np.diff(words.first)
        whole = [pa.array(run_codes(words.code, length, words.first[:-1], base).view(np.int64)) for base in RUN_BASES]
        digest = [hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *whole, pa.array(length), pa.array(digest, pa.string()), phrases],
            ["doc_id", "words1", "words2", "n_words", "sha256", "phrases"],
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the windows whose lowest phrase the batch's automaton finds."""
    import ahocorasick

    for batch in text_chunks(batches):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in set(batch.column("phrases").flatten().to_pylist()):
            automaton.add_word(phrase)
        automaton.make_automaton()
        words = words_of(batch.column("text"))
        code = run_codes(words.code, PHRASE)
        last = np.fromiter((end for end, _ in automaton.iter(one_character_per_word(words))), np.int64)
        located = np.full(len(code), _MOST)
        located[last - PHRASE + 1] = code[last - PHRASE + 1]
        lowest = sliding_lowest(code, PHRASES)
        start = np.flatnonzero((sliding_lowest(located, PHRASES) == lowest) & (words.room()[: len(lowest)] >= WINDOW))
        text = words.text()[start]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(text)),
                pa.array((start - words.first[text]).astype(np.int32)),
                *(pa.array(run_codes(words.code, WINDOW, start, base).view(np.int64)) for base in RUN_BASES),
            ],
            ["doc_id", "at", "window1", "window2"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the words under the windows that start at ``at``."""
    for batch in text_chunks(batches):
        removed, digests, kept_texts = [], [], []
        for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist()):
            words = text.encode().split()
            edge = np.zeros(len(words) + WINDOW + 1, np.int32)
            start = np.array([i for i in at if i < len(words)], np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + WINDOW, -1)
            kept = np.cumsum(edge)[: len(words)] == 0
            left = b" ".join(compress(words, kept.tolist()))
            removed.append(len(words) - int(kept.sum()))
            digests.append(hashlib.sha256(left).hexdigest())
            kept_texts.append(left.decode())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "words1", "words2")), pa.array(removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
            ["doc_id", "words1", "words2", "n_cut", "cut_sha256", "cut_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    ``kept_text`` is set only where some but not all words went; the digest is
    that of the kept words joined by single blanks.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts, same = texts_of(docs), ["words1", "words2"]
    scan = saved(
        texts.mapInArrow(
            _scan, f"doc_id {key}, words1 long, words2 long, n_words long, sha256 string, phrases array<string>"
        ),
        "phrases",
    )
    firsts = saved(scan.groupBy(same).agg(F.min("doc_id").alias("first_id")), "firsts")
    first = F.col("doc_id") == F.col("first_id")
    distinct = scan.where(F.size("phrases") > 0).join(firsts, same).where(first)
    phrases = distinct.select("doc_id", *same, F.explode(F.array_distinct("phrases")).alias("phrase"))
    recurring = phrases.groupBy(F.xxhash64("phrase").alias("hash")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    recurring = saved(recurring.where("low < high").select("hash"), "recurring")
    owned = phrases.withColumn("hash", F.xxhash64("phrase")).join(recurring, "hash")
    owned = owned.groupBy("doc_id", *same).agg(F.collect_list("phrase").alias("phrases"))
    found = saved(texts.join(owned, "doc_id"), "candidates")

    windows = found.mapInArrow(_windows, f"doc_id {key}, at int, window1 long, window2 long")
    earliest = windows.groupBy("window1", "window2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    earliest = saved(earliest.where("low < high").drop("high"), "windows")
    later = windows.join(earliest, ["window1", "window2"]).where("doc_id > low")
    later = later.groupBy("doc_id").agg(F.collect_set("at").alias("at"))
    cut = found.drop("phrases").join(later, "doc_id").mapInArrow(
        _cut, f"doc_id {key}, words1 long, words2 long, n_cut long, cut_sha256 string, cut_text string"
    )
    cut = saved(cut.dropDuplicates(["doc_id", *same]), "cut")

    whole = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= WINDOW)
    joined = scan.drop("phrases").join(firsts, same, "left").join(cut, ["doc_id", *same], "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(NOTHING_SHA256)).otherwise(F.coalesce("cut_sha256", "sha256")).alias("kept_sha256"),
        F.when(~F.coalesce(whole, F.lit(False)), F.col("cut_text")).alias("kept_text"),
    )
