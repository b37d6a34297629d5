"""Find fixed phrases: words that stand together far more often than apart.

A phrase of two to four words is scored by how often it occurs against how often
its two parts do, at the cut where that is least.  To score a phrase, it and all
its parts must be counted, but nearly all runs of words in a large corpus are
rare, and a table of them would be far larger than the corpus.

1. Runs of words are dealt by hash to partitions of a bounded size.  Tasks send
   each partition short codes of the runs that they saw, and how often.
2. Each partition merges them into a Misra-Gries summary.  When it is full, all
   counts in it are lowered alike.  It has more places than the partition has
   occurrences for each time that a phrase must occur, so what is frequent
   enough is still there at the end.
3. A bitmap of fixed size tells all tasks which codes stayed.  They count those
   runs again, now by their text, and rare ones go.

So the counts are exact, though only the second step's survivors are counted.

Words are split at blanks and tabs, and phrases do not reach across punctuation
or line ends.  A-Z are put in lower case.  Each language is counted by itself;
rows without one are ``und``.  Missing and empty texts have no words, repeated
rows count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.llm.tables import saved, text_chunks
from skyfare.llm.word_codes import Words, mixed, words_of

LONGEST = 4
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAP = PIECE_END | np.isin(np.arange(256), list(b" \t"))
#: Places of a summary, and runs of words that a task sorts at once.
PLACES, SORTED_RUNS = 1 << 21, 1 << 22
#: Bits of the filter of frequent runs: 16 MB at any size of the tables.
FILTER_BITS = 1 << 27
#: Shares in which the best phrases of a language are first sought.
SHARES = 1024
_STEP = np.uint64(0x9FB21C651E98DF25)


class Runs(NamedTuple):
    """Runs of one to LONGEST words in some texts."""

    words: Words
    code: np.ndarray  #: 64-bit code of each run and its language
    first: np.ndarray  #: number of its first word
    last: np.ndarray  #: number of its last word


def runs_of(batch: pa.RecordBatch) -> Runs:
    """All runs of words that do not reach across the end of a piece."""
    words = words_of(pc.ascii_lower(batch.column("text")), GAP)
    text = words.text()
    # Pieces and texts are both numbered upwards, so their sum changes where one of them does.
    piece = np.cumsum(PIECE_END[words.data])[words.start] + text
    langs = batch.column("lang").dictionary_encode()
    seeds = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()]
    lang = np.array(seeds, np.uint64)[langs.indices.to_numpy()]
    code, number = mixed(words.code ^ lang[text]), np.arange(len(text))
    codes, firsts = [code], [number]
    for length in range(1, LONGEST):
        code = mixed(code[:-1] * _STEP + words.code[length:])
        whole = np.flatnonzero(piece[: len(code)] == piece[length:])
        codes.append(code[whole])
        firsts.append(whole)
    lasts = [first + length for length, first in enumerate(firsts)]
    return Runs(words, *map(np.concatenate, (codes, firsts, lasts)))


class Summary:
    """Misra-Gries summary: keeps all numbers that occur ``threshold`` times or more.

    It holds up to ``capacity`` numbers, which should be more than all
    occurrences divided by ``threshold``.  If it is not, the summary grows
    instead of losing a frequent number.
    """

    def __init__(self, threshold: int, capacity: int):
        self.threshold, self.capacity, self.lowered = threshold, capacity, 0
        self.code, self.count = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, code: np.ndarray, count: np.ndarray) -> None:
        """Add numbers with their counts, from rows or from another summary."""
        code, count = np.concatenate([self.code, code]), np.concatenate([self.count, count])
        order = np.argsort(code)
        code = code[order]
        new = np.flatnonzero(np.diff(code, prepend=~code[:1]))
        code, count = code[new], np.add.reduceat(count[order], new) if len(new) else count
        if len(code) > self.capacity:
            place = len(code) - self.capacity - 1
            least = int(np.partition(count, place)[place])
            if self.lowered + least < self.threshold:
                self.lowered += least
                stays = count > least
                code, count = code[stays], count[stays] - least
            else:
                self.capacity *= 2
        self.code, self.count = code, count

    def frequent(self) -> np.ndarray:
        """Numbers that may occur ``threshold`` times: all that do, and few others."""
        return self.code[self.count + self.lowered >= self.threshold]


def _filter_places(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a shortened code."""
    spread = mixed(short)
    return spread % np.uint64(FILTER_BITS), (spread >> np.uint64(32)) % np.uint64(FILTER_BITS)


def frequent_runs(texts: DataFrame, threshold: int) -> tuple[int, np.ndarray]:
    """Bits by which codes are dealt to partitions, and the filter of frequent codes."""
    # Two bytes or more for each word with its gap, and LONGEST runs start at each word.
    most = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * LONGEST // 2
    # Each partition gets half of the runs that its summary can tell apart, or fewer.
    bits = max(1, (2 * most // (PLACES * threshold)).bit_length())

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            code = np.concatenate(held)
            held.clear()
            code.sort()
            new = np.flatnonzero(np.diff(code, prepend=~code[:1]))
            code, count = code[new], np.diff(new, append=len(code))
            part, low = code >> np.uint64(64 - bits), (code >> np.uint64(32 - bits)).astype(np.uint32)
            edge = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            rows = [
                (int(part[i]), low[i:j][count[i:j] == 1].tobytes(), low[i:j][count[i:j] > 1].tobytes(),
                 count[i:j][count[i:j] > 1].tobytes())
                for i, j in zip(edge, edge[1:])
            ]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", "once", "often", "count"])

        for batch in text_chunks(batches):
            code = runs_of(batch).code
            held.append(code)
            size += len(code)
            if size >= SORTED_RUNS:
                yield summed()
                size = 0
        if size:
            yield summed()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part, codes, counts = Summary(threshold, PLACES), 0, [], []
        size = 0
        for batch in batches:
            for row in range(batch.num_rows):
                part, once, often, count = (column[row].as_py() for column in batch.columns)
                codes += [np.frombuffer(once, np.uint32), np.frombuffer(often, np.uint32)]
                counts += [np.ones(len(codes[-2]), np.int64), np.frombuffer(count, np.int64)]
                size += len(counts[-2]) + len(counts[-1])
                if size >= PLACES:
                    summary.merge(np.concatenate(codes), np.concatenate(counts))
                    codes, counts, size = [], [], 0
        if codes:
            summary.merge(np.concatenate(codes), np.concatenate(counts))
        short = np.uint64(part << 32) | summary.frequent().astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_filter_places(short)).astype(np.int64))], ["place"])

    runs = texts.mapInArrow(shorten, "part long, once binary, often binary, count binary")
    places = runs.groupBy("part").applyInArrow(summarise, "place long").withColumn("place", F.col("place") + 1)
    bucket = F.bitmap_bucket_number("place").alias("bucket")
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in places.groupBy(bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        bytes_ = np.frombuffer(row.bits, np.uint8)
        found[(row.bucket - 1) * len(bytes_) :][: len(bytes_)] = bytes_
    return bits, found


def run_texts(runs: Runs, chosen: np.ndarray) -> pa.Array:
    """The chosen runs as text, with one blank between words."""
    words = runs.words
    inside = ~GAP[words.data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    data = np.where(inside, words.data, ord(" ")).astype(np.uint8)[kept]
    place = np.cumsum(kept) - kept
    first, last = runs.first[chosen], runs.last[chosen]
    start = place[words.start[first]]
    size = place[words.start[last]] + words.stop[last] - words.start[last] - start
    offset = np.concatenate([[0], np.cumsum(size)])
    data = data[np.repeat(start - offset[:-1], size) + np.arange(offset[-1])]
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(data))


def count_phrases(docs: DataFrame, threshold: int = 30) -> DataFrame:
    """Exact counts (lang, phrase, count) of all runs of one to four words that occur ``threshold`` times.

    A row without a phrase has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits, found = frequent_runs(texts, threshold)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in text_chunks(batches, 1 << 21):
            runs = runs_of(batch)
            likely = np.arange(len(runs.code))
            for place in _filter_places(runs.code >> np.uint64(32 - bits)):
                likely = likely[found[place[likely] >> np.uint64(3)] >> (place[likely] & np.uint64(7)).astype(np.uint8) & 1 > 0]
            _, chosen, times = np.unique(runs.code[likely], return_index=True, return_counts=True)
            chosen = likely[chosen]
            text = runs.words.text()[runs.first[chosen]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text)), run_texts(runs, chosen), pa.array(times)], ["lang", "phrase", "count"]
            )
            words = pa.array(np.diff(runs.words.first))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.nulls(len(words), pa.string()), words], ["lang", "phrase", "count"])

    counted = texts.mapInArrow(count, "lang string, phrase string, count long")
    counted = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counted.where(F.col("phrase").isNull() | (F.col("count") >= threshold))


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def score_phrases(counts: DataFrame, covered: int = 80) -> DataFrame:
    """Score phrases (lang, phrase, a, l, r, score) from the counts of them and their parts.

    ``l`` and ``r`` are the counts of the two parts at the cut with the lowest
    score, two million times a / (l + r).  Phrases go that a longer one holds in
    ``covered`` percent of their occurrences or more.
    """
    runs = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = runs.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.size("words") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.call_function("div", _exact(F.col("a")) * 2_000_000, _exact(F.col("l")) + _exact(F.col("r")))
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def inside(length: int) -> Column:
        """All parts of ``length`` words that a longer phrase has."""
        parts = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: part(start, F.lit(length)))
        return F.when(F.size("words") > length, parts)

    held = phrases.select("lang", "a", F.explode(F.flatten(F.array_compact(F.array(*map(inside, range(2, LONGEST)))))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * covered)
    return lowest.join(held, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, threshold: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n (words of the language), score."""
    counts = saved(count_phrases(docs, threshold), "phrase-counts")
    scored = score_phrases(counts)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    # The best of every share first, so no task sorts all phrases of a language.
    groups = [Window.partitionBy("lang", share), Window.partitionBy("lang")]
    ranked = reduce(lambda rows, group: rows.withColumn("rank", F.row_number().over(group.orderBy(*order))).where(F.col("rank") <= best), groups, scored)
    words = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
