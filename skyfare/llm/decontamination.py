"""Find benchmark passages inside training documents, also with words replaced.

A spaced seed is a fixed mask over consecutive words: the words under a ``1``
are hashed, those under a ``0`` are ignored.  Hashes of all benchmark windows
are joined with those of all document windows.  The masks are chosen so that an
item is hit wherever up to a fifth of its words is replaced.  Every hit is
then verified: item and document are laid over each other at the hit.  Of all
stretches with at least four equal words for each different one, the one with
the most equal words must hold enough of them.

Words are runs of letters and digits in lower case, so case, punctuation and
special blanks, such as no-break spaces, do not hide a passage.

The benchmark is read in blocks of bounded size; each block is sent to the
executors once and all documents pass it, so documents never move.  Missing
and empty texts hold no passage and items of fewer than five words name none.
Repeated rows are each reported;
equally good matches of one item in a document give the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import text_chunks, texts_of
from skyfare.llm.word_codes import Words, mixed, powers, words_of

#: Masks by the fewest words of the items they serve.  However 1 of 5, 2 of 10, or 3 of 15, 4 of 20
#: and 5 of 25 words are replaced, one of the masks fits between them.  Longer stretches can be cut
#: into such parts, one of which has no larger share replaced.
MASKS = {
    5: ("1111", "10111", "11011", "11101"),
    10: ("111011", "11000111", "1101100001"),
    15: ("111010011", "1101111", "1110010000101"),
}
#: Equal words that make an overlap; shorter items need four fifths of their words.
ENOUGH_WORDS = 13
#: Benchmark items in one block; their words and hashes take some 100 MB at 1,000 words each.
BLOCK_ITEMS = 20_000
TABLE_BITS = 24


def seeds(code: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask, for each position where the mask fits."""
    n = max(0, len(code) - len(mask) + 1)
    weight = powers(0x9FB21C651E98DF25, len(mask))
    total = np.zeros(n, np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            total += code[i : i + n] * weight[i]
    return mixed(total)


class Seeds(NamedTuple):
    """Hashes of one mask over a block of items, sorted, with the words they start at."""

    mask: str
    hash: np.ndarray
    word: np.ndarray


class Passages:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple]):
        self.key = [key for key, _ in items]
        words = normal_words(pa.array([text or "" for _, text in items], pa.string()))
        self.code, self.first = words.code, words.first
        length, room, item = np.diff(words.first), words.room(), words.text()
        least = np.array([0, *MASKS])[np.searchsorted([*MASKS], length, "right")]
        self.seeds = []
        self.table = np.zeros(1 << TABLE_BITS, bool)
        for words_needed, mask in [(n, mask) for n in MASKS if n in least for mask in MASKS[n]]:
            found = seeds(self.code, mask)
            served = least[item[: len(found)]] == words_needed
            word = np.flatnonzero((room[: len(found)] >= len(mask)) & served)
            word = word[np.argsort(found[word], kind="stable")]
            self.seeds.append(Seeds(mask, found[word], word))
            self.table[found[word] >> np.uint64(64 - TABLE_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, position of the item's first word in the text), each once."""
        room, text = words.room(), words.text()
        found = set()
        for mask, known, at in self.seeds:
            code = seeds(words.code, mask)
            likely = np.flatnonzero(self.table[code >> np.uint64(64 - TABLE_BITS)] & (room[: len(code)] >= len(mask)))
            low, high = np.searchsorted(known, code[likely], "left"), np.searchsorted(known, code[likely], "right")
            for i in np.flatnonzero(high > low):
                word = int(likely[i])
                in_item = at[low[i] : high[i]]
                items = np.searchsorted(self.first, in_item, "right") - 1
                shift = word - words.first[text[word]] - (in_item - self.first[items])
                found.update(zip([int(text[word])] * len(items), items.tolist(), shift.tolist()))
        yield from sorted(found)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int, str]]:
        """(text, item, first word, words compared, words equal, passage) of each item's best overlap in a text."""
        words = normal_words(texts)
        best = {}
        for text, item, shift in self.hits(words):
            own = self.code[self.first[item] : self.first[item + 1]]
            whole = words.code[words.first[text] : words.first[text + 1]]
            low, high = max(0, shift), min(len(whole), shift + len(own))
            equal = whole[low:high] == own[low - shift : high - shift]
            start, stop = best_stretch(equal)
            count = int(equal[start:stop].sum())
            enough = min(ENOUGH_WORDS, -(-4 * len(own) // 5))
            if count >= enough and count > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = (low + start, stop - start, count)
        for (text, item), (start, compared, count) in best.items():
            at = words.first[text] + start
            passage = words.data[words.start[at] : words.stop[at + compared - 1]].tobytes().decode("utf-8", "replace")
            yield text, item, start, compared, count, passage


def normal_words(texts: pa.Array) -> Words:
    """Runs of letters and digits of any script, in lower case."""
    return words_of(pc.utf8_lower(texts), None)


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words, of those with four or more for each different one."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])
    count = np.concatenate([[0], np.cumsum(equal)])
    # From each start, the last end at which the total is not lower.
    highest = np.maximum.accumulate(total[::-1])[::-1]
    last = np.searchsorted(-highest, -total, "right") - 1
    start = int(np.argmax(count[last] - count))
    # Different words at either end are left out.
    return int(np.searchsorted(count, count[start], "right")) - 1, int(np.searchsorted(count, count[last[start]], "left"))


def passage_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[Passages]:
    """The benchmark in blocks; the driver holds one at a time."""
    rows = benchmark.select(key, text).toLocalIterator()
    for first in rows:
        yield Passages([tuple(row) for row in chain([first], islice(rows, BLOCK_ITEMS - 1))])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    Columns: doc_id, item_id, start_word, n_compared, n_equal, passage (in
    lower case).  Clean documents have no row.
    """
    key, item_key = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    names = ["doc_id", "item_id", "start_word", "n_compared", "n_equal", "passage"]
    schema = f"doc_id {key}, item_id {item_key}, start_word long, n_compared long, n_equal long, passage string"

    def find(block: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in text_chunks(batches):
                if rows := list(passages.leaks(batch.column("text"))):
                    text, item, *rest = zip(*rows)
                    keys = batch.column("doc_id").take(pa.array(text))
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array([passages.key[i] for i in item]), *map(pa.array, rest)], names
                    )

        return texts_of(docs).mapInArrow(search, schema)

    found = [find(block) for block in passage_blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, with all their columns."""
    for block in passage_blocks(benchmark):
        clean = _clean_flag(docs.sparkSession.sparkContext.broadcast(block))
        docs = docs.where(clean(F.coalesce(F.col("text"), F.lit(""))))
    return docs


def _clean_flag(shared: Broadcast) -> Callable:
    """Column function: whether a text overlaps with no item of the block."""

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        flags = [pa.array([], pa.bool_())]
        for batch in text_chunks([pa.record_batch([texts], ["text"])]):
            part = np.ones(batch.num_rows, bool)
            part[[leak[0] for leak in shared.value.leaks(batch.column("text"))]] = False
            flags.append(pa.array(part))
        return pa.concat_arrays(flags)

    return clean
