"""Decide line by line what is content, and keep documents that have enough of it.

Every line is described by a few numbers: its length, its shares of symbols,
capitals, digits and repeated words, whether it ends like a sentence and
whether an earlier line is equal.  A linear-chain conditional random field
labels the lines of a document together as content or boilerplate, so that a
doubtful line follows its neighbours; the best labelling is found by Viterbi's
algorithm.  A document whose content lines hold at least half of its words
is kept, unless a base rule drops it first: fewer than 20 words, or more than
30 in 100 words inside eight-word runs that the text repeats.

The field is trained on a bounded sample of labelled documents: lines of good
documents count as content, unless several documents share them, counted over
all documents; lines of bad documents count as boilerplate.

Missing and empty texts have no words and fail.  Lines without words are left
out.  Equal texts get equal results.  Without any labelled document every line
is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.labelled import labelled_sample
from skyfare.llm.tables import text_chunks, texts_of
from skyfare.llm.word_codes import Words, mixed, run_codes, words_of

#: Most labelled documents that are fitted, and in how many of all documents a line is boilerplate.
SAMPLE_ROWS, SHARED_LINE_DOCUMENTS = 2048, 4
EPOCHS, STEP_SIZE = 60, 0.5
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEATED_RUN, LEAST_CONTENT = 20, 30, 8, 0.5
_BYTE = np.arange(256)
SYMBOL = np.isin(_BYTE, [ord(c) for c in "#*$%&|<>"])
CAPITAL = (_BYTE >= 65) & (_BYTE <= 90)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
MARK = np.isin(_BYTE, [ord(c) for c in "!?=_~^@\\/{}[]"])
SENTENCE_END = np.isin(_BYTE, [ord(c) for c in ".!?:;\"')"])
CONTENT = 1


class Lines(NamedTuple):
    """The lines with words of a text column."""

    first: np.ndarray  #: number of the first line of each text, and the count of all lines
    words: np.ndarray  #: words of each line
    code: np.ndarray  #: 64-bit code of each line's words
    repeated: np.ndarray  #: whether an earlier line of the text is equal, blanks included
    features: np.ndarray  #: one row per line


def runs_found_twice(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each code occurs more than once in its text."""
    owned = mixed(code ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(owned)
    same = owned[order[1:]] == owned[order[:-1]]
    twice = np.zeros(len(code), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice


def line_starts(words: Words) -> np.ndarray:
    """Whether each word is the first of its line."""
    line = np.cumsum(words.data == 10, dtype=np.int64)[words.start]
    text = words.text()
    new = np.ones(len(text), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    return new


def line_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Code and text of each line with words."""
    start = np.flatnonzero(line_starts(words))
    return run_codes(words.code, np.diff(start, append=len(words.code)), start), words.text()[start]


def lines_of(words: Words, texts: list[str]) -> Lines:
    text, new = words.text(), line_starts(words)
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(text))[: len(start)]
    low, high = words.start[start], words.stop[stop - 1]

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int64)])
        return (total[high] - total[low]) / np.maximum(high - low, 1)

    again = np.concatenate([[False], (words.code[1:] == words.code[:-1]) & ~new[1:]]) if len(text) else new
    again = np.concatenate([[0], np.cumsum(again)])
    count = stop - start
    repeated = np.fromiter(
        (is_repeated for whole in texts for is_repeated in _repeated_lines(whole)), bool, len(start)
    )
    features = np.stack(
        [
            np.ones(len(start)),
            np.minimum(count, 12) / 12,
            np.minimum(8 * share(SYMBOL), 1),
            np.minimum(1.5 * share(CAPITAL), 1),
            np.minimum(4 * share(DIGIT), 1),
            np.minimum(8 * share(MARK), 1),
            (again[stop] - again[start]) / count if len(start) else np.empty(0),
            SENTENCE_END[words.data[high - 1]].astype(float) if len(start) else np.empty(0),
            repeated.astype(float),
        ],
        axis=1,
    )
    code = run_codes(words.code, count, start)
    return Lines(np.searchsorted(start, words.first), count, code, repeated, features)


def _repeated_lines(text: str) -> Iterator[bool]:
    """For each line with a word, whether an earlier line is equal."""
    seen = set()
    for line in text.encode().split(b"\n"):
        if line and not line.isspace():
            yield line in seen
            seen.add(line)


def steps_of(first: np.ndarray) -> list[np.ndarray]:
    """Lines by their place in the text: all first lines, all second lines, ...

    Texts with more lines come first in each, so texts that go on are a prefix.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    going = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    return [first[:-1][order[:n]] + t for t, n in enumerate(going)]


class LineField(NamedTuple):
    """A conditional random field over the labels boilerplate (0) and content (1)."""

    weight: np.ndarray  #: of each feature, for content against boilerplate
    change: np.ndarray  #: score of each label (row) followed by each label (column)

    def label(self, lines: Lines) -> np.ndarray:
        """The best labels of all lines (Viterbi)."""
        own = np.stack([np.zeros(len(lines.words)), lines.features @ self.weight], axis=1)
        steps, back = steps_of(lines.first), np.zeros((len(own), 2), np.int8)
        best = own.copy()
        for before, now in zip(steps, steps[1:]):
            path = best[before[: len(now)], :, None] + self.change
            back[now] = path.argmax(axis=1)
            best[now] = own[now] + path.max(axis=1)
        label = best.argmax(axis=1)
        for before, now in zip(steps[-2::-1], steps[:0:-1]):
            label[before[: len(now)]] = back[now, label[now]]
        return label

    def gradient(self, lines: Lines, wanted: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the mean log-likelihood of ``wanted`` by weight and by change (forward-backward)."""
        own = np.stack([np.zeros(len(wanted)), lines.features @ self.weight], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        pairs = list(zip(steps, steps[1:]))
        for before, now in pairs:
            path = ahead[before[: len(now)], :, None] + self.change
            ahead[now] += np.logaddexp(path[:, 0], path[:, 1])
        for before, now in reversed(pairs):
            path = self.change + (own[now] + behind[now])[:, None, :]
            behind[before[: len(now)]] = np.logaddexp(path[:, :, 0], path[:, :, 1])
        total = ahead + behind
        chance = np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1]))
        change = np.zeros((2, 2))
        for before, now in pairs:
            before = before[: len(now)]
            path = ahead[before, :, None] + self.change + (own[now] + behind[now])[:, None, :]
            path = np.exp(path - np.logaddexp(total[now, 0], total[now, 1])[:, None, None])
            change -= path.sum(axis=0)
            np.add.at(change, (wanted[before], wanted[now]), 1)
        return lines.features.T @ (wanted - chance) / len(wanted), change / len(wanted)


def documents_with(docs: DataFrame, code: np.ndarray) -> np.ndarray:
    """In how many of all documents each line occurs; ``code`` is sorted and has no code twice."""
    shared = docs.sparkSession.sparkContext.broadcast(code)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = np.zeros(len(wanted), np.int64)
        for batch in text_chunks(batches):
            found, text = line_codes(words_of(batch.column("text")))
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            known = wanted[place] == found
            # A line that a document repeats counts once.
            pairs = np.unique(place[known] * batch.num_rows + text[known])
            total += np.bincount(pairs // batch.num_rows, minlength=len(wanted))
        line = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(total[line])], ["line", "documents"])

    counts = texts_of(docs).mapInArrow(count, "line long, documents long").groupBy("line").agg(F.sum("documents").alias("documents"))
    table, total = counts.toArrow(), np.zeros(len(code), np.int64)
    total[table.column("line").to_numpy()] = table.column("documents").to_numpy()
    return total


def fit_lines(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> LineField:
    """Train on the lines of at most ``rows`` labelled documents."""
    texts, good = labelled_sample(docs, labels, label, rows)
    field = LineField(np.eye(1, 9)[0], np.zeros((2, 2)))
    lines = lines_of(words_of(texts), texts.to_pylist())
    if not len(lines.words):
        return field
    text = np.repeat(np.arange(len(texts)), np.diff(lines.first))
    code, kind = np.unique(lines.code, return_inverse=True)
    shared = documents_with(docs, code)[kind] >= SHARED_LINE_DOCUMENTS
    wanted = (np.array(good, np.int64)[text] == 1) & ~shared
    steps = steps_of(lines.first)
    square = [1e-8, 1e-8]
    for _ in range(EPOCHS):
        slopes = field.gradient(lines, wanted.astype(np.int64), steps)
        square = [s + g**2 for s, g in zip(square, slopes)]
        field = LineField(*(old + STEP_SIZE * g / np.sqrt(s) for old, g, s in zip(field, slopes, square)))
    return field


def judge_lines(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts, base verdict and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = words_of(batch.column("text"))
            lines = lines_of(words, batch.column("text").to_pylist())

            def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                return np.diff(total[edges])

            start = np.flatnonzero(words.room() >= REPEATED_RUN)
            twice = start[runs_found_twice(run_codes(words.code, REPEATED_RUN, start), words.text()[start])]
            edge = np.zeros(len(words.code) + REPEATED_RUN + 1, np.int64)
            edge[twice] += 1
            edge[twice + REPEATED_RUN] -= 1
            letters = ((words.data & 0xC0) != 0x80) & ~np.isin(words.data, [9, 10, 11, 12, 13, 32])
            columns = [
                np.diff(words.first),
                per_text(letters, words.text_start),
                per_text(SYMBOL[words.data], words.text_start),
                per_text(lines.repeated, lines.first),
                per_text(np.cumsum(edge)[: len(words.code)] > 0, words.first),
                per_text(lines.words * (shared.value.label(lines) == CONTENT), lines.first),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names)

    judged = texts_of(docs).mapInArrow(judge, f"doc_id {key}, " + ", ".join(f"{n} long" for n in names[1:]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    share = F.when(F.col("n_words") > 0, F.col("content_words") / F.col("n_words")).otherwise(F.lit(0.0))
    return judged.select(
        *names[:-1], failed.alias("base_failed"), (~failed & (share >= LEAST_CONTENT)).alias("kept"), share.alias("content_share")
    )
