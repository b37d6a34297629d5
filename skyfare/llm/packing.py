"""Pack documents into token windows of one size with little padding.

Each document is tokenized and closed with an end token.  A document longer
than a window is first cut into full windows; only its remainder competes for
room.  Remainders are packed best-fit decreasing: longest first, each into the
open window with the least room that still holds it.  Open windows hang on a
segment tree indexed by remaining room, so the tightest one is found in
log2(window) steps.

Every input partition packs its own documents, so no rows move between tasks
and no task sees more than its partition; at most the last windows of a
partition stay partly empty.  Token numbers are not carried along: a piece
holds where it starts and ends in its document and a checksum of its tokens.

A missing or empty text is a document of the end token alone.  Equal lengths
are packed in the order of the rows.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyfare.llm.tables import Remembered, text_chunks, texts_of

#: A blank that continues or ends a run of white space belongs to that run, not to the next word.
BLANK_IN_RUN = re.compile(r"\s (?:\s|\Z)")

#: Words that each Python worker remembers, some 40 MB.
REMEMBERED_WORDS = 200_000

#: How a byte-level tokenizer cuts text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others are numbered from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Token numbers of whole texts, put together from those of remembered words.

    A byte-level tokenizer starts a new word at a single blank, so the words
    between such blanks can be encoded alone.  Texts with longer runs of white
    space around a blank, or with one of the tokenizer's special strings, are
    encoded whole.
    """

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        alphabet = byte_alphabet()
        self.merges = tiktoken.Encoding(
            "merges",
            pat_str=WORD_PATTERN,
            mergeable_ranks={bytes(alphabet[c] for c in text): number for text, number in vocabulary.items()
                             if text not in self.special},
            special_tokens={},
        )
        self.words = Remembered(self.encode_word, REMEMBERED_WORDS)

    def encode_word(self, word: str) -> bytes:
        """Token numbers of a word and the blank before it."""
        # The faster library knows the same merges; later letters may be new to its Unicode tables.
        if max(word, default="") < "\u0250":
            return np.array(self.merges.encode_ordinary(" " + word), "<u4").tobytes()
        return self.encode_whole(" " + word)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit token numbers of ``text``."""
        if BLANK_IN_RUN.search(text) or any(s in text for s in self.special):
            return self.encode_whole(text)
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(1)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


class OpenWindows:
    """Windows that still have room; a segment tree over the room finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of ``need`` or more."""
        node = need + self.leaves
        if not self.filled[node]:
            # Up to the first subtree on the right that holds a window, then down its left side.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Window and offset of every piece; ``lengths`` must fall or stay equal."""
    open_windows, windows, offsets, opened = OpenWindows(size), [], [], 0
    for length in lengths:
        window, room = open_windows.take(length) or (opened, size)
        opened += room == size
        windows.append(window)
        offsets.append(size - room)
        open_windows.add(window, room - length)
    return windows, offsets


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_token: int = 1) -> DataFrame:
    """One row per piece: its place in the document and in a packed sequence.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  Columns: doc_id,
    start (tokens of the document before the piece), length, ids_crc32,
    doc_tokens (with the end token), sequence_id, offset in the sequence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        keys, pieces, documents = [], array("q"), 0
        for batch in text_chunks(batches):
            keys.append(batch.column("doc_id"))
            for document, text in enumerate(batch.column("text").to_pylist(), documents):
                ids = encoder.encode(text) + end
                tokens = len(ids) // 4
                for start in range(0, tokens, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    pieces.extend((document, start, len(piece) // 4, zlib.crc32(piece), tokens))
            documents += batch.num_rows
        if not documents:
            return
        rows = np.frombuffer(pieces, np.int64).reshape(-1, 5)
        rows = rows[np.argsort(-rows[:, 2], kind="stable")]
        sequence, offset = best_fit_decreasing(rows[:, 2].tolist(), window)
        sequence = np.array(sequence) + (TaskContext.get().partitionId() << 32)
        columns = [pa.concat_arrays(keys).take(pa.array(rows[:, 0])), *(pa.array(rows[:, i]) for i in range(1, 5))]
        table = pa.table([*columns, pa.array(sequence), pa.array(offset, pa.int64())], NAMES)
        yield from table.to_batches(max_chunksize=50_000)

    schema = f"doc_id {key}, " + ", ".join(f"{name} long" for name in NAMES[1:])
    return texts_of(docs).mapInArrow(pack, schema)
