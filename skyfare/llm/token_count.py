"""Count a document's tokens without producing them.

A byte-pair tokenizer starts from single characters and keeps joining the
neighbouring pair that comes first in its merge order.  Each merge removes one
symbol, so the token count is the number of first symbols minus the number of
merges.  Pairs wait in a heap ordered by rank; the symbols form a linked list,
so a merge touches only its two neighbours.

No token of the vocabulary reaches across the start of a word, hence words are
counted alone and frequent ones are remembered.

Missing and empty texts have no tokens.  Texts of any length are counted
whole.  Repeated rows each get their own count.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import Remembered, text_chunks, texts_of

#: Words that each Python worker remembers, some 80 MB.
REMEMBERED_WORDS = 800_000
BLANK = "▁"
RUNS = re.compile(f"{BLANK}+[^{BLANK}]*")


class PairMerger:
    """Token counts for one sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [
            vocab.id_to_piece(i)
            for i in sorted(range(vocab.get_piece_size()), key=lambda i: (-vocab.get_score(i), i))
            if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i))
        ]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("this vocabulary joins words; they cannot be counted one by one")
        self.rank = {piece: r for r, piece in enumerate(pieces)}
        #: Neighbouring characters that some piece holds; no merge joins any others.
        self.neighbours = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.words = Remembered(self.count_word, REMEMBERED_WORDS)
        self.parts = Remembered(self.count_part, REMEMBERED_WORDS)

    def count_part(self, part: str) -> int:
        """Tokens of characters that may all merge."""
        rank, n = self.rank, len(part)
        # A character that the vocabulary lacks stands for its UTF-8 bytes.
        if n == 1:
            return 1 if part in rank else len(part.encode("utf-8"))
        symbols = n if part.isascii() else sum([1 if c in rank else len(c.encode("utf-8")) for c in part])
        find, pop, push = rank.get, heapq.heappop, heapq.heappush
        # Linked list over positions: a symbol starts at i and ends before end[i]; begin[i] is where the one before it starts.
        end, begin = list(range(1, n + 1)), list(range(-1, n))
        heap = [r << 32 | i for i in range(n - 1) if (r := find(part[i : i + 2])) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            entry = pop(heap)
            i = entry & 0xFFFFFFFF
            j = end[i]
            if not 0 < j < n:
                continue  # merged into its left neighbour meanwhile, or the last symbol
            k = end[j]
            if find(part[i:k]) != entry >> 32:
                continue  # one of the two has grown meanwhile
            merges += 1
            end[i], end[j] = k, 0
            if k < n:
                begin[k] = i
                if (r := find(part[i : end[k]])) is not None:
                    push(heap, r << 32 | i)
            h = begin[i]
            if h >= 0 and (r := find(part[h:k])) is not None:
                push(heap, r << 32 | h)
        return symbols - merges

    def count_word(self, word: str) -> int:
        """Tokens of a word and the one blank before it."""
        run, held, parts, start, total = BLANK + word, self.neighbours, self.parts, 0, 0
        for i, pair in enumerate(map(str.__add__, run, word), 1):
            if pair not in held:
                total += parts[run[start:i]]
                start = i
        return total + parts[run[start:]]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            words = [run[1:] for run in RUNS.findall(BLANK + text.replace(" ", BLANK))]
        else:
            words = text.split(" ")
        return sum(map(self.words.__getitem__, words))


@lru_cache(1)
def _merger(model: bytes) -> PairMerger:
    return PairMerger(model)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``model`` is the content of a sentencepiece BPE model, about half a
    megabyte; every executor gets it once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(shared.value)
        for batch in text_chunks(batches):
            tokens = [merger.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = texts_of(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
