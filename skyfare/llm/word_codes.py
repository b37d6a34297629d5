"""Word and phrase fingerprints of whole Arrow text columns, without a Python loop.

A word's code is a polynomial over its bytes modulo 2^64, with a random number
per byte value and an odd base.  Prefix sums give the polynomial of every word
at once; the base has an inverse modulo 2^64, so where a word stands does not
matter.  Codes of runs of words are built from word codes in the same way, at
a cost that does not depend on the length of the run.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the arrays that hold a number per byte.
BLOCK = 1 << 18
_RANDOM = np.random.Generator(np.random.PCG64(20240607))
BYTE_VALUE = _RANDOM.integers(1, 1 << 64, 256, np.uint64, endpoint=False)
BYTE_BASE = 0x9E3779B97F4A7C15
#: Two bases for runs of words; fingerprints of 128 bits use both.
RUN_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

#: Bytes between words: ASCII white space, or anything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@lru_cache(1)
def _symbols() -> np.ndarray:
    """Which characters are no letter, mark or digit of any script; the last entry stands for all beyond the table."""
    return np.array([unicodedata.category(chr(i))[0] not in "LMN" for i in range(0x20000)] + [False])


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters, marks and digits of any script.

    Spaces, dashes and quotation marks beyond ASCII are gaps like those within.
    """
    inside = ~NOT_ALPHANUMERIC[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead].astype(np.int64) & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        point[more] = point[more] << 6 | data[lead[more] + i] & 0x3F
    symbol = _symbols()[np.minimum(point, 0x20000)]
    for i in range(4):
        inside[lead[symbol & (size > i)] + i] = False
    return inside


@lru_cache(12)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, ``count`` of them."""
    return _powers(base, max(BLOCK, 1 << int(count).bit_length()))[:count]


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the finishing steps of splitmix64)."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


class Words(NamedTuple):
    """The words of a text column, one text after the other."""

    data: np.ndarray  #: UTF-8 bytes of all texts
    text_start: np.ndarray  #: where each text starts in ``data``, and the end of the last
    start: np.ndarray  #: where each word starts in ``data``
    stop: np.ndarray  #: where each word ends
    code: np.ndarray  #: 64-bit code of each word
    first: np.ndarray  #: number of the first word of each text, and the count of all words

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.code))

    def text(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column without nulls, and where each text starts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    start = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[start[0] : start[-1]] if data else np.empty(0, np.uint8)
    return data, start - start[0]


def words_of(texts: pa.Array, gap: np.ndarray | None = WHITE_SPACE) -> Words:
    """Find and encode all words; ``gap`` tells the bytes between them, None: all but letters and digits."""
    data, text_start = bytes_of(texts)
    inside = alphanumeric(data) if gap is None else ~gap[data]
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    edge = text_start[(text_start > 0) & (text_start < len(data))]
    head[edge], tail[edge - 1] = inside[edge], inside[edge - 1]
    start, stop = np.flatnonzero(head), np.flatnonzero(tail) + 1
    code = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + BLOCK)))
        low, high = start[i], stop[j - 1]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data[low:high]] * powers(BYTE_BASE, high - low), out=total[1:])
        code[i:j] = total[stop[i:j] - low] - total[start[i:j] - low]
        code[i:j] *= powers(pow(BYTE_BASE, -1, 1 << 64), high - low)[start[i:j] - low]
        i = j
    return Words(data, text_start, start, stop, mixed(code), np.searchsorted(start, text_start))


def run_codes(code: np.ndarray, length: int | np.ndarray, start: np.ndarray | None = None, base: int = RUN_BASES[0]) -> np.ndarray:
    """Code of the ``length`` words from each word on, or from ``start``.

    Runs must end inside ``code``; without ``start`` there is one for each word
    but the last ``length - 1``.
    """
    n = len(code)
    if start is None:
        start = np.arange(max(0, n - length + 1))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(code * powers(base, n), out=total[1:])
    return mixed((total[start + length] - total[start]) * powers(pow(base, -1, 1 << 64), n + 1)[start])
