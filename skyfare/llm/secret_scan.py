"""Find credentials in text.

Three steps, each only where the one before it found something: an
Aho-Corasick automaton passes over the text once and reports keywords; a
regular expression anchored at the keyword reads the candidate; for tokens
that carry a checksum, the checksum is worked out and compared.

Kinds of finding:

assign   a value of six or more characters given to a name such as ``password``
access   a cloud access key number: ``AKIA`` and at least 16 more characters
hex      24 or more lower-case hexadecimal digits in a row
github   a code-host token: prefix, 30 characters and their CRC-32 in base 62
npm      a package-registry token, built the same way

Positions count characters, the end is exclusive.  Findings of one kind never
overlap; different kinds may.  A missing or empty text has none.  Texts of any
length are read whole, and repeated rows each get their own findings.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.tables import text_chunks, texts_of

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
    "github": re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
}
#: Least length of the first group.
LEAST = {"assign": 6, "access": 20, "hex": 24, "github": 36, "npm": 36}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
HEX_DIGITS = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MASK = "[redacted]"


def checksum62(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    value, digits = zlib.crc32(text.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(1)
def _automaton():
    """Keywords in lower case; any long run of hexadecimal digits holds one of the four-digit words."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    for digits in product(HEX_DIGITS, repeat=4):
        automaton.add_word("".join(digits), ("hex", 4))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start and then in the order of KINDS."""
    # Lower-casing bytes changes ASCII letters alone, so positions stay.
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    read_to, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in _automaton().iter(folded):
        start = last + 1 - size
        if start < read_to[kind]:
            continue
        match = PATTERNS[kind].match(text, start)
        if not match:
            continue
        read_to[kind] = match.end()
        value = match[1]
        if len(value) >= LEAST[kind] and (kind in BASE_KINDS or checksum62(value[:30]) == value[30:]):
            found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Findings as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Findings of every document: counts by base kind, a digest of the base findings, and all of them."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [find_secrets(text) for text in batch.column("text").to_pylist()]
            base = [[span for span in spans if span[0] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            digest = pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digest, pa.array(map(listed, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return texts_of(docs).mapInArrow(
        scan, f"doc_id {key}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redacted(text: str) -> str:
    """``text`` with every finding, overlapping ones as one, replaced by a mask."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with credentials masked in the text; no text stays no text."""

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(text, redact(F.col(text)))
