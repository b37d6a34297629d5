"""Zip downloads of the survey, read in place on the executors.

New survey quarters arrive as zip archives holding CSV members.  Spark's CSV
reader cannot open zip files, so the steps that run Python are those that open
archives: :func:`zip_members` cuts each archive into its members, still packed,
and :func:`zip_csv_lines` streams the lines out of each member in bounded
batches (``mapInPandas``).  Everything after that - field splitting, header
binding, malformed-line checks and typing - is built-in Spark SQL on the lines.

Input is a binary-file listing with ``path`` and ``content`` columns, as given
by ``spark.read.format("binaryFile")``; see :func:`read_archive_folder`.
Archives are dealt out by path and members by path and name, so an archive of
ten members is unpacked by up to ten tasks.  An archive must fit in task memory,
which ``binaryFile`` already requires (2 GiB per file); unpacked, it need not.

Rules:

* Only files whose path ends in ``.zip`` and members whose name ends in
  ``.csv`` (both case-sensitive) contribute lines; readme members, zips
  without CSV members and other files contribute nothing.
* Each member is read once.  Content is UTF-8; lines end with LF or CRLF, and
  the empty string after the final terminator is not a line.
* Line 1 of a member is its header.  Data lines bind to columns by header
  name, so members with different column orders read alike.
* A data line is malformed when it repeats the header or its quote-aware
  field count differs from the header's; blank lines are skipped.  A value
  that does not parse as a number becomes NULL and its line stays.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.schemas import (
    COUPON_HEADER_NAMES,
    COUPON_MEMBER_PREFIX,
    TICKET_HEADER_NAMES,
    TICKET_MEMBER_PREFIX,
)
from skyfare.sources.tables import typed_legs, typed_tickets

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("line_number", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("header_line", T.StringType(), False),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("data", T.BinaryType(), False),
        T.StructField("packed", T.BooleanType(), False),
        T.StructField("crc", T.LongType(), False),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("is_zip", T.BooleanType(), False),
        T.StructField("uncompressed_bytes", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("data_lines", T.LongType(), True),
    ]
)

# Lines handed from Python to Spark per Arrow batch.
LINES_PER_BATCH = 50_000

# Bytes of a member unpacked at once, and the flag of an encrypted member.
PIECE, ENCRYPTED = 1 << 20, 1

# Text between double quotes, where "" stands for a quote.  Possessive quantifiers never
# step back, so fields of any length take linear time and no stack.
QUOTED = r'(?:[^"]++|"")*+'
# A comma and the CSV field after it.  A quote that is never closed reaches to the end of the line,
# and text after the closing quote still belongs to the field.
CSV_FIELD = rf',("{QUOTED}"?+[^,]*+|[^,]*+)'


def read_archive_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Binary-file listing of a download folder: path, modification_time, length, content."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return normalize_listing(df)


def normalize_listing(files: DataFrame) -> DataFrame:
    """Accept either ``modificationTime`` (binaryFile) or ``modification_time``."""
    if "modificationTime" in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files


def member_kind(name: str) -> str:
    """``ticket``, ``coupon`` or ``other`` for a member name."""
    if name.endswith(".csv"):
        if name.startswith(TICKET_MEMBER_PREFIX):
            return "ticket"
        if name.startswith(COUPON_MEMBER_PREFIX):
            return "coupon"
    return "other"


def _open_zip(path: str, content: bytes) -> zipfile.ZipFile | None:
    if path is None or content is None or not path.endswith(".zip"):
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def _member_lines(zf: zipfile.ZipFile, name: str) -> Iterator[str]:
    with zf.open(name) as fh:
        for raw in fh:
            if raw.endswith(b"\n"):
                raw = raw[:-1]
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
            yield raw.decode("utf-8", errors="replace")


def _members(batches: Iterator[pd.DataFrame], kinds: tuple[str, ...] | None) -> Iterator[pd.DataFrame]:
    """The CSV members of every archive as they lie in it."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            zf = _open_zip(path, content)
            if zf is None:
                continue
            with zf:
                for info in zf.infolist():
                    name = info.filename
                    if not name.endswith(".csv") or info.is_dir() or (kinds is not None and member_kind(name) not in kinds):
                        continue
                    packed = info.compress_type == zipfile.ZIP_DEFLATED and not info.flag_bits & ENCRYPTED
                    if packed:
                        # Before the data, the member has a header of 30 bytes, its name and extra fields.
                        start = info.header_offset + 30 + sum(struct.unpack_from("<HH", content, info.header_offset + 26))
                        data = content[start : start + info.compress_size]
                    else:
                        data = zf.read(info)
                    yield pd.DataFrame([(path, name, data, packed, info.CRC)], columns=MEMBER_SCHEMA.fieldNames())


def _unpacked(data: bytes, packed: bool, crc: int) -> Iterator[bytes]:
    """A member's bytes, a megabyte at a time; a damaged member raises BadZipFile."""
    unzip, check, at = zlib.decompressobj(-zlib.MAX_WBITS), 0, 0
    waiting = b""
    while at < len(data) or waiting:
        if not waiting:
            waiting, at = data[at : at + PIECE], at + PIECE
        part = unzip.decompress(waiting, PIECE) if packed else waiting
        waiting = unzip.unconsumed_tail if packed else b""
        check = zlib.crc32(part, check)
        yield part
    if packed:
        part = unzip.flush()
        check = zlib.crc32(part, check)
        yield part
    if check != crc:
        raise zipfile.BadZipFile("a member of an archive is damaged")


def _lines_of(parts: Iterator[bytes]) -> Iterator[str]:
    """Lines of UTF-8 text without their ends, LF or CRLF."""
    begun = []
    for part in parts:
        first, *rest = part.split(b"\n")
        begun.append(first)
        if rest:
            for raw in (b"".join(begun), *rest[:-1]):
                yield raw.removesuffix(b"\r").decode("utf-8", errors="replace")
            begun = [rest[-1]]
    if last := b"".join(begun):
        yield last.decode("utf-8", errors="replace")


def _csv_lines_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols: dict[str, list] = {name: [] for name in LINE_SCHEMA.fieldNames()}

    def flush() -> pd.DataFrame:
        out = pd.DataFrame(cols)
        for v in cols.values():
            v.clear()
        return out.astype({"line_number": "int32"})

    for pdf in batches:
        for path, name, data, packed, crc in pdf.itertuples(index=False, name=None):
            header = ""
            for i, line in enumerate(_lines_of(_unpacked(data, packed, crc)), start=1):
                header = header if i > 1 else line
                for column, value in zip(cols.values(), (path, name, i, line, header)):
                    column.append(value)
                if len(cols["line"]) >= LINES_PER_BATCH:
                    yield flush()
    if cols["line"]:
        yield flush()


def spread(files: DataFrame) -> DataFrame:
    """Path and content, dealt out by path so that archives are opened in many tasks."""
    return normalize_listing(files).select("path", "content").repartition("path")


@F.pandas_udf(T.BooleanType())
def readable(path: pd.Series, content: pd.Series) -> pd.Series:
    """Whether a download is complete: false for a zip that does not open or has a damaged member."""

    def complete(name: str, data: bytes) -> bool:
        if name is None or not name.endswith(".zip"):
            return True
        try:
            with zipfile.ZipFile(io.BytesIO(data or b"")) as archive:
                return archive.testzip() is None
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return False

    return pd.Series([complete(name, data) for name, data in zip(path, content)], dtype=bool)


def zip_members(files: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The CSV members of all archives, one row each, still packed.

    ``kinds`` limits them to some of ``ticket``, ``coupon`` and ``other``.
    """
    def run(batches):
        return _members(batches, kinds)

    return spread(files).mapInPandas(run, MEMBER_SCHEMA)


def zip_csv_lines(files: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Every line of every CSV member: path, member, line_number, line, and the member's header_line.

    A pass that needs only some ``kinds`` of members never unpacks the others.
    """
    return zip_members(files, kinds).repartition("path", "member").mapInPandas(_csv_lines_batches, LINE_SCHEMA)


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            zf = _open_zip(path, content)
            if zf is None:
                rows.append((path, None, False, None, None, None))
                continue
            with zf:
                for info in zf.infolist():
                    kind = member_kind(info.filename)
                    data_lines = None
                    if kind in ("ticket", "coupon"):
                        data_lines = sum(
                            1 for i, line in enumerate(_member_lines(zf, info.filename)) if i > 0 and line != ""
                        )
                    rows.append((path, info.filename, True, int(info.file_size), kind, data_lines))
        out = pd.DataFrame(rows, columns=[f.name for f in INVENTORY_SCHEMA.fields])
        yield out.astype({"uncompressed_bytes": "Int64", "data_lines": "Int64"})


def archive_member_inventory(files: DataFrame) -> DataFrame:
    """What each downloaded file holds: one row per zip member, one per other file."""
    return spread(files).mapInPandas(_inventory_batches, INVENTORY_SCHEMA)


# ---------------------------------------------------------------------------
# CSV records on the JVM side


def split_csv_fields(line: Column) -> Column:
    """Quote-aware fields of a CSV line, quotes removed; the empty field after
    a trailing comma counts."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def value(field: Column) -> Column:
        quoted = F.replace(F.regexp_extract(field, f'^"({QUOTED})', 1), F.lit('""'), F.lit('"'))
        return F.concat(quoted, F.regexp_replace(field, f'^"{QUOTED}"?+', ""))

    return F.transform(raw, lambda field: F.when(field.startswith('"'), value(field)).otherwise(field))


def _kind_column(member: Column) -> Column:
    return (
        F.when(member.endswith(".csv") & member.startswith(TICKET_MEMBER_PREFIX), F.lit("ticket"))
        .when(member.endswith(".csv") & member.startswith(COUPON_MEMBER_PREFIX), F.lit("coupon"))
        .otherwise(F.lit("other"))
    )


def csv_records(lines: DataFrame) -> DataFrame:
    """Data lines of survey members with their fields and header, checked.

    Output: path, member, kind, line_number, line, fields, header_fields,
    and ``reason`` (``header``, ``field_count`` or NULL for a good line).
    Blank lines are dropped.
    """
    kind = _kind_column(F.col("member"))
    survey = lines.where(kind != "other").withColumn("kind", kind)
    joined = survey.where((F.col("line_number") > 1) & (F.col("line") != "")).select(
        "*", split_csv_fields(F.col("header_line")).alias("header_fields"), split_csv_fields(F.col("line")).alias("fields")
    )
    reason = (
        F.when(F.col("line") == F.col("header_line"), F.lit("header"))
        .when(F.size("fields") != F.size("header_fields"), F.lit("field_count"))
    )
    return joined.select(
        "path", "member", "kind", "line_number", "line", "fields", "header_fields", reason.alias("reason")
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected lines: path, member, line_number, line, reason."""
    return records.where(F.col("reason").isNotNull()).select("path", "member", "line_number", "line", "reason")


def _bind(records: DataFrame, names: dict[str, str]) -> DataFrame:
    # Each value is looked up once, in short expressions: Java never compiles a method of more than
    # 8,000 bytes, and the code made for these rows would run interpreted.
    values = records.select(
        "path",
        *[F.get("fields", (F.array_position("header_fields", h) - 1).cast("int")).alias(c) for c, h in names.items()],
    )
    return values.select("path", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in names])


def coupon_rows(records: DataFrame) -> DataFrame:
    """Good coupon lines typed like the leg table, with the archive ``path`` first."""
    good = records.where((F.col("kind") == "coupon") & F.col("reason").isNull())
    return typed_legs(_bind(good, COUPON_HEADER_NAMES), keep=("path",))


def ticket_rows(records: DataFrame) -> DataFrame:
    """Good ticket lines typed like the ticket table, with the archive ``path`` first."""
    good = records.where((F.col("kind") == "ticket") & F.col("reason").isNull())
    return typed_tickets(_bind(good, TICKET_HEADER_NAMES), keep=("path",))


def archive_period(path: Column) -> tuple[Column, Column]:
    """Survey year and quarter named in an archive file name (``..._YYYY_Q.zip``)."""
    pattern = r"_(\d{4})_(\d)\.zip$"
    year = F.regexp_extract(path, pattern, 1)
    quarter = F.regexp_extract(path, pattern, 2)
    return F.when(year != "", year.cast("int")), F.when(quarter != "", quarter.cast("int"))


def late_filings(coupons: DataFrame) -> DataFrame:
    """Per archive and filed period earlier than the archive's: line and itinerary counts.

    ``coupons`` holds typed coupon lines with their archive ``path``.
    """
    a_year, a_quarter = archive_period(F.col("path"))
    late = (F.col("year") < a_year) | ((F.col("year") == a_year) & (F.col("quarter") < a_quarter))
    return (
        coupons.where(F.col("year").isNotNull() & F.col("quarter").isNotNull() & late)
        .groupBy("path", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("itin_id").alias("itineraries"))
    )
