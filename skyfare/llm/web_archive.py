"""Write web pages as WARC archives and read them back with a merged capture index.

Writing.  Every page becomes one WARC 1.1 record.  Of pages with equal payloads
the one with the largest key is stored as a response; the others are revisit
records that name it and hold no payload.  Spark's text writer produces the
files: the blank lines that end a record are its line separator.

Reading.  The same separator, with the first line of the next record, splits
archives of any size into records.  A payload that happens to contain it is
stored in chunked transfer coding, cut inside the separator.

Index.  The captures of each archive are a run sorted by URL key and time.
Runs are dealt out by key range, and each range merges its runs with a loser
tree: one comparison per level replays only the path of the last winner.  Time
and key number are part of the ranges, so a URL with very many captures spreads
over several of them.  ``history_order`` rises along the whole history.

A missing payload is the empty payload, a missing address has the empty URL
key, and a missing time counts as the start of 1970.  Keys should be unique;
repeated ones give a record each.  Pages without a key are archived and come
back without one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.tables import new_folder, saved

BREAK = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
RECORDS_PER_FILE = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(r"^([A-Za-z-]+): ?(.*?)\r?$", re.M)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base 32, five hexadecimal digits at a time."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_roles(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``, the largest key with an equal payload where that is another page."""
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    digests = saved(pages.select("page_id", "digest"), "digests")
    largest = saved(digests.groupBy("digest").agg(F.max("page_id").alias("largest")), "payloads")
    others = digests.join(largest, "digest").where("page_id < largest")
    # By payload too: a key that stands for two pages may repeat one of them and be the only one with the other.
    others = others.select("page_id", "digest", F.col("largest").alias("refers_to")).distinct()
    return pages.join(saved(others, "revisits"), ["page_id", "digest"], "left")


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def records_of(pages: DataFrame) -> DataFrame:
    """One column ``value`` with the text of each page's record, without the blank lines that end it."""
    payload, revisit = F.col("payload"), F.col("refers_to").isNotNull()
    cut = F.split(payload, r"(?<=\r\n\r\nWARC)(?=/1\.1\r\n)")
    chunks = F.transform(cut, lambda part: F.concat(F.hex(F.octet_length(part).cast("long")), F.lit("\r\n"), part, F.lit("\r\n")))
    chunked = F.size(cut) > 1
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.when(chunked & ~revisit, F.lit("Transfer-Encoding: chunked"))
        .otherwise(F.concat(F.lit("Content-Length: "), F.octet_length(payload))),
        F.lit(BREAK),
        F.when(revisit, F.lit(""))
        .when(chunked, F.concat(F.array_join(chunks, ""), F.lit("0\r\n\r\n")))
        .otherwise(payload),
    )
    address = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    time = F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    fields = [
        (F.lit("WARC-Type"), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        (F.lit("WARC-Record-ID"), _urn(F.col("page_id"))),
        (F.lit("WARC-Date"), time),
        (F.lit("WARC-Target-URI"), address),
        (F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha1:"), "digest")),
        (F.lit("WARC-Profile"), F.when(revisit, F.lit(REVISIT_PROFILE))),
        (F.lit("WARC-Refers-To"), F.when(revisit, _urn(F.col("refers_to")))),
        (F.lit("Content-Type"), F.lit("application/http; msgtype=response")),
        (F.lit("Content-Length"), F.octet_length("http").cast("string")),
    ]
    # concat_ws leaves out the fields that a record does not have.
    header = F.concat_ws("\r\n", *(F.concat(name, F.lit(": "), value) for name, value in fields))
    return pages.withColumn("http", http).select(F.concat(F.lit(VERSION), header, F.lit(BREAK), "http").alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write gzip-compressed WARC files; ``pages`` has page_id, url, payload and captured_at."""
    writer = records_of(with_roles(pages)).write.option("lineSep", BREAK).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """Address with the host's labels reversed, so that the pages of a site sort together."""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname or ""
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}" if host else url


def unchunked(body: bytes) -> bytes:
    """Payload of a body in chunked transfer coding."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_record(record: str) -> tuple:
    """(page, url key, time, payload bytes, digest, type, page referred to) of one record."""
    header, _, content = record.removeprefix(VERSION).partition(BREAK)
    field = dict(_FIELD.findall(header))
    http, _, body = content.encode("utf-8")[: int(field["Content-Length"])].partition(b"\r\n\r\n")
    http_field = dict(_FIELD.findall(http.decode("ascii")))
    digest, size = field["WARC-Payload-Digest"].removeprefix("sha1:"), int(http_field.get("Content-Length", 0))
    if field["WARC-Type"] == "response":
        payload = unchunked(body) if "Transfer-Encoding" in http_field else body
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"damaged payload in record {field['WARC-Record-ID']}: {found} instead of {digest}")
    pages = [field.get(name, "")[len("<urn:page:") : -1] or None for name in ("WARC-Record-ID", "WARC-Refers-To")]
    return pages[0], url_key(field["WARC-Target-URI"]), field.get("WARC-Date", "1970"), size, digest, field["WARC-Type"], pages[1]


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page", "url_key", "captured", "payload_bytes", "payload_digest", "record_type", "refers"]
    for batch in batches:
        rows = [read_record(record) for record in batch.column("value").to_pylist()]
        if rows:
            columns = [pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, zip(*rows))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("archive")], [*names, "archive"])


def merge_runs(runs: Iterable[list]) -> Iterator:
    """Merge sorted lists with a loser tree.

    Each inner node keeps the loser of its match and passes the winner up, so
    the next winner is found by replaying one path from leaf to root.
    """
    sources = [iter(run) for run in runs]
    leaves = 1 << max(0, len(sources) - 1).bit_length()
    # An entry is (exhausted, item, run); exhausted runs lose every match.
    entries = [(0, item, i) if (item := next(s, None)) is not None else (1, (), i) for i, s in enumerate(sources)]
    entries += [(1, (), i) for i in range(len(sources), leaves)]
    winner, loser = [None] * leaves + entries, [None] * leaves
    for node in range(leaves - 1, 0, -1):
        winner[node], loser[node] = sorted((winner[2 * node], winner[2 * node + 1]))
    best = winner[1]
    while not best[0]:
        yield best[1]
        run = best[2]
        best = (0, item, run) if (item := next(sources[run], None)) is not None else (1, (), run)
        node = (run + leaves) >> 1
        while node:
            if loser[node] < best:
                best, loser[node] = loser[node], best
            node >>= 1


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range; rows of a run are in order already or nearly so."""
    tables = [batch for batch in batches if batch.num_rows]
    if not tables:
        return
    table = pa.Table.from_batches(tables)
    runs: dict[str, list] = {}
    keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "captured", "page_order")), range(table.num_rows))
    for archive, key in zip(table.column("archive").to_pylist(), keys):
        runs.setdefault(archive, []).append(key)
    order = pa.array([key[-1] for key in merge_runs(sorted(run) for run in runs.values())])
    place = pa.array(range(table.num_rows), pa.int64())
    base = TaskContext.get().partitionId() << 33
    table = table.take(order).append_column("history_order", pa.compute.add(place, base))
    yield from table.to_batches(max_chunksize=20_000)


def read_captures(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """The captures of all archives in ``folder``, in the order of the merged index."""
    records = spark.read.option("lineSep", BREAK + VERSION).text(folder)
    records = records.select("value", F.regexp_extract("_metadata.file_name", r"part-\d+-.*", 0).alias("archive"))
    raw = records.mapInArrow(
        _captures,
        "page string, url_key string, captured string, payload_bytes long, payload_digest string, "
        "record_type string, refers string, archive string",
    )
    page = F.col("page").cast(key_type)
    captures = raw.select(
        page.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers").cast(key_type).alias("refers_to"),
        "url_key",
        "captured",
        F.coalesce(F.lpad("page", 20, "0"), F.lit("")).alias("page_order"),
        "archive",
    )
    order = ["url_key", "captured", "page_order"]
    runs = saved(captures.sortWithinPartitions("archive", *order), "runs")
    ranges = runs.repartitionByRange(*order)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema) + ", history_order long"
    merged = ranges.mapInArrow(_merged, schema)
    return merged.withColumn("captured_at", F.to_timestamp("captured")).drop("page_order", "captured")


def archive_pages(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Archive page_id, url and html of ``pages``, read the archives back and return their captures."""
    chosen = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload"),
        F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))).alias("captured_at"),
    )
    folder = new_folder(pages, "archives")
    write_archives(chosen, folder)
    return read_captures(pages.sparkSession, folder, pages.schema["page_id"].dataType.simpleString())
