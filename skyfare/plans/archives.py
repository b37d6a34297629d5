"""Jobs over the zip downloads: scans, inventory, quarantine and landing.

The downloads are given as a binary-file listing (the ``survey_archives``
table, with the columns ``spark.read.format("binaryFile")`` produces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skyfare.operators.medians import join_groups
from skyfare.operators.segments import fare_segments
from skyfare.schemas import LEG_SCHEMA, SEGMENT_SCHEMA, TICKET_SCHEMA
from skyfare.sources import archives as Z
from skyfare.sources.stage import read_stage, stored, write_stage
from skyfare.sources.tables import read_legs, read_table, read_tickets
from skyfare.workspace import table_location


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downloaded files of a data folder, as a binary-file listing."""
    return Z.normalize_listing(read_table(spark, data_dir, "survey_archives"))


def archive_records(files: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Checked CSV records of the members of the given kinds."""
    return Z.csv_records(Z.zip_csv_lines(files, kinds))


def zip_csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every CSV member of the zip downloads."""
    return Z.zip_csv_lines(archive_listing(spark, data_dir)).drop("header_line")


def archive_member_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, sizes and kinds of every downloaded file."""
    return Z.archive_member_inventory(archive_listing(spark, data_dir))


def ticket_csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticket rows of the ticket CSV members, bound by header name."""
    return Z.ticket_rows(archive_records(archive_listing(spark, data_dir), ("ticket",))).drop("path")


def coupon_csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed leg rows of the coupon CSV members, bound by header name."""
    return Z.coupon_rows(archive_records(archive_listing(spark, data_dir), ("coupon",))).drop("path")


def malformed_row_quarantine_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected ticket and coupon lines to the quarantine table."""
    records = archive_records(archive_listing(spark, data_dir), ("ticket", "coupon"))
    path = table_location(spark, data_dir, "quarantine", out_root)
    return stored(Z.quarantine(records), path)


def late_filing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon lines filed for an earlier quarter than their archive, per archive."""
    coupons = Z.coupon_rows(archive_records(archive_listing(spark, data_dir), ("coupon",)))
    return Z.late_filings(coupons)


def archive_fare_segments_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fare segments built straight from the zip downloads, written as a table."""
    files = archive_listing(spark, data_dir)
    tickets = Z.ticket_rows(archive_records(files, ("ticket",))).drop("path")
    legs = Z.coupon_rows(archive_records(files, ("coupon",))).drop("path")
    path = table_location(spark, data_dir, "archive_segments", out_root)
    write_stage(fare_segments(legs, tickets), path)
    return read_stage(spark, path, SEGMENT_SCHEMA)


# ---------------------------------------------------------------------------
# Incremental landing


def _archive_key(path_col):
    return F.substring(F.sha2(path_col, 256), 1, 20)


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def land_archives(spark: SparkSession, files: DataFrame, landed_root: str) -> None:
    """Append the rows of archives not landed yet to the landed ticket and leg tables.

    Landed rows are partitioned by a key of their archive path and written
    with dynamic partition overwrite, so landing an archive again replaces
    its own rows instead of doubling them.  The ledger of landed paths is
    appended only after both tables are written; a stop in between makes the
    next run land the same archives again, harmlessly.  Archives already in
    the ledger are skipped before any unzipping.  A damaged zip is neither
    landed nor recorded, so a good copy sent later under the same path is read.
    """
    ledger_path = f"{landed_root}/ledger"
    ledger = _read_or_none(spark, ledger_path)
    fresh = files if ledger is None else files.join(ledger.select("path"), "path", "left_anti")
    fresh = fresh.select("path", "modification_time", "length", "content", F.xxhash64("content").alias("copy"))
    # Every archive is tested once, and the three writes below read only those that passed.
    passed = stored(fresh.where(Z.readable("path", "content")).select("path", "copy"), f"{landed_root}/readable")
    if passed.isEmpty():
        return
    fresh = join_groups(fresh, passed, ["path", "copy"], "left_semi").drop("copy")

    for kind, rows, table in (
        ("ticket", Z.ticket_rows, "tickets"),
        ("coupon", Z.coupon_rows, "legs"),
    ):
        landed = rows(archive_records(fresh, (kind,))).withColumn("archive", _archive_key(F.col("path")))
        (
            landed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive")
            .parquet(f"{landed_root}/{table}")
        )
    (
        fresh.select("path", "modification_time", F.current_timestamp().alias("landed_at"))
        .write.mode("append")
        .parquet(ledger_path)
    )


def landed_legs(spark: SparkSession, landed_root: str) -> DataFrame | None:
    """Typed legs landed from archives, or None before the first landing."""
    df = _read_or_none(spark, f"{landed_root}/legs")
    return None if df is None else df.select(*LEG_SCHEMA.fieldNames())


def landed_tickets(spark: SparkSession, landed_root: str) -> DataFrame | None:
    """Typed tickets landed from archives, or None before the first landing."""
    df = _read_or_none(spark, f"{landed_root}/tickets")
    return None if df is None else df.select(*TICKET_SCHEMA.fieldNames())


def incremental_segment_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land new archives, then rebuild the segments over old and new rows.

    Rerunning over the same archives lands nothing new and gives the same
    segments.  The rebuilt segments replace the previous segments table of
    the landed data.
    """
    landed_root = table_location(spark, data_dir, "landed", out_root)
    land_archives(spark, archive_listing(spark, data_dir), landed_root)
    legs = read_legs(spark, data_dir)
    tickets = read_tickets(spark, data_dir)
    new_legs = landed_legs(spark, landed_root)
    new_tickets = landed_tickets(spark, landed_root)
    if new_legs is not None:
        legs = legs.unionByName(new_legs)
    if new_tickets is not None:
        tickets = tickets.unionByName(new_tickets)
    path = f"{landed_root}/segments"
    write_stage(fare_segments(legs, tickets), path)
    return read_stage(spark, path, SEGMENT_SCHEMA)
