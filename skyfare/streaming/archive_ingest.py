"""Ingest zip downloads as they land, into typed coupon rows and a quarantine.

The stream's rows are archive files (``path``, ``content`` and so on) in
modification-time order, as the binary-file source delivers them.  Each
micro-batch unzips its archives on the executors, binds the coupon CSV lines
by header name and appends:

* good lines, typed like the leg table with their archive path, to
  ``<out>/coupons``;
* malformed lines (repeated header or wrong field count) to
  ``<out>/quarantine``.

Both tables are partitioned by micro-batch id and written with dynamic
partition overwrite.  When a batch is replayed after a failure it carries
the same files, so its rewrite replaces its own earlier output; together
with the stream checkpoint, every file is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.schemas import LEG_SCHEMA
from skyfare.sources import archives as Z

#: Archives of a micro-batch.  A large archive is unzipped by few tasks, so several keep a cluster busy.
FILES_PER_BATCH = 32

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def archive_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Archives landing in ``folder``, oldest first, as a binary-file stream."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("modificationTime", T.TimestampType(), False),
            T.StructField("length", T.LongType(), False),
            T.StructField("content", T.BinaryType(), True),
        ]
    )
    stream = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    return Z.normalize_listing(stream)


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Archive listings stored as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def _write_batch_partition(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_archive_ingest(files: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of archive files; returns the running query."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Kept for the two writes, so each archive is opened once.
        records = Z.csv_records(Z.zip_csv_lines(batch, ("coupon",))).persist()
        _write_batch_partition(
            Z.coupon_rows(records).withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/coupons"
        )
        _write_batch_partition(
            Z.quarantine(records).withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/quarantine"
        )
        records.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_coupons(spark: SparkSession, out_dir: str) -> DataFrame:
    """Coupon rows ingested so far, with their archive path."""
    schema = T.StructType([T.StructField("path", T.StringType())] + LEG_SCHEMA.fields
                          + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/coupons").drop("batch_id")


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines set aside so far."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine").drop("batch_id")
