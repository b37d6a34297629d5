"""Stage tables: write a DataFrame once and read it back with fixed types.

A stage lets a later step run alone, and cuts the lineage of long plans.
Stages are Parquet by default, so types survive the round trip and text such
as the carrier code ``NA`` stays text.  CSV stages are supported for
exchange; they are read back with the declared schema (no inference), no
index column, and only the empty field taken as NULL.

Every write makes a new version in a folder of its own.  One row in the
stage's list of versions, written last, makes it the current one.  So a stage
always gives the newest complete version, a write that stops halfway changes
nothing, and DataFrames that read an earlier version can still be used.  Old
versions are kept until someone deletes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = "number long, version string"


def _newest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # Writers at the same time may publish the same number; the name decides, the same way for every reader.
    return versions.orderBy(F.desc("number"), F.desc("version")).first()


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of a stage, or None before the first."""
    newest = _newest_version(spark, path)
    return newest and f"{path}/versions/{newest[1]}"


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the new current version of the stage at ``path``."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = f"{path}/versions/{version}"
    if fmt == "parquet":
        writer.parquet(folder)
    elif fmt == "csv":
        writer.option("header", True).option("nullValue", "").option("emptyValue", "\"\"").csv(folder)
    else:
        raise ValueError(f"unsupported stage format: {fmt}")
    newest = _newest_version(spark, path)
    number = newest[0] + 1 if newest else 0
    row = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"))
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_stage(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a stage with a declared schema; columns come back in schema order."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no stage was written to {path}")
    if fmt == "parquet":
        read = spark.read.schema(schema).parquet(folder)
        names = schema.fieldNames() if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema).fieldNames()
        return read.select(*names)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("nullValue", "")
            .csv(folder)
        )
    raise ValueError(f"unsupported stage format: {fmt}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a stage and return a DataFrame that reads this version."""
    write_stage(df, path)
    return read_stage(df.sparkSession, path, df.schema)
