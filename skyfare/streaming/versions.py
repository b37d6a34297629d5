"""Tables of which every micro-batch writes a version of its own.

Versions are partitions of one table, each written by one committed job, so a
partition that is visible is complete.  A replayed batch rewrites its version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` as the version of a batch, in place of an earlier attempt."""
    (
        rows.withColumn("version", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest version (older than ``before`` if given), or None if there is none."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    # The folders name the versions, so finding the newest reads no rows.
    versions = {int(file.split("/")[-2].removeprefix("version=")) for file in table.inputFiles()}
    newest = max((v for v in versions if before is None or v < before), default=None)
    return None if newest is None else table.where(F.col("version") == newest).drop("version")
