"""Where jobs keep the tables they write.

Jobs that write stage tables (segments, predictions, landed rows, stream
state) put them under one root folder.  Unless the caller passes a folder,
the root is the shared folder named by ``spark.checkpoint.dir``, the one place
a cluster promises every executor can reach.  The session's setting is read,
never changed.

Inside the root, each input data folder gets its own subfolder, named from
its path, so jobs over different inputs never overwrite each other's tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

APP_FOLDER = "skyfare"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def workspace_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for written tables: ``root`` or the checkpoint folder."""
    base = root or checkpoint_root(spark)
    if not base:
        raise ValueError(
            "no output folder: pass one explicitly or set spark.checkpoint.dir "
            "to a folder shared by the cluster"
        )
    return base.rstrip("/") + "/" + APP_FOLDER


def dataset_tag(data_dir: str) -> str:
    """Stable folder name for the tables derived from one input folder."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(norm.rstrip("/")) or "data"
    return f"{name}-{digest}"


def table_location(spark: SparkSession, data_dir: str, table: str, root: str | None = None) -> str:
    """Folder of a written table derived from ``data_dir``."""
    return f"{workspace_root(spark, root)}/{dataset_tag(data_dir)}/{table}"
