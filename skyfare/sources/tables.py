"""Readers for the survey tables and the typed views of their rows.

``coupon_legs`` and ``itin_tickets`` keep several numbers as survey text.
:func:`typed_legs` and :func:`typed_tickets` cast them once, at the boundary,
to the fixed schemas in :mod:`skyfare.schemas`.  Columns that are already
typed pass through unchanged, so filters on them still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.functions.numbers import to_count, to_double, to_integral
from skyfare.schemas import LEG_SCHEMA, TICKET_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _typed_column(df: DataFrame, name: str, target: T.DataType, passengers: bool) -> Column:
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(target, T.StringType):
        out = col if isinstance(source, T.StringType) else col.cast("string")
    elif isinstance(target, T.DoubleType):
        out = to_double(col, source)
    elif passengers:
        out = to_count(col, source)
    elif isinstance(target, T.LongType):
        out = to_integral(col, "bigint", source)
    else:
        out = to_integral(col, "int", source)
    return out.alias(name)


def _typed(df: DataFrame, schema: T.StructType, keep: tuple[str, ...]) -> DataFrame:
    return df.select(
        *keep,
        *[_typed_column(df, f.name, f.dataType, f.name == "passengers") for f in schema.fields],
    )


def typed_legs(raw_legs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight legs: the columns of ``LEG_SCHEMA``, numbers parsed.

    ``passengers`` truncates toward zero (``"2.9"`` is 2); ``distance`` is a
    double; text that is not a number becomes NULL and the row stays.
    Columns named in ``keep`` are carried in front unchanged.
    """
    return _typed(raw_legs, LEG_SCHEMA, keep)


def typed_tickets(raw_tickets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed tickets: the columns of ``TICKET_SCHEMA``, numbers parsed."""
    return _typed(raw_tickets, TICKET_SCHEMA, keep)


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed legs of the ``coupon_legs`` table in ``data_dir``."""
    return typed_legs(read_table(spark, data_dir, "coupon_legs"))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tickets of the ``itin_tickets`` table in ``data_dir``."""
    return typed_tickets(read_table(spark, data_dir, "itin_tickets"))
