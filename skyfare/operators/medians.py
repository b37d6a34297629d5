"""Exact medians per group, however large a group is.

Spark's exact percentile keeps every distinct value of a group in one buffer.
Here a small mergeable sketch first brackets the middle of each group, and only
the values inside the bracket are counted one by one.  The sketch is wrong by at
most one rank in ``ACCURACY``; the bracket is several times as wide.  So one task
sees about a thousandth of a group's distinct values, and its repeated values are
counted before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 5 / ACCURACY


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, NULL being a value of its own; the keys come from ``rows``."""
    other = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    equal = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.lit(True))
    return rows.join(other, equal, how).drop(*[f"_{k}" for k in keys])


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: the keys, ``present`` (non-NULL values) and their exact ``median``.

    With an even count the median is the mean of the two middle values.  Groups
    without any value are left out.  ``rows`` is read twice, so pass a stored table.
    """
    values = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_value"))
    middle = F.percentile_approx("_value", F.array(F.lit(0.5 - MARGIN), F.lit(0.5 + MARGIN)), ACCURACY)
    brackets = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("present"), middle.alias("_bracket"))
    low, high = F.col("_bracket")[0], F.col("_bracket")[1]
    side = F.when(F.col("_value") < low, -1).when(F.col("_value") > high, 1).otherwise(0)
    counted = (
        join_groups(values, brackets, keys)
        .select(*keys, "present", side.alias("_side"), F.when(side == 0, F.col("_value")).alias("_value"))
        .groupBy(*keys, "present", "_side", "_value").count()
    )
    upto = F.sum("count").over(Window.partitionBy(*keys).orderBy("_side", "_value"))
    first, second = F.floor((F.col("present") + 1) / 2), F.floor(F.col("present") / 2) + 1
    holds = lambda rank: (F.col("_upto") >= rank) & (F.col("_upto") - F.col("count") < rank)
    found = counted.withColumn("_upto", upto).where(holds(first) | holds(second))
    lost = F.raise_error(F.lit("the middle of a group lies outside its bracket")).cast("double")
    known = F.when(F.col("_side") == 0, F.col("_value")).otherwise(lost)
    return found.groupBy(*keys, "present").agg(((F.min(known) + F.max(known)) / 2).alias("median"))
