"""Seeded random assignment of rows to a holdout and to cross-validation folds.

``randomSplit`` depends on how the rows happen to be partitioned, so the same
seed can give different splits on different clusters.  Here each row draws a
number from an MD5 hash of the seed, a salt and the row's key columns; the
draw depends only on the row itself, so the assignment is the same whatever
the row order, partitioning or engine.  A different salt gives the folds, so
they are independent of the holdout.

Rows are cut by the rank of their draw, so the parts have the sizes asked for
also on small tables.  The cuts are exact for up to a million rows and within
a millionth of the rows beyond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.schemas import SEGMENT_KEYS

HOLDOUT_SALT = "holdout"
FOLD_SALT = "fold"
NULL_TOKEN = "\\N"


def uniform_draw(keys: Sequence[str], seed: int, salt: str) -> Column:
    """A number in [0, 1) drawn from the hash of seed, salt and the key values."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        F.coalesce(F.col(k).cast("string"), F.lit(NULL_TOKEN)) for k in keys
    ]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    top = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return top / F.lit(float(2**32))


CUT_ACCURACY = 1_000_000


def _with_cuts(rows: DataFrame, draw: Column, shares: list[float]) -> DataFrame:
    """Add ``_draw`` and ``_cuts``, the draws that part the rows at the given shares."""
    cuts = rows.select(draw.alias("d")).agg(F.percentile_approx("d", F.array(*map(F.lit, shares)), CUT_ACCURACY).alias("_cuts"))
    return rows.withColumn("_draw", draw).crossJoin(F.broadcast(cuts))


def holdout_split(segments: DataFrame, seed: int = 42, holdout_fraction: float = 0.2,
                  keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Add ``split``: ``holdout`` for about ``holdout_fraction`` of rows, else ``train``."""
    draw = uniform_draw(keys, seed, HOLDOUT_SALT)
    split = F.when(F.col("_draw") <= F.col("_cuts")[0], F.lit("holdout")).otherwise(F.lit("train"))
    return _with_cuts(segments, draw, [holdout_fraction]).withColumn("split", split).drop("_draw", "_cuts")


def assign_folds(rows: DataFrame, folds: int = 5, seed: int = 42,
                 keys: Sequence[str] = SEGMENT_KEYS, col: str = "fold") -> DataFrame:
    """Add an integer fold in ``0 .. folds-1`` to every row."""
    draw = uniform_draw(keys, seed, FOLD_SALT)
    passed = F.size(F.filter("_cuts", lambda cut: F.col("_draw") > cut))
    return _with_cuts(rows, draw, [i / folds for i in range(1, folds)]).withColumn(col, passed).drop("_draw", "_cuts")
