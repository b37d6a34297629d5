"""Fare segments: the survey aggregated by route, quarter, carrier and class.

A segment is one combination of the seven keys in
:data:`skyfare.schemas.SEGMENT_KEYS`, with the passenger total and the mean
ticket fare rounded half-up to cents.  NULL is an ordinary group value and
years are pooled (the same quarter of different years forms one group).  The
mean is unweighted.  Groups whose rounded mean is not strictly inside the
plausible band (50, 2500) are dropped; a group with no fare has a NULL mean and
is dropped as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.numbers import money_round_half_up
from skyfare.operators.legs import DEFAULT_COUPON_COUNTS, itinerary_legs
from skyfare.schemas import SEGMENT_KEYS

FARE_BAND_LOW = 50.0
FARE_BAND_HIGH = 2500.0


def segment_groups(kept_legs: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Aggregate one-leg-per-itinerary rows into groups, before the fare band.

    Output: the keys, ``passengers`` (sum, NULL if none), ``avg_fare`` (mean of
    non-NULL fares rounded half-up to cents, NULL if none), ``itineraries``
    (rows) and ``fares`` (rows with a fare).  Partial aggregation runs before
    the shuffle, so a hot route costs one combined row per map task.
    """
    return kept_legs.groupBy(*keys).agg(
        F.sum("passengers").alias("passengers"),
        money_round_half_up(F.avg("fare")).alias("avg_fare"),
        F.count(F.lit(1)).alias("itineraries"),
        F.count("fare").alias("fares"),
    )


def in_fare_band(low: float = FARE_BAND_LOW, high: float = FARE_BAND_HIGH):
    """Strict band on the rounded mean: ``low < avg_fare < high``."""
    return (F.col("avg_fare") > F.lit(low)) & (F.col("avg_fare") < F.lit(high))


def apply_fare_band(groups: DataFrame, low: float = FARE_BAND_LOW, high: float = FARE_BAND_HIGH,
                    keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Keep groups inside the band and return the segment columns."""
    return groups.where(in_fare_band(low, high)).select(*keys, "passengers", "avg_fare")


def fare_band_rejects(groups: DataFrame, low: float = FARE_BAND_LOW, high: float = FARE_BAND_HIGH,
                      keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Groups dropped by the band, with reason ``no_fare``, ``low`` or ``high``."""
    avg = F.col("avg_fare")
    reason = (
        F.when(avg.isNull(), F.lit("no_fare"))
        .when(avg <= F.lit(low), F.lit("low"))
        .when(avg >= F.lit(high), F.lit("high"))
    )
    return groups.select(*keys, "passengers", "avg_fare", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def fare_segments(legs: DataFrame, tickets: DataFrame,
                  coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS,
                  low: float = FARE_BAND_LOW, high: float = FARE_BAND_HIGH,
                  keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Segments from typed legs and tickets: join, dedup, aggregate and band.

    The plan has three shuffles: legs and fares are each reduced per
    itinerary (sharing the ``itin_id`` partitioning, so the join between them
    adds none), and the groups are aggregated by segment key.
    """
    kept = itinerary_legs(legs, tickets, coupon_counts)
    return apply_fare_band(segment_groups(kept, keys), low, high, keys)


def segments_by_year(legs: DataFrame, tickets: DataFrame,
                     coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS,
                     low: float = FARE_BAND_LOW, high: float = FARE_BAND_HIGH) -> DataFrame:
    """Fare segments with the kept leg's survey year as an extra key."""
    return fare_segments(legs, tickets, coupon_counts, low, high, ["year", *SEGMENT_KEYS])
