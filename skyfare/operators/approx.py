"""Sketch-based route statistics with bounded error.

Both operators aggregate with mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles).  Each map task folds its rows into
one sketch per route before the shuffle, so a route that holds a large share
of the rows costs one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.routes import route_key

# Relative standard deviation of the distinct-count sketch.  Spark sizes the
# sketch at 2^13 registers for this value (a measured deviation near 1.2%), so
# a 5% bound is about four deviations; small counts are nearly exact.
DISTINCT_RSD = 0.015

# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def route_itinerary_count_approx(raw_legs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per directed route: estimated distinct itineraries and exact leg rows."""
    return raw_legs.groupBy(route_key("origin", "dest").alias("itinerary")).agg(
        F.approx_count_distinct("itin_id", rsd).alias("itineraries"),
        F.count(F.lit(1)).alias("legs"),
    )


def route_fare_quantiles_approx(kept_legs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route: fare count and approximate median and 90th percentile fare.

    ``kept_legs`` holds one leg per itinerary with its ticket fare; rows
    without a fare are skipped.
    """
    q = F.percentile_approx("fare", [0.5, 0.9], accuracy)
    return (
        kept_legs.where(F.col("fare").isNotNull())
        .groupBy("itinerary")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("itinerary", "n", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))
    )
