"""Tickets whose fare is far out of line with comparable tickets.

A ticket is compared with all tickets of its directed route and fare class.  The
distance from their median is measured in median distances, so a few absurd fares
cannot hide themselves by widening the scale, as they would with a deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.medians import exact_medians, join_groups

PEER_KEYS = ["itinerary", "fare_class"]
# Puts a median distance on the scale of a standard deviation for normal values.
NORMAL_SCALE = 0.6745
SUSPECT_SCORE = 3.5
LEAST_SPREAD = 0.001


def suspect_fares(kept_legs: DataFrame, limit: float = SUSPECT_SCORE) -> DataFrame:
    """Suspect tickets among one-leg-per-itinerary rows, with their score.

    ``score`` is negative for fares that are too low.  Rows without a fare take no
    part, fares of 0 do.  Peers that nearly all paid the same have no suspects.
    The rows are read several times, so pass a stored table.
    """
    paid = kept_legs.where(F.col("fare").isNotNull()).select("itin_id", *PEER_KEYS, "fare")
    middle = exact_medians(paid, PEER_KEYS, "fare").withColumnsRenamed({"present": "peers", "median": "median_fare"})
    centred = join_groups(paid, middle, PEER_KEYS).withColumn("distance", F.abs(F.col("fare") - F.col("median_fare")))
    spread = exact_medians(centred, PEER_KEYS, "distance").withColumnRenamed("median", "spread").drop("present")
    scored = join_groups(centred, spread.where(F.col("spread") >= LEAST_SPREAD), PEER_KEYS)
    score = F.lit(NORMAL_SCALE) * (F.col("fare") - F.col("median_fare")) / F.col("spread")
    return scored.withColumn("score", score).where(F.abs("score") > limit).select(
        "itin_id", *PEER_KEYS, "fare", "peers", "median_fare", "score"
    )
