"""Route-level views of the segments: fare trend by quarter and carrier shares.

Both start from segments and aggregate first, so the windows that follow run
over one row per (route, quarter) or (route, quarter, carrier); a route's
window partition holds at most a handful of quarters, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.quotes import weighted_price_aggs


def route_fare_trend(segments: DataFrame) -> DataFrame:
    """Per route and quarter: passengers, weighted fare, and change from the previous quarter.

    ``prev_quarter`` is the nearest earlier quarter present for the route
    (quarters of all years are pooled); ``change`` and ``change_pct`` are NULL
    for a route's first quarter or when either fare is NULL.
    """
    per_quarter = segments.where(F.col("quarter").isNotNull()).groupBy("itinerary", "quarter").agg(
        F.sum("passengers").alias("passengers"), *weighted_price_aggs("avg_fare", "passengers")
    )
    w = Window.partitionBy("itinerary").orderBy("quarter")
    prev_fare = F.lag("weighted_fare").over(w)
    return per_quarter.select(
        "itinerary",
        "quarter",
        "passengers",
        "weighted_fare",
        F.lag("quarter").over(w).alias("prev_quarter"),
        (F.col("weighted_fare") - prev_fare).alias("change"),
        F.when(prev_fare != 0, (F.col("weighted_fare") - prev_fare) / prev_fare * 100).alias("change_pct"),
    )


def carrier_route_share(segments: DataFrame) -> DataFrame:
    """Each reporting carrier's share of a route's passengers per quarter.

    ``share`` is the carrier's passengers over the route-quarter total (NULL
    when that total is 0 or NULL); ``rank`` orders carriers by passengers
    within the route and quarter, ties broken by carrier code.
    """
    per_carrier = segments.groupBy("itinerary", "quarter", "rp_carrier").agg(
        F.sum("passengers").alias("passengers"), *weighted_price_aggs("avg_fare", "passengers")
    )
    route = Window.partitionBy("itinerary", "quarter")
    ranked = Window.partitionBy("itinerary", "quarter").orderBy(
        F.col("passengers").desc_nulls_last(), F.col("rp_carrier").asc_nulls_last()
    )
    total = F.sum("passengers").over(route)
    return per_carrier.select(
        "itinerary",
        "quarter",
        "rp_carrier",
        "passengers",
        "weighted_fare",
        F.when(total != 0, F.col("passengers") / total).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def carrier_entry_effect(segments: DataFrame) -> DataFrame:
    """Fares of a route before and after a carrier starts to fly it.

    ``segments`` carries the survey ``year``.  A carrier enters a route in its
    first quarter there, if others flew the route in the quarter just before.
    ``fare_before`` and ``fare_after`` cover all carriers, ``entrant_fare`` the
    new one alone.  The windows run over sums per route, quarter and carrier.
    """
    paid = F.col("avg_fare").isNotNull() & F.col("passengers").isNotNull()
    sums = segments.withColumn("period", F.col("year") * 4 + F.col("quarter")).groupBy(
        "itinerary", "rp_carrier", "year", "quarter", "period"
    ).agg(
        F.sum(F.when(paid, F.col("avg_fare") * F.col("passengers"))).alias("money"),
        F.sum(F.when(paid, F.col("passengers"))).alias("people"),
    )
    route = Window.partitionBy("itinerary").orderBy("period")
    before, now = route.rangeBetween(-1, -1), route.rangeBetween(0, 0)

    def fare(money, people):
        return F.when(people != 0, money / people)

    return sums.select(
        "itinerary", "rp_carrier", "year", "quarter", "period",
        F.min("period").over(Window.partitionBy("itinerary", "rp_carrier")).alias("_first"),
        F.count(F.lit(1)).over(before).alias("_flown_before"),
        fare(F.sum("money").over(before), F.sum("people").over(before)).alias("fare_before"),
        fare(F.sum("money").over(now), F.sum("people").over(now)).alias("fare_after"),
        fare(F.col("money"), F.col("people")).alias("entrant_fare"),
    ).where("period = _first AND _flown_before > 0").drop("period", "_first", "_flown_before")
