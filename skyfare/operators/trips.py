"""Fares between airports beyond single routes: whole trips, connections, nearby airports.

Route prices are the passenger-weighted segment fares in cents that quotes
give.  Requests and segments are reduced to one row per route before they are
joined, so a route that is asked for very often costs no more than another.
What a join adds per route is bounded by the number of airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.numbers import money_round_half_even
from skyfare.functions.routes import route_key
from skyfare.operators.quotes import normalized_requests, route_quotes, weighted_price_aggs


def route_prices(segments: DataFrame, price: str = "avg_fare") -> DataFrame:
    """``itinerary`` and quoted ``price`` of every route that has one."""
    routes = segments.groupBy("itinerary").agg(*weighted_price_aggs(price))
    return routes.select("itinerary", money_round_half_even(F.col("weighted_fare")).alias("price")).where("price is not null")


def _ends(itinerary: str = "itinerary") -> tuple[Column, Column]:
    """Origin and destination of a route key, cut at its first underscore."""
    cut = F.split(itinerary, "_", 2)
    return cut[0], cut[1]


def request_demand_vs_supply(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested route: requests, segments, surveyed passengers and passengers per request."""
    asked = normalized_requests(requests).where("status = 'ok'").groupBy("itinerary").agg(F.count("*").alias("requests"))
    supply = segments.groupBy("itinerary").agg(F.count("*").alias("segments"), F.sum("passengers").alias("passengers"))
    return asked.join(supply, "itinerary", "left").na.fill(0, ["segments", "passengers"]).withColumn(
        "passengers_per_request", F.col("passengers") / F.col("requests")
    )


def connecting_quotes(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Cheapest one-stop connection (``via``, ``price``) of every requested route without a price.

    Routes that no airport connects keep their row, with NULLs.  Of equally
    cheap airports the first in code-point order is taken.
    """
    prices = route_prices(segments)
    asked = normalized_requests(requests).where("itinerary is not null").select("itinerary").distinct()
    unpriced = asked.join(prices, "itinerary", "left_anti")
    origin, dest = _ends()
    cents = F.round(F.col("price") * 100).cast("long")
    out = prices.select(origin.alias("origin"), dest.alias("via"), cents.alias("first"))
    back = prices.select(origin.alias("via"), dest.alias("dest"), cents.alias("second"))
    found = (
        unpriced.select("itinerary", origin.alias("origin"), dest.alias("dest"))
        .join(out, "origin").where("via <> origin and via <> dest").join(back, ["via", "dest"])
        .groupBy("itinerary").agg(F.min(F.struct((F.col("first") + F.col("second")).alias("cents"), "via")).alias("best"))
    )
    return unpriced.join(found, "itinerary", "left").select(
        "itinerary", F.col("best.via").alias("via"), (F.col("best.cents") / 100).alias("price")
    )


def airport_neighbours(raw_legs: DataFrame) -> DataFrame:
    """Pairs (``airport``, ``near``) of different airports that share a city market."""
    ends = F.explode(F.array(*(
        F.struct(F.col(end).alias("airport"), F.col(f"{end}_city_market_id").alias("market")) for end in ("origin", "dest")
    )))
    markets = raw_legs.select(ends.alias("end")).select("end.*").where("market is not null").distinct()
    near = markets.withColumnRenamed("airport", "near")
    return markets.join(near, "market").where("airport <> near").select("airport", "near").distinct()


def nearby_airport_fares(segments: DataFrame, raw_legs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested route: its price, and the cheapest route between the same two cities.

    Of equally cheap routes the first in code-point order is taken.  Both are
    NULL where no such route has a price.
    """
    near, prices = airport_neighbours(raw_legs), route_prices(segments)
    grouped = near.groupBy("airport").agg(F.collect_set("near").alias("near"))
    asked = normalized_requests(requests).where("status = 'ok'").select("itinerary").distinct()
    origin, dest = _ends()
    pairs = asked.select("itinerary", origin.alias("origin"), dest.alias("dest"))
    for end in ("origin", "dest"):
        others = grouped.select(F.col("airport").alias(end), F.col("near").alias("others"))
        either = F.concat(F.array(end), F.coalesce("others", F.array().cast("array<string>")))
        pairs = pairs.join(others, end, "left").withColumn(f"{end}_or_near", F.explode(either)).drop("others")
    routes = pairs.select("itinerary", route_key("origin_or_near", "dest_or_near").alias("route"))
    priced = routes.join(prices.withColumnRenamed("itinerary", "route"), "route", "left")
    best = F.min(F.when(F.col("price").isNotNull(), F.struct("price", "route")))
    own = F.max(F.when(F.col("route") == F.col("itinerary"), F.col("price")))
    return priced.groupBy("itinerary").agg(own.alias("price"), best.alias("best")).select(
        "itinerary", "price", F.col("best.route").alias("best_itinerary"), F.col("best.price").alias("best_price")
    )


def origin_destination_fares(legs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Weighted fare per pair of trip ends, over all trips, nonstop ones and connecting ones.

    A trip is the legs of one itinerary and market (``mkt_id``).  Its fare is
    its miles times the ticket's lowest fare per mile.  Repeated legs count once.
    """
    leg = F.struct("seq_num", "origin", "dest", "passengers", "distance")
    trips = legs.groupBy("itin_id", "mkt_id").agg(F.sort_array(F.collect_set(leg)).alias("legs"))
    miles = F.aggregate("legs", F.lit(0.0), lambda total, x: total + x["distance"])
    rates = tickets.groupBy("itin_id").agg(F.min("fare_per_mile").alias("rate"))
    first, last = F.col("legs")[0], F.element_at("legs", -1)
    fares = trips.join(rates, "itin_id", "left").select(
        route_key(first["origin"], last["dest"]).alias("itinerary"), first["passengers"].alias("passengers"),
        (miles * F.col("rate")).alias("fare"), (F.size("legs") == 1).alias("nonstop"),
    )
    fares = fares.withColumn("nonstop_fare", F.when(F.col("nonstop"), F.col("fare")))
    fares = fares.withColumn("connecting_fare", F.when(~F.col("nonstop"), F.col("fare")))
    means = {"avg_fare": "fare", "nonstop_fare": "nonstop_fare", "connecting_fare": "connecting_fare"}
    return fares.groupBy("itinerary").agg(
        F.count("*").alias("trips"), *(weighted_price_aggs(fare)[0].alias(name) for name, fare in means.items())
    )


def changed_quotes(old_segments: DataFrame, new_segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose status or price differs between two tables of segments, with both answers."""
    old, new = (
        route_quotes(segments, requests, "avg_fare").select(
            "request_id", "itinerary", F.col("status").alias(f"{name}_status"), F.col("avg_price").alias(f"{name}_price")
        )
        for name, segments in (("old", old_segments), ("new", new_segments))
    )
    same = F.col("old_status").eqNullSafe(F.col("new_status")) & F.col("old_price").eqNullSafe(F.col("new_price"))
    return old.join(new.drop("itinerary"), "request_id").where(~same)
