"""Passenger-weighted prices and answers to route requests.

A route's price is the passenger-weighted mean of the prices of its segments,
``sum(price * passengers) / sum(passengers)``, over all quarters, carriers and
classes.  Only segments with both values present take part.  When no segment
qualifies, or the weights sum to zero, the price is NULL instead of an error.

Requests arrive as free text.  :func:`normalized_requests` turns them into
route keys, and :func:`route_quotes` answers a whole table of them with one
join against the per-route prices; each answer has a status (``ok``,
``not_found``, ``invalid`` or ``no_price``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.numbers import money_round_half_even
from skyfare.functions.routes import request_tokens, route_from_tokens


def _both_present(price: str, weight: str) -> Column:
    return F.col(price).isNotNull() & F.col(weight).isNotNull()


def weighted_price_aggs(price: str = "avg_fare", weight: str = "passengers") -> list[Column]:
    """Aggregates giving ``weighted_fare`` as a ratio of two partial sums.

    Written as sums (not a per-group function) so that Spark combines them
    map-side; a route holding a large share of the rows stays cheap.
    """
    ok = _both_present(price, weight)
    num = F.sum(F.when(ok, F.col(price) * F.col(weight)))
    den = F.sum(F.when(ok, F.col(weight)))
    return [F.when(den != 0, num / den).alias("weighted_fare")]


def weighted_prices(segments: DataFrame, keys: Sequence[str], price: str = "avg_fare",
                    weight: str = "passengers") -> DataFrame:
    """Per-key passenger total and weighted price of segment prices."""
    return segments.groupBy(*keys).agg(
        F.sum(weight).alias("passengers"), *weighted_price_aggs(price, weight)
    )


def route_weighted_fare(segments: DataFrame, price: str = "avg_fare") -> DataFrame:
    """Per directed route: ``passengers``, unrounded ``weighted_fare``, ``segments``."""
    return segments.groupBy("itinerary").agg(
        F.sum("passengers").alias("passengers"),
        *weighted_price_aggs(price, "passengers"),
        F.count(F.lit(1)).alias("segments"),
    )


def carrier_quarter_fares(segments: DataFrame) -> DataFrame:
    """Per reporting carrier and quarter: passengers, weighted fare and route count."""
    return segments.groupBy("rp_carrier", "quarter").agg(
        F.sum("passengers").alias("passengers"),
        *weighted_price_aggs("avg_fare", "passengers"),
        F.count_distinct("itinerary").alias("routes"),
    )


def normalized_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: its route key and ``ok`` or ``invalid``.

    Re-delivered copies of a request are identical, so one of them is kept.
    """
    return with_route_status(requests.select("request_id", "request").dropDuplicates(["request_id"]))


def with_route_status(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``request_id``, ``itinerary`` and ``status`` of request rows (plus ``keep``).

    The text is split once into tokens in its own projection; the key and
    the status are derived from that column.
    """
    tokens = requests.select("request_id", *keep, request_tokens("request").alias("_tokens"))
    keyed = tokens.select("request_id", *keep, route_from_tokens("_tokens").alias("itinerary"))
    return keyed.select(
        "request_id", *keep, "itinerary",
        F.when(F.col("itinerary").isNull(), F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
    )


def route_quotes(prices: DataFrame, requests: DataFrame, price: str = "price") -> DataFrame:
    """Answer every request with its route's weighted price, rounded half-even.

    ``prices`` holds segment-level rows with ``itinerary``, ``passengers`` and
    a price column.  The per-route table is aggregated first and then joined
    to the requests, so the join is one-to-many; Spark chooses the join
    strategy from the measured size of the route table at run time.
    """
    routes = (
        prices.groupBy("itinerary")
        .agg(*weighted_price_aggs(price, "passengers"))
        .select("itinerary", F.lit(True).alias("_known"), F.col("weighted_fare").alias("_price"))
    )
    asked = normalized_requests(requests)
    joined = asked.join(routes, "itinerary", "left")
    status = (
        F.when(F.col("status") == "invalid", F.lit("invalid"))
        .when(F.col("_known").isNull(), F.lit("not_found"))
        .when(F.col("_price").isNull(), F.lit("no_price"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        "itinerary",
        F.when(status == "ok", money_round_half_even(F.col("_price"))).alias("avg_price"),
        status.alias("status"),
    )


def route_coverage(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested route: number of requests and whether segments price it."""
    asked = (
        normalized_requests(requests)
        .where(F.col("status") == "ok")
        .groupBy("itinerary")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    known = segments.select("itinerary").distinct().select("itinerary", F.lit(True).alias("_known"))
    return asked.join(known, "itinerary", "left").select(
        "itinerary", "requests", F.coalesce(F.col("_known"), F.lit(False)).alias("covered")
    )


def route_filter(priced: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows of ``priced`` whose route is one of ``routes`` (a left semi join).

    ``routes`` needs an ``itinerary`` column; it may be a table of requests.
    The semi join never multiplies rows, however often a route is asked for.
    """
    return priced.join(routes.select("itinerary").where(F.col("itinerary").isNotNull()), "itinerary", "left_semi")


def uncovered_requests(requests: DataFrame, priced: DataFrame) -> DataFrame:
    """Valid requests whose route has no priced row (a left anti join)."""
    asked = normalized_requests(requests).where(F.col("status") == "ok")
    return asked.join(priced.select("itinerary"), "itinerary", "left_anti")


def quote_accuracy(quotes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per route: scored ``bookings``, its ``quote``, ``avg_paid`` and the ``rmse`` between them.

    A booking counts once however often it was delivered, and only when its
    request got a price and the fare paid is known.  Award tickets (0) count.
    """
    paid = bookings.where("paid_cents is not null").select("booking_id", "request_id", "paid_cents")
    paid = paid.dropDuplicates(["booking_id"]).withColumn("paid", F.col("paid_cents") / 100)
    scored = paid.join(quotes.where("status = 'ok'"), "request_id")
    miss = F.col("avg_price") - F.col("paid")
    return scored.groupBy("itinerary").agg(
        F.count("*").alias("bookings"),
        F.max("avg_price").alias("quote"),
        F.avg("paid").alias("avg_paid"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
    )
