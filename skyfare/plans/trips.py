"""Jobs that compare requests with what the survey offers between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import trips as TR
from skyfare.plans.archives import incremental_segment_refresh_job
from skyfare.plans.quotes import NORMALIZED_REQUESTS_SQL, ROUTE_WEIGHTED_FARE_SQL
from skyfare.plans.segments import FARE_SEGMENTS_SQL, segments_frame
from skyfare.sources.tables import read_table, read_tickets, typed_legs


def request_demand_vs_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each route is asked for, against the passengers surveyed on it."""
    return TR.request_demand_vs_supply(segments_frame(spark, data_dir), read_table(spark, data_dir, "fare_requests"))


def connecting_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest one-stop connection for every requested route without a quote."""
    return TR.connecting_quotes(segments_frame(spark, data_dir), read_table(spark, data_dir, "fare_requests"))


def nearby_airport_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest route between the cities of every requested route."""
    legs, requests = read_table(spark, data_dir, "coupon_legs"), read_table(spark, data_dir, "fare_requests")
    return TR.nearby_airport_fares(segments_frame(spark, data_dir), legs, requests)


def origin_destination_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare between the ends of whole trips, connections included."""
    legs = typed_legs(read_table(spark, data_dir, "coupon_legs"), keep=("mkt_id",))
    return TR.origin_destination_fares(legs, read_tickets(spark, data_dir))


def requote_after_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose answer changes once the downloaded archives are added."""
    refreshed = incremental_segment_refresh_job(spark, data_dir)
    return TR.changed_quotes(segments_frame(spark, data_dir), refreshed, read_table(spark, data_dir, "fare_requests"))


# Reference SQL (DuckDB dialect).  Prices are whole cents here.

DEMAND_VS_SUPPLY_SQL = """
SELECT r.itinerary, r.requests, coalesce(s.segments, 0) AS segments, coalesce(s.passengers, 0) AS passengers,
       coalesce(s.passengers, 0) / r.requests AS passengers_per_request
FROM (SELECT itinerary, count(*) AS requests FROM (""" + NORMALIZED_REQUESTS_SQL + """) WHERE status = 'ok' GROUP BY ALL) r
LEFT JOIN (SELECT itinerary, count(*) AS segments, sum(passengers) AS passengers
           FROM (""" + FARE_SEGMENTS_SQL + """) GROUP BY ALL) s USING (itinerary)
"""

_PRICES_AND_REQUESTS_SQL = """
WITH priced AS MATERIALIZED (
  SELECT itinerary, itinerary[1:3] AS o, itinerary[5:] AS d,
         CAST(round_even(CAST(weighted_fare AS DECIMAL(18, 8)), 2) * 100 AS BIGINT) AS cents
  FROM (""" + ROUTE_WEIGHTED_FARE_SQL + """) WHERE weighted_fare IS NOT NULL
),
asked AS MATERIALIZED (
  SELECT DISTINCT itinerary, split_part(itinerary, '_', 1) AS o, itinerary[strpos(itinerary, '_') + 1:] AS d
  FROM (""" + NORMALIZED_REQUESTS_SQL + """) WHERE status = 'ok'
)"""

CONNECTING_QUOTES_SQL = _PRICES_AND_REQUESTS_SQL + """,
found AS (
  SELECT a.itinerary, p.d AS via, (p.cents + q.cents) / 100 AS price,
         row_number() OVER (PARTITION BY a.itinerary ORDER BY p.cents + q.cents, p.d) AS rank
  FROM asked a JOIN priced p ON p.o = a.o JOIN priced q ON q.o = p.d AND q.d = a.d
  WHERE p.d <> a.o AND p.d <> a.d
)
SELECT a.itinerary, f.via, f.price FROM asked a LEFT JOIN found f ON f.itinerary = a.itinerary AND f.rank = 1
WHERE a.itinerary NOT IN (SELECT itinerary FROM priced)
"""

NEARBY_AIRPORT_FARES_SQL = _PRICES_AND_REQUESTS_SQL + """,
market AS (
  SELECT origin AS code, origin_city_market_id AS id FROM coupon_legs WHERE origin_city_market_id IS NOT NULL
  UNION SELECT dest, dest_city_market_id FROM coupon_legs WHERE dest_city_market_id IS NOT NULL
),
near AS (
  SELECT a.code, b.code AS other FROM market a JOIN market b USING (id)
  UNION SELECT o, o FROM asked UNION SELECT d, d FROM asked
),
found AS (
  SELECT a.itinerary, p.itinerary AS best, p.cents / 100 AS price,
         row_number() OVER (PARTITION BY a.itinerary ORDER BY p.cents, p.itinerary) AS rank
  FROM asked a JOIN near x ON x.code = a.o JOIN near y ON y.code = a.d JOIN priced p ON p.o = x.other AND p.d = y.other
)
SELECT a.itinerary, p.cents / 100 AS price, f.best AS best_itinerary, f.price AS best_price
FROM asked a LEFT JOIN priced p USING (itinerary) LEFT JOIN found f ON f.itinerary = a.itinerary AND f.rank = 1
"""

ORIGIN_DESTINATION_FARES_SQL = """
WITH legs AS (
  SELECT DISTINCT itin_id, mkt_id, seq_num, origin, dest, TRY_CAST(trim(distance) AS DOUBLE) AS miles,
         CAST(trunc(TRY_CAST(trim(passengers) AS DOUBLE)) AS INTEGER) AS people
  FROM coupon_legs
),
rates AS (SELECT itin_id, min(TRY_CAST(trim(fare_per_mile) AS DOUBLE)) AS rate FROM itin_tickets GROUP BY itin_id),
trips AS (
  SELECT min_by(origin, seq_num) || '_' || max_by(dest, seq_num) AS itinerary, count(*) AS legs,
         arg_min_null(people, seq_num) AS people,
         CASE WHEN count(miles) = count(*) THEN sum(miles) END * any_value(rate) AS fare
  FROM legs LEFT JOIN rates USING (itin_id) GROUP BY itin_id, mkt_id
),
paid AS (SELECT *, CASE WHEN fare IS NOT NULL THEN people END AS weight FROM trips)
SELECT itinerary, count(*) AS trips, sum(fare * weight) / nullif(sum(weight), 0) AS avg_fare,
       sum(fare * weight) FILTER (legs = 1) / nullif(sum(weight) FILTER (legs = 1), 0) AS nonstop_fare,
       sum(fare * weight) FILTER (legs > 1) / nullif(sum(weight) FILTER (legs > 1), 0) AS connecting_fare
FROM paid GROUP BY itinerary
"""
