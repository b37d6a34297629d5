"""Jobs of the quote stage: segment prices to route prices and request answers.

Without a trained model, segment mean fares stand in for prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import quotes as Q
from skyfare.plans.segments import FARE_SEGMENTS_SQL, segments_frame
from skyfare.sources.tables import read_table


def route_weighted_fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted mean segment fare per directed route."""
    return Q.route_weighted_fare(segments_frame(spark, data_dir))


def carrier_quarter_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted segment fare per reporting carrier and quarter."""
    return Q.carrier_quarter_fares(segments_frame(spark, data_dir))


def request_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route key and status of every distinct fare request."""
    return Q.normalized_requests(read_table(spark, data_dir, "fare_requests"))


def route_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested routes, how often they were asked for, and whether priced."""
    return Q.route_coverage(segments_frame(spark, data_dir), read_table(spark, data_dir, "fare_requests"))


def route_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes for every fare request, with segment mean fares as prices."""
    prices = segments_frame(spark, data_dir).withColumn("price", F.col("avg_fare"))
    return Q.route_quotes(prices, read_table(spark, data_dir, "fare_requests"))


# Reference SQL (DuckDB dialect) for the quote-stage queries.

ROUTE_WEIGHTED_FARE_SQL = """
SELECT itinerary, sum(passengers) AS passengers,
       CASE WHEN sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) <> 0
            THEN sum(CASE WHEN avg_fare IS NOT NULL AND passengers IS NOT NULL THEN avg_fare * passengers END)
                 / sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) END AS weighted_fare,
       count(*) AS segments
FROM (""" + FARE_SEGMENTS_SQL + """) s
GROUP BY itinerary
"""

CARRIER_QUARTER_FARES_SQL = """
SELECT rp_carrier, quarter, sum(passengers) AS passengers,
       CASE WHEN sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) <> 0
            THEN sum(CASE WHEN avg_fare IS NOT NULL AND passengers IS NOT NULL THEN avg_fare * passengers END)
                 / sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) END AS weighted_fare,
       count(DISTINCT itinerary) AS routes
FROM (""" + FARE_SEGMENTS_SQL + """) s
GROUP BY rp_carrier, quarter
"""

NORMALIZED_REQUESTS_SQL = """
SELECT request_id,
       CASE WHEN len(toks) = 2 THEN upper(toks[1]) || '_' || upper(toks[2]) END AS itinerary,
       CASE WHEN len(toks) = 2 THEN 'ok' ELSE 'invalid' END AS status
FROM (
  SELECT request_id,
         list_filter(regexp_split_to_array(request, '[\\s\\x{000B}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+'),
                     lambda t: t <> '') AS toks
  FROM (SELECT DISTINCT request_id, request FROM fare_requests))
"""

ROUTE_COVERAGE_SQL = """
SELECT r.itinerary, count(DISTINCT r.request_id) AS requests,
       r.itinerary IN (SELECT itinerary FROM (""" + FARE_SEGMENTS_SQL + """) s) AS covered
FROM (""" + NORMALIZED_REQUESTS_SQL + """) r
WHERE r.status = 'ok'
GROUP BY r.itinerary
"""

ROUTE_QUOTES_SQL = """
WITH routes AS (
  SELECT itinerary,
         CASE WHEN sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) <> 0
              THEN sum(CASE WHEN avg_fare IS NOT NULL AND passengers IS NOT NULL THEN avg_fare * passengers END)
                   / sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) END AS price
  FROM (""" + FARE_SEGMENTS_SQL + """) s GROUP BY itinerary
),
req AS (""" + NORMALIZED_REQUESTS_SQL + """)
SELECT request_id, req.itinerary,
       CASE WHEN req.status = 'ok' AND routes.price IS NOT NULL
            THEN CAST(round_even(CAST(routes.price AS DECIMAL(18, 8)), 2) AS DOUBLE) END AS avg_price,
       CASE WHEN req.status = 'invalid' THEN 'invalid'
            WHEN routes.itinerary IS NULL THEN 'not_found'
            WHEN routes.price IS NULL THEN 'no_price' ELSE 'ok' END AS status
FROM req LEFT JOIN routes ON req.itinerary = routes.itinerary
"""


def requested_route_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the routes that valid fare requests ask for: the rows quotes use."""
    asked = Q.normalized_requests(read_table(spark, data_dir, "fare_requests")).where(F.col("status") == "ok")
    return Q.route_filter(segments_frame(spark, data_dir), asked)


def route_fare_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-over-quarter change of the weighted segment fare per route."""
    from skyfare.operators.trends import route_fare_trend

    return route_fare_trend(segments_frame(spark, data_dir))


def carrier_route_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporting carrier's share of a route's passengers per quarter."""
    from skyfare.operators.trends import carrier_route_share

    return carrier_route_share(segments_frame(spark, data_dir))


REQUESTED_ROUTE_SEGMENTS_SQL = """
SELECT * FROM (""" + FARE_SEGMENTS_SQL + """) s
WHERE itinerary IN (SELECT itinerary FROM (""" + NORMALIZED_REQUESTS_SQL + """) r WHERE status = 'ok')
"""

ROUTE_FARE_TREND_SQL = """
WITH q AS (
  SELECT itinerary, quarter, sum(passengers) AS passengers,
         CASE WHEN sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) <> 0
              THEN sum(CASE WHEN avg_fare IS NOT NULL AND passengers IS NOT NULL THEN avg_fare * passengers END)
                   / sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) END AS weighted_fare
  FROM (""" + FARE_SEGMENTS_SQL + """) s WHERE quarter IS NOT NULL GROUP BY itinerary, quarter
)
SELECT itinerary, quarter, passengers, weighted_fare,
       lag(quarter) OVER (PARTITION BY itinerary ORDER BY quarter) AS prev_quarter,
       weighted_fare - lag(weighted_fare) OVER (PARTITION BY itinerary ORDER BY quarter) AS change,
       CASE WHEN lag(weighted_fare) OVER (PARTITION BY itinerary ORDER BY quarter) <> 0
            THEN (weighted_fare - lag(weighted_fare) OVER (PARTITION BY itinerary ORDER BY quarter))
                 / lag(weighted_fare) OVER (PARTITION BY itinerary ORDER BY quarter) * 100 END AS change_pct
FROM q
"""

CARRIER_ROUTE_SHARE_SQL = """
WITH c AS (
  SELECT itinerary, quarter, rp_carrier, sum(passengers) AS passengers,
         CASE WHEN sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) <> 0
              THEN sum(CASE WHEN avg_fare IS NOT NULL AND passengers IS NOT NULL THEN avg_fare * passengers END)
                   / sum(CASE WHEN avg_fare IS NOT NULL THEN passengers END) END AS weighted_fare
  FROM (""" + FARE_SEGMENTS_SQL + """) s GROUP BY itinerary, quarter, rp_carrier
)
SELECT itinerary, quarter, rp_carrier, passengers, weighted_fare,
       CASE WHEN sum(passengers) OVER (PARTITION BY itinerary, quarter) <> 0
            THEN passengers / sum(passengers) OVER (PARTITION BY itinerary, quarter) END AS share,
       CAST(row_number() OVER (PARTITION BY itinerary, quarter
                               ORDER BY passengers DESC NULLS LAST, rp_carrier ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def quote_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how far the quotes lie from the fares that travellers then paid."""
    return Q.quote_accuracy(route_quotes_job(spark, data_dir), read_table(spark, data_dir, "fare_bookings"))


QUOTE_ACCURACY_SQL = """
SELECT itinerary, count(*) AS bookings, max(avg_price) AS quote, avg(paid_cents / 100) AS avg_paid,
       sqrt(avg((avg_price - paid_cents / 100) ** 2)) AS rmse
FROM (SELECT DISTINCT booking_id, request_id, paid_cents FROM fare_bookings) b
JOIN (""" + ROUTE_QUOTES_SQL + """) q USING (request_id)
WHERE paid_cents IS NOT NULL AND q.status = 'ok'
GROUP BY itinerary
"""
