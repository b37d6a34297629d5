"""Jobs that tell how far survey fares can be trusted, and what moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators.confidence import quote_confidence
from skyfare.operators.legs import itinerary_legs
from skyfare.operators.suspects import suspect_fares
from skyfare.operators.trends import carrier_entry_effect
from skyfare.plans.segments import ITINERARY_LEGS_SQL, SEGMENTS_BY_YEAR_SQL, segments_by_year_job
from skyfare.sources.stage import stored
from skyfare.sources.tables import read_legs, read_tickets
from skyfare.workspace import table_location


def _kept_legs(spark: SparkSession, data_dir: str, out_root: str | None) -> DataFrame:
    """One leg per itinerary with its fare, stored because the jobs read it several times."""
    kept = itinerary_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))
    return stored(kept, table_location(spark, data_dir, "itinerary_legs", out_root))


def carrier_entry_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of a route before and after another carrier starts to fly it."""
    return carrier_entry_effect(segments_by_year_job(spark, data_dir))


def suspect_fares_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Tickets whose fare is far out of line with those of their route and class."""
    return suspect_fares(_kept_legs(spark, data_dir, out_root))


def quote_confidence_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each route's price with the range it would have in other samples of tickets."""
    return quote_confidence(_kept_legs(spark, data_dir, out_root))


# Reference SQL (DuckDB dialect).

CARRIER_ENTRY_EFFECT_SQL = """
WITH s AS MATERIALIZED (
  SELECT *, year * 4 + quarter AS period, CASE WHEN passengers IS NOT NULL THEN avg_fare * passengers END AS money
  FROM (""" + SEGMENTS_BY_YEAR_SQL + """)
),
entry AS (SELECT itinerary, rp_carrier, min(period) AS period, arg_min(year, period) AS year,
                 arg_min(quarter, period) AS quarter FROM s GROUP BY itinerary, rp_carrier),
route AS (SELECT itinerary, period, sum(money) / nullif(sum(passengers), 0) AS fare FROM s GROUP BY itinerary, period),
alone AS (SELECT itinerary, rp_carrier, period, sum(money) / nullif(sum(passengers), 0) AS fare
          FROM s GROUP BY itinerary, rp_carrier, period)
SELECT e.itinerary, e.rp_carrier, e.year, e.quarter, b.fare AS fare_before, a.fare AS fare_after, o.fare AS entrant_fare
FROM entry e
JOIN route b ON b.itinerary = e.itinerary AND b.period = e.period - 1
JOIN route a ON a.itinerary = e.itinerary AND a.period = e.period
JOIN alone o ON o.itinerary = e.itinerary AND o.rp_carrier = e.rp_carrier AND o.period = e.period
"""

SUSPECT_FARES_SQL = """
WITH paid AS MATERIALIZED (SELECT itin_id, itinerary, fare_class, fare FROM (""" + ITINERARY_LEGS_SQL + """) WHERE fare IS NOT NULL),
centred AS (SELECT *, count(*) OVER peers AS peers, median(fare) OVER peers AS median_fare
            FROM paid WINDOW peers AS (PARTITION BY itinerary, fare_class)),
scored AS (SELECT *, median(abs(fare - median_fare)) OVER (PARTITION BY itinerary, fare_class) AS spread FROM centred)
SELECT itin_id, itinerary, fare_class, fare, peers, median_fare, 0.6745 * (fare - median_fare) / spread AS score
FROM scored WHERE spread >= 0.001 AND abs(0.6745 * (fare - median_fare) / spread) > 3.5
"""
