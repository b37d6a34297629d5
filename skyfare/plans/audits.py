"""Jobs that audit the survey tables and estimate route statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import approx as A
from skyfare.operators import audits as U
from skyfare.operators.legs import itinerary_legs
from skyfare.sources.tables import read_legs, read_table, read_tickets


def orphan_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries whose legs arrived without a ticket row."""
    return U.orphan_legs(read_table(spark, data_dir, "coupon_legs"), read_table(spark, data_dir, "itin_tickets"))


def duplicate_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets delivered more than once, repeats told from resubmissions."""
    return U.duplicate_tickets(read_table(spark, data_dir, "itin_tickets"))


def coupon_count_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries whose legs misstate the ticket's coupon count."""
    return U.coupon_count_mismatch(read_table(spark, data_dir, "coupon_legs"))


def passenger_cast_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of every distinct passenger text, with row counts."""
    return U.passenger_cast_audit(read_table(spark, data_dir, "coupon_legs"))


def route_itinerary_count_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct itineraries per directed route, over all legs."""
    return A.route_itinerary_count_approx(read_table(spark, data_dir, "coupon_legs"))


def route_fare_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile ticket fare per route."""
    kept = itinerary_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))
    return A.route_fare_quantiles_approx(kept)


# Reference SQL (DuckDB dialect) for the audits with exact answers.
ORPHAN_LEGS_SQL = """
SELECT itin_id, count(*) AS leg_rows, count(DISTINCT seq_num) AS legs, min(quarter) AS quarter
FROM coupon_legs
WHERE itin_id NOT IN (SELECT itin_id FROM itin_tickets WHERE itin_id IS NOT NULL)
GROUP BY itin_id
"""

DUPLICATE_TICKETS_SQL = """
SELECT itin_id, count(*) AS row_count, count(DISTINCT fare_per_mile) AS fare_texts,
       count(DISTINCT t) > 1 AS conflicting
FROM (SELECT itin_id, fare_per_mile, t FROM itin_tickets t)
GROUP BY itin_id
HAVING count(*) > 1
"""

COUPON_COUNT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT itin_id, count(DISTINCT seq_num) AS legs_present, min(coupons) AS claimed_min,
         max(coupons) AS claimed_max
  FROM coupon_legs GROUP BY itin_id)
WHERE claimed_min <> claimed_max OR claimed_min <> legs_present
"""

PASSENGER_CAST_AUDIT_SQL = """
SELECT passengers AS passengers_text,
       CAST(trunc(TRY_CAST(trim(passengers) AS DOUBLE)) AS INTEGER) AS parsed,
       CASE WHEN passengers IS NULL THEN 'null'
            WHEN TRY_CAST(trim(passengers) AS DOUBLE) IS NULL THEN 'invalid'
            WHEN TRY_CAST(trim(passengers) AS DOUBLE) <> floor(TRY_CAST(trim(passengers) AS DOUBLE)) THEN 'fraction'
            ELSE 'whole' END AS status,
       count(*) AS row_count
FROM coupon_legs GROUP BY passengers
"""
