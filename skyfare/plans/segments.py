"""Jobs of the segments stage: legs and tickets to fare segments.

These jobs read ``coupon_legs`` and ``itin_tickets``, type them at the
boundary and run the operators of :mod:`skyfare.operators.legs` and
:mod:`skyfare.operators.segments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import legs as L
from skyfare.operators import segments as S
from skyfare.schemas import LEG_SCHEMA, SEGMENT_SCHEMA
from skyfare.sources.stage import read_stage, write_stage
from skyfare.sources.tables import read_legs, read_table, read_tickets, typed_legs
from skyfare.workspace import table_location


def segments_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy fare segments of a data folder (nothing written)."""
    return S.fare_segments(read_legs(spark, data_dir), read_tickets(spark, data_dir))


def fare_segments_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the fare segments and write them as the segments table.

    The new table replaces the previous one; results that read that one stay
    readable.  Returns the table as read back, so downstream work starts from
    the written rows.
    """
    path = table_location(spark, data_dir, "segments", out_root)
    write_stage(segments_frame(spark, data_dir), path)
    return read_stage(spark, path, SEGMENT_SCHEMA)


def stage_roundtrip_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Write the segments as a stage table and read them back with fixed types."""
    path = table_location(spark, data_dir, f"segments_stage_{fmt}", out_root)
    write_stage(segments_frame(spark, data_dir), path, fmt)
    return read_stage(spark, path, SEGMENT_SCHEMA, fmt)


def prepare_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare of every two-coupon ticket."""
    return L.prepare_tickets(read_tickets(spark, data_dir))


def prepare_coupons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible legs of two-coupon tickets with their route key."""
    return L.prepare_coupons(read_legs(spark, data_dir))


def carrier_rule_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of two-coupon tickets failing the single-carrier rule."""
    return L.carrier_rule_rejects(read_legs(spark, data_dir))


def legs_with_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible legs left-joined to their ticket fares."""
    return L.legs_with_fares(read_legs(spark, data_dir), read_tickets(spark, data_dir))


ITINERARY_LEG_COLUMNS = [
    "itin_id", "seq_num", "itinerary", "quarter", "rp_carrier", "fare_class",
    "distance", "distance_group", "coupon_geo_type", "passengers", "fare",
]


def itinerary_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One eligible leg per itinerary with its fare."""
    kept = L.itinerary_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))
    return kept.select(*ITINERARY_LEG_COLUMNS)


def itinerary_distance_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One eligible leg per itinerary and leg distance with its fare."""
    return L.itinerary_distance_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))


def segment_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment groups before the fare band, groups without fares included."""
    kept = L.itinerary_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))
    return S.segment_groups(kept)


def fare_band_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment groups dropped by the plausible-fare band, with the reason."""
    return S.fare_band_rejects(segment_groups_job(spark, data_dir))


def segments_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare segments with survey year as an extra key."""
    return S.segments_by_year(read_legs(spark, data_dir), read_tickets(spark, data_dir))


def segment_passenger_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: passengers of kept legs, of segment groups and of segments.

    ``balanced`` is true when aggregation conserved the passengers of the kept
    legs (NULL sums count as zero).  The three sides are joined null-safely on
    quarter, so a NULL quarter is a row of its own.
    """
    kept = L.itinerary_legs(read_legs(spark, data_dir), read_tickets(spark, data_dir))
    groups = S.segment_groups(kept)
    segments = S.apply_fare_band(groups)
    legs_q = kept.groupBy("quarter").agg(F.sum("passengers").alias("leg_passengers"))
    groups_q = groups.groupBy(F.col("quarter").alias("_gq")).agg(
        F.sum("passengers").alias("group_passengers"))
    segs_q = segments.groupBy(F.col("quarter").alias("_sq")).agg(
        F.sum("passengers").alias("segment_passengers"))
    out = (
        legs_q.join(groups_q, legs_q["quarter"].eqNullSafe(groups_q["_gq"]), "left")
        .join(segs_q, legs_q["quarter"].eqNullSafe(segs_q["_sq"]), "left")
    )
    return out.select(
        "quarter",
        "leg_passengers",
        "group_passengers",
        "segment_passengers",
        (F.coalesce(F.col("leg_passengers"), F.lit(0))
         == F.coalesce(F.col("group_passengers"), F.lit(0))).alias("balanced"),
    )


def typed_coupon_landing_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the raw legs as a typed table partitioned by year and quarter.

    Every row is kept.  Partitioning by survey period lets later queries
    prune to the quarters they need.
    """
    path = table_location(spark, data_dir, "coupon_legs_typed", out_root)
    legs = typed_legs(read_table(spark, data_dir, "coupon_legs"))
    write_stage(legs, path, partition_by=["year", "quarter"])
    return read_stage(spark, path, LEG_SCHEMA)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of what each query returns.  The eligible legs and the
# fares are shared by several of them.
ELIGIBLE_LEGS_SQL = """
legs AS (
  SELECT itin_id, seq_num, year, quarter, origin || '_' || dest AS itinerary, rp_carrier, fare_class,
         CAST(trunc(TRY_CAST(trim(passengers) AS DOUBLE)) AS INTEGER) AS passengers,
         TRY_CAST(trim(distance) AS DOUBLE) AS distance, distance_group, coupon_geo_type
  FROM coupon_legs
  WHERE coupons = 2 AND tk_carrier = op_carrier AND op_carrier = rp_carrier
),
fares AS (
  SELECT itin_id, TRY_CAST(trim(fare_per_mile) AS DOUBLE) * TRY_CAST(trim(distance) AS DOUBLE) AS fare
  FROM itin_tickets WHERE coupons = 2
),
paired AS (
  SELECT l.*, f.fare FROM legs l LEFT JOIN fares f USING (itin_id)
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY itin_id ORDER BY seq_num NULLS LAST, fare NULLS LAST) AS rn
    FROM paired) WHERE rn = 1
)"""

SEGMENT_GROUPS_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type,
       sum(passengers) AS passengers, CAST(round(CAST(avg(fare) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS avg_fare,
       count(*) AS itineraries, count(fare) AS fares
FROM kept
GROUP BY itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type
"""

FARE_SEGMENTS_SQL = """
SELECT itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type,
       passengers, avg_fare
FROM (""" + SEGMENT_GROUPS_SQL + """) g
WHERE avg_fare > 50 AND avg_fare < 2500
"""

FARE_BAND_REJECTS_SQL = """
SELECT itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type,
       passengers, avg_fare,
       CASE WHEN avg_fare IS NULL THEN 'no_fare' WHEN avg_fare <= 50 THEN 'low' ELSE 'high' END AS reason
FROM (""" + SEGMENT_GROUPS_SQL + """) g
WHERE avg_fare IS NULL OR avg_fare <= 50 OR avg_fare >= 2500
"""

SEGMENTS_BY_YEAR_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT * FROM (
  SELECT year, itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type,
         sum(passengers) AS passengers,
         CAST(round(CAST(avg(fare) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS avg_fare
  FROM kept
  GROUP BY year, itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type)
WHERE avg_fare > 50 AND avg_fare < 2500
"""

PREPARE_TICKETS_SQL = """
SELECT itin_id, TRY_CAST(trim(fare_per_mile) AS DOUBLE) * TRY_CAST(trim(distance) AS DOUBLE) AS fare
FROM itin_tickets WHERE coupons = 2
"""

PREPARE_COUPONS_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT itin_id, seq_num, itinerary, quarter, rp_carrier, fare_class, passengers, distance,
       distance_group, coupon_geo_type
FROM legs
"""

CARRIER_RULE_REJECTS_SQL = """
SELECT * FROM (
  SELECT itin_id, seq_num, tk_carrier, op_carrier, rp_carrier,
         CASE WHEN tk_carrier IS NULL OR op_carrier IS NULL OR rp_carrier IS NULL THEN 'null_carrier'
              WHEN tk_carrier <> op_carrier THEN 'sold_not_operated'
              WHEN op_carrier <> rp_carrier THEN 'operated_not_reported' END AS reason
  FROM coupon_legs WHERE coupons = 2)
WHERE reason IS NOT NULL
"""

LEGS_WITH_FARES_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT itin_id, seq_num, itinerary, passengers, fare FROM paired
"""

ITINERARY_LEGS_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT itin_id, seq_num, itinerary, quarter, rp_carrier, fare_class, distance, distance_group,
       coupon_geo_type, passengers, fare
FROM kept
"""

ITINERARY_DISTANCE_LEGS_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """
SELECT itin_id, distance, seq_num, itinerary, passengers, fare FROM (
  SELECT *, row_number() OVER (PARTITION BY itin_id, distance
                               ORDER BY seq_num NULLS LAST, fare NULLS LAST) AS rk
  FROM paired)
WHERE rk = 1
"""

SEGMENT_PASSENGER_BALANCE_SQL = "WITH " + ELIGIBLE_LEGS_SQL + """,
groups AS (
  SELECT quarter, sum(passengers) AS passengers,
         CAST(round(CAST(avg(fare) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS avg_fare
  FROM kept GROUP BY itinerary, quarter, rp_carrier, fare_class, distance, distance_group, coupon_geo_type
),
lq AS (SELECT quarter, sum(passengers) AS leg_passengers FROM kept GROUP BY quarter),
gq AS (SELECT quarter, sum(passengers) AS group_passengers FROM groups GROUP BY quarter),
sq AS (SELECT quarter, sum(passengers) AS segment_passengers FROM groups
       WHERE avg_fare > 50 AND avg_fare < 2500 GROUP BY quarter)
SELECT lq.quarter, leg_passengers, group_passengers, segment_passengers,
       coalesce(leg_passengers, 0) = coalesce(group_passengers, 0) AS balanced
FROM lq
LEFT JOIN gq ON lq.quarter IS NOT DISTINCT FROM gq.quarter
LEFT JOIN sq ON lq.quarter IS NOT DISTINCT FROM sq.quarter
"""

TYPED_COUPON_LANDING_SQL = """
SELECT itin_id, seq_num, coupons, year, quarter, origin, dest, tk_carrier, op_carrier, rp_carrier,
       CAST(trunc(TRY_CAST(trim(passengers) AS DOUBLE)) AS INTEGER) AS passengers, fare_class,
       TRY_CAST(trim(distance) AS DOUBLE) AS distance, distance_group, coupon_geo_type
FROM coupon_legs
"""
