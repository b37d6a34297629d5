"""Data-quality audits of the raw survey tables.

The segments pipeline trusts several things about its input: that every leg
has a ticket, that a ticket is delivered once, that ``coupons`` states the
number of legs, and that passenger text reads as a whole number.  These
operators measure how far the data departs from each assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.numbers import to_count, to_double


def orphan_legs(raw_legs: DataFrame, raw_tickets: DataFrame) -> DataFrame:
    """Itineraries with legs but no ticket row, whose fares are therefore missing.

    Per itinerary: ``leg_rows`` (rows, repeats included), ``legs`` (distinct
    non-NULL ``seq_num``) and the smallest ``quarter``.  Legs are reduced per
    itinerary before the anti join, so the join sees one row per itinerary.
    """
    per_itin = raw_legs.groupBy("itin_id").agg(
        F.count(F.lit(1)).alias("leg_rows"),
        F.count_distinct("seq_num").alias("legs"),
        F.min("quarter").alias("quarter"),
    )
    return per_itin.join(raw_tickets.select("itin_id"), "itin_id", "left_anti")


def duplicate_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Tickets delivered more than once: plain repeats versus resubmissions.

    ``fare_texts`` counts distinct non-NULL ``fare_per_mile`` texts.
    ``conflicting`` is true when two rows differ in any column, NULL matching
    NULL; it compares the smallest and largest whole row of the itinerary,
    which needs no per-row distinct and folds copies map-side.
    """
    row = F.struct(*[F.col(c) for c in raw_tickets.columns])
    return (
        raw_tickets.groupBy("itin_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("fare_per_mile").alias("fare_texts"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .where(F.col("row_count") > 1)
        .select("itin_id", "row_count", "fare_texts", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )


def coupon_count_mismatch(raw_legs: DataFrame) -> DataFrame:
    """Itineraries whose ``coupons`` values disagree with each other or with the legs present."""
    per_itin = raw_legs.groupBy("itin_id").agg(
        F.count_distinct("seq_num").alias("legs_present"),
        F.min("coupons").alias("claimed_min"),
        F.max("coupons").alias("claimed_max"),
    )
    return per_itin.where(
        (F.col("claimed_min") != F.col("claimed_max")) | (F.col("claimed_min") != F.col("legs_present"))
    )


def passenger_cast_audit(raw_legs: DataFrame) -> DataFrame:
    """How every distinct passenger text converts to an integer, with its row count.

    The texts are counted first and parsed afterwards, so parsing runs once
    per distinct text.  ``status`` is ``null``, ``invalid``, ``fraction`` (a
    non-zero fractional part was truncated) or ``whole``.
    """
    counted = raw_legs.groupBy(F.col("passengers").alias("passengers_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    text = F.col("passengers_text")
    number = to_double(text)
    parsed = to_count(text)
    status = (
        F.when(text.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(number != F.floor(number), F.lit("fraction"))
        .otherwise(F.lit("whole"))
    )
    return counted.select("passengers_text", parsed.alias("parsed"), status.alias("status"), "row_count")
