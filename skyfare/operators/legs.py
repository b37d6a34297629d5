"""Leg and ticket preparation, the leg-to-fare join and per-itinerary dedup.

Semantics of the legs and fares:

* A ticket's fare is ``fare_per_mile * distance`` over the *whole* ticket,
  while the route and leg distance come from *one* leg.  A round trip A-B-A is
  filed under the route of its kept leg.
* The carrier rule applies per leg: a leg is eligible when the selling,
  operating and reporting carriers are the same text.  A NULL carrier fails.
* Only tickets and legs whose ``coupons`` value is in the requested counts
  (two by default) take part; the value is trusted, not recounted.
* A leg whose itinerary has no ticket row keeps a NULL fare (left outer join).
* One pair is kept per itinerary: the leg with the lowest ``seq_num`` (NULLs
  last), paired with the lowest fare (NULLs last).  Because the two orderings
  are independent, the kept pair is the first leg joined to the minimum fare,
  so both sides are reduced per itinerary *before* the join.  That keeps the
  join one-to-one, makes repeated ticket rows harmless and lets both
  reductions run map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.routes import route_key

DEFAULT_COUPON_COUNTS: tuple[int, ...] = (2,)

# Columns carried by an eligible leg, in the order of the tie-break after seq_num.
ELIGIBLE_LEG_COLUMNS = [
    "itin_id",
    "seq_num",
    "itinerary",
    "quarter",
    "rp_carrier",
    "fare_class",
    "passengers",
    "distance",
    "distance_group",
    "coupon_geo_type",
    "year",
]


def prepare_tickets(tickets: DataFrame, coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Fare of every ticket with an accepted coupon count: ``(itin_id, fare)``.

    ``fare`` is ``fare_per_mile * distance`` as doubles, unrounded; the filed
    ``itin_fare`` is ignored.  Repeated ticket rows are kept.
    """
    return tickets.where(F.col("coupons").isin(list(coupon_counts))).select(
        "itin_id", (F.col("fare_per_mile") * F.col("distance")).alias("fare")
    )


def carrier_rule(tk: str = "tk_carrier", op: str = "op_carrier", rp: str = "rp_carrier"):
    """True when sold, operated and reported by one carrier; NULL fails."""
    return (F.col(tk) == F.col(op)) & (F.col(op) == F.col(rp))


def eligible_legs(legs: DataFrame, coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Legs with an accepted coupon count that pass the carrier rule.

    Adds the directed route key ``itinerary``; keeps ``year`` so that callers
    may group by it.  Repeated rows are kept.
    """
    return (
        legs.where(F.col("coupons").isin(list(coupon_counts)))
        .where(F.coalesce(carrier_rule(), F.lit(False)))
        .select(
            "itin_id",
            "seq_num",
            route_key("origin", "dest").alias("itinerary"),
            "quarter",
            "rp_carrier",
            "fare_class",
            "passengers",
            "distance",
            "distance_group",
            "coupon_geo_type",
            "year",
        )
    )


def prepare_coupons(legs: DataFrame, coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Eligible legs with their route key, in the published column order."""
    return eligible_legs(legs, coupon_counts).select(
        "itin_id",
        "seq_num",
        "itinerary",
        "quarter",
        "rp_carrier",
        "fare_class",
        "passengers",
        "distance",
        "distance_group",
        "coupon_geo_type",
    )


def carrier_rule_rejects(legs: DataFrame, coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Legs of accepted tickets that fail the carrier rule, with the first reason.

    Reasons, in order: ``null_carrier``, ``sold_not_operated``,
    ``operated_not_reported``.  Text is compared exactly.
    """
    tk, op, rp = F.col("tk_carrier"), F.col("op_carrier"), F.col("rp_carrier")
    reason = (
        F.when(tk.isNull() | op.isNull() | rp.isNull(), F.lit("null_carrier"))
        .when(tk != op, F.lit("sold_not_operated"))
        .when(op != rp, F.lit("operated_not_reported"))
    )
    return (
        legs.where(F.col("coupons").isin(list(coupon_counts)))
        .select("itin_id", "seq_num", "tk_carrier", "op_carrier", "rp_carrier", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def legs_with_fares(legs: DataFrame, tickets: DataFrame,
                    coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Every eligible leg paired with every fare row of its itinerary.

    A left outer equi-join on ``itin_id``: a leg without a ticket gets one row
    with a NULL fare, and repeated rows on either side multiply.
    """
    fares = prepare_tickets(tickets, coupon_counts)
    return eligible_legs(legs, coupon_counts).join(fares, "itin_id", "left").select(
        "itin_id", "seq_num", "itinerary", "passengers", "fare"
    )


def _first_leg(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The leg with the lowest seq_num (NULLs last) per group of ``keys``.

    Remaining columns break ties, so the choice never depends on row order.
    The min of a struct is a partial aggregate: copies of one itinerary are
    folded before the shuffle, so a hot key cannot swamp one task.
    """
    rest = [c for c in ELIGIBLE_LEG_COLUMNS if c not in keys]
    ordered = F.struct(
        F.col("seq_num").isNull().alias("_seq_missing"),
        *[F.col(c) for c in rest],
    )
    return legs.groupBy(*keys).agg(F.min(ordered).alias("_leg")).select(
        *keys, *[F.col(f"_leg.{c}").alias(c) for c in rest]
    )


def lowest_fares(tickets: DataFrame, coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """Lowest non-NULL fare per itinerary (NULL when all fares are NULL)."""
    return prepare_tickets(tickets, coupon_counts).groupBy("itin_id").agg(F.min("fare").alias("fare"))


def itinerary_legs(legs: DataFrame, tickets: DataFrame,
                   coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """One eligible leg per itinerary carrying the ticket fare, so each fare counts once.

    Output: the eligible-leg columns (``year`` included) plus ``fare``.
    """
    first = _first_leg(eligible_legs(legs, coupon_counts), ["itin_id"])
    return first.join(lowest_fares(tickets, coupon_counts), "itin_id", "left")


def itinerary_distance_legs(legs: DataFrame, tickets: DataFrame,
                            coupon_counts: Sequence[int] = DEFAULT_COUPON_COUNTS) -> DataFrame:
    """One eligible leg per itinerary and leg distance, with the ticket fare.

    This folds the two halves of a round trip of equal length into one row.
    A NULL distance forms its own group.
    """
    first = _first_leg(eligible_legs(legs, coupon_counts), ["itin_id", "distance"])
    return first.join(lowest_fares(tickets, coupon_counts), "itin_id", "left").select(
        "itin_id", "distance", "seq_num", "itinerary", "passengers", "fare"
    )
