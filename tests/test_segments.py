"""Segments stage: golden case, reference SQL, and plan properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyfare.operators import legs as L
from skyfare.operators import segments as S
from skyfare.plans import segments as PS
from skyfare.sources.stage import current_version
from skyfare.sources.tables import typed_legs, typed_tickets
from tests import golden
from tests.oracle import assert_same_rows, rows_of


def _golden(spark):
    legs, tickets = golden.raw_tables(spark)
    return typed_legs(legs), typed_tickets(tickets)


def test_golden_segments(spark):
    legs, tickets = _golden(spark)
    columns = ["itinerary", "quarter", "rp_carrier", "fare_class", "distance", "distance_group",
               "coupon_geo_type", "passengers", "avg_fare"]
    got = rows_of(S.fare_segments(legs, tickets).toPandas(), columns)
    assert got == sorted(golden.SEGMENTS, key=repr)


def test_golden_band_rejects_and_groups(spark):
    legs, tickets = _golden(spark)
    groups = S.segment_groups(L.itinerary_legs(legs, tickets))
    rejects = {(r.itinerary, r.fare_class): (r.avg_fare, r.reason) for r in S.fare_band_rejects(groups).collect()}
    assert rejects[("DCA_LGA", "X")] == (50.0, "low")
    assert rejects[("DCA_LGA", "F")] == (2500.0, "high")
    assert rejects[("AUS_DAL", "X")] == (50.0, "low")
    assert rejects[("HNL_OGG", "X")] == (None, "no_fare")
    passengers = groups.agg(F.sum("passengers")).first()[0]
    kept = L.itinerary_legs(legs, tickets).agg(F.sum("passengers")).first()[0]
    assert passengers == kept


def test_first_leg_wins_whatever_the_order(spark):
    legs, tickets = _golden(spark)
    kept = {r.itin_id: r for r in L.itinerary_legs(legs, tickets).collect()}
    assert kept[12].seq_num == 1 and kept[12].itinerary == "SEA_SLC"
    assert kept[6].itinerary == "ORD_DEN" and kept[6].fare == pytest.approx(400.0)
    assert kept[3].fare is None
    assert 5 not in kept and 11 not in kept


def test_result_independent_of_partitioning(spark, tiny):
    legs = PS.read_legs(spark, tiny)
    tickets = PS.read_tickets(spark, tiny)
    a = sorted(S.fare_segments(legs, tickets).collect(), key=repr)
    b = sorted(S.fare_segments(legs.repartition(7).orderBy(F.rand(3)), tickets.repartition(3)).collect(), key=repr)
    assert a == b


QUERIES = [
    ("fare_segments_job", "FARE_SEGMENTS_SQL"),
    ("prepare_tickets_job", "PREPARE_TICKETS_SQL"),
    ("prepare_coupons_job", "PREPARE_COUPONS_SQL"),
    ("carrier_rule_rejects_job", "CARRIER_RULE_REJECTS_SQL"),
    ("legs_with_fares_job", "LEGS_WITH_FARES_SQL"),
    ("itinerary_legs_job", "ITINERARY_LEGS_SQL"),
    ("itinerary_distance_legs_job", "ITINERARY_DISTANCE_LEGS_SQL"),
    ("segment_groups_job", "SEGMENT_GROUPS_SQL"),
    ("fare_band_rejects_job", "FARE_BAND_REJECTS_SQL"),
    ("segments_by_year_job", "SEGMENTS_BY_YEAR_SQL"),
    ("segment_passenger_balance_job", "SEGMENT_PASSENGER_BALANCE_SQL"),
    ("stage_roundtrip_job", "FARE_SEGMENTS_SQL"),
    ("typed_coupon_landing_job", "TYPED_COUPON_LANDING_SQL"),
]


@pytest.mark.parametrize("job,sql", QUERIES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(PS, job)(spark, data), data, getattr(PS, sql))


def test_stage_roundtrip_csv_keeps_na_and_types(spark, tiny, scratch):
    parquet = PS.stage_roundtrip_job(spark, tiny, out_root=scratch)
    csv = PS.stage_roundtrip_job(spark, tiny, out_root=scratch, fmt="csv")
    assert csv.schema == parquet.schema
    assert sorted(csv.collect(), key=repr) == sorted(parquet.collect(), key=repr)


def test_typed_landing_is_partitioned_by_period(spark, tiny, scratch):
    import os

    PS.typed_coupon_landing_job(spark, tiny, out_root=scratch)
    root = [d for d, _, _ in os.walk(scratch) if d.endswith("coupon_legs_typed")][0]
    assert any(name.startswith("year=") for name in os.listdir(current_version(spark, root)))
