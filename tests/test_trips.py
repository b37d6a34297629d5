"""Trips, connections and nearby airports: reference SQL and small cases."""

from __future__ import annotations

import pytest

from skyfare.operators import trips as TR
from skyfare.plans import trips as PT
from tests.oracle import assert_same_rows

SEGMENTS = "itinerary string, passengers long, avg_fare double"


@pytest.mark.parametrize("job,sql", [
    ("request_demand_vs_supply_job", "DEMAND_VS_SUPPLY_SQL"),
    ("connecting_quotes_job", "CONNECTING_QUOTES_SQL"),
    ("nearby_airport_fares_job", "NEARBY_AIRPORT_FARES_SQL"),
    ("origin_destination_fares_job", "ORIGIN_DESTINATION_FARES_SQL"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(PT, job)(spark, data), data, getattr(PT, sql))


def test_connection_takes_the_first_of_equally_cheap_airports(spark):
    segments = spark.createDataFrame(
        [("AAA_CCC", 1, 60.1), ("CCC_DDD", 1, 70.2), ("AAA_BBB", 1, 70.2), ("BBB_DDD", 1, 60.1), ("DDD_AAA", 1, 51.0)], SEGMENTS
    )
    requests = spark.createDataFrame(
        [(1, "aaa ddd"), (2, "AAA DDD"), (3, "DDD AAA"), (4, "ZZZ AAA"), (5, "AAA_X DDD"), (6, None)], "request_id long, request string"
    )
    got = {tuple(r) for r in TR.connecting_quotes(segments, requests).collect()}
    assert got == {("AAA_DDD", "BBB", 130.3), ("ZZZ_AAA", None, None), ("AAA_X_DDD", None, None)}


def test_changed_quotes_lists_only_requests_with_another_answer(spark):
    old = spark.createDataFrame([("AAA_BBB", 1, 100.0), ("BBB_AAA", 1, 80.0)], SEGMENTS)
    new = old.union(spark.createDataFrame([("AAA_BBB", 1, 200.0), ("CCC_AAA", 2, 90.0)], SEGMENTS))
    requests = spark.createDataFrame(
        [(1, "AAA BBB"), (2, "BBB AAA"), (3, "ccc aaa"), (4, "AAA"), (5, "XXX YYY")], "request_id long, request string"
    )
    got = {tuple(r) for r in TR.changed_quotes(old, new, requests).collect()}
    assert got == {(1, "AAA_BBB", "ok", 100.0, "ok", 150.0), (3, "CCC_AAA", "not_found", None, "ok", 90.0)}
