"""Quote stage: golden quotes and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyfare.operators import quotes as Q
from skyfare.operators import segments as S
from skyfare.plans import quotes as PQ
from skyfare.sources.tables import typed_legs, typed_tickets
from tests import golden
from tests.oracle import assert_same_rows


def test_golden_quotes(spark):
    legs, tickets = golden.raw_tables(spark)
    prices = S.fare_segments(typed_legs(legs), typed_tickets(tickets)).withColumn("price", F.col("avg_fare"))
    requests = spark.createDataFrame([(r[0], r[1]) for r in golden.REQUESTS], "request_id long, request string")
    # A priced route whose only segment has no passengers: no usable weight.
    extra = spark.createDataFrame([("DCA_LGA", None, 120.0)], "itinerary string, passengers long, price double")
    prices = prices.select("itinerary", "passengers", "price").unionByName(extra)
    got = {r.request_id: (r.itinerary, r.avg_price, r.status) for r in Q.route_quotes(prices, requests).collect()}
    for rid, _, itinerary, price, status in golden.REQUESTS:
        assert got[rid] == (itinerary, price, status), rid


def test_weighted_price_guards(spark):
    seg = spark.createDataFrame(
        [("A_B", 0, 100.0), ("A_B", 0, 300.0), ("C_D", None, 50.0), ("E_F", 2, None), ("G_H", 1, 10.0),
         ("G_H", 3, 20.0)],
        "itinerary string, passengers long, avg_fare double",
    )
    got = {r.itinerary: r.weighted_fare for r in Q.route_weighted_fare(seg).collect()}
    assert got["A_B"] is None and got["C_D"] is None and got["E_F"] is None
    assert got["G_H"] == pytest.approx(17.5)


@pytest.mark.parametrize("job,sql", [
    ("route_weighted_fare_job", "ROUTE_WEIGHTED_FARE_SQL"),
    ("carrier_quarter_fares_job", "CARRIER_QUARTER_FARES_SQL"),
    ("request_normalize_job", "NORMALIZED_REQUESTS_SQL"),
    ("route_coverage_job", "ROUTE_COVERAGE_SQL"),
    ("route_quotes_job", "ROUTE_QUOTES_SQL"),
    ("route_fare_trend_job", "ROUTE_FARE_TREND_SQL"),
    ("requested_route_segments_job", "REQUESTED_ROUTE_SEGMENTS_SQL"),
    ("carrier_route_share_job", "CARRIER_ROUTE_SHARE_SQL"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(PQ, job)(spark, data), data, getattr(PQ, sql))


def test_one_answer_per_request(spark, odd):
    quotes = PQ.route_quotes_job(spark, odd)
    assert quotes.count() == quotes.select("request_id").distinct().count()


def test_route_filter_and_uncovered_requests(spark):
    legs, tickets = golden.raw_tables(spark)
    segs = S.fare_segments(typed_legs(legs), typed_tickets(tickets))
    requests = spark.createDataFrame([(r[0], r[1]) for r in golden.REQUESTS], "request_id long, request string")
    asked = Q.normalized_requests(requests).where("status = 'ok'")
    kept = Q.route_filter(segs, asked)
    assert sorted(r.itinerary for r in kept.collect()) == ["JFK_LAX", "JFK_LAX", "ORD_DEN", "SEA_SLC"]
    missing = {r.request_id for r in Q.uncovered_requests(requests, segs).collect()}
    assert missing == {3, 4, 10, 12}
