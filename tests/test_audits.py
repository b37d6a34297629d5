"""Audits against reference SQL; sketches against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from skyfare.plans import audits as PA
from skyfare.plans.segments import ELIGIBLE_LEGS_SQL
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    ("orphan_legs_job", "ORPHAN_LEGS_SQL"),
    ("duplicate_tickets_job", "DUPLICATE_TICKETS_SQL"),
    ("coupon_count_mismatch_job", "COUPON_COUNT_MISMATCH_SQL"),
    ("passenger_cast_audit_job", "PASSENGER_CAST_AUDIT_SQL"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(PA, job)(spark, data), data, getattr(PA, sql))


def test_duplicate_tickets_tells_repeats_from_resubmissions(spark):
    # Made-up tickets: 1 is repeated exactly, 2 is resubmitted with a new fare,
    # 3 is repeated with NULLs in the same places, 4 appears once.
    rows = [(1, "0.1", None), (1, "0.1", None), (2, "0.1", "x"), (2, "0.2", "x"),
            (3, None, None), (3, None, None), (4, "0.3", None)]
    df = spark.createDataFrame(rows, "itin_id long, fare_per_mile string, note string")
    from skyfare.operators.audits import duplicate_tickets

    got = {r.itin_id: (r.row_count, r.fare_texts, r.conflicting) for r in duplicate_tickets(df).collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, True), 3: (2, 0, False)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_itinerary_estimates_within_bounds(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = PA.route_itinerary_count_approx_job(spark, data).toPandas()
    exact = duck(data, "SELECT origin || '_' || dest AS itinerary, count(DISTINCT itin_id) AS c, "
                       "count(*) AS l FROM coupon_legs GROUP BY 1")
    m = got.merge(exact, on="itinerary", how="outer")
    assert len(m) == len(got) == len(exact)
    err = (m.itineraries - m.c).abs()
    ok = (err <= 0.05 * m.c) | ((m.c < 40) & (err <= 2))
    assert ok.all()
    assert (m.legs == m.l).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_bounds(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = PA.route_fare_quantiles_approx_job(spark, data).toPandas()
    exact = duck(data, "WITH " + ELIGIBLE_LEGS_SQL +
                 " SELECT itinerary, list(fare ORDER BY fare) AS fs FROM kept WHERE fare IS NOT NULL GROUP BY 1")
    m = got.merge(exact, on="itinerary", how="outer")
    assert len(m) == len(got) == len(exact)
    for r in m.itertuples():
        fares = list(r.fs)
        assert r.n == len(fares)
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(fares) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * r.n)
