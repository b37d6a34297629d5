"""Suspect fares, trust in quotes and new carriers: reference SQL, laws and small cases."""

from __future__ import annotations

from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.operators import confidence
from skyfare.operators.confidence import quote_confidence, times_drawn
from skyfare.operators.medians import exact_medians
from skyfare.plans import insights as PI
from skyfare.plans.quotes import route_weighted_fare_job
from tests.oracle import assert_same_rows

KEPT = ("itin_id long, itinerary string, quarter int, rp_carrier string, fare_class string, distance double, "
        "distance_group int, coupon_geo_type int, passengers int, fare double")


@pytest.mark.parametrize("job,sql", [
    ("carrier_entry_effect_job", "CARRIER_ENTRY_EFFECT_SQL"), ("suspect_fares_job", "SUSPECT_FARES_SQL"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(PI, job)(spark, data), data, getattr(PI, sql))


def test_medians_of_large_and_odd_groups(spark):
    rows = spark.range(120_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") < 30, F.col("id").cast("string")).alias("k"),
        F.when(F.col("id") % 7 > 0, F.hash("id") % 50_000 / 8).alias("v"),
    ).unionByName(spark.createDataFrame([("ties", 1.0)] * 5 + [("ties", 2.0)] * 5 + [("none", None)], "k string, v double")).cache()
    want = defaultdict(list)
    for k, v in rows.collect():
        if v is not None:
            want[k].append(v)
    got = {r.k: (r.present, r.median) for r in exact_medians(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), median(v)) for k, v in want.items()}
    everything = exact_medians(rows, [], "v").first()
    assert everything.median == median(v for group in want.values() for v in group)
    assert exact_medians(rows.limit(0), ["k"], "v").count() == 0


def test_tickets_are_drawn_once_on_average(spark):
    drawn = spark.range(200_000).select(times_drawn("id", "id").alias("n")).groupBy("n").count().collect()
    share = {r.n: r["count"] / 200_000 for r in drawn}
    for n, expected in enumerate([0.3679, 0.3679, 0.1839, 0.0613]):
        assert share[n] == pytest.approx(expected, abs=0.006)


def test_range_of_a_price_equals_plain_resampling(spark):
    fares = [60.0, 75.5, 90.0, 120.0, 180.0, 240.0, 300.0, 410.0, 95.0, 130.0]
    people = [1, 2, 1, 1, 3, 1, 1, 2, 1, 1]
    rows = [(i, "AAA_BBB", i % 2, "Q1", "X", 500.0, 1, 2, p, f) for i, (p, f) in enumerate(zip(people, fares))]
    rows += [(50, "CCC_DDD", 1, "Q1", None, 500.0, 1, 2, 3, 143.335), (51, "EEE_FFF", 1, "Q1", "X", 5.0, 1, 2, 1, 20.0),
             (52, "GGG_HHH", 1, "Q1", "X", 5.0, 1, 2, 0, 80.0), (53, "III_JJJ", 1, "Q1", "X", 5.0, 1, 2, None, 80.0)]
    found = {r.itinerary: r for r in quote_confidence(spark.createDataFrame(rows, KEPT)).collect()}
    assert set(found) == {"AAA_BBB", "CCC_DDD", "GGG_HHH", "III_JJJ"}
    single = found["CCC_DDD"]
    assert single.itineraries == 1 and single.low == single.price == single.high == 143.34
    assert all(found[r][2:] == (None, None, None) for r in ("GGG_HHH", "III_JJJ"))

    draw, f, p = np.random.default_rng(1), np.array(fares), np.array(people)
    prices = []
    for w in draw.poisson(1, (20_000, len(f))):
        groups = [(round((w * f)[g::2].sum() / w[g::2].sum(), 2), (w * p)[g::2].sum()) for g in (0, 1) if w[g::2].sum()]
        if groups:
            prices.append(sum(a * n for a, n in groups) / sum(n for _, n in groups))
    prices, r = np.array(prices), found["AAA_BBB"]
    assert r.itineraries == 10 and 0.005 <= (prices <= r.low).mean() <= 0.06 and 0.005 <= (prices >= r.high).mean() <= 0.06


def test_every_priced_route_has_a_range(spark, tiny):
    found = {r.itinerary: r for r in PI.quote_confidence_job(spark, tiny).collect()}
    prices = {r.itinerary: r.weighted_fare for r in route_weighted_fare_job(spark, tiny).collect()}
    assert set(found) == set(prices)
    for route, r in found.items():
        assert r.price == pytest.approx(prices[route])
        assert r.low is None or r.low <= r.high
        assert r.itineraries > 1 or r.low == r.price == r.high


def test_resampled_prices_do_not_depend_on_tasks_and_stay_few(spark, monkeypatch):
    rows = [(i, f"R{i % 400 % 37}", i % 4, "Q1", "X", 500.0, 1, 2, 1 + i % 3, 90.0 + i * 7 % 300) for i in range(4000)]
    legs = spark.createDataFrame(rows, KEPT).repartition(3)
    parts, resampled = [], confidence._resampled
    monkeypatch.setattr(confidence, "_resampled", lambda *args: parts.append(resampled(*args)) or parts[-1])
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
            found.append({r.itinerary: r for r in quote_confidence(legs, 500).collect()})
            # What is shuffled again: a row per route, and a row per resample only at the borders of tasks.
            assert parts[-1].count() <= 37 + 2 * tasks * 501
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    one, many = found
    assert len(one) == 37 and set(one) == set(many)
    assert all(many[k][1:] == pytest.approx(r[1:]) for k, r in one.items())
