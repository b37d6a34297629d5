"""Laws of the jobs that price segments, with one tuned model for all of them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from skyfare.model.split import holdout_split
from skyfare.plans import model as PM
from skyfare.plans import quotes as PQ
from skyfare.plans.segments import segments_by_year_job, segments_frame
from skyfare.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    return f"{data_root}/sf0.01", str(tmp_path_factory.mktemp("models"))


def rmse(rows, prediction: str) -> float:
    return rows.select(F.sqrt(F.avg((F.col(prediction) - F.col("avg_fare")) ** 2))).first()[0]


def test_prices_of_holdout_and_of_all_segments(spark, folder):
    data, out = folder
    split = holdout_split(segments_frame(spark, data)).cache()
    train, holdout = split.where("split = 'train'"), split.where("split = 'holdout'")
    low, high, mean = train.agg(F.min("avg_fare"), F.max("avg_fare"), F.avg("avg_fare")).first()
    error = PM.holdout_rmse_job(spark, data, out_root=out).first()
    assert error.n_holdout == holdout.count()
    assert error.baseline_rmse == pytest.approx(rmse(holdout.withColumn("mean", F.lit(mean)), "mean"))
    assert 0 < error.model_rmse < 0.7 * error.baseline_rmse
    keys = ["itinerary", "quarter", "rp_carrier", "fare_class", "passengers"]
    for job, rows in ((PM.train_and_score_job, holdout), (PM.batch_score_job, split)):
        priced = job(spark, data, out_root=out)
        assert Counter(map(tuple, priced.select(keys).collect())) == Counter(map(tuple, rows.select(keys).collect()))
        assert priced.where(F.col("price").isNull() | ~F.col("price").between(low, high)).isEmpty()

    drivers = {r.feature: r for r in PM.fare_drivers_job(spark, data, out_root=out).collect()}
    assert set(drivers) == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    for r in drivers.values():
        assert r.rmse == pytest.approx(error.model_rmse) and r.importance == r.shuffled_rmse - r.rmse
    assert max(drivers.values(), key=lambda r: r.importance).importance > 10


def test_forecast_learns_from_earlier_quarters_alone(spark, folder, monkeypatch, scratch):
    data, _ = folder
    monkeypatch.setattr(PM.SR, "sample_settings", lambda n, seed: [("mean", 32, 16), ("median", 16, 8)])
    rows = segments_by_year_job(spark, data).cache()
    year, quarter = rows.agg(F.max(F.struct("year", "quarter"))).first()[0]
    latest = (F.col("year") == year) & (F.col("quarter") == quarter)
    found = PM.forecast_latest(rows, scratch)
    assert found.drop("price").exceptAll(rows.where(latest)).isEmpty() and found.count() == rows.where(latest).count()
    low, high, mean = rows.where(~latest).agg(F.min("avg_fare"), F.max("avg_fare"), F.avg("avg_fare")).first()
    assert found.where(F.col("price").isNull() | ~F.col("price").between(low, high)).isEmpty()
    assert rmse(found, "price") < rmse(found.withColumn("mean", F.lit(mean)), "mean")
    # Other fares in the latest quarter change no price.
    other = PM.forecast_latest(rows.withColumn("avg_fare", F.when(latest, 77.0).otherwise(F.col("avg_fare"))), f"{scratch}/other")
    assert sorted(r.price for r in other.collect()) == pytest.approx(sorted(r.price for r in found.collect()))
    assert PM.forecast_latest(rows.where(latest), scratch).count() == PM.forecast_latest(rows.limit(0), scratch).count() == 0


def test_new_model_serves_only_if_it_predicts_better(spark, folder, monkeypatch, scratch):
    data, _ = folder
    monkeypatch.setattr(PM.SR, "sample_settings", lambda n, seed: [("mean", 32, 16)])
    rows = segments_frame(spark, data).cache()
    serving = f"{scratch}/serving"
    # Made-up fares: a table that doubles every fare teaches the wrong prices.
    wrong = rows.withColumn("avg_fare", F.col("avg_fare") * 2)
    folders = []
    for current, refreshed, better in ((rows, wrong, True), (wrong.limit(500), rows, True), (rows, rows.where("quarter < 3"), None)):
        found = {r.model: r for r in PM.retrained(current, refreshed, scratch, serving).collect()}
        assert set(found) == {"current", "candidate"} and found["current"].serving != found["candidate"].serving
        lower = found["candidate"].rmse < found["current"].rmse
        assert found["candidate"].serving == lower and better in (lower, None)
        test = PM.read_stage(spark, f"{scratch}/test", rows.schema)
        assert 0.15 < test.count() / refreshed.count() < 0.25
        known = PM.read_stage(spark, f"{scratch}/current", rows.schema)
        shared = PM.SEGMENT_KEYS
        assert known.select(shared).intersect(test.select(shared)).isEmpty()
        assert found["current"].n_train == known.count()
        folders.append(PM.read_stage(spark, serving, "folder string").first()["folder"])
        assert (len(folders) < 2 or folders[-1] != folders[-2]) == lower
    PM.serving_model(spark, serving).transform(rows).count()


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_quote_accuracy_equals_reference_sql(spark, data_root, name):
    assert_same_rows(PQ.quote_accuracy_job(spark, f"{data_root}/{name}"), f"{data_root}/{name}", PQ.QUOTE_ACCURACY_SQL)
