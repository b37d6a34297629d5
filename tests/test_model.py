"""Model stage: estimator statistics, split and folds, forest laws, search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from skyfare.model import forest as FR
from skyfare.model import split as SP
from skyfare.model import trees
from skyfare.model.trees import Forest, Nodes, grow_tree
from skyfare.plans.segments import segments_frame
from skyfare.schemas import SEGMENT_KEYS


def test_rmse_of_fixed_predictions(spark):
    df = spark.createDataFrame([(100.0, 103.0), (200.0, 196.0)], "avg_fare double, prediction double")
    assert FR.rmse(df).first().rmse == pytest.approx(3.535534, abs=1e-6)
    base = FR.mean_predictor_rmse(df).first()
    assert base.rmse == pytest.approx(50.0) and base.neg_rmse == pytest.approx(-50.0)


def test_split_and_folds_are_fixed_by_seed(spark, data_root):
    seg = segments_frame(spark, f"{data_root}/sf0.01")
    a = SP.assign_folds(SP.holdout_split(seg, 7), 5, 7)
    b = SP.assign_folds(SP.holdout_split(seg.repartition(5).orderBy(F.rand(1)), 7), 5, 7)
    key = SEGMENT_KEYS + ["split", "fold"]
    assert sorted(a.select(*key).collect(), key=repr) == sorted(b.select(*key).collect(), key=repr)
    n = a.count()
    holdout = a.where("split = 'holdout'").count()
    assert 0.15 * n <= holdout <= 0.25 * n
    for k, c in a.groupBy("fold").count().collect():
        assert 0 <= k < 5 and 0.15 * n <= c <= 0.25 * n
    other = SP.holdout_split(seg, 8).where("split = 'holdout'").count()
    assert other != holdout or SP.holdout_split(seg, 8).exceptAll(SP.holdout_split(seg, 7)).count() > 0


@pytest.fixture(scope="module")
def fitted(spark, data_root, tmp_path_factory):
    seg = segments_frame(spark, f"{data_root}/sf0.01")
    split = SP.holdout_split(seg, 42)
    train = split.where("split = 'train'").drop("split").cache()
    holdout = split.where("split = 'holdout'").drop("split").cache()
    model = FR.forest_fit(train, "mean", 32, 8, 42)
    path = str(tmp_path_factory.mktemp("model") / "forest")
    model.write().overwrite().save(path)
    return train, holdout, model, PipelineModel.load(path)


def test_forest_beats_mean_and_stays_in_range(fitted):
    train, holdout, model, _ = fitted
    lo, hi, mean = train.agg(F.min("avg_fare"), F.max("avg_fare"), F.avg("avg_fare")).first()
    scored = model.transform(holdout)
    p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    model_rmse = FR.rmse(scored).first().rmse
    base = scored.select(F.sqrt(F.avg((F.lit(mean) - F.col("avg_fare")) ** 2))).first()[0]
    assert 0 < model_rmse < 0.75 * base


def test_saved_model_predicts_the_same(fitted):
    _, holdout, model, loaded = fitted
    a = FR.batch_score(model, holdout).collect()
    b = FR.batch_score(loaded, holdout).collect()
    assert [r.price for r in a] == [r.price for r in b]


def test_unseen_categories_still_get_a_price(spark, fitted):
    _, holdout, model, _ = fitted
    odd = holdout.limit(3).withColumn("itinerary", F.lit("ZZZ_QQQ")).withColumn("fare_class", F.lit(None))
    assert all(r.price is not None for r in FR.batch_score(model, odd).collect())


def naive_tree(x, y, weight, numbers, depth, min_rows):
    """Value of every row, from trying all splits of a node one by one."""
    value = np.full(len(y), np.average(y, weights=weight))

    def loss(part):
        return np.sum(weight[part] * (y[part] - np.average(y[part], weights=weight[part])) ** 2)

    best = loss(np.full(len(y), True)) * (1 - 1e-9), None
    for j in range(x.shape[1] if depth and len(y) >= min_rows else 0):
        for v in np.unique(x[:, j]):
            left = x[:, j] <= v if j < numbers else x[:, j] == v
            if not left.all() and (total := loss(left) + loss(~left)) < best[0] - 1e-7:
                best = total, left
    if best[1] is not None:
        for part in (best[1], ~best[1]):
            value[part] = naive_tree(x[part], y[part], weight[part], numbers, depth - 1, min_rows)
    return value


@pytest.mark.parametrize("seed", range(6))
def test_tree_takes_the_best_of_all_splits(seed):
    made = np.random.default_rng(seed)
    x = np.column_stack([made.normal(size=150).round(1), made.integers(0, 4, 150), made.integers(0, 30, 150), made.integers(0, 3, 150)]).astype(float)
    y = 50 * (x[:, 2] % 7 == 0) + 9 * x[:, 0] + made.normal(size=150)
    weight = made.poisson(1.0, 150)
    drawn = weight > 0
    for depth, least in ((0, 2), (1, 2), (4, 20), (9, 2)):
        nodes = grow_tree(x, y, weight, 2, depth, least)
        forest = Forest(nodes, np.array([0]), 2, depth)
        expected = naive_tree(x[drawn], y[drawn], weight[drawn], 2, depth, least)
        assert forest.predict(x[drawn], [1], [depth])[:, 0, 0] == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(6))
def test_of_equally_good_splits_the_first_counts(seed):
    draw = np.random.default_rng(seed)
    side = draw.integers(0, 2, 3000).astype(float)
    # The third column parts the rows as the first one does, from the other side.
    x = np.column_stack([side, draw.integers(0, 40, 3000), 1 - side, draw.integers(0, 300, 3000)])
    nodes = grow_tree(x, 90 * side + x[:, 1] + 200 * draw.random(3000), draw.poisson(1.0, 3000), 2, 9, 23)
    assert 0 in nodes.feature[nodes.left != np.arange(len(nodes.left))] and 2 not in nodes.feature


def test_smaller_forests_are_parts_of_a_larger_one(fitted):
    train, holdout, model, _ = fitted
    *stages, forest = model.stages
    rows = PipelineModel(stages).transform(holdout.limit(50))
    got = [r[0] for r in rows.select(forest.predictions([1, 5, 32], [0, 3, 8], rows)).collect()]
    assert len(got) == 50 and len({row[0] for row in got}) == 1
    # Trees do not depend on how many others grow beside them, nor on how deep they may grow later.
    small = FR.forest_fit(train.repartition(3), "mean", 2, 3, 42).stages[-1]
    both = [r[0] for r in rows.select(forest.predictions([2], [3], rows)).collect()]
    assert [row[0] for row in both] == pytest.approx([r.prediction for r in small.transform(rows).collect()])
    assert [row[8] for row in got] == pytest.approx([r.prediction for r in forest.transform(rows).collect()])


def test_trees_are_cut_and_averaged():
    """Two trees made by hand: one split at 2 and then by category 7, and a single leaf."""
    nodes = Nodes(np.array([0, 1, 0, 0, 0, 0]), np.array([2.0, 7, np.inf, np.inf, np.inf, np.inf]),
                  np.array([1, 3, 2, 3, 4, 5]), np.array([5.0, 3, 9, 1, 4, 7]))
    forest = Forest(nodes, np.array([0, 5]), 1, 2)
    found = forest.predict(np.array([[1.0, 7], [2, 8], [3, 7]]), [1, 2], [0, 1, 2])
    assert found[:, 0].tolist() == [[5, 3, 1], [5, 3, 4], [5, 9, 9]]
    assert found[:, 1].tolist() == [[6, 5, 4], [6, 5, 5.5], [6, 8, 8]]


def test_forest_of_a_sample_covers_all_rows(fitted):
    train, holdout, _, _ = fitted
    model = FR.forest_fit(train, "mean", 32, 8, 42, sample_rows=400)
    assert FR.rmse(model.transform(holdout)).first().rmse < FR.mean_predictor_rmse(holdout).first().rmse


def test_error_by_route_adds_up_to_overall(fitted):
    _, holdout, model, _ = fitted
    scored = model.transform(holdout)
    by_route = FR.error_by_route(scored)
    overall = FR.rmse(scored).first()
    n, sse = by_route.select(F.sum("n"), F.sum(F.col("rmse") ** 2 * F.col("n"))).first()
    assert n == overall.rows
    assert math.sqrt(sse / n) == pytest.approx(overall.rmse, rel=1e-9)


@pytest.mark.parametrize("coalesce", ["false", "true"])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_category_vocabulary_matches_reference_sql(spark, data_root, folder, coalesce):
    from skyfare.plans import model as PM
    from tests.oracle import assert_same_rows

    data = f"{data_root}/{folder}"
    # Many partitions, so ranks must be stitched across them.
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        vocabulary = PM.category_vocabulary_job(spark, data)
        assert vocabulary.select(F.spark_partition_id()).distinct().count() > 1
        assert_same_rows(vocabulary, data, PM.CATEGORY_VOCABULARY_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_the_smaller_side_of_a_split_is_summed_again(monkeypatch):
    draw, summed, sums = np.random.default_rng(3), [], trees._summed
    x = np.stack([draw.integers(0, 50, 20_000), draw.integers(0, 500, 20_000)], axis=1).astype(float)
    label = 10.0 * x[:, 0] + 300.0 * (x[:, 1] % 40 == 0) + draw.random(20_000)
    monkeypatch.setattr(trees, "_summed", lambda key, *rest: summed.append(len(key)) or sums(key, *rest))
    nodes = grow_tree(x, label, np.ones(20_000), 1, 10, 23)
    assert summed[0] == 20_000 and max(summed[1:]) <= 10_000 and len(summed) == 11
    found = Forest(nodes, np.array([0]), 1, 10).predict(x, [1], [10])[:, 0, 0]
    assert found.mean() == pytest.approx(label.mean()) and np.std(label - found) < 0.2 * np.std(label)


def test_rows_of_the_last_level_are_not_summed(monkeypatch):
    draw, summed, sums = np.random.default_rng(4), [], trees._summed
    x = np.stack([draw.integers(0, 9, 500), draw.integers(0, 5, 500)], axis=1).astype(float)
    monkeypatch.setattr(trees, "_summed", lambda key, *rest: summed.append(len(key)) or sums(key, *rest))
    nodes = grow_tree(x, 10.0 * x[:, 0] + x[:, 1], np.ones(500), 1, 2, 2)
    assert trees.depth_of(nodes) == 2 and summed[0] == 500 and summed[1] > 0 and sum(summed[2:]) == 0
