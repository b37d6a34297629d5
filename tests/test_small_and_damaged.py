"""Small tables, damaged downloads and unusual number text."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from skyfare.functions.numbers import to_count
from skyfare.model.split import assign_folds, holdout_split
from skyfare.plans.archives import land_archives, landed_legs
from skyfare.plans.segments import fare_segments_job
from skyfare.schemas import COUPON_HEADER_NAMES, COUPON_MEMBER_PREFIX
from skyfare.sources.archives import split_csv_fields


def test_empty_first_field_keeps_the_others(spark):
    lines = spark.createDataFrame([(",a,b,",), ("",), ('"x,""y",,',)], "line string")
    fields = [r[0] for r in lines.select(split_csv_fields(F.col("line"))).collect()]
    assert fields == [["", "a", "b", ""], [""], ['x,"y', "", ""]]


def test_good_copy_of_a_damaged_archive_lands(spark, scratch):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        names = list(COUPON_HEADER_NAMES.values())
        archive.writestr(f"{COUPON_MEMBER_PREFIX}1.csv", ",".join(names) + "\n" + ",".join("1" for _ in names) + "\n")
    for content, rows in ((buffer.getvalue()[:-30], 0), (buffer.getvalue(), 1), (buffer.getvalue(), 1)):
        files = spark.createDataFrame([("a_2020_3.zip", content)], "path string, content binary")
        files = files.select("path", F.current_timestamp().alias("modification_time"), F.length("content").alias("length"), "content")
        land_archives(spark, files, scratch)
        landed = landed_legs(spark, scratch)
        assert (0 if landed is None else landed.count()) == rows


@pytest.mark.parametrize("rows", [10, 100, 500])
def test_parts_have_their_sizes(spark, rows):
    for seed in (1, 2, 3):
        table = spark.range(rows)
        holdout = holdout_split(table, seed, keys=["id"]).where("split = 'holdout'")
        assert holdout.count() == rows // 5
        assert holdout.exceptAll(holdout_split(table.repartition(7), seed, keys=["id"]).where("split = 'holdout'")).isEmpty()
        folds = assign_folds(table, 5, seed, keys=["id"]).groupBy("fold").count().collect()
        assert sorted(tuple(r) for r in folds) == [(i, rows // 5) for i in range(5)]


def test_only_numbers_are_counts(spark):
    texts = ["1d", "NaN", "Infinity", " 2.9 ", "1e1", ".5", "-3", "", "x", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in table.select(to_count(F.col("t"))).collect()] == [None, None, None, 2, 10, 0, -3, None, None, None]


def test_earlier_segments_stay_readable(spark, tiny):
    first = fare_segments_job(spark, tiny)
    fare_segments_job(spark, tiny)
    assert first.count() > 0
