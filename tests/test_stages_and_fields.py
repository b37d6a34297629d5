"""Versions of stage tables, and CSV fields of any length and shape."""

from __future__ import annotations

import csv
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from skyfare.functions.numbers import to_count, to_double, to_integral
from skyfare.plans.archives import incremental_segment_refresh_job
from skyfare.plans.segments import fare_segments_job
from skyfare.plans.trips import requote_after_refresh_job
from skyfare.sources import archives as Z
from skyfare.sources.archives import split_csv_fields
from skyfare.sources.stage import current_version, read_stage, stored, write_stage


def test_fields_equal_those_of_a_csv_reader(spark):
    made = random.Random(1)
    lines = ["".join(made.choice(['"', '""', ",", ',"', '",', "a", " ", "é"]) for _ in range(made.randrange(1, 14))) for _ in range(3000)]
    lines += [f'1,"{"x" * 3000}",2', '"' + 'a"",b' * 200_000 + '",end,', "y" * 1_000_000 + ",z", '1,"never closed,2,3' + "w" * 5000]
    csv.field_size_limit(10_000_000)
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", split_csv_fields(F.col("line")).alias("fields"))
    for n, fields in rows.collect():
        assert fields == next(csv.reader([lines[n]])), lines[n][:100]


def test_numbers_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\t1.00\r",), ("\n 2",), ("3\v\f",), ("\t",), ("1\t2",)], "t string")
    found = rows.select(to_count(F.col("t")), to_double(F.col("t")), to_integral(F.col("t"), "int"))
    assert [tuple(r) for r in found.collect()] == [(1, 1.0, None), (2, 2.0, 2), (3, 3.0, 3), (None,) * 3, (None,) * 3]


def test_stage_gives_the_newest_complete_version(spark, scratch):
    path = f"{scratch}/table"
    assert current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_stage(spark, path, "id long")
    first = stored(spark.range(3), path)
    second = stored(spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        write_stage(spark.range(100).where(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).isNull()), path)
    assert (first.count(), second.count(), read_stage(spark, path, "id long").count()) == (3, 5, 5)
    # A stage can be built from its own current version.
    assert stored(read_stage(spark, path, "id long").where("id > 0"), path).count() == 4


def test_earlier_results_stay_readable(spark, tiny):
    segments, refreshed = fare_segments_job(spark, tiny), incremental_segment_refresh_job(spark, tiny)
    before = segments.count(), refreshed.count()
    requote_after_refresh_job(spark, tiny).count()
    fare_segments_job(spark, tiny)
    assert (segments.count(), refreshed.count()) == before


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2])
def test_members_of_one_archive_are_unpacked_apart(spark, monkeypatch, method):
    monkeypatch.setattr(Z, "PIECE", 7)
    texts = {f"m{i}.csv": "a,b\r\n" + "".join(f"{i},é{j}\n" for j in range(50 * i)) + "last" * (i % 2) for i in range(10)} | {"e.csv": "", "n.csv": "\n\n"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, text in texts.items():
            archive.writestr(name, text)
    files = spark.createDataFrame([("x.zip", buffer.getvalue())], "path string, content binary")
    assert Z.zip_members(files).count() == len(texts)
    found = {name: [] for name in texts}
    for r in Z.zip_csv_lines(files).orderBy("member", "line_number").collect():
        found[r.member].append(r.line)
    assert found == {name: text.splitlines() for name, text in texts.items()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert Z.zip_csv_lines(files).select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_damaged_member_is_not_read_in_part():
    with pytest.raises(zipfile.BadZipFile):
        list(Z._unpacked(b"some bytes", False, 1))
